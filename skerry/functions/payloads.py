"""Decode untrusted message payloads. Malformed input yields null and never fails the job."""

from __future__ import annotations

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"
# JSON tokens as defined by RFC 8259.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[ \t\r\n,}])"
)
_COLON_PATTERN = r"[ \t\r\n]*+:[ \t\r\n]*+"
_SENTINEL_FIELD = "_seal"
_SENTINEL_TOKEN = secrets.token_hex(8)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_base64(text: Column) -> Column:
    """Decode padded standard base64 to bytes, returning null for any other input."""
    is_valid = text.rlike(_BASE64_PATTERN) & (F.octet_length(text) % 4 == 0)
    return F.when(is_valid, F.try_to_binary(text, F.lit("base64")))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object into a struct with ``schema`` (``"a: string, b: string"``), or return null.

    Unquoted numbers keep their original text.

    ``from_json`` alone stops after the first value, so it ignores trailing bytes, and it does not
    distinguish malformed JSON from missing keys. The text is therefore parsed as the first element of an
    array whose second element holds a sentinel token unknown to senders. The parser reaches the sentinel
    only if exactly one complete object precedes it.
    """
    wrapped = F.concat(
        F.lit("["),
        _quote_bare_numbers(text, schema),
        F.lit(f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_TOKEN}"}}]'),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{schema}, {_SENTINEL_FIELD}: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(
        parsed, F.when(F.get(parsed, 1)[_SENTINEL_FIELD] == _SENTINEL_TOKEN, 0)
    ).dropFields(_SENTINEL_FIELD)


def _quote_bare_numbers(text: Column, schema: str) -> Column:
    """Quote numeric values of string fields so that the parser does not normalize ``1.50`` to ``1.5``.

    The regex skips string literals and matches only valid numbers, so malformed JSON stays malformed.
    """
    field_names = "|".join(re.findall(r"(\w+): string", schema))
    key = rf'(?:"(?:{field_names})"|(?="\w*+\\u){_STRING_PATTERN}){_COLON_PATTERN}'
    return F.regexp_replace(
        text,
        rf'\G((?:[^"]++|(?!{key}{_NUMBER_PATTERN}){_STRING_PATTERN})*+{key})({_NUMBER_PATTERN})',
        '$1"$2"',
    )
