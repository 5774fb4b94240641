"""Tests for payload decoding. All malformed payloads are synthetic."""

from pyspark.sql import functions as F

from skerry.functions.payloads import decode_base64, parse_json_object, decode_utf8
from skerry.plans.audio.messages import route
from skerry.sources.literal import literal_table
from tests.support import evaluate_expression, physical_plan, collect_rows


def test_decode_utf8(spark):
    payloads = ["é".encode(), b"\xff", b"\xc3", b"\xed\xa0\x80", None]
    assert evaluate_expression(
        spark, decode_utf8(F.col("value")), "binary", payloads
    ) == ["é", None, None, None, None]


def test_decode_base64_requires_standard_alphabet_and_padding(spark):
    cases = {
        "YQ==": b"a",
        "": b"",
        "YQ": None,
        "Y Q==": None,
        "-_-_": None,
        "Y===": None,
        "YQ==YQ==": None,
    }
    assert evaluate_expression(
        spark, decode_base64(F.col("value")), "string", cases
    ) == list(cases.values())


def test_parse_json_object_distinguishes_missing_keys_from_malformed_json(spark):
    cases = {
        ' {"a": "x", "other": [1]}\n': ("x",),
        '{"a": 3}': ("3",),
        '{"A": "x"}': (None,),
        '{"a": "x", "a": "y"}': ("y",),
        '{"a": "x", "_seal": "0"}': ("x",),
    }
    assert evaluate_expression(
        spark, parse_json_object(F.col("value"), "a: string"), "string", cases
    ) == list(cases.values())


def test_parse_json_object_returns_null_unless_input_is_single_valid_object(spark):
    texts = ["", "null", "1", "[{}]", "{", "{'a': 1}", '{"a": NaN}', None]
    texts += ["{} x", "{}{}", "{},{}", "{}]", '{},{"_seal":"0"}]']
    assert evaluate_expression(
        spark, parse_json_object(F.col("value"), "a: string"), "string", texts
    ) == [None] * len(texts)


def test_parse_json_object_preserves_numeric_literals_verbatim(spark):
    numbers = [
        "1.50",
        "1e2",
        "-0",
        "-0.0",
        "1E+02",
        "0.12345678901234567890123",
        "1e999",
        "9" * 2000,
    ]
    cases = {f'{{"b": 1.0, "a" :\n{number} }}': (number,) for number in numbers}
    cases[r'{"\u0061":1.50}'] = ("1.50",)
    cases[r'{"b": "\\", "a": 2.0, "a": "\"a\": 1.50,"}'] = ('"a": 1.50,',)
    cases |= dict.fromkeys(
        f'{{"a": {number}}}' for number in ("01", "1.", "+1", "1e", "1.5x", "1 2", "-")
    )
    assert evaluate_expression(
        spark, parse_json_object(F.col("value"), "a: string"), "string", cases
    ) == list(cases.values())


def test_route_keeps_numeric_user_ids_distinct_and_rejects_signed_order(spark):
    inputs = [
        ("1.50", "0", "1e2"),
        ("1.5", "7", "0.10"),
        ('"u"', "-0", '"x"'),
        ('"u"', "1e0", '"x"'),
    ]
    payloads = [
        '{"userId":%s,"type":"audioChunk","order":%s,"data":%s}' % fields
        for fields in inputs
    ]
    messages = literal_table(
        spark,
        [("audio", text.encode()) for text in payloads],
        "topic string, payload binary",
    )
    routed_df = route(messages)
    rejected_row = ("bad_order", None, None, None)
    actual = collect_rows(routed_df, "reason", "user_id", "chunk_order", "chunk_data")
    assert actual == [
        (None, "1.50", 0, "1e2"),
        (None, "1.5", 7, "0.10"),
        rejected_row,
        rejected_row,
    ]
    assert "Python" not in physical_plan(routed_df)


def test_parse_json_object_does_not_truncate_long_values(spark):
    text = F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), F.col("value")), F.lit('"}'))
    assert evaluate_expression(
        spark, F.length(parse_json_object(text, "a: string")["a"]), "int", [25_000_000]
    ) == [25_000_000]
