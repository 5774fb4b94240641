"""Parse raw string columns into typed values.

The ``*_sql`` variants return SQL strings because persistent views can only be defined in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts also accept exponents, "NaN" and "1d", which are malformed values in a data file.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quoted(name: str) -> str:
    """Backtick-quote a column name to escape dots, spaces and reserved words."""
    return "`" + name.replace("`", "``") + "`"


def parse_double_sql(name: str, strict: bool = False) -> str:
    """Return a SQL expression that parses a string such as ``' -3.00 '`` as a double.

    Null and blank strings yield null. Malformed values also yield null, or fail the query if ``strict``.
    """
    column = quoted(name)
    # Fast path: the regex costs several times more than the cast, and nearly all values look like "-3.00".
    # That ending rules out an exponent or type suffix, and the two comparisons rule out leading
    # whitespace and a missing integer part, so for these values the cast alone is just as strict.
    fast_path = f"endswith({column}, '.00') AND {column} >= '-0' AND {column} <> '.00'"
    parse_expr = f"CASE WHEN ({fast_path}) OR {column} RLIKE r'{DECIMAL_PATTERN}' THEN TRY_CAST({column} AS DOUBLE) END"
    error_expr = f"CASE WHEN trim({column}) <> '' THEN raise_error(concat('not a number: ', {column})) END"
    return f"coalesce({parse_expr}, {error_expr})" if strict else parse_expr


def parse_double(name: str, strict: bool = False) -> Column:
    """Return :func:`parse_double_sql` as a column expression."""
    return F.expr(parse_double_sql(name, strict))


def parse_flag_sql(name: str) -> str:
    """Return SQL that parses a boolean flag: true for exactly ``'1.00'``, otherwise false, never null."""
    return f"({quoted(name)} <=> '1.00')"


def parse_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHmm time of one to four digits. ``2400`` yields 0; invalid times yield null."""
    value = hhmm.try_cast("int")
    is_valid = hhmm.rlike(r"\A[0-9]{1,4}\z") & (value <= 2400) & (value % 100 < 60)
    return F.when(is_valid, (value / 100).cast("int") % 24)


def format_date_parts(year: Column, month: Column, day: Column) -> Column:
    """Format three string columns as ``year-MM-dd``, or return null if any cannot be parsed.

    The result is not validated as a calendar date, so an invalid month stays visible.
    """
    return F.concat(
        F.nullif(year, F.lit("")),
        F.lit("-"),
        _pad_two_digits(month),
        F.lit("-"),
        _pad_two_digits(day),
    )


def _pad_two_digits(text: Column) -> Column:
    value = text.try_cast("int")
    padding = F.when(value < 10, "0").otherwise("")
    return F.when(
        text.rlike(r"\A *[0-9]{1,9} *\z"), F.concat(padding, value.cast("string"))
    )
