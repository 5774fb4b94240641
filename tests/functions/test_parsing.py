import re
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skerry.functions.dates import epoch_microseconds, utc_date, years_since
from skerry.functions.numbers import is_finite, divide_money
from skerry.functions.parsing import (
    parse_hour,
    format_date_parts,
    parse_double,
    parse_flag_sql,
)
from tests.support import evaluate_expression


def test_parse_double_accepts_only_plain_decimals(spark):
    prefixes = [
        "".join(chars)
        for length in range(4)
        for chars in product(" \t+-.07eEdx,N", repeat=length)
    ]
    texts = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("", ".00", ".00 ", ".00\n")
    ]
    expected = [
        float(text) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text) else None
        for text in texts
    ]
    assert (
        evaluate_expression(spark, parse_double("value"), "string", texts) == expected
    )


def test_parse_double_strict_allows_blanks_and_raises_on_invalid_input(spark):
    strict_expr = parse_double("value", strict=True)
    assert evaluate_expression(
        spark, strict_expr, "string", ["-3.00", "", "  ", None]
    ) == [-3.0, None, None, None]
    with pytest.raises(PySparkException, match="not a number: x.00"):
        evaluate_expression(spark, strict_expr, "string", ["x.00"])


def test_parse_flag_requires_exact_match(spark):
    flags = evaluate_expression(
        spark,
        F.expr(parse_flag_sql("value")),
        "string",
        ["1.00", "1", "0.00", " 1.00", "", None],
    )
    assert flags == [True, False, False, False, False, False]


def test_parse_hour(spark):
    cases = {
        "0005": 0,
        "5": 0,
        "930": 9,
        "2359": 23,
        "2400": 0,
        "2401": None,
        "0960": None,
        "-1": None,
        None: None,
    }
    assert evaluate_expression(
        spark, parse_hour(F.col("value")), "string", cases
    ) == list(cases.values())


def test_format_date_parts_pads_without_truncating_or_validating_ranges(spark):
    cases = {
        ("2015", "1", " 07 "): "2015-01-07",
        ("15", "13", "123"): "15-13-123",
        ("", "1", "1"): None,
        ("2015", "+1", "1"): None,
        ("2015", "1", None): None,
    }
    date_expr = format_date_parts(*(F.col("value")[i] for i in range(3)))
    assert evaluate_expression(spark, date_expr, "array<string>", cases) == list(
        cases.values()
    )


def test_years_since_counts_calendar_years_and_defaults_to_today(spark):
    years = years_since(F.col("value"), date(2021, 1, 1))
    assert evaluate_expression(spark, years, "date", [date(2020, 12, 31), None]) == [
        1,
        None,
    ]
    assert spark.range(1).select(years_since(F.current_date())).first()[0] == 0


def test_timestamp_conversions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2016, 3, 13, 2, 30, 0, 7)
    expected = round(dst_gap_time.replace(tzinfo=timezone.utc).timestamp() * 1e6)
    assert evaluate_expression(
        spark, epoch_microseconds(F.col("value")), "timestamp_ntz", [dst_gap_time]
    ) == [expected]
    midnight = datetime(2016, 3, 1, tzinfo=timezone.utc)
    assert evaluate_expression(
        spark, utc_date(F.col("value")), "timestamp", [midnight]
    ) == [date(2016, 3, 1)]


def test_divide_money_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (201, 200): "1.01",
        (49_999_999, 10**10): "0.00",
        (5, 0): None,
    }
    actual = evaluate_expression(
        spark,
        divide_money(F.col("value")[0], F.col("value")[1]),
        "array<bigint>",
        cases,
    )
    assert actual == [text and Decimal(text) for text in cases.values()]


def test_is_finite(spark):
    numbers = [-1e308, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(spark, is_finite(F.col("value")), "double", numbers) == [
        True,
        False,
        False,
        False,
        False,
    ]
