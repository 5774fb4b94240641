"""Numeric helpers for safe division, finiteness checks and currency rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def decimal_sum(int_col: Column) -> Column:
    """Sum integers exactly as decimals to avoid 64-bit overflow."""
    return F.sum(int_col.cast("decimal(20,0)"))


def divide_money(total: Column, count: Column) -> Column:
    """Divide integer ``total`` by ``count``, rounding half away from zero to two decimals; null if count is 0.

    Decimal division rounds to six places first, and double rounding can be off by a cent.
    """
    divisor = F.nullif(count, F.lit(0)) * 2
    cents = F.call_function(
        "div", total * 200 + F.when(total < 0, -count).otherwise(count), divisor
    )
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)
