"""Exact arithmetic and strict number parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_sum(values: Column) -> Column:
    """Sum integers exactly as decimals, since a very active user's total microseconds can overflow 64 bits."""
    return F.sum(values.cast("decimal(19,0)"))


def divide_and_round(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive integer, rounding to the nearest integer with ties away from zero.

    Decimal division would round to a fixed scale first, causing double rounding. Returns null if the divisor is 0.
    """
    divisor = F.nullif(F.lit(divisor).cast("bigint"), F.lit(0))
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.call_function("div", dividend * 2 + rounding_offset, divisor * 2)


def hundredths_to_decimal(hundredths: Column) -> Column:
    """Convert an integer number of hundredths to ``decimal(10,2)``."""
    return (hundredths.cast("decimal(10,0)") * Decimal("0.01")).cast("decimal(10,2)")


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace as a 32-bit int, or return null."""
    return F.when(text.rlike(r"^\s*+[+-]?\d++\s*+\z"), text).try_cast("int")
