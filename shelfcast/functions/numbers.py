"""Numeric helpers that safely handle nulls, NaN and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities (Spark orders NaN above infinity), and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def round_to_units(value: Column) -> Column:
    """Round to the nearest whole number, with ties away from zero.

    Equivalent to ``round(value, 0)`` but avoids allocating a decimal per row. Adding 0 normalizes negative zero.
    """
    nearest = F.rint(value)
    return F.when(F.abs(value - nearest) == 0.5, value + F.signum(value) / 2).otherwise(
        nearest + 0.0
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type. Unlike ``fillna``, this leaves NaN unchanged."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: sum of the non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(value))


def positive_part(value: Column) -> Column:
    """Replace negative values and nulls with 0."""
    return F.greatest(value, F.lit(0.0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: whether there are multiple distinct non-null values. Exact, unlike comparing variance with 0."""
    return F.min(value) < F.max(value)


def format_thousands(value: Column) -> Column:
    """Round half to even and format as an integer with thousands separators, such as ``1,234,567``."""
    return F.format_number(F.rint(value) + 0.0, 0)


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
