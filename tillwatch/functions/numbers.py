"""Numeric helpers for data in which null, NaN and infinity all represent missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_float(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places so that values differing by floating-point error compare equal.

    Unlike ``round``, this uses floating-point arithmetic and avoids allocating a decimal per row.
    """
    return rint(value * 10.0**decimals) / 10.0**decimals


def clip_to_unit(value: Column) -> Column:
    """Clip the value to [0, 1], preserving nulls."""
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)
