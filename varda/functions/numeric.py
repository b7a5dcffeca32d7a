"""Numeric column helpers: missing-value spellings, safe division, rounding, hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column) -> Column:
    """NaN and +/-Infinity become NULL; other values are unchanged."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (d == F.lit(float("inf"))) | (d == F.lit(float("-inf"))), F.lit(None)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL (ANSI mode raises on division by zero)."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(c, digits)


def hash_order(seed: int, *cols: Column | str) -> Column:
    """A 64-bit pseudo-random key that depends only on the seed and the given columns.

    Rows ordered by it (then by id) form a seeded shuffle that is the same whatever
    the partitioning or row order of the input.
    """
    return F.xxhash64(F.lit(int(seed)), *cols)
