"""NaN and infinity handling, rounding and IQR outlier detection."""

from __future__ import annotations

import math
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_number, isnan, lit, try_divide, when

IQR_MULTIPLIER = 1.5
MOMENTS = ("mean", "stddev", "skew", "kurtosis")

_Number = TypeVar("_Number", Column, float)


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def round_columns(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that rounds the named columns to one decimal, with ties away from zero.

    The low-order bits of a moment depend on summation order. They are rounded off first, so that a mean of
    exactly 60.75 is reported as 60.8 on every run.
    """
    return {
        name: F.round(F.round(name, 10) if name in MOMENTS else name, 1)
        for name in names
    }


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal, or 0 if ``total`` is 0.

    ``format_number`` rounds the double's exact binary value with ties to even, as Python's
    ``round`` does. ``bround`` would round its shortest decimal representation instead.
    """
    ratio = coalesce(try_divide(part, total), lit(0.0))
    return format_number(ratio * 100, 1).cast("double")


def fences(q1: _Number, q3: _Number) -> dict[str, _Number]:
    """Return ``lower_fence`` (Q1 - 1.5 * IQR) and ``upper_fence`` (Q3 + 1.5 * IQR)."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def is_outlier(number: Column, q1: Column, q3: Column) -> Column:
    """Check whether ``number`` is NaN or strictly outside the IQR fences. Never true if any argument is null."""
    # Handle equal quartiles separately, since the IQR is undefined when they are infinite.
    within_fences = when(q1 == q3, number == q1).otherwise(
        number.between(*fences(q1, q3).values())
    )
    # Check NaN explicitly: Parquet statistics exclude it, so a range filter alone would skip those rows.
    return ~within_fences | (isnan(number) & q1.isNotNull())
