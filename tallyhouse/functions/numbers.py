"""Sums and ratios with explicit handling of nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)


def as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def decimal_amount(col_name: str) -> Column:
    """Cast a mart amount back to decimal so that offsetting amounts sum to exactly 0."""
    return col(col_name).cast("decimal(28, 4)")


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(as_double(numerator), as_double(denominator))


def share_or_zero(part: Column | str, total: Column | str) -> Column:
    """Return `part / total` if `total` is positive, otherwise 0."""
    return when(as_double(total) > 0, safe_divide(part, total)).otherwise(0.0)


def mean(value: Column | str) -> Column:
    """Return the unrounded mean of a decimal column. Spark's `avg` keeps only four digits beyond the input scale."""
    return safe_divide(F.sum(value), count(value))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two counts, rounded half up using integer arithmetic; 0 if the denominator is 0."""
    scale = 10**places
    scaled = call_function(
        "div", numerator.cast("long") * (2 * scale) + denominator, denominator * 2
    )
    return when(denominator > 0, scaled / scale).otherwise(0.0)
