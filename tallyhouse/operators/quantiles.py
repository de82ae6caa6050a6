"""Exact quantiles for groups of any size. Spark's `percentile` keeps all values of a group in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.ordered import in_order, total


def frequency_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value per group, with its `occurrences` and the row counts `below` and `above` it."""
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("occurrences"))
    occurrences = total(col("occurrences"))
    ordered = in_order(value_counts, keys, [value_col], at_most=df.count())
    return ordered.fold(
        earlier={"below": occurrences}, later={"above": occurrences}
    ).rows


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a `frequency_distribution` to the smallest value whose cumulative share is at least `probability`."""
    cumulative = col("below") + col("occurrences")
    meets_threshold = (
        cumulative * probability.denominator
        >= (cumulative + col("above")) * probability.numerator
    )
    return F.min(when(meets_threshold, col(value_col)))
