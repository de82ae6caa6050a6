"""Joins structured so that adaptive query execution (AQE) can always split a hot key across many tasks.

Spark splits a skewed join partition only if both sides are read directly from a shuffle and, by default, only if no
downstream operator relies on the join's partitioning. The common pattern of joining rows to an aggregate on the same
key meets neither condition, and silently sends a hot key to one task. Small inputs are still broadcast according to
Spark's own size threshold.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

# Lets Spark add a shuffle after a skew-optimized join, so that joins without skew can avoid the extra shuffle.
FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# Above 2,000 partitions Spark reports average block sizes, which hide skew, unless this factor is set.
SKEWED_BLOCK_FACTOR = "spark.shuffle.accurateBlockSkewedFactor"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an equi-join that tolerates skewed keys in `left`, and for an inner join also in `right`.

    The result has the columns of `left`, followed by the non-key columns of `right`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Spark cannot split the left side of a {how} join")
    _warn_if_skew_factor_unset(left.sparkSession)
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in right_aliases.items()
        )
    )

    right = _hide_partitioning(right, keys).withColumnsRenamed(right_aliases)
    joined = (
        _hide_partitioning(left, keys)
        .join(right, condition, how)
        .drop(*right_aliases.values())
    )
    return (
        joined
        if left.sparkSession.conf.get(FORCE_SKEW_SPLIT) == "true"
        else _hide_partitioning(joined, keys)
    )


def _warn_if_skew_factor_unset(spark: SparkSession) -> None:
    """Warn if the skew factor is needed but unset. It is read at executor startup, so it cannot be set here."""
    if float(spark.conf.get(SKEWED_BLOCK_FACTOR, "-1")) > 0:
        return
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    if partitions > int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    ):
        advice = f"start the application with {SKEWED_BLOCK_FACTOR}=5"
        warnings.warn(
            f"With {partitions} shuffle partitions, joins may leave a hot key to one task; {advice}."
        )


def _hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap `keys` in a no-op expression that hides their partitioning from the planner without moving any data."""
    return df.withColumns({key: expr(f"greatest(`{key}`, `{key}`)") for key in keys})


def having_key(
    df: DataFrame, keys_df: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all of its columns (a left semi join)."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_semi", nulls_match)


def anti_join(
    df: DataFrame, keys_df: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `df` that have no match in `keys_df`."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_anti", nulls_match)


def right_skewed_left_join(
    left: DataFrame, right: DataFrame, key: str, right_keys: DataFrame | None = None
) -> DataFrame:
    """Perform a left join that tolerates skewed keys on the *right*, such as customers to their orders.

    Spark never splits the right side of a left join, so matched and unmatched rows are computed separately.
    `right_keys` is an optional DataFrame that has the same keys as `right` and is cheaper to read.
    """
    keys_df = (right if right_keys is None else right_keys).select(key).dropna()
    # Null-safe joins push no filter down into `left`, so both branches share one computation of it.
    matched = skew_join(left, right.filter(isnotnull(key)), key, nulls_match=True)
    return matched.unionByName(
        anti_join(left, keys_df, nulls_match=True), allowMissingColumns=True
    )


def range_join(
    left: DataFrame, right: DataFrame, key: str, range_col: str, max_distance: int
) -> DataFrame:
    """Join rows with the same `key` whose integer `range_col` values differ by at most `max_distance`.

    Values are bucketed into bins of width `2 * max_distance`. Each left row is compared only with the two bins that
    its range overlaps, instead of with every row of its key.
    """

    def bin_expr(offset: int) -> str:
        return f"{range_col} + {offset} - pmod({range_col} + {offset}, {2 * max(max_distance, 1)})"

    left_binned = left.withColumn(
        "_band",
        expr(
            f"explode(array_distinct(array({bin_expr(-max_distance)}, {bin_expr(max_distance)})))"
        ),
    )
    right_binned = right.withColumn("_band", expr(bin_expr(0))).withColumnRenamed(
        range_col, "_other"
    )
    pairs = skew_join(left_binned, right_binned, [key, "_band"])
    return pairs.filter(f"abs({range_col} - _other) <= {max_distance}").drop(
        "_band", "_other"
    )
