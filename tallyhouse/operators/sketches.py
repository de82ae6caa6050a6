"""Approximate aggregations in bounded memory, based on Spark's built-in sketch functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    when,
)

# Per-task sketches are merged in this many groups first, so that no single task merges all of them.
_MERGE_GROUPS = 256


def estimate_rolling_distinct(
    daily_df: DataFrame, date_col: str, sketch_col: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Estimate the distinct count (`estimate`) over each trailing `span`-day window from daily HyperLogLog sketches.

    Dates are split into blocks of the window size. Each window then consists of a suffix of one block and a prefix of
    the next, both of which are running unions. This takes two merges per day and window size, whatever the size.
    """
    days = daily_df.select(
        date_col,
        unix_date(date_col).alias("number"),
        sketch_col,
        explode(lit(list(window_sizes))).alias("span"),
    )
    window_starts = days.withColumns(
        {"number": expr("number - span + 1"), sketch_col: lit(None).cast("binary")}
    )
    block = Window.partitionBy("span", floor(col("number") / col("span")))
    prefix, suffix = (
        hll_union_agg(sketch_col, True).over(block.orderBy(direction("number")))
        for direction in (asc, desc)
    )
    has_suffix = count(sketch_col).over(block.orderBy(desc("number"))) > 0
    return (
        days.unionByName(window_starts)
        .select(
            date_col,
            "span",
            when(isnotnull(sketch_col), prefix).when(has_suffix, suffix).alias("part"),
        )
        .groupBy(date_col, "span")
        .agg(hll_sketch_estimate(hll_union_agg("part")).alias("estimate"))
    )


def heavy_hitters(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return the non-null values that make up at least `min_share` of the rows, with `estimated_rows` and `total_rows`.

    Estimates are off by at most `max_error` of all rows, so values up to twice that below `min_share` may also appear.
    """
    # The error of the frequent-items sketch is at most 3.5 / `num_counters` of the row count.
    num_counters = math.ceil(3.5 / max_error)
    cutoff = min_share - max_error
    return (
        df.filter(isnotnull(column))
        .groupBy(pmod(spark_partition_id(), _MERGE_GROUPS))
        .agg(
            expr(f"approx_top_k_accumulate({column}, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant, because a global merge fails in any task that receives no sketch.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            expr(f"inline(approx_top_k_estimate(sketch, {num_counters}))"), "total_rows"
        )
        .filter(col("count") >= col("total_rows") * cutoff)
        .select(
            col("item").alias(column),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
