"""Monitor the landing tables for volume anomalies and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, isnull, lit, when

from tallyhouse.functions.dates import month_start, utc_date
from tallyhouse.functions.numbers import as_double, sum_or_zero
from tallyhouse.models.staging import COMPLETED
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.series import fill_calendar
from tallyhouse.operators.versions import deduplicate_keep_first
from tallyhouse.schemas import Feed

# A nightly export delivers an order on the day after it was placed.
ON_TIME_DAYS = 1


def compute_daily_volumes(
    landed_by_feed: Mapping[Feed, DataFrame],
    baseline_days: int = 7,
    tolerance: float = 2,
) -> DataFrame:
    """Count landed rows per feed and UTC day, from each feed's first day through the last day of any feed.

    A day is `silent` if it has no rows, and `low` or `high` if its count differs by more than a factor of `tolerance`
    from `usual_rows`, the average over the preceding `baseline_days` days.
    """
    arrival_dfs = (
        df.select(lit(feed.name).alias("feed"), "landed_at", col(feed.key).alias("key"))
        for feed, df in landed_by_feed.items()
    )
    daily_counts_df = (
        reduce(DataFrame.unionByName, arrival_dfs)
        .groupBy("feed", utc_date("landed_at").alias("landing_day"))
        .agg(
            count("*").alias("landed_rows"), count_if(isnull("key")).alias("null_keys")
        )
    )
    last_day = F.max("landing_day").over(Window.partitionBy())
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("landing_day")
        .rowsBetween(-baseline_days, -1)
    )
    volume = col("landed_rows")
    baseline = col("usual_rows")
    status = (
        when(volume == 0, "silent")
        .when(volume * tolerance < baseline, "low")
        .when(volume > baseline * tolerance, "high")
    )
    return (
        fill_calendar(
            daily_counts_df, "landing_day", "day", through=last_day, keys=["feed"]
        )
        .withColumn("usual_rows", avg(volume).over(baseline_window))
        .withColumn("verdict", status.otherwise("ok"))
    )


def summarize_late_arrivals(
    stored_orders_df: DataFrame, landed_orders_df: DataFrame
) -> DataFrame:
    """Summarize, per landing day, the arrival delay of new orders and the revenue they add to prior months."""
    orders_df = landed_orders_df.select(
        "order_id",
        "landed_at",
        "landing_id",
        "order_date",
        "order_status",
        "total_amount",
    )
    first_seen_df = deduplicate_keep_first(orders_df, "order_id").withColumn(
        "landing_day", utc_date("landed_at")
    )
    new_orders_df = anti_join(first_seen_df, stored_orders_df.select("order_id"))
    delay_days = datediff("landing_day", "order_date")
    is_restatement = (col("order_status") == COMPLETED) & (
        col("order_date") < month_start("landing_day")
    )
    return new_orders_df.groupBy("landing_day").agg(
        count("*").alias("new_orders"),
        count_if(delay_days.isNull()).alias("undated_orders"),
        count_if(delay_days > ON_TIME_DAYS).alias("late_orders"),
        avg(delay_days).alias("avg_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
        as_double(sum_or_zero(when(is_restatement, col("total_amount")))).alias(
            "closed_month_revenue"
        ),
    )
