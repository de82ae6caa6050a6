"""Duration statistics and outlier detection for successful model runs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, min_by, sqrt, struct

from tallyhouse.functions.dates import month_index, month_start, utc_date
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import in_order, total
from tallyhouse.operators.quantiles import frequency_distribution, quantile
from tallyhouse.operators.series import lag_by_periods
from tallyhouse.runlog.entries import has_status, is_timed

# Durations are logged with microsecond precision; smaller differences are rounding error.
_RESOLUTION_SECONDS = 1e-6


def _filter_timed_successes(run_log: DataFrame) -> DataFrame:
    return run_log.filter(has_status("success") & is_timed())


def monthly_durations(run_log: DataFrame) -> DataFrame:
    """Compute run count, mean/min/max/exact p95 duration and month-over-month mean ratio per model and UTC month."""
    runs = _filter_timed_successes(run_log).withColumn(
        "month", month_start(utc_date("execution_date"))
    )
    monthly_stats = (
        frequency_distribution(runs, ["model_name", "month"], "execution_time")
        .groupBy("model_name", "month")
        .agg(
            F.sum("occurrences").alias("runs"),
            expr("sum(execution_time * occurrences) / sum(occurrences)").alias(
                "avg_seconds"
            ),
            F.min("execution_time").alias("min_seconds"),
            F.max("execution_time").alias("max_seconds"),
            quantile("execution_time", Fraction(95, 100)).alias("p95_seconds"),
        )
    )
    month_window = Window.partitionBy("model_name").orderBy(month_index("month"))
    return monthly_stats.withColumn(
        "avg_ratio",
        safe_divide("avg_seconds", lag_by_periods("avg_seconds", 1, month_window)),
    )


def find_slow_runs(
    run_log: DataFrame, num_stddevs: float = 3.0, min_history: int = 5
) -> DataFrame:
    """Find runs more than `num_stddevs` standard deviations slower than the mean of the model's earlier runs.

    The baseline excludes runs with the same timestamp, and later runs never change whether a run is flagged.
    """
    runs = _filter_timed_successes(run_log).select(
        "model_name", "batch_id", "execution_date", "execution_time"
    )
    # Shift durations by the model's first duration for numerical stability. With near-constant durations, computing
    # variance from raw sums of squares would suffer catastrophic cancellation and could produce false positives.
    first_durations = runs.groupBy("model_name").agg(
        min_by("execution_time", struct("execution_date", "execution_time")).alias(
            "origin"
        )
    )
    offset = col("execution_time") - col("origin")
    stats_by_timestamp = (
        skew_join(runs, first_durations, "model_name")
        .groupBy("model_name", "execution_date", "origin")
        .agg(
            count("*").alias("runs"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squares"),
            F.max("execution_time").alias("slowest"),
        )
    )
    running_totals = {
        f"earlier_{name}": total(col(name)) for name in ("runs", "offsets", "squares")
    }
    mean_offset = safe_divide("earlier_offsets", "earlier_runs")
    variance = greatest(
        safe_divide("earlier_squares", "earlier_runs") - mean_offset * mean_offset,
        lit(0.0),
    )
    threshold = (
        col("mean_seconds") + num_stddevs * col("stddev_seconds") + _RESOLUTION_SECONDS
    )
    outlier_timestamps = (
        in_order(
            stats_by_timestamp, ["model_name"], ["execution_date"], at_most=runs.count()
        )
        .fold(earlier=running_totals)
        .rows.withColumns(
            {
                "mean_seconds": col("origin") + mean_offset,
                "stddev_seconds": sqrt(variance),
            }
        )
        .filter((col("earlier_runs") >= min_history) & (col("slowest") > threshold))
        .select(
            "model_name",
            "execution_date",
            "earlier_runs",
            "mean_seconds",
            "stddev_seconds",
        )
    )
    return skew_join(runs, outlier_timestamps, ["model_name", "execution_date"]).filter(
        col("execution_time") > threshold
    )
