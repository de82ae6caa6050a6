"""Pipeline health reports: run status, model freshness, failure streaks and batch lineage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import hours_between, month_start, utc_date
from tallyhouse.functions.numbers import safe_divide, sum_or_zero
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import in_order, lowest
from tallyhouse.runlog.entries import (
    FAILED,
    SKIPPED,
    SUCCEEDED,
    WARNED,
    has_status,
    is_model,
)

# Ordered by precedence: a model or test logged multiple times in a run gets the first outcome matching any entry.
_OUTCOMES = {
    "failed": FAILED,
    "warned": WARNED,
    "succeeded": SUCCEEDED,
    "skipped": SKIPPED,
}

_ROW_COUNT_COLUMNS = {
    "shop_orders": "order_rows",
    "shop_order_items": "item_rows",
    "shop_customers": "customer_rows",
    "shop_products": "product_rows",
}


def _node_outcomes(run_log: DataFrame) -> DataFrame:
    """Return one row per run and node (model or test), with `outcome` as its position in `_OUTCOMES`."""
    outcome_ranks = (
        when(has_status(*statuses), rank)
        for rank, statuses in enumerate(_OUTCOMES.values())
    )
    return run_log.groupBy("batch_id", "model_name").agg(
        F.min(coalesce(*outcome_ranks)).alias("outcome"),
        F.max("execution_date").alias("logged_at"),
    )


def _outcome_counts() -> list[Column]:
    counts = (
        count_if(col("outcome") == rank).alias(name)
        for rank, name in enumerate(_OUTCOMES)
    )
    return [*counts, count_if(isnull("outcome")).alias("other")]


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Count each run's models and tests by outcome, and derive an overall status of `failed`, `warned` or `ok`."""
    run_status = (
        when(col("failed") > 0, "failed")
        .when(col("warned") > 0, "warned")
        .otherwise("ok")
    )
    return (
        _node_outcomes(run_log)
        .groupBy("batch_id")
        .agg(
            F.max("logged_at").alias("logged_at"),
            count("*").alias("nodes"),
            *_outcome_counts(),
        )
        .withColumn("run_status", run_status)
    )


def monthly_reliability(run_log: DataFrame) -> DataFrame:
    """Count runs by outcome per node and UTC month, with a failure rate that excludes skipped and unknown outcomes."""
    return (
        _node_outcomes(run_log)
        .groupBy("model_name", month_start(utc_date("logged_at")).alias("month"))
        .agg(count("*").alias("runs"), *_outcome_counts())
        .withColumn(
            "failure_rate", safe_divide("failed", expr("failed + warned + succeeded"))
        )
    )


def compute_freshness(
    run_log: DataFrame, now: datetime, max_age_hours: float = 24
) -> DataFrame:
    """Compute the hours and run count since each model's last successful build as of `now`, and flag stale models."""
    runs = run_log.filter(is_model() & (col("execution_date") <= now))
    latest_runs = runs.groupBy("model_name").agg(
        F.max("execution_date").alias("last_run"),
        F.max(when(has_status("success"), col("execution_date"))).alias("last_success"),
    )
    is_after_last_success = isnull("last_success") | (
        col("execution_date") > col("last_success")
    )
    return (
        skew_join(runs, latest_runs, "model_name")
        .groupBy(
            *latest_runs.columns,
            hours_between("last_success", lit(now)).alias("age_hours"),
        )
        .agg(
            count_distinct(when(is_after_last_success, col("batch_id"))).alias(
                "runs_since_success"
            )
        )
        .withColumn(
            "is_stale", isnull("age_hours") | (col("age_hours") > max_age_hours)
        )
    )


def find_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures for each model or test, with recovery times. Skipped runs are ignored."""
    attempts = (
        run_log.filter(has_status(*FAILED, *WARNED, *SUCCEEDED))
        .groupBy("model_name", "batch_id")
        .agg(
            F.min("execution_date").alias("time"),
            bool_or(has_status(*FAILED)).alias("failed"),
        )
    )
    attempt_key = struct("time", "batch_id")
    # Failures belong to the same streak if and only if they share the same next non-failing attempt.
    return (
        in_order(
            attempts, ["model_name"], ["time", "batch_id"], at_most=run_log.count()
        )
        .fold(later={"recovery": lowest(when(~col("failed"), attempt_key))})
        .rows.filter("failed")
        .groupBy("model_name", "recovery")
        .agg(
            F.min(attempt_key).alias("first"),
            F.max("time").alias("last_failed_at"),
            count("*").alias("failed_runs"),
        )
        .select(
            "model_name",
            col("first.batch_id").alias("first_batch_id"),
            col("first.time").alias("started_at"),
            "last_failed_at",
            "failed_runs",
            col("recovery.time").alias("recovered_at"),
            hours_between("first.time", "recovery.time").alias("hours_to_recover"),
        )
    )


def batch_lineage(
    base_tables: Mapping[str, DataFrame], run_log: DataFrame
) -> DataFrame:
    """Count the base table rows last written by each batch and summarize the batch's log entries."""
    row_counts = [
        base_tables[table].groupBy("batch_id").agg(count("*").alias(name))
        for table, name in _ROW_COUNT_COLUMNS.items()
    ]
    log_summary = run_log.groupBy("batch_id").agg(
        count("*").alias("log_rows"),
        count_if(has_status(*FAILED)).alias("failed_log_rows"),
        F.max("execution_date").alias("logged_at"),
    )
    count_columns = [*_ROW_COUNT_COLUMNS.values(), "log_rows", "failed_log_rows"]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            row_counts,
            log_summary,
        )
        .groupBy("batch_id")
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_columns),
            F.max("logged_at").alias("logged_at"),
        )
    )
