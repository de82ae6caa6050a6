"""Reports on the run log in `data_dir`."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runlog import durations, health, lineage
from tallyhouse.runlog.documents import log_documents, parse_documents
from tallyhouse.schemas import RUN_LOG_SCHEMA
from tallyhouse.settings import DEFAULT_AS_OF
from tallyhouse.sources.inputs import read_base_tables, read_input
from tallyhouse.sources.warehouse import Warehouse


def log_run_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one row per model or test in each result document to the run log, and return the full log."""
    warehouse = Warehouse(spark, output_dir).adopt_run_log(data_dir)
    log_documents(warehouse, read_input(spark, data_dir, "run_results"))
    return warehouse.run_log.read().select(RUN_LOG_SCHEMA.names)


def unlogged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that cannot be logged because their document is missing, is unparsable or has no results."""
    parsed = parse_documents(read_input(spark, data_dir, "run_results"))
    return (
        parsed.groupBy("batch_id", "logged_at")
        .agg(F.max("problem").alias("problem"))
        .dropna()
    )


def runlog_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly run duration statistics for each model."""
    return durations.monthly_durations(read_input(spark, data_dir, "run_log"))


def runlog_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model runs that were much slower than earlier runs of the same model."""
    return durations.find_slow_runs(read_input(spark, data_dir, "run_log"))


def runlog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's success, failure, warning and skip counts, and its overall status."""
    return health.summarize_runs(read_input(spark, data_dir, "run_log"))


def runlog_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly failure, warning, success and skip counts for each model and test."""
    return health.monthly_reliability(read_input(spark, data_dir, "run_log"))


def runlog_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the age of each model's last successful build at 00:00 UTC on `as_of`, and flag stale models."""
    return health.compute_freshness(
        read_input(spark, data_dir, "run_log"), datetime.combine(as_of, time(), UTC)
    )


def runlog_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures for each model or test, with the time to recovery."""
    return health.find_failure_streaks(read_input(spark, data_dir, "run_log"))


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count base table rows by the batch that last wrote them, including failed and unlogged batches."""
    return health.batch_lineage(
        read_base_tables(spark, data_dir), read_input(spark, data_dir, "run_log")
    )


def run_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models downstream of each failed model, and how many were skipped in the same run."""
    return lineage.failure_impact(
        read_input(spark, data_dir, "run_log"),
        read_input(spark, data_dir, "model_refs"),
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's critical path duration, the lower bound on its runtime."""
    return lineage.critical_paths(
        read_input(spark, data_dir, "run_log"),
        read_input(spark, data_dir, "model_refs"),
    )
