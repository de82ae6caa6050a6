"""Group failed runs into incidents and produce one alert per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lag,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import MICROS_PER_HOUR, micros_between, period_index
from tallyhouse.operators.joins import skew_join
from tallyhouse.runlog.entries import FAILED, has_status
from tallyhouse.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    Batch,
    make_append_change,
    make_overwrite_change,
    start_job,
)

# A day and a half, so that failures in consecutive nightly runs count as one incident.
INCIDENT_GAP_HOURS = 36

_FAILURE_SCHEMA = build_schema(
    model_name=STRING, execution_date=TIMESTAMP, batch_id=STRING
)


def alerts_table(warehouse: Warehouse) -> Table:
    schema = build_schema(
        model_name=STRING,
        first_failed_at=TIMESTAMP,
        last_failed_at=TIMESTAMP,
        failed_runs=BIGINT,
    )
    return warehouse.table("live/run_alerts", schema)


def sessionize_failures(
    failures_df: DataFrame, quiet_hours: int = INCIDENT_GAP_HOURS
) -> DataFrame:
    """Group each model's failures into incidents separated by gaps of at least `quiet_hours`.

    Failures in the same fixed period of that length always belong to one incident. Only the periods need sorting,
    and their number is bounded by the time range, however often a model fails.
    """
    failures_df = failures_df.withColumn(
        "period", period_index("execution_date", quiet_hours)
    )
    time_bounds = [
        F.min("execution_date").alias("first_failed_at"),
        F.max("execution_date").alias("last_failed_at"),
    ]
    period_window = Window.partitionBy("model_name").orderBy("period")
    gap_micros = micros_between(
        lag("last_failed_at").over(period_window), "first_failed_at"
    )
    periods_df = (
        failures_df.groupBy("model_name", "period")
        .agg(*time_bounds)
        .withColumn("follows_quiet", gap_micros >= quiet_hours * MICROS_PER_HOUR)
        .select(
            "model_name",
            "period",
            count_if("follows_quiet").over(period_window).alias("incident"),
        )
    )
    return (
        skew_join(failures_df, periods_df, ["model_name", "period"])
        .groupBy("model_name", "incident")
        .agg(*time_bounds, count_distinct("batch_id").alias("failed_runs"))
        .drop("incident")
    )


def alert_on_failures(
    warehouse: Warehouse,
    log: DataFrame,
    quiet_hours: int = INCIDENT_GAP_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live/run_alerts` from the run log stream. A late row can merge two incidents into one.

    Each batch recomputes only the incidents that end after its earliest timestamp minus `quiet_hours`.
    """
    alerts = alerts_table(warehouse)
    failures = warehouse.table("state/run_failures", _FAILURE_SCHEMA)

    def process_batch(batch: Batch) -> None:
        batch_start_micros = batch.rows.agg(
            unix_micros(F.min("execution_date"))
        ).first()[0]
        if batch_start_micros is None:
            return
        is_open = (
            unix_micros("last_failed_at")
            > batch_start_micros - quiet_hours * MICROS_PER_HOUR
        )
        existing_df = alerts.read()
        open_start_micros = (
            existing_df.filter(is_open)
            .agg(unix_micros(F.min("first_failed_at")))
            .first()[0]
        )
        recompute_from = timestamp_micros(
            least(lit(batch_start_micros), lit(open_start_micros))
        )
        recent_df = (
            failures.read()
            .filter(col("execution_date") >= recompute_from)
            .unionByName(batch.rows)
        )
        updated_df = existing_df.filter(~is_open).unionByName(
            sessionize_failures(recent_df, quiet_hours).filter(is_open)
        )
        batch.apply(
            make_overwrite_change(alerts, updated_df),
            make_append_change(
                failures, batch.rows.sortWithinPartitions("execution_date")
            ),
        )

    return start_job(
        "run_alerts",
        log.filter(has_status(*FAILED)).select(_FAILURE_SCHEMA.names),
        warehouse,
        process_batch,
        every,
    )
