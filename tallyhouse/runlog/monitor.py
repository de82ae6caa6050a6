"""Summarize a tallyhouse run using only the run log and the lineage it recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, substring_index

from tallyhouse.runlog.entries import PROJECT, RULE_SEPARATOR, has_status, is_model
from tallyhouse.runlog.health import summarize_runs
from tallyhouse.runlog.lineage import chains, find_descendants
from tallyhouse.sources.scratch import materialize

_RULE_COUNT_STATUSES = {
    "rules_passed": "pass",
    "rules_warned": "warn",
    "rules_failed": "fail",
    "rules_skipped": "skipped",
}


def run_overview(run_log: DataFrame, refs: DataFrame, batch_id: str) -> DataFrame:
    """Return each model's status, rule counts by outcome, downstream model counts and critical path duration.

    If a restarted run logged a node more than once, the latest entry is used.
    """
    batch_log = run_log.filter(
        (col("batch_id") == batch_id) & col("unique_id").contains(f".{PROJECT}.")
    )
    latest_entry = max_by(struct(*batch_log.columns), "execution_date").alias("last")
    entries = materialize(
        batch_log.groupBy("unique_id").agg(latest_entry).select("last.*"), "run-entries"
    )
    models = entries.filter(is_model()).select("model_name", "status")

    rule_counts = (
        entries.filter(col("unique_id").startswith("test."))
        .groupBy(substring_index("model_name", RULE_SEPARATOR, 1).alias("model_name"))
        .agg(
            *(
                count_if(has_status(status)).alias(name)
                for name, status in _RULE_COUNT_STATUSES.items()
            )
        )
    )
    downstream_counts = (
        find_descendants(refs)
        .join(models.withColumnRenamed("model_name", "target"), "target", "left")
        .groupBy("model_name")
        .agg(
            count("*").alias("downstream_models"),
            count_if(has_status("skipped")).alias("skipped_downstream"),
        )
    )
    path_aggs = (
        F.max(name).alias(name) for name in ("depth", "seconds", "path_seconds")
    )
    return (
        models.join(rule_counts, "model_name", "left")
        .join(downstream_counts, "model_name", "left")
        .join(chains(entries, refs).groupBy("model_name").agg(*path_aggs), "model_name")
        .fillna(0)
        .withColumn("run_status", summarize_runs(entries).select("run_status").scalar())
        .withColumnRenamed("model_name", "model")
    )
