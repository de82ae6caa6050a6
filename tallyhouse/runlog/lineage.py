"""Analyze runs using the model dependency graph. `refs` links each `model_name` to an upstream `parent_name`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.operators.graphs import shortest_paths
from tallyhouse.operators.joins import skew_join, having_key, anti_join
from tallyhouse.runlog.entries import has_status, is_model, is_timed
from tallyhouse.sources.scratch import materialize, materialize_with_metric


def _edges(refs: DataFrame) -> DataFrame:
    return refs.select(
        col("parent_name").alias("source"), col("model_name").alias("target")
    ).distinct()


def find_descendants(refs: DataFrame) -> DataFrame:
    """Pair each `model_name` with every other model downstream of it (`target`) and the shortest `distance` to it."""
    return (
        shortest_paths(_edges(refs))
        .filter("source <> target")
        .withColumnRenamed("source", "model_name")
    )


def failure_impact(run_log: DataFrame, refs: DataFrame) -> DataFrame:
    """For each model that errored in a run, count its downstream models and how many of them that run skipped."""
    descendants = find_descendants(refs)
    downstream_stats = descendants.groupBy("model_name").agg(
        count("*").alias("models"), F.max("distance").alias("depth")
    )

    failures = (
        run_log.filter(has_status("error")).select("batch_id", "model_name").distinct()
    )
    skipped_nodes = run_log.filter(has_status("skipped")).select(
        "batch_id", col("model_name").alias("target")
    )
    skip_counts = (
        having_key(skew_join(failures, descendants, "model_name"), skipped_nodes)
        .groupBy(failures.columns)
        .count()
    )
    return skew_join(
        failures.join(skip_counts, failures.columns, "left"),
        downstream_stats,
        "model_name",
        "left",
    ).select(
        *failures.columns,
        zero_if_null("models").alias("downstream_models"),
        zero_if_null("count").alias("skipped_models"),
        zero_if_null("depth").alias("max_distance"),
    )


def critical_paths(run_log: DataFrame, refs: DataFrame) -> DataFrame:
    """Compute each run's critical path duration, the lower bound on its runtime with unlimited parallelism."""
    # Cap at the run total, since floating-point summation order could otherwise make a path exceed it.
    critical_seconds = least(F.max("path_seconds"), F.sum("seconds"))
    return (
        chains(run_log, refs)
        .groupBy("batch_id")
        .agg(
            count("seconds").alias("models"),
            F.sum("seconds").alias("total_seconds"),
            critical_seconds.alias("critical_seconds"),
            safe_divide(F.sum("seconds"), critical_seconds).alias("max_speedup"),
        )
    )


def chains(run_log: DataFrame, refs: DataFrame) -> DataFrame:
    """Compute `path_seconds` for the slowest path of `depth` models ending at each model, per run and depth.

    Rows at depth 1 are the logged models, with `seconds` set to the duration of their longest attempt. Edges that
    are part of a cycle are ignored. Each additional depth takes one iteration.
    """
    seconds = when(
        is_timed() & (col("execution_time") > 0), col("execution_time")
    ).otherwise(0.0)
    durations = (
        run_log.filter(is_model())
        .groupBy("batch_id", "model_name")
        .agg(F.max(seconds).alias("seconds"))
    )
    durations = materialize(durations, "model-seconds")
    reversed_paths = shortest_paths(_edges(refs)).selectExpr(
        "target AS source", "source AS target"
    )
    acyclic_edges = materialize(
        anti_join(_edges(refs), reversed_paths), "acyclic-edges"
    )

    paths = frontier = durations.withColumns(
        {"path_seconds": col("seconds"), "depth": lit(1)}
    )
    remaining = True
    while remaining:
        next_frontier = (
            skew_join(
                frontier.withColumnRenamed("model_name", "source"),
                acyclic_edges,
                "source",
            )
            .groupBy(
                "batch_id",
                col("target").alias("model_name"),
                (col("depth") + 1).alias("depth"),
            )
            .agg(F.max("path_seconds").alias("before"))
            .join(durations, ["batch_id", "model_name"], "left")
            .select(
                "batch_id",
                "model_name",
                "depth",
                (col("before") + zero_if_null("seconds")).alias("path_seconds"),
            )
        )
        frontier, remaining = materialize_with_metric(
            next_frontier, "chains", count("*")
        )
        paths = paths.unionByName(frontier, allowMissingColumns=True)
    return paths
