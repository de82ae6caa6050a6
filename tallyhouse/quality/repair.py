"""Deduplicate base tables by key so that duplicates do not inflate mart metrics.

For each key, only the most recently loaded rows are candidates. If their values match, one is kept. If they conflict,
there is no way to choose the correct one, so none is kept. Every removed row is written to a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)

from tallyhouse.operators.joins import skew_join, having_key
from tallyhouse.schemas import FEEDS, STRING, Feed, build_schema
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)
from tallyhouse.sources.table import Table, commit_atomically
from tallyhouse.sources.warehouse import Warehouse


def removed_rows_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the quarantine table of full removed rows, each tagged `no_key`, `conflict`, `copy` or `outdated`."""
    schema = build_schema(feed.base_schema, reason=STRING, kept_batch_id=STRING)
    return warehouse.table(f"quarantine/removed_{feed.name}", schema)


def read_removed_rows(warehouse: Warehouse) -> DataFrame:
    """Return one record for each row that key repair removed from any base table."""

    def read_quarantine(feed: Feed) -> DataFrame:
        id_columns = lit(feed.base_table).alias("table_name"), col(feed.key).alias(
            "key_value"
        )
        return (
            removed_rows_table(warehouse, feed)
            .read()
            .select(*id_columns, "batch_id", "reason", "kept_batch_id")
        )

    return reduce(DataFrame.unionByName, map(read_quarantine, FEEDS))


def get_batch_load_times(run_log: DataFrame) -> DataFrame:
    """Return the latest log timestamp for each `batch_id` as `loaded_at`, in epoch microseconds."""
    return materialize(
        run_log.groupBy("batch_id").agg(
            unix_micros(F.max("execution_date")).alias("loaded_at")
        ),
        "loads",
    )


def repair_keys(warehouse: Warehouse, feed: Feed, load_times: DataFrame) -> None:
    """Atomically repair a table's keys and quarantine the removed rows. Batches not in `load_times` rank as oldest."""
    table, key = warehouse.base(feed), feed.key
    with create_scratch_folder(warehouse.spark, "repair") as scratch:
        invalid_keys, key_count = materialize_with_metric(
            _find_invalid_keys(table.read(), key), "keys", count("*"), scratch
        )
        if not key_count:
            return
        candidates = having_key(
            table.near(invalid_keys).rows, invalid_keys, nulls_match=True
        )
        candidates = skew_join(candidates, load_times, "batch_id", "left").withColumn(
            "row", monotonically_increasing_id()
        )
        classified = materialize(
            _add_removal_reason(materialize(candidates, "suspects", scratch), feed),
            "judged",
            scratch,
        )
        base_draft = table.draft_for_keys(
            invalid_keys, classified.filter("reason IS NULL")
        )
        quarantine_draft = removed_rows_table(warehouse, feed).draft_addition(
            classified.filter("reason IS NOT NULL")
        )
    if not _find_invalid_keys(base_draft.read(), key).isEmpty():
        raise RuntimeError(
            f"{feed.base_table} would still have null or repeated keys, and was left as it is"
        )
    commit_atomically([base_draft, quarantine_draft])


def _find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(isnull(key) | (col("count") > 1)).select(key)


def _add_removal_reason(candidates: DataFrame, feed: Feed) -> DataFrame:
    """Add a removal `reason`, which is null for rows to keep. Requires a unique ID in the `row` column."""
    values = struct(*feed.value_columns)
    # Take the max and min values among the most recently loaded rows. If they are equal, all of those rows match.
    latest_max = F.max(struct("loaded_at", values.alias("values"), "batch_id", "row"))
    latest_min = F.min(
        struct(isnull("loaded_at"), -col("loaded_at"), values.alias("values"))
    )
    survivors = candidates.groupBy(feed.key).agg(
        when(latest_max["values"] == latest_min["values"], latest_max).alias("kept")
    )
    reason = (
        when(isnull(feed.key), "no_key")
        .when(isnull("kept"), "conflict")
        .when(col("row") == col("kept.row"), None)
        .when(values == col("kept.values"), "copy")
        .otherwise("outdated")
    )
    joined = skew_join(candidates, survivors, feed.key, "left")
    return joined.select(
        *feed.base_schema.names,
        reason.alias("reason"),
        col("kept.batch_id").alias("kept_batch_id"),
    )
