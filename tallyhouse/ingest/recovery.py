"""Deduplicate and reload deliveries that were rolled back because of duplicate keys.

The last record for each key in a delivery is kept. Records are read from the archive because only it preserves their
original order. Rows written by a later day's load are never overwritten.
"""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallyhouse.ingest import load
from tallyhouse.operators.joins import skew_join, having_key
from tallyhouse.operators.merge import draft_upsert
from tallyhouse.schemas import BIGINT, DATE, STRING, Feed, build_schema
from tallyhouse.sources.archive import filter_record_lines
from tallyhouse.sources.deliveries import CSV, Delivery
from tallyhouse.sources.records import parse_csv
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)
from tallyhouse.sources.table import Table, commit_atomically
from tallyhouse.sources.warehouse import Warehouse

_ACTION_SCHEMA = build_schema(
    line_id=BIGINT, file_format=STRING, drop_date=DATE, key_value=BIGINT, action=STRING
)


def recover_feed(warehouse: Warehouse, feed: Feed, archive_df: DataFrame) -> None:
    """Retry a feed's rolled-back CSV deliveries, oldest first, from its lines in `archive_df`.

    Each retry is one transaction, which also marks the delivery as recovered. A delivery with no archived records
    stays rolled back. Raises `DeliveryRefusedError` if a later day's `changed_only` load skipped matched rows.
    """
    table = warehouse.base(feed)
    for (file_format, day), result in sorted(load.get_finished_loads(table).items()):
        if file_format == CSV and result.status == load.ROLLED_BACK:
            if load.has_untracked_newer_rows(load.get_loads_after(table, day)):
                raise load.DeliveryRefusedError(
                    f"{feed.name} of {day} could overwrite rows that a later day confirmed"
                )
            _retry_delivery(
                warehouse,
                Delivery(feed, CSV, day),
                result,
                archive_df.filter(col("drop_date") == day),
            )


def read_recovered_records(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return each record of the recovered deliveries with its action and its key's current row count and batch id."""
    actions_df = _actions_table(warehouse, feed).read()
    keys_df = actions_df.select(col("key_value").alias(feed.key)).dropna()
    target_stats_df = (
        having_key(warehouse.base(feed).near(keys_df).candidates(keys_df), keys_df)
        .groupBy(col(feed.key).alias("key_value"))
        .agg(
            count("*").alias("stored_rows"), F.max("batch_id").alias("stored_batch_id")
        )
    )
    feed_actions_df = actions_df.select(
        "line_id", lit(feed.name).alias("feed"), "drop_date", "key_value", "action"
    )
    return skew_join(feed_actions_df, target_stats_df, "key_value", "left")


def _actions_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(f"audit/recovered_{feed.name}", _ACTION_SCHEMA)


def _retry_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    previous_result: load.LoadResult,
    lines_df: DataFrame,
) -> None:
    feed = delivery.feed
    table = warehouse.base(delivery.feed)
    batch_id = f"retry-{delivery.drop_date}"
    with create_scratch_folder(warehouse.spark, "recovery") as scratch_dir:
        source_df = parse_csv(filter_record_lines(lines_df), feed).filter(
            "reason IS NULL"
        )
        position = struct("file_name", "line_no", "line_id").alias("place")
        source_df = materialize(
            source_df.select("line_id", position, *feed.columns), "records", scratch_dir
        )
        counts = struct(count("*"), count_if(col("action") == "inserted"))
        actions_df = _with_recovery_actions(source_df, table, delivery)
        actions_df, (record_count, inserted_count) = materialize_with_metric(
            actions_df, "actions", counts, scratch_dir
        )
        if not record_count:
            return

        is_upsert = col("action").isin("inserted", "updated")
        upserts_df = actions_df.filter(is_upsert).select(
            *feed.columns, lit(batch_id).alias("batch_id")
        )
        matches, staged_merge = draft_upsert(table, upserts_df)
        metrics = {
            "table_rows": staged_merge.row_count,
            "inserted": inserted_count,
            "updated": matches.overwritten_rows,
        }
        result = replace(
            previous_result,
            status=load.RECOVERED,
            batch_id=batch_id,
            changed_only=False,
            **metrics,
        )
        audit_dfs = {
            load.unapplied_table(warehouse, feed): actions_df.filter(
                ~is_upsert
            ).withColumnRenamed("action", "reason"),
            _actions_table(warehouse, feed): actions_df.withColumnRenamed(
                feed.key, "key_value"
            ),
        }
        staged_audits = [
            load.stage_audit_rows(audit_table, delivery, batch_id, df)
            for audit_table, df in audit_dfs.items()
        ]
        commit_atomically(
            [staged_merge.noting({delivery.label: asdict(result)}), *staged_audits]
        )


def _with_recovery_actions(
    source_df: DataFrame, table: Table, delivery: Delivery
) -> DataFrame:
    key = delivery.feed.key
    keys_df = source_df.select(key).dropna()
    newer_batch_ids = [
        result.batch_id for result in load.get_loads_after(table, delivery.drop_date)
    ]
    is_newer = col("batch_id").isin(newer_batch_ids).eqNullSafe(True)
    target_df = having_key(table.near(keys_df).candidates(keys_df), keys_df).select(
        key, is_newer.alias("is_newer")
    )
    # `is_newer` is null for keys that are not in the target table.
    key_states_df = (
        source_df.select(key, "place")
        .unionByName(target_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("place").alias("last_place"), F.max("is_newer").alias("is_newer"))
    )
    action = (
        when(col("place") < col("last_place"), "dropped")
        .when(col("is_newer"), "superseded")
        .when(~col("is_newer"), "updated")
        .otherwise("inserted")
    )
    return skew_join(source_df, key_states_df, key, "left").select(
        "line_id", *delivery.feed.columns, action.alias("action")
    )
