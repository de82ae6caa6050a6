"""Comparing landed rows with what is stored: conflicts, real changes, and merging only those."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    split,
    struct,
    when,
)

from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.joins import having_key
from tallyhouse.operators.merge import SkipCondition, draft_upsert
from tallyhouse.operators.versions import deduplicate_keep_latest, latest_versions
from tallyhouse.schemas import Feed
from tallyhouse.sources.scratch import materialize, materialize_with_metric
from tallyhouse.sources.table import StagedCommit, Table

logger = logging.getLogger(__name__)


def find_ambiguous_updates(
    feed: Feed, stored: DataFrame, landed: DataFrame
) -> DataFrame:
    """The stored keys that landed more than once on one day, which a merge of that day would have to refuse."""
    repeated = (
        landed.filter(isnotnull(feed.key))
        .groupBy(utc_date("landed_at").alias("landing_day"), feed.key)
        .agg(
            count("*").alias("source_rows"),
            count_distinct(struct(*feed.value_columns)).alias("versions"),
        )
        .filter("source_rows > 1")
    )
    # Few keys repeat. Once their size is known, the stored keys can be filtered where they lie instead of shuffled.
    repeated = materialize(repeated, "repeated-keys")
    copies = (
        having_key(stored, repeated.select(feed.key))
        .groupBy(feed.key)
        .agg(count("*").alias("target_rows"))
    )
    return repeated.join(copies, feed.key).select(
        lit(feed.name).alias("feed"),
        "landing_day",
        col(feed.key).alias("key_value"),
        "source_rows",
        "versions",
        "target_rows",
    )


def detect_daily_changes(feed: Feed, stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Each day's last version of each record, if it is new or differs from the state before that day.

    That state is the record's version of its nearest earlier day, or else all its stored rows. `changed_columns`
    names the columns that differ from any of them.
    """
    key, values = feed.key, feed.value_columns

    # A value equals that of every stored row if it equals their lowest and their highest. In a struct, null is a
    # value like any other. So the stored rows of a key, however many, shrink to one before they are shuffled.
    extremes = (
        struct(*(pick(struct(name)).alias(name) for name in values)).alias(label)
        for label, pick in (("lowest", F.min), ("highest", F.max))
    )
    stored_states = having_key(stored, landed.select(key)).groupBy(key).agg(*extremes)

    def differs(name: str) -> Column:
        from_day_before = ~col(name).eqNullSafe(col("day_before")[name])
        from_stored = (struct(name) != col("lowest")[name]) | (
            struct(name) != col("highest")[name]
        )
        return when(isnotnull("day_before"), from_day_before).otherwise(from_stored)

    # After the reduction a key has one row per day, so its window is bounded by the calendar.
    day_before = lag(struct(*values)).over(
        Window.partitionBy(key).orderBy("landing_day")
    )
    is_known = isnotnull("day_before") | isnotnull("lowest")
    changed_columns = concat_ws(",", *(when(differs(name), name) for name in values))
    return (
        latest_versions(
            landed.withColumn("landing_day", utc_date("landed_at")), key, "landing_day"
        )
        .withColumn("day_before", day_before)
        .join(stored_states, key, "left")
        .select(
            "landing_day",
            *feed.columns,
            when(is_known, "update").otherwise("insert").alias("change_type"),
            when(is_known, changed_columns).alias("changed_columns"),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def count_changes_by_column(
    feed: Feed, stored: DataFrame, landed: DataFrame
) -> DataFrame:
    """Per landing day and column, how many known records changed in it."""
    column_name = explode(split("changed_columns", ",")).alias("column_name")
    changed = detect_daily_changes(feed, stored, landed).select(
        lit(feed.name).alias("feed"), "landing_day", column_name
    )
    return changed.groupBy(changed.columns).agg(count("*").alias("changed_records"))


@dataclass(frozen=True)
class MergeCounts:
    """The rows of a table after a merge, by what the merge did to them."""

    inserted: int
    updated: int
    unchanged: int


def merge_changes(
    table: Table, feed: Feed, landed: DataFrame, batch_id: str
) -> MergeCounts:
    """Merge the last landed version of each record, touching only the rows that it really changes.

    Unchanged rows keep their batch id. A batch is applied once; running it again returns the counts of that time.
    """
    label = f"changes/{batch_id}"
    if earlier := table.note(label):
        return MergeCounts(**earlier)

    latest = deduplicate_keep_latest(landed, feed.key).select(feed.columns)
    latest, record_count = materialize_with_metric(
        latest, "latest-versions", count("*")
    )
    matches, draft = draft_upsert(
        table,
        latest.withColumn("batch_id", lit(batch_id)),
        SkipCondition(feed.value_columns),
    )
    inserted = record_count - matches.matching_records
    updated = matches.overwritten_rows
    counts = MergeCounts(
        inserted, updated, unchanged=draft.row_count - inserted - updated
    )
    draft.commit({label: asdict(counts)})
    logger.info("Batch %s of %s: %s", batch_id, feed.name, counts)
    return counts


def stage_upsert(
    table: Table,
    feed: Feed,
    landed: DataFrame,
    batch_id: str,
    with_unkeyed: bool = True,
) -> tuple[DataFrame, StagedCommit | None]:
    """The last landed version of each record, and a draft in which it overwrites its stored rows or is inserted.

    `landed` is a whole landing table. The draft notes how far that had grown, so the same rows give no further draft
    and no records, and a row without a key is never inserted twice.
    """
    label = "landed" if with_unkeyed else "landed with keys"
    before = table.note(label)
    extent = landed.agg(count("*"), F.max("landing_id")).first()
    if not extent[0] or before == list(extent):
        return landed.select(feed.columns).limit(0), None
    latest = latest_versions(landed, feed.key)
    if with_unkeyed:
        unkeyed = landed.filter(isnull(feed.key))
        latest = latest.unionByName(
            unkeyed.filter(col("landing_id") > before[1]) if before else unkeyed
        )
    records = materialize(latest.select(feed.columns), "latest-versions")
    _, draft = draft_upsert(table, records.withColumn("batch_id", lit(batch_id)))
    return records, draft.noting({label: list(extent)})
