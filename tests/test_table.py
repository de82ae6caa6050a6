from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.schemas import BIGINT, STRING, build_schema
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import ConcurrentCommitError
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedCrash,
    crash_at_commit,
    frame,
    ordered,
    collect_rows,
    spark_settings,
)

SCHEMA = build_schema(id=BIGINT, label=STRING)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("things", SCHEMA)
    table.replace(frame(spark, SCHEMA, [(1, "old")]))
    return table


def test_unwritten_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.table("declared", SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.table("undeclared").read()


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("label", lit("new")))
    assert collect_rows(table.read()) == [(1, "new")]
    assert collect_rows(snapshot_df) == [(1, "old")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "id", "if(id = 7, raise_error('bad row'), 'new') AS label"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_rows(table.read()) == [(1, "old")]


def test_rows_and_metadata_commit_atomically(spark, table):
    df = frame(spark, SCHEMA, [(2, "new")])
    with crash_at_commit(), pytest.raises(SimulatedCrash):
        table.append(df, {"loaded": True})
    assert (table.read().count(), table.note("loaded")) == (1, None)
    table.append(df, {"loaded": True})
    assert (table.read().count(), table.note("loaded")) == (2, True)


def test_second_concurrent_commit_is_rejected(spark, table):
    first_draft, second_draft = (
        table.draft(frame(spark, SCHEMA, [(1, label)])) for label in ("first", "second")
    )
    first_draft.commit()
    with pytest.raises(ConcurrentCommitError):
        second_draft.commit()
    second_draft.discard()
    assert collect_rows(table.read()) == [(1, "first")]


def test_append_once_is_idempotent(spark, table):
    for content in ("a", "a", "b"):
        table.append_once(frame(spark, SCHEMA, [(2, content)]), "batch", content)
    assert collect_rows(table.read()) == [(1, "old"), (2, "a"), (2, "b")]


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "a folder with spaces").table("things", SCHEMA)
    for rows in ([(1, "a"), (2, "a")], [(3, "a"), (None, "a")], [(5, "a")]):
        table.append(frame(spark, SCHEMA, rows).coalesce(1))
    files_before = set(table.read().inputFiles())

    updates_df = frame(spark, SCHEMA, [(1, "b"), (None, "b"), (9, "b")])
    with spark_settings(spark, LARGE_DATA_CONF):
        table.draft_for_keys(updates_df.select("id"), updates_df).commit()

    assert collect_rows(table.read()) == ordered(
        [(1, "b"), (2, "a"), (3, "a"), (None, "b"), (5, "a"), (9, "b")]
    )
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert not [path for path in table.version().paths if path.endswith(".parquet")]
    assert len(table.unused_folders()) == 2
    table.register("things")
    assert collect_rows(spark.newSession().table("things")) == collect_rows(
        table.read()
    )


def test_compaction_reduces_file_count_and_preserves_rows_and_metadata(spark, table):
    for row_id in (2, 3):
        table.append(frame(spark, SCHEMA, [(row_id, "new")]), {"last": row_id})
    table.compact()
    assert collect_rows(table.read(), "id") == [(1,), (2,), (3,)]
    assert (len(table.read().inputFiles()), table.note("last")) == (1, 3)


def test_sorted_compaction_range_partitions_files_and_splits_skewed_key(spark, table):
    table.replace(
        spark.range(3000)
        .selectExpr("if(id % 3 = 0, -1, id) AS id", "'a' AS label")
        .repartition(5)
    )
    rows_before = collect_rows(table.read())
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.compact(["id"])
    file_stats_df = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
    )
    ranges = sorted(collect_rows(file_stats_df, "low", "high"))
    assert all(high <= next_low for (_, high), (next_low, _) in pairwise(ranges))
    assert ranges.count((-1, -1)) > 1
    assert collect_rows(table.read()) == rows_before


def test_unused_folders_excludes_current_version_and_pending_writes(spark, table):
    (original_dir,) = table.folder.matches("data/*")
    table.append(frame(spark, SCHEMA, [(2, "new")]))
    assert table.unused_folders() == []
    table.compact()
    table.draft(table.read())
    assert len(table.unused_folders()) == 2 and original_dir in table.unused_folders()


def test_adopted_source_files_are_not_modified(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "source")
    frame(spark, SCHEMA, [(1, "old")]).write.parquet(source_path)
    table = warehouse.table("adopted", SCHEMA).adopt(source_path)
    table.replace(frame(spark, SCHEMA, [(1, "new")]))
    assert collect_rows(table.adopt(source_path).read()) == [(1, "new")]
    assert collect_rows(spark.read.parquet(source_path)) == [(1, "old")]
    with pytest.raises(FileNotFoundError):
        warehouse.table("mistyped", SCHEMA).adopt(f"{source_path}s")


def test_upsert_preserves_partition_column_of_adopted_source(
    spark, warehouse, tmp_path
):
    source_path = str(tmp_path / "source")
    frame(spark, SCHEMA, [(1, "a"), (2, "b")]).write.partitionBy("label").parquet(
        source_path
    )
    table = warehouse.table("adopted", SCHEMA).adopt(source_path)
    updates_df = frame(spark, SCHEMA, [(1, "c")])
    with spark_settings(spark, LARGE_DATA_CONF):
        table.draft_for_keys(updates_df.select("id"), updates_df).commit()
    assert collect_rows(table.read()) == [(1, "c"), (2, "b")]


def test_successive_upserts_exclude_replaced_files_and_keep_untouched_files(
    spark, table
):
    table.replace(spark.range(0, 3, numPartitions=3).selectExpr("id", "'old' AS label"))
    with spark_settings(spark, LARGE_DATA_CONF):
        for key in (0, 7, 1):
            updates_df = frame(spark, SCHEMA, [(key, "new")])
            table.draft_for_keys(updates_df.select("id"), updates_df).commit()
    assert collect_rows(table.read()) == [
        (0, "new"),
        (1, "new"),
        (2, "old"),
        (7, "new"),
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3
