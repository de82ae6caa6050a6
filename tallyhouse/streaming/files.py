"""Watch the delivery folders and ingest each new CSV file exactly once into a landing table or a base table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ingest.load import LOAD_HISTORY_SCHEMA, load_daily_deliveries
from tallyhouse.schemas import BIGINT, FEEDS, STRING, Feed, build_schema
from tallyhouse.sources.deliveries import (
    CSV,
    delivery_folder_glob,
    delivery_file_name,
    extract_drop_date,
    find_deliveries,
    read_records,
)
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.location import Location
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Batch, make_append_change, start_job

_FILE_SCHEMA = build_schema(file_name=STRING)
_REPORT_SCHEMA = build_schema(LOAD_HISTORY_SCHEMA, refusal=STRING, stream_batch=BIGINT)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def landing_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(
        f"live/landed_{feed.name}", build_schema(_FILE_SCHEMA, feed.schema)
    )


def malformed_table(warehouse: Warehouse, feed: Feed) -> Table:
    schema = build_schema(_FILE_SCHEMA, line=STRING, reason=STRING, bad_column=STRING)
    return warehouse.table(f"quarantine/malformed_{feed.name}", schema)


def _files_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(f"audit/files_{feed.name}", _FILE_SCHEMA)


def watch_deliveries(
    warehouse: Warehouse, root: Location, every: str | None = None
) -> list[StreamingQuery]:
    """Start one landing stream per feed over the delivery folders under `root`."""
    return [start_landing_stream(warehouse, root, feed, every) for feed in FEEDS]


def start_landing_stream(
    warehouse: Warehouse, root: Location, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Append well-formed records from new files to the feed's landing table, and quarantine malformed ones."""
    landing = landing_table(warehouse, feed)
    quarantine = malformed_table(warehouse, feed)
    file_log = _files_table(warehouse, feed)
    records_df = read_records(
        warehouse.spark.readStream, feed, CSV, _feed_file_glob(root, feed)
    )
    # A file with no records produces no rows, so also stream the file names.
    stream_df = records_df.unionByName(
        _stream_file_names(root, feed), allowMissingColumns=True
    )

    def process_batch(batch: Batch) -> None:
        batch_df = batch.rows.persist()
        try:
            batch.apply(
                make_append_change(
                    landing, batch_df.filter("line IS NOT NULL AND reason IS NULL")
                ),
                make_append_change(quarantine, batch_df.filter("reason IS NOT NULL")),
                make_append_change(file_log, batch_df.filter("line IS NULL")),
            )
        finally:
            batch_df.unpersist()

    return start_job(
        f"new_{feed.name}_files", stream_df, warehouse, process_batch, every
    )


def merge_deliveries(
    warehouse: Warehouse, root: Location, every: str | None = None
) -> list[StreamingQuery]:
    """Start one stream per feed that merges the files under `root` into the feed's base table."""
    return [start_merge_stream(warehouse, root, feed, every) for feed in FEEDS]


def start_merge_stream(
    warehouse: Warehouse, root: Location, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Load each delivery that has a new file, oldest first, upserting only new and modified records.

    Uses the transactions of `ingest.load`, so replaying a batch after a restart is idempotent. The outcome of each
    delivery, including rejections, is recorded and available through `read_merge_reports`.
    """
    reports = _reports_table(warehouse, feed)

    def process_batch(batch: Batch) -> None:
        drop_dates = sorted(
            day
            for (day,) in batch.rows.select(extract_drop_date("file_name"))
            .dropna()
            .distinct()
            .collect()
        )
        deliveries = [
            delivery
            for day in drop_dates
            for delivery in find_deliveries(root, feed, CSV, day)
        ]
        results = load_daily_deliveries(warehouse, deliveries, changed_only=True)
        batch_fields = {
            "feed": feed.name,
            "file_format": CSV,
            "stream_batch": batch.number,
        }
        rows = (
            {"drop_date": day, **batch_fields, **vars(result)}
            for day, result in results.items()
        )
        batch.apply(
            make_append_change(
                reports,
                create_report_df(warehouse.spark, rows, _REPORT_SCHEMA).coalesce(1),
            )
        )

    return start_job(
        f"merge_{feed.name}_files",
        _stream_file_names(root, feed),
        warehouse,
        process_batch,
        every,
    )


def read_merge_reports(warehouse: Warehouse) -> DataFrame:
    """Return the latest report for each delivery: its inserted, updated and unchanged row counts, or its error."""
    reports_df = reduce(
        DataFrame.unionByName,
        (_reports_table(warehouse, feed).read() for feed in FEEDS),
    )
    latest = max_by(struct(*_REPORT_SCHEMA.names), "stream_batch").alias("latest")
    return reports_df.groupBy("feed", "drop_date").agg(latest).select("latest.*")


def describe_rejected_deliveries(warehouse: Warehouse) -> list[str]:
    """Return an alert message for each delivery with files that the streams could not load."""
    rejected_reports = (
        read_merge_reports(warehouse).filter("refusal IS NOT NULL").collect()
    )
    return [
        f"{report.feed} of {report.drop_date} {report.refusal}"
        for report in rejected_reports
    ]


def _reports_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(f"audit/merged_{feed.name}", _REPORT_SCHEMA)


def _feed_file_glob(root: Location, feed: Feed) -> str:
    return f"{root}/{delivery_folder_glob(feed)}/*.{CSV}"


def _stream_file_names(root: Location, feed: Feed) -> DataFrame:
    """Stream the `file_name` of every new file without reading its contents."""
    files_df = (
        root.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(_feed_file_glob(root, feed))
    )
    return files_df.select(delivery_file_name("_metadata.file_path").alias("file_name"))


def read_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return one row per ingested file, with its loaded and rejected record counts and key statistics."""

    def read_audit_rows(feed: Feed) -> DataFrame:
        loaded_df = (
            landing_table(warehouse, feed)
            .read()
            .selectExpr("file_name", "1 AS loaded", f"{feed.key} AS key")
        )
        rejected_df = (
            malformed_table(warehouse, feed)
            .read()
            .selectExpr("file_name", "1 AS rejected")
        )
        return (
            loaded_df.unionByName(rejected_df, allowMissingColumns=True)
            .unionByName(_files_table(warehouse, feed).read(), allowMissingColumns=True)
            .withColumn("feed", lit(feed.name))
        )

    return (
        reduce(DataFrame.unionByName, map(read_audit_rows, FEEDS))
        .groupBy("file_name", "feed")
        .agg(
            extract_drop_date("file_name").alias("drop_date"),
            count("loaded").alias("loaded"),
            count("rejected").alias("rejected"),
            (count("loaded") - count("key")).alias("null_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
