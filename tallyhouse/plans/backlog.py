"""Backfill multiple days of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.ingest.load import default_batch_id, load_batches
from tallyhouse.schemas import BIGINT, DATE, FEEDS, STRING, build_schema
from tallyhouse.sources.deliveries import find_deliveries_for_day, find_deliveries
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.location import Location
from tallyhouse.sources.warehouse import Warehouse

LOAD_AUDIT_SCHEMA = build_schema(
    drop_date=DATE,
    feed=STRING,
    status=STRING,
    rejected=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    table_rows=BIGINT,
)


def load_backlog(warehouse: Warehouse, root: Location) -> DataFrame:
    """Load every day that has CSV files, oldest first and with one batch id per day, and return the audit rows.

    A rollback skips the remaining loads of that day, and the next day proceeds. Rolled-back and skipped loads are not
    retried here; see `ingest.recovery`. Each base table checkpoints its completed loads on commit, so an interrupted
    backfill resumes at the first incomplete load and produces the same audit rows, which are stored in `audit/loads`.
    """
    days = sorted(
        {
            delivery.drop_date
            for feed in FEEDS
            for delivery in find_deliveries(root, feed)
        }
    )
    results = load_batches(
        warehouse,
        {default_batch_id(day): find_deliveries_for_day(root, day) for day in days},
    )
    audit_rows = (
        {"drop_date": day, "feed": feed.name, **vars(result)}
        for day in days
        for feed, result in zip(FEEDS, results[default_batch_id(day)])
    )
    return warehouse.table("audit/loads").replace(
        create_report_df(warehouse.spark, audit_rows, LOAD_AUDIT_SCHEMA).coalesce(1)
    )
