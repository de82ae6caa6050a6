"""Load deliveries into the base tables, one transaction per delivery.

A load parses its files once into a landing table, quarantines malformed records, validates the keys, and stages the
merged rows. The same commit records the load in the base table's metadata, so the data and its load status stay
consistent no matter where a job fails.

Late-arriving files are loaded on the next run, unless they duplicate a key in their delivery. A late record never
overwrites a row written by a later day's load; it is quarantined as superseded.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tallyhouse.concurrency import JobPool, run_concurrently
from tallyhouse.operators.joins import having_key
from tallyhouse.operators.merge import SkipCondition, draft_upsert
from tallyhouse.schemas import BIGINT, DATE, FEEDS, STRING, Feed, build_schema
from tallyhouse.sources.deliveries import CSV, JSON, Delivery, find_deliveries
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.location import Location
from tallyhouse.sources.table import StagedCommit, Table, fingerprint
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

COMMITTED = "committed"
ROLLED_BACK = "rolled_back"
SKIPPED = "skipped"
# Initially rolled back, then deduplicated and reloaded.
RECOVERED = "recovered"
# Has files that arrived or changed too late to be loaded safely. Previously loaded data is kept.
REFUSED = "refused"

_DELIVERY_SCHEMA = build_schema(file_format=STRING, drop_date=DATE)
_ADDITIVE_COUNT_FIELDS = ("rejected", "inserted", "updated", "unchanged")
_COUNT_FIELDS = ("files", *_ADDITIVE_COUNT_FIELDS, "ambiguous_keys", "table_rows")
LOAD_HISTORY_SCHEMA = build_schema(
    _DELIVERY_SCHEMA,
    feed=STRING,
    status=STRING,
    batch_id=STRING,
    **dict.fromkeys(_COUNT_FIELDS, BIGINT),
)


class DeliveryRefusedError(RuntimeError):
    """Raised when delivered records cannot be loaded without manual intervention."""


@dataclass(frozen=True)
class LoadResult:
    """The audit record of one delivery. `table_rows` is the table's row count after the load.

    `updated` counts overwritten target rows, and `unchanged` counts those that were matched but not modified.
    `listing` identifies the file manifest.
    """

    status: str
    batch_id: str
    table_rows: int
    rejected: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    ambiguous_keys: int = 0
    files: int = 0
    listing: str | None = None
    changed_only: bool = False
    refusal: str | None = None

    @property
    def is_loaded(self) -> bool:
        return self.status in (COMMITTED, RECOVERED)

    @property
    def problem(self) -> str | None:
        """An alert message describing the rollback or refusal, if any."""
        if self.status == ROLLED_BACK:
            return f"repeats {self.ambiguous_keys} stored key(s) and was rolled back"
        return self.refusal


def default_batch_id(drop_date: date) -> str:
    """Return the batch id to use when the run does not supply one."""
    return f"batch-{drop_date}"


def rejects_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the quarantine table for a feed's malformed records and their raw text."""
    schema = build_schema(
        _DELIVERY_SCHEMA,
        batch_id=STRING,
        file_name=STRING,
        line=STRING,
        reason=STRING,
        bad_column=STRING,
    )
    return warehouse.table(f"quarantine/rejected_{feed.name}", schema)


def conflicts_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the quarantine table for the duplicate keys that caused a feed's deliveries to roll back."""
    schema = build_schema(
        _DELIVERY_SCHEMA,
        batch_id=STRING,
        key_value=BIGINT,
        source_rows=BIGINT,
        target_rows=BIGINT,
    )
    return warehouse.table(f"quarantine/ambiguous_{feed.name}", schema)


def unapplied_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of valid records `superseded` by a later day or `dropped` as duplicates during recovery."""
    schema = build_schema(_DELIVERY_SCHEMA, feed.schema, batch_id=STRING, reason=STRING)
    return warehouse.table(f"quarantine/unapplied_{feed.name}", schema)


def get_finished_loads(table: Table) -> dict[tuple[str, date], LoadResult]:
    """Return the load results in a base table's metadata, keyed by file format and drop date."""
    entries = (
        (*label.split("/", 1), metadata)
        for label, metadata in table.version().notes.items()
        if "/" in label
    )
    return {
        (fmt, date.fromisoformat(day)): LoadResult(**metadata)
        for fmt, day, metadata in entries
        if fmt in (CSV, JSON)
    }


def get_loads_after(table: Table, drop_date: date) -> list[LoadResult]:
    """Return the results of loaded deliveries that are dated after `drop_date` and have at least one file."""
    finished_loads = get_finished_loads(table).items()
    return [
        result
        for (_, day), result in finished_loads
        if day > drop_date and result.is_loaded and result.files
    ]


def has_untracked_newer_rows(newer_loads: Iterable[LoadResult]) -> bool:
    """Return whether a `changed_only` load skipped matched rows, leaving them indistinguishable from older rows."""
    return any(result.changed_only and result.unchanged for result in newer_loads)


def read_load_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per loaded, rolled-back or skipped delivery, from the base tables' metadata."""
    rows = (
        {
            "feed": feed.name,
            "file_format": file_format,
            "drop_date": day,
            **vars(result),
        }
        for feed in FEEDS
        for (file_format, day), result in get_finished_loads(
            warehouse.base(feed)
        ).items()
    )
    return create_report_df(warehouse.spark, rows, LOAD_HISTORY_SCHEMA)


def raise_on_refusal(results: Iterable[LoadResult]) -> None:
    if messages := [
        f"{result.batch_id} {result.refusal}" for result in results if result.refusal
    ]:
        raise DeliveryRefusedError("; ".join(messages))


def load_feed(
    warehouse: Warehouse,
    root: Location,
    feed: Feed,
    file_format: str = CSV,
    changed_only: bool = False,
) -> dict[date, LoadResult]:
    """Load a feed's pending deliveries, oldest first. A rollback does not block later deliveries."""
    return load_daily_deliveries(
        warehouse, find_deliveries(root, feed, file_format), changed_only
    )


def load_daily_deliveries(
    warehouse: Warehouse, deliveries: Sequence[Delivery], changed_only: bool
) -> dict[date, LoadResult]:
    """Load one feed's deliveries in the given order, using the default batch id for each drop date."""
    batches = {
        default_batch_id(delivery.drop_date): [delivery] for delivery in deliveries
    }
    results = load_batches(warehouse, batches, changed_only=changed_only)
    return {
        delivery.drop_date: result
        for delivery, (result,) in zip(deliveries, results.values())
    }


def load_batches(
    warehouse: Warehouse,
    batches: Mapping[str, Sequence[Delivery]],
    retry: bool = False,
    changed_only: bool = False,
) -> dict[str, list[LoadResult]]:
    """Load batches in the given order. `batches` maps each batch id to deliveries from distinct feeds.

    A rollback skips the rest of its batch but does not block the next batch. Finished loads keep their result; with
    `retry`, those that did not commit are retried. With `changed_only`, a target row identical to its source record
    is not rewritten, so it keeps its batch id.
    """
    results = {}
    # Merges must run in order, but later deliveries can be parsed concurrently.
    with JobPool(warehouse.spark) as pool:
        landing_jobs = {
            batch_id: [
                pool.submit(
                    _DeliveryLoad(
                        warehouse, delivery, batch_id, retry, changed_only
                    ).land
                )
                for delivery in deliveries
            ]
            for batch_id, deliveries in batches.items()
        }
        for batch_id, jobs in landing_jobs.items():
            # The tables in a batch are independent, so merges run concurrently and only the commits are ordered.
            results[batch_id] = _commit_in_order(
                run_concurrently(
                    warehouse.spark, lambda job: job.result().merge(), jobs
                )
            )
    return results


def stage_audit_rows(
    table: Table, delivery: Delivery, batch_id: str, df: DataFrame, attempt_id: str = ""
) -> StagedCommit | None:
    """Stage a delivery's rows for a quarantine or audit table, replacing those from any previous attempt.

    Rows for late-arriving files are appended instead, once per `attempt_id`.
    """
    delivery_key = {
        "file_format": delivery.file_format,
        "drop_date": delivery.drop_date,
    }
    df = df.withColumns(
        {
            name: lit(value)
            for name, value in {**delivery_key, "batch_id": batch_id}.items()
        }
    )
    previous_attempt_id = table.note(delivery.label)
    if attempt_id and previous_attempt_id == attempt_id:
        return None
    if previous_attempt_id and not attempt_id:
        staged = table.draft_for_keys(
            create_report_df(table.spark, [delivery_key], _DELIVERY_SCHEMA), df
        )
    else:
        staged = table.draft_addition(df)
    return staged.noting({delivery.label: attempt_id or batch_id})


def _commit_in_order(loads: Sequence[_DeliveryLoad]) -> list[LoadResult]:
    results: list[LoadResult] = []
    for load in loads:
        results.append(
            load.finish(
                skip=any(result.status in (ROLLED_BACK, SKIPPED) for result in results)
            )
        )
    return results


class _DeliveryLoad:
    """Loads one delivery into a base table via `land`, `merge` and `finish`. Only `finish` commits changes."""

    def __init__(
        self,
        warehouse: Warehouse,
        delivery: Delivery,
        batch_id: str,
        retry: bool,
        changed_only: bool,
    ):
        self._warehouse = warehouse
        self._delivery = delivery
        self._feed = delivery.feed
        self._table = warehouse.base(delivery.feed)
        self._changed_only = changed_only
        self._landing = (warehouse.folder / "landing").fresh_folder(
            f"{delivery.feed.name}-{delivery.drop_date}"
        )
        self._landed: DataFrame | None = None
        self._accepted = self._rejected = 0
        self._merged: StagedCommit | None = None
        self._set_aside: list[StagedCommit | None] = []

        previous_result = get_finished_loads(self._table).get(
            (delivery.file_format, delivery.drop_date)
        )
        self._so_far = (
            previous_result
            if previous_result and previous_result.is_loaded and previous_result.files
            else None
        )
        self._batch_id = self._so_far.batch_id if self._so_far else batch_id
        self._known = self._known_files()
        self._new = delivery.only(delivery.listing.keys() - self._known.keys())
        self._listing = dict(sorted((self._known | self._new.listing).items()))
        self._result = self._standing_result(previous_result, retry)
        self._is_finished = self._result is not None

    def land(self) -> _DeliveryLoad:
        """Parse the new files into a dedicated landing table, collecting record counts during the write."""
        if self._is_finished or not self._new.files:
            return self
        spark = self._warehouse.spark
        observation = Observation()
        reject_columns = {
            name: when(isnotnull("reason"), col(name)) for name in ("file_name", "line")
        }
        parsed_df = self._new.read(spark).withColumns(reject_columns)
        observed_df = parsed_df.observe(
            observation, count("*").alias("records"), count("reason").alias("rejected")
        )
        observed_df.write.parquet(str(self._landing))
        self._landing.remove_at_exit()
        self._landed = spark.read.schema(parsed_df.schema).parquet(str(self._landing))
        self._rejected = observation.get["rejected"]
        self._accepted = observation.get["records"] - self._rejected
        return self

    def merge(self) -> _DeliveryLoad:
        """Stage the merged rows and rejected records, or determine that the delivery cannot be loaded."""
        if self._is_finished:
            return self
        with JobPool(self._warehouse.spark) as pool:
            rejects_job = pool.submit(self._draft_rejects)
            result = self._draft_merge() if self._accepted else self._outcome(COMMITTED)
            rejects_job.result()
        self._result = replace(result, rejected=self._rejected)
        return self

    def finish(self, skip: bool = False) -> LoadResult:
        """Commit the staged writes, or discard them if the load is refused or skipped, then delete the landing data."""
        if not self._is_finished:
            if skip and not self._so_far:
                self._result = self._outcome(SKIPPED)
            if self._result.status in (SKIPPED, REFUSED):
                for staged in filter(None, [self._merged, *self._set_aside]):
                    staged.discard()
                self._merged, self._set_aside = None, []
            # A refusal is not persisted, so every run detects and reports it until the files are fixed.
            if self._result.status != REFUSED:
                self._commit()
            self._landing.remove()
        level = logging.INFO if self._result.is_loaded else logging.WARNING
        logger.log(
            level,
            "Delivery %s of %s: %s",
            self._delivery.label,
            self._feed.name,
            self._result,
        )
        return self._result

    def _listing_file(self, manifest_id: str) -> Location:
        return self._table.folder / f"deliveries/{manifest_id}.json"

    def _known_files(self) -> dict[str, int]:
        """Return the names and sizes of this delivery's previously loaded files."""
        if not self._so_far:
            return {}
        if not self._so_far.listing:
            return self._delivery.listing
        return json.loads(self._listing_file(self._so_far.listing).read_text())

    def _standing_result(
        self, previous_result: LoadResult | None, retry: bool
    ) -> LoadResult | None:
        """Return the result if it can be determined without reading any data files, otherwise None."""
        if previous_result is None or not previous_result.is_loaded:
            return None if retry else previous_result
        has_changed = any(
            self._known.get(name, size) != size
            for name, size in self._delivery.listing.items()
        )
        if has_changed or len(self._known) > previous_result.files:
            return self._outcome(
                REFUSED, refusal="has files that changed after they were loaded"
            )
        return None if self._new.files else previous_result

    def _outcome(self, status: str, **details) -> LoadResult:
        """Build the result of a load that leaves the table's rows unchanged."""
        return LoadResult(status, self._batch_id, self._table.count(), **details)

    def _commit(self) -> None:
        manifest_id = fingerprint(self._listing)
        if self._listing and not self._listing_file(manifest_id).exists():
            self._listing_file(manifest_id).create_text(json.dumps(self._listing))
        totals = {
            name: getattr(self._result, name) + getattr(self._so_far, name, 0)
            for name in _ADDITIVE_COUNT_FIELDS
        }
        changed_only = self._changed_only or bool(
            self._so_far and self._so_far.changed_only
        )
        self._result = replace(
            self._result,
            files=len(self._listing),
            listing=manifest_id,
            changed_only=changed_only,
            **totals,
        )
        for staged in filter(None, self._set_aside):
            staged.commit()
        metadata = {self._delivery.label: asdict(self._result)}
        if self._merged:
            self._merged.commit(metadata)
        else:
            self._table.record(metadata)

    def _records(self, parsed_df: DataFrame) -> DataFrame:
        return parsed_df.filter("reason IS NULL").select(
            *self._feed.columns, lit(self._batch_id).alias("batch_id")
        )

    def _draft_merge(self) -> LoadResult:
        feed = self._feed
        source_df = self._records(self._landed)
        newer_loads = get_loads_after(self._table, self._delivery.drop_date)
        if refusal := self._reason_to_refuse(source_df, newer_loads):
            return self._outcome(REFUSED, refusal=refusal)

        skip_condition = SkipCondition(
            feed.value_columns if self._changed_only else (),
            [load.batch_id for load in newer_loads],
        )
        matches, self._merged = draft_upsert(self._table, source_df, skip_condition)
        if matches.ambiguous_keys and self._so_far:
            return self._outcome(
                REFUSED,
                refusal=f"has late files that repeat {matches.ambiguous_keys} stored key(s)",
            )
        if matches.ambiguous_keys:
            conflicts_df = matches.shared.filter("source_rows > 1").withColumnRenamed(
                feed.key, "key_value"
            )
            self._draft_aside(conflicts_table(self._warehouse, feed), conflicts_df)
            return self._outcome(ROLLED_BACK, ambiguous_keys=matches.ambiguous_keys)
        if newer_loads and matches.spared_rows:
            superseded_df = having_key(
                source_df, matches.shared.filter("target_rows = 0").select(feed.key)
            )
            superseded_df = superseded_df.withColumn("reason", lit("superseded"))
            self._draft_aside(unapplied_table(self._warehouse, feed), superseded_df)
        return LoadResult(
            COMMITTED,
            self._batch_id,
            self._merged.row_count,
            inserted=self._accepted - matches.matching_records,
            updated=matches.overwritten_rows,
            unchanged=matches.spared_rows,
        )

    def _reason_to_refuse(
        self, source_df: DataFrame, newer_loads: Sequence[LoadResult]
    ) -> str | None:
        if has_untracked_newer_rows(newer_loads):
            return (
                "has files that came after a newer day was merged by its changes only"
            )
        if not self._so_far:
            return None
        keys_df = source_df.select(self._feed.key).dropna()
        loaded_delivery = self._delivery.only(self._known)
        loaded_df = self._table.near(keys_df).rows.filter(
            col("batch_id") == self._batch_id
        )
        if loaded_delivery.files:
            loaded_df = loaded_df.unionByName(
                self._records(loaded_delivery.read(self._warehouse.spark))
            )
        return (
            None
            if having_key(loaded_df, keys_df).isEmpty()
            else "has late files that repeat keys of its loaded ones"
        )

    def _draft_rejects(self) -> None:
        table = rejects_table(self._warehouse, self._feed)
        if self._rejected or (self._landed and table.note(self._delivery.label)):
            self._draft_aside(table, self._landed.filter("reason IS NOT NULL"))

    def _draft_aside(self, table: Table, df: DataFrame) -> None:
        attempt_id = fingerprint(self._listing) if self._so_far else ""
        self._set_aside.append(
            stage_audit_rows(table, self._delivery, self._batch_id, df, attempt_id)
        )
