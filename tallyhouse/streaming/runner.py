"""Run streaming queries whose micro-batches write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.table import StagedCommit, Table
from tallyhouse.sources.warehouse import Warehouse

# Readers of a live table must finish within this many batches, after which their version may be deleted.
RETAINED_VERSIONS = 8

# Tiered compaction: every _FAN_IN appends are merged into one directory, and so on for up to _LEVELS levels.
_FAN_IN, _LEVELS = 8, 5

TableChange = tuple[Table, Callable[[Table], StagedCommit]]


@dataclass(frozen=True)
class Batch:
    """A micro-batch. On restart, Spark replays the unfinished batch with the same number and rows."""

    job: str
    number: int
    rows: DataFrame

    def is_applied_to(self, table: Table) -> bool:
        last_batch_number = table.note(f"stream/{self.job}")
        if last_batch_number is not None and last_batch_number > self.number:
            raise RuntimeError(
                f"{table.folder} is ahead of the checkpoint of {self.job}; was the checkpoint lost?"
            )
        return last_batch_number == self.number

    def apply(self, *changes: TableChange) -> None:
        """Apply changes idempotently, skipping tables that have already committed this batch.

        Writes are staged concurrently and committed in the given order, each tagged with the batch number. A write
        may therefore read a table that comes later in the order and will always see its pre-batch state.
        """
        pending_changes = [
            (table, stage_write)
            for table, stage_write in changes
            if not self.is_applied_to(table)
        ]
        for staged_commit in run_concurrently(
            self.rows.sparkSession, lambda change: change[1](change[0]), pending_changes
        ):
            staged_commit.commit({f"stream/{self.job}": self.number})
        for table, _ in pending_changes:
            table.drop_replaced(RETAINED_VERSIONS)


def make_append_change(table: Table, df: DataFrame) -> TableChange:
    """Build an append for `Batch.apply`. Recent appends are periodically compacted to keep commits small."""

    def stage_append(target: Table) -> StagedCommit:
        append_count = (target.note("additions") or 0) + 1
        levels_to_compact = sum(
            append_count % _FAN_IN**level == 0 for level in range(1, _LEVELS + 1)
        )
        return target.draft_addition(
            df, absorbing=levels_to_compact * (_FAN_IN - 1)
        ).noting({"additions": append_count})

    return table, stage_append


def make_overwrite_change(table: Table, df: DataFrame) -> TableChange:
    """Build a full-table overwrite for `Batch.apply`."""
    return table, lambda target: target.draft(df)


def start_job(
    job_name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Batch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming job, or resume it from its checkpoint in the warehouse.

    The job processes all available data and stops, unless `every` sets a trigger interval (such as "1 minute").
    """
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_number: process_batch(
                Batch(job_name, batch_number, batch_df)
            )
        )
        .option("checkpointLocation", str(warehouse.folder / f"checkpoints/{job_name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
