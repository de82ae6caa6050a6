"""Replay stored tables and restored files through a streaming job to backfill its tables.

Input is delivered to the job's inbox in rounds. The job processes each round and stops, so every round after the
first resumes from the checkpoint. Data that is already in the inbox is not delivered again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import anti_join
from tallyhouse.sources.location import OwnedFolder, Location

DEFAULT_REPLAY_ROUNDS = 3


def replay_tables(
    inbox: Location,
    input_dfs: Sequence[DataFrame],
    start_query: Callable[[list[str]], StreamingQuery],
    num_rounds: int = DEFAULT_REPLAY_ROUNDS,
) -> None:
    """Replay the rows of `input_dfs` in arbitrary order. `start_query` receives one source path glob per input."""
    source_dirs = [
        (inbox / str(input_idx)).make_folder() for input_idx in range(len(input_dfs))
    ]
    with inbox.fresh_folder("pending") as staging_dir:

        def stage_input(input_idx: int) -> None:
            undelivered_df = _get_undelivered_rows(
                input_dfs[input_idx], source_dirs[input_idx]
            )
            round_col = pmod(xxhash64(*undelivered_df.columns), num_rounds)
            undelivered_df.withColumn("wave", round_col).write.partitionBy(
                "wave"
            ).parquet(f"{staging_dir}/{input_idx}")

        run_concurrently(inbox.spark, stage_input, range(len(input_dfs)))
        for round_idx in range(num_rounds):
            for input_idx, source_dir in enumerate(source_dirs):
                if staging_dir.has(partition_path := f"{input_idx}/wave={round_idx}"):
                    (staging_dir / partition_path).move_to(
                        source_dir.fresh_folder("wave")
                    )
            start_query(
                [f"{source_dir}/*" for source_dir in source_dirs]
            ).awaitTermination()


def replay_files(
    inbox: Location,
    restored_dir: OwnedFolder,
    start_queries: Callable[[], Sequence[StreamingQuery]],
    num_rounds: int = 2,
) -> None:
    """Move the files from `sources.archive.restore_files` into the inbox, oldest day first, and run the jobs.

    Raises `ValueError` if a file was already delivered with a different size, since no stream would reprocess it.
    """
    day_paths = sorted(restored_dir.matches("*/*"), key=basename)
    for round_idx in range(num_rounds):
        for day_path in day_paths[
            round_idx
            * len(day_paths)
            // num_rounds : (round_idx + 1)
            * len(day_paths)
            // num_rounds
        ]:
            feed, day = day_path.split("/")[-2:]
            _deliver_day(
                Location(inbox.spark, day_path), (inbox / feed).make_folder() / day
            )
        _await_all(start_queries())


def _get_undelivered_rows(df: DataFrame, source_dir: Location) -> DataFrame:
    if not source_dir.count_matches("*"):
        return df
    delivered_df = source_dir.spark.read.schema(df.schema).parquet(f"{source_dir}/*")
    if "landing_id" in df.columns:
        return anti_join(df, delivered_df.select("landing_id"))
    return df.exceptAll(delivered_df)


def _deliver_day(day_dir: Location, target_dir: Location) -> None:
    """Move a day's directory in a single operation, or move only the missing files if the target already exists."""
    if not target_dir.exists():
        day_dir.move_to(target_dir)
        return
    delivered_sizes = {
        basename(path): size for path, size in target_dir.sizes("*").items()
    }
    for path, size in day_dir.sizes("*").items():
        if basename(path) not in delivered_sizes:
            Location(day_dir.spark, path).move_to(target_dir / basename(path))
        elif delivered_sizes[basename(path)] != size:
            raise ValueError(
                f"{target_dir / basename(path)} has changed since it was delivered"
            )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate before raising any failure, so that none is still running on restart."""
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.awaitTermination)
