"""Helpers for collecting data to the driver or broadcasting it, each with a size bound established up front."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    log2,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.settings import Setting

Built = TypeVar("Built")

# Narrow lookup tables with up to this many rows are broadcast to avoid shuffling the texts they are joined to.
MAX_BROADCAST_ROWS = Setting("spark.tallyhouse.maxBroadcastRows", 500_000)

_MAX_PAGE_CELLS, _MIN_PAGES = 1 << 16, 128
_TASKS_PER_GROUP = 512


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast plain `args` and return a getter for `factory(*args)`, built lazily once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
            del cache["arguments"]
        return cache["built"]

    return get_or_build


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    how: str,
    lookup_count: int | None = None,
) -> DataFrame:
    """Join a wide `df` to a narrow `lookup_df` with null-safe equality.

    `on` maps each join key of the lookup table to an expression over `df`. The other lookup columns are added to `df`,
    replacing any of the same name. The lookup table is counted unless `lookup_count` gives its row count. If it is too
    large to broadcast, it is shuffled, with hot keys split.
    """
    temp_keys = {key: temp_column_name() for key in on}
    value_columns = [name for name in lookup_df.columns if name not in on]
    keyed_df = df.withColumns({temp_keys[key]: expr for key, expr in on.items()}).drop(
        *value_columns
    )
    lookup_df = lookup_df.withColumnsRenamed(temp_keys)
    if (
        lookup_df.count() if lookup_count is None else lookup_count
    ) <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        lookup_df = F.broadcast(lookup_df)
    return skew_join(
        keyed_df, lookup_df, list(temp_keys.values()), how, nulls_match=True
    ).drop(*temp_keys.values())


def hash_uniform(*seed_columns: Column | str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1) by hashing `seed_columns`."""
    return shiftrightunsigned(xxhash64(*seed_columns), 11) / float(1 << 53)


def hash_sample(df: DataFrame, size: int, *seed_columns: Column | str) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, independent of partitioning."""
    sample_key = hash_uniform(*seed_columns)
    # Pre-filter so the final sort sees only about twice the sample size, regardless of the number of upstream tasks.
    return (
        df.filter(sample_key < (2 * size + 50) / max(df.count(), 1))
        .orderBy(sample_key, *df.columns)
        .limit(size)
    )


def keep_most_frequent(
    counts_df: DataFrame, count_column: str, limit: int
) -> DataFrame:
    """Return at most `limit` rows with the highest counts. Each log-scale count bucket is kept or dropped whole."""
    count_bucket = floor(8 * log2(count_column))
    remaining = limit
    for bucket, num_rows in sorted(
        counts_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        remaining -= num_rows
        if remaining < 0:
            return counts_df.filter(count_bucket > bucket)
    return counts_df


def collect_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. The caller must bound the size of `df`."""
    return [column.to_numpy() for column in df.toArrow().columns]


def distributed_bincount(
    df: DataFrame, size: int, get_bins: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> np.ndarray:
    """Count the occurrences of each bin index in `[0, size)` that `get_bins` yields across all rows.

    Each task builds a local histogram and emits its nonzero bins in pages. Pages are aggregated in two stages, so no
    task reads the output of all others and only the final histogram is collected. Counts remain integers until the
    final conversion to float32, so the result is independent of partitioning.
    """
    page_size = min(-(-size // _MIN_PAGES), _MAX_PAGE_CELLS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram, num_buffered = (
            np.zeros((-(-size // page_size), page_size), np.uint32),
            0,
        )
        for bins in (bins for batch in batches for bins in get_bins(batch)):
            np.add.at(histogram.reshape(-1), bins, np.uint32(1))
            num_buffered += len(bins)
            if num_buffered >= 1 << 31:
                yield from (
                    _encode_page(page_id, counts)
                    for page_id, counts in enumerate(histogram)
                )
                histogram, num_buffered = np.zeros_like(histogram), 0
        yield from (
            _encode_page(page_id, counts)
            for page_id, counts in enumerate(histogram)
            if num_buffered
        )

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        page_totals = np.zeros(page_size, np.uint64)
        for _, bins, counts in (
            page for batch in batches for page in _decode_pages(batch)
        ):
            page_totals[bins] += counts
        yield _encode_page(key[0].as_py(), page_totals)

    schema = "page long, cells binary, counts binary"
    pages_df = df.mapInArrow(count_partition, schema).withColumn(
        "tasks", floor(spark_partition_id() / _TASKS_PER_GROUP)
    )
    pages_df = (
        pages_df.groupBy("page", "tasks")
        .applyInArrow(merge, schema)
        .groupBy("page")
        .applyInArrow(merge, schema)
    )
    totals = np.zeros(size, np.float32)
    for page_id, bins, counts in _decode_pages(pages_df.toArrow()):
        totals[page_id * page_size :][bins] = counts
    return totals


def _encode_page(page_id: int, counts: np.ndarray) -> pa.RecordBatch:
    """Encode a page's nonzero bins, storing their counts in the narrowest dtype that fits."""
    bins = np.flatnonzero(counts).astype(np.uint16)
    nonzero_counts = counts[bins].astype(np.min_scalar_type(counts.max()))
    return pa.RecordBatch.from_pylist(
        [{"page": page_id, "cells": bins.tobytes(), "counts": nonzero_counts.tobytes()}]
    )


def _decode_pages(
    pages: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for page in pages.to_pylist():
        if len(bins := np.frombuffer(page["cells"], np.uint16)):
            yield page["page"], bins, np.frombuffer(
                page["counts"], f"u{len(page['counts']) // len(bins)}"
            )
