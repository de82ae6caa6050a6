"""Per-file min/max key statistics for data skipping, so that changing a few keys only reads a few files."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from posixpath import basename
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    crc32,
    floor,
    isnull,
    log2,
    signum,
    spark_partition_id,
)

# Lookup keys are bucketed into this many spans per power of two, which bounds the rows collected to the driver.
_SPANS_PER_DOUBLING = 1024

Span = tuple[int | None, int | None]


class KeyRange(NamedTuple):
    """Statistics for one file: row count, null key count, and the min and max of its non-null integer keys."""

    rows: int
    unkeyed: int
    low: int | None
    high: int | None


def uri_to_path(uri: str) -> str:
    """Convert a file URI to the path format used by `Location`."""
    return unquote(uri).replace(":///", ":/", 1)


def file_name_checksum() -> Column:
    """Return the CRC32 of each row's source file name. A collision only causes one unnecessary file rewrite."""
    return crc32("_metadata.file_name")


def split_files(scan_df: DataFrame, crcs: Iterable[int]) -> tuple[list[str], list[str]]:
    """Split a scan's input files into those whose `file_name_checksum` is in `crcs` and the rest."""
    crcs, file_crcs = set(crcs), {
        uri_to_path(uri): zlib.crc32(basename(uri).encode())
        for uri in scan_df.inputFiles()
    }
    if not crcs <= set(file_crcs.values()):
        raise RuntimeError(
            "A matching row came from a file that the table does not list."
        )
    return [path for path in file_crcs if file_crcs[path] in crcs], [
        path for path in file_crcs if file_crcs[path] not in crcs
    ]


def compute_file_key_ranges(scan_df: DataFrame, key: str) -> dict[str, KeyRange]:
    """Compute the `KeyRange` of each non-empty file in a scan."""
    aggregations = count("*"), count_if(isnull(key)), F.min(key), F.max(key)
    file_stats = scan_df.groupBy("_metadata.file_path").agg(*aggregations).collect()
    return {uri_to_path(uri): KeyRange(*stats) for uri, *stats in sorted(file_stats)}


def compute_key_spans(keys_df: DataFrame) -> list[Span]:
    """Return a bounded number of disjoint spans covering the only column of `keys_df`. Nulls map to `(None, None)`."""
    key = col(keys_df.columns[0])
    bucket = floor(
        signum(key) * log2(F.abs(key.cast("double")) + 1) * _SPANS_PER_DOUBLING
    )
    return [
        (low, high)
        for _, low, high in keys_df.groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    ]


def find_skippable_files(
    file_ranges: Mapping[str, Sequence], spans: Sequence[Span]
) -> set[str]:
    """Return the files whose `KeyRange` overlaps none of the `spans`, which must be disjoint."""
    non_null_spans = sorted(span for span in spans if None not in span)
    upper_bounds = [high for _, high in non_null_spans]

    def overlaps_any_span(key_range: KeyRange) -> bool:
        if key_range.unkeyed and len(non_null_spans) < len(spans):
            return True
        span_index = (
            len(non_null_spans)
            if key_range.low is None
            else bisect_left(upper_bounds, key_range.low)
        )
        return (
            span_index < len(non_null_spans)
            and non_null_spans[span_index][0] <= key_range.high
        )

    return {
        path
        for path, stats in file_ranges.items()
        if not overlaps_any_span(KeyRange(*stats))
    }


def in_ranges(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort by `sort_cols`. The input partition ID breaks ties to keep skewed keys spread out."""
    partitioned_df = df.withColumn("_task", spark_partition_id()).repartitionByRange(
        *sort_cols, "_task"
    )
    return partitioned_df.drop("_task").sortWithinPartitions(*sort_cols)
