"""Helpers for filtering and restoring `stage_lines`, the archive of delivered files with one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    regexp_extract,
    row_number,
    when,
)

from tallyhouse.functions.text import percent_decode
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.deliveries import CSV
from tallyhouse.sources.location import OwnedFolder
from tallyhouse.sources.scratch import create_scratch_folder

# Longer files are restored in chunks so that no single task has to write a very large file.
LINES_PER_CHUNK = 250_000

# Use CRLF so that a trailing carriage return in the line's own content is preserved on read.
_LINE_END = "\r\n"


def _is_record() -> Column:
    return expr(f"line <> '' AND NOT (file_format = '{CSV}' AND line_no = 1)")


def filter_record_lines(archive_df: DataFrame) -> DataFrame:
    """Filter out null lines, empty lines and CSV headers."""
    return archive_df.filter(_is_record())


def restore_files(
    archive_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
) -> OwnedFolder:
    """Write archived lines to a new scratch folder in the `sources.deliveries` layout and return the folder."""
    chunk_id = floor(col("line_no") / lines_per_piece)
    chunked_df = archive_df.withColumn(
        "file", concat_ws(".", "file_name", chunk_id.cast("string"), "file_format")
    )
    partition_cols = ["feed", "drop_date", "file"]
    is_csv = col("file_format") == CSV

    is_chunk_start = (
        row_number().over(Window.partitionBy(partition_cols).orderBy("line_no")) == 1
    )
    header = coalesce(
        *(when(col("feed") == feed.name, ",".join(feed.columns)) for feed in FEEDS)
    )
    # Spark's CSV source skips whitespace-only lines. Quoting keeps the same single field and lets it reach validation.
    is_blank = is_csv & col("line").rlike(r"\A[\x00-\x20]+\z")
    record = when(is_blank, concat(lit('"'), "line", lit('"'))).otherwise(col("line"))
    text = concat_ws(
        _LINE_END, when(is_csv & is_chunk_start, header), when(_is_record(), record)
    )

    root = create_scratch_folder(archive_df.sparkSession, "deliveries")
    # Override the session limit to write one file per chunk, since any additional file would lack the header.
    writer = chunked_df.select(*partition_cols, text).write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy(partition_cols).text(str(root), lineSep=_LINE_END)
    return root


def archive_file_name(chunk_path: Column | str) -> Column:
    """Extract the original archived file name from the path of a restored chunk."""
    encoded_name = regexp_extract(chunk_path, r"/file=([^/]*)\.-?\d+\.[^./]+/[^/]+$", 1)
    # The name is percent-encoded twice: once as a partition folder name and again as a URI.
    return percent_decode(percent_decode(encoded_name))
