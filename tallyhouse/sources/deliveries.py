"""Discover and read delivered files.

A delivery is the set of files for one feed, format and date: `<root>/<feed>/<yyyy-MM-dd>/*.csv` or `*.json`. Both
folders may also use Hive-style partition names (`feed=orders/drop_date=2025-07-01`), and a "file" may be a folder of
Spark part files. Every CSV file or part file starts with a header. Lines end with LF or CRLF; a lone CR is treated
as data.
"""

from __future__ import annotations

import re
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, substring_index, when
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.schemas import FEEDS, STRING, Feed, build_schema
from tallyhouse.sources.location import Location
from tallyhouse.sources.records import parse_csv, parse_json

CSV, JSON = "csv", "json"

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_LINE_SCHEMA = build_schema(line=STRING)

# The CSV source splits large files and drops each header. Its separator and quote are set to line feeds, which cannot
# occur within a line, so each line reaches the strict parser unmodified.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "sep": "\n\n",
    "quote": "\n",
    "escape": "\n",
}


@dataclass(frozen=True)
class Delivery:
    """The files delivered for one feed, format and date.

    `files` maps each path to its size in bytes and is empty if nothing was delivered. If `folders` is set, `files`
    contains every file of this format in those folders.
    """

    feed: Feed
    file_format: str
    drop_date: date
    files: Mapping[str, int] = field(default_factory=dict)
    folders: Sequence[str] = ()

    @property
    def label(self) -> str:
        return f"{self.file_format}/{self.drop_date}"

    @property
    def listing(self) -> dict[str, int]:
        """File sizes in bytes, keyed by path relative to the delivery root."""
        return {_feed_relative_path(path): size for path, size in self.files.items()}

    def only(self, relative_paths: Container[str]) -> Delivery:
        """Return the delivery restricted to files whose `listing` key is in `relative_paths`."""
        files = {
            path: size
            for path, size in self.files.items()
            if _feed_relative_path(path) in relative_paths
        }
        return (
            self
            if len(files) == len(self.files)
            else replace(self, files=files, folders=())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.folders:
            # A folder needs a single listing, whereas explicit paths need one lookup each.
            reader = spark.read.option("pathGlobFilter", f"*.{self.file_format}")
            paths = list(self.folders)
        else:
            reader = spark.read
            paths = [re.sub(r"[]\[*?{}\\]", r"\\\g<0>", path) for path in self.files]
        return read_records(reader, self.feed, self.file_format, paths)


def _feed_relative_path(path: str) -> str:
    return "/".join(path.split("/")[-3:])


def read_records(
    reader: DataFrameReader | DataStreamReader,
    feed: Feed,
    file_format: str,
    paths: str | list[str],
) -> DataFrame:
    """Read files as a batch or stream, returning `file_name`, `line`, the typed columns and the validation result."""
    reader = reader.schema(_LINE_SCHEMA).option("lineSep", "\n")
    if file_format == CSV:
        lines_df = reader.options(**_WHOLE_LINE_CSV_OPTIONS).csv(paths)
        parse = parse_csv
    else:
        lines_df, parse = reader.text(paths), parse_json
    line = expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line")
    parsed_df = parse(
        lines_df.select(col("_metadata.file_path").alias("file_name"), line).filter(
            "line <> ''"
        ),
        feed,
    )
    # Shorten the path last, so callers that only need file names for rejected rows skip the cost for the rest.
    return parsed_df.withColumn("file_name", delivery_file_name("file_name"))


def delivery_file_name(path: Column | str) -> Column:
    """Return the suffix of a file URI starting at the feed folder."""
    path_suffix = substring_index(path, "/", -2)
    is_part_file = path_suffix.contains(f".{CSV}/") | path_suffix.contains(f".{JSON}/")
    return when(is_part_file, substring_index(path, "/", -4)).otherwise(
        substring_index(path, "/", -3)
    )


def extract_drop_date(file_name: Column | str) -> Column:
    """Extract the drop date from a path returned by `delivery_file_name`."""
    return regexp_extract(file_name, f"^[^/]+/[^/]*({_DATE_PATTERN})/", 1).try_cast(
        "date"
    )


def delivery_folder_glob(feed: Feed) -> str:
    """Return a glob pattern, relative to the root, matching all delivery folders of a feed."""
    return f"{{{feed.name},feed={feed.name}}}/*"


def find_deliveries(
    root: Location, feed: Feed, file_format: str = CSV, day: date | None = None
) -> list[Delivery]:
    """List a feed's deliveries, oldest first, optionally filtered to one `day`."""
    folders_by_day: dict[date, list[Location]] = {}
    for folder in root.matches(f"{delivery_folder_glob(feed)}{day or ''}"):
        if date_match := re.search(f"[/=]({_DATE_PATTERN})$", folder):
            folders_by_day.setdefault(date.fromisoformat(date_match[1]), []).append(
                Location(root.spark, folder)
            )

    deliveries = []
    for drop_date, folders in sorted(folders_by_day.items()):
        if files := {
            path: size
            for folder in folders
            for path, size in folder.sizes(f"*.{file_format}").items()
        }:
            has_parts = any(
                folder.count_matches(f"*.{file_format}/*") for folder in folders
            )
            deliveries.append(
                Delivery(
                    feed,
                    file_format,
                    drop_date,
                    files,
                    () if has_parts else [*map(str, folders)],
                )
            )
    return deliveries


def find_deliveries_for_day(root: Location, day: date) -> list[Delivery]:
    """Return each feed's CSV delivery for `day`, in load order. Feeds with no files get an empty delivery."""
    return [
        next(iter(find_deliveries(root, feed, CSV, day)), Delivery(feed, CSV, day))
        for feed in FEEDS
    ]
