"""The jobs' output folder and the layout of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import (
    BOOLEAN,
    FEEDS,
    INPUT_TABLES,
    RUN_LOG_SCHEMA,
    Feed,
    build_schema,
)
from tallyhouse.sources.location import Location
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.table import Table

# Relative paths of the input tables that a warehouse maintains.
INPUT_TABLE_PATHS = {
    **{feed.base_table: f"base/{feed.base_table}" for feed in FEEDS},
    "run_log": "audit/run_log",
    "model_refs": "audit/model_refs",
}
_BASE_KEYS = {INPUT_TABLE_PATHS[feed.base_table]: feed.key for feed in FEEDS}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the plain Parquet table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


class Warehouse:
    """All tables that the jobs maintain. If `folder` is omitted, a new one is created in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: os.PathLike | str | None = None):
        self.spark = spark
        self.folder = (
            Location(spark, folder)
            if folder
            else create_scratch_folder(spark, "warehouse")
        )

    def table(
        self, name: str, schema: StructType | None = None, key: str | None = None
    ) -> Table:
        return Table(self.folder / name, schema, key or _BASE_KEYS.get(name))

    def base(self, feed: Feed) -> Table:
        """Return the base table that `feed` is merged into."""
        return self.table(INPUT_TABLE_PATHS[feed.base_table], feed.base_schema)

    def base_tables(self) -> dict[str, DataFrame]:
        return {feed.base_table: self.base(feed).read() for feed in FEEDS}

    def model(self, name: str) -> Table:
        return self.table(f"models/{name}")

    @property
    def run_log(self) -> Table:
        """The append-only run log. `from_document` flags the rows parsed from a result document."""
        return self.table(
            INPUT_TABLE_PATHS["run_log"],
            build_schema(RUN_LOG_SCHEMA, from_document=BOOLEAN),
        )

    @property
    def model_refs(self) -> Table:
        """The dependencies between models, as of the last build."""
        return self.table(INPUT_TABLE_PATHS["model_refs"], INPUT_TABLES["model_refs"])

    def adopt_base_tables(self, data_dir: str, *feeds: Feed) -> Warehouse:
        """Initialize the base tables (default: all four) from the input tables, unless they already exist."""
        for feed in feeds or FEEDS:
            self.base(feed).adopt(input_path(data_dir, feed.base_table))
        return self

    def adopt_run_log(self, data_dir: str) -> Warehouse:
        """Initialize the run log from the input table, unless it already exists."""
        self.run_log.adopt(input_path(data_dir, "run_log"))
        return self
