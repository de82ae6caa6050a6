"""Readers for query input tables.

A `data_dir` contains one Parquet file or folder, `<name>.parquet`, per table. For queries that only read the base
tables, the run log or the lineage, it may also be a warehouse folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import FEEDS, INPUT_TABLES, Feed
from tallyhouse.sources.warehouse import INPUT_TABLE_PATHS, Warehouse, input_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = INPUT_TABLES[name]
    if (
        name in INPUT_TABLE_PATHS
        and (
            table := Warehouse(spark, data_dir).table(INPUT_TABLE_PATHS[name])
        ).exists()
    ):
        return table.read().select(schema.names)
    return spark.read.schema(schema).parquet(input_path(data_dir, name))


def read_base_tables(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """Read the base tables that the models are built from, keyed by table name."""
    return {
        feed.base_table: read_input(spark, data_dir, feed.base_table) for feed in feeds
    }
