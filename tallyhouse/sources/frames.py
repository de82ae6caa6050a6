"""Create small DataFrames from driver-side values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of run metadata (statuses, counts). Keys not in the schema are ignored."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
