"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import INPUT_TABLES, Feed
from tallyhouse.settings import MIN_SLICE_ROWS
from tallyhouse.sources.location import Location
from tallyhouse.specs import spec_sql


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pyarrow.Table:
    """Build an Arrow table from tuples in column order, or from dicts that may omit null columns."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_inputs(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pyarrow.parquet.write_table(
            arrow_table(schema, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"not input tables: {list(tables)}"
    return str(data_dir)


def write_delivery(
    root: Path, feed: Feed, day: date, *lines: str, name: str = "part.csv"
) -> None:
    """Write one file to the feed's delivery directory for `day`, adding a header to CSV files."""
    header = [",".join(feed.columns)] if name.endswith(".csv") else []
    delivery_dir = root / feed.name / str(day)
    delivery_dir.mkdir(parents=True, exist_ok=True)
    (delivery_dir / name).write_text(
        "".join(f"{line}\n" for line in [*header, *lines]), encoding="utf-8"
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        (math.isnan(value), round(value, 6))
        for value in row
        if isinstance(value, float)
    ]


def ordered(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=_sort_key)


def _as_arrow(result: DataFrame | pyarrow.Table) -> pyarrow.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pyarrow.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with `ordered`."""
    table = _as_arrow(result)
    return ordered(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(actual: Sequence[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    expected = ordered(expected)
    for got, wanted in zip(ordered(actual), expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def run_sql(data_dir: Path | str, statement: str) -> pyarrow.Table:
    """Run a SQL statement in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_spec(
    result: DataFrame | pyarrow.Table, name: str, data_dir: Path | str
) -> None:
    """Assert that the result has the same columns, types and rows as the library's SQL spec `name`."""
    actual = _as_arrow(result)
    expected = run_sql(data_dir, spec_sql(name))
    assert {column.name: column.type for column in actual.schema} == {
        column.name: column.type for column in expected.schema
    }
    assert_rows_equal(
        collect_rows(actual), collect_rows(expected, *actual.column_names)
    )


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, object]):
    """Override Spark session settings for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an arbitrary job failure."""


@contextmanager
def crash_at_commit(table: str = "", after: int = 0):
    """Fail commits to tables whose path contains `table`, once the first `after` of them have succeeded."""
    attempts = itertools.count()
    create_text = Location.create_text

    def create_or_crash(location: Location, text: str) -> None:
        if table in str(location) and next(attempts) >= after:
            raise SimulatedCrash(str(location))
        create_text(location, text)

    with mock.patch.object(Location, "create_text", create_or_crash):
        yield


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this includes the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


# Forces small inputs through the large-data code paths: shuffle joins and groups split into slices.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_SLICE_ROWS.key: 4,
}
