"""Write binary files from tasks to shared storage and commit them through a Parquet manifest.

Each task attempt writes to unique file names and returns manifest rows for those files. Spark commits the rows of only
one attempt, and readers open only the files in the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.location import Location

# Map Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_dir(
    spark: SparkSession, folder: Location | str, manifest_name: str
) -> str:
    """Create an output directory and return its full URI. Raise `FileExistsError` if it already has a manifest."""
    location = Location(spark, folder)
    if (location / manifest_name).exists():
        raise FileExistsError(str(location / manifest_name))
    return str(location.make_folder())


def repartition_by_file(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest into as many partitions as rows, since each small row represents a whole file."""
    return manifest_df.repartition(max(manifest_df.count(), 1))


@contextmanager
def new_file(
    folder: str, prefix: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a uniquely named file and yield its name and output stream."""
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    with create_file(folder, name) as stream:
        yield name, stream


def create_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve(folder, name)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve(folder, name)
    return filesystem.open_input_file(path)


def _resolve(folder: str, name: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}/{name}"
    )
