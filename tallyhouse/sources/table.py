"""Versioned Parquet tables with atomic commits.

Spark stages new rows in a new folder that is not visible to readers. A small commit file then lists the paths that
make up the table. Data files are immutable, so a failed job leaves the previous version readable.

A commit can carry metadata (`notes`), such as "the delivery of 1 July is loaded". It is committed atomically with
the rows, which lets a restarted job determine exactly what it has already done.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename, dirname, relpath
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import having_key, anti_join
from tallyhouse.operators.sieve import bitmap_semi_join
from tallyhouse.settings import TASK_BYTES
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.location import OwnedFolder, Location
from tallyhouse.sources.ranges import (
    KeyRange,
    file_name_checksum,
    in_ranges,
    compute_key_spans,
    compute_file_key_ranges,
    find_skippable_files,
    split_files,
)
from tallyhouse.sources.sizing import stored_bytes

CommitMetadata = Mapping[str, Any]

_DATA_FOLDER = re.compile(r"data/(v(\d+)-\w+)")


def fingerprint(content: object) -> str:
    """Return a short hash of plain Python data, used to record the inputs of a commit."""
    return hashlib.sha256(repr(content).encode()).hexdigest()[:16]


def _commit_file(number: int) -> str:
    return f"commits/{number:010d}.json"


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the table first. Nothing was changed; the job can be retried."""


@dataclass(frozen=True)
class TableVersion:
    """The contents of one commit file. Version 0 represents a table that has never been written.

    `ranges` holds the `KeyRange` of each file that has key statistics. If `valid_with` names a marker file, the
    commit takes effect only once that file exists.
    """

    number: int = 0
    paths: Sequence[str] = ()
    schema: dict | None = None
    notes: CommitMetadata = field(default_factory=dict)
    ranges: Mapping[str, Sequence] = field(default_factory=dict)
    valid_with: str | None = None

    @property
    def folders(self) -> list[str]:
        """The names of the table-owned data folders that this version references, oldest first."""
        folder_versions = {
            match[1]: int(match[2])
            for match in map(_DATA_FOLDER.match, self.paths)
            if match
        }
        return sorted(folder_versions, key=folder_versions.get)

    @property
    def measured_rows(self) -> int:
        return sum(KeyRange(*stats).rows for stats in self.ranges.values())


class Table:
    """A table stored in `folder`. With a declared `schema`, it reads as empty until the first write.

    With an integer `key`, merges range-partition their output and each commit records the key range of every file.
    For a low-cardinality key, such as a day, set `file_per_key` to partition by key value instead.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | None = None,
        key: str | None = None,
        file_per_key: bool = False,
    ):
        self.spark, self.folder = folder.spark, folder
        self.key, self.file_per_key = key, file_per_key
        self._declared = schema.jsonValue() if schema else None
        self._committed: list[OwnedFolder] = []

    def version(self, number: int | None = None) -> TableVersion:
        """Return version `number`, or the latest version by default."""
        number = self._newest_number() if number is None else number
        for commit_number in range(number, 0, -1):
            version = TableVersion(
                **json.loads((self.folder / _commit_file(commit_number)).read_text())
            )
            if not version.valid_with or self.folder.has(version.valid_with):
                return replace(version, number=number, valid_with=None)
        return TableVersion(number, schema=self._declared)

    def exists(self) -> bool:
        version = self.version()
        return bool(version.paths or version.notes)

    def note(self, label: str) -> Any:
        """Return the latest commit metadata value for `label`, or None."""
        return self.version().notes.get(label)

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of version `number` (default: latest). Later commits do not affect the result."""
        version = self.version(number)
        return self._scan(version, version.paths)

    def count(self) -> int:
        """Return the row count, scanning only the paths that have no statistics."""
        version = self.version()
        paths_to_scan = [path for path in version.paths if path not in version.ranges]
        return version.measured_rows + (
            self._scan(version, paths_to_scan).count() if paths_to_scan else 0
        )

    def adopt(self, path: str) -> Table:
        """Initialize the table from existing Parquet data without modifying that data. No-op if the table exists.

        The data is referenced in place. Partitioned data is copied instead, as its files lack the partition columns.
        """
        version = self.version()
        source = Location(self.spark, path)
        if version.number > 0:
            return self
        if not source.exists():
            raise FileNotFoundError(str(source))
        if source.count_matches("*=*"):
            self.append(
                self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
                    str(source)
                )
            )
        else:
            self._commit(replace(version, number=1, paths=[str(source)]))
        return self

    def record(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any rows."""
        version = self.version()
        self._commit(
            replace(
                version, number=version.number + 1, notes={**version.notes, **notes}
            )
        )

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table and return the committed rows, read back from storage."""
        return self.draft(rows).commit(notes).read()

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows without rewriting existing data."""
        self.draft_addition(rows).commit(notes)

    def append_once(self, rows: DataFrame, label: str, content: object) -> None:
        """Append `rows`, unless the last append under `label` had the same `content`."""
        if self.note(label) != fingerprint(content):
            self.append(rows, {label: fingerprint(content)})

    def draft(self, rows: DataFrame) -> StagedCommit:
        """Stage a full overwrite, which can be inspected and then committed or discarded."""
        return StagedCommit(self, self.version(), (), rows)

    def draft_addition(self, rows: DataFrame, absorbing: int = 0) -> StagedCommit:
        """Stage an append, compacting the last `absorbing` appends into the same folder."""
        version = self.version()
        rows = rows.to(StructType.fromJson(version.schema)) if version.schema else rows
        # Exclude the oldest folder, which may hold the whole table after a compaction.
        folders_to_compact = tuple(
            f"data/{name}" for name in version.folders[:0:-1][:absorbing]
        )
        if paths_to_compact := [
            path for path in version.paths if path.startswith(folders_to_compact)
        ]:
            rows = rows.unionByName(self._scan(version, paths_to_compact)).hint(
                "rebalance"
            )
        return StagedCommit(
            self,
            version,
            [path for path in version.paths if not path.startswith(folders_to_compact)],
            rows,
        )

    def draft_for_keys(self, keys: DataFrame, rows: DataFrame) -> StagedCommit:
        """Stage `rows` as a replacement for the existing rows that match `keys`, using null-safe equality."""
        plan = self.near(keys).holding(keys)
        unmatched_df = anti_join(plan.rows, keys, nulls_match=True)
        return plan.draft(unmatched_df.unionByName(rows.to(plan.rows.schema)))

    def near(self, keys: DataFrame) -> RewritePlan:
        """Plan a rewrite of the files that may contain `keys`, pruning by key range without opening data files."""
        version = self.version()
        can_prune = version.ranges and self.key in keys.columns
        skipped_paths = (
            find_skippable_files(
                version.ranges, compute_key_spans(keys.select(self.key))
            )
            if can_prune
            else set()
        )
        candidate_paths = [path for path in version.paths if path not in skipped_paths]
        return RewritePlan(
            self,
            version,
            self._scan(version, candidate_paths),
            candidate_paths,
            sorted(skipped_paths),
        )

    def with_keys(self, values: Sequence[int]) -> DataFrame:
        """Read all rows from the files that may contain any of a small set of key values."""
        version = self.version()
        skipped_paths = find_skippable_files(
            version.ranges, [(value, value) for value in values]
        )
        return self._scan(
            version, [path for path in version.paths if path not in skipped_paths]
        )

    def compact(self, order: Sequence[str] = ()) -> None:
        """Rewrite the table into well-sized files after many small writes, preserving commit metadata.

        Files are range-partitioned by `order` (default: the key), so that merges and filters touch fewer files.
        """
        version = self.version()
        order = order or ([self.key] if self.key else [])
        df = self._scan(version, version.paths)
        StagedCommit(
            self, version, (), in_ranges(df, *order) if order else df.hint("rebalance")
        ).commit()

    def register(self, view_name: str, order: Sequence[str] = ()) -> None:
        """Create or replace a catalog view over the latest version, for SQL-only consumers.

        The view is sorted by the SQL sort expressions in `order`.
        """
        paths = self.version().paths
        if not paths or any(":/" in path for path in paths):
            raise ValueError(
                f"{self.folder} is not a table that holds all of its own data"
            )
        path_glob = f"{self.folder}/{{{','.join(paths)}}}"
        order_clause = f" ORDER BY {', '.join(order)}" if order else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{path_glob}`{order_clause}"
        )

    def drop_replaced(self, keep_versions: int) -> None:
        """Delete folders committed by this instance that the last `keep_versions` versions do not reference."""
        if len(self._committed) <= keep_versions:
            return
        latest_number = self._newest_number()
        referenced = {
            name
            for offset in range(keep_versions)
            for name in self.version(latest_number - offset).folders
        }
        for folder in self._committed:
            if folder.name not in referenced:
                folder.remove()
        self._committed = [
            folder for folder in self._committed if folder.name in referenced
        ]

    def unused_folders(self) -> list[str]:
        """List the folders from earlier versions and failed jobs that the latest version does not reference."""
        version = self.version()
        referenced = set(version.folders)
        # A folder numbered above the latest version may hold the staged data of a job that is still running.
        names = {
            folder: basename(folder) for folder in self.folder.matches("data/v*-*")
        }
        return [
            folder
            for folder, name in names.items()
            if name not in referenced
            and int(name[1:].partition("-")[0]) <= version.number
        ]

    def _newest_number(self) -> int:
        """Find the latest commit number by exponential search, which relies on commits being numbered without gaps."""
        upper_bound = 1
        while self.folder.has(_commit_file(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self.folder.has(_commit_file(n))
        )

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.folder}/")

    def _resolve(self, path: str) -> str:
        return path if ":/" in path else f"{self.folder}/{path}"

    def _scan(self, version: TableVersion, paths: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published in {self.folder}")
        schema = StructType.fromJson(version.schema)
        if not paths:
            return create_report_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *map(self._resolve, paths), recursiveFileLookup=True
        )

    def _commit(self, version: TableVersion) -> None:
        try:
            (self.folder / _commit_file(version.number)).create_text(
                json.dumps(asdict(version))
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.folder} has moved on from version {version.number - 1}"
            ) from exc


@dataclass(frozen=True)
class RewritePlan:
    """The part of a table that a merge must rewrite. `rows` contains all rows in the `touched` paths."""

    table: Table
    base: TableVersion
    rows: DataFrame
    touched: Sequence[str]
    kept: Sequence[str]

    @property
    def is_large(self) -> bool:
        """Whether `rows` exceeds the target size of one task, so that avoiding a shuffle is worth an extra job."""
        return stored_bytes(self.rows) > TASK_BYTES.of(self.table.spark)

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Prefilter `rows` for a join with `keys` on the table's key. Matching rows are never dropped."""
        return bitmap_semi_join(self.rows, keys) if self.is_large else self.rows

    def holding(self, keys: DataFrame) -> RewritePlan:
        """Prune the files that contain none of `keys`. Reads only the key columns."""
        if not self.touched:
            return self
        matched_df = having_key(
            self.rows.select(*keys.columns, file_name_checksum().alias("_file")),
            keys,
            nulls_match=True,
        )
        return self.narrowed_to(
            checksum for (checksum,) in matched_df.select("_file").distinct().collect()
        )

    def narrowed_to(self, file_name_checksums: Iterable[int]) -> RewritePlan:
        touched, untouched = split_files(self.rows, file_name_checksums)
        # A folder with no touched files remains a single entry, which keeps commits small and listings fast.
        intact_folders = set(map(self.table._resolve, self.touched)) - set(
            map(dirname, touched)
        )
        retained_paths = dict.fromkeys(
            dirname(path) if dirname(path) in intact_folders else path
            for path in untouched
        )
        return RewritePlan(
            self.table,
            self.base,
            self.table._scan(self.base, touched),
            touched,
            [*self.kept, *retained_paths],
        )

    def draft(
        self, merged_df: DataFrame, copied: DataFrame | None = None
    ) -> StagedCommit:
        """Stage a replacement for `rows`: `merged_df` range-partitioned by key, plus `copied` in its existing order."""
        merged_df = merged_df.to(self.rows.schema)
        key = self.table.key
        merged_df = in_ranges(merged_df, key) if key else merged_df
        return StagedCommit(
            self.table,
            self.base,
            self.kept,
            merged_df if copied is None else copied.unionByName(merged_df),
        )


class StagedCommit:
    """The next version of a table, with its data files written but not yet committed."""

    def __init__(
        self,
        table: Table,
        base: TableVersion,
        retained_paths: Sequence[str],
        rows: DataFrame,
    ):
        self._table = table
        self._folder: OwnedFolder = (table.folder / "data").fresh_folder(
            f"v{base.number + 1}"
        )
        if table.file_per_key:
            rebalanced_df = rows.withColumn("key_value", rows[table.key]).hint(
                "rebalance", "key_value"
            )
            rebalanced_df.write.partitionBy("key_value").parquet(str(self._folder))
        else:
            rows.write.parquet(str(self._folder))

        paths = [table._relative(path) for path in (*retained_paths, str(self._folder))]
        ranges = {path: base.ranges[path] for path in paths if path in base.ranges}
        self._next = TableVersion(
            base.number + 1,
            paths,
            rows.schema.toNullable().jsonValue(),
            base.notes,
            ranges,
        )
        if table.key:
            new_ranges = compute_file_key_ranges(
                table._scan(self._next, [path for path in paths if path not in ranges]),
                table.key,
            )
            ranges = ranges | {
                table._relative(path): stats for path, stats in new_ranges.items()
            }
            self._next = replace(
                self._next, paths=list(ranges) or paths[-1:], ranges=ranges
            )

    @property
    def row_count(self) -> int:
        """The table's row count after this commit. Only valid for tables with a key."""
        return self._next.measured_rows

    def read(self) -> DataFrame:
        """Read the whole table as it will be after this commit."""
        return self._table._scan(self._next, self._next.paths)

    def noting(self, notes: CommitMetadata) -> StagedCommit:
        self._next = replace(self._next, notes={**self._next.notes, **notes})
        return self

    def commit(self, notes: CommitMetadata | None = None) -> StagedCommit:
        self._table._commit(self.noting(notes or {})._next)
        self._table._committed.append(self._folder)
        return self

    def discard(self) -> None:
        self._folder.remove()


def commit_atomically(staged_commits: Sequence[StagedCommit]) -> None:
    """Commit to several tables atomically. All commits depend on one marker file, which is written last."""
    marker = staged_commits[0]._table.folder / f"seals/{uuid.uuid4().hex}"
    for staged in staged_commits:
        staged._next = replace(
            staged._next, valid_with=relpath(str(marker), str(staged._table.folder))
        )
        staged.commit()
    marker.create_text("")
