"""Upserts of source records into a target table on a key that is not guaranteed to be unique.

If the target has duplicate keys, every matching row is updated from the source record. Null keys never match.

A merge has two steps. `find_matches` materializes the few keys present on both sides. `upsert` then copies the
remaining target rows, without shuffling them as long as those keys alone are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sieve import bitmap_semi_join, bitmap_anti_join
from tallyhouse.sources.ranges import file_name_checksum
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)
from tallyhouse.sources.table import StagedCommit, Table

# Each copy increases the overlap between file key ranges, so a large merge re-sorts after this many copies.
COPIES_BETWEEN_SORTS = 15
_COPIES_COLUMN = "copies since sorted"


@dataclass(frozen=True)
class SkipCondition:
    """Target rows to skip: those equal to the source in all `equal_in` columns, and those from the given `batches`."""

    equal_in: Sequence[str] = ()
    batches: Sequence[str] = ()

    def gives_way(self) -> Column:
        """Return a predicate that is true if a target row should be updated from its joined `_record`."""
        is_equal = expr(
            " AND ".join(f"{name} <=> _record.{name}" for name in self.equal_in)
            or "false"
        )
        is_protected = (
            col("batch_id").isin(*self.batches).eqNullSafe(True)
            if self.batches
            else lit(False)
        )
        return ~(is_equal | is_protected)


@dataclass(frozen=True)
class UpsertMatches:
    """Match results for an upsert, which must not run if any target key has several source records (`ambiguous_keys`).

    `shared` has one row per matched key, with the counts of its source records (`source_rows`) and of the target rows
    that they would update (`target_rows`). `origins` identifies the files that contain those target rows.
    """

    key: str
    spared: SkipCondition
    shared: DataFrame
    ambiguous_keys: int
    matching_records: int
    overwritten_rows: int
    spared_rows: int
    origins: Sequence[int]


def draft_upsert(
    table: Table, source: DataFrame, skip_condition: SkipCondition = SkipCondition()
) -> tuple[UpsertMatches, StagedCommit | None]:
    """Stage an upsert of `source` into `table` on its key, rewriting only the files in which a row changes.

    If those files are large, only the rows that may change are joined and sorted, and the rest are copied.
    Returns the matches and the staged commit, which is None if any key is ambiguous.
    """
    source_keys = source.select(table.key).dropna()
    pruned = table.near(source_keys)
    matches = find_matches(
        pruned.candidates(source_keys),
        source,
        table.key,
        skip_condition,
        file_name_checksum() if pruned.touched else None,
    )
    if matches.ambiguous_keys:
        return matches, None
    rewrite = pruned.narrowed_to(matches.origins)
    if not rewrite.is_large:
        return matches, rewrite.draft(upsert(rewrite.rows, source, matches))
    copies_since_sort = rewrite.base.notes.get(_COPIES_COLUMN, 0)
    if copies_since_sort >= COPIES_BETWEEN_SORTS:
        return matches, rewrite.draft(upsert(rewrite.rows, source, matches)).noting(
            {_COPIES_COLUMN: 0}
        )

    update_keys = matches.shared.filter("target_rows > 0").select(table.key)
    with create_scratch_folder(table.spark, "merge") as scratch:
        candidates = materialize(
            bitmap_semi_join(rewrite.rows, update_keys), "candidates", scratch
        )
        staged = rewrite.draft(
            upsert(candidates, source, matches),
            copied=bitmap_anti_join(rewrite.rows, update_keys),
        )
    return matches, staged.noting({_COPIES_COLUMN: copies_since_sort + 1})


def find_matches(
    target: DataFrame,
    source: DataFrame,
    key: str,
    skip_condition: SkipCondition = SkipCondition(),
    file_id: Column | None = None,
) -> UpsertMatches:
    """Find upsert matches, reading only the key and `skip_condition` columns. `file_id` may identify target files."""
    source_aggs = [count("*").alias("source_rows")]
    if skip_condition.equal_in:
        source_aggs.append(F.min(struct(*skip_condition.equal_in)).alias("_record"))
    target_with_file_id = target.withColumn(
        "_origin", lit(None).cast("long") if file_id is None else file_id
    )
    should_update = skip_condition.gives_way()
    matched_keys = (
        skew_join(target_with_file_id, source.groupBy(key).agg(*source_aggs), key)
        .groupBy(key, "source_rows")
        .agg(
            count_if(should_update).alias("target_rows"),
            count_if(~should_update).alias("spared_rows"),
            collect_set(when(should_update, col("_origin"))).alias("origins"),
        )
    )
    totals = struct(
        count_if(col("source_rows") > 1),
        *map(sum_or_zero, ("source_rows", "target_rows", "spared_rows")),
        array_distinct(flatten(collect_set("origins"))),
    )
    matched_keys, metrics = materialize_with_metric(matched_keys, "shared-keys", totals)
    return UpsertMatches(key, skip_condition, matched_keys, *metrics)


def upsert(target: DataFrame, source: DataFrame, matches: UpsertMatches) -> DataFrame:
    """Return `target` with matched rows updated from `source` and unmatched source records inserted.

    Both sides must have the same columns. `target` may be any subset of the table that contains the rows to update.
    """
    if matches.ambiguous_keys:
        raise ValueError(
            f"{matches.ambiguous_keys} stored key(s) have more than one record"
        )
    key = matches.key
    update_keys = matches.shared.filter("target_rows > 0").select(matches.key)
    value_cols = [name for name in target.columns if name != key]
    unchanged = skew_join(target, update_keys, key, "left_anti")
    inserted = skew_join(source, matches.shared.select(key), key, "left_anti")

    updates = skew_join(source, update_keys, key, "left_semi").select(
        key, struct(*value_cols).alias("_record")
    )
    should_update = matches.spared.gives_way()
    updated = skew_join(
        skew_join(target, update_keys, key, "left_semi"), updates, key
    ).select(
        key,
        *(
            when(should_update, col("_record")[name]).otherwise(col(name)).alias(name)
            for name in value_cols
        ),
    )
    return unchanged.unionByName(updated).unionByName(inserted)
