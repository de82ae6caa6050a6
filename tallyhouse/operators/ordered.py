"""Skew-tolerant running aggregates and lag/lead values over ordered groups of any size.

A window function sorts each group in one task, which fails when one key holds a large share of the rows. This module
uses a sample to find oversized groups and split them into consecutive slices. The window runs per slice, and its
result is merged with the aggregate of the preceding slices. Only slice boundaries and totals are broadcast; their
number scales with the shuffle partitions, not the data. If no group is oversized, a single ordinary window is used.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.settings import MIN_SLICE_ROWS
from tallyhouse.sources.scratch import materialize_with_metric

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32

_GROUP = "_group"
_POSITION = "_position"
_SLICE = "_slice"
_CUTS = "_cuts"
_ONLY_KEY = "_only_key"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be re-aggregated or merged pairwise."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    empty: int | None = None

    def or_empty(self, result: Column | str) -> Column:
        return coalesce(result, lit(self.empty))


def total(value: Column) -> MergeableAggregate:
    """Return a sum aggregate that yields 0 for empty input."""
    return MergeableAggregate(value, F.sum, operator.add, empty=0)


def highest(value: Column) -> MergeableAggregate:
    """Return a max aggregate that ignores nulls. On a struct starting with the sort columns, it picks the last row."""
    return MergeableAggregate(value, F.max, greatest)


def lowest(value: Column) -> MergeableAggregate:
    """Return a min aggregate that ignores nulls."""
    return MergeableAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered ascending with nulls first within each group. Create instances with `in_order`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    is_sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _ONLY_KEY)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Filter rows or add columns between two `fold` calls, reusing the slices and their shuffle."""
        return replace(self, _rows=func(self._rows))

    def fold(
        self,
        earlier: Mapping[str, MergeableAggregate] | None = None,
        later: Mapping[str, MergeableAggregate] | None = None,
    ) -> OrderedGroups:
        """Add columns that aggregate the rows strictly before, or strictly after, each row in its group."""
        aggs = [(name, agg, asc) for name, agg in (earlier or {}).items()]
        aggs += [(name, agg, desc) for name, agg in (later or {}).items()]
        slice_keys = [*self._keys, _SLICE]
        within_slice = self._rows.withColumns(
            {
                name: _running_aggregate(
                    agg, agg.value, slice_keys, self._order, direction
                )
                for name, agg, direction in aggs
            }
        )
        if not self.is_sliced:
            return replace(self, _rows=within_slice)

        across_slices = (
            self._rows.filter(col(_SLICE).isNotNull())
            .groupBy(_group(self._keys).alias(_GROUP), _SLICE)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg, _ in aggs))
            .withColumns(
                {
                    f"_carried_{name}": _running_aggregate(
                        agg, col(name), [_GROUP], [_SLICE], direction
                    )
                    for name, agg, direction in aggs
                }
            )
            .drop(*(name for name, _, _ in aggs))
        )
        merged = (
            within_slice.withColumn(_GROUP, _group(self._keys))
            .join(broadcast(across_slices), [_GROUP, _SLICE], "left")
            .withColumns(
                {
                    name: agg.merge(col(name), agg.or_empty(f"_carried_{name}"))
                    for name, agg, _ in aggs
                }
            )
        )
        return replace(self, _rows=merged.select(*within_slice.columns))


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    at_most: int | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` (empty for a global ordering) and sort each group by `order_by`, which must have no ties.

    `df` is counted and sampled here, so it should be cheap to read twice. Pass a known upper bound on the row count
    as `at_most` to skip the count.
    """
    if not keys:
        # Always 0, but not a literal, which would turn joins on this key into nested loop joins.
        df = df.withColumn(_ONLY_KEY, pmod(F.hash(*order_by), 1))
        keys = [_ONLY_KEY]
    boundaries, max_boundaries = _compute_slice_boundaries(
        df, keys, order_by, df.count() if at_most is None else at_most
    )
    if not max_boundaries:
        return OrderedGroups(
            df.withColumn(_SLICE, lit(0)), keys, order_by, is_sliced=False
        )

    sliced = (
        df.withColumns({_GROUP: _group(keys), _POSITION: struct(*order_by)})
        .join(broadcast(boundaries), _GROUP, "left")
        .withColumn(_SLICE, lit(0))
    )
    # Binary search for the number of boundaries before the row, one bit per step.
    for bit in (1 << shift for shift in reversed(range(max_boundaries.bit_length()))):
        is_after_boundary = f"get({_CUTS}, {_SLICE} | {bit - 1}) < {_POSITION}"
        sliced = sliced.withColumn(
            _SLICE, expr(f"if({is_after_boundary}, {_SLICE} | {bit}, {_SLICE})")
        )
    # Emit the result through a generator to block predicate pushdown. Otherwise Spark would inline every step,
    # each three times into the next, wherever it pushes down a filter on the slice.
    slice_id = explode(array(when(isnotnull(_CUTS), col(_SLICE)))).alias(_SLICE)
    return OrderedGroups(
        sliced.select(*df.columns, slice_id), keys, order_by, is_sliced=True
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int
) -> tuple[DataFrame | None, int]:
    """Return the sorted boundaries of each group larger than one slice, and the maximum boundary count per group."""
    spark = df.sparkSession
    num_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_slice = max(MIN_SLICE_ROWS.of(spark), row_count // num_slices)
    if row_count <= rows_per_slice:
        return None, 0

    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(
        _group(keys).alias(_GROUP), struct(*order_by).alias(_POSITION)
    ).sample(step / rows_per_slice)
    boundaries = (
        sample.withColumn(
            "rank", row_number().over(Window.partitionBy(_GROUP).orderBy(_POSITION))
        )
        .filter(col("rank") % step == 0)
        .groupBy(_GROUP)
        .agg(sort_array(collect_list(_POSITION)).alias(_CUTS))
    )
    # Materialize so that every consumer and every retried task sees the same random sample.
    return materialize_with_metric(
        boundaries, "cut-points", zero_if_null(F.max(size(_CUTS)))
    )


def _group(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct. Struct comparison is null-safe, so a null key forms a regular group."""
    return struct(*keys)


def _running_aggregate(
    agg: MergeableAggregate,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
) -> Column:
    # Following rows are aggregated by sorting descending: a frame ending at "unbounded following" takes quadratic time.
    window = (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return agg.or_empty(agg.aggregate(value).over(window))
