"""Deduplication of record versions by landing order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

# Versions are ordered by landing time, with the loader's row number as the tiebreaker.
LANDING_ORDER = ("landed_at", "landing_id")


def latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row for each key. Rows with a null key are dropped."""
    return _deduplicate_by_key(df, keys, max_by)


def deduplicate_keep_first(df: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest row for each key. Rows with a null key are dropped."""
    return _deduplicate_by_key(df, keys, min_by)


def deduplicate_keep_latest(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, plus all rows with a null key, which are treated as distinct records."""
    return latest_versions(df, key).unionByName(df.filter(col(key).isNull()))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    # An aggregate, unlike a ranking window, reduces a hot key to one row per task before the shuffle.
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(agg_func(struct(*value_cols), struct(*LANDING_ORDER)).alias("picked"))
        .select(*(name if name in keys else f"picked.{name}" for name in df.columns))
    )
