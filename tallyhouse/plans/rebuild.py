"""Rebuild only the models downstream of changed feeds, and count the resulting row changes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count_if,
    greatest,
    lit,
    octet_length,
    rint,
    sha2,
    substring,
    unhex,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.ingest.changes import stage_upsert
from tallyhouse.models.project import MODELS, RunContext, get_downstream_models
from tallyhouse.plans.build import build_models
from tallyhouse.plans.publishing import read_model
from tallyhouse.schemas import BIGINT, BOOLEAN, FEEDS, STRING, Feed, build_schema
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.sizing import bounded_tasks
from tallyhouse.sources.table import StagedCommit
from tallyhouse.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("rows_before", "rows_after", "rows_added", "rows_removed")
_CHANGES_SCHEMA = build_schema(
    model=STRING, rebuilt=BOOLEAN, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)


def rebuild_affected(
    warehouse: Warehouse, landing_dfs: Mapping[Feed, DataFrame], context: RunContext
) -> DataFrame:
    """Upsert the given landing tables, rebuild their downstream models, and report row changes for every model.

    Missing models are built first. Baseline table versions are checkpointed before any upsert commits, so a resumed
    run produces the same report, which is stored in `audit/model_changes`. If there are no new rows, the previous
    report for the same feeds is returned.
    """
    with bounded_tasks(
        warehouse.spark, [*warehouse.base_tables().values(), *landing_dfs.values()]
    ):
        return _rebuild(warehouse, landing_dfs, context)


def _rebuild(
    warehouse: Warehouse, landing_dfs: Mapping[Feed, DataFrame], context: RunContext
) -> DataFrame:
    report, feed_names = warehouse.table(
        "audit/model_changes", _CHANGES_SCHEMA
    ), sorted(feed.name for feed in landing_dfs)
    if missing_models := [
        name for name in MODELS if not warehouse.model(name).exists()
    ]:
        build_models(
            warehouse,
            warehouse.base_tables(),
            RunContext(context.as_of),
            missing_models,
        ).raise_errors()

    def stage_feed_upsert(feed: Feed) -> StagedCommit | None:
        return stage_upsert(
            warehouse.base(feed), feed, landing_dfs[feed], context.batch_id
        )[1]

    staged_commits = list(
        filter(None, run_concurrently(warehouse.spark, stage_feed_upsert, landing_dfs))
    )
    saved_versions = report.note("versions_before")
    if not staged_commits and not saved_versions and report.note("feeds") == feed_names:
        return report.read()

    tables = {feed.base_table: warehouse.base(feed) for feed in FEEDS}
    tables |= {
        name: warehouse.model(name)
        for name, model in MODELS.items()
        if not model.is_view
    }
    baseline_versions = saved_versions or {
        name: table.version().number for name, table in tables.items()
    }
    feed_names = (
        sorted({*feed_names, *report.note("feeds")}) if saved_versions else feed_names
    )
    report.record({"versions_before": baseline_versions, "feeds": feed_names})
    for staged in staged_commits:
        staged.commit()
    affected_models = get_downstream_models(
        feed for feed in FEEDS if feed.name in feed_names
    )
    unaffected_dfs = {
        name: read_model(warehouse, name)
        for name in MODELS
        if name not in affected_models
    }
    build = build_models(
        warehouse, warehouse.base_tables() | unaffected_dfs, context, affected_models
    )
    build.raise_errors()
    baseline_dfs = {
        name: table.read(baseline_versions[name]) for name, table in tables.items()
    }

    def diff_model(name: str) -> dict:
        before_df = (
            MODELS[name].apply(baseline_dfs, context)
            if MODELS[name].is_view
            else baseline_dfs[name]
        )
        if name in affected_models:
            counts = count_row_changes(
                before_df.drop("last_updated"),
                build.relations[name].drop("last_updated"),
            )
        else:
            row_count = before_df.count()
            counts = row_count, row_count, 0, 0
        return {
            "model": name,
            "rebuilt": name in affected_models,
            **dict(zip(_COUNT_COLUMNS, counts)),
        }

    changes_df = create_report_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, diff_model, MODELS),
        _CHANGES_SCHEMA,
    )
    return report.replace(changes_df.coalesce(1), {"versions_before": None})


def count_row_changes(
    before_df: DataFrame, after_df: DataFrame
) -> tuple[int, int, int, int]:
    """Return the (before, after, added, removed) row counts, comparing whole rows and counting duplicates.

    Doubles are quantized to 1e-9. Bucket boundaries have an irrational offset so that no round amount falls on one,
    where summation order could change its bucket. Only row hashes are shuffled, regardless of row width.
    """
    # Adding zero normalizes -0.0 to 0.0.
    normalized_cols = [
        (
            rint(F.col(name) * 1e9 + 1 / math.pi) + 0.0
            if data_type == "double"
            else F.col(name)
        )
        for name, data_type in after_df.dtypes
    ]
    n_old = F.col("_old")
    n_new = F.col("_new")
    row_hash = _hash_row(normalized_cols).alias("_row")
    hashes_df = before_df.select(row_hash, lit(False).alias("_is_new")).union(
        after_df.select(row_hash, lit(True))
    )
    count_exprs = count_if(~F.col("_is_new")).alias("_old"), count_if("_is_new").alias(
        "_new"
    )
    total_exprs = map(
        sum_or_zero,
        (n_old, n_new, greatest(n_new, n_old) - n_old, greatest(n_new, n_old) - n_new),
    )
    return tuple(hashes_df.groupBy("_row").agg(*count_exprs).agg(*total_exprs).first())


def _hash_row(columns: Sequence[Column]) -> Column:
    """Hash a row to 128 bits of SHA-256. Values are length-prefixed (-1 for null) to keep the encoding unambiguous."""
    string_cols = [col.cast("string") for col in columns]
    parts = (
        part
        for col in string_cols
        for part in (coalesce(octet_length(col), lit(-1)).cast("string"), col)
    )
    return unhex(substring(sha2(concat_ws(",", *parts), 256), 1, 32))
