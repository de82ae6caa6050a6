"""Nightly pipeline: load the four feeds, rebuild and test the models, and log the run under one batch id."""

from __future__ import annotations

import logging
import os
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.ingest.load import SKIPPED, LoadResult, load_batches
from tallyhouse.models.project import RunContext, fresh_batch_id
from tallyhouse.plans.build import BuildReport, build_models, skip_models
from tallyhouse.quality.rules import Rule, downgrade_to_warnings, shop_rules
from tallyhouse.runlog.entries import make_log_entry
from tallyhouse.schemas import BIGINT, FEEDS, STRING, Feed, build_schema
from tallyhouse.sources.deliveries import find_deliveries_for_day
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.location import Location
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = build_schema(
    relation=STRING,
    layer=STRING,
    status=STRING,
    row_count=BIGINT,
    batch_rows=BIGINT,
    failed_rules=BIGINT,
)


def _to_log_status(load: LoadResult) -> str:
    """Map a load result to its run log status."""
    if load.is_loaded:
        return "success"
    return "skipped" if load.status == SKIPPED else "error"


class RunFailedError(RuntimeError):
    """Raised when a load was rolled back or rejected, or a model was not published."""


@dataclass(frozen=True)
class NightlyReport:
    loads: Mapping[Feed, LoadResult]
    build: BuildReport

    @property
    def batch_id(self) -> str:
        return self.build.batch_id

    @property
    def problems(self) -> list[str]:
        """Failure messages for alerting. Empty after a successful run."""
        load_errors = [
            f"the delivery of {feed.name} {load.problem}"
            for feed, load in self.loads.items()
            if load.problem
        ]
        return load_errors + self.build.problems

    def log_details(self, rules: Sequence[Rule]) -> None:
        """Append one run log row per load and per rule. Idempotent for the same batch and results."""
        entries = [
            make_log_entry("load", feed.base_table, _to_log_status(load))
            for feed, load in self.loads.items()
        ]
        entries += self.build.rule_entries(rules)
        self.build.log_once(entries, f"{self.batch_id}/details", entries)

    def raise_on_failure(self) -> None:
        if self.problems:
            raise RunFailedError(
                f"Run {self.batch_id} failed: {'; '.join(self.problems)}"
            )

    def summary(self) -> DataFrame:
        """Return one row per base table and model. `batch_rows` counts the base rows with this batch id."""
        model_rows = (
            {
                "relation": run.model.name,
                "layer": run.model.layer,
                "status": run.log_status,
                "row_count": run.row_count,
                "failed_rules": run.broken_rules,
            }
            for run in self.build.runs
        )
        dfs = [
            *map(self._base_summary, self.loads),
            create_report_df(self.build.warehouse.spark, model_rows, _SUMMARY_SCHEMA),
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _base_summary(self, feed: Feed) -> DataFrame:
        agg_exprs = [
            lit(feed.base_table).alias("relation"),
            lit("base").alias("layer"),
            lit(_to_log_status(self.loads[feed])).alias("status"),
            count("*").alias("row_count"),
            count_if(col("batch_id") == self.batch_id).alias("batch_rows"),
        ]
        return (
            self.build.warehouse.base(feed).read().agg(*agg_exprs).to(_SUMMARY_SCHEMA)
        )


def run_nightly(
    spark: SparkSession,
    files_dir: Location | os.PathLike | str,
    output_dir: Location | os.PathLike | str,
    as_of: date,
    batch_id: str | None = None,
    rules: Sequence[Rule] | None = None,
    warn_only: Collection[str] = (),
    discount_as_rate: bool = False,
    log_details: bool = False,
) -> NightlyReport:
    """Merge the CSV deliveries for `as_of`, then build and test the models if all four loads committed.

    A failed error-severity rule blocks its model and all downstream models, unless the model is listed in
    `warn_only`. If `batch_id` is omitted, a UUID is generated and reused across restarts until the run succeeds.
    A restarted run skips the deliveries and models it has already committed. The run log gets one row per model,
    plus one per load and per rule when `log_details` is set.
    """
    warehouse = Warehouse(spark, output_dir)
    context = RunContext(
        as_of,
        batch_id or _start_or_resume_run(warehouse, as_of),
        discount_as_rate=discount_as_rate,
    )
    logger.info("Run %s starts, as of %s", context.batch_id, as_of)

    rules = downgrade_to_warnings(shop_rules() if rules is None else rules, warn_only)
    deliveries = find_deliveries_for_day(Location(spark, files_dir), as_of)
    loads = load_batches(warehouse, {context.batch_id: deliveries}, retry=True)[
        context.batch_id
    ]
    if all(load.is_loaded for load in loads):
        build = build_models(
            warehouse,
            warehouse.base_tables(),
            context,
            rules=rules,
            base_versions={
                feed.name: warehouse.base(feed).version().number for feed in FEEDS
            },
        )
    else:
        build = skip_models(warehouse, context)

    report = NightlyReport(dict(zip(FEEDS, loads)), build)
    if log_details:
        report.log_details(rules)
    for problem in report.problems:
        logger.error("Run %s failed: %s", report.batch_id, problem)
    if not report.problems and _open_runs_table(warehouse).note(str(as_of)):
        _open_runs_table(warehouse).record({str(as_of): None})
    return report


def _open_runs_table(warehouse: Warehouse) -> Table:
    """Return the metadata-only table that maps dates to the batch ids of started runs that have not yet succeeded."""
    return warehouse.table("state/open_runs")


def _start_or_resume_run(warehouse: Warehouse, run_date: date) -> str:
    """Return the batch id of the unfinished run for `run_date`, registering a new run if there is none."""
    open_runs = _open_runs_table(warehouse)
    if not open_runs.note(str(run_date)):
        open_runs.record({str(run_date): fresh_batch_id()})
    return open_runs.note(str(run_date))
