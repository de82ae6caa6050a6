"""Build, test and publish the models in dependency order.

Each table is written, read back and tested before it is published (write-audit-publish), so readers never see a table
that failed. Independent models run concurrently.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyhouse.concurrency import JobPool, run_concurrently
from tallyhouse.models.project import (
    MODELS,
    Model,
    RunContext,
    model_edges,
    resolve_dependencies,
)
from tallyhouse.quality.checks import RuleChecker, RuleResult
from tallyhouse.quality.results import record_results
from tallyhouse.quality.rules import Rule, get_model_rules
from tallyhouse.runlog.entries import make_log_entry, rule_node_name
from tallyhouse.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INPUT_TABLES,
    RUN_LOG_SCHEMA,
    STRING,
    build_schema,
)
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import fingerprint
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# `failed` means that an error-severity rule was violated; `error` means that a Spark job did not finish.
PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
ERROR = "error"
SKIPPED = "skipped"

_SUMMARY_SCHEMA = build_schema(
    model=STRING,
    layer=STRING,
    materialized=STRING,
    status=STRING,
    broken_rules=BIGINT,
    row_count=BIGINT,
    published=BOOLEAN,
    seconds=DOUBLE,
)


@dataclass(frozen=True)
class ModelRun:
    """The result of building one model. Counts are None if the model was skipped or raised an error."""

    model: Model
    status: str
    published: bool = False
    row_count: int | None = None
    results: Sequence[RuleResult] = ()
    seconds: float = 0.0
    error: Exception | None = None

    @property
    def broken_rules(self) -> int | None:
        return (
            None
            if self.row_count is None
            else sum(not result.passed for result in self.results)
        )

    @property
    def log_status(self) -> str:
        """The run log status of this model."""
        if self.published:
            return "success"
        return SKIPPED if self.status == SKIPPED else ERROR

    def rule_status(self, rule: Rule) -> str:
        """Return the run log status of one of the model's rules."""
        result = next((result for result in self.results if result.rule == rule), None)
        if result is None:
            return SKIPPED
        if result.passed:
            return "pass"
        return "fail" if result.is_error else "warn"


@dataclass(frozen=True)
class BuildReport:
    """The outcome of a build. `relations` holds the published models."""

    warehouse: Warehouse
    context: RunContext
    runs: Sequence[ModelRun]
    relations: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def batch_id(self) -> str:
        return self.context.batch_id

    @property
    def problems(self) -> list[str]:
        """Messages for model build errors and failed error-severity rules. Empty if the build succeeded."""
        errors = [
            f"{run.model.name} could not be built ({run.error})"
            for run in self.runs
            if run.error
        ]
        return errors + [
            result.problem
            for run in self.runs
            for result in run.results
            if result.is_error
        ]

    def raise_errors(self) -> None:
        """Raise the first Spark job error, if any. Rule violations are reported as results and do not raise."""
        for run in self.runs:
            if run.error:
                raise run.error

    def summary(self) -> DataFrame:
        """Return a summary with one row per model."""
        rows = (
            {
                **vars(run),
                "model": run.model.name,
                "layer": run.model.layer,
                "materialized": "view" if run.model.is_view else "table",
                "broken_rules": run.broken_rules,
            }
            for run in self.runs
        )
        return create_report_df(self.warehouse.spark, rows, _SUMMARY_SCHEMA)

    def record(self) -> BuildReport:
        """Write the rule results, the lineage and one run log row per model. A batch logs the same outcome once."""
        writers = self._record_results, self._record_runs, self._record_lineage
        run_concurrently(self.warehouse.spark, lambda writer: writer(), writers)
        return self

    def rule_entries(self, rules: Sequence[Rule]) -> list[dict]:
        """Return a run log entry for each of the `rules` whose model was part of the build."""
        checks = (
            (rule, run)
            for run in self.runs
            for rule in get_model_rules(run.model.name, rules)
        )
        return [
            make_log_entry(
                "test", rule_node_name(rule.model, rule.name), run.rule_status(rule)
            )
            for rule, run in checks
        ]

    def log_once(self, entries: Sequence[dict], label: str, content: object) -> None:
        """Append entries to the run log under this batch, unless `label` was last logged with the same content."""
        batch_metadata = {
            "execution_date": self.context.run_time,
            "batch_id": self.batch_id,
        }
        log_df = create_report_df(
            self.warehouse.spark,
            (entry | batch_metadata for entry in entries),
            RUN_LOG_SCHEMA,
        )
        self.warehouse.run_log.append_once(log_df.coalesce(1), label, content)

    def _record_results(self) -> None:
        if results := [result for run in self.runs for result in run.results]:
            record_results(self.warehouse, results, self.context)

    def _record_runs(self) -> None:
        entries = [
            make_log_entry("model", run.model.name, run.log_status, run.seconds)
            for run in self.runs
        ]
        self.log_once(
            entries,
            self.batch_id,
            [(run.model.name, run.log_status, run.row_count) for run in self.runs],
        )

    def _record_lineage(self) -> None:
        table = self.warehouse.model_refs
        edges = model_edges()
        if table.note("edges") != fingerprint(edges):
            edges_df = create_report_df(
                self.warehouse.spark, edges, INPUT_TABLES["model_refs"]
            )
            table.replace(edges_df.coalesce(1), {"edges": fingerprint(edges)})


def build_models(
    warehouse: Warehouse,
    base_tables: Mapping[str, DataFrame],
    context: RunContext,
    models: Collection[str] = tuple(MODELS),
    rules: Sequence[Rule] = (),
    base_versions: Mapping[str, int] | None = None,
) -> BuildReport:
    """Build `models` and their dependencies, test them against `rules`, publish them, and record the outcome.

    A model that violates an error-severity rule keeps its previous table and everything downstream is skipped; the
    other models continue. `base_versions` makes the build resumable: models that the same batch has already published
    from the same base table versions are not rebuilt. Models passed in `base_tables` are not rebuilt either.
    """
    plan = [
        model for model in resolve_dependencies(models) if model.name not in base_tables
    ]
    input_fingerprint = base_versions and fingerprint(
        (context.settings, base_versions, rules)
    )
    state = _BuildState(
        warehouse, context, plan, rules, input_fingerprint, dict(base_tables)
    )
    with JobPool(warehouse.spark) as pool:
        # Every model is queued after its parents, so a waiting model never blocks one that it depends on.
        for model in plan:
            state.runs[model.name] = pool.submit(state.run, model, state.parents(model))
    runs = [state.runs[model.name].result() for model in plan]
    published = {
        run.model.name: state.relations[run.model.name] for run in runs if run.published
    }
    return BuildReport(warehouse, context, runs, published).record()


def skip_models(warehouse: Warehouse, context: RunContext) -> BuildReport:
    """Record every model as skipped, for a run that stopped before the build step."""
    return BuildReport(
        warehouse, context, [ModelRun(model, SKIPPED) for model in MODELS.values()]
    ).record()


@dataclass(frozen=True)
class _BuildState:
    """State shared by the threads of one build. Each thread adds only the relation of its own model."""

    warehouse: Warehouse
    context: RunContext
    plan: Sequence[Model]
    rules: Sequence[Rule]
    recipe: str | None
    relations: dict[str, DataFrame]
    runs: dict[str, Future] = field(default_factory=dict)

    def parents(self, model: Model) -> list[Future]:
        """Return the upstream runs that must publish before this model can start."""
        rule_targets = [
            rule.target
            for rule in get_model_rules(model.name, self.rules)
            if rule.target
        ]
        if missing := [
            name
            for name in rule_targets
            if name not in self.runs and name not in self.relations
        ]:
            raise ValueError(
                f"A rule of {model.name} points to {missing[0]}, which is not built before it"
            )
        return [
            self.runs[name]
            for name in (*model.parents, *rule_targets)
            if name in self.runs
        ]

    def run(self, model: Model, parents: Sequence[Future]) -> ModelRun:
        if not all(parent.result().published for parent in parents):
            return ModelRun(model, SKIPPED)
        start_time = time.monotonic()
        try:
            return self._resume(model) or self._build(model, start_time)
        except Exception as error:
            logger.exception("Model %s could not be built", model.name)
            return ModelRun(
                model, ERROR, seconds=time.monotonic() - start_time, error=error
            )

    def _build(self, model: Model, start_time: float) -> ModelRun:
        table = self.warehouse.model(model.name)
        df = model.apply(self.relations, self.context)
        staged = None
        if not model.is_view:
            staged = table.draft(df)
            df = staged.read()
        elif model.is_shared_in(self.plan):
            df = materialize(df, model.name)
        row_count, results = RuleChecker(self.context.as_of, self.relations).check(
            df, get_model_rules(model.name, self.rules)
        )
        status = _status_from_results(results)
        seconds = time.monotonic() - start_time

        if status == FAILED:
            if staged:
                staged.discard()
            return ModelRun(model, status, False, row_count, results, seconds)

        failures = [result.failures for result in results]
        build_info = {
            "recipe": self.recipe,
            "row_count": row_count,
            "failures": failures,
            "seconds": seconds,
        }
        metadata = {"build": build_info, "as_of": str(self.context.as_of)}
        if staged:
            staged.commit(metadata)
        else:
            table.record(metadata)
        self._publish(model, df)
        return ModelRun(model, status, True, row_count, results, seconds)

    def _resume(self, model: Model) -> ModelRun | None:
        """Reuse the model's previous run if it was published with the same input fingerprint, or return None."""
        table = self.warehouse.model(model.name)
        build_info = table.note("build") if self.recipe else None
        if not build_info or build_info["recipe"] != self.recipe:
            return None
        results = list(
            map(
                RuleResult,
                get_model_rules(model.name, self.rules),
                build_info["failures"],
            )
        )
        self._publish(
            model,
            (
                model.apply(self.relations, self.context)
                if model.is_view
                else table.read()
            ),
        )
        return ModelRun(
            model,
            _status_from_results(results),
            True,
            build_info["row_count"],
            results,
            build_info["seconds"],
        )

    def _publish(self, model: Model, df: DataFrame) -> None:
        if model.is_view:
            model.apply(self.relations, self.context).createOrReplaceTempView(
                model.name
            )
        self.relations[model.name] = df


def _status_from_results(results: Sequence[RuleResult]) -> str:
    if any(result.is_error for result in results):
        return FAILED
    return PASSED if all(result.passed for result in results) else WARNED
