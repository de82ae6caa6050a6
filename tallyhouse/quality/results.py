"""Run data quality checks on models and record each run's rule results in an audit table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.models.project import RunContext
from tallyhouse.quality.checks import RuleChecker, RuleResult
from tallyhouse.quality.rules import ERROR, WARN, Rule, get_model_rules
from tallyhouse.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, build_schema
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

RULE_RESULT_SCHEMA = build_schema(
    model=STRING,
    column_name=STRING,
    rule=STRING,
    severity=STRING,
    failures=BIGINT,
    passed=BOOLEAN,
)


def rule_results_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "audit/rule_results",
        build_schema(RULE_RESULT_SCHEMA, batch_id=STRING, checked_at=TIMESTAMP),
    )


def check_models(
    warehouse: Warehouse,
    relations: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    context: RunContext,
) -> list[RuleResult]:
    """Run every rule against its model in `relations` without stopping on rule failures, and record the results."""
    models = list(dict.fromkeys(rule.model for rule in rules))
    if missing := [name for name in models if name not in relations]:
        raise LookupError(
            f"There are rules for models that are not built: {', '.join(missing)}"
        )
    checker = RuleChecker(context.as_of, relations)
    outputs = run_concurrently(
        warehouse.spark,
        lambda name: checker.check(relations[name], get_model_rules(name, rules)),
        models,
    )
    results = [result for _, model_results in outputs for result in model_results]
    record_results(warehouse, results, context)
    return results


def record_results(
    warehouse: Warehouse, results: Sequence[RuleResult], context: RunContext
) -> None:
    """Append one row per rule, unless the same results are already recorded for this batch."""
    rows = [
        {
            "model": result.rule.model,
            "column_name": result.rule.column,
            "rule": result.rule.kind,
            "severity": result.rule.severity,
            "failures": result.failures,
            "passed": result.passed,
        }
        for result in results
    ]
    audit_columns = {
        "batch_id": lit(context.batch_id),
        "checked_at": lit(context.run_time),
    }
    results_df = create_report_df(
        warehouse.spark, rows, RULE_RESULT_SCHEMA
    ).withColumns(audit_columns)
    rule_results_table(warehouse).append_once(
        results_df.coalesce(1), context.batch_id, content=rows
    )


def store_failing_values(
    warehouse: Warehouse,
    relations: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    as_of: date,
) -> DataFrame:
    """Replace `audit/failing_values` with every value that breaks a rule, and the number of rows that hold it."""
    checker = RuleChecker(as_of, relations)

    def get_failing_values(model: str) -> DataFrame:
        return materialize(
            checker.failing_values(relations[model], get_model_rules(model, rules)),
            "failing-values",
        )

    failure_dfs = run_concurrently(
        warehouse.spark, get_failing_values, dict.fromkeys(rule.model for rule in rules)
    )
    return warehouse.table("audit/failing_values").replace(
        reduce(DataFrame.unionByName, failure_dfs).hint("rebalance")
    )


def read_batch_results(warehouse: Warehouse, batch_id: str) -> DataFrame:
    return (
        rule_results_table(warehouse)
        .read()
        .filter(col("batch_id") == batch_id)
        .select(RULE_RESULT_SCHEMA.names)
    )


def summarize_results_by_model(results: DataFrame) -> DataFrame:
    """Aggregate rule results by model. A model passes unless an error-severity rule failed."""
    error_count, warn_count = (
        count_if(~col("passed") & (col("severity") == severity))
        for severity in (ERROR, WARN)
    )
    return results.groupBy("model").agg(
        count("*").alias("rules"),
        error_count.alias("failed_rules"),
        warn_count.alias("warned_rules"),
        F.sum("failures").alias("failures"),
        (error_count == 0).alias("passed"),
    )
