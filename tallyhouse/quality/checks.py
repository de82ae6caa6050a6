"""Evaluate data quality rules to get failure counts, failing values and failing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import regex_fullmatch
from tallyhouse.operators.joins import skew_join, anti_join
from tallyhouse.quality.rules import AS_OF, ERROR, Rule

# Row-level rules validate each row independently; table-level rules compare a value against other rows.
_ROW_LEVEL_RULES = ("not_null", "between", "in_set", "regex")
_TABLE_LEVEL_RULES = ("unique", "relationships")


@dataclass(frozen=True)
class RuleResult:
    """Result of one rule. `failures` counts duplicated values for `unique`, 1 for a wrong type, else failing rows."""

    rule: Rule
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0

    @property
    def is_error(self) -> bool:
        return not self.passed and self.rule.severity == ERROR

    @property
    def problem(self) -> str:
        """Failure message for alerting."""
        return f"{self.rule.model} breaks {self.rule.name} ({self.failures} failures)"


@dataclass(frozen=True)
class RuleChecker:
    """Evaluates rules as of a given date. `relations` holds the models referenced by `relationships` rules."""

    as_of: date
    relations: Mapping[str, DataFrame]

    def check(
        self, df: DataFrame, rules: Sequence[Rule]
    ) -> tuple[int, list[RuleResult]]:
        """Return the row count and each rule's result, computed in a single pass over `df` without joins."""
        rules_by_alias = {f"_rule_{index}": rule for index, rule in enumerate(rules)}
        group_cols = list(
            dict.fromkeys(
                rule.column for rule in rules if rule.kind in _TABLE_LEVEL_RULES
            )
        )

        def sum_counts(alias: str) -> Column:
            # Each row is counted once per grouping set, so divide by the number of sets.
            return expr(f"nvl(sum({alias}), 0) DIV {max(len(group_cols), 1)}")

        def count_failures(alias: str, rule: Rule) -> Column:
            match rule.kind:
                case "unique":
                    return count_if(isnotnull(rule.column) & (col("_rows") > 1))
                case "relationships":
                    return sum_or_zero(
                        when(isnotnull(rule.column) & (col(alias) == 0), col("_rows"))
                    )
                case "type_list":
                    return self.violation(df, rule).cast("long")
            return sum_counts(alias)

        total_exprs = [
            sum_counts("_rows"),
            *(count_failures(alias, rule) for alias, rule in rules_by_alias.items()),
        ]
        row_count, *failure_counts = (
            self._tallies(df, rules_by_alias, group_cols).agg(*total_exprs).first()
        )
        return row_count, list(map(RuleResult, rules, failure_counts))

    def _tallies(
        self, df: DataFrame, rules: Mapping[str, Rule], group_cols: Sequence[str]
    ) -> DataFrame:
        """Aggregate to one row per value of each column in `group_cols`, or to a single row if it is empty.

        `_rows` counts the rows with that value. A row-level rule's column counts its violations, and a
        `relationships` rule's column counts the matching rows in the referenced model.
        """
        flags = (
            self.violation(df, rule).alias(alias)
            for alias, rule in rules.items()
            if rule.kind in _ROW_LEVEL_RULES
        )
        flagged_df = df.select(*group_cols, lit(True).alias("_rows"), *flags)
        for alias, rule in rules.items():
            if rule.kind == "relationships":
                reference_df = self._known_values(rule).withColumn(alias, lit(True))
                flagged_df = flagged_df.unionByName(
                    reference_df, allowMissingColumns=True
                )
        grouped = (
            flagged_df.groupingSets([[column] for column in group_cols], *group_cols)
            if group_cols
            else flagged_df
        )
        return grouped.agg(
            *(
                count_if(name).alias(name)
                for name in flagged_df.columns
                if name not in group_cols
            )
        )

    def failing_values(self, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return each value that violates a rule, cast to string, with its row count."""

        def build_failure_columns(rule: Rule) -> list[Column]:
            labels = {
                "model": rule.model,
                "column_name": rule.column,
                "rule": rule.kind,
            }
            value = col(rule.column).cast("string").alias("value")
            return [*(lit(label).alias(name) for name, label in labels.items()), value]

        failure_dfs = [
            self._suspect_values(df, rule).select(
                *build_failure_columns(rule), "row_count"
            )
            for rule in rules
            if rule.kind in _TABLE_LEVEL_RULES
        ]
        failure_structs = [
            when(self.violation(df, rule), struct(*build_failure_columns(rule)))
            for rule in rules
            if rule.kind not in _TABLE_LEVEL_RULES
        ]
        if failure_structs:
            violations_df = df.select(inline(array(*failure_structs))).filter(
                "rule IS NOT NULL"
            )
            failure_dfs.append(
                violations_df.groupBy(violations_df.columns).agg(
                    count("*").alias("row_count")
                )
            )
        return reduce(DataFrame.unionByName, failure_dfs)

    def with_broken_rules(self, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Add a `broken_rules` column with the comma-separated names of the rules a row violates, or null if none."""
        flagged_df, name_cols = df, []
        for index, rule in enumerate(rules):
            if rule.kind in _TABLE_LEVEL_RULES:
                invalid_df = self._suspect_values(df, rule).select(
                    rule.column, lit(rule.name).alias(f"_rule_{index}")
                )
                flagged_df = skew_join(flagged_df, invalid_df, rule.column, "left")
                name_cols.append(col(f"_rule_{index}"))
            else:
                name_cols.append(when(self.violation(df, rule), rule.name))
        return flagged_df.select(
            *df.columns,
            nullif(concat_ws(",", *name_cols), lit("")).alias("broken_rules"),
        )

    def breaks_any(self, df: DataFrame, rules: Sequence[Rule]) -> Column:
        """Build a predicate for rows that violate any of the rules. Table-level rules are not supported."""
        return reduce(
            or_, (self.violation(df, rule) for rule in rules), lit(False)
        ).eqNullSafe(True)

    def violation(self, df: DataFrame, rule: Rule) -> Column:
        """Build a predicate that is true for rows violating the rule, and false or null otherwise."""
        value = col(rule.column)
        params = rule.parameters
        match rule.kind:
            case "not_null":
                return value.isNull()
            case "between":
                low, high = (
                    self.as_of if params.get(bound) == AS_OF else params.get(bound)
                    for bound in ("min", "max")
                )
                return (value < lit(low)) | (value > lit(high))
            case "in_set":
                return value.isNotNull() & ~value.isin(list(params["values"]))
            case "regex":
                return ~regex_fullmatch(value, params["pattern"])
            case "type_list":
                return lit(
                    df.schema[rule.column].dataType.simpleString()
                    not in params["types"]
                )
        raise ValueError(
            f"A single row cannot tell whether it breaks a {rule.kind} rule"
        )

    def _suspect_values(self, df: DataFrame, rule: Rule) -> DataFrame:
        """Return the values that violate a table-level rule. Pre-aggregating reduces even hot keys to one row."""
        counts_df = (
            df.filter(isnotnull(rule.column))
            .groupBy(rule.column)
            .agg(count("*").alias("row_count"))
        )
        if rule.kind == "unique":
            return counts_df.filter("row_count > 1")
        return anti_join(counts_df, self._known_values(rule))

    def _known_values(self, rule: Rule) -> DataFrame:
        """Select the column referenced by a `relationships` rule, aliased to the rule's own column name."""
        return self.relations[rule.target].select(
            col(rule.parameters["column"]).alias(rule.column)
        )
