"""Logistic regression, fitted with MLlib and stored as a table of weights.

Scoring is a plain column expression, so it needs no ML vectors and stays within whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, struct

from tallyhouse.functions.numbers import as_double
from tallyhouse.schemas import DOUBLE, STRING, build_schema
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.scratch import materialize_with_metric
from tallyhouse.sources.table import CommitMetadata, Table

_INTERCEPT = "(intercept)"
_WEIGHTS_SCHEMA = build_schema(feature=STRING, weight=DOUBLE)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights keyed by feature name, including the intercept."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column
    ) -> LogisticModel:
        """Fit by iteratively reweighted least squares (IRLS), which needs few passes for a small feature set."""
        train_df, (num_rows, num_positives) = materialize_with_metric(
            df.select(
                array(*map(as_double, features.values())).alias("values"),
                as_double(label).alias("label"),
            ),
            "examples",
            struct(count("*"), count_if(col("label") == 1)),
        )
        if num_positives in (0, num_rows):
            # With at most one class, fit only the intercept. A pseudocount of 0.5 per class keeps the log-odds finite.
            return cls(
                {
                    _INTERCEPT: math.log(
                        (num_positives + 0.5) / (num_rows - num_positives + 0.5)
                    )
                }
            )

        # The L2 penalty has the weight of one example, which prevents overconfident fits on very small datasets.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1 / num_rows, maxIter=12, tol=1e-2
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("values"))
        )
        return cls(
            {
                _INTERCEPT: model.intercept,
                **dict(zip(features, model.coefficients.toArray().tolist())),
            }
        )

    @classmethod
    def load(cls, table: Table) -> LogisticModel:
        return cls(dict(table.read().collect()))

    def save(self, table: Table, metadata: CommitMetadata | None = None) -> None:
        rows = (
            {"feature": name, "weight": weight} for name, weight in self.weights.items()
        )
        table.replace(
            create_report_df(table.spark, rows, _WEIGHTS_SCHEMA).coalesce(1), metadata
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            column * self.weights.get(name, 0.0) for name, column in features.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.weights[_INTERCEPT]))))
