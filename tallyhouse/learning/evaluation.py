"""Evaluate predictions against actual outcomes and record the metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, expr, floor, lit

from tallyhouse.functions.numbers import as_double, safe_divide
from tallyhouse.schemas import DATE, DOUBLE, STRING, TIMESTAMP, build_schema
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

# Probabilities are binned at this resolution to bound the number of rows that must be sorted.
_PROBABILITY_BINS = 10_000


def model_metrics_table(warehouse: Warehouse) -> Table:
    schema = build_schema(
        model=STRING, cutoff=DATE, metric=STRING, value=DOUBLE, measured_at=TIMESTAMP
    )
    return warehouse.table("audit/model_quality", schema)


def record_model_metrics(
    warehouse: Warehouse, model_name: str, cutoff: date, metrics: DataFrame
) -> None:
    """Unpivot the single-row `metrics` DataFrame and append one row per metric to the audit table."""
    metric_rows = metrics.select(*map(as_double, metrics.columns)).unpivot(
        [], None, "metric", "value"
    )
    audit_cols = {
        "model": lit(model_name),
        "cutoff": lit(cutoff),
        "measured_at": current_timestamp(),
    }
    model_metrics_table(warehouse).append(metric_rows.withColumns(audit_cols))


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the ROC AUC, the mean predicted probability and the actual positive rate."""
    bins = predictions.groupBy(
        floor(col(probability_col) * _PROBABILITY_BINS).alias("step")
    ).agg(
        count_if(label_col).alias("hits"),
        count_if(~col(label_col)).alias("misses"),
        F.sum(probability_col).alias("expected_hits"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - col("misses") / 2
    row_count = F.sum("hits") + F.sum("misses")
    return bins.withColumn("misses_below", negatives_below).agg(
        row_count.alias("rows"),
        safe_divide(
            expr("sum(hits * misses_below)"), as_double(F.sum("hits")) * F.sum("misses")
        ).alias("auc"),
        safe_divide(F.sum("expected_hits"), row_count).alias("mean_probability"),
        safe_divide(F.sum("hits"), row_count).alias("actual_share"),
    )
