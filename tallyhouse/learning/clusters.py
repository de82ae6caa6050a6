"""K-means customer segmentation on recency, frequency and monetary value (RFM), an alternative to fixed thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
)
from pyspark.sql.types import ArrayType

from tallyhouse.analytics.facts import purchases
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import days_since
from tallyhouse.functions.numbers import as_double, sum_or_zero
from tallyhouse.schemas import DOUBLE, STRING, build_schema
from tallyhouse.sources.frames import create_report_df
from tallyhouse.sources.scratch import materialize_with_metric
from tallyhouse.sources.warehouse import Warehouse

RFM_FEATURES = ("recency_days", "frequency", "monetary")

_MODEL_TABLE = "learned/customer_clusters"

# One row per feature: its standardization parameters and its coordinate in each centroid.
_MODEL_SCHEMA = build_schema(
    measure=STRING, mean=DOUBLE, deviation=DOUBLE, centres=ArrayType(DOUBLE)
)

# Resolution of the grid used to bin customers, in cells per standard deviation.
_CELLS_PER_STDDEV = 8


def compute_rfm_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's days since the last order, order count and sum of positive amounts."""
    return (
        purchases(orders, before=as_of)
        .groupBy("customer_id")
        .agg(
            days_since(F.max("order_date"), as_of).alias("recency_days"),
            count("*").alias("frequency"),
            as_double(
                sum_or_zero(expr("if(total_amount > 0, total_amount, NULL)"))
            ).alias("monetary"),
        )
    )


def _standardize(scaler: Mapping) -> Column:
    return (
        (log1p(scaler["measure"]) - scaler["mean"]) / scaler["deviation"]
        if scaler["deviation"]
        else lit(0.0)
    )


def train_clusters(
    warehouse: Warehouse, rfm_df: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> None:
    """Run k-means several times on standardized log features and save the scaling parameters and best centroids.

    Customers are binned into a fine grid, and k-means runs on the non-empty cells, weighted by customer count. Every
    customer contributes to the fit, but the input is scanned only twice regardless of the number of iterations.
    """
    log_features = map(log1p, RFM_FEATURES)
    moments = (
        struct(avg(col).alias("mean"), stddev_pop(col).alias("deviation"))
        for col in log_features
    )
    scalers = [
        {"measure": name, **stats.asDict()}
        for name, stats in zip(RFM_FEATURES, rfm_df.agg(*moments).first())
    ]

    scaled_cols = [_standardize(scaler) for scaler in scalers]
    cells = rfm_df.groupBy(
        array(*(floor(col * _CELLS_PER_STDDEV) for col in scaled_cols)).alias("cell")
    ).agg(array(*map(avg, scaled_cols)).alias("point"), count("*").alias("customers"))
    cells, cell_count = materialize_with_metric(cells, "cluster-cells", count("*"))
    if cell_count <= num_clusters:
        centroids = [row.point for row in cells.collect()]
    else:
        train_df = cells.withColumn("features", array_to_vector("point"))
        models = run_concurrently(
            warehouse.spark,
            lambda seed: KMeans(
                k=num_clusters, seed=seed, weightCol="customers", tol=0.01
            ).fit(train_df),
            range(num_runs),
        )
        centroids = [
            centroid.tolist()
            for centroid in min(
                models, key=lambda model: model.summary.trainingCost
            ).clusterCenters()
        ]

    rows = (
        {**scaler, "centres": [centroid[axis] for centroid in sorted(centroids)]}
        for axis, scaler in enumerate(scalers)
    )
    warehouse.table(_MODEL_TABLE).replace(
        create_report_df(warehouse.spark, rows, _MODEL_SCHEMA).coalesce(1)
    )


def assign_clusters(warehouse: Warehouse, rfm_df: DataFrame) -> DataFrame:
    """Assign each buyer, including unseen ones, to the nearest saved centroid. Cluster 0 ordered most recently."""
    scalers = warehouse.table(_MODEL_TABLE).read().collect()
    distances = [
        sum(
            (_standardize(scaler) - coordinate) ** 2
            for scaler, coordinate in zip(scalers, centroid)
        )
        for centroid in zip(*(scaler.centres for scaler in scalers))
    ]
    distances = array(*distances or [lit(0.0)])
    return rfm_df.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
