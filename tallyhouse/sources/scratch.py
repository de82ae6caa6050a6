"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.location import OwnedFolder, Location


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new scratch folder that is accessible to all executors and survives executor loss."""
    return Location(spark, _shared_folder(spark)).fresh_folder(prefix)


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition narrow rows to one partition per core, avoiding small files after a shuffle with many partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def materialize(
    df: DataFrame, prefix: str, parent: OwnedFolder | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size statistics.
    The table lives as long as the `parent` scratch folder, or until the application exits if there is none, since it
    may be read until then.
    """
    folder = (
        parent.fresh_folder(prefix)
        if parent
        else create_scratch_folder(df.sparkSession, prefix)
    )
    df.write.parquet(str(folder))
    (parent or folder).remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def materialize_with_metric(
    df: DataFrame, prefix: str, metric: Column, parent: OwnedFolder | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of the aggregate `metric`, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), prefix, parent
    )
    return materialized_df, observation.get["measure"]


class IterationCheckpoints:
    """Checkpoints for an iterative algorithm. Each is deleted once the next one has been written."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._last: OwnedFolder | None = None

    def write(self, df: DataFrame) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, self._purpose)
        materialized_df = materialize(df, "pass", folder)
        if self._last:
            self._last.remove()
        self._last = folder
        return materialized_df

    def write_measuring(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        observation = Observation()
        return (
            self.write(df.observe(observation, metric.alias("measure"))),
            observation.get["measure"],
        )
