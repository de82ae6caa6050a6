"""A merge-on-read table of the latest version of each record, with write cost proportional to the batch size.

Each batch only appends to a small delta table (`recent`), which readers merge with the compacted table (`settled`).
Periodic compaction applies the deltas in a single merge, rewriting only the files that contain their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import having_key, anti_join
from tallyhouse.operators.versions import deduplicate_keep_latest, latest_versions
from tallyhouse.settings import Setting
from tallyhouse.sources.table import commit_atomically
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import TableChange

# Number of batches that accumulate in the delta table before compaction.
COMPACT_AFTER_BATCHES = Setting("spark.tallyhouse.settleAfterBatches", 24)


class LatestVersionStore:
    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, key: str):
        self.settled = warehouse.table(name, schema, key)
        self.recent = warehouse.table(f"{name}_recent", schema)
        self._key = key

    def read(self) -> DataFrame:
        """Return the latest row for each upserted key, and all other rows as stored."""
        while True:
            version = self.settled.version()
            compacted_df = self.settled.read()
            delta_df = self.recent.read()
            # Retry if a compaction committed between the reads, as the two snapshots may be inconsistent.
            if self.settled.version() == version:
                return self._overridden(compacted_df, delta_df)

    def of_keys(self, keys: DataFrame) -> DataFrame:
        """Return the latest version for each of `keys`, reading only the files that may contain them."""
        candidates_df = self.settled.near(keys).rows.unionByName(self.recent.read())
        return latest_versions(having_key(candidates_df, keys), self._key)

    def adding(self, updates_df: DataFrame) -> TableChange:
        return self.recent, lambda table: table.draft_addition(
            deduplicate_keep_latest(updates_df, self._key)
        )

    def settle_if_due(self) -> None:
        if len(self.recent.version().paths) < COMPACT_AFTER_BATCHES.of(
            self.recent.spark
        ):
            return
        delta_df = self.recent.read()
        keys = delta_df.select(self._key).dropna()
        plan = self.settled.near(keys).holding(keys)
        commit_atomically(
            [
                plan.draft(self._overridden(plan.rows, delta_df)),
                self.recent.draft(delta_df.limit(0)),
            ]
        )
        self.settled.drop_replaced(keep_versions=2)

    def _overridden(self, compacted_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        keys = delta_df.select(self._key)
        latest_df = deduplicate_keep_latest(
            having_key(compacted_df, keys).unionByName(delta_df), self._key
        )
        return anti_join(compacted_df, keys).unionByName(latest_df)
