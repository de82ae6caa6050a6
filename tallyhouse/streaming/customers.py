"""Streaming deduplication of customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.models.staging import filter_valid_customers
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Batch, make_append_change, start_job


def distinct_customers_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/distinct_customers", CUSTOMERS.schema)


def deduplicate_customers(
    warehouse: Warehouse, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each valid customer record, dropping duplicates however late they arrive.

    A streaming `dropDuplicates` would shuffle all duplicates of a record to one task. Partial aggregation combines
    them before the shuffle, and a record is new if and only if it has appeared in the current batch alone.
    """
    table = distinct_customers_table(warehouse)
    first_seen_df = (
        filter_valid_customers(landed)
        .withColumn("batch_time", current_timestamp())
        .groupBy(CUSTOMERS.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def process_batch(batch: Batch) -> None:
        if batch.is_applied_to(table):
            # The batch must be evaluated to update the state store, even if the table already has its rows.
            batch.rows.write.format("noop").mode("append").save()
        batch.apply(make_append_change(table, batch.rows))

    return start_job(
        "distinct_customers",
        first_seen_df,
        warehouse,
        process_batch,
        every,
        output_mode="update",
    )
