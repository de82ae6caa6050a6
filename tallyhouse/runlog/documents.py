"""Ingest JSON run result documents into the run log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnull,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from tallyhouse.functions.json import json_object_expr, json_value_expr
from tallyhouse.functions.text import percent_decode
from tallyhouse.operators.joins import anti_join
from tallyhouse.schemas import DOUBLE, STRING, TIMESTAMP, build_schema
from tallyhouse.sources.scratch import materialize_with_metric
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Result fields stored in the run log.
_RESULT_SCHEMA = build_schema(unique_id=STRING, status=STRING, execution_time=DOUBLE)


def unlogged_runs_table(warehouse: Warehouse) -> Table:
    """Return the audit table of runs whose last ingestion attempt ended in `missing`, `unparsable` or `no_results`."""
    return warehouse.table(
        "audit/unlogged_runs",
        build_schema(batch_id=STRING, logged_at=TIMESTAMP, problem=STRING),
    )


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one run per `<batch id>.json` file in `folder`, using the file modification time as `logged_at`."""
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.json").select(
        percent_decode(regexp_replace("_metadata.file_name", r"\.json$", "")).alias(
            "batch_id"
        ),
        col("_metadata.file_modification_time").alias("logged_at"),
        col("value").alias("document"),
    )


def parse_documents(runs: DataFrame) -> DataFrame:
    """Parse each run's document into `results`, setting `problem` if the run cannot be logged.

    Result fields that are missing or have the wrong JSON type are null.
    """
    fields_ddl = ", ".join(f"{name} VARIANT" for name in _RESULT_SCHEMA.names)
    single_pass = (
        json_object_expr("document", f"results ARRAY<STRUCT<{fields_ddl}>>")
        + ".results"
    )
    # Any non-object element fails the single-pass parse. Fall back to an array of strings and parse each separately.
    as_strings = json_object_expr("document", "results ARRAY<STRING>")
    # A JSON string read as STRING loses its quotes and may look like an object. VARIANT preserves the original type.
    as_variants = f"nvl({json_object_expr('document', 'results ARRAY<VARIANT>')}.results, array())"
    parsed_element = f"if(schema_of_variant(element) = 'STRING', NULL, {json_object_expr('text', fields_ddl)})"
    fallback = f"zip_with({as_strings}.results, {as_variants}, (text, element) -> {parsed_element})"
    values = ", ".join(
        f"{json_value_expr(f'result.{field.name}', field.dataType)} AS {field.name}"
        for field in _RESULT_SCHEMA
    )
    parse_attempts = (
        expr(f"transform({parsed}, result -> struct({values}))")
        for parsed in (single_pass, fallback)
    )
    results = coalesce(*parse_attempts)

    error_reason = (
        when(size("results") > 0, None)
        .when(isnull("document"), "missing")
        .when(expr(as_strings).isNull(), "unparsable")
        .otherwise("no_results")
    )
    return runs.withColumn("results", results).select(
        "batch_id", "logged_at", "results", error_reason.alias("problem")
    )


def to_log_entries(parsed: DataFrame) -> DataFrame:
    """Explode parsed documents into one log entry per result."""
    # IDs have the form model.<project>.<name> or test.<project>.<name>.<hash>.
    node_name = coalesce(get(split("unique_id", r"\."), 2), lit("unknown"))
    entries = parsed.select(
        inline("results"), col("logged_at").alias("execution_date"), "batch_id"
    )
    return entries.withColumn("model_name", node_name)


def log_documents(warehouse: Warehouse, runs: DataFrame) -> int:
    """Append results from documents not yet in the run log, and return the number of runs without usable results.

    Ingestion is idempotent because the log itself tracks which documents have been loaded. Runs without
    usable results stay in `unlogged_runs_table` until a valid document is ingested.
    """
    run_log = warehouse.run_log
    unlogged_table = unlogged_runs_table(warehouse)
    new_runs = anti_join(
        runs, run_log.read().filter("from_document").select("batch_id")
    ).dropDuplicates(["batch_id"])
    parsed, invalid_count = materialize_with_metric(
        parse_documents(new_runs), "run-documents", count("problem")
    )

    if invalid_count or unlogged_table.exists():
        unlogged_table.draft_for_keys(
            parsed.select("batch_id"), parsed.filter("problem IS NOT NULL")
        ).commit()
    if invalid_count:
        logger.warning(
            "%d run(s) have no usable result document; see %s",
            invalid_count,
            unlogged_table.folder,
        )
    run_log.append(to_log_entries(parsed).withColumn("from_document", lit(True)))
    return invalid_count
