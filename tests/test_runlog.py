"""Tests for run log ingestion and lineage. All documents, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

from tallyhouse.runlog.documents import log_documents, unlogged_runs_table
from tallyhouse.runlog.durations import find_slow_runs
from tallyhouse.runlog.lineage import critical_paths
from tallyhouse.schemas import INPUT_TABLES, RUN_LOG_SCHEMA
from tests.support import frame, collect_rows, utc

NIGHTLY_RUN_TIME = utc("2025-07-01 23:00")


def document(*model_names: str) -> str:
    return json.dumps(
        {
            "results": [
                {"unique_id": f"model.shop.{name}", "status": "success"}
                for name in model_names
            ]
        }
    )


def test_documents_are_logged_once_and_invalid_ones_are_tracked_until_fixed(
    spark, warehouse
):
    def ingest_documents(**documents: str | None) -> int:
        runs = [
            (batch_id, NIGHTLY_RUN_TIME, text) for batch_id, text in documents.items()
        ]
        return log_documents(
            warehouse, frame(spark, INPUT_TABLES["run_results"], runs * 2)
        )

    def read_unlogged_runs() -> dict[str, str]:
        return dict(
            collect_rows(unlogged_runs_table(warehouse).read(), "batch_id", "problem")
        )

    assert (
        ingest_documents(
            a=document("x", "x"), b=document("y")[:-3], c=None, d=document()
        )
        == 3
    )
    assert read_unlogged_runs() == {
        "b": "unparsable",
        "c": "missing",
        "d": "no_results",
    }
    files_before = set(warehouse.run_log.read().inputFiles())

    assert ingest_documents(a=document("x", "x"), b=document("y")) == 0
    assert read_unlogged_runs() == {"c": "missing", "d": "no_results"}
    assert collect_rows(warehouse.run_log.read(), "batch_id", "model_name") == [
        ("a", "x"),
        ("a", "x"),
        ("b", "y"),
    ]
    assert files_before < set(warehouse.run_log.read().inputFiles())


def test_slow_run_detection_has_no_false_positives_with_zero_variance(spark):
    durations = [86_400.1] * 50 + [86_400.2]
    runs = [
        (None, "a", "success", seconds, NIGHTLY_RUN_TIME + timedelta(day), f"run-{day}")
        for day, seconds in enumerate(durations)
    ]
    (slow_run,) = find_slow_runs(frame(spark, RUN_LOG_SCHEMA, runs)).collect()
    assert (
        slow_run.batch_id,
        slow_run.earlier_runs,
        slow_run.mean_seconds,
        slow_run.stddev_seconds,
    ) == ("run-50", 50, 86_400.1, 0.0)


def test_double_encoded_result_is_not_parsed_as_an_object(spark, warehouse):
    valid_result, result_to_encode = (
        {"unique_id": f"model.shop.{name}", "status": "error"}
        for name in ("real", "ghost")
    )
    runs = [
        (
            "a",
            NIGHTLY_RUN_TIME,
            json.dumps({"results": [json.dumps(result_to_encode), valid_result, 7]}),
        )
    ]
    log_documents(warehouse, frame(spark, INPUT_TABLES["run_results"], runs))
    assert collect_rows(warehouse.run_log.read(), "model_name", "status") == [
        ("real", "error"),
        *[("unknown", None)] * 2,
    ]


def test_critical_path_traverses_unlogged_models_and_excludes_cycles(spark):
    durations = [("a", 1.0), ("a", 4.0), ("c", 2.0), ("x", 5.0), ("y", 3.0)]
    log_df = frame(
        spark,
        RUN_LOG_SCHEMA,
        [
            (f"model.shop.{name}", name, "success", seconds, NIGHTLY_RUN_TIME, "run")
            for name, seconds in durations
        ],
    )
    refs_df = frame(
        spark,
        INPUT_TABLES["model_refs"],
        [("b", "a"), ("c", "b"), ("x", "y"), ("y", "x")],
    )
    assert collect_rows(critical_paths(log_df, refs_df)) == [
        ("run", 4, 14.0, 6.0, 14 / 6)
    ]
