"""Tests for the pipeline, and for every query on empty and all-null tables. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow.parquet
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tallyhouse.catalog import get_queries
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import arrow_table, frame, collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
QUERIES = get_queries("llm") | {"pipeline": corpus_pipeline.run}


def write_tables(data_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        table = arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pyarrow.parquet.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    rng = Random(11)
    benchmark_text, texts = generate_text(rng, 20), {
        doc_id: generate_text(rng, 100) for doc_id in range(30)
    }
    texts |= {
        30: None,
        31: "",
        32: "12 34",
        33: texts[5],
        34: f"{texts[6]} ka",
        35: f"{generate_text(rng, 50_000)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "aa", "rare" if doc_id < 2 else None, None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        frame(spark, SCHEMAS["documents"], [*rows, rows[0]])
    )
    data_dir = write_tables(tmp_path, benchmark=[(1, benchmark_text)])
    columns = docs.columns
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), "stage")
        id_counts_by_stage.append(Counter(docs.toArrow()["doc_id"].to_pylist()))

    identified, deduplicated, decontaminated, mixed, written = id_counts_by_stage
    assert identified == Counter([0, *range(30), 33, 34, 35])
    assert deduplicated == Counter([*range(30), 35]) and decontaminated == Counter(
        range(30)
    )
    assert (
        mixed[0] == mixed[1] == 3 and 18 <= mixed.total() - 6 < 28 and written == mixed
    )
    starts, doc_ids, lengths = zip(
        *sorted(collect_rows(docs, "start", "doc_id", "n_tokens"))
    )
    assert list(doc_ids) == sorted(doc_ids) and starts == (0, *accumulate(lengths[:-1]))


@pytest.fixture(scope="module")
def row_counts(request, spark, tmp_path_factory):
    """Run the selected queries concurrently on empty and all-null tables, and yield futures of their row counts."""
    null_tables = {
        n_rows: {name: [{}] * n_rows for name in SCHEMAS} for n_rows in (0, 2)
    }
    data_dirs = {
        n_rows: write_tables(tmp_path_factory.mktemp("corpus"), **tables)
        for n_rows, tables in null_tables.items()
    }

    def count_output_rows(name: str, n_rows: int) -> int:
        return len(QUERIES[name](spark, data_dirs[n_rows]).toArrow())

    selected = (
        item.callspec.params
        for item in request.session.items
        if "row_counts" in item.fixturenames
    )
    cases = [(case["name"], case["rows"]) for case in selected]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(count_output_rows, *case) for case in cases}


@pytest.mark.parametrize("rows", [0, 2])
@pytest.mark.parametrize("name", QUERIES)
def test_query_row_count_on_empty_and_all_null_tables(row_counts, name, rows):
    assert row_counts[name, rows].result() == (0 if name == "pipeline" else rows)
