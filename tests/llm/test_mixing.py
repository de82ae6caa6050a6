"""Tests for source mixing. All documents are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tallyhouse.llm import mixing, queries
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import executed_plan, frame, collect_rows, spark_settings


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute target sizes by capping sources and redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        if not (
            over_cap := {
                name: 3 * sizes[name]
                for name in uncapped
                if scale * weights[name] > 3 * sizes[name]
            }
        ):
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= over_cap


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_redistributes_excess_until_no_source_exceeds_cap(spark, settings):
    sizes = {
        "B": 10,
        "a": 300,
        "b": 0,
        "c": 2000,
        "d": 9000,
        "é": 700,
        "\uffff": 1,
        "😀": 450,
        None: 5000,
    }
    sources = frame(spark, "source string, source_size long", sizes.items())
    with spark_settings(spark, settings):
        plan = mixing.compute_sampling_rates(
            mixing.assign_weights_round_robin(sources, (5, 2, 1))
        ).toArrow()
    assert dict(collect_rows(plan, "source", "target")) == pytest.approx(
        compute_expected_targets(sizes)
    )
    rates = dict(collect_rows(plan, "source", "rate"))
    assert (rates["B"], rates["b"], max(rates.values())) == (3, 0, 3)


def test_resampling_approximates_targets_regardless_of_partitioning(spark):
    source_expr = "CASE WHEN id % 50 = 0 THEN 'a' WHEN id % 5 = 0 THEN 'b' WHEN id % 7 > 0 THEN 'hot' END AS source"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id % 9)) AS text", source_expr
    )
    rates = queries.plan_mix(docs)
    planned = (
        mixing.with_copy_counts(docs.withColumn("size", mixing.word_count()), rates)
        .toArrow()
        .to_pandas()
    )
    for _, rows in planned.groupby("source", dropna=False):
        assert (rows["size"] * rows.copies).sum() == pytest.approx(
            rows.target.iloc[0], rel=0.05
        )
        assert set(rows.copies) <= {
            math.floor(rows.rate.iloc[0]),
            math.ceil(rows.rate.iloc[0]),
        }

    mixed = mixing.resample_documents(docs.repartition(3), rates)
    assert Counter(mixed.toArrow()["doc_id"].to_pylist()) == Counter(
        dict(zip(planned.doc_id, planned.copies))
    )
    assert not [
        node
        for node in ("Python", "Arrow", "NestedLoop")
        if node in executed_plan(mixed)
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        (2, "", None),
        (3, "c", None),
        (3, "c", None),
        (4, "", "wordless"),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string, source string", rows)
    )
    mixed = mixing.resample_documents(docs, queries.plan_mix(docs))
    assert mixed.columns == docs.columns
    assert collect_rows(mixed) == collect_rows(docs.where("source IS NULL"))


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 300_000]
    counts = dict(
        collect_rows(
            documents(spark, texts).select("doc_id", mixing.word_count().alias("size"))
        )
    )
    assert counts == {
        doc_id: len((text or "").encode().split()) for doc_id, text in enumerate(texts)
    }
