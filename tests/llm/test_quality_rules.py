"""Tests for the quality rules. All texts, including the low-quality ones, are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import QualityThresholds, apply_rules, fit_log_ratios
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows, spark_settings


def test_metrics_match_reference_sql_on_edge_cases_long_texts_and_thresholds(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        ["x"] * 25 + unique_words[:25],
        ["x"] * 26 + unique_words[:24],
    ]
    docs = documents(
        spark,
        [
            *map(" ".join, boundary_cases),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(Random(1), 200_000),
        ],
    )
    verdicts = apply_rules(
        with_conflicting_columns(docs), fit_log_ratios(docs, docs.limit(0))
    ).toArrow()

    expected = run_reference_query("basic_text_measures", documents=docs.toArrow())
    assert collect_rows(verdicts, *expected.column_names) == collect_rows(expected)
    kept_by_id = dict(collect_rows(verdicts, "doc_id", "kept"))
    assert [kept_by_id[doc_id] for doc_id in range(4)] == [False, True, True, False]
    assert verdicts["log_ratio"].to_pylist() == pytest.approx(
        [0] * len(kept_by_id), abs=1e-12
    )


def test_score_is_mean_log_likelihood_ratio_per_ngram(spark):
    rows = [(1, "a b c a b"), (1, "a b c a b"), (2, "a x y"), (None, "y y"), (3, None)]
    docs = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    buckets, smoothing = 1 << 18, 1e-5
    with spark_settings(spark, NO_BROADCAST_CONF):
        ratios = fit_log_ratios(
            docs,
            frame(spark, "doc_id long", [(1,), (1,), (None,), (9,)]),
            buckets,
            smoothing,
        )

    def extract_ngrams(text: str | None) -> list:
        return [*(text or "").split(), *pairwise((text or "").split())]

    raw, trusted = (
        Counter(ngram for _, text in subset for ngram in extract_ngrams(text))
        for subset in (rows, rows[:2])
    )

    def log_ratio(ngram) -> float:
        p_raw = (raw[ngram] + 1) / (raw.total() + buckets)
        return math.log(
            (trusted[ngram] + smoothing * buckets * p_raw)
            / (trusted.total() + smoothing * buckets)
            / p_raw
        )

    expected = {
        doc_id: sum(map(log_ratio, extract_ngrams(text)))
        / max(len(extract_ngrams(text)), 1)
        for doc_id, text in rows
    }
    verdicts = apply_rules(
        docs, ratios, QualityThresholds(min_words=0, min_log_ratio=0.0)
    ).toArrow()
    assert dict(collect_rows(verdicts, "doc_id", "log_ratio")) == pytest.approx(
        expected
    )
    assert collect_rows(verdicts, "doc_id", "kept") == [
        (1, True),
        (1, True),
        (2, True),
        (3, True),
        (None, False),
    ]


def test_drops_low_quality_documents_with_small_trusted_set(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    verdicts = queries.quality_verdicts(spark, data_dir).where("NOT base_failed")
    result = (
        verdicts.join(queries.read_table(spark, data_dir, "labels"), "doc_id", "left")
        .toArrow()
        .to_pandas()
    )
    assert result.kept[result.quality == 0].tolist() == [False] * 6
    assert (
        result.kept[result.quality == 1].all()
        and result.kept[result.quality.isna()].mean() > 0.9
    )


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, data_root):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    verdicts = apply_rules(
        docs, fit_log_ratios(docs, labels.where("quality = 1 AND doc_id % 5 > 0"))
    )
    held_out = verdicts.where("NOT base_failed").join(
        labels.where("doc_id % 5 = 0"), "doc_id"
    )
    keep_rates = (
        held_out.select("quality", "kept")
        .toArrow()
        .to_pandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
