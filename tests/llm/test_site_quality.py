"""Tests for the quality classifier and site priors. All texts and URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.classifier import fit_classifier
from tallyhouse.llm.site_quality import (
    extract_host,
    extract_path_section,
    apply_site_priors,
)
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows, spark_settings

EVIDENCE_SCHEMA = "doc_id long, host string, path string, log_odds double"
GOOD, BAD = 30.0, -30.0


def score_documents(spark, rows, trained_share: float = 0.5):
    scored = apply_site_priors(
        with_conflicting_columns(frame(spark, EVIDENCE_SCHEMA, rows)), trained_share
    )
    return scored.toArrow().to_pandas().set_index("doc_id")


def test_classifies_held_out_documents_correctly(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    labels = labels.selectExpr("doc_id", "quality = 1 AND toxic = 0 AS label")
    classifier = fit_classifier(docs, labels.where("doc_id % 4 > 0"))
    evidence = docs.selectExpr("*", "source AS host", "lang AS path").withColumn(
        "log_odds", classifier.log_odds()
    )
    held_out = apply_site_priors(evidence, classifier.positive_share).join(
        labels.where("doc_id % 4 = 0"), "doc_id"
    )
    rows = held_out.toArrow().to_pandas()
    keep_rates = (rows.score >= 0.5).groupby(rows.label).mean()
    assert keep_rates[True] > 0.95 and keep_rates[False] < 0.15


def test_classifier_handles_edge_case_inputs_and_respects_max_examples(spark):
    texts = [
        f"{generate_text(Random(seed), 30)} {'blorp' if seed % 2 else 'fine'}"
        for seed in range(200)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*texts, f"{generate_text(Random(0), 100_000)} BLORP", *EDGE_CASE_TEXTS],
        )
    )
    rows = [
        *((doc_id, doc_id % 2 == 0) for doc_id in range(200)),
        (0, True),
        (1, None),
        (None, True),
        (201, False),
    ]
    classifier = fit_classifier(
        docs.union(docs),
        frame(spark, "doc_id long, label boolean", rows),
        max_examples=98,
    )
    assert (
        len(classifier.words) == 2
        and round(classifier.positive_share * 100, 6).is_integer()
    )
    log_odds = dict(
        collect_rows(docs.select("doc_id", classifier.log_odds().alias("log_odds")))
    )
    assert (
        all((log_odds[doc_id] > 0) == (doc_id % 2 == 0) for doc_id in range(200))
        and log_odds[200] < 0
    )
    assert all(abs(value) < 100 for value in log_odds.values())


def test_scores_words_next_to_punctuation_and_outside_training_context(spark):
    def make_training_text(doc_id: int) -> str:
        suffix = (
            f" blorp{doc_id // 4 % 3} rare{doc_id // 4 % 10}"
            if doc_id % 4 == 0
            else " some thing"
        )
        return generate_text(Random(doc_id), 60) + suffix

    labels = frame(
        spark,
        "doc_id long, label boolean",
        [(doc_id, doc_id % 4 > 0) for doc_id in range(800)],
    )
    classifier = fit_classifier(
        documents(spark, list(map(make_training_text, range(800)))), labels
    )
    suffixes = ["some thing", "thing RARE3!", "(rare4) blorp1,", "rare5."]
    unseen_docs = documents(
        spark, [f"{generate_text(Random(900), 60)} {suffix}" for suffix in suffixes]
    )
    log_odds = dict(
        collect_rows(
            unseen_docs.select("doc_id", classifier.log_odds().alias("log_odds"))
        )
    )
    assert (
        log_odds[0] > 0 > max(log_odds[2], log_odds[3])
        and log_odds[1] < log_odds[0] - 3
    )


@pytest.mark.parametrize("label", [True, False])
def test_single_class_training_set_selects_no_features(spark, label):
    docs = documents(spark, [generate_text(Random(seed), 30) for seed in range(20)])
    classifier = fit_classifier(
        docs,
        frame(
            spark,
            "doc_id long, label boolean",
            [(doc_id, label) for doc_id in range(20)],
        ),
    )
    assert classifier.words.empty
    assert all(
        (log_odds > 0) == label
        for (log_odds,) in docs.select(classifier.log_odds()).collect()
    )


def test_neutral_document_score_follows_site_prior_weighted_by_evidence(spark):
    rng, rows = Random(7), []
    for host in range(150):
        host_share = rng.betavariate(4, 4)
        for path in "abcd":
            path_share = rng.betavariate(6 * host_share, 6 * (1 - host_share))
            rows += [
                (None, f"h{host}", path, GOOD if rng.random() < path_share else BAD)
                for _ in range(15)
            ]
    rows += [(None, "spam", path, BAD) for path in "abc" for _ in range(15)] + [
        (None, "sparse", "a", BAD)
    ]
    test_sites = [
        ("spam", "a"),
        ("spam", "new"),
        ("sparse", "a"),
        ("sparse", "new"),
        ("unknown", "a"),
        (None, "a"),
    ]
    with spark_settings(spark, NO_BROADCAST_CONF):
        scored = score_documents(
            spark,
            rows + [(doc_id, *site, 0.0) for doc_id, site in enumerate(test_sites)],
        )

    global_mean = scored.text_score.mean()
    scores = scored.score.loc[range(6)].tolist()
    assert scores[0] < scores[1] < 0.15 < scores[2] < scores[3] < global_mean
    assert scores[4:] == pytest.approx([global_mean] * 2, abs=1e-3)
    # Recover the estimated prior strength s: one bad document on the same path lowers the prior by a fraction 1 / (s + 1).
    host_prior = scored.host_prior.loc[2]
    assert scores[2] / (host_prior - scores[2]) == pytest.approx(6, rel=0.3)


def test_random_variation_between_sites_has_negligible_effect(spark):
    rng = Random(8)
    rows = [
        (doc_id, f"h{doc_id % 40}", str(doc_id % 3), rng.gauss(0, 2))
        for doc_id in range(4000)
    ]
    scored = score_documents(spark, rows)
    assert (scored.score - scored.text_score).abs().max() < 0.03


def test_edge_case_rows_get_valid_probabilities(spark):
    rows = [
        (1, "a", None, 1000.0),
        (1, "a", None, 1000.0),
        (2, "a", "x", -1000.0),
        (None, None, None, None),
    ]
    scored = score_documents(spark, rows, trained_share=0.8)
    assert len(scored) == 4 and scored.score.between(0, 1).all()
    assert sorted(scored.text_score) == pytest.approx([0, 0.8, 1, 1])


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls = [
        "HTTPS://WWW.Shop.example:8080/en/1?x=/y/",
        "http://m.shop.example/top.html",
        "not a url",
        None,
    ]
    sites = documents(spark, urls).select(
        "doc_id",
        extract_host("text").alias("host"),
        extract_path_section("text").alias("path"),
    )
    assert collect_rows(sites) == [
        (0, "shop.example", "en"),
        (1, "shop.example", ""),
        (2, None, None),
        (3, None, None),
    ]
