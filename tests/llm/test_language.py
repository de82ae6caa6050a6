"""Tests for language identification. All texts are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    predict_language,
    filter_by_language_score,
    fit_language_model,
    with_language,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import frame, collect_rows

SYLLABLES = {"aa": ("ka", "lo", "mi", "tur"), "bb": ("sch", "ön", "ka", "st")}
LABELLED_TEXTS = [
    (generate_text(Random(seed), 40, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for seed in (1, 2, 2)
]


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [(None, "aa"), ("", "unwritten"), ("zzz zzz", None)]
    return with_conflicting_columns(
        frame(spark, "text string, lang string", LABELLED_TEXTS + edge_case_rows)
    )


def ppm_code_length(text: str, lang: str, order: int) -> float:
    """Return the code length in bits under a textbook bytewise prediction by partial matching (PPM) model."""

    def get_bytes_with_contexts(sample: str) -> list[tuple[bytes, int]]:
        data = b" " * order + sample.lower().encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for sample, label in LABELLED_TEXTS
        if label == lang
        for pair in get_bytes_with_contexts(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def get_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob, excluded = escape_prob * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(get_probability(*pair)) for pair in get_bytes_with_contexts(text)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, training, order):
    texts = [
        "ka",
        "KALO Schön",
        "zzz 漢字 \x00",
        *(generate_text(Random(7), 30, syllables) for syllables in SYLLABLES.values()),
    ]
    predictions_df = documents(spark, texts).withColumn(
        "found", predict_language(spark, fit_language_model(training, order))
    )
    for text, lang, score, bits in predictions_df.select("text", "found.*").collect():
        code_lengths = {
            label: ppm_code_length(text, label, order) for label in SYLLABLES
        }
        assert (lang, bits) == (
            min(code_lengths, key=code_lengths.get),
            pytest.approx(min(code_lengths.values())),
        )
        assert score == pytest.approx(
            1 / sum(2 ** (bits - length) for length in code_lengths.values())
        )


def test_code_lengths_are_exact_when_a_single_tree_exceeds_max_entries(spark, training):
    model = fit_language_model(training, max_entries=100)
    assert any(
        len(subtrees) < 256 for shard in model.parts for subtrees in shard.values()
    )
    texts = [
        "ka",
        "KALO Schön",
        "zzz 漢字 \x00",
        *(generate_text(Random(7), 30, syllables) for syllables in SYLLABLES.values()),
    ]
    for text, lang, score, bits in (
        with_language(documents(spark, texts), model)
        .select("text", "found.*")
        .collect()
    ):
        code_lengths = {label: ppm_code_length(text, label, 3) for label in SYLLABLES}
        assert (lang, bits) == (
            min(code_lengths, key=code_lengths.get),
            pytest.approx(min(code_lengths.values())),
        )
        assert score == pytest.approx(
            1 / sum(2 ** (bits - length) for length in code_lengths.values())
        )


def test_sharded_model_scores_full_texts_and_rejects_texts_without_letters(
    spark, training
):
    model = fit_language_model(training, max_entries=100)
    shard_sizes = [
        sum(len(ngrams) for ngrams, _ in model.counts(shard).values())
        for shard in model.parts
    ]
    assert 20 < max(shard_sizes) <= 100 < sum(shard_sizes)
    mostly_bb = generate_text(Random(1), 50_000, SYLLABLES["aa"]) + generate_text(
        Random(1), 200_000, SYLLABLES["bb"]
    )
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", "12 !? 😀", mostly_bb, "kalomi"])
    )
    predictions_df = with_language(docs_df, model).select("doc_id", "found.lang_pred")
    assert collect_rows(predictions_df) == [
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (3, "bb"),
        (4, "aa"),
    ]
    filtered_df = filter_by_language_score(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns and collect_rows(
        filtered_df, "doc_id"
    ) == [(3,), (3,), (4,), (4,)]


def test_tie_breaks_alphabetically_and_fails_score_threshold(spark):
    tied_df = frame(spark, "text string, lang string", [("same", "y"), ("same", "x")])
    model = fit_language_model(tied_df)
    assert tied_df.select(predict_language(spark, model)).first()[0][:2] == ("x", 0.5)
    assert filter_by_language_score(tied_df, model).isEmpty()
    assert tied_df.select(
        predict_language(spark, fit_language_model(tied_df.limit(0)))
    ).first()[0] == ("und", 0.0, None)


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir, sample):
    predictions = (
        queries.document_languages(spark, sample_dir)
        .toArrow()
        .join(sample["documents"], "doc_id")
        .to_pandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
    assert predictions.score.between(0, 1).all()
