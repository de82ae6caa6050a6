"""Tests for the context-mixing model and the unigram baseline. All texts are synthetic."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from random import Random

import numpy as np
import pyarrow
import pytest

from tallyhouse.llm import arrays, context_mixing, queries
from tallyhouse.llm.arrays import uint64_windows
from tallyhouse.llm.context_mixing import (
    assign_bundles,
    joined_scores,
    learn_contexts,
    build_text_scorer,
)
from tallyhouse.llm.contexts import PSEUDO_COUNT, look_up_rare
from tallyhouse.llm.unigrams import score_unigrams
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    frame,
    collect_rows,
    spark_settings,
)

TRAINING_TEXTS = [None, *(generate_text(Random(seed), 30) for seed in (1, 2, 2, 3))]
NGRAM_ORDERS = (1, 2, 4)


@pytest.fixture(scope="module")
def model(spark):
    return learn_contexts(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS)), NGRAM_ORDERS
    )


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, texts).select(
        "doc_id", build_text_scorer(spark, model).of("text")["score"].alias("score")
    )
    return [score for _, score in sorted(collect_rows(scored_df))]


def get_bit_context(history: bytes, byte: int, bit_idx: int) -> tuple[bytes, int]:
    """Return the context of the bit at `bit_idx`: the preceding bytes, and the byte's earlier bits prefixed with 1."""
    return history, (256 + byte) >> (8 - bit_idx)


def get_bits_with_contexts(text: str | None) -> list[tuple[list[tuple], int]]:
    """Return a (contexts, bit) pair for each bit of the normalized text."""
    data = b" " * 7 + b" ".join((text or "").encode().lower().split()) + b"\n"
    return [
        (
            [
                get_bit_context(data[pos - order : pos], data[pos], bit_idx)
                for order in NGRAM_ORDERS
            ],
            data[pos] >> (7 - bit_idx) & 1,
        )
        for pos in range(7, len(data))
        for bit_idx in range(8)
    ]


def plain_score(text: str | None) -> float:
    """Score the text with a bit-by-bit reference implementation that predicts each bit before observing it."""
    counts = {}
    for contexts, bit in (
        pair for sample in TRAINING_TEXTS for pair in get_bits_with_contexts(sample)
    ):
        for context in contexts:
            counts.setdefault(context, [PSEUDO_COUNT] * 2)[bit] += 1

    def log_odds(context: tuple) -> float:
        zeros, ones = counts.get(context, (1, 1))
        return (
            round(context_mixing.LOGIT_STEPS * math.log(ones / zeros))
            / context_mixing.LOGIT_STEPS
        )

    weights = np.tile([[1 / 3] * 3, [1 / 2] * 3], (8, 1, 1))
    slopes = np.array([0.0, 1.0])
    knots = np.array(context_mixing.MAP_KNOTS)
    max_step = context_mixing.MAX_STEP
    log_likelihood = 0.0
    observations = get_bits_with_contexts(text)
    block_bits = 8 * context_mixing.UPDATE_BYTES
    for start in range(0, len(observations), block_bits):
        weight_grad = np.zeros_like(weights)
        slope_grad = np.zeros_like(slopes)
        for bit_idx, (contexts, bit) in enumerate(
            observations[start : start + block_bits]
        ):
            logits = np.array(list(map(log_odds, contexts)))
            weight_idx = bit_idx % 8, int(logits[-1] == 0)
            clipped_logits = np.clip(weights[weight_idx] @ logits, -knots, knots)
            prob_one = 1 / (
                1 + math.exp(-np.clip(slopes @ clipped_logits, -knots[-1], knots[-1]))
            )
            log_likelihood += math.log10(prob_one if bit else 1 - prob_one)
            weight_grad[weight_idx] += (bit - prob_one) * logits
            slope_grad += (bit - prob_one) * clipped_logits
        weights += np.clip(context_mixing.MIXER_RATE * weight_grad, -max_step, max_step)
        slopes += np.clip(context_mixing.MAP_RATE * slope_grad, -max_step, max_step)
    return log_likelihood


def test_scores_match_bitwise_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(9), 120),
        generate_text(Random(9), 120).upper(),
        "k" * 255,
        "k" * 256,
    ]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(plain_score, texts)), rel=1e-4
    )


@pytest.mark.parametrize("broadcast_grams", [0, 150])
def test_joined_scores_match_reference_with_low_broadcast_limit(spark, broadcast_grams):
    model = learn_contexts(
        documents(spark, TRAINING_TEXTS), NGRAM_ORDERS, broadcast_grams
    )
    assert (
        sum(len(context_table.grams) for context_table in model.frequent.values())
        <= broadcast_grams
    )
    with pytest.raises(ValueError, match="joined_scores"):
        build_text_scorer(spark, model)

    texts = [
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS,
        generate_text(Random(9), 120),
        generate_text(Random(9), 120, "abcdefghijklmnopqrstuvwxyz"),
    ]
    bundled_df = assign_bundles(with_conflicting_columns(documents(spark, texts)))
    scored_rows = collect_rows(
        bundled_df.select("row", "doc_id").join(
            joined_scores(bundled_df, model), "row"
        ),
        "doc_id",
        "score",
    )
    assert [score for _, score in sorted(scored_rows)] == pytest.approx(
        list(map(plain_score, texts)), rel=1e-4
    )


def test_rare_context_lookup_processes_a_third_of_the_bundles_at_a_time(
    spark, monkeypatch
):
    bundle_counts = []

    def look_up_rare_spy(model, requests_df):
        bundle_counts.append(requests_df.select("bundle").distinct().count())
        return look_up_rare(model, requests_df)

    monkeypatch.setattr(context_mixing, "look_up_rare", look_up_rare_spy)
    model = learn_contexts(
        documents(spark, TRAINING_TEXTS), NGRAM_ORDERS, broadcast_grams=0
    )
    rows = [
        (row_id << 32, row_id, generate_text(Random(row_id), 10)) for row_id in range(6)
    ]
    scored_df = joined_scores(
        frame(spark, "bundle long, row long, text string", rows), model
    )
    assert dict(collect_rows(scored_df, "row", "score")) == pytest.approx(
        {row_id: plain_score(text) for _, row_id, text in rows}, rel=1e-4
    )
    assert bundle_counts == [2, 2, 2]


def test_joined_and_broadcast_scores_match_on_sample_documents(
    spark, sample_dir, monkeypatch
):
    broadcast_result = queries.language_model_scores(spark, sample_dir).toArrow()
    monkeypatch.setattr(
        context_mixing,
        "learn_contexts",
        lambda docs_df: learn_contexts(docs_df, broadcast_grams=50_000),
    )
    joined_result = queries.language_model_scores(spark, sample_dir).toArrow()
    assert joined_result.column_names == broadcast_result.column_names
    assert_rows_equal(collect_rows(joined_result), collect_rows(broadcast_result))


def test_next_byte_probabilities_sum_to_one_after_online_updates(model):
    prefix = b" " * 7 + generate_text(Random(8), 150).encode()
    data = np.frombuffer(
        b"".join(prefix + bytes([byte]) for byte in range(256)) + prefix, np.uint8
    )
    lengths = np.array([len(prefix) - 6] * 256 + [len(prefix) - 7])
    bits = context_mixing.code_lengths(
        model, uint64_windows(data), np.arange(257) * (len(prefix) + 1), lengths
    )
    assert np.exp2(bits[-1] - bits[:-1]).sum() == pytest.approx(1, abs=1e-3)


def test_score_covers_full_text_and_is_independent_of_other_rows(spark, model):
    text = generate_text(Random(5), 200)
    long_text = generate_text(Random(6), 30_000)
    single_row_scores = scores(spark, model, [text])
    batch_scores = scores(
        spark, model, [text, long_text, f"{long_text} {text}", *EDGE_CASE_TEXTS * 20]
    )
    assert (
        batch_scores[:1] == single_row_scores
        and batch_scores[2] < batch_scores[1] + 0.5 * single_row_scores[0]
    )


@pytest.mark.parametrize(
    "hash_factor", [arrays.GOLDEN, np.uint64(0)], ids=["spread", "all_colliding"]
)
def test_approx_factorize_separates_distinct_ngrams_and_merges_most_duplicates(
    monkeypatch, hash_factor
):
    monkeypatch.setattr(arrays, "GOLDEN", hash_factor)
    values = np.random.default_rng(1).integers(0, 1 << 64, 200_000, np.uint64)
    codes, dictionary = arrays.approx_factorize(values, 0xFF0F)
    assert np.array_equal(dictionary[codes], values & 0xFF0F)
    assert len(dictionary) < len(values) / 10 or not hash_factor
    assert sorted(arrays.approx_argsort(values)) == list(range(len(values)))


def test_mixer_does_not_allocate_a_probability_buffer_per_block():
    mixer = context_mixing._Mixer(32, 3)
    predictions = np.ones((3, 32, 8, context_mixing.UPDATE_BYTES), np.int8)
    tracemalloc.start()
    try:
        probabilities = mixer.predict_and_learn(predictions, 32)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < probabilities.nbytes


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained_model = learn_contexts(documents(spark, []))
    assert scores(spark, untrained_model, [None, "abc"]) == pytest.approx(
        [math.log10(2**-8), math.log10(2**-32)]
    )


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_unigram_scores_match_reference_sql_with_low_broadcast_limit(
    spark, broadcast_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(Random(seed), 20) for seed in range(20)),
        generate_text(Random(1), 50_000),
    ]
    docs_df = documents(spark, texts).selectExpr(
        "doc_id", "doc_id % 3 = 1 AS held_out", "text"
    )
    with spark_settings(spark, LARGE_DATA_CONF):
        scored_rows = collect_rows(
            score_unigrams(docs_df, docs_df.filter("NOT held_out"), broadcast_words)
        )
    assert_rows_equal(
        scored_rows,
        collect_rows(
            run_reference_query("unigram_scores", documents=docs_df.toArrow())
        ),
    )


def test_unigram_scores_preserve_edge_case_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, [(None, "a b"), (None, "a b"), (None, "c")])
    )
    scored_df = score_unigrams(docs_df, docs_df.filter("text = 'c'"), broadcast_words=0)
    assert scored_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    ]
    assert collect_rows(scored_df, "n_tokens", "n_known") == [(2, 2), (3, 1), (3, 1)]
    assert set(
        collect_rows(score_unigrams(docs_df, docs_df.limit(0)), "n_known", "base_score")
    ) == {(0, 0.0)}


def test_model_compresses_held_out_sample_documents_better_than_zlib(
    spark, sample_dir, sample
):
    scored_docs = queries.language_model_scores(spark, sample_dir).toArrow()
    docs = sample["documents"]
    held_out = pyarrow.array(
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    )
    expected = run_reference_query(
        "unigram_scores", documents=docs.append_column("held_out", held_out)
    )
    assert_rows_equal(
        collect_rows(scored_docs, *expected.column_names), collect_rows(expected)
    )

    compressed = zlib.compress(
        "\n".join(docs["text"].filter(held_out).to_pylist()).encode().lower(), 9
    )
    model_bits = -sum(
        scored_docs["score"].filter(scored_docs["held_out"]).to_pylist()
    ) / math.log10(2)
    assert model_bits < 0.95 * 8 * len(compressed)
