"""Quality filters that score how closely a text resembles trusted documents relative to the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial is fitted to the trusted documents and
one to the raw corpus, and a text's score is its log-likelihood ratio per n-gram (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Counts use every document; scoring is one pass with no shuffle.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.llm.arrays import GOLDEN, RaggedArray, concat_ranges, to_struct_array
from tallyhouse.llm.bounded import distributed_bincount, join_lookup
from tallyhouse.llm.texts import (
    is_space,
    map_texts,
    hash_ngrams,
    or_empty,
    iter_batch_slices,
    hash_words,
)

SYMBOLS = b"#*$%&|<>"
BUCKETS, SMOOTHING = 1 << 16, 16.0
# About 1 in n + 1 good texts scores below all n trusted texts, so a smaller sample cannot calibrate a threshold.
MIN_TRUSTED_TEXTS = 20

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. `min_log_ratio` is in nats per n-gram; 0 means equally likely trusted or raw."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.05

    def base_failed(
        self, n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
) -> np.ndarray:
    """Return each bucket's log probability ratio between the documents in `trusted_ids` and all of `docs`.

    Trusted counts are smoothed toward the raw distribution with `smoothing` pseudocounts per bucket, so log ratios are
    near 0 with little trusted text and exactly 0 with none. Duplicate rows all count; trusted ids are deduplicated.
    """
    raw_probs, trusted_counts = _count_ngrams(
        _flag_trusted(docs, trusted_ids), n_buckets
    )
    return _log_ratios(
        raw_probs, trusted_counts, trusted_counts.sum(), smoothing * n_buckets
    )


def fit_quality_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    n_buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
) -> tuple[np.ndarray, QualityThresholds]:
    """Return the same log ratios as `fit_log_ratios`, plus `thresholds` with `min_log_ratio` calibrated to them.

    Each trusted text that passes the base rules gets a leave-one-out score, which excludes it and its duplicates from
    the trusted counts. The threshold is raised to the minimum score but never lowered, so mislabeled texts cannot
    loosen it. With fewer than `MIN_TRUSTED_TEXTS` such texts, it is left unchanged and a warning is issued.
    """
    flagged_docs = _flag_trusted(docs, trusted_ids)
    raw_probs, trusted_counts = _count_ngrams(flagged_docs, n_buckets)
    trusted_total = trusted_counts.sum()

    def score_leave_one_out(ngrams: np.ndarray, n_copies: int) -> float:
        bucket_ids, counts = np.unique(ngrams, return_counts=True)
        other_counts = np.maximum(trusted_counts[bucket_ids] - n_copies * counts, 0)
        other_total = max(trusted_total - n_copies * len(ngrams), 0)
        return (
            counts
            @ _log_ratios(
                raw_probs[bucket_ids], other_counts, other_total, smoothing * n_buckets
            )
            / max(len(ngrams), 1)
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            words = hash_words(chunk["text"])
            failed = thresholds.base_failed(
                words.lengths, words.sums(_repeated_ngram_mask(words, 3))
            )
            ngrams = map(np.concatenate, zip(*_hash_ngrams(words, n_buckets)))
            scores = np.fromiter(
                map(score_leave_one_out, ngrams, chunk["count"].to_pylist()), np.float64
            )
            yield pa.record_batch([scores[~failed]], ["score"])

    scored = (
        flagged_docs.filter("trusted")
        .groupBy("text")
        .count()
        .mapInArrow(score_partition, "score double")
    )
    n_texts, min_score = scored.agg(count("*"), F.min("score")).first()
    if n_texts < MIN_TRUSTED_TEXTS:
        warnings.warn(
            f"{n_texts} trusted texts are too few to set a limit; junk may be kept",
            stacklevel=2,
        )
    else:
        thresholds = replace(
            thresholds, min_log_ratio=max(thresholds.min_log_ratio, min_score)
        )
    return (
        _log_ratios(raw_probs, trusted_counts, trusted_total, smoothing * n_buckets),
        thresholds,
    )


def _flag_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each `text` with a `trusted` flag that is true for trusted documents and null otherwise."""
    trusted_flags = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("trusted", lit(True))
    )
    flagged_docs = join_lookup(docs, trusted_flags, {"doc_id": col("doc_id")}, "left")
    return flagged_docs.select(or_empty("text").alias("text"), "trusted")


def _count_ngrams(
    flagged_docs: DataFrame, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's smoothed probability across all texts and its count in the trusted texts."""

    def iter_bin_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
        for rows in iter_batch_slices(batch["text"]):
            for ngrams in _hash_ngrams(hash_words(batch["text"][rows]), n_buckets):
                yield ngrams.values + n_buckets * np.repeat(
                    is_trusted[rows], ngrams.lengths
                )

    other_counts, trusted_counts = (
        distributed_bincount(flagged_docs, 2 * n_buckets, iter_bin_indices)
        .astype(np.float64)
        .reshape(2, n_buckets)
    )
    return (other_counts + trusted_counts + 1) / (
        other_counts + trusted_counts + 1
    ).sum(), trusted_counts


def _log_ratios(
    raw_probs: np.ndarray,
    trusted_counts: np.ndarray,
    trusted_total: float,
    pseudocount_total: float,
) -> np.ndarray:
    return np.log(
        (trusted_counts + pseudocount_total * raw_probs)
        / (trusted_total + pseudocount_total)
        / raw_probs
    )


def apply_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, quality metrics and filter flags for each row of `docs`. Other columns are dropped.

    `word_chars` counts code points in words, `n_symbols` characters in `SYMBOLS`, `n_dup_lines` non-blank lines that
    duplicate an earlier line, and `n_repeat_words` words in trigrams that occur more than once.
    `base_failed` flags texts that are too short or too repetitive. Other texts are `kept` if their `log_ratio` is at
    or above the threshold. All metrics are 0 for null or empty text.
    """

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        text_bytes = RaggedArray.of_bytes(texts)
        words = hash_words(texts)
        features = _hash_ngrams(words, len(log_ratios))
        log_ratio_sums = sum(
            ngrams.sums(log_ratios[ngrams.values]) for ngrams in features
        )
        return to_struct_array(
            n_words=words.lengths,
            word_chars=pc.utf8_length(texts).to_numpy()
            - text_bytes.sums(is_space(text_bytes.values)),
            n_symbols=text_bytes.sums(
                np.isin(np.arange(256), list(SYMBOLS))[text_bytes.values]
            ),
            n_dup_lines=np.array(
                [_count_duplicate_lines(text.tobytes()) for text in text_bytes],
                np.int64,
            ),
            n_repeat_words=words.sums(_repeated_ngram_mask(words, 3)),
            log_ratio=log_ratio_sums
            / np.maximum(sum(ngrams.lengths for ngrams in features), 1),
        )

    return (
        docs.select(
            "doc_id",
            map_texts("text", compute_metrics, _METRICS_SCHEMA).alias("measures"),
        )
        .select("doc_id", "measures.*")
        .withColumn(
            "base_failed", thresholds.base_failed(col("n_words"), col("n_repeat_words"))
        )
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= thresholds.min_log_ratio)
        )
    )


def _hash_ngrams(words: RaggedArray, n_buckets: int) -> list[RaggedArray]:
    """Return the bucket ids of each text's unigrams and bigrams."""
    features = words, hash_ngrams(words, 2)
    return [
        RaggedArray(
            (((ngrams.values >> 32) * n_buckets) >> 32).astype(np.int64), ngrams.offsets
        )
        for ngrams in features
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(words: RaggedArray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram occurring more than once in the same text."""
    ngrams = hash_ngrams(words, ngram_size)
    keys = ngrams.values + np.repeat(
        np.arange(len(ngrams), dtype=np.uint64) * GOLDEN, ngrams.lengths
    )
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        pa.array(keys), pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    repeat_starts = concat_ranges(words.starts, ngrams.lengths)[
        is_repeated.to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(words.values), bool)
    mask[repeat_starts[:, None] + np.arange(ngram_size)] = True
    return mask
