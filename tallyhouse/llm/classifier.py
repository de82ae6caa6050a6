"""Logistic regression text classifier based on the presence of informative words and a few text statistics.

A rare word that only co-occurs with others in the training data gets little weight of its own. To compensate, a text's
strongest word log-odds ratio toward each label is also a feature, with a weight shared across all words.

The classifier scores individual documents; `site_quality` then weighs each score against the document's site.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, struct, try_divide

from tallyhouse.llm.arrays import RaggedArray, distinct
from tallyhouse.llm.bounded import collect_columns, hash_sample, join_lookup
from tallyhouse.llm.texts import map_texts, hash_ngrams, hash_words
from tallyhouse.sources.scratch import (
    repartition_for_write,
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

# Byte classes whose proportions are used as features: uppercase letters, digits, punctuation and other symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"!#$%&*+/<=>@\\^_|~[]{}",
)
_PUNCTUATION_PATTERN = r'[.,;:?!"()]'
# Chi-squared threshold for feature selection. About one word in a million reaches it by chance.
_MIN_CHI_SQUARED = 24.0
_MIN_DOCUMENTS = 3


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier. `words` maps each word hash to its marginal log-odds ratio for the label.

    `weights` has one entry per word, then one per document-level feature, and finally the intercept.
    """

    words: pd.Series
    weights: np.ndarray
    positive_share: float

    def log_odds(self, text: Column | str = "text") -> Column:
        """Return the log-odds that a text is positive under the training distribution. Null is treated as empty."""
        vocabulary, weights = self.words, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            word_ids, dense_features = _extract_features(texts, vocabulary)
            return pa.array(
                word_ids.sums(weights[word_ids.values])
                + (dense_features * weights[len(vocabulary) :]).sum(axis=1)
            )

        return map_texts(text, score_batch, "double")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_words: int = 512,
    penalty: float = 0.1,
) -> TextClassifier:
    """Train on a sample of at most `max_examples` documents whose `doc_id` has a boolean `label`.

    Spark selects the `max_words` words most associated with a label, and only feature vectors are collected. Null
    labels and IDs are dropped, and an ID with both labels is an example of each. With no examples, log-odds are 0.
    """
    sample_df = hash_sample(
        labels.select("doc_id", "label").dropna().distinct(), max_examples, "doc_id"
    )
    with create_scratch_folder(docs.sparkSession, "classifier") as scratch:
        sample_df = materialize(sample_df, "labels", scratch)
        labelled_df = join_lookup(
            docs.select("doc_id", "text"), sample_df, {"doc_id": col("doc_id")}, "inner"
        )
        # Deduplicate to one text per ID and label so that `max_examples` holds even if many rows share an ID.
        examples_df = repartition_for_write(
            labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
        counts = struct(count_if("label"), count("*"))
        examples_df, (num_positive, num_examples) = materialize_with_metric(
            examples_df, "examples", counts, scratch
        )
        vocabulary = _select_informative_words(
            examples_df, num_positive, num_examples, max_words
        )

        def vectorize(texts: pa.Array) -> pa.Array:
            word_ids, dense_features = _extract_features(texts, vocabulary)
            multi_hot = np.zeros((len(texts), len(vocabulary)))
            multi_hot[
                np.repeat(np.arange(len(texts)), word_ids.lengths), word_ids.values
            ] = 1
            return pa.array(
                [
                    row.tobytes()
                    for row in np.hstack([multi_hot, dense_features]).astype(np.float16)
                ]
            )

        train_table = examples_df.select(
            "doc_id", "label", map_texts("text", vectorize, "binary").alias("row")
        ).toArrow()
    train_table = train_table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    num_features = (
        len(vocabulary) + _extract_features(pa.array([""]), vocabulary)[1].shape[1]
    )
    features = RaggedArray.of_bytes(
        train_table["row"].combine_chunks(), np.float16
    ).values.reshape(-1, num_features)
    weights = _fit_logistic_regression(
        features.astype(np.float64), train_table["label"].to_numpy(), penalty
    )
    return TextClassifier(vocabulary, weights, (num_positive + 1) / (num_examples + 2))


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Hash lowercased words, stripping punctuation so that a word hashes the same anywhere in a sentence."""
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION_PATTERN, " ")
    )


def _distinct_per_row(hashes: RaggedArray) -> RaggedArray:
    unique_hashes = [distinct(row.view(np.int64)) for row in hashes]
    return RaggedArray.of_lengths(
        np.concatenate(unique_hashes), list(map(len, unique_hashes))
    )


def _select_informative_words(
    examples_df: DataFrame, num_positive: int, num_examples: int, limit: int
) -> pd.Series:
    words = map_texts(
        "text",
        lambda texts: _distinct_per_row(_tokenize(texts)).to_lists(),
        "array<long>",
    )
    prior = num_positive / max(num_examples, 1)
    chi_squared = try_divide(
        (col("positive") - prior * col("count")) ** 2,
        col("spread") * prior * (1 - prior),
    )
    ranked_df = (
        examples_df.select("label", words.alias("words"))
        .select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("label").alias("positive"), count("*").alias("count"))
        .withColumn("spread", col("count") * (1 - col("count") / max(num_examples, 1)))
        .where((col("count") >= _MIN_DOCUMENTS) & (chi_squared >= _MIN_CHI_SQUARED))
        .orderBy(chi_squared.desc(), "word")
    )
    hashes, positive_counts, doc_counts = collect_columns(
        ranked_df.limit(limit).select("word", "positive", "count")
    )
    # Smooth with one pseudo-example, split by the class prior, so that rare words do not get extreme log-odds ratios.
    return pd.Series(
        np.log(
            (positive_counts / prior + 1)
            / ((doc_counts - positive_counts) / (1 - prior) + 1)
        ),
        hashes,
    )


def _extract_features(
    texts: pa.Array, vocabulary: pd.Series
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's `vocabulary` indices and dense features (min/max log-odds ratio, text statistics, bias)."""
    data = RaggedArray.of_bytes(texts)
    words = _tokenize(texts)
    unique_words = _distinct_per_row(words)
    bigrams = hash_ngrams(words, 2)
    indices = vocabulary.index.get_indexer(unique_words.values)
    word_ids = RaggedArray.of_lengths(
        indices[indices >= 0], unique_words.sums(indices >= 0)
    )
    extremes = np.zeros((2, len(texts)))
    for ufunc, out in zip((np.minimum, np.maximum), extremes):
        ufunc.at(
            out,
            np.repeat(np.arange(len(texts)), word_ids.lengths),
            vocabulary.values[word_ids.values],
        )

    class_masks = (
        np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES
    )
    ratios = [
        data.sums(mask.take(data.values)) / np.maximum(data.lengths, 1)
        for mask in class_masks
    ]
    ratios.append((words.lengths - unique_words.lengths) / np.maximum(words.lengths, 1))
    ratios.append(
        (bigrams.lengths - _distinct_per_row(bigrams).lengths)
        / np.maximum(bigrams.lengths, 1)
    )
    length_features = np.log1p(words.lengths) / 4, np.log1p(
        data.lengths / np.maximum(words.lengths, 1)
    )
    return word_ids, np.column_stack(
        [*extremes, *(4 * np.sqrt(ratios)), *length_features, np.ones(len(texts))]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""
    signs = np.where(labels, 1.0, -1.0)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * (features @ weights)).sum()
            + penalty / 2 * weights @ weights
        )

    weights, prev_loss = np.zeros(features.shape[1]), math.inf
    while prev_loss - (loss := compute_loss(weights)) > 1e-6 * (1 + loss):
        errors = np.exp(-np.logaddexp(0, signs * (features @ weights)))
        scaled = features * np.sqrt(errors * (1 - errors))[:, None]
        hessian = scaled.T @ scaled + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (signs * errors) - penalty * weights
        )
        while compute_loss(weights + step) > loss:
            step /= 2
        weights, prev_loss = weights + step, loss
    return weights
