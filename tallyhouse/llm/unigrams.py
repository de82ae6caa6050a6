"""A baseline unigram language model with add-one (Laplace) smoothing.

The vocabulary grows with the corpus, so it stays distributed. The most frequent words are broadcast and scored
map-side. The rest are scored with a join, which is also exact and has no hot keys. Words are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.llm.arrays import RaggedArray, to_struct_array
from tallyhouse.llm.bounded import (
    collect_columns,
    keep_most_frequent,
    broadcast_per_worker,
)
from tallyhouse.llm.texts import TextMetrics, or_empty, iter_batch_slices, hash_words
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.scratch import materialize, materialize_with_metric

_END_TOKEN = 0


def score_unigrams(
    docs: DataFrame,
    train_docs: DataFrame,
    broadcast_words: int = 1 << 20,
    along_with: TextMetrics | None = None,
) -> DataFrame:
    """Score `docs` with a unigram model trained on `train_docs`, replacing `text` with the score columns.

    Tokens are ASCII-lowercased words plus an end token; a null or empty text has only the end token. Adds `n_tokens`,
    `n_known` (seen in training), `train_tokens`, and the log10 probability `base_score`, overwriting any columns with
    those names. Rows are not deduplicated for training or scoring. Scores are 0 if the training set is empty.
    Metrics passed as `along_with` are computed in the same pass and appended after these columns.
    """
    totals = struct(zero_if_null(F.sum("count")), count("*"))
    vocabulary, (train_tokens, vocab_size) = materialize_with_metric(
        _count_tokens(train_docs), "vocabulary", totals
    )
    frequent = collect_columns(keep_most_frequent(vocabulary, "count", broadcast_words))
    get_lookup = broadcast_per_worker(
        docs.sparkSession,
        lambda tokens, counts: (pd.Index(tokens), np.log10(counts + 1)),
        *frequent,
    )

    def score_frequent(texts: pa.Array) -> pa.StructArray:
        tokens, (index, log_counts) = _tokenize(texts), get_lookup()
        positions = index.get_indexer(tokens.values)
        matched = RaggedArray.of_lengths(
            positions[positions >= 0], tokens.sums(positions >= 0)
        )
        return to_struct_array(
            n_tokens=tokens.lengths,
            n_known=matched.lengths,
            log_counts=matched.sums(log_counts[matched.values]),
            others=RaggedArray.of_lengths(
                tokens.values[positions < 0], tokens.lengths - matched.lengths
            ).to_lists(),
        )

    metrics = TextMetrics(
        score_frequent,
        "n_tokens long, n_known long, log_counts double, others array<long>",
    )
    partial_scores = (metrics + along_with if along_with else metrics).of("text")
    output_columns = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + zero_if_null(col("n_rare")),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": col("log_counts")
        + zero_if_null(col("rare_log_counts"))
        - col("n_tokens") * math.log10(train_tokens + vocab_size + 1),
        **{
            name: col(name)
            for name in (
                StructType.fromDDL(along_with.columns).names if along_with else ()
            )
        },
    }
    passthrough = struct(docs["*"], lit(0).alias("_never_empty")).dropFields(
        "text", *output_columns
    )
    scored = docs.select(
        passthrough.alias("carried"), partial_scores.alias("part")
    ).select("carried", "part.*")
    # Materialize the nondeterministic row ids so that both joins below see the same values.
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "unigram-scores"
    )
    rare_scores = (
        skew_join(
            scored.select("row", explode("others").alias("token")), vocabulary, "token"
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    joined = skew_join(scored, rare_scores, "row", "left")
    return joined.select(
        "carried.*", *(value.alias(name) for name, value in output_columns.items())
    ).drop("_never_empty")


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_words(pc.ascii_lower(texts))
    return RaggedArray.of_lengths(
        np.insert(words.values.view(np.int64), words.offsets[1:], _END_TOKEN),
        words.lengths + 1,
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            tokens = np.concatenate(
                [_tokenize(texts[rows]).values for rows in iter_batch_slices(texts)]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = docs.select(or_empty("text").alias("text")).mapInArrow(
        count_per_batch, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
