"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts and the bytes observed after them. A byte is encoded in the longest context
where it was observed, with one escape for each longer context (method C with exclusion; Moffat, "Implementing the PPM
Data Compression Scheme", 1990). Counts are fixed after training, and the language with the shortest code is predicted.

Every non-root context of a byte ends with the preceding byte. Trees that are too large to broadcast together are
therefore sharded by that byte, and the code lengths of the shards sum to those of the full trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    regexp_like,
    shiftright,
    struct,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.llm.arrays import (
    RaggedArray,
    uint64_windows,
    concat_ranges,
    to_struct_array,
)
from tallyhouse.llm.bounded import broadcast_per_worker, temp_column_name
from tallyhouse.llm.resources import set_default_arrow_batch_size
from tallyhouse.llm.texts import add_delimiters, map_texts, or_empty, iter_batch_slices
from tallyhouse.sources.scratch import (
    IterationCheckpoints,
    repartition_for_write,
    materialize,
)

UNDETERMINED = "und"

_MAX_ORDER = 6
_ROOT = -1
_PREDICTION_SCHEMA = "lang_pred string, score double, bits double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language counts of byte n-grams of up to `order + 1` bytes.

    Each n-gram (`sequence`) is packed into an integer: a leading 1 followed by its bytes. Dropping its last byte gives
    its context, a node of the context tree. `limb`, the shard key, is the last byte of that context. Each entry in
    `parts` is a shard that maps a subset of the languages to a range of shard keys.
    """

    order: int
    branches: DataFrame
    parts: Sequence[Mapping[str, range]]

    @property
    def languages(self) -> list[str]:
        return sorted({language for shard in self.parts for language in shard})

    def counts(
        self, shard: Mapping[str, range]
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Collect the n-grams and counts of one shard, including the root context of each of its languages."""
        bounds = (
            lit(value)
            for lang, keys in shard.items()
            for value in (lang, [keys[0], keys[-1]])
        )
        key_range = try_element_at(create_map(*bounds), col("lang"))
        key = col("limb")
        shard_df = self.branches.where(
            isnotnull(key_range)
            & ((key == _ROOT) | key.between(key_range[0], key_range[1]))
        )
        trees = (
            shard_df.select("lang", "sequence", "count")
            .toArrow()
            .to_pandas(strings_to_categorical=True)
        )
        by_language = trees.groupby("lang", observed=True)
        return {
            lang: (tree["sequence"].values, tree["count"].values)
            for lang, tree in by_language
        }


def fit_language_model(
    docs: DataFrame, order: int = 3, max_entries: int = 2_000_000
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on the lowercased `text` of rows with a non-null `lang`.

    Tasks count the longest n-grams, and Spark derives the shorter ones from the aggregated counts. Nothing is pruned.
    Each shard has at most `max_entries` n-grams, unless a single shard key and its root context exceed that limit.
    Duplicate rows are counted each time, and languages without any text are omitted.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {_MAX_ORDER}")
    set_default_arrow_batch_size(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                partial_counts = [
                    pc.value_counts(_byte_ngrams(texts[rows], order).values)
                    for rows in iter_batch_slices(texts)
                ]
                grouped = pa.Table.from_struct_array(
                    pa.concat_arrays(partial_counts)
                ).group_by("values")
                totals = grouped.aggregate([("counts", "sum")]).rename_columns(
                    ["bytes", "count"]
                )
                yield from totals.add_column(
                    0, "lang", pa.repeat(language, len(totals))
                ).to_batches()

    labelled = docs.where(isnotnull("lang")).select(
        col("lang").cast("string"), or_empty("text").alias("text")
    )
    longest_ngrams = labelled.mapInArrow(
        count_ngrams, "lang string, bytes long, count long"
    )
    suffixes = [
        col("bytes") % (256**length) + 256**length for length in range(1, order + 2)
    ]
    shard_key = when(col("sequence") < 512, _ROOT).otherwise(
        shiftright("sequence", 8) % 256
    )
    ngram_counts = (
        longest_ngrams.groupBy("lang", "bytes")
        .agg(F.sum("count").alias("count"))
        .select("lang", explode(array(*suffixes)).alias("sequence"), "count")
        .groupBy("lang", "sequence")
        .agg(F.sum("count").alias("count"))
        .withColumn("limb", shard_key)
    )
    ngram_counts = materialize(repartition_for_write(ngram_counts), "branches")
    sizes = {
        (lang, key): size
        for lang, key, size in ngram_counts.groupBy("lang", "limb").count().collect()
    }
    return LanguageModel(order, ngram_counts, _split(sizes, max_entries))


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column of `lang_pred`, its posterior probability `score`, and its code length in `bits`.

    The result is `UNDETERMINED` with score 0 and null bits if the text is null or has no letters, or if the model is
    empty. Ties go to the first language by name. Use `with_language` for models with multiple shards.
    """
    if len(model.parts) > 1:
        raise ValueError("the model is too large for one pass; use with_language")
    if not model.parts:
        return _undetermined()
    languages = model.languages
    compute_code_lengths = _build_code_length_fn(spark, model, model.parts[0])
    return _undetermined_if_no_letters(
        text,
        map_texts(
            text,
            lambda texts: _select_best_language(languages, compute_code_lengths(texts)),
            _PREDICTION_SCHEMA,
        ),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, column: str = "found"
) -> DataFrame:
    """Add the `predict_language` struct to `docs` as `column`, making one pass over the data per model shard."""
    spark = docs.sparkSession
    languages = model.languages
    if len(model.parts) <= 1:
        return docs.withColumn(column, predict_language(spark, model))

    def score_shard(shard: Mapping[str, range]) -> Column:
        compute_code_lengths = _build_code_length_fn(spark, model, shard)

        def score_batch(texts: pa.Array) -> pa.ListArray:
            return RaggedArray.of_lengths(
                compute_code_lengths(texts).T.reshape(-1), [len(languages)] * len(texts)
            ).to_lists()

        return map_texts("text", score_batch, "array<double>")

    def select_language(bits: pa.Array) -> pa.Array:
        return _select_best_language(
            languages, bits.flatten().to_numpy().reshape(-1, len(languages)).T
        )

    checkpoints = IterationCheckpoints("code-lengths")
    for shard_index, shard in enumerate(model.parts):
        shard_col = temp_column_name()
        total = (
            zip_with(column, shard_col, lambda acc, x: acc + x)
            if shard_index
            else col(shard_col)
        )
        docs = checkpoints.write(
            docs.withColumn(shard_col, score_shard(shard))
            .withColumn(column, total)
            .drop(shard_col)
        )
    return docs.withColumn(
        column,
        _undetermined_if_no_letters(
            "text",
            arrow_udf(select_language, _PREDICTION_SCHEMA).asNondeterministic()(column),
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows classified as a known language with a score of at least `min_score`, preserving all columns."""
    prediction_col = temp_column_name()
    meets_threshold = isnotnull(f"{prediction_col}.bits") & (
        col(f"{prediction_col}.score") >= min_score
    )
    return (
        with_language(docs, model, prediction_col)
        .where(meets_threshold)
        .drop(prediction_col)
    )


def _split(
    sizes: Mapping[tuple[str, int], int], max_entries: int
) -> list[dict[str, range]]:
    """Greedily pack each language's key ranges into shards. Every key, even an unused one, is in exactly one shard."""
    shards, remaining_capacity = [], 0
    for language in sorted({language for language, _ in sizes}):
        root_size, start = sizes[language, _ROOT], 0
        keys = [key for key in range(256) if (language, key) in sizes] or [0]
        remaining_capacity -= root_size
        for key, end in zip(keys, [*keys[1:], 256]):
            size = sizes.get((language, key), 0)
            if size > remaining_capacity:
                shards.append({})
                remaining_capacity = max_entries - root_size
                start = 0 if key == keys[0] else key
            shards[-1][language] = range(start, end)
            remaining_capacity -= size
    return shards


def _build_code_length_fn(
    spark: SparkSession, model: LanguageModel, shard: Mapping[str, range]
) -> Callable[[pa.Array], np.ndarray]:
    """Build an executor-side function that computes the code length contributed by `shard`, per language and text."""
    languages, order = model.languages, model.order
    trees = broadcast_per_worker(
        spark,
        lambda counts: {
            lang: _ContextTree(*tree, order) for lang, tree in counts.items()
        },
        model.counts(shard),
    )

    def compute_code_lengths(texts: pa.Array) -> np.ndarray:
        ngrams = _byte_ngrams(texts, order)
        bits = np.zeros((len(languages), len(texts)))
        inverse_indices, unique_ngrams = pd.factorize(ngrams.values)
        keys = unique_ngrams >> 8 & 255
        for language, tree in trees().items():
            in_shard = (keys >= shard[language].start) & (keys < shard[language].stop)
            lengths = np.zeros(len(unique_ngrams))
            lengths[in_shard] = tree.code_lengths(unique_ngrams[in_shard])
            bits[languages.index(language)] = ngrams.sums(lengths[inverse_indices])
        return bits

    return compute_code_lengths


def _select_best_language(languages: Sequence[str], bits: np.ndarray) -> pa.StructArray:
    return to_struct_array(
        lang_pred=pa.array(languages).take(bits.argmin(axis=0)),
        score=1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0),
        bits=bits.min(axis=0),
    )


def _undetermined_if_no_letters(text: Column | str, prediction: Column) -> Column:
    return when(regexp_like(text, lit(r"\p{L}")), prediction).otherwise(_undetermined())


def _undetermined() -> Column:
    return struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(None).cast("double").alias("bits"),
    )


def _byte_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Pack each byte and its `order` preceding bytes into an n-gram. Texts are left-padded with spaces."""
    padded = add_delimiters(pc.utf8_lower(texts), before=" " * order)
    lengths = padded.lengths - order
    windows = uint64_windows(padded.values)[concat_ranges(padded.starts, lengths)]
    return RaggedArray.of_lengths(
        (windows.byteswap() >> (8 * (7 - order))).view(np.int64), lengths
    )


def _last_bytes(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    marker = 1 << (8 * length)
    return ngrams & (marker - 1) | marker


class _ContextTree:
    """Precomputed byte and escape code lengths for one language.

    Every byte observed in a context is also observed in the next shorter one. Excluding those bytes after an escape
    therefore scales all of the shorter context's probabilities by one factor, which is included in the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._order = order
        self._branches = pd.Index(ngrams)
        context_ids, contexts = pd.factorize(ngrams >> 8)
        self._contexts = pd.Index(contexts)
        escape_counts = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + escape_counts
        self._byte_bits = np.log2(totals[context_ids] / counts)

        depth = np.searchsorted(
            256 ** np.arange(1, _MAX_ORDER + 1), contexts, side="right"
        )
        backoff_indices = self._branches.get_indexer(
            _last_bytes(ngrams, np.maximum(depth[context_ids], 1))
        )
        remaining_mass = 1 - np.bincount(
            context_ids, counts[backoff_indices] / totals[context_ids[backoff_indices]]
        )
        # An escape from the root falls back to a uniform distribution over unseen bytes.
        remaining_mass[depth == 0] = np.maximum(256 - escape_counts[depth == 0], 1)
        self._escape_bits = np.append(
            np.log2(totals / escape_counts * remaining_mass), 0.0
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Unseen contexts are skipped at no cost."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self._order + 1, 0, -1):
            suffixes = _last_bytes(ngrams[pending], length)
            indices = self._branches.get_indexer(suffixes)
            escape_bits = self._escape_bits[self._contexts.get_indexer(suffixes >> 8)]
            bits[pending] += np.where(
                indices >= 0, self._byte_bits[indices], escape_bits
            )
            pending = pending[indices < 0]
        return bits
