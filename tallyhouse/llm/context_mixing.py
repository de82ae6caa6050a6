"""Language model scoring with logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each text is normalized by lowercasing A-Z, joining its words with single spaces and appending an end-of-text marker.
Every bit is then predicted from several contexts. Context statistics are aggregated over all training documents and
are never shared between contexts (see `contexts`). Within a document, a mixer learns the weight of each context
online, with a separate weight set per gate, and an adaptive probability map calibrates its output.

The adaptive state is reset for every document, so scores are independent of neighbouring rows and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
)

from tallyhouse.llm.arrays import (
    RaggedArray,
    distinct,
    uint64_windows,
    approx_factorize,
    approx_argsort,
    to_struct_array,
)
from tallyhouse.llm.bounded import broadcast_per_worker
from tallyhouse.llm.contexts import (
    LOGIT_STEPS,
    ContextModel,
    LogitTable,
    fit_context_model,
    ngram_mask,
    look_up_rare,
    partition_into_pages,
    assign_shards,
    truncate_ngrams,
)
from tallyhouse.llm.resources import (
    set_default_arrow_batch_size,
    release_executor_memory,
    short_lived_shuffles,
)
from tallyhouse.llm.texts import (
    TextMetrics,
    add_delimiters,
    or_empty,
    iter_batch_slices,
)
from tallyhouse.sources.scratch import materialize

# Block size in bytes. The mixer and the probability map are updated from their prediction errors after each block.
UPDATE_BYTES = 256
MIXER_RATE = 0.004
MAP_RATE = 0.0005
MAX_STEP = 0.1
# The probability map is piecewise linear with knots at these logits, and constant beyond the last knot.
MAP_KNOTS = (2.0, 10.0)

_HISTORY_BYTES = 7
_MIXER_BATCH_SIZE = 32
# Approximate size of a bundle: a group of texts whose context lookups are batched and deduplicated.
_BUNDLE_BYTES = 1 << 22
# Lookup requests, results and shuffled texts take about three times the input size, so bundles are scored in passes.
_NUM_PASSES = 3


def learn_contexts(
    docs: DataFrame, orders: Sequence[int] = (2, 4, 6), broadcast_grams: int = 1 << 21
) -> ContextModel:
    """Fit a model from per-context bit counts of `text`. Nulls are treated as empty; duplicate rows are all counted.

    The model uses 16 bytes per distinct (context, next byte) pair. At most `broadcast_grams` pairs are collected to
    the driver and the rest stay in a table; this limit does not affect scores. Empty input gives an untrained model,
    under which every byte costs eight bits.
    """
    if not orders or not all(0 < order <= _HISTORY_BYTES for order in orders):
        raise ValueError(f"contexts must have 1 to {_HISTORY_BYTES} bytes")
    set_default_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(or_empty("text").alias("text"))
    return fit_context_model(
        texts_df,
        lambda batch: _iter_ngrams(batch, max(orders)),
        orders,
        broadcast_grams,
    )


def build_text_scorer(spark: SparkSession, model: ContextModel) -> TextMetrics:
    """Build a scorer that returns each text's log10 probability (`score`) and `bits_per_byte`.

    The end-of-text marker counts as one byte, and a null, empty or blank text is scored as the marker alone. Use
    `joined_scores` instead if the model has rare contexts.
    """
    if model.rare is not None:
        raise ValueError("the model is too large to broadcast; use joined_scores")
    get_model = broadcast_per_worker(spark, lambda x: x, model)
    return TextMetrics(
        lambda texts: _score_texts(get_model(), texts),
        "score double, bits_per_byte double",
        _BUNDLE_BYTES,
    )


def assign_bundles(docs: DataFrame) -> DataFrame:
    """Add a unique `row` ID and a `bundle` ID to `docs`, and materialize the result as a scratch table."""

    def compute_bundle_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        byte_offset = 0
        for sizes in (batch.to_numpy() for batch in batches):
            yield pa.array((byte_offset + sizes.cumsum() - sizes) // _BUNDLE_BYTES)
            byte_offset += sizes.sum()

    size = octet_length(or_empty("text")).cast("long") + _HISTORY_BYTES + 1
    bundle = shiftleft(spark_partition_id().cast("long"), 32) + arrow_udf(
        compute_bundle_indices, "long"
    )(size)
    return materialize(
        docs.withColumns({"row": monotonically_increasing_id(), "bundle": bundle}),
        "bundles",
    )


def joined_scores(bundled_df: DataFrame, model: ContextModel) -> DataFrame:
    """Compute the `build_text_scorer` metrics for each `row` from `assign_bundles`, with a model of any size.

    Each bundle requests the contexts missing from the broadcast and is cogrouped with the lookup results for scoring.
    Only one pass's shuffle files are on disk at a time.
    """
    spark = bundled_df.sparkSession
    if model.rare is None:
        return bundled_df.select(
            "row", build_text_scorer(spark, model).of("text").alias("scores")
        ).select("row", "scores.*")
    get_model = broadcast_per_worker(spark, lambda x: x, replace(model, rare=None))

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in pc.unique(batch["bundle"]):
                yield from _build_lookup_requests(
                    get_model(),
                    batch["text"].filter(pc.equal(batch["bundle"], bundle)),
                    bundle.as_py(),
                )

    def score_bundle(rows: pa.Table, pages: pa.Table) -> pa.Table:
        rare_logits = {
            order: LogitTable.of_pages(pages, order) for order in get_model().orders
        }
        scores = _score_texts(get_model(), rows["text"].combine_chunks(), rare_logits)
        return pa.Table.from_struct_array(scores).add_column(0, "row", rows["row"])

    scored_dfs = []
    for texts_df in _split_into_passes(
        bundled_df.select("bundle", "row", or_empty("text").alias("text"))
    ):
        requests_df = texts_df.mapInArrow(
            generate_requests, "bundle long, order long, shard long, grams binary"
        )
        cogrouped = texts_df.groupBy("bundle").cogroup(
            look_up_rare(model, requests_df).groupBy("bundle")
        )
        scores_df = cogrouped.applyInArrow(
            score_bundle, "row long, score double, bits_per_byte double"
        )
        release_executor_memory(spark)
        with short_lived_shuffles(spark):
            scored_dfs.append(materialize(scores_df, "scores"))
    release_executor_memory(spark)
    return reduce(DataFrame.union, scored_dfs)


def _split_into_passes(bundled_df: DataFrame) -> list[DataFrame]:
    """Split into parts with similar numbers of whole bundles, using bundle ID ranges to allow file skipping."""
    quantiles = [i / _NUM_PASSES for i in range(1, _NUM_PASSES)]
    split_points = (
        bundled_df.select("bundle")
        .distinct()
        .approxQuantile("bundle", quantiles, 0.001)
    )
    bounds = [-1, *sorted(set(map(int, split_points))), np.iinfo(np.int64).max]
    return [
        bundled_df.filter(col("bundle").between(low + 1, high))
        for low, high in pairwise(bounds)
    ]


def _encode_texts(texts: pa.Array) -> RaggedArray:
    """Return each text's normalized bytes, left-padded with spaces as initial context and terminated by a newline."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return add_delimiters(
        pc.binary_join(words, pa.scalar(" ", texts.type)),
        before=" " * _HISTORY_BYTES,
        after="\n",
    )


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield batches of n-grams, each consisting of an encoded byte and the `order` bytes before it."""
    for batch_slice in iter_batch_slices(texts, _BUNDLE_BYTES):
        encoded = _encode_texts(texts[batch_slice])
        is_full_window = np.ones(len(encoded.values), bool)
        is_full_window[encoded.offsets[1:, None] - np.arange(1, _HISTORY_BYTES + 1)] = (
            False
        )
        yield truncate_ngrams(
            uint64_windows(encoded.values).byteswap()[is_full_window], order
        )


def _build_lookup_requests(
    model: ContextModel, texts: pa.Array, bundle: int
) -> Iterator[pa.RecordBatch]:
    """Yield pages of lookup requests for the n-grams whose contexts are missing from `model.frequent`."""
    for grams in _iter_ngrams(texts, max(model.orders)):
        for order in sorted(model.frequent, reverse=True):
            # A shorter context occurs at least as often, so it can only be rare if the longer one is.
            grams = distinct(truncate_ngrams(grams, order))
            grams = grams[~model.frequent[order].look_up(grams)[1]]
            yield from partition_into_pages(
                "shard",
                assign_shards(grams, model.shards),
                {"bundle": bundle, "order": order},
                grams=grams,
            )


def _score_texts(
    model: ContextModel,
    texts: pa.Array,
    rare_logits: Mapping[int, LogitTable] | None = None,
) -> pa.StructArray:
    encoded = _encode_texts(texts)
    lengths = encoded.lengths - _HISTORY_BYTES
    bits = code_lengths(
        model, uint64_windows(encoded.values), encoded.starts, lengths, rare_logits
    )
    return to_struct_array(score=-bits * math.log10(2), bits_per_byte=bits / lengths)


def _lookup_logits(
    model: ContextModel, grams: np.ndarray, rare_logits: Mapping[int, LogitTable] | None
) -> np.ndarray:
    """Return packed logits per n-gram, one column per order. Three columns are padded to four for faster row access."""
    logits, inverse_indices = {}, slice(None)
    for order in sorted(model.frequent, reverse=True):
        if logits:
            gram_ids, grams = approx_factorize(grams, ngram_mask(order))
            inverse_indices = gram_ids[inverse_indices]
        sort_indices = approx_argsort(grams)
        lookup_keys = grams.take(sort_indices)
        order_logits = np.empty_like(grams)
        order_logits[sort_indices], is_frequent = model.frequent[order].look_up(
            lookup_keys
        )
        if rare_logits:
            rare_indices = np.flatnonzero(~is_frequent)
            order_logits[sort_indices[rare_indices]] = rare_logits[order].listed(
                lookup_keys[rare_indices]
            )
        logits[order] = order_logits[inverse_indices]
    columns = [logits[order] for order in model.orders]
    return np.column_stack(columns + columns[:1] if len(columns) == 3 else columns)


def code_lengths(
    model: ContextModel,
    windows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    rare_logits: Mapping[int, LogitTable] | None = None,
) -> np.ndarray:
    """Return the code length of each text in bits.

    Each window holds seven context bytes followed by the byte to predict. `rare_logits` covers the rare contexts.
    """
    unused_bits = 8 * (_HISTORY_BYTES - max(model.orders))
    gram_ids, grams = approx_factorize(
        windows, ngram_mask(max(model.orders)) << unused_bits
    )
    logits = _lookup_logits(model, grams.byteswap(), rare_logits)
    blocks = sliding_window_view(np.pad(gram_ids, (0, UPDATE_BYTES)), UPDATE_BYTES)
    bits = np.zeros(len(starts))
    for indices in np.split(
        np.argsort(-lengths), range(_MIXER_BATCH_SIZE, len(starts), _MIXER_BATCH_SIZE)
    ):
        bits[indices] = _compute_code_lengths(
            logits, len(model.orders), blocks, starts[indices], lengths[indices]
        )
    return bits


def _compute_code_lengths(
    logits: np.ndarray,
    num_contexts: int,
    blocks: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute code lengths in bits, vectorized over a batch of texts sorted by descending length.

    `blocks[i]` holds the row indices into `logits` for the block starting at byte `i`. A text's last block may extend
    past its end. The extra bytes are masked out of the total, and no further predictions are made for that text.
    """
    mixer = _Mixer(len(starts), num_contexts)
    bits = np.zeros(len(starts))
    for offset in range(0, lengths[0], UPDATE_BYTES):
        num_active = np.count_nonzero(lengths > offset)
        in_bounds = (
            np.arange(offset, offset + UPDATE_BYTES) < lengths[:num_active, None]
        )
        block = logits.take(blocks[starts[:num_active] + offset], axis=0)
        predictions = block.view(np.int8).reshape(*block.shape, 8).transpose(2, 0, 3, 1)
        probs = mixer.predict_and_learn(predictions[:num_contexts], num_active)
        bits[:num_active] -= (np.log2(probs.prod(axis=1)) * in_bounds).sum(axis=1)
    return bits


class _Mixer:
    """Online logistic mixer for a batch of texts. Input arrays have axes (input, text, bit position, byte).

    Inputs are logits of the observed bit. This does not leak the label, because the mixer is symmetric in the bit
    value: the opposite value would negate the inputs and receive the complementary probability.

    Weights are gated by the bit's position in its byte and by whether the last context's logit is nonzero. Where it
    is zero, the other contexts' inputs are routed to a second weight set.

    Buffers are reused across blocks, so the returned probabilities are only valid until the next block.
    """

    def __init__(self, num_texts: int, num_contexts: int):
        self._contexts = num_contexts
        initial_weights = [1 / num_contexts] * num_contexts + [
            1 / max(num_contexts - 1, 1)
        ] * (num_contexts - 1)
        self._weights = np.tile(np.float32(initial_weights), (num_texts, 8, 1, 1))
        self._inputs = np.empty(
            (len(initial_weights), num_texts, 8, UPDATE_BYTES), np.float32
        )
        self._gated = np.empty(self._inputs.shape, np.int8)
        self._slopes = np.tile(
            np.float32([knot == MAP_KNOTS[-1] for knot in MAP_KNOTS]), (num_texts, 1, 1)
        )
        self._ramps = np.empty(
            (len(MAP_KNOTS), num_texts, 8 * UPDATE_BYTES), np.float32
        )
        self._mixed = np.empty((num_texts, 8, 1, UPDATE_BYTES), np.float32)
        self._chances = np.empty((num_texts, 1, 8 * UPDATE_BYTES), np.float32)

    def predict_and_learn(self, predictions: np.ndarray, num_texts: int) -> np.ndarray:
        """Train on one block of the first `num_texts` texts and return each bit's probability before the update."""
        inputs = self._inputs[:, :num_texts]
        ramps = self._ramps[:, :num_texts]
        last_index = self._contexts - 1
        gated = self._gated[:, :num_texts]
        gated[: last_index + 1] = predictions
        np.bitwise_and(
            gated[:last_index],
            -(gated[last_index] == 0).view(np.int8),
            out=gated[last_index + 1 :],
        )
        gated[:last_index] -= gated[last_index + 1 :]
        inputs[:] = gated

        weights = self._weights[:num_texts]
        slopes = self._slopes[:num_texts]
        mixed = np.matmul(
            weights / LOGIT_STEPS,
            inputs.transpose(1, 2, 0, 3),
            out=self._mixed[:num_texts],
        )
        for ramp, knot in zip(ramps, MAP_KNOTS):
            mixed.reshape(num_texts, -1).clip(-knot, knot, out=ramp)
        probs = _neg_sigmoid_in_place(
            np.matmul(-slopes, ramps.transpose(1, 0, 2), out=self._chances[:num_texts])
        )

        errors = np.subtract(1, probs, out=mixed.reshape(probs.shape))
        slopes += (MAP_RATE * (errors @ ramps.transpose(1, 2, 0))).clip(
            -MAX_STEP, MAX_STEP
        )
        gradient = errors.reshape(mixed.shape) @ inputs.transpose(1, 2, 3, 0)
        weights += (MIXER_RATE / LOGIT_STEPS * gradient).clip(-MAX_STEP, MAX_STEP)
        return probs.reshape(num_texts, 8, UPDATE_BYTES)


def _neg_sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    """Convert negated logits to probabilities in place, which keeps the block in the CPU cache."""
    np.exp(values.clip(-MAP_KNOTS[-1], MAP_KNOTS[-1], out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)
