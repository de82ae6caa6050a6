"""Exact next-byte statistics for every byte context in a corpus, stored in a table that grows with the corpus.

An n-gram is a context and the next byte, packed into one integer. N-grams are shuffled in sorted pages and sharded by
context. The most frequent contexts are broadcast. The rest are looked up in their shards, which is also exact and
avoids skew because the hot keys have been removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length

from tallyhouse.llm.arrays import GOLDEN
from tallyhouse.llm.resources import short_lived_shuffles
from tallyhouse.sources.scratch import materialize

# Logits are quantized to int8 with this many steps per unit.
LOGIT_STEPS = 12
PSEUDO_COUNT = 0.4

_TEXT_PER_SHARD, _MIN_SHARDS = 1 << 23, 128
_MAX_BUFFERED_NGRAMS = 1 << 21
# Logit signs, indexed by the XOR of a byte with the nearest byte seen in its context. Logits are unchanged before the
# first differing bit, negated at that bit, and zero (unknown) after it. The last row is for unseen contexts.
_SIGNS = np.int8(
    [([1] * (8 - xor.bit_length()) + [-1] + [0] * 7)[:8] for xor in range(256)]
    + [[0] * 8]
)

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LogitTable:
    """Lookup table of sorted `grams` of one order.

    `logits` packs the log-odds of each bit in an n-gram's last byte, conditioned on the preceding bits.
    """

    grams: np.ndarray
    logits: np.ndarray

    @classmethod
    def of_pages(cls, pages: pa.Table, order: int) -> LogitTable:
        pages = pages.filter(pa.array(pages["order"].to_numpy() == order))
        grams = _byte_unshuffle(pages["grams"])
        logits = _byte_unshuffle(pages["logits"])
        sort_indices = np.argsort(grams)
        return cls(grams[sort_indices], logits[sort_indices])

    def look_up(self, query_grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's packed logits and whether its context was found. Missing contexts get logits of 0."""
        if not len(self.grams):
            return np.zeros(len(query_grams), np.uint64), np.zeros(
                len(query_grams), bool
            )
        indices = np.searchsorted(self.grams, query_grams)
        left_xor, right_xor = (
            self.grams.take(idx, mode="clip") ^ query_grams
            for idx in (indices - 1, indices)
        )
        nearest_xor = np.minimum(np.minimum(left_xor, right_xor), 256).view(np.int64)
        logits = self.logits.take(indices - (left_xor < right_xor), mode="clip").view(
            np.int8
        )
        logits *= _SIGNS.take(nearest_xor, axis=0).reshape(-1)
        return logits.view(np.uint64), nearest_xor < 256

    def listed(self, query_grams: np.ndarray) -> np.ndarray:
        """Return the packed logits of n-grams with an exact match in the table, and 0 for all others."""
        if not len(self.grams):
            return np.zeros(len(query_grams), np.uint64)
        indices = np.searchsorted(self.grams, query_grams)
        return self.logits.take(indices, mode="clip") * (
            self.grams.take(indices, mode="clip") == query_grams
        )


@dataclass(frozen=True)
class ContextModel:
    """In-memory tables of `frequent` contexts per order, plus a DataFrame of pages for any remaining `rare` ones."""

    orders: Sequence[int]
    frequent: Mapping[int, LogitTable]
    rare: DataFrame | None
    shards: int


def fit_context_model(
    texts_df: DataFrame,
    get_grams: Callable[[pa.Array], Iterable[np.ndarray]],
    orders: Sequence[int],
    broadcast_grams: int,
) -> ContextModel:
    """Fit a model by counting the n-grams of `text` at all `orders`. `get_grams` must yield the highest order."""
    text_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_shards = max(text_bytes // _TEXT_PER_SHARD, _MIN_SHARDS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            np.unique(grams, return_counts=True)
            for batch in batches
            for grams in get_grams(batch["text"])
        )
        for grams, counts in _partial_sums(partials):
            for order in sorted(set(orders), reverse=True):
                grams, counts = _merge_counts([(truncate_ngrams(grams, order), counts)])
                yield from partition_into_pages(
                    "shard",
                    assign_shards(grams, num_shards),
                    {"order": order},
                    grams=grams,
                    counts=counts,
                )

    def compute_logits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            (_byte_unshuffle(batch["grams"]), _byte_unshuffle(batch["counts"]))
            for batch in batches
        )
        grams = counts = np.empty(0, np.uint64)
        for partial in _partial_sums(partials):
            grams, counts = _merge_counts([(grams, counts), partial])
        frequency_levels = (4 * np.log2(_run_totals(grams >> 8, counts))).astype(
            np.uint8
        )
        metadata = {"order": key[0].as_py(), "shard": key[1].as_py()}
        yield from partition_into_pages(
            "level",
            frequency_levels,
            metadata,
            grams=grams,
            logits=_bit_logits(grams, counts),
        )

    grouped = texts_df.mapInArrow(
        count_ngrams, "order long, shard long, grams binary, counts binary"
    ).groupBy("order", "shard")
    pages_df = grouped.applyInArrow(
        compute_logits,
        "order long, shard long, level long, grams binary, logits binary",
    )
    with short_lived_shuffles(texts_df.sparkSession):
        pages_df = materialize(pages_df, "contexts")

    remaining, rare_df = broadcast_grams, None
    for level, num_bytes in sorted(
        pages_df.groupBy("level").agg(F.sum(length("grams"))).collect(), reverse=True
    ):
        remaining -= num_bytes // 8
        if remaining < 0:
            pages_df, rare_df = pages_df.filter(col("level") > level), pages_df.filter(
                col("level") <= level
            )
            break
    frequent = {
        order: LogitTable.of_pages(
            pages_df.filter(col("order") == order).toArrow(), order
        )
        for order in orders
    }
    return ContextModel(tuple(orders), frequent, rare_df, num_shards)


def look_up_rare(model: ContextModel, requests_df: DataFrame) -> DataFrame:
    """Look up request pages (`bundle`, `order`, `shard`, `grams`) and return the n-grams with nonzero `logits`."""

    def look_up_shard(
        key: tuple[pa.Scalar, ...], requests: pa.Table, pages: pa.Table
    ) -> pa.Table:
        logit_table = LogitTable.of_pages(pages, key[0].as_py())
        grams = []
        logits = []
        for page in requests["grams"]:
            query_grams = _byte_unshuffle([page])
            page_logits, _ = logit_table.look_up(query_grams)
            grams.append(_byte_shuffle(query_grams[page_logits != 0]))
            logits.append(_byte_shuffle(page_logits[page_logits != 0]))
        columns = (
            requests["bundle"],
            requests["order"],
            pa.array(grams, pa.binary()),
            pa.array(logits, pa.binary()),
        )
        return pa.table(list(columns), ["bundle", "order", "grams", "logits"])

    cogrouped = requests_df.groupBy("order", "shard").cogroup(
        model.rare.groupBy("order", "shard")
    )
    return cogrouped.applyInArrow(
        look_up_shard, "bundle long, order long, grams binary, logits binary"
    )


def ngram_mask(order: int) -> int:
    """Return a bitmask covering one byte and its `order` context bytes."""
    return (256 << 8 * order) - 1


def truncate_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram's context to its last `order` bytes."""
    return grams & np.uint64(ngram_mask(order))


def assign_shards(grams: np.ndarray, num_shards: int) -> np.ndarray:
    return ((((grams >> 8) * GOLDEN) >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def partition_into_pages(
    key_name: str, keys: np.ndarray, metadata: Mapping[str, int], **columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct key, holding `metadata`, the key as `key_name`, and that key's values in `columns`."""
    sort_indices = np.argsort(keys, kind="stable")
    groups = (
        sort_indices[start:end]
        for start, end in pairwise([*_run_starts(keys[sort_indices]), len(keys)])
    )
    pages = [
        {
            **metadata,
            key_name: int(keys[group[0]]),
            **{
                column: _byte_shuffle(values[group])
                for column, values in columns.items()
            },
        }
        for group in groups
    ]
    if pages:
        yield pa.RecordBatch.from_pylist(pages)


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Serialize 64-bit values with their bytes grouped by position, a layout that Spark compresses well."""
    # Without the copy, NumPy would gather the bytes one at a time, which takes ten times as long.
    return values.view(np.uint8).reshape(-1, 8).T.copy().tobytes()


def _byte_unshuffle(pages: Iterable[pa.Scalar]) -> np.ndarray:
    chunks = (
        np.frombuffer(page.as_py(), np.uint8).reshape(8, -1).T.reshape(-1)
        for page in pages
    )
    return np.concatenate([np.empty(0, np.uint8), *chunks]).view(np.uint64)


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))


def _run_totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each element of the sorted `keys`, the sum of `counts` over all elements with that key."""
    starts = _run_starts(keys)
    return np.add.reduceat(counts, starts).repeat(np.diff(starts, append=len(keys)))


def _merge_counts(partials: Sequence[NgramCounts]) -> NgramCounts:
    grams, counts = map(np.concatenate, zip(*partials))
    sort_indices = np.argsort(grams, kind="stable")
    grams = grams[sort_indices]
    starts = _run_starts(grams)
    return grams[starts], np.add.reduceat(counts[sort_indices], starts)


def _partial_sums(partials: Iterable[NgramCounts]) -> Iterator[NgramCounts]:
    """Buffer and merge partial counts, flushing at `_MAX_BUFFERED_NGRAMS` to limit task memory."""
    buffer, size = [], 0
    for partial in partials:
        buffer = [*buffer, partial]
        size = size + len(partial[0])
        if size >= _MAX_BUFFERED_NGRAMS:
            merged = _merge_counts(buffer)
            buffer = []
            size = 0
            yield merged
    if size:
        yield _merge_counts(buffer)


def _bit_logits(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the packed logits of the observed bits in each n-gram's last byte.

    `grams` must be sorted and include every n-gram of each context it covers.
    """
    logits = np.empty((len(grams), 8), np.int8)
    bit_counts = counts
    for bit in reversed(range(8)):
        prefix_counts = _run_totals(grams >> (8 - bit), counts)
        odds = (bit_counts + PSEUDO_COUNT) / (prefix_counts - bit_counts + PSEUDO_COUNT)
        logits[:, bit], bit_counts = (
            np.clip(np.rint(LOGIT_STEPS * np.log(odds)), -127, 127),
            prefix_counts,
        )
    return logits.reshape(-1).view(np.uint64)
