"""Utilities for processing texts in size-bounded batches and hashing their words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallyhouse.llm.arrays import (
    GOLDEN,
    RaggedArray,
    uint64_windows,
    mix64,
    concat_ranges,
    to_struct_array,
)

WORD = r"[^\x20\x09-\x0D]+"

# A task's working memory is roughly a dozen times this size or the longest text, whichever is larger.
BATCH_BYTES = 1 << 20


def or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling about `batch_bytes` each. A text is never split."""
    batch_ids = RaggedArray.of_bytes(texts).starts // batch_bytes
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(texts)])
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to batches of texts in an Arrow UDF. Nulls are passed to it as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[rows])
            for texts in batches
            for rows in iter_batch_slices(texts, batch_bytes)
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF when filtering on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(or_empty(text))


@dataclass(frozen=True)
class TextMetrics:
    """Metrics with DDL schema `columns`, computed in batches of `size` bytes. Use `+` to share a pass and a worker."""

    compute: Callable[[pa.Array], pa.StructArray]
    columns: str
    size: int = BATCH_BYTES

    def of(self, text: Column | str) -> Column:
        return map_texts(text, self.compute, self.columns, self.size)

    def __add__(self, other: TextMetrics) -> TextMetrics:
        metrics = [(self.compute, self.size), (other.compute, other.size)]

        def compute_both(texts: pa.Array) -> pa.StructArray:
            results = (
                pa.concat_arrays(
                    [func(texts[rows]) for rows in iter_batch_slices(texts, size)]
                )
                for func, size in metrics
            )
            return to_struct_array(
                **{
                    name: result.field(name)
                    for result in results
                    for name in result.type.names
                }
            )

        return TextMetrics(
            compute_both, f"{self.columns}, {other.columns}", max(self.size, other.size)
        )


def add_delimiters(texts: pa.Array, before: str = "", after: str = "") -> RaggedArray:
    """Return the bytes of each text with `before` prepended and `after` appended."""
    prefix, suffix, separator = (
        pa.scalar(value, texts.type) for value in (before, after, "")
    )
    return RaggedArray.of_bytes(
        pc.binary_join_element_wise(prefix, texts, suffix, separator)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash for each word of each text."""
    data = add_delimiters(texts, after="\n")
    boundaries = np.flatnonzero(np.diff(is_space(data.values), prepend=True))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    windows = uint64_windows(data.values)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (windows[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    return RaggedArray(hashes, np.searchsorted(starts, data.offsets))


def hash_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return a 64-bit hash for each n-gram of `ngram_size` words within a text."""
    n_windows = max(len(words.values) - ngram_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(ngram_size):
        combined = combined * GOLDEN + words.values[offset : offset + n_windows]
    counts = np.maximum(words.lengths - ngram_size + 1, 0)
    return RaggedArray.of_lengths(
        mix64(combined[concat_ranges(words.starts, counts)]), counts
    )
