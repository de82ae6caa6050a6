"""NumPy helpers for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Elements per chunk, sized so that a chunk and its intermediate arrays fit in the CPU cache.
_CACHE_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously. Row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """Reinterpret the bytes of a string or binary column as `dtype`. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self, start: int, end: int) -> RaggedArray:
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.starts[rows], lengths)], lengths
        )

    def sums(self, numbers: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `numbers`, a flat array aligned with `values`."""
        totals = np.zeros(
            len(self), np.float64 if numbers.dtype.kind == "f" else np.int64
        )
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            numbers, self.starts[is_nonempty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def approx_factorize(values: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the 64-bit `values & mask` with best-effort deduplication. Return `(codes, dictionary)`.

    A value reuses the code of the latest entry in its hash bucket if they are equal, and otherwise gets a new code.
    Distinct values never share a code and most duplicates do, at a fraction of the cost of exact deduplication.
    """
    hash_bits = max(len(values).bit_length() - 1, 1)
    codes = np.empty(len(values), np.int32 if hash_bits < 31 else np.int64)
    hash_table = np.zeros(1 << hash_bits, codes.dtype)
    dictionary = np.empty(len(values), np.uint64)
    dictionary[:1], size = values[:1] & np.uint64(mask), 1
    for start in range(0, len(values), _CACHE_CHUNK_SIZE):
        chunk = values[start : start + _CACHE_CHUNK_SIZE] & np.uint64(mask)
        hashes = (chunk * GOLDEN >> (64 - hash_bits)).view(np.int64)
        chunk_codes = hash_table.take(hashes)
        misses = np.flatnonzero(dictionary.take(chunk_codes) != chunk)
        dictionary[size : size + len(misses)] = chunk.take(misses)
        hash_table[hashes.take(misses)] = chunk_codes[misses] = np.arange(
            size, size + len(misses), dtype=codes.dtype
        )
        codes[start : start + _CACHE_CHUNK_SIZE], size = chunk_codes, size + len(misses)
    return codes, dictionary[:size]


def approx_argsort(values: np.ndarray) -> np.ndarray:
    """Return indices that sort 64-bit `values` by their leading bits, which is enough to speed up searches for them."""
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    keys = values << (64 - int(values.max(initial=1)).bit_length())
    keys &= ~index_mask
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    return keys.view(np.int64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    numbers = (numbers ^ (numbers >> 30)) * _MULTIPLIERS[0]
    numbers = (numbers ^ (numbers >> 27)) * _MULTIPLIERS[1]
    return numbers ^ (numbers >> 31)


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(columns).to_struct_array()
