"""Executor-side helpers for the Jaccard join: shingle sets, sketches, overlap bounds and intersection sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import RaggedArray, distinct, to_struct_array
from tallyhouse.llm.texts import hash_ngrams, iter_batch_slices, hash_words

SKETCH_SCHEMA = "size long, digest binary, prefix array<long>, n_rare long"
SIGNATURE_SCHEMA = "size long, bitmap binary"

_MIN_BITMAP_BITS, _MAX_BITMAP_BITS = 64, 1 << 14
# Prefixes are extended by 1 / _MARGIN_PARTS of the minimum overlap required for a match.
_MARGIN_PARTS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and the minimum Jaccard similarity (`percent`) for two texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must lie between 1 and 100"
            )

    def is_reached(self, overlap, size, other_size):
        """Check whether `overlap` meets the threshold for sets of these sizes. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def prefix_length(self, size: int) -> int:
        """Return one more than the number of shingles a similar set can be missing, plus a margin that grows with `size`."""
        return (
            size * (100 - self.percent) // 100
            + 1
            + size * self.percent // (100 * _MARGIN_PARTS)
        )

    def may_have_partner(self, prefix_overlap, size):
        """Check whether a prefix overlaps other prefixes enough to match. Similar sets share more than the smaller margin.

        This prunes most texts that only share a passage with others. Accepts scalars or columns.
        """
        return (
            100 * 100 * _MARGIN_PARTS * prefix_overlap
            > size * self.percent * self.percent
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Short, non-blank texts are padded to one shingle."""
    for rows in iter_batch_slices(texts):
        words = hash_words(pc.ascii_lower(texts[rows]))
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        shingles = hash_ngrams(
            RaggedArray.of_lengths(padded, words.lengths + pad_lengths), shingle_size
        )
        yield from (distinct(hashes.view(np.int64)) for hashes in shingles)


def count_frequent_shingles(
    sets: Iterable[np.ndarray], window: int = 5_000_000
) -> Iterator[pa.RecordBatch]:
    """For each chunk of about `window` shingles, yield those in more than two sets, with `count` as frequency minus two."""
    buffer = bytearray()
    for shingles in sets:
        buffer += shingles.tobytes()
        if len(buffer) >= window * shingles.itemsize:
            yield _count_repeats(buffer)
            buffer = bytearray()
    if buffer:
        yield _count_repeats(buffer)


def _count_repeats(buffer: bytearray) -> pa.RecordBatch:
    shingles = np.frombuffer(buffer, np.int64)
    shingles.sort()
    repeats = shingles[2:][shingles[2:] == shingles[:-2]]
    return pa.record_batch(
        list(np.unique(repeats, return_counts=True)), ["shingle", "count"]
    )


def sketch(
    texts: pa.Array, similarity: SimilarityConfig, frequent_shingles: pd.Index
) -> pa.StructArray:
    """Compute a `SKETCH_SCHEMA` struct for each text. `frequent_shingles` is sorted by ascending document frequency.

    The prefix holds a set's first shingles in a global order: `n_rare` rare ones sorted by hash, then frequent ones.
    """
    sets = list(shingle_sets(texts, similarity.words))
    sizes = np.array([len(shingles) for shingles in sets])
    prefixes, n_rare = [], []
    for shingles, ranks in zip(
        sets,
        RaggedArray.of_lengths(
            frequent_shingles.get_indexer(np.concatenate(sets)), sizes
        ),
    ):
        prefix_indices = np.argsort(ranks, kind="stable")[
            : similarity.prefix_length(len(shingles))
        ]
        prefixes.append(shingles[prefix_indices])
        n_rare.append(np.count_nonzero(ranks[prefix_indices] < 0))
    return to_struct_array(
        size=sizes,
        digest=pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
        prefix=RaggedArray.of_lengths(
            np.concatenate(prefixes), list(map(len, prefixes))
        ).to_lists(),
        n_rare=np.array(n_rare),
    )


def compute_signatures(texts: pa.Array, shingle_size: int) -> pa.StructArray:
    """Compute a `SIGNATURE_SCHEMA` struct for each text."""
    sets = list(shingle_sets(texts, shingle_size))
    return to_struct_array(
        size=np.array(list(map(len, sets))), bitmap=pa.array(list(map(bitmap, sets)))
    )


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit. The width is a power of two, a few bits per shingle."""
    n_bits = min(
        max(2 << len(shingles).bit_length(), _MIN_BITMAP_BITS), _MAX_BITMAP_BITS
    )
    return np.packbits(
        (np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1).astype(np.uint8)
    ).tobytes()


def generate_candidate_pairs(
    blocks: pa.ListArray, similarity: SimilarityConfig, top_k: int | None
) -> Iterator[pa.RecordBatch]:
    """Within each block, pair probe (`seeking`) rows with potentially similar non-probe rows from other components.

    Each bit that differs between two bitmaps implies a shingle in only one of the sets, giving an upper bound on their
    overlap. Each probe keeps its `top_k` candidates with the highest `bound`, or all of them if no limit is set.
    """
    rows = blocks.flatten()
    ids, components, sizes, suffix_sizes, is_probe = (
        rows.field(name).to_numpy(zero_copy_only=False)
        for name in ("id", "component", "size", "rest", "seeking")
    )
    bitmaps = RaggedArray.of_bytes(rows.field("bitmap"), np.uint64)
    pair_buffer, n_buffered = [], 0
    for start, end in pairwise(
        RaggedArray.of_lengths(ids, blocks.value_lengths().to_numpy()).offsets.tolist()
    ):
        left = start + np.flatnonzero(is_probe[start:end])[:, None]
        right = start + np.flatnonzero(~is_probe[start:end])
        # Positional filter: if this is the first shared shingle, the overlap cannot exceed the shorter suffix.
        can_match = similarity.is_reached(
            np.minimum(suffix_sizes[left], suffix_sizes[right]),
            sizes[left],
            sizes[right],
        )
        probes, candidates = np.nonzero(
            can_match & (components[left] != components[right])
        )
        if not len(probes):
            continue
        probes = left[probes, 0]
        candidates = right[candidates]
        distances = _hamming_distances(
            bitmaps.rows(start, end), probes - start, candidates - start
        )
        size_sums = sizes[probes] + sizes[candidates]
        max_overlap = (size_sums - distances) // 2
        selected = np.flatnonzero(
            similarity.is_reached(max_overlap, sizes[probes], sizes[candidates])
        )
        selected = selected[
            np.lexsort(
                (
                    ids[candidates[selected]],
                    -max_overlap[selected] / size_sums[selected],
                    probes[selected],
                )
            )
        ]
        if top_k and len(selected) > top_k:
            selected = selected[
                _within_quota(probes[selected], ids[candidates[selected]], top_k)
            ]
        pair_buffer.append(
            (
                ids[probes[selected]],
                ids[candidates[selected]],
                max_overlap[selected] / size_sums[selected],
            )
        )
        n_buffered += len(selected)
        if n_buffered >= 1 << 16:
            yield _to_pair_batch(pair_buffer)
            pair_buffer, n_buffered = [], 0
    if pair_buffer:
        yield _to_pair_batch(pair_buffer)


def _within_quota(
    probes: np.ndarray, candidate_ids: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the indices of each probe's first `top_k` distinct candidates. `probes` must be sorted ascending."""
    candidates = np.searchsorted(distinct(candidate_ids), candidate_ids)
    indices = np.sort(
        np.unique(probes * len(candidates) + candidates, return_index=True)[1]
    )
    return indices[
        np.arange(len(indices)) - np.searchsorted(probes[indices], probes[indices])
        < top_k
    ]


def _to_pair_batch(pair_buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*pair_buffer)], ["a", "b", "bound"]
    )


def _hamming_distances(
    bitmaps: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute Hamming distances at the smallest bitmap width. XOR-folding a wider bitmap gives its signature at that width."""
    width = bitmaps.lengths.min()
    folded = np.bitwise_xor.reduceat(
        bitmaps.values.reshape(-1, width), bitmaps.starts // width
    )
    chunks = (slice(start, start + 2048) for start in range(0, len(left), 2048))
    differences = (folded[left[chunk]] ^ folded[right[chunk]] for chunk in chunks)
    return np.concatenate(
        [np.bitwise_count(diff).sum(axis=1, dtype=np.int64) for diff in differences]
    )


def count_shared_shingles(
    left: pa.StructArray, right: pa.StructArray, similarity: SimilarityConfig
) -> pa.Array:
    """Count shared shingles per pair of `text` plus `SIGNATURE_SCHEMA` structs, or 0 if the bitmaps rule out a match."""
    n_pairs = len(left)
    bitmaps = RaggedArray.of_bytes(
        pa.concat_arrays([side.field("bitmap") for side in (left, right)]), np.uint64
    )
    widths = bitmaps.lengths.reshape(2, n_pairs).min(axis=0)
    distances = np.zeros(n_pairs, np.int64)
    for width in distinct(widths):
        pairs = np.flatnonzero(widths == width)
        pair_bitmaps = bitmaps.take(np.concatenate([pairs, pairs + n_pairs]))
        indices = np.arange(len(pairs))
        distances[pairs] = _hamming_distances(
            pair_bitmaps, indices, indices + len(pairs)
        )

    sizes = [side.field("size").to_numpy() for side in (left, right)]
    candidates = np.flatnonzero(
        similarity.is_reached((sum(sizes) - distances) // 2, *sizes)
    )
    sets = (
        shingle_sets(side.field("text").take(candidates), similarity.words)
        for side in (left, right)
    )
    overlaps = np.zeros(n_pairs, np.int64)
    overlaps[candidates] = list(map(_intersection_size, *sets))
    return pa.array(overlaps)


def _intersection_size(ours: np.ndarray, theirs: np.ndarray) -> int:
    return np.count_nonzero(
        theirs.take(np.searchsorted(theirs, ours), mode="clip") == ours
    )
