"""Benchmark decontamination: find documents that contain exact or approximate matches of benchmark items.

Matching is case-insensitive, and each run of non-alphanumeric characters is normalized to one space. By default, a
passage starts at every character of an item. A document matches the item if it contains any of these passages within
the maximum edit distance.

The search has no false negatives. By the q-gram lemma, a passage of m characters that occurs with k edits shares at
least m + 1 - q(k + 1) q-grams with the text, all on k + 1 adjacent diagonals (Rasmussen et al., "Efficient q-Gram
Filters for Finding All Epsilon-Matches over a Given Length", 2006). Hits are counted per item, then per passage
in the remaining diagonal bands, and only bands that reach this threshold in both stages are aligned.
The benchmark is broadcast in blocks of bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray, distinct, concat_ranges, to_struct_array
from tallyhouse.llm.bounded import broadcast_per_worker, temp_column_name
from tallyhouse.llm.texts import map_texts, or_empty
from tallyhouse.sources.scratch import IterationCheckpoints

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, edits: long, span_start: long, span_end: long>>"
)
_SPACE, _OUTSIDE = 0x20, 0
_HITS_AT_ONCE, _BANDS_AT_ONCE = 1 << 21, 1 << 13


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching against benchmark items.

    Passages are `passage_chars` long and start every `stride` characters, with the last aligned to the end of the
    item. A shorter item is a single passage, and items under `min_chars` are skipped as too likely to match by chance.
    Up to `edit_percent` of a passage's characters may be substituted, inserted or deleted. The q-gram length `q`
    affects only performance.
    """

    passage_chars: int = 64
    stride: int = 1
    min_chars: int = 30
    edit_percent: int = 8
    q: int = 9

    def __post_init__(self):
        if not 0 < self.min_chars <= self.passage_chars:
            raise ValueError("min_chars must lie between 1 and passage_chars")
        if (
            self.shared_grams(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                f"so many edits can destroy every {self.q}-gram of a passage; choose a smaller q"
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        return length * self.edit_percent // 100

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edits(length) + 1)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str = "quotes",
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Add an array `column` to `docs` with the `benchmark` items (`item_id`, `text`) that each row matches.

    `edits` is the edit distance of an item's closest passage. `span_start` and `span_end` are zero-based code point
    offsets covering all of its matched passages, accurate to within the maximum edit distance. Each row is matched on
    its own text, regardless of other columns. Null and empty texts and items never match, and duplicate items count
    once. The documents are scanned about once per `block_chars` characters of the benchmark.
    """
    items = benchmark.select(
        col("item_id").cast("long"), or_empty("text").alias("text")
    )
    num_blocks = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // block_chars + 1

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        unique_items = block_items.group_by(
            block_items.column_names, use_threads=False
        ).aggregate([])
        index = broadcast_per_worker(
            docs.sparkSession,
            lambda table: _PassageIndex(table, tolerance),
            unique_items,
        )
        matches = map_texts(
            "text", lambda texts: index().search(texts), _MATCHES_SCHEMA, 1 << 18
        )
        return df.withColumn(column, concat(column, matches) if block else matches)

    result_df = search_block(docs, 0)
    checkpoints = IterationCheckpoints("quotes")
    for block in range(1, num_blocks):
        result_df = search_block(checkpoints.write(result_df), block)
    return result_df


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` matched and the closest match (or nulls) for each row of `docs`.

    Ties on edit distance go to the smallest `item_id`.
    """
    keyed_matches = transform(
        "quotes", lambda match: struct(match["edits"], match.alias("quote"))
    )
    summary_df = with_benchmark_matches(docs, benchmark, "quotes", tolerance).select(
        "doc_id",
        size("quotes").cast("long").alias("n_items"),
        array_min(keyed_matches)["quote"].alias("closest"),
    )
    return summary_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "closest.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark item, preserving all columns."""
    match_col = temp_column_name()
    return (
        with_benchmark_matches(docs, benchmark, match_col, tolerance)
        .filter(size(match_col) == 0)
        .drop(match_col)
    )


class _PassageIndex:
    """Inverted q-gram index over the passages of one benchmark block."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._item_ids = items["item_id"].combine_chunks()
        self._band = tolerance.edits(tolerance.passage_chars) + 1
        self._folding = _build_case_fold_table()
        self._items, _ = self._fold(items["text"].combine_chunks())

        lengths = self._items.lengths
        max_offsets = np.maximum(lengths - tolerance.passage_chars, 0)
        num_passages = np.where(
            lengths >= tolerance.min_chars, 1 - (-max_offsets // tolerance.stride), 0
        )
        self._item = np.repeat(np.arange(len(lengths)), num_passages)
        offsets = np.minimum(
            tolerance.stride * concat_ranges(np.zeros_like(num_passages), num_passages),
            max_offsets[self._item],
        )
        self._start = self._items.starts[self._item] + offsets
        self._length = np.minimum(lengths, tolerance.passage_chars)[self._item]
        keep_mask = self._different_passages(num_passages)
        self._item, self._start, self._length = (
            self._item[keep_mask],
            self._start[keep_mask],
            self._length[keep_mask],
        )
        self._needed = tolerance.shared_grams(self._length)
        self._item_needed = tolerance.shared_grams(
            np.minimum(lengths, tolerance.passage_chars)
        )

        num_grams = np.where(num_passages > 0, lengths - tolerance.q + 1, 0)
        positions = concat_ranges(self._items.starts, num_grams)
        self._slot_bits = min(len(self._items.values).bit_length() + 5, 24)
        slots = self._slots(self._items.values)[positions]
        order = np.argsort(slots)
        self._gram_item = np.repeat(np.arange(len(num_grams)), num_grams)[order]
        self._gram_place = positions[order]
        # The passages containing a q-gram are contiguous, so store only the first index and a count.
        self._gram_first = np.searchsorted(
            self._start + self._length, self._gram_place + tolerance.q
        )
        self._gram_passages = (
            np.searchsorted(self._start, self._gram_place, side="right")
            - self._gram_first
        )
        self._slot_start = np.cumsum(
            np.bincount(slots + 1, minlength=(1 << self._slot_bits) + 1), dtype=np.int32
        )
        self._is_used = np.diff(self._slot_start) > 0
        self._hits_before = np.concatenate([[0], np.cumsum(self._gram_passages)])

    def _different_passages(self, num_passages: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates passages within each item, since duplicates produce the same matches."""
        keep_mask = np.zeros(len(self._start), bool)
        for indices in RaggedArray.of_lengths(np.arange(len(keep_mask)), num_passages):
            texts = (
                self._items.values[self._start[i] :][: self._length[i]].tobytes()
                for i in indices
            )
            keep_mask[list(dict(zip(texts, indices)).values())] = True
        return keep_mask

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the benchmark matches for each text."""
        normalized, source_positions = self._fold(texts)
        bands = np.unique(
            np.concatenate([np.empty((0, 3), np.int64), *self._full_bands(normalized)]),
            axis=0,
        )
        batches = np.array_split(bands, len(bands) // _BANDS_AT_ONCE + 1)
        edits, end = np.concatenate(
            [self._align(normalized, *batch.T) for batch in batches], axis=1
        )
        is_match = edits <= self._tolerance.edits(self._length[bands[:, 1]])
        (row, passage, _), edits, end = (
            bands[is_match].T,
            edits[is_match],
            end[is_match],
        )

        item = self._item[passage]
        group_starts = np.flatnonzero(
            np.diff(row, prepend=-1) | np.diff(item, prepend=-1)
        )
        start = np.maximum(end - self._length[passage], normalized.starts[row])
        matches = to_struct_array(
            item_id=self._item_ids.take(item[group_starts]),
            edits=np.minimum.reduceat(edits, group_starts),
            span_start=source_positions[np.minimum.reduceat(start, group_starts)],
            span_end=source_positions[
                np.maximum.reduceat(
                    np.minimum(end, normalized.offsets[row + 1]), group_starts
                )
                - 1
            ]
            + 1,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row[group_starts], np.arange(len(texts) + 1)), matches
        )

    def _fold(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the normalized code points and their positions in the original texts."""
        joined = RaggedArray.of_bytes(texts).values.tobytes().decode()
        code_points = self._folding[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        folded = RaggedArray.of_lengths(code_points, pc.utf8_length(texts).to_numpy())
        is_alnum = code_points != _SPACE
        follows_alnum = np.concatenate([[False], is_alnum])
        follows_alnum[folded.offsets] = False
        positions = np.flatnonzero(is_alnum | follows_alnum[:-1])
        last_indices = distinct(np.searchsorted(positions, folded.offsets))[1:] - 1
        positions = np.delete(
            positions, last_indices[~is_alnum[positions[last_indices]]]
        )
        normalized = RaggedArray(
            code_points[positions], np.searchsorted(positions, folded.offsets)
        )
        return normalized, positions - np.repeat(folded.starts, normalized.lengths)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only inflate hit counts, so they cause no false negatives."""
        num_grams = max(len(code_points) - self._tolerance.q + 1, 0)
        hashes = np.zeros(num_grams, np.uint32)
        for offset in range(self._tolerance.q):
            hashes += code_points[offset : offset + num_grams]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._slot_bits)

    def _full_bands(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield the row, passage and first diagonal (rounded down) of each band that meets the q-gram threshold."""
        slots = self._slots(texts.values)
        positions = np.flatnonzero(self._is_used.take(slots))
        slot_starts = self._slot_start[slots[positions]]
        counts = self._slot_start[slots[positions] + 1] - slot_starts
        # Lay out texts and passages on one axis, padded so that no band mixes hits from two of them.
        padding = self._tolerance.passage_chars + 2 * self._band
        shifts = padding * np.arange(1, len(texts) + 2)
        padded_positions = positions + np.repeat(
            shifts[:-1], np.diff(np.searchsorted(positions, texts.offsets))
        )
        axis_length = len(texts.values) + shifts[-1]

        cumulative_hits = np.cumsum(
            self._hits_before[slot_starts + counts] - self._hits_before[slot_starts]
        )
        batch_starts = np.flatnonzero(
            np.diff(cumulative_hits // _HITS_AT_ONCE, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(positions)]):
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + padding)
            )
            grams = concat_ranges(slot_starts[batch], counts[batch])
            hit_positions = np.repeat(padded_positions[batch], counts[batch])
            candidates = self._in_full_item_bands(grams, hit_positions, axis_length)
            grams = grams[candidates]
            hit_positions = hit_positions[candidates]
            passages = concat_ranges(
                self._gram_first[grams], self._gram_passages[grams]
            )
            diagonals = (
                np.repeat(
                    hit_positions - self._gram_place[grams], self._gram_passages[grams]
                )
                + self._start[passages]
            )
            hits = np.sort(passages * axis_length + diagonals)
            meets_threshold = self._starts_full_band(
                hits, self._needed[hits // axis_length]
            )
            passage, diagonal = np.divmod(distinct(hits[meets_threshold]), axis_length)
            row = (
                np.searchsorted(
                    texts.offsets + shifts - padding, diagonal, side="right"
                )
                - 1
            )
            local_diagonal = diagonal - shifts[row] - texts.starts[row]
            yield np.column_stack(
                [row, passage, local_diagonal // self._band * self._band]
            )

    def _in_full_item_bands(
        self, grams: np.ndarray, hit_positions: np.ndarray, axis_length: int
    ) -> np.ndarray:
        """Return the indices of hits in bands that meet the item-level threshold.

        No other hit can contribute to a band that meets the passage-level threshold.
        """
        keys = (
            self._gram_item[grams] * (axis_length + len(self._items.values))
            + hit_positions
            - self._gram_place[grams]
        )
        order = np.argsort(keys)
        hits = keys[order]
        starts = hits[
            self._starts_full_band(
                hits, self._item_needed[self._gram_item[grams[order]]]
            )
        ]
        return order[
            np.searchsorted(starts, hits - self._band, "right")
            < np.searchsorted(starts, hits, "right")
        ]

    def _starts_full_band(self, hits: np.ndarray, min_hits: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted `hits` that start a band containing at least `min_hits` hits."""
        last_indices = np.arange(len(hits)) + min_hits - 1
        return (last_indices < len(hits)) & (
            hits.take(last_indices, mode="clip") - hits < self._band
        )

    def _align(
        self,
        texts: RaggedArray,
        row: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Return each passage's minimum edit distance to a substring near its band, and that substring's end offset."""
        lengths = self._length[passage]
        band_offsets = np.arange(3 * self._band - 2)[:, None]
        window_start = texts.starts[row] + diagonal - self._band + 1
        positions = (
            window_start
            + np.arange(self._tolerance.passage_chars + len(band_offsets))[:, None]
        )
        in_bounds = (positions >= texts.starts[row]) & (
            positions < texts.offsets[row + 1]
        )
        window = np.where(
            in_bounds, texts.values.take(positions, mode="clip"), _OUTSIDE
        )

        costs = np.zeros((len(band_offsets), len(row)), np.int64)
        for offset in range(lengths.max(initial=0)):
            expected_chars = self._items.values.take(
                self._start[passage] + offset, mode="clip"
            )
            next_costs = costs + (
                window[offset : offset + len(band_offsets)] != expected_chars
            )
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            costs = np.where(
                offset < lengths,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                costs,
            )
        return np.stack(
            [costs.min(axis=0), window_start + lengths + costs.argmin(axis=0)]
        )


def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps all others to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    alnum_code_points = np.flatnonzero(
        np.strings.isalnum(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[alnum_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in alnum_code_points.tolist()
    ]
    return table
