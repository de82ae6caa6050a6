"""Cache tokenizer results per distinct piece of text instead of recomputing them for every occurrence.

Texts are split where a tokenizer that pre-tokenizes on word boundaries never merges: before whitespace that follows
non-whitespace, and between an ASCII letter and punctuation. A small set of pieces accounts for most of any corpus.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.texts import is_space
from tallyhouse.sources.location import Location

# Final UTF-8 bytes of the non-ASCII Unicode whitespace characters.
_UNICODE_SPACE_LAST_BYTES = [*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
_ENTRY_BYTES = 130

# Each distinct piece is looked up once per chunk, so chunks are larger here than elsewhere.
CHUNK_BYTES = 1 << 22


def read_tokenizer(spark: SparkSession, path: os.PathLike | str) -> str:
    """Read a tokenizer's JSON definition. Executors receive it by broadcast and do not need access to the file."""
    if os.path.exists(path):
        path = f"file://{os.path.abspath(path)}"
    return Location(spark, path).read_text()


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCache:
    """Memory-bounded cache that applies `compute` to text pieces and concatenates the results for each text."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        compute: Callable[[list[str]], Iterable[Sequence[int]]],
        typecode: str,
        max_bytes: int = 224 << 20,
    ):
        self._compute = compute
        self._typecode = typecode
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._held = 0

        all_bytes = np.arange(256)
        is_non_space = (all_bytes > 0x20) & ~np.isin(
            all_bytes, _UNICODE_SPACE_LAST_BYTES
        )
        self._cut_between = np.outer(is_non_space, is_space(all_bytes))
        self._cut_between[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for added_token in tokenizer.get_added_tokens_decoder().values():
            for byte_pair in pairwise(added_token.content.encode()):
                self._cut_between[byte_pair] = False

    def __call__(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        boundaries = self._bounds(text_bytes)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(text_bytes.values)]
        pieces = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )
        results = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        expanded = RaggedArray.of_bytes(
            pa.array(results, pa.large_binary()), self._typecode
        ).take(pieces.indices.to_numpy())
        return RaggedArray(
            expanded.values,
            expanded.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
        )

    def _bounds(self, text_bytes: RaggedArray) -> np.ndarray:
        values = text_bytes.values
        is_boundary = np.zeros(len(values) + 1, bool)
        is_boundary[1:-1] = self._cut_between.take(
            values[:-1].astype(np.uint16) << 8 | values[1:]
        )
        # Two-byte characters from U+00C0 onward are never whitespace, regardless of their final byte.
        is_boundary[2:-1] |= (
            is_space(values[2:]) & (values[:-2] >= 0xC3) & (values[:-2] <= 0xDF)
        )
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, values in enumerate(results) if values is None]
        for i, values in zip(
            miss_indices,
            self._compute([pieces[i].decode() for i in miss_indices]),
            strict=True,
        ):
            results[i] = self._known[pieces[i]] = array(
                self._typecode, values
            ).tobytes()
            self._held += _ENTRY_BYTES + len(pieces[i]) + len(results[i])
        if self._held > self._max_bytes:
            # Evict the newest entries first, since frequent pieces tend to be cached early.
            while self._held > self._max_bytes // 2:
                self._held -= _ENTRY_BYTES + sum(map(len, self._known.popitem()))
        return results
