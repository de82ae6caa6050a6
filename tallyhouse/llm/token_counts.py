"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Truncating a text can change its last tokens, so counts cannot be derived from the full encoding, and may even decrease
as a prefix grows. However, dropping the last token of an encoding gives the encoding of the remaining text, and a token
sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A single dynamic programming pass therefore finds the last token and the count of every prefix.

The counts are an ordinary array column. Once stored, they can be queried for any limit with built-in functions.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    lit,
    reverse,
    transform,
    when,
)

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.bounded import broadcast_per_worker
from tallyhouse.llm.pieces import (
    CHUNK_BYTES,
    PieceCache,
    load_tokenizer,
    read_tokenizer,
)
from tallyhouse.llm.resources import set_default_arrow_batch_size
from tallyhouse.llm.texts import map_texts

_PAIR_CACHE_SIZE = 1 << 20
# A matching piece is already a single word, and only its space needs mapping to the byte-level alphabet.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_SPELLED_SPACE = "Ġ"


def count_prefix_tokens(
    spark: SparkSession, tokenizer_path: os.PathLike | str, text: Column | str = "text"
) -> Column:
    """Return an array whose element `n` (zero-based) is the token count of the first `n` code points of the text.

    No BOS or EOS tokens are added, and a special token in the text counts as one. A null or empty text gives [0].
    Raises `ValueError` for a tokenizer that is not plain byte-level BPE.
    """
    tokenizer_json = read_tokenizer(spark, tokenizer_path)
    _require_byte_level(json.loads(tokenizer_json))
    set_default_arrow_batch_size(spark)
    get_counter = broadcast_per_worker(spark, _PrefixCounter, tokenizer_json)
    return map_texts(
        text, lambda texts: get_counter().count(texts), "array<int>", CHUNK_BYTES
    )


def total_tokens(counts: Column | str) -> Column:
    return element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column | str, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most `max_chars` code points."""
    return get(
        counts, greatest(least(lit(max_chars), F.size(counts) - 1), lit(0)).cast("int")
    ).cast("long")


def longest_prefix_within(counts: Column | str, max_tokens: Column | int) -> Column:
    """Return the length in code points of the longest prefix within `max_tokens`, or null for a negative limit."""
    reverse_position = array_position(
        transform(reverse(counts), lambda count: count <= max_tokens), True
    )
    offset_from_end = when(total_tokens(counts) <= max_tokens, 1).when(
        lit(max_tokens) >= 0, reverse_position
    )
    return (F.size(counts) - offset_from_end).cast("long")


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
        or any(unsupported)
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer that leaves the text as it is"
        )
    special_tokens = [token["content"] for token in config["added_tokens"]]
    if any(
        inner in outer
        for inner in special_tokens
        for outer in special_tokens
        if inner != outer
    ):
        raise ValueError(
            "prefix counts need special strings that do not contain one another"
        )


@dataclass(eq=False, slots=True)
class _Token:
    """A vocabulary token that caches, per preceding token, whether the pair is a valid encoding."""

    text: str
    fits_after: dict[_Token, bool] = field(default_factory=dict)


class _PrefixCounter:
    def __init__(self, tokenizer_json: str):
        tokenizer = load_tokenizer(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._encode = tokenizer.model.tokenize
        self._vocabulary = {
            text: _Token(text) for text in tokenizer.get_vocab(with_added_tokens=False)
        }
        self._longest_ending = {
            text[-2:]: len(text) for text in sorted(self._vocabulary, key=len)
        }
        self._checked_pairs = 0
        self._word = ""
        self._last_tokens = [_Token("")]
        self._counts = [0]
        special_patterns = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._cache = PieceCache(tokenizer, self._steps_of_all, "h")

    def count(self, texts: pa.Array) -> pa.ListArray:
        deltas = self._cache(texts)
        # Reset the cumulative sum to 0 at the start of each text by subtracting the previous text's total.
        resets = -np.concatenate([[0], deltas.sums(deltas.values)[:-1]])
        counts = np.cumsum(
            np.insert(deltas.values.astype(np.int32), deltas.starts, resets),
            dtype=np.int32,
        )
        return RaggedArray.of_lengths(counts, deltas.lengths + 1).to_lists()

    def _steps_of_all(self, pieces: list[str]) -> Iterator[list[int]]:
        """Compute count deltas per piece. Sorting lets consecutive words reuse the DP table for their common prefix."""
        return map({piece: self._steps(piece) for piece in sorted(pieces)}.get, pieces)

    def _steps(self, piece: str) -> list[int]:
        """Return the change in token count at each character of a piece."""
        if _PLAIN_WORD.fullmatch(piece) and not self._special.search(piece):
            counts = self._word_counts(piece.replace(" ", _SPELLED_SPACE))
            return list(map(sub, counts[1:], counts))
        counts = [0]
        for match in self._special.finditer(piece):
            # An incomplete special token is encoded as ordinary text. Once complete, it counts as one token.
            self._extend(counts, piece[len(counts) - 1 : match.end() - 1])
            counts.append(counts[match.start()] + 1)
        self._extend(counts, piece[len(counts) - 1 :])
        return list(map(sub, counts[1:], counts))

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count after each character of a text that contains no special tokens."""
        base, total = len(counts) - 1, counts[-1]
        prev_start = prev_total = 0
        for word, (start, end) in self._split(text):
            counts_by_byte = self._word_counts(word)
            counts += [
                total + counts_by_byte[size]
                for size in accumulate(map(len, map(str.encode, text[start:end])))
            ]
            # A prefix is pre-tokenized differently from the full text in two cases: trailing whitespace stays
            # in one pre-token, and an incomplete contraction is split.
            if start and text[prev_start : start + 1].isspace():
                counts[base + start + 1] = prev_total + self._total(
                    text[prev_start : start + 1]
                )
            if word[0] == "'" and end - start == 3:
                counts[base + start + 2] = total + self._total(text[start : start + 2])
            prev_start, prev_total, total = start, total, total + counts_by_byte[-1]

    def _total(self, text: str) -> int:
        return sum(self._word_counts(word)[-1] for word, _ in self._split(text))

    def _word_counts(self, word: str) -> list[int]:
        """Count the tokens in every prefix of a word in the byte-level alphabet, using dynamic programming."""
        prefix_len = 0
        for char, prev_char in zip(word, self._word):
            if char != prev_char:
                break
            prefix_len += 1
        last_tokens = self._last_tokens[: prefix_len + 1]
        counts = self._counts[: prefix_len + 1]
        get_token = self._vocabulary.get
        get_max_len = self._longest_ending.get
        for end in range(prefix_len + 1, len(word) + 1):
            max_len = get_max_len(word[end - 2 : end], 1)
            for start in range(end - max_len if end > max_len else 0, end):
                if token := get_token(word[start:end]):
                    is_valid = token.fits_after.get(last_tokens[start])
                    if is_valid or (
                        is_valid is None
                        and self._stays_apart(last_tokens[start], token)
                    ):
                        break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        self._word, self._last_tokens, self._counts = word, last_tokens, counts
        return counts

    def _stays_apart(self, first: _Token, second: _Token) -> bool:
        """Check and cache whether two concatenated tokens encode back to the same pair. `first` may be empty."""
        self._checked_pairs += 1
        if self._checked_pairs % _PAIR_CACHE_SIZE == 0:
            for token in self._vocabulary.values():
                token.fits_after.clear()
        encoded = [token.value for token in self._encode(first.text + second.text)]
        second.fits_after[first] = encoded == list(
            filter(None, (first.text, second.text))
        )
        return second.fits_after[first]
