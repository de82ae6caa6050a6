"""File storage for training token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, but grouping them into one frame means decompressing others to read one.
A dictionary trained on id arrays allows one frame per document at a moderate size. A store directory contains:

- `<hash>.zdict`: the dictionary, named after its SHA-256.
- `shard-*.tok`: one frame of little-endian ids per document, then one index entry (`_INDEX_ENTRY_DTYPE`) per
  document, then the footer (`_FOOTER_FORMAT`).
- `manifest`: a Parquet table of the shards in order, with their `doc_id` ranges and starting token offsets.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.bounded import hash_sample, broadcast_per_worker
from tallyhouse.llm.files import (
    create_file,
    new_file,
    repartition_by_file,
    open_file,
    create_output_dir,
)
from tallyhouse.llm.pieces import (
    CHUNK_BYTES,
    PieceCache,
    load_tokenizer,
    read_tokenizer,
)
from tallyhouse.llm.resources import set_default_arrow_batch_size
from tallyhouse.llm.texts import map_texts, or_empty, iter_batch_slices
from tallyhouse.operators.ordered import in_order, total
from tallyhouse.sources.location import Location
from tallyhouse.sources.scratch import materialize

MAGIC = b"TALLYTK1"
# Dictionary hash, document count, bytes per token id, and magic bytes.
_FOOTER_FORMAT = "<32sQB8s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_MANIFEST_SCHEMA = pa.schema(
    {"shard": pa.string()}
    | dict.fromkeys(
        (
            "part",
            "piece",
            "first_doc_id",
            "last_doc_id",
            "n_docs",
            "n_tokens",
            "n_bytes",
        ),
        pa.int64(),
    )
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

_SHORT_DOCUMENT_BYTES = 8192
_READ_BYTES = 1 << 22
_CACHE_BYTES = 1 << 27

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(rf"[\t-\r ]*([{_LATIN_LETTERS}]+)")
# Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
# An encoding fast path is used only if it produces the same ids as the full tokenizer on this text.
_PROBE_TEXT = f"It's a Test, isn't it?  Of the 12 345 ({_LATIN_LETTERS}) ones:\n\n\tnew york e-mail.\r\n x_y.z 中文 !\n"


def write_tokens(
    docs: DataFrame,
    folder: Location | str,
    tokenizer_path: os.PathLike | str,
    eos_token_id: int,
    sample_size: int = 2000,
    dictionary_bytes: int = 1 << 16,
    shard_bytes: int = 1 << 28,
    compression_level: int = 3,
) -> None:
    """Encode every `text`, append `eos_token_id`, and write the documents in ascending order of `doc_id`.

    The dictionary is trained on the short documents in a sample of `sample_size`, and is empty if there are too few.
    A null or empty text encodes to just the EOS token. Null ids sort first, ties are broken by text hash, and rows
    are not deduplicated. Other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    store_path = create_output_dir(spark, folder, "manifest")
    get_encoder = broadcast_per_worker(
        spark, _CachingEncoder, read_tokenizer(spark, tokenizer_path), eos_token_id
    )
    texts = docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))

    sample = hash_sample(texts, sample_size, "doc_id").where(
        octet_length("text") <= _SHORT_DOCUMENT_BYTES
    )
    serialized = map_texts(
        "text",
        lambda batch: pa.array([ids.tobytes() for ids in get_encoder().encode(batch)]),
        "binary",
    )
    dictionary = _train_dictionary(
        sample.select(serialized).toArrow()[0].to_pylist(),
        dictionary_bytes,
        compression_level,
    )
    dictionary_hash = hashlib.sha256(dictionary).digest()
    with create_file(store_path, f"{dictionary_hash.hex()}.zdict") as stream:
        stream.write(dictionary)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True, write_dict_id=False
        ).compress
        frames = (
            (doc_id, len(ids), compress(ids))
            for batch in batches
            for rows in iter_batch_slices(batch["text"], CHUNK_BYTES)
            for doc_id, ids in zip(
                batch["doc_id"][rows].to_pylist(),
                get_encoder().encode(batch["text"][rows]),
            )
        )
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_frame in enumerate(frames):
            with new_file(
                store_path, f"shard-{partition_id:06}-{shard_index:03}", ".tok"
            ) as (name, stream):
                summary = _write_shard(
                    stream,
                    chain([first_frame], frames),
                    shard_bytes,
                    dictionary_hash,
                    get_encoder().id_bytes,
                )
            yield pa.RecordBatch.from_pylist(
                [summary | {"shard": name, "part": partition_id, "piece": shard_index}],
                _MANIFEST_SCHEMA,
            )

    sort_keys = "doc_id", xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_texts.mapInArrow(write_shards, from_arrow_schema(_MANIFEST_SCHEMA)),
        "shards",
    )
    manifest = (
        in_order(shards, [], ["part", "piece"])
        .fold(earlier={"start": total(col("n_tokens"))})
        .rows
    )
    manifest.withColumn("dictionary", lit(dictionary_hash.hex())).write.parquet(
        f"{store_path}/manifest"
    )


def read_manifest(spark: SparkSession, folder: Location | str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession, folder: Location | str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents from a store, or only the frames for `doc_ids` if given.

    `ids` holds the `n_tokens` ids as little-endian unsigned 32-bit integers, and `start` is the document's global
    token offset. The read fails if a shard is corrupt or its dictionary does not match the stored hash.
    """
    store_path = str(Location(spark, folder))
    shards = read_manifest(spark, folder)
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        shards = shards.where(
            exists(
                requested_ids,
                lambda doc_id: doc_id.between(col("first_doc_id"), col("last_doc_id")),
            )
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with open_file(store_path, shard["shard"]) as file:
                yield from _read_shard(store_path, file, shard["start"], doc_ids)

    return repartition_by_file(shards.select("shard", "start")).mapInArrow(
        read_shards, from_arrow_schema(DOCUMENT_SCHEMA)
    )


class _CachingEncoder:
    """An encoder that caches token ids for each distinct piece of text, if the tokenizer allows it.

    If preprocessing only lowercases plain words and strips leading whitespace, they are passed directly to the model.
    """

    def __init__(self, tokenizer_json: str, eos_token_id: int):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._end_id = eos_token_id
        self._typecode = (
            "H"
            if max(eos_token_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "I"
        )
        self.id_bytes = np.dtype(self._typecode).itemsize
        special_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(f"a {token}  b{token}c {token.upper()}" for token in special_tokens),
            ]
        )
        expected = self._encode_whole(probe).values
        fast_paths = self._encode_words, self._encode_pieces
        encoders = (
            PieceCache(self._tokenizer, func, self._typecode, _CACHE_BYTES)
            for func in fast_paths
        )
        self._encode = next(
            (func for func in encoders if np.array_equal(func(probe).values, expected)),
            self._encode_whole,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = self._encode(texts)
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], self._end_id).astype(
            f"<u{self.id_bytes}", copy=False
        )
        return RaggedArray.of_lengths(ids_with_eos, ids.lengths + 1)

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain(*encoded), self._typecode), list(map(len, encoded))
        )

    def _encode_words(self, pieces: list[str]) -> Iterator[list[int]]:
        matches = list(map(_PLAIN_WORD.fullmatch, pieces))
        tokenize = self._tokenizer.model.tokenize
        fallback_ids = self._encode_pieces(
            [piece for piece, match in zip(pieces, matches) if not match]
        )
        for match in matches:
            if not match:
                yield next(fallback_ids)
                continue
            normalized = match[1].lower()
            if not normalized.isascii():
                normalized = (
                    normalized.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            yield [token.id for token in tokenize(normalized)]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        for batch_start in range(0, len(pieces), 128):
            batch = pieces[batch_start : batch_start + 128]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids, word_ids = encoded.ids, encoded.word_ids
            bounds = [
                bisect_left(word_ids, piece_index)
                for piece_index in range(len(batch) + 1)
            ]
            yield from (ids[start:end] for start, end in pairwise(bounds))


def _train_dictionary(samples: list[bytes], size: int, compression_level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, sorted(set(samples)), k=256, d=8, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    stream: pa.NativeFile,
    frames: Iterable[tuple],
    shard_bytes: int,
    dictionary_hash: bytes,
    id_bytes: int,
) -> dict[str, int | None]:
    """Write frames until data and index reach `shard_bytes`, append the index and footer, and return shard stats."""
    entries, offset = [], 0
    for doc_id, n_tokens, frame in frames:
        entries.append((doc_id or 0, doc_id is not None, offset, len(frame), n_tokens))
        offset += stream.write(frame)
        if offset + len(entries) * _INDEX_ENTRY_DTYPE.itemsize >= shard_bytes:
            break
    index = np.array(entries, _INDEX_ENTRY_DTYPE)
    offset += stream.write(
        index.tobytes()
        + struct.pack(_FOOTER_FORMAT, dictionary_hash, len(index), id_bytes, MAGIC)
    )
    doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    counts = {
        "n_docs": len(index),
        "n_tokens": int(index["n_tokens"].sum()),
        "n_bytes": offset,
    }
    return counts | {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}


def _read_shard(
    folder: str, file: pa.NativeFile, token_offset: int, doc_ids: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    index_end = file.size() - struct.calcsize(_FOOTER_FORMAT)
    dictionary_hash, n_docs, id_bytes, magic = struct.unpack(
        _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), index_end)
    )
    if magic != MAGIC:
        raise ValueError("the file does not end like a shard of token ids")
    with open_file(folder, f"{dictionary_hash.hex()}.zdict") as dictionary_file:
        dictionary = dictionary_file.read()
    if hashlib.sha256(dictionary).digest() != dictionary_hash:
        raise ValueError(
            "the dictionary is not the one that the shard was written with"
        )
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress

    index = np.frombuffer(
        file.read_at(
            n_docs * _INDEX_ENTRY_DTYPE.itemsize,
            index_end - n_docs * _INDEX_ENTRY_DTYPE.itemsize,
        ),
        _INDEX_ENTRY_DTYPE,
    )
    doc_starts = (
        token_offset + np.cumsum(index["n_tokens"], dtype=np.int64) - index["n_tokens"]
    )
    selected = np.arange(n_docs)
    if doc_ids is not None:
        selected = selected[np.isin(index["doc_id"], doc_ids) & index["has_id"]]
    # Coalesce adjacent frames into a single read.
    is_read_boundary = (np.diff(selected) > 1) | (
        np.diff(index["offset"][selected] // _READ_BYTES) > 0
    )
    for read_group in filter(
        len, np.split(selected, np.flatnonzero(is_read_boundary) + 1)
    ):
        entries = index[read_group]
        compressed = np.frombuffer(
            file.read_at(int(entries["size"].sum()), int(entries["offset"][0])),
            np.uint8,
        )
        frames = RaggedArray.of_lengths(compressed, entries["size"])
        ids = [np.frombuffer(decompress(frame), f"<u{id_bytes}") for frame in frames]
        columns = {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            "start": doc_starts[read_group],
            "n_tokens": list(map(len, ids)),
            "ids": [token_ids.astype("<u4").tobytes() for token_ids in ids],
        }
        yield pa.RecordBatch.from_pydict(columns, DOCUMENT_SCHEMA)
