"""Tests that compare token counts and token files with direct tokenizer output. All texts are synthetic."""

from __future__ import annotations

import json
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import queries, token_store
from tallyhouse.llm.token_counts import (
    longest_prefix_within,
    count_prefix_tokens,
    tokens_in_prefix,
    total_tokens,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import frame, ordered, collect_rows, spark_settings

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"

# Text fragments that a tokenizer may handle differently at a boundary.
FRAGMENTS = [
    *"aesrtvlS'' \n\t.,|<>1",
    "  ",
    "\r\n",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "=" * 9,
]
FRAGMENTS += [*"éàßÖÿµªΣİ漢😀\u0301\u00a0\u0085\u2003\u2028\u3000\u200b\x00\x1c\x0b"]


def generate_edge_case_texts(count: int) -> list[str | None]:
    rng = Random(10)
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)),
    ]


def load_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def stored_ids(df) -> list[tuple]:
    """Return each document's ID, start offset and token IDs, in storage order."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["start"])
    return [
        (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in rows
    ]


def expected_ids(texts: list[str | None], path: str, end_id: int) -> list[tuple]:
    ids = [[*encoded, end_id] for encoded in map(load_encoder(path), texts)]
    return list(zip(range(len(texts)), accumulate(map(len, ids), initial=0), ids))


def test_prefix_counts_match_encoding_each_prefix(spark):
    texts = generate_edge_case_texts(1200)
    encode = load_encoder(tokenizer_path(BYTE_LEVEL))
    counts = count_prefix_tokens(spark, tokenizer_path(BYTE_LEVEL)).alias("counts")
    for doc_id, actual in collect_rows(
        with_conflicting_columns(documents(spark, texts)).select("doc_id", counts)
    ):
        text = texts[doc_id] or ""
        assert actual == [
            len(encode(text[:end])) for end in range(len(text) + 1)
        ], repr(text)


def test_prefix_counts_support_truncation_and_token_budget_lookups(spark):
    texts = [
        None,
        "unbelievable",
        "unbelievable",
        "a" * 50_000 + " " + generate_text(Random(1), 60_000),
    ]
    encode = load_encoder(tokenizer_path(BYTE_LEVEL))
    counts_df = documents(spark, texts).withColumn(
        "counts", count_prefix_tokens(spark, tokenizer_path(BYTE_LEVEL))
    )
    count_cols = (
        total_tokens("counts"),
        tokens_in_prefix("counts", 7),
        tokens_in_prefix("counts", 10**9),
    )
    budget_cols = (longest_prefix_within("counts", budget) for budget in (-1, 0, 2))
    for text, *actual in (
        counts_df.select("text", *count_cols, *budget_cols).fillna("").collect()
    ):
        max_prefix_length = max(
            end for end in range(min(len(text), 99) + 1) if len(encode(text[:end])) <= 2
        )
        assert actual == [
            len(encode(text)),
            len(encode(text[:7])),
            len(encode(text)),
            None,
            0,
            max_prefix_length,
        ]


def test_prefix_counts_reject_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_prefix_tokens(spark, tokenizer_path(WORD_ENDS))


@pytest.mark.parametrize(("name", "end_id"), [(WORD_ENDS, 1), (BYTE_LEVEL, 70_000)])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, name, end_id):
    texts = [*generate_edge_case_texts(1500), generate_text(Random(5), 60_000)]
    docs = with_conflicting_columns(documents(spark, texts)).repartition(3)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_store.write_tokens(
            docs, str(tmp_path), tokenizer_path(name), end_id, shard_bytes=5000
        )

    expected = expected_ids(texts, tokenizer_path(name), end_id)
    assert stored_ids(token_store.read_tokens(spark, tmp_path)) == expected
    assert stored_ids(token_store.read_tokens(spark, tmp_path, [700, 3, 4, -1])) == [
        expected[n] for n in (3, 4, 700)
    ]
    assert token_store.read_manifest(spark, tmp_path).filter("piece > 0").count() > 1


def test_encodes_whole_texts_when_tokenizer_does_not_support_chunking(spark, tmp_path):
    config = json.loads(Tokenizer.from_file(tokenizer_path(BYTE_LEVEL)).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "spaced.json"
    texts = generate_edge_case_texts(50)
    path.write_text(json.dumps(config))
    token_store.write_tokens(documents(spark, texts), str(tmp_path), path, 1)
    assert stored_ids(token_store.read_tokens(spark, tmp_path)) == expected_ids(
        texts, str(path), 1
    )


def test_writes_null_and_duplicate_ids_and_detects_dictionary_mismatch(spark, tmp_path):
    docs = frame(
        spark, DOCUMENTS_SCHEMA, [(5, "a"), (None, "a a"), (5, "a"), (-2, None)]
    )
    token_store.write_tokens(docs, str(tmp_path), tokenizer_path(WORD_ENDS), 1)
    stored = token_store.read_tokens(spark, tmp_path)
    assert collect_rows(stored, "start", "doc_id", "n_tokens") == [
        (0, None, 3),
        (3, -2, 1),
        (4, 5, 2),
        (6, 5, 2),
    ]

    (dictionary_path,) = tmp_path.glob("*.zdict")
    dictionary_path.write_bytes(b"another one")
    with pytest.raises(PythonException, match="not the one"):
        token_store.read_tokens(spark, tmp_path).collect()


def test_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    docs = documents(spark, (generate_text(Random(seed), 40) for seed in range(600)))

    def measure_shard_bytes(sample_size: int) -> int:
        output_dir = tmp_path / str(sample_size)
        token_store.write_tokens(
            docs, str(output_dir), tokenizer_path(WORD_ENDS), 1, sample_size
        )
        return sum(shard.stat().st_size for shard in output_dir.glob("*.tok"))

    assert measure_shard_bytes(300) < 0.9 * measure_shard_bytes(0)


def test_sample_counts_and_stored_tokens_match_tokenizer_output(
    spark, sample_dir, sample
):
    texts = sample["documents"].sort_by("doc_id")["text"].to_pylist()
    counts = map(len, map(load_encoder(tokenizer_path(BYTE_LEVEL)), texts))
    assert collect_rows(
        queries.token_counts(spark, sample_dir).drop("chars_within_limit")
    ) == ordered(
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in enumerate(counts)
    )
    assert collect_rows(queries.stored_tokens(spark, sample_dir)) == ordered(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_ids(texts, tokenizer_path(WORD_ENDS), 1)
    )
