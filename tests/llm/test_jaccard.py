"""Tests for the Jaccard similarity join. All texts are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow
import pytest

from tallyhouse.llm import jaccard, queries, shingles
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    frame,
    ordered,
    collect_rows,
    spark_settings,
)

SMALL_CELLS_CONF = NO_BROADCAST_CONF | {jaccard.CELL_ROWS.key: 16}


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_word_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = rng.choice("xy")
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build a corpus with duplicates, a transitive chain, a shared passage, and near-threshold pairs and clusters."""
    rng = Random(6)
    base_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 60)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    corpus += [
        make_numbered_words(0, 44),
        make_numbered_words(0, 54),
        make_numbered_words(100, 143),
        make_numbered_words(100, 154),
    ]
    corpus += [
        make_numbered_words(1000 + 9 * step, 1100 + 9 * step) for step in range(12)
    ]
    corpus += [
        f"{shared_passage} {generate_text(rng, rng.randrange(25))}" for _ in range(50)
    ]
    corpus += [
        apply_random_word_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)
    ]
    for num_words in (30, 300, 3000):
        original = generate_text(rng, num_words)
        corpus += [
            apply_random_word_edits(rng, original, edit_percent * num_words // 100)
            for edit_percent in (0, 1, 2, 3)
        ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "settings",
    [SMALL_CELLS_CONF, {jaccard.COMMON_SHINGLES.key: 0, jaccard.INITIAL_QUOTA.key: 1}],
)
def test_groups_match_all_pairs_comparison(spark, texts, settings):
    docs_df = documents(spark, texts)
    with spark_settings(spark, settings):
        groups_df = jaccard.find_similarity_groups(docs_df)
    assert collect_rows(groups_df) == collect_rows(
        run_reference_query("near_copy_groups", documents=docs_df.toArrow())
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    def get_shingle_set(text: str | None) -> frozenset:
        words = (text or "").encode().lower().split()
        return frozenset(
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, 1))
            if words
        )

    first_doc_ids, expected = {}, []
    for doc_id, shingle_set in enumerate(map(get_shingle_set, texts)):
        if shingle_set and first_doc_ids.setdefault(shingle_set, doc_id) != doc_id:
            expected.append((first_doc_ids[shingle_set], doc_id, 1.0))
    for left, right in combinations(first_doc_ids, 2):
        if 100 * len(left & right) >= 75 * len(left | right):
            expected.append(
                (
                    first_doc_ids[left],
                    first_doc_ids[right],
                    len(left & right) / len(left | right),
                )
            )

    with spark_settings(spark, {jaccard.CELL_ROWS.key: 50}):
        pairs_df = jaccard.find_similar_pairs(
            documents(spark, texts), shingles.SimilarityConfig(words=3, percent=75)
        )
    assert_rows_equal(collect_rows(pairs_df), expected)


def test_sample_document_groups_match_reference_sql(spark, sample_dir, sample):
    expected = run_reference_query("near_copy_groups", documents=sample["documents"])
    assert collect_rows(queries.near_copy_groups(spark, sample_dir)) == collect_rows(
        expected
    )


def test_deduplication_keeps_one_row_per_group_for_edge_cases_and_long_texts(spark):
    long_text = make_numbered_words(0, 100_000)
    rows = [
        (5, long_text),
        (4, f"{long_text} more"),
        (3, make_numbered_words(0, 70_000)),
        (7, "a b"),
        (7, "a b"),
        (8, "A  b"),
        (8, "c"),
    ]
    rows += [(9, "c"), (None, "a b"), (None, "a b"), (1, None), (2, None)]
    docs_df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    groups_df = jaccard.find_similarity_groups(docs_df)
    grouped_rows = [
        (5, 99_996, 4),
        (4, 99_997, 4),
        (7, 1, 7),
        (7, 1, 7),
        (8, 1, 7),
        (8, 1, 7),
        (9, 1, 7),
    ]
    assert collect_rows(groups_df) == ordered(
        [*grouped_rows, (3, 69_996, 3), (1, 0, 1), (2, 0, 2), *[(None, 1, None)] * 2]
    )

    deduplicated_df = jaccard.deduplicate_by_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
        (None,),
        (None,),
    ]


def test_bitmap_filter_prunes_only_dissimilar_sets_across_bitmap_widths():
    shingle_hashes = np.random.default_rng(6).integers(-(2**63), 2**63, 5000)

    def make_record(set_id: int, start: int, size: int, is_probe: bool = False) -> dict:
        signature = shingles.bitmap(shingle_hashes[start : start + size])
        return {
            "id": set_id,
            "component": set_id,
            "size": size,
            "rest": size,
            "seeking": is_probe,
            "bitmap": signature,
        }

    cell = [
        make_record(0, 0, 500, True),
        make_record(1, 0, 625),
        make_record(2, 0, 400),
        make_record(3, 0, 499),
        make_record(4, 250, 500),
    ]
    for quota, expected_ids in ((None, {1, 2, 3}), (1, {3})):
        (pairs,) = shingles.generate_candidate_pairs(
            pyarrow.array([cell]), shingles.SimilarityConfig(), quota
        )
        assert set(pairs["b"].to_pylist()) == expected_ids
