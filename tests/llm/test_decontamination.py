"""Tests for benchmark decontamination. All items and documents, including corrupted quotes, are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    flag_contaminated,
    with_benchmark_matches,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, ordered, collect_rows

ITEMS_SCHEMA = "item_id long, text string"
ITEM_TEXT = "Which of the seven émerald rivers runs north past the old mill, and why does it freeze first?"


def normalize_text(text: str | None) -> str:
    return " ".join(
        "".join(
            char.lower()[0] if char.isalnum() else " " for char in text or ""
        ).split()
    )


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between `passage` and any substring of `text`, computing the full DP table."""
    positions = np.arange(len(text) + 1)
    chars = np.array(list(text), "U1")
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != char))
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())


def best_match_distance(item: str, text: str, tolerance: MatchTolerance) -> int | None:
    length = min(len(item), tolerance.passage_chars)
    starts = {*range(0, len(item) - length, tolerance.stride), len(item) - length}
    edits = min(
        substring_edit_distance(item[start : start + length], text) for start in starts
    )
    return (
        edits
        if length >= tolerance.min_chars and edits <= tolerance.edits(length)
        else None
    )


def find_quotes(docs_df, benchmark_df, *options):
    return with_benchmark_matches(docs_df, benchmark_df, "quotes", *options).selectExpr(
        "doc_id", "inline(quotes)"
    )


def apply_random_char_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", text[pos] + "z"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("tolerance", "block_chars"),
    [(MatchTolerance(), 1 << 20), (MatchTolerance(40, 9, 20, 15, 4), 250)],
)
def test_filter_matches_brute_force_alignment(spark, tolerance, block_chars):
    rng = Random(3)
    items = [generate_text(rng, num_words) for num_words in (2, 6, 8, 11, 20)] + [
        "ha " * 30,
        None,
        "",
    ]
    texts = [*EDGE_CASE_TEXTS, "ha " * 200, items[3][:35], items[3][35:]]
    for _ in range(150):
        item = rng.choice(items[1:6])
        quote = apply_random_char_edits(
            rng, item[rng.choice([0, 0, 3, 10]) :], rng.randrange(10)
        )
        texts.append(
            generate_text(rng, rng.choice([0, 0, 9]))
            + quote
            + generate_text(rng, rng.choice([0, 0, 9]))
        )

    pairs = (
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in range(len(items))
    )
    distances = (
        (
            doc_id,
            item_id,
            best_match_distance(
                normalize_text(items[item_id]), normalize_text(texts[doc_id]), tolerance
            ),
        )
        for doc_id, item_id in pairs
    )
    expected = [row for row in distances if row[2] is not None]
    matches_df = find_quotes(
        documents(spark, texts),
        frame(spark, ITEMS_SCHEMA, enumerate(items)),
        tolerance,
        block_chars,
    )
    assert collect_rows(matches_df, "doc_id", "item_id", "edits") == ordered(expected)
    assert {edits for _, _, edits in expected} >= {0, 1, 2, 3, 4, 5} and len(
        expected
    ) < 140


def test_finds_excerpts_starting_at_any_item_offset(spark):
    rng = Random(5)
    item = generate_text(rng, 20)[:110].strip()
    texts = [item[start : start + 60] for start in range(40)]
    texts += [
        f"000000 {apply_random_char_edits(rng, item[start : start + 64], 6)} 000000"
        for start in range(0, 40, 2)
    ]
    passages = [item[start : start + 64] for start in range(len(item) - 63)]
    distances = [
        min(
            substring_edit_distance(passage, normalize_text(text))
            for passage in passages
        )
        for text in texts
    ]
    expected = [(doc_id, edits) for doc_id, edits in enumerate(distances) if edits <= 5]

    matches_df = find_quotes(
        documents(spark, texts), frame(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert collect_rows(matches_df, "doc_id", "edits") == ordered(expected)
    assert 40 < len(expected) < len(texts)


def test_checks_full_text_of_each_row_independently(spark):
    filler = generate_text(Random(4), 150_000) + " 😀 "
    reformatted_item = ITEM_TEXT.upper().replace(" ", "!!\n ")
    rows = [
        (1, filler + ITEM_TEXT),
        (2, reformatted_item),
        (2, reformatted_item),
        (2, "clean"),
        (None, ITEM_TEXT),
        (None, None),
        (3, filler),
    ]
    docs_df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    benchmark_df = frame(
        spark, ITEMS_SCHEMA, [(8, ITEM_TEXT), (7, ITEM_TEXT), (7, ITEM_TEXT)]
    )
    flagged_rows = collect_rows(flag_contaminated(docs_df, benchmark_df))
    clean_docs = drop_contaminated(docs_df, benchmark_df).toArrow()

    match_spans = [
        (1, len(filler), len(filler + ITEM_TEXT) - 1),
        *[(2, 0, len(reformatted_item) - 1)] * 2,
        (None, 0, len(ITEM_TEXT) - 1),
    ]
    expected = [
        (doc_id, True, 2, 7, 0, start, end) for doc_id, start, end in match_spans
    ]
    assert flagged_rows == ordered(
        expected
        + [(doc_id, False, 0, None, None, None, None) for doc_id in (2, None, 3)]
    )
    assert clean_docs.column_names == docs_df.columns
    assert collect_rows(clean_docs, "doc_id", "text") == ordered(
        [(2, "clean"), (None, None), (3, filler)]
    )


def test_finds_match_among_millions_of_candidate_hits(spark):
    docs_df = documents(spark, ["na " * 15_000 + ITEM_TEXT + " na" * 15_000])
    matches_df = find_quotes(
        docs_df, frame(spark, ITEMS_SCHEMA, [(1, ITEM_TEXT), (None, "na " * 100)])
    )
    assert collect_rows(matches_df, "item_id", "edits") == [(1, 0), (None, 0)]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir, sample
):
    items = [normalize_text(text) for text in sample["benchmark"]["text"].to_pylist()]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in collect_rows(sample["documents"], "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        dict(
            collect_rows(
                queries.benchmark_contamination(spark, sample_dir),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )
    assert any(expected.values())


def test_rejects_edit_tolerance_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="smaller q"):
        MatchTolerance(edit_percent=20)
