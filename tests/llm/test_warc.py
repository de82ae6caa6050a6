"""Tests for WARC archives. All pages, URLs and bundle corruption are synthetic."""

from __future__ import annotations

import io
from datetime import UTC, datetime
from random import Random

import pyarrow
import pytest
import zstandard

from tallyhouse.llm import queries, warc
from tallyhouse.llm.seekable import FrameReader
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import frame, ordered, collect_rows, spark_settings

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 7, 1, tzinfo=UTC)
HTML_SAMPLES = [
    *EDGE_CASE_TEXTS * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    generate_text(Random(4), 300_000),
]
HTML_SAMPLES += [generate_text(Random(seed), 60) for seed in range(200)]


@pytest.fixture(scope="module")
def pages(spark):
    return frame(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"https://site.example/{page_id}", html)
            for page_id, html in enumerate(HTML_SAMPLES)
        ],
    )


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "a folder 100%"
    with spark_settings(spark, NO_BROADCAST_CONF):
        warc.write_archive(
            with_conflicting_columns(pages),
            str(archive_dir),
            CAPTURED_AT,
            frame_bytes=4000,
            bundle_bytes=8000,
        )
    return archive_dir


def test_payloads_are_deduplicated_and_round_trip(spark, pages, archive):
    records = warc.read_archive(spark, archive).toArrow()
    expected = run_reference_query("archived_pages", pages=pages.toArrow())
    assert collect_rows(records, *expected.column_names) == collect_rows(expected)
    payloads = dict(collect_rows(records, "record_id", "payload"))
    for record in records.to_pylist():
        assert (
            payloads[record["refers_to_record"] or record["record_id"]]
            == (HTML_SAMPLES[record["page_id"]] or "").encode()
        )
        assert (record["payload"] is None) == (record["record_type"] == "revisit")


def test_bundles_are_valid_zstandard_and_index_locates_records(spark, archive):
    index = warc.read_index(spark, archive).toArrow().to_pandas()
    assert (
        index.bundle.nunique() > 3 and index.frame.max() > 1 and index.offset.max() > 0
    )
    for name, entries in index.groupby("bundle"):
        compressed = (archive / name).read_bytes()
        frames = list(FrameReader(pyarrow.BufferReader(compressed)))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(compressed), read_across_frames=True)
            .read()
        )
        assert (
            decompressed == b"".join(frames)
            and len(decompressed) == entries.length.sum()
        )
        for entry in entries.itertuples():
            record = frames[entry.frame][entry.offset :][: entry.length]
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and f"WARC-Record-ID: <{entry.record_id}>".encode() in record
            )


def test_fetches_records_by_id_and_ignores_files_from_failed_attempts(spark, archive):
    (archive / "bundle-of-a-lost-attempt.warc.zst").write_bytes(b"cut off")
    fetched = warc.fetch_records(
        archive, frame(spark, "page_id long", [(40,), (150,), (150,), (-1,), (None,)])
    )
    assert collect_rows(fetched, "page_id", "payload") == ordered(
        (page_id, HTML_SAMPLES[page_id].encode()) for page_id in (40, 150)
    )
    assert warc.read_archive(spark, archive).count() == len(HTML_SAMPLES)


def test_corruption_is_isolated_to_affected_frame(spark, archive):
    name = warc.read_index(spark, archive).where("frame = 1").first().bundle
    compressed = bytearray((archive / name).read_bytes())
    compressed[40] ^= 0xFF
    frames = FrameReader(pyarrow.BufferReader(compressed))
    assert frames[1].startswith(b"WARC/1.1")
    with pytest.raises(ValueError, match="frame 0 is damaged"):
        frames[0]
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pyarrow.BufferReader(compressed[:-1]))


def test_handles_null_and_duplicate_ids_small_payloads_and_unsafe_urls(spark, tmp_path):
    rows = [
        (None, None, "long"),
        (1, "", "long"),
        *[(2, "http://a.example/é x\r\nA: b", "long")] * 2,
    ]
    rows += [(3, "u", "ab"), (4, "u", "ab"), (None, "u", "alone")]
    warc.write_archive(
        frame(spark, PAGES_SCHEMA, rows),
        str(tmp_path),
        CAPTURED_AT,
        min_revisit_bytes=3,
    )
    assert collect_rows(
        warc.read_archive(spark, tmp_path), "page_id", "url", "refers_to"
    ) == [
        (1, "about:blank", 2),
        *[(2, "http://a.example/%C3%A9%20x%0D%0AA:%20b", None)] * 2,
        (3, "u", None),
        (4, "u", None),
        (None, "about:blank", 2),
        (None, "u", None),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archive(frame(spark, PAGES_SCHEMA, rows), str(tmp_path), CAPTURED_AT)


def test_archived_sample_pages_match_reference_sql(spark, sample_dir, sample):
    expected = run_reference_query("archived_pages", pages=sample["pages"])
    assert collect_rows(queries.archived_pages(spark, sample_dir)) == collect_rows(
        expected
    )
