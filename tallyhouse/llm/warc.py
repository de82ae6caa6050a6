"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles.

An archive is a directory of `.warc.zst` bundles and a Parquet `index`. Records are grouped into independent frames,
which compress better than single records. The index stores each record's bundle, frame and offset within the frame,
so fetching one record reads only a seek table and one frame.

Payloads are deduplicated. Only digests are shuffled to find duplicates; each task bundles the pages that it reads.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.bounded import join_lookup
from tallyhouse.llm.files import (
    new_file,
    repartition_by_file,
    open_file,
    create_output_dir,
)
from tallyhouse.llm.seekable import FrameReader, FrameWriter
from tallyhouse.operators.joins import skew_join, having_key
from tallyhouse.sources.location import Location
from tallyhouse.sources.scratch import materialize, create_scratch_folder

# The WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed unescaped in a URI, in addition to letters, digits and "-._~".
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_HEADER_TERMINATOR = b"\r\n\r\n"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: Location | str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 28,
    compression_level: int = 3,
) -> None:
    """Write one record for each row of `pages` (`page_id`, `url`, `html`). Other columns are ignored.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record
    and the rest become revisit records. Null ids sort lowest, and rows tied for the largest id are all responses.
    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Duplicate rows produce identical
    records. Records are never split, regardless of size. Empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    archive_path = create_output_dir(spark, folder, "index")
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        frames = _batch_into_frames(
            (_record(page, warc_date) for page in rows), frame_bytes
        )
        for first_frame in frames:
            with new_file(archive_path, "bundle", ".warc.zst") as (name, stream):
                writer = FrameWriter(stream, compression_level)
                for content, entries in chain([first_frame], frames):
                    frame_location = {"bundle": name, "frame": writer.add(content)}
                    yield pa.RecordBatch.from_pylist(
                        [entry | frame_location for entry in entries], INDEX_SCHEMA
                    )
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()

    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit("about:blank"))
    captures = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    with create_scratch_folder(spark, "archive") as scratch:
        digests = captures.where(length("payload") >= min_revisit_bytes).drop("payload")
        revisits = materialize(
            _find_revisits(materialize(digests, "digests", scratch)),
            "revisits",
            scratch,
        )
        joined = join_lookup(
            captures,
            revisits,
            {name: col(name) for name in ("page_id", "digest")},
            "left",
        )
        joined.mapInArrow(write_bundles, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
            f"{archive_path}/index"
        )


def read_index(spark: SparkSession, folder: Location | str) -> DataFrame:
    """Read the index of each record's bundle, frame, and `offset` and `length` within the decompressed frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: Location | str) -> DataFrame:
    """Read all records using `RECORD_SCHEMA`, verifying frames and payloads against their digests.

    A revisit record has a null `payload`, but reports the size and digest of the referenced payload.
    """
    archive_path = str(Location(spark, folder))

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            with open_file(archive_path, name) as file:
                for content in FrameReader(file):
                    yield pa.RecordBatch.from_pylist(
                        list(_parse_records(content)), RECORD_SCHEMA
                    )

    bundles = (
        read_index(spark, folder).where("frame = 0 AND offset = 0").select("bundle")
    )
    return repartition_by_file(bundles).mapInArrow(
        read_bundles, from_arrow_schema(RECORD_SCHEMA)
    )


def fetch_records(folder: Location | str, keys: DataFrame) -> DataFrame:
    """Fetch the records matching `keys` on `record_id` or `page_id`, decompressing only the frames containing them."""
    archive_path = str(Location(keys.sparkSession, folder))

    def read_indexed_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(archive_path, name) as file:
                frames = FrameReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = frames[frame_index]
                    records = (
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(_parse_records(b"".join(records))), RECORD_SCHEMA
                    )

    matched_entries = having_key(read_index(keys.sparkSession, folder), keys)
    sorted_entries = matched_entries.repartition("bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return sorted_entries.mapInArrow(
        read_indexed_records, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the `page_id` and `digest` of each duplicate page, with the canonical `response` it refers to."""
    response = F.max(struct("page_id", "url")).alias("response")
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(response, count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = skew_join(digests, duplicate_digests, "digest").where(
        "NOT page_id <=> response.page_id"
    )
    return revisits.select("page_id", "digest", "response").distinct()


def _record_id(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['url']} {page['page_id']} {digest}"
    ).urn


def _serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Build a page's index entry and serialized record. A revisit keeps the HTTP header but omits the payload."""
    payload = page["payload"]
    response = page["response"]
    record_id = _record_id(page, page["digest"])
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
    }
    if response:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{_record_id(response, page['digest'])}>"
        fields["WARC-Refers-To-Target-URI"] = quote(response["url"], _URI_SAFE_CHARS)
        fields["WARC-Refers-To-Date"] = warc_date
        fields["Refers-To-Page-ID"] = response["page_id"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return {"record_id": record_id, "page_id": page["page_id"]}, _serialize_header(
        "WARC/1.1", fields
    ) + block + _HEADER_TERMINATOR


def _batch_into_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    content, entries = bytearray(), []
    for entry, record in records:
        entries.append(entry | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at `start` and return its fields and the offset of the body."""
    end = content.index(_HEADER_TERMINATOR, start)
    return dict(
        line.split(": ", 1) for line in content[start:end].decode().split("\r\n")[1:]
    ), end + len(_HEADER_TERMINATOR)


def _parse_records(content: bytes) -> Iterator[dict]:
    start = 0
    while start < len(content):
        fields, block_start = _parse_header(content, start)
        http_fields, payload_start = _parse_header(content, block_start)
        end = block_start + int(fields["Content-Length"])
        payload = (
            content[payload_start:end] if fields["WARC-Type"] == "response" else None
        )
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if (
            payload is not None
            and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
        ):
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "payload_bytes": int(http_fields["Content-Length"]),
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": int(fields["Refers-To-Page-ID"]) if payload is None else None,
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "refers_to_record": (
                fields["WARC-Refers-To"].strip("<>") if payload is None else None
            ),
            "url": fields["WARC-Target-URI"],
            "payload": payload,
        }
        start = end + len(_HEADER_TERMINATOR)
