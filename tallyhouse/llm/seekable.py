"""Read and write the seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, flags and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class FrameWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write one compressed frame and return its index."""
        compressed_size = self._stream.write(self._compressor.compress(content))
        self._entries.append(
            struct.pack(_ENTRY, compressed_size, len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Random access to a file's frames by index. Raises `ValueError` if the file is truncated or corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - struct.calcsize(_FOOTER)
        footer = file.read_at(struct.calcsize(_FOOTER), max(table_end, 0))
        if footer[4:] != struct.pack(_FOOTER, 0, HAS_CHECKSUMS, SEEKABLE_MAGIC)[4:]:
            raise ValueError("the file does not end with a seek table")
        table_size = struct.unpack(_FOOTER, footer)[0] * struct.calcsize(_ENTRY)
        self._entries = list(
            struct.iter_unpack(_ENTRY, file.read_at(table_size, table_end - table_size))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, number: int) -> bytes:
        compressed_size, _, checksum = self._entries[number]
        try:
            content = self._decompressor.decompress(
                self._file.read_at(compressed_size, self._starts[number])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {number} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
