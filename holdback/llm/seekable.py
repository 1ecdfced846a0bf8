"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is a skippable frame, so any Zstandard decoder can still decompress the file sequentially.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from holdback.llm.text import lengths_to_offsets

# Magic numbers, checksum flag and struct layouts defined by the format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER_STRUCT = struct.Struct("<II")
ENTRY_STRUCT = struct.Struct("<III")
FOOTER_STRUCT = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file's seek table is missing or does not match its contents."""


class SeekableWriter:
    """Appends frames to a stream. Call ``finish`` to complete the file."""

    def __init__(self, sink: BinaryIO, level: int = 1):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        """Compress ``content`` into an independent frame."""
        self._append(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Write compressed, checksummed metadata as a skippable frame, separate from the content."""
        self._append(
            _build_skippable_frame(
                SKIPPABLE_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )

    def finish(self) -> None:
        """Write the seek table."""
        footer = FOOTER_STRUCT.pack(len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._sink.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append(
            ENTRY_STRUCT.pack(len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads byte ranges of the content, decompressing and verifying only the frames that overlap them."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        table_end = source.size() - FOOTER_STRUCT.size
        n_frames, flags, magic = (
            FOOTER_STRUCT.unpack(source.read_at(FOOTER_STRUCT.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        if (
            magic != FOOTER_MAGIC
            or flags != HAS_CHECKSUMS
            or n_frames * ENTRY_STRUCT.size > table_end
        ):
            raise CorruptFileError("the file does not end with a seek table")
        seek_table = source.read_at(
            n_frames * ENTRY_STRUCT.size, table_end - n_frames * ENTRY_STRUCT.size
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._file_bounds = lengths_to_offsets(compressed_sizes)
        self._content_bounds = lengths_to_offsets(decompressed_sizes)
        self._latest = (-1, b"")

    def read(self, start: int, end: int) -> bytes:
        """Return the decompressed content in the byte range ``[start, end)``."""
        first_frame = int(self._content_bounds.searchsorted(start, "right")) - 1
        content = b"".join(
            map(
                self._content,
                range(first_frame, int(self._content_bounds.searchsorted(end))),
            )
        )
        return content[
            start
            - self._content_bounds[first_frame] : end
            - self._content_bounds[first_frame]
        ]

    def last_note(self) -> bytes:
        """Return the metadata stored in the last frame before the seek table."""
        return _decompress(
            self._frame(len(self._checksums) - 1)[SKIPPABLE_HEADER_STRUCT.size :]
        )

    def _content(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = _decompress(self._frame(frame_index))
            if _checksum(content) != self._checksums[frame_index]:
                raise CorruptFileError(f"frame {frame_index} fails its checksum")
            self._latest = (frame_index, content)
        return self._latest[1]

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._file_bounds[frame_index : frame_index + 2]
        return self._source.read_at(end - start, start)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER_STRUCT.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _decompress(frame: bytes) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptFileError(f"a frame cannot be decompressed: {error}") from error
