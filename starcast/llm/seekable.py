"""Read and write the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Constants and binary layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class DamagedFile(OSError):
    """Raised when a file's seek table or one of its frames is corrupt."""


class FrameWriter:
    def __init__(self, file: BinaryIO, level: int) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = bytearray()

    def add(self, content: bytes) -> int:
        """Append a frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _frame_checksum(content))
        return len(self._table) // _ENTRY.size - 1

    def finish(self) -> None:
        seek_table = self._table + _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Load the seek table eagerly and read frames on demand."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._bytes(table_end, table_end + _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise DamagedFile("the file does not end in a seek table with checksums")
        table_start = table_end - num_frames * _ENTRY.size
        entries = (
            np.frombuffer(self._bytes(table_start, table_end), "<u4")
            .reshape(num_frames, 3)
            .astype(np.int64)
        )
        self._stored_at, self._content_at = (
            np.append(0, np.cumsum(sizes)) for sizes in entries.T[:2]
        )
        self._digests = entries[:, 2]
        if self._stored_at[-1] + _HEADER.size != table_start:
            raise DamagedFile("the seek table does not match the length of the file")

    def content_offset(self, index: int) -> int:
        """Return the frame's byte offset in the decompressed content."""
        return int(self._content_at[index])

    def read(self, index: int) -> bytes:
        try:
            content = self._decompressor.decompress(
                self._bytes(*self._stored_at[index : index + 2].tolist())
            )
        except zstandard.ZstdError as error:
            raise DamagedFile(f"frame {index} cannot be decompressed") from error
        if _frame_checksum(content) != self._digests[index]:
            raise DamagedFile(f"frame {index} does not match its checksum")
        return content

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise DamagedFile("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(end - start)


def _frame_checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
