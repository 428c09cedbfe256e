"""Encode and decode WARC (ISO 28500) records within a task, using one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Every gzip member starts with these bytes, but they can also occur by chance in other data.
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
# Deflate stores incompressible data, such as an archive nested in a record, verbatim in blocks of
# at most this size. A longer run of consecutive members therefore cannot be inside another member.
_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class Record(NamedTuple):
    """A record spanning bytes ``offset`` to ``end``; ``headers`` is None for a corrupt range."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a WARC record as a standalone gzip member."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    raw_headers = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, level, _GZIP_FORMAT
    )


class ArchiveFile:
    """Reads the records that start in any byte range of a ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records and corrupt byte ranges that belong to a split.

        A split extends from its first confirmed gzip member to that of the next split, so every
        byte is covered exactly once regardless of split boundaries. Only records shortly before
        corrupt data cannot be confirmed; the preceding split reads those.
        """
        offset = self._first_confirmed(start, end) if start else 0
        stop = self._first_confirmed(end, self._size) if offset < end else offset
        while offset < stop:
            record = self._decode(offset) or Record(
                offset, self._next_valid(offset + 1, stop)
            )
            yield record
            offset = record.end

    def _first_confirmed(self, start: int, end: int) -> int:
        """Return the offset of the first confirmed member in a range, or ``end`` if there is none.

        A member is confirmed if it starts a run of valid members that reaches EOF or is longer
        than a deflate stored block.
        """
        while (candidate := self._next_valid(start, end)) < end:
            offset = candidate
            while record := self._decode(offset):
                offset = record.end
                if offset == self._size or offset - candidate > _STORED_BLOCK_BYTES:
                    return candidate
            start = offset
        return end

    def _next_valid(self, start: int, end: int) -> int:
        """Return the offset of the first gzip magic that decodes as a record, or else ``end``."""
        while start < end:
            magic_index = self._read(start, _INFLATE_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if magic_index < 0:
                start += _INFLATE_BYTES
            elif start + magic_index < end and self._decode(start + magic_index):
                return start + magic_index
            else:
                start += magic_index + 1
        return end

    def _decode(self, offset: int) -> Record | None:
        """Decode the member at ``offset``; return None on a bad checksum, header or length."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            data = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
            position += len(data)
        header_end = content.find(BLANK_LINE)
        if header_end < 0 or not _VERSION_LINE.match(content):
            return None
        headers = _parse_headers(content[:header_end].decode(errors="replace"))
        block = bytes(
            memoryview(content)[header_end + len(BLANK_LINE) : -len(BLANK_LINE)]
        )
        length = headers.get("content-length", "")
        if not (
            length.isdecimal()
            and int(length) == len(block)
            and content.endswith(BLANK_LINE)
        ):
            return None
        return Record(offset, position - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset < self._buffer_at or end > self._buffer_at + len(self._buffer):
            self._buffer, self._buffer_at = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_at : end - self._buffer_at]


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse the headers after the version line, lowercasing names and unfolding continuations."""
    fields = (
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
