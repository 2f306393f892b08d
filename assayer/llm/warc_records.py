"""Serialize and parse individual WARC records (ISO 28500), stored uncompressed or as one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

MAX_HEADER_BYTES = 1 << 20

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT, _PIECE = 31, 1 << 13
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]+:[^\r\n]*\r\n|[ \t][^\r\n]*\r\n)*+)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


def serialize_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, 1, _GZIP_FORMAT) if compress else record


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload (the block without any HTTP header)."""
    header = _HEADER_PATTERN.match(record)
    lines = (
        line.partition(":")
        for line in _LINE_FOLD_PATTERN.sub(
            " ", header[1].decode(errors="replace")
        ).split("\r\n")
    )
    fields = {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}
    block = record[header.end() : -len(_BLANK_LINE)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


def _declared_length(content: bytes, start: int) -> int | None:
    header = _HEADER_PATTERN.match(content, start, start + MAX_HEADER_BYTES)
    length_match = header and _CONTENT_LENGTH_PATTERN.search(header[1])
    return length_match and header.end() - start + int(length_match[1]) + len(
        _BLANK_LINE
    )


class ByteRange:
    """Reader for candidate records that start within a byte range of a file. Records may extend past the range."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._content = file.read_at(
            min(stop + MAX_HEADER_BYTES, self._size) - start, start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield each offset that parses as a complete record, with the offset where the next record would start."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        position = -1
        while (
            0
            <= (position := self._content.find(magic, position + 1))
            < self._stop - self._start
        ):
            offset = self._start + position
            if successor := (
                self._member_end(offset)
                if self._compressed
                else self._plain_end(offset)
            ):
                yield offset, successor

    def record(self, offset: int, successor: int) -> bytes:
        raw_bytes = self._read(offset, successor)
        return (
            zlib.decompress(raw_bytes, _GZIP_FORMAT) if self._compressed else raw_bytes
        )

    def _read(self, start: int, stop: int) -> bytes:
        stop = min(stop, self._size)
        if stop <= max(start, self._start + len(self._content)):
            return self._content[start - self._start : stop - self._start]
        return self._file.read_at(stop - start, start)

    def _plain_end(self, offset: int) -> int | None:
        if length := _declared_length(self._content, offset - self._start):
            end = offset + length
            return (
                end if self._read(end - len(_BLANK_LINE), end) == _BLANK_LINE else None
            )
        return None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        head = b""
        length = 0
        while not decompressor.eof and (chunk := self._read(offset, offset + _PIECE)):
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            head += decompressed[: MAX_HEADER_BYTES - len(head)]
            offset = offset + len(chunk)
            length = length + len(decompressed)
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and _declared_length(head, 0) == length
            else None
        )
