"""Encode and parse WARC 1.1 records (ISO 28500), plain or gzipped.

Each record is written as a separate gzip member, with the member size stored in the `sl` extra field of its header.
This lets a reader skip a record after decompressing only its WARC header.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"

# Gzip header: magic, deflate, FEXTRA flag, no mtime, unknown OS; then a 12-byte extra field with `sl` and two sizes.
_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SIZES_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_OVERHEAD = len(_MEMBER_START) + len(_SIZES_FIELD) + 16
_HEADER_CHUNK_BYTES = 512
_MAX_HEADER_BYTES = 2**24
_READ_CHUNK_BYTES = 2**20


def encode_gzip_record(headers: dict[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding `Content-Length`. Control characters in headers are percent-encoded."""
    lines = (
        f"{name}: {value}"
        for name, value in (headers | {"Content-Length": len(block)}).items()
    )
    escaped_lines = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    record = (
        "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = struct.pack("<II", len(compressed) + _MEMBER_OVERHEAD, len(record))
    return (
        _MEMBER_START
        + _SIZES_FIELD
        + sizes
        + compressed
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def scan_records(
    file: io.BufferedReader,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a function that reads its content block.

    A block that is still unread when the iterator advances is skipped. A corrupt file raises an error.
    """
    stream = (
        _GzipStream(file)
        if file.peek(2)[:2] == _MEMBER_START[:2]
        else _PlainStream(file)
    )
    while raw_header := stream.read_head():
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
        ).split("\r\n")
        headers = {
            name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"not a WARC record: {raw_header[:60]!r}")
        stream.unread = int(headers["content-length"])
        yield headers, stream.read_block
        stream.skip_block()


class _PlainStream:
    def __init__(self, file: io.BufferedReader):
        self._file, self._buffer = file, b""
        self._size = file.seek(0, io.SEEK_END)
        file.seek(0)
        self.unread = 0

    def read_head(self) -> bytes:
        """Read the next record's header, up to the blank line. Return empty bytes at EOF."""
        data = self._buffer.lstrip(b"\r\n")
        while BLANK_LINE not in data and len(data) < _MAX_HEADER_BYTES:
            if not (chunk := self._next(_HEADER_CHUNK_BYTES + len(data))):
                break
            data = (data + chunk).lstrip(b"\r\n")
        header, separator, self._buffer = data.partition(BLANK_LINE)
        if header and not separator:
            raise ValueError(f"a WARC header does not end: {header[:60]!r}")
        return header

    def read_block(self) -> bytes:
        return b"".join(self._pieces())

    def skip_block(self) -> None:
        self._take_buffered()
        self._jump(self._file.tell() + self.unread)

    def _pieces(self) -> Iterator[bytes]:
        yield self._take_buffered()
        while self.unread:
            if not (chunk := self._next(min(self.unread, _READ_CHUNK_BYTES))):
                raise ValueError("a WARC record is cut short")
            self.unread -= len(chunk)
            yield chunk

    def _take_buffered(self) -> bytes:
        chunk, self._buffer = self._buffer[: self.unread], self._buffer[self.unread :]
        self.unread -= len(chunk)
        return chunk

    def _jump(self, position: int) -> None:
        if position > self._size:
            raise ValueError("a WARC record is cut short")
        self._file.seek(position)
        self.unread = 0

    def _next(self, size: int) -> bytes:
        return self._file.read(size)


class _GzipStream(_PlainStream):
    def __init__(self, file: io.BufferedReader):
        super().__init__(file)
        self._inflater, self._member_end = None, None

    def skip_block(self) -> None:
        self._take_buffered()
        if self.unread and self._member_end:
            self._inflater = None
            self._jump(self._member_end)
        # A gzip member without a size field must be decompressed to find its end.
        for _ in self._pieces():
            pass

    def _next(self, size: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._file.read(size)
            data = self._inflater.decompress(compressed, size)
            self._file.seek(
                -len(self._inflater.unused_data or self._inflater.unconsumed_tail),
                io.SEEK_CUR,
            )
            if self._inflater.eof:
                self._inflater = None
            elif not compressed and not data:
                raise ValueError("a WARC record is cut short")
            if data:
                return data
        return b""

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(20)
        self._file.seek(start)
        has_sizes = header[:4] == _MEMBER_START[:4] and header[10:16] == _SIZES_FIELD
        self._member_end = (
            start + int.from_bytes(header[16:], "little") if has_sizes else None
        )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
