"""Build and parse ZIP64 records for uncompressed entries (PKWARE APPNOTE, section 4.3).

Record sizes depend only on an entry's name and length, so offsets can be computed without reading any content.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

from pyarrow import NativeFile

# Version needed to extract (4.5), UTF-8 names, no compression, and the earliest DOS time and date.
_ENTRY_HEADER_FIELDS = (45, 0x0800, 0, 0, 0x21)
_ZIP64_SENTINEL = 0xFFFFFFFF

_LOCAL_HEADER_FORMAT = "<4s5H3I2H"
_CENTRAL_HEADER_FORMAT = "<4s6H3I5H2I"
_OFFSET_FIELD_FORMAT = "<2HQ"

ENTRY_OVERHEAD, _BEFORE_NAME, _AFTER_NAME = map(
    struct.calcsize,
    (_LOCAL_HEADER_FORMAT, _CENTRAL_HEADER_FORMAT, _OFFSET_FIELD_FORMAT),
)
DIRECTORY_OVERHEAD = _BEFORE_NAME + _AFTER_NAME


def build_entry_records(name: str, content: bytes, offset: int) -> tuple[bytes, bytes]:
    """Build the local file entry that starts at `offset` and its central directory record."""
    name_bytes = name.encode()
    common_fields = (
        *_ENTRY_HEADER_FIELDS,
        zlib.crc32(content),
        len(content),
        len(content),
        len(name_bytes),
    )
    central_header = struct.pack(
        _CENTRAL_HEADER_FORMAT,
        b"PK\1\2",
        45,
        *common_fields,
        _AFTER_NAME,
        0,
        0,
        0,
        0,
        _ZIP64_SENTINEL,
    )
    local_header = struct.pack(_LOCAL_HEADER_FORMAT, b"PK\3\4", *common_fields, 0)
    return (
        local_header + name_bytes + content,
        central_header + name_bytes + struct.pack(_OFFSET_FIELD_FORMAT, 1, 8, offset),
    )


def build_end_records(
    n_entries: int, directory_start: int, directory_end: int
) -> bytes:
    """Build the ZIP64 end of central directory (EOCD) record, its locator and the standard EOCD record."""
    directory_fields = (
        n_entries,
        n_entries,
        directory_end - directory_start,
        directory_start,
    )
    capped_fields = map(
        min, directory_fields, (0xFFFF, 0xFFFF, _ZIP64_SENTINEL, _ZIP64_SENTINEL)
    )
    return (
        struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, *directory_fields)
        + struct.pack("<4sIQI", b"PK\6\7", 0, directory_end, 1)
        + struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, *capped_fields, 0)
    )


def read_entries(file: NativeFile, start: int, end: int) -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of each entry listed in the given byte range of the central directory."""
    directory = file.read_at(end - start, start)
    pos = 0
    while pos < len(directory):
        checksum, _, size, name_size = struct.unpack_from(
            _CENTRAL_HEADER_FORMAT, directory, pos
        )[7:11]
        name = directory[pos + _BEFORE_NAME : pos + _BEFORE_NAME + name_size].decode()
        pos += DIRECTORY_OVERHEAD + name_size
        offset = struct.unpack_from(_OFFSET_FIELD_FORMAT, directory, pos - _AFTER_NAME)[
            -1
        ]
        content = file.read_at(size, offset + ENTRY_OVERHEAD + name_size)
        if zlib.crc32(content) != checksum:
            raise ValueError(f"the entry {name!r} is damaged")
        yield name, content
