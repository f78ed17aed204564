"""Extract photo metadata and validate photos without decoding them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# JPEG markers (ITU-T T.81, table B.1).
START_OF_IMAGE = b"\xff\xd8"
END_OF_IMAGE = b"\xff\xd9"
START_OF_FRAME = (0xC0, 0xC1, 0xC2)
START_OF_SCAN = 0xDA
COMMENT = 0xFE

JPEG_SIGNATURE = b"\xff\xd8\xff"
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def coalesce_to_empty_bytes(content: Column | str = "content") -> Column:
    """Replace null content with empty bytes."""
    return F.coalesce(content, F.lit(b""))


def n_bytes(content: Column | str = "content") -> Column:
    """Return the photo size in bytes, aliased as `n_bytes`."""
    return F.octet_length(content).cast("bigint").alias("n_bytes")


def content_sha256(content: Column | str = "content") -> Column:
    """Return the photo's SHA-256 hex digest, aliased as `content_sha256`."""
    return F.sha2(content, 256).alias("content_sha256")


def has_jpeg_signature(content: Column | str = "content") -> Column:
    """Check whether the content starts with the JPEG signature. Return false for null."""
    return F.substring(content, 1, len(JPEG_SIGNATURE)).eqNullSafe(
        F.lit(JPEG_SIGNATURE)
    )


def jpeg_segments(photo: bytes) -> Iterator[tuple[int, int, int]]:
    """Yield (marker, payload start, payload end) per header segment, up to the first scan or malformed segment."""
    if not photo.startswith(START_OF_IMAGE):
        return
    end, marker = len(START_OF_IMAGE), None
    while marker != START_OF_SCAN and end + 4 <= len(photo) and photo[end] == 0xFF:
        marker, start = photo[end + 1], end + 4
        end += 2 + int.from_bytes(photo[end + 2 : start], "big")
        if not start <= end <= len(photo):
            return
        yield marker, start, end


def jpeg_frame_size(photo: bytes) -> tuple[int, int] | None:
    """Return the image's (width, height), ignoring embedded thumbnails, or None if there is no intact frame header."""
    frames = (
        photo[start:end]
        for marker, start, end in jpeg_segments(photo)
        if marker in START_OF_FRAME
    )
    header = next(frames, b"")
    if len(header) < 5:
        return None
    return int.from_bytes(header[3:5], "big"), int.from_bytes(header[1:3], "big")


def jpeg_is_complete(photo: bytes) -> bool:
    """Check for a trailing end-of-image marker, ignoring the zero padding that some cameras append."""
    return photo.rstrip(b"\x00").endswith(END_OF_IMAGE)


def jpeg_comments(photo: bytes) -> str:
    """Extract the text of JPEG comment segments, where a capture device may store OCR output."""
    comments = (
        photo[start:end]
        for marker, start, end in jpeg_segments(photo)
        if marker == COMMENT
    )
    return b"\n".join(comments).decode(errors="replace")


def measure_jpeg(photo: bytes) -> dict[str, int]:
    """Return `width` and `height`, raising `ValueError` for an invalid or truncated JPEG. A `check_pages` checker."""
    size = jpeg_frame_size(photo)
    if size is None:
        raise ValueError("no intact JPEG frame header")
    if not jpeg_is_complete(photo):
        raise ValueError("the JPEG is cut short")
    return {"width": size[0], "height": size[1]}


def require_whole_jpeg(photo: bytes) -> None:
    """Validate only the JPEG signature and end-of-image marker. A lightweight `check_pages` checker."""
    if not photo:
        raise ValueError("empty")
    if not photo.startswith(JPEG_SIGNATURE):
        raise ValueError("not a JPEG")
    if not jpeg_is_complete(photo):
        raise ValueError("cut short")
