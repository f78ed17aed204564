"""Patched frame-of-reference encoding of unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

Values are encoded in blocks of 128, as deltas from the block's minimum. Each block has the following layout:

    4 bytes          the minimum, little-endian
    3 bytes          the bit width, the number of exceptions, and the bytes per exception
    width x 16       the low bits, as one 128-bit plane per bit of width, least significant first
    1 per exception  the exception's position in the block
    remaining bytes  the high bits of each exception (above the width), little-endian

The width is the smallest that fits a given percentile of the block's deltas; deltas that do not fit are exceptions.
Each call lays out all blocks as rows of one padded matrix and uses a mask to select the stored bytes.
"""

from __future__ import annotations

import math

import numpy as np

from docketry.llm.batches import sizes_to_offsets

BLOCK_SIZE = 128
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_size", "u1"),
    ]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the n + 1 block offsets. The last block is padded with the last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["minimum"] = sorted_blocks[:, 0]
    header["width"] = _bit_length(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1]
        - sorted_blocks[:, 0]
    )

    high_bits = deltas >> header["width"][:, None]
    rows, positions = np.nonzero(high_bits)
    header["n_exceptions"] = np.bincount(rows, minlength=len(blocks))
    header["exception_size"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    exception_mask = _prefix_masks(header["n_exceptions"])
    patch_positions = np.zeros(exception_mask.shape, np.uint8)
    patches = np.zeros(exception_mask.shape, "<u4")
    patch_positions[exception_mask], patches[exception_mask] = (
        positions,
        high_bits[rows, positions],
    )

    planes = [
        np.packbits(deltas & (1 << bit) != 0, axis=1)
        for bit in range(header["width"].max())
    ]
    matrix = np.hstack(
        [
            header.view(np.uint8).reshape(len(blocks), -1),
            *planes,
            patch_positions,
            patches.view(np.uint8),
        ]
    )
    stored_mask = np.hstack(_stored_byte_masks(header))
    return matrix[stored_mask], sizes_to_offsets(np.count_nonzero(stored_mask, axis=1))


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the n consecutive blocks of `data` delimited by the n + 1 `offsets`."""
    if len(offsets) < 2:
        return np.empty(0, "<u4")
    header = (
        data[offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    section_masks = _stored_byte_masks(header)
    stored_mask = np.hstack(section_masks)
    matrix = np.zeros(stored_mask.shape, np.uint8)
    matrix[stored_mask] = data[offsets[0] : offsets[-1]]
    _, planes, patch_positions, patches = np.hsplit(
        matrix, np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
    )

    values = np.zeros((len(header), BLOCK_SIZE), "<u4")
    for start in reversed(range(0, planes.shape[1], _BIT_PLANE_BYTES)):
        values <<= 1
        values |= np.unpackbits(planes[:, start : start + _BIT_PLANE_BYTES], axis=1)
    rows, slots = np.nonzero(_prefix_masks(header["n_exceptions"]))
    values[rows, patch_positions[rows, slots]] |= (
        patches.copy().view("<u4")[rows, slots] << header["width"][rows]
    )
    values += header["minimum"][:, None]
    return values.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_masks(counts: np.ndarray) -> np.ndarray:
    """Return a boolean matrix in which the first `counts[i]` entries of row i are true."""
    return np.arange(counts.max(), dtype=counts.dtype) < counts[:, None]


def _stored_byte_masks(header: np.ndarray) -> list[np.ndarray]:
    """Return masks selecting each block's stored bytes from the padded header, planes, positions and patches."""
    exception_mask = _prefix_masks(header["n_exceptions"])
    patch_byte_mask = exception_mask[:, :, None] & (
        np.arange(4) < header["exception_size"][:, None, None]
    )
    return [
        np.ones((len(header), _HEADER_DTYPE.itemsize), bool),
        _prefix_masks(header["width"].astype(np.int16) * _BIT_PLANE_BYTES),
        exception_mask,
        patch_byte_mask.reshape(len(header), -1),
    ]
