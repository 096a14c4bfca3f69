"""Patched frame-of-reference (PFOR) compression of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores ``BLOCK_SIZE`` values as offsets from their minimum, at a bit width that fits most of them.
Values that need more bits are exceptions, whose high bits are stored separately. The layout is little-endian:

    minimum u32 | width u8 | exception count u8 | bytes per exception u8
    low bits of every value | position of each exception, u8 | high bits of each exception
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 256
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
VALUE_DTYPE = np.dtype("<u4")


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Compress ``values`` into blocks and return the encoded bytes and the block offsets.

    Each block's bit width fits ``percentile`` percent of its values. The last block is padded with the last value.
    """
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype(VALUE_DTYPE, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    cutoff = sorted_blocks[:, max(0, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1)]
    widths = _bit_length(cutoff - minimum)
    residuals = blocks - minimum[:, None]
    high_bits = residuals >> widths[:, None].astype(VALUE_DTYPE)
    block_ids, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)

    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, widths
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["patch_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minimum) - widths + 7
    ) // 8
    exception_bytes = headers["exceptions"] * (
        1 + headers["patch_bytes"].astype(np.int64)
    )
    offsets = sizes_to_offsets(
        HEADER_DTYPE.itemsize + widths * (BLOCK_SIZE // 8) + exception_bytes
    )

    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        _payload_view(data, width)[starts[mask] + HEADER_DTYPE.itemsize] = _pack_bits(
            residuals[mask], width
        )
    position_offsets, patch_offsets, byte_mask = _exception_offsets(headers, starts)
    data[position_offsets] = positions
    data[patch_offsets] = (
        high_bits[block_ids, positions]
        .view(np.uint8)
        .reshape(-1, VALUE_DTYPE.itemsize)[byte_mask]
    )
    return data, offsets


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the ``BLOCK_SIZE`` values of each block at the byte offsets ``starts`` in ``data``."""
    headers = (
        data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .reshape(-1)
        .view(HEADER_DTYPE)
    )
    widths = headers["width"]
    blocks = np.zeros((len(starts), BLOCK_SIZE), VALUE_DTYPE)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        blocks[mask] = _unpack_bits(
            _payload_view(data, width)[starts[mask] + HEADER_DTYPE.itemsize], width
        )
    position_offsets, patch_offsets, byte_mask = _exception_offsets(headers, starts)
    high_bits = np.zeros(byte_mask.shape, np.uint8)
    high_bits[byte_mask] = data[patch_offsets]
    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    blocks[block_ids, data[position_offsets]] |= (
        high_bits.reshape(-1).view(VALUE_DTYPE) << widths[block_ids]
    )
    blocks += headers["minimum"][:, None]
    return blocks.reshape(-1)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)


def _payload_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window view whose row ``n`` is the block payload starting at byte ``n``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, width * BLOCK_SIZE // 8, writeable=data.flags.writeable
    )


def _exception_offsets(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of exception positions and patch bytes, and a mask of the bytes stored per exception."""
    counts = headers["exceptions"].astype(np.int64)
    patch_bytes = headers["patch_bytes"]
    payload_ends = (
        starts
        + HEADER_DTYPE.itemsize
        + headers["width"].astype(np.int64) * (BLOCK_SIZE // 8)
    )
    byte_mask = (
        np.arange(VALUE_DTYPE.itemsize) < np.repeat(patch_bytes, counts)[:, None]
    )
    return (
        concat_ranges(payload_ends, counts),
        concat_ranges(payload_ends + counts, counts * patch_bytes),
        byte_mask,
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of eight values into ``width`` bytes, using four 64-bit words as a buffer."""
    groups = (
        (blocks & VALUE_DTYPE.type((1 << width) - 1))
        .reshape(-1, 8)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((4, groups.shape[1]), "<u8")
    for i, values in enumerate(groups):
        word, shift = divmod(i * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.copy().view(np.uint8)[:, :width].reshape(len(blocks), -1)


def _unpack_bits(payloads: np.ndarray, width: int) -> np.ndarray:
    padded = np.zeros((payloads.size // width, 32), np.uint8)
    padded[:, :width] = payloads.reshape(-1, width)
    words = padded.view("<u8").T.copy()
    groups = np.empty((8, len(padded)), VALUE_DTYPE)
    for i in range(8):
        word, shift = divmod(i * width, 64)
        values = words[word] >> shift
        if shift + width > 64:
            values |= words[word + 1] << (64 - shift)
        groups[i] = values & ((1 << width) - 1)
    return groups.T.reshape(-1, BLOCK_SIZE)
