"""LEB128 varint encoding (7 bits per byte) of unsigned integer lists, much smaller to shuffle than array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tierlake.llm.arrays import sizes_to_offsets
from tierlake.llm.texts import TextBatch

_BYTE_LENGTH_THRESHOLDS = np.array([1 << 7 * size for size in range(1, 10)], np.uint64)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each list into a single binary value."""
    values = values.astype(np.uint64)
    starts = sizes_to_offsets(
        np.searchsorted(_BYTE_LENGTH_THRESHOLDS, values, "right") + 1
    )
    data = np.empty(starts[-1], np.uint8)
    write_pos = starts[:-1]
    while len(values):
        has_more = values > 127
        data[write_pos] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        write_pos = write_pos[has_more] + 1
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into (values, offsets)."""
    packed = TextBatch.of(column)
    starts = np.append(0, np.flatnonzero(packed.codes < 128) + 1)
    values = np.zeros(len(starts) - 1, np.uint64)
    pending = np.arange(len(starts) - 1)
    byte_idx = 0
    while len(pending):
        byte = packed.codes[starts[pending] + byte_idx]
        values[pending] |= (byte & 127).astype(np.uint64) << 7 * byte_idx
        pending = pending[byte > 127]
        byte_idx = byte_idx + 1
    return values, np.searchsorted(starts, packed.offsets)


def pack_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` each list. Lists must be non-empty and sorted in ascending order."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_sorted(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted`` into (values, offsets)."""
    deltas, offsets = unpack(column)
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums - np.repeat((prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
