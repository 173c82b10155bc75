"""Text batches stored in a contiguous UTF-8 buffer for vectorized tokenization and hashing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import (
    GOLDEN_RATIO,
    slice_by_size,
    expand_list_indices,
    mix64,
    sizes_to_offsets,
    segment_sums,
)

# Intermediate arrays use tens of bytes per input byte and should roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Digits, ASCII letters and all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Spans:
    """Byte ranges of words or lines in ``data``. Text i has the spans at indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        long_span_idx, block_idx = expand_list_indices(n_extra_blocks)
        span_idx = long_spans[long_span_idx]
        offset = 8 * (block_idx + 1)
        values = (
            blocks[self.starts[span_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
        )
        values = mix64(values + offset.view(np.uint64) * GOLDEN_RATIO)
        hashes[long_spans] += np.add.reduceat(
            values, sizes_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the spans at the given indices."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return spans_and_gaps.take(2 * indices)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated in one buffer, where text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        offsets = self.offsets.tolist()
        return (self.data[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def codes(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def lower(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased and all other characters unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def matches(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class``."""
        return segment_sums(self.matches(byte_table), self.offsets)

    def split(self, byte_table: bytes) -> Spans:
        """Tokenize each text into maximal runs of bytes that match a ``byte_class``."""
        in_span = self.matches(byte_table)
        continues_span = np.zeros(len(in_span) + 1, bool)
        continues_span[1:-1] = in_span[:-1] & in_span[1:]
        continues_span[self.offsets] = False
        starts = np.flatnonzero(in_span > continues_span[:-1])
        ends = np.flatnonzero(in_span > continues_span[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def iter_text_batches(column: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, batch) pairs of about ``SLICE_BYTES`` each. A text is never split across batches."""
    for rows in slice_by_size(
        pc.binary_length(column).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield rows, TextBatch.of(column[rows])
