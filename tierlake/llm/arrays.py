"""NumPy helpers for ragged arrays stored as values and offsets. List i is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_list_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Build an Arrow array of ``num_lists`` lists from values sorted by parent list index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first index."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open range [start, end)."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_with_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Combine hashes with group IDs so that keys match only for equal hashes within the same group."""
    return mix64(hashes) + group_ids.view(np.uint64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, window_size):
        combined = combined * GOLDEN_RATIO + hashes[offset : offset + num_windows]
    return combined


class HashSet:
    """Sorted distinct 64-bit hashes, with a lookup table on their leading bits to reject most misses early."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the query hashes that are in the set, and their positions in ``hashes``."""
        candidates = np.flatnonzero(
            self._present[(queries >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, queries[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


class BloomFilter:
    """A bitmap of 64-bit blocks, indexed by the leading bits of a 64-bit hash. Lookups may give false positives."""

    def __init__(self, bitmap: np.ndarray):
        self._cells = bitmap
        self._shift = 64 - (64 * len(bitmap) - 1).bit_length()

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the query hashes that may be in the set, and those hashes as signed integers."""
        bit_indices = (queries >> self._shift).view(np.int64)
        candidates = np.flatnonzero(
            self._cells[bit_indices >> 6] >> (bit_indices & 63) & 1
        )
        return candidates, queries[candidates].view(np.int64)
