"""Task-local data structures for matching benchmark items: word windows, their shingles, and a prefix index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import (
    BloomFilter,
    HashSet,
    to_list_array,
    slice_by_size,
    range_coverage_mask,
    expand_list_indices,
    window_hashes,
)
from tierlake.llm.frames import Columns
from tierlake.llm.texts import ALPHANUMERIC, Spans, TextBatch

SHINGLE_WORDS = 3

_CANDIDATES_PER_BATCH = 1 << 20


def tokenize_words(texts: TextBatch) -> Spans:
    """Split texts into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return texts.lower().split(ALPHANUMERIC)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs in ascending order. Values must fit in 31 bits."""
    pairs = np.unique(left.astype(np.int64) << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class Windows:
    """The deduplicated sliding word windows of a set of benchmark items.

    ``words`` has one row of ``vocabulary`` indices per window, padded with -1. The items containing window w are
    the ``item_ids`` at indices ``items[item_offsets[w]:item_offsets[w + 1]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    sizes: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> Windows:
        """Build the windows from (item_id, text) rows."""
        words = tokenize_words(TextBatch.of(block["text"]))
        encoded = words.take(np.arange(len(words))).dictionary_encode()
        row_idx, position = expand_list_indices(
            np.maximum(words.counts - window_words + 1, words.counts > 0)
        )
        word_idx = (words.offsets[row_idx] + position)[:, None] + np.arange(
            window_words
        )
        padded = encoded.indices.to_numpy().take(word_idx, mode="clip")
        padded[word_idx >= words.offsets[row_idx + 1, None]] = -1
        distinct, window_idx = np.unique(padded, axis=0, return_inverse=True)
        ids = (
            block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        window_idx, item_idx = _distinct_pairs(
            window_idx.ravel(), ids.indices.to_numpy()[row_idx]
        )
        offsets = np.searchsorted(window_idx, np.arange(len(distinct) + 1))
        return cls(
            encoded.dictionary,
            distinct,
            (distinct >= 0).sum(axis=1),
            ids.dictionary,
            item_idx,
            offsets,
        )

    def shingle_sizes(self) -> list[int]:
        """Return the distinct shingle sizes. A window shorter than ``SHINGLE_WORDS`` forms a single shingle."""
        return np.unique(np.minimum(self.sizes, SHINGLE_WORDS)).tolist()

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (window index, position in window, hash) arrays for all shingles."""
        word_hashes = (
            tokenize_words(TextBatch.of(self.vocabulary)).hashes()[self.words].ravel()
        )
        sizes = np.minimum(self.sizes, SHINGLE_WORDS)
        window_idx, position = expand_list_indices(self.sizes - sizes + 1)
        hashes = np.zeros(len(window_idx), np.uint64)
        for size in self.shingle_sizes():
            mask = sizes[window_idx] == size
            hashes[mask] = window_hashes(word_hashes, size)[
                window_idx[mask] * self.words.shape[1] + position[mask]
            ]
        return window_idx, position, hashes


@dataclass(frozen=True)
class ShingleSet:
    """A set of shingle hashes and the shingle sizes, in words, that it contains."""

    members: HashSet | BloomFilter
    sizes: list[int]

    def find(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return (start word index, member index) arrays for matches that do not cross a text boundary."""
        hashes = words.hashes()
        word_to_text = words.owners()
        matches = [np.zeros((2, 0), np.int64)]
        for size in self.sizes:
            starts, member_idx = self.members.find(window_hashes(hashes, size))
            matches.append(
                np.stack([starts, member_idx])[
                    :, word_to_text[starts] == word_to_text[starts + size - 1]
                ]
            )
        return tuple(np.hstack(matches))


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index of windows by their rarest shingle. Shingle s maps to entries ``offsets[s]:offsets[s + 1]``."""

    windows: Windows
    prefixes: ShingleSet
    offsets: np.ndarray
    entry_window: np.ndarray
    entry_position: np.ndarray

    def _occurrences(
        self, words: Spans, word_to_text: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of verified matches as (start word index, window index) arrays."""
        prefix_starts, prefix_idx = self.prefixes.find(words)
        entry_counts = self.offsets[prefix_idx + 1] - self.offsets[prefix_idx]
        for batch in slice_by_size(entry_counts, _CANDIDATES_PER_BATCH):
            match_idx, position = expand_list_indices(entry_counts[batch])
            entry = self.offsets[prefix_idx[batch]][match_idx] + position
            word_idx = prefix_starts[batch][match_idx]
            starts = word_idx - self.entry_position[entry]
            window_idx = self.entry_window[entry]
            text_idx = word_to_text[word_idx]
            sizes = self.windows.sizes[window_idx]
            is_match = (starts >= words.offsets[text_idx]) & (
                starts + sizes <= words.offsets[text_idx + 1]
            )
            for offset in range(self.windows.words.shape[1] if is_match.any() else 0):
                candidates = np.flatnonzero(is_match & (offset < sizes))
                expected_words = self.windows.vocabulary.take(
                    self.windows.words[window_idx[candidates], offset]
                )
                is_match[candidates] = pc.equal(
                    words.take(starts[candidates] + offset), expected_words
                )
            yield np.stack([starts[is_match], window_idx[is_match]])

    def match(self, texts: TextBatch) -> Columns:
        """Return each text's word count, matched word positions and matched item ids."""
        words = tokenize_words(texts)
        windows = self.windows
        word_to_text = words.owners()
        starts, window_idx = np.hstack(
            [np.zeros((2, 0), np.int64), *self._occurrences(words, word_to_text)]
        )
        hits = np.flatnonzero(
            range_coverage_mask(starts, starts + windows.sizes[window_idx], len(words))
        )
        text_idx, window_idx = _distinct_pairs(word_to_text[starts], window_idx)
        pair_idx, position = expand_list_indices(
            windows.item_offsets[window_idx + 1] - windows.item_offsets[window_idx]
        )
        text_idx, item_idx = _distinct_pairs(
            text_idx[pair_idx],
            windows.items[windows.item_offsets[window_idx[pair_idx]] + position],
        )
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                (hits - words.offsets[word_to_text[hits]]).astype(np.int32),
                word_to_text[hits],
                len(texts),
            ),
            "item_ids": to_list_array(
                windows.item_ids.take(item_idx), text_idx, len(texts)
            ),
        }
