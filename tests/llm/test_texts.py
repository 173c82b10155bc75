"""Tests for batch tokenization and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tierlake.llm.arrays import HashSet, slice_by_size, mix64
from tierlake.llm.texts import NON_SPACE, TextBatch


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é😀 \n", max_size=40), min_size=1))
def test_split_matches_reference_and_hashes_match_only_for_equal_words(texts):
    words = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]).split(
        NON_SPACE
    )
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.take(np.arange(len(words))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_slice_by_size_respects_limit_except_for_oversized_items():
    slices = slice_by_size(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_hash_set_finds_exactly_its_members():
    hashes = mix64(np.arange(5000, dtype=np.uint64))
    hash_set = HashSet(np.sort(hashes[::7]))
    match_indices, slots = hash_set.find(hashes)
    assert (
        match_indices.tolist() == list(range(0, 5000, 7))
        and (hash_set.hashes[slots] == hashes[match_indices]).all()
    )
    assert not len(HashSet(hashes[:0]).find(hashes)[0])
