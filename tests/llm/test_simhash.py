"""Tests for SimHash fingerprints, covering masks and connected components against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    lower_ascii,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tierlake.llm.queries import simhash_groups
from tierlake.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from tierlake.sources.small_lists import create_local_df


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: set[int], radius: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in fingerprints:
        neighbors = [
            group
            for group in groups
            if any(((value ^ other) % 2**64).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in neighbors] + [
            {value}.union(*neighbors)
        ]
    return groups


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for group in reference_components({value for _, value in doc_fingerprints}, 2):
        doc_ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [
        f"{generate_text(seed % 3, 900)} {generate_text(seed, seed % 7)}"
        for seed in range(45)
    ]
    return with_edge_case_rows(
        [*near_duplicates, generate_text(0, 900).upper(), generate_text(5, 120_000)]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_bits in (0, covering_masks(2)[3]):
        masks = covering_masks(radius, fixed_bits)
        assert all(
            mask & fixed_bits == fixed_bits and mask != fixed_bits for mask in masks
        )
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    dense_cluster = {
        -5 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(3, 5)))
        for _ in range(400)
    }
    chain = {(1 << 2 * length) - 1 for length in range(30)}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in dense_cluster | chain], "fingerprint long"
    )
    actual = defaultdict(set)
    for value, component in hamming_components(
        fingerprints_df, 2, max_bucket=6
    ).collect():
        actual[component].add(value)
    expected = [
        group
        for group in reference_components(dense_cluster | chain, 2)
        if len(group) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_simhash_groups_match_brute_force_on_edge_cases(spark, rows, tmp_path):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = reference_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert collect_row_counts(
        simhash_groups(spark, str(tmp_path)), "doc_id", "fingerprint", "component_id"
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    component_ids = {
        int(value, 16): component_id
        for _, value, component_id in reference_groups(rows)
    }
    expected = [
        (component_ids[min(group)], "mine")
        for group in reference_components(set(component_ids), 2)
    ]
    assert collect_row_counts(deduplicated_df, "doc_id", "_key") == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
