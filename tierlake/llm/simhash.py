"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed by a family of bit masks. For any pair within the Hamming radius, at least one mask
excludes all differing bits, so there are no false negatives. Exact duplicates share a fingerprint and are
bucketed once. Oversized buckets are split recursively on their unmasked bits, and each bucket emits a spanning
forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tierlake.llm.arrays import expand_list_indices, sizes_to_offsets
from tierlake.llm.frames import (
    Columns,
    map_text_batches,
    document_join_key,
    unique_column_name,
)
from tierlake.llm.texts import NON_SPACE, TextBatch
from tierlake.operators.graph import connected_components
from tierlake.operators.joins import lookup_join, reset_partitioning
from tierlake.session import materialize
from tierlake.sources.small_lists import collect_bounded

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Maximum bucket size for pairwise comparison. Larger buckets are split, never truncated.
MAX_BUCKET = 1024

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _hash_shingles(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and text index of each shingle, joining its words with single spaces."""
    words = texts.split(NON_SPACE)
    starts = sizes_to_offsets(words.ends - words.starts + 1)
    is_word = np.ones(starts[-1], bool)
    is_word[starts[1:] - 1] = False
    normalized = np.full(starts[-1], ord(" "), np.uint8)
    normalized[is_word] = texts.codes[texts.matches(NON_SPACE)]

    text_idx, position = expand_list_indices(
        np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    )
    start_word = words.offsets[text_idx] + position
    end_word = np.minimum(start_word + shingle_words, words.offsets[text_idx + 1])
    data = normalized.tobytes()
    ranges = zip(
        starts[start_word].tolist(), (starts[end_word] - 1).tolist(), strict=True
    )
    return (
        np.array(
            [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in ranges],
            "<u8",
        ),
        text_idx,
    )


def _fingerprints(texts: TextBatch, shingle_words: int) -> Columns:
    hashes, text_idx = _hash_shingles(texts.lower(), shingle_words)
    bin_offsets = 256 * text_idx
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint zero.
    """
    return map_text_batches(
        text, "fingerprint long", partial(_fingerprints, shingle_words=shingle_words)
    )["fingerprint"]


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks that extend ``base_mask``, such that some mask excludes any ``radius`` free bits.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and mask v contains the bits whose vector
    has an odd dot product with v. Any ``radius`` vectors are orthogonal to some non-zero v.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not base_mask & bit
    ]
    return [
        base_mask
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build buckets of 2 to ``max_bucket`` distinct fingerprints. Every pair within the radius shares a bucket."""
    bucket_keys = ["mask", "bits"]
    size = col("count")
    members, oversized_masks, levels = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while oversized_masks:
        child_masks = [
            lit(covering_masks(radius, mask)).cast("array<long>")
            for mask in oversized_masks
        ]
        child_mask_map = map_from_arrays(
            lit(oversized_masks).cast("array<long>"), array(*child_masks)
        )
        members = members.select(
            "fingerprint", explode(child_mask_map[col("mask")]).alias("mask")
        )
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = materialize(
            members.groupBy(*bucket_keys).count().filter(size > 1), "simhash_buckets"
        )
        members = members.join(bucket_sizes, bucket_keys)
        small_df = reset_partitioning(members.filter(size <= max_bucket), bucket_keys)
        levels.append(
            small_df.groupBy(*bucket_keys)
            .agg(collect_list("fingerprint").alias("members"))
            .select("members")
        )
        members = (
            members.filter(size > max_bucket).select("fingerprint", "mask").distinct()
        )
        oversized_df = (
            bucket_sizes.filter((size > max_bucket) & (col("mask") != -1))
            .select("mask")
            .distinct()
        )
        oversized_masks = [row.mask for row in collect_bounded(oversized_df, "masks")]
    return reduce(DataFrame.union, levels)


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parent[nodes]) != nodes).any():
        parent[nodes] = parent[parent_nodes]
        nodes = parent[nodes]
    return nodes


def _union_components(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        left, right = left[left != right], right[left != right]
        parent[np.maximum(left, right)] = np.minimum(left, right)


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within buckets and yield, per batch, an edge from each non-root node to its root."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        bucket_idx, position = expand_list_indices(sizes)
        n_remaining = sizes[bucket_idx] - position - 1
        parent = np.arange(len(fingerprints))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[n_remaining[left] >= offset]
            matches = left[
                np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            _union_components(parent, node_ids[matches], node_ids[matches + offset])
        non_roots = np.flatnonzero(parent != np.arange(len(parent)))
        yield pa.record_batch(
            {
                "node": fingerprints[non_roots],
                "target": fingerprints[_find_roots(parent, non_roots)],
            }
        )


def hamming_components(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Given distinct fingerprints, return (fingerprint, component) for those with a match within the radius."""
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(f"the radius must be from 0 to {max_bucket.bit_length() - 1}")
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint"), radius, max_bucket
    )
    edges = buckets.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "node long, target long"
    )
    return connected_components(edges, []).withColumnRenamed("node", "fingerprint")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's (key, fingerprint) and a mapping from fingerprint to canonical document key (``leader``)."""
    keyed = docs.select(
        document_join_key(id_col, text_col).alias("key"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    keyed = materialize(keyed, "simhash")
    sort_key = struct(isnull("key.id").alias("unnamed"), "key")
    fingerprints = keyed.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    clustered = fingerprints.join(
        hamming_components(fingerprints, max_distance), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint")),
        "simhash_groups",
    )
    canonical_keys = clustered.groupBy("component").agg(
        F.min("rank")["key"].alias("leader")
    )
    return keyed, lookup_join(clustered, canonical_keys, ["component"]).select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts
    have fingerprint zero and are matched normally; long texts are not truncated. Rows with null ids are matched
    too, but ``component_id`` is null only if every member's id is null. Duplicate input rows are preserved.
    Only the id and text columns are read.
    """
    keyed, canonical_keys = _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    )
    clustered = keyed.join(canonical_keys, "fingerprint", "left")
    return clustered.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component: the one with the smallest id.

    All columns are preserved. Ties are broken by content hashes, so the result does not depend on partitioning.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    _, canonical_keys = _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = canonical_keys.select(col("leader").alias(key_col)).distinct()
    tiebreaker = xxhash64(to_json(struct("*").withField(text_col, lit(0))))
    keyed = docs.withColumns(
        {key_col: document_join_key(id_col, text_col), rank_col: tiebreaker}
    )
    # Spark also applies the row number limit within each task, which drops duplicates before the shuffle.
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
