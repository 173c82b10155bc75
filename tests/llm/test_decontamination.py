"""Tests for the prefix-filtered join against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    lower_ascii,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tierlake.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tierlake.llm.queries import benchmark_overlap
from tierlake.llm.tables import read_table
from tierlake.sources.small_lists import create_local_df

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (start, start + size)
            for size in sizes
            for start in range(len(words) - size + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        ids = {
            str(item_id)
            for start, end in spans
            for item_id in ngram_index[words[start:end]]
            if item_id is not None
        }
        hit_positions = {position for span in spans for position in range(*span)}
        results.append(
            (doc_id, len(words), tuple(sorted(hit_positions)), tuple(sorted(ids)))
        )
    return results


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 200])
def test_broadcast_and_shuffle_joins_find_all_matches(spark, max_broadcast_bytes):
    rng = random.Random(1)
    question = generate_text(7, 30).split()
    items = [(item_id, " ".join(rng.choices("xy", k=14))) for item_id in range(8, 12)]
    items += [
        (1, " ".join(question)),
        (2, "Two, WORDS!"),
        (3, "one"),
        (4, "?!"),
        (5, None),
        (None, "z"),
        items[0],
    ]
    excerpts = [
        " ".join(question[3:13]),
        " ".join(question[3:12]),
        " ".join(question[12:17]),
        "-".join(question),
    ]
    noise = [" ".join(rng.choices("xy", k=60)) for _ in range(20)]
    rows = with_edge_case_rows(
        [*excerpts, *noise, f"{generate_text(2, 120_000)} {excerpts[0]}"]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_contamination(
        docs,
        create_local_df(spark, items, BENCHMARK_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_row_counts(
        result, "doc_id", "n_words", "hit_words", "item_ids"
    ) == Counter(reference_contamination(rows, items))


def test_empty_benchmark_or_corpus_drops_nothing(spark):
    docs = with_conflicting_columns(
        documents(spark, with_edge_case_rows([generate_text(1, 30)]))
    )
    assert (
        drop_contaminated(docs, create_local_df(spark, [], BENCHMARK_SCHEMA)).collect()
        == docs.collect()
    )
    assert drop_contaminated(
        docs.limit(0), create_local_df(spark, [(1, "one")], BENCHMARK_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "one")]),
        ([(1, "one"), (2, None)], [(1, "?!")]),
        ([(1, "one two")], [(1, "three")]),
    ],
    ids=["no documents", "no windows", "no matches"],
)
def test_shuffle_join_handles_empty_sides(spark, rows, items):
    result = find_contamination(
        documents(spark, rows),
        create_local_df(spark, items, BENCHMARK_SCHEMA),
        max_broadcast_bytes=0,
    )
    assert collect_row_counts(
        result, "doc_id", "n_words", "hit_words", "item_ids"
    ) == Counter(reference_contamination(rows, items))


def test_report_hashes_matched_item_ids_per_document(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in reference_contamination(
            rows, read_table(spark, small_data, "benchmark").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_row_counts(benchmark_overlap(spark, small_data), "*") == Counter(
        expected
    )
