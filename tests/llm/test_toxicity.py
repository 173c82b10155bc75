"""Tests for maximal-scoring segments and toxic passage detection in unseen documents."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tierlake.llm.queries import toxicity_scores
from tierlake.llm.tables import read_table
from tierlake.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tierlake.sources.small_lists import create_local_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for real insults.
INSULTS = "grobble you snarf"


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties) by brute force, then recurse on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    best_score, _, best_start, best_end = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    left = reference_segments(scores, start, best_start)
    right = reference_segments(scores, best_end, end)
    return [*left, (best_start, best_end - 1, best_score), *right]


def test_maximal_segments_match_reference_including_ties():
    rng = random.Random(1)
    for _ in range(500):
        scores = rng.choices([-3, -2, -1, -1, 1, 2, 3], k=rng.randint(0, 25))
        prefix_sums, positive_indices = [0, *accumulate(scores)], [
            i for i, score in enumerate(scores) if score > 0
        ]
        actual = find_maximal_segments(
            positive_indices,
            [prefix_sums[i] for i in positive_indices],
            [prefix_sums[i + 1] for i in positive_indices],
        )
        assert actual == reference_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 60)} {INSULTS * (seed % 5 == 4)} {generate_text(-seed, 20)}"
        for seed in range(200)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 4 and doc_id < 200)) for doc_id in range(210)
    ] + [(None, 1), (3, None), (4, 0)]
    docs_df = with_conflicting_columns(documents(spark, with_edge_case_rows(texts)))
    return fit_toxicity(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))


def test_detects_short_passages_in_long_text_without_false_positives(spark, model):
    long_text = f"{generate_text(500, 100_000)} Grobble you SNARF! {generate_text(501, 50_000)} {INSULTS}"
    rows = with_edge_case_rows(
        [generate_text(502, 80), generate_text(503, 100_000), long_text]
    )
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    (toxic_row,) = [row for row in scored_rows if row.score >= 0.3 or row.passages]
    assert len(scored_rows) == len(rows) and toxic_row.score >= 0.3
    assert [
        long_text.encode()[passage.start : passage.end].decode().lower()
        for passage in toxic_row.passages
    ] == [INSULTS] * 2


def test_detects_unseen_inflections_by_stem(spark):
    def generate_insults(seed: int) -> str:
        return " ".join(f"grobble{seed}{suffix}" for suffix in ("en", "est", "ung"))

    texts = [
        f"{generate_text(seed, 60)} {generate_insults(seed) * (seed % 10 == 0)}"
        for seed in range(200)
    ]
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    inflection_model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    unseen_rows = [
        (0, generate_text(300, 60)),
        (1, f"{generate_insults(999)} {generate_text(301, 60)}"),
    ]
    clean_row, toxic_row = (
        score_toxicity(documents(spark, unseen_rows), inflection_model)
        .sort("doc_id")
        .collect()
    )
    assert clean_row.score < 0.3 <= toxic_row.score and not clean_row.passages
    assert [(passage.start, passage.end) for passage in toxic_row.passages] == [
        (0, len(generate_insults(999)))
    ]


def test_empty_labels_or_documents_yield_no_toxic_predictions(spark):
    docs_df = documents(spark, [(1, INSULTS), (2, None)])
    untrained_model = fit_toxicity(docs_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert [
        0 < row.score < 0.3
        for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [True, True]
    assert score_toxicity(docs_df.limit(0), untrained_model).isEmpty()


def test_held_out_precision_and_recall_meet_threshold(spark, large_data):
    scored_df = toxicity_scores(spark, large_data).filter("held_out")
    confusion_matrix = collect_row_counts(
        scored_df.join(read_table(spark, large_data, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    precision, recall = (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[error_cell])
        for error_cell in [(0, 1), (1, 0)]
    )
    assert precision >= 0.9 and recall >= 0.9
