"""Tests for document statistics, boosted trees and quality predictions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tierlake.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    fit_quality_rules,
)
from tierlake.llm.queries import quality_verdicts
from tierlake.llm.tables import read_table
from tierlake.llm.trees import fit_forest
from tierlake.sources.small_lists import create_local_df

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def untaught(spark):
    labels = create_local_df(spark, [(None, 1), (1, None)], "doc_id long, quality int")
    return fit_quality_rules(documents(spark, []), labels)


def test_counts_match_reference_on_edge_case_and_long_texts(spark, untaught):
    ngram = generate_text(1, 8).replace("\n", " ")
    repeats = [f"{ngram} {generate_text(2, count)} {ngram}" for count in (37, 38)] + [
        "x " * 8,
        "x " * 9,
        "a b\r\na b\na b\n",
    ]
    rows = with_edge_case_rows(
        [
            generate_text(0, 50),
            *repeats,
            "<a>#*$%&|",
            generate_text(3, 150_000) + generate_text(3, 500),
        ]
    )
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows)), untaught
    )
    assert collect_row_counts(result, *COUNT_COLUMNS) == Counter(
        reference_counts(*row) for row in rows
    )
    assert result.filter("kept = base_failed").isEmpty()


def test_duplicate_lines_are_not_counted_across_documents(spark, untaught):
    docs = documents(
        spark, [(doc_id, "\n".join("0123456789")) for doc_id in range(300)]
    ).coalesce(1)
    assert apply_quality_rules(docs, untaught).filter("n_dup_lines != 0").isEmpty()


def test_filtering_preserves_other_columns(spark, untaught):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, generate_text(1, 40)), (1, generate_text(1, 40)), (2, None)]
        )
    )
    assert (
        drop_low_quality(docs, untaught).collect()
        == docs.filter("doc_id = 1").collect()
    )
    assert drop_low_quality(docs.limit(0), untaught).isEmpty()


def test_forest_accuracy_on_held_out_documents(spark, medium_data):
    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    predictions = apply_quality_rules(
        docs, fit_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    )
    held_out = predictions.filter("doc_id % 3 = 0 AND NOT base_failed").join(
        labels, "doc_id"
    )
    confusion = collect_row_counts(held_out, "quality", "kept")
    assert (
        confusion[0, False] >= 8
        and confusion[0, True] + confusion[1, False] <= 0.02 * confusion.total()
    )


def test_report_counts_match_reference_for_every_document(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    assert collect_row_counts(
        quality_verdicts(spark, small_data), *COUNT_COLUMNS
    ) == Counter(reference_counts(*row) for row in rows)


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(8 * features[:, 1]) + 2 * features[:, 2] > 1
    ).astype(int)
    unconstrained = fit_forest(features, labels)
    constrained = fit_forest(features, labels, [1, -1, 0])
    assert ((unconstrained.log_odds(features) > 0) == labels).mean() > 0.95
    for step in ([0.07, 0, 0], [0, -0.07, 0]):
        assert (
            constrained.log_odds(features + step)
            >= constrained.log_odds(features) - 1e-12
        ).all()
        assert (
            unconstrained.log_odds(features + step) < unconstrained.log_odds(features)
        ).any()
