"""Tests for the backoff automaton and distributed n-gram counts against the smoothing formula applied per token."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tierlake.llm import varints
from tierlake.llm.arrays import mix64
from tierlake.llm.automaton import (
    BACKOFF_POWER,
    BACKOFF_SCALE,
    BackoffAutomaton,
    NgramTrie,
)
from tierlake.llm.language_model import BLOCK_BYTES, score_texts
from tierlake.llm.queries import language_model_scores


def reference_scores(
    rows: list[tuple], train_rows: list[tuple], order: int
) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        tokens = (None, *split_words(lower_ascii(text)), None)
        return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]

    counts = Counter(
        ngram[start:]
        for _, text in train_rows
        for ngram in get_ngrams(text)
        for start in range(len(ngram))
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram: tuple) -> float:
        total = context_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (total + 0.1 * (vocab_size + 1))
        backoff_mass = BACKOFF_SCALE * total**BACKOFF_POWER or 1
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            total + backoff_mass
        )

    return [
        (
            doc_id,
            len(doc_ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            context_counts[()],
        )
        + tuple(
            sum(math.log10(probability(ngram[-length:])) for ngram in doc_ngrams)
            for length in (1, order)
        )
        for doc_id, doc_ngrams in ((doc_id, get_ngrams(text)) for doc_id, text in rows)
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, BLOCK_BYTES), (2, BLOCK_BYTES), (4, 40_000)]
)
def test_scores_match_reference_across_block_sizes(spark, order, block_bytes):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed % 20, 300 + seed) for seed in range(30)),
            generate_text(50, 60_000),
        ]
    )
    rows += [rows[1]] * 20
    scored = score_texts(
        with_conflicting_columns(documents(spark, rows)),
        col("doc_id") % 3 > 0,
        order,
        block_bytes,
    )
    expected_rows = reference_scores(
        rows, [row for row in rows if (row[0] or 0) % 3], order
    )
    for actual, expected in zip(
        sorted(map(tuple, scored.collect()), key=repr),
        sorted(expected_rows, key=repr),
        strict=True,
    ):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=1e-9
        )


def test_next_token_probabilities_sum_to_one_in_every_state():
    train_tokens = np.append(np.random.default_rng(1).integers(6, size=80), 0)
    tokens = mix64(np.append(train_tokens, [9, 0]).astype(np.uint64))
    trie = NgramTrie.of(
        tokens, (np.arange(len(tokens)) < len(train_tokens)).astype(float), 3
    )
    automaton = BackoffAutomaton.of(trie, trie.count, len(train_tokens), 6)
    for state in np.unique(automaton.arc_target):
        assert (
            10 ** automaton.step(np.full(7, state), np.arange(7))[1]
        ).sum() == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "two words")])
    assert score_texts(docs, lit(False)).collect() == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), lit(True)).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    held_out = language_model_scores(spark, medium_data).filter("held_out").collect()
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 50
    )


def test_varints_round_trip_across_uint64_range():
    values = np.array([0, 127, 128, 2**64 - 1, 5, 2**35, 2**63], np.uint64)
    offsets = np.array([0, 4, 7])
    for pack, unpack in [
        (varints.pack, varints.unpack),
        (varints.pack_sorted, varints.unpack_sorted),
    ]:
        assert [part.tolist() for part in unpack(pack(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]
