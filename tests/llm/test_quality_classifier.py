"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tierlake.llm import quality_classifier as classifier
from tierlake.llm.queries import quality_scores
from tierlake.llm.tables import read_table
from tierlake.llm.texts import TextBatch
from tierlake.sources.small_lists import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    texts = TextBatch.of(
        pa.array([generate_text(1, 70), "short", "", generate_text(2, 40)])
    )
    labels = np.array([1, 0, 1, 0])
    chunks, counts = classifier._chunk_texts(texts)
    shapes = [
        weights.shape
        for weights in classifier.train_network(chunks, counts, labels, steps=0)
    ]
    network, deltas = (
        [rng.normal(0, scale, shape) for shape in shapes] for scale in (0.2, 1e-8)
    )

    def loss(weights: list[np.ndarray]) -> float:
        return -np.log(
            np.abs(
                1
                - labels
                - classifier.predict_probabilities(
                    classifier.ByteNetwork(*weights), texts
                )
            )
        ).mean()

    for layer, gradient in enumerate(
        classifier.compute_gradient(
            classifier.ByteNetwork(*network), chunks, counts, labels
        )
    ):
        perturbed = [
            *network[:layer],
            network[layer] + deltas[layer],
            *network[layer + 1 :],
        ]
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * deltas[layer]).sum(), rel=1e-3
        )


def test_chunks_cover_every_filter_window():
    width = classifier.FILTER_WIDTH
    for size in range(width, 700):
        text = np.random.default_rng(size).bytes(size)
        chunks, _ = classifier._chunk_texts(TextBatch.of(pa.array([text])))
        contents = [bytes(chunk[chunk < 256].tolist()) for chunk in chunks]
        assert all(
            any(text[start : start + width] in chunk for chunk in contents)
            for start in range(size - width + 1)
        )


def test_trains_on_and_scores_edge_case_rows(spark):
    rows = with_edge_case_rows([generate_text(1, 50), generate_text(2, 150_000)])
    docs = with_conflicting_columns(documents(spark, rows))
    labels = create_local_df(
        spark,
        [(0, 1), (0, 0), (1, 1), (2, 0), (3, 0), (4, None), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    scored = classifier.classify_quality(
        docs, classifier.fit_quality_classifier(docs, labels, steps=100)
    ).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None] == pytest.approx(scores[""])
        and scores[""] < 0.5 < scores[rows[1][1]]
    )


def test_handles_empty_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "text")])
    network = classifier.fit_quality_classifier(
        docs, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert classifier.classify_quality(docs, network).first().score == 0.5
    assert classifier.classify_quality(docs.limit(0), network).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_data):
    scored = quality_scores(spark, medium_data).filter("held_out")
    confusion = collect_row_counts(
        scored.join(read_table(spark, medium_data, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert (
        confusion[0, 0] > confusion[0, 1]
        and confusion[0, 0] + confusion[1, 1] >= 0.94 * confusion.total()
    )
