"""Byte-level document quality classifier: a small convolutional network implemented in NumPy.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and a hidden layer. Mean
and max pooling over all chunks then produce one probability per text. Scoring requires no shuffle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierlake.llm.arrays import to_list_array, expand_list_indices, sizes_to_offsets
from tierlake.llm.frames import (
    Columns,
    map_text_batches,
    sample_labelled_docs,
    expand_struct,
)
from tierlake.llm.texts import TextBatch
from tierlake.llm.trees import sigmoid

CHUNK_BYTES = 128
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 24

_PAD_TOKEN = 256
_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNKS_PER_BATCH = 32
_BATCH_ROWS = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class ByteNetwork(NamedTuple):
    """Network weights. Inputs are one-hot, so a ``filters[position, byte]`` lookup replaces the multiplication."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _chunk_texts(
    texts: TextBatch, most: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per chunk, and the chunk count of each text.

    Chunks are evenly spaced and cover the whole text unless ``most`` caps their number. The last chunk is aligned
    to the end of the text, so only texts shorter than one chunk are padded.
    """
    max_starts = np.maximum(texts.sizes - CHUNK_BYTES, 0)
    counts = np.minimum(-(-max_starts // _STRIDE) + 1, most or np.iinfo(np.int64).max)
    text_idx, chunk_idx = expand_list_indices(counts)
    starts = texts.offsets[text_idx] + chunk_idx * max_starts[text_idx] // np.maximum(
        counts[text_idx] - 1, 1
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(texts.codes, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[starts].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= texts.sizes[text_idx, None]] = _PAD_TOKEN
    return chunks, counts


def _convolve(network: ByteNetwork, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution output, indexed by (position, chunk, filter)."""
    columns = np.ascontiguousarray(chunks.T, np.intp)
    feature_maps = network.filters[0].take(columns[:_STRIDE], axis=0)
    for shift in range(1, FILTER_WIDTH):
        feature_maps += network.filters[shift].take(
            columns[shift : shift + _STRIDE], axis=0
        )
    return feature_maps


def _forward_head(
    network: ByteNetwork, pooled: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute per-chunk hidden activations and per-text embeddings and probabilities from the pooled features."""
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    starts = sizes_to_offsets(counts)[:-1]
    embeddings = np.hstack(
        [
            np.add.reduceat(hidden, starts) / counts[:, None],
            np.maximum.reduceat(hidden, starts),
        ]
    )
    return (
        hidden,
        embeddings,
        sigmoid(embeddings @ network.output + network.output_bias),
    )


def predict_probabilities(network: ByteNetwork, texts: TextBatch) -> np.ndarray:
    """Return the probability of label 1 for each text, using all of its chunks."""
    chunks, counts = _chunk_texts(texts)
    batches = np.split(chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH))
    return _forward_head(
        network,
        np.vstack([_convolve(network, batch).max(axis=0) for batch in batches]),
        counts,
    )[-1]


def compute_gradient(
    network: ByteNetwork, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean cross-entropy loss over a batch of texts."""
    feature_maps = _convolve(network, chunks)
    pooled = feature_maps.max(axis=0)
    max_idx = feature_maps.argmax(axis=0)
    hidden, embeddings, probs = _forward_head(network, pooled, counts)

    error = (probs - labels) / len(labels)
    text_idx = expand_list_indices(counts)[0]
    is_max = hidden == embeddings[text_idx, HIDDEN_UNITS:]
    n_ties = np.add.reduceat(is_max, sizes_to_offsets(counts)[:-1], dtype=np.int64)[
        text_idx
    ]
    mean_weights, max_weights = np.split(network.output, 2)
    d_hidden = error[text_idx, None] * (
        mean_weights / counts[text_idx, None] + max_weights * is_max / n_ties
    )
    d_hidden *= hidden > 0
    d_pooled = (d_hidden @ network.hidden.T).ravel()
    d_filters = np.empty_like(network.filters)
    for shift in range(FILTER_WIDTH):
        flat_idx = np.take_along_axis(
            chunks, max_idx + shift, axis=1
        ) * NUM_FILTERS + np.arange(NUM_FILTERS)
        d_filters[shift] = np.bincount(
            flat_idx.ravel(), d_pooled, d_filters[shift].size
        ).reshape(-1, NUM_FILTERS)
    return ByteNetwork(
        d_filters,
        pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        error @ embeddings,
        error.sum(keepdims=True),
    )


def train_network(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int
) -> ByteNetwork:
    """Train the network with AdamW (decoupled weight decay), learning rate decay and a fixed seed."""
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        # High-variance initial filters already separate diverse from repetitive bytes. Their mean centres the
        # pooled activations.
        rng.normal(-1.2, 1, (FILTER_WIDTH, _PAD_TOKEN + 1, NUM_FILTERS)).astype(
            np.float32
        ),
        rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
        np.full(HIDDEN_UNITS, 0.1),
        np.zeros(2 * HIDDEN_UNITS),
        np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    offsets = sizes_to_offsets(counts)
    moments = [np.zeros((2, *weights.shape), weights.dtype) for weights in network]
    for step in range(1, steps + 1 if len(labels) else 0):
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        text_idx, chunk_idx = expand_list_indices(counts[rows])
        grads = compute_gradient(
            network,
            chunks[offsets[rows][text_idx] + chunk_idx],
            counts[rows],
            labels[rows],
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            network, grads, moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _build_training_chunks(texts: TextBatch, most: int) -> Columns:
    chunks, counts = _chunk_texts(texts, most)
    return {
        "chunks": to_list_array(
            pa.array(chunks.ravel()),
            np.repeat(expand_list_indices(counts)[0], CHUNK_BYTES),
            len(texts),
        )
    }


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 10_000,
    max_chunks: int = 8,
    steps: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ByteNetwork:
    """Train on up to ``max_rows`` labelled documents, using up to ``max_chunks`` evenly spaced chunks from each.

    These limits bound the data collected to the driver. With no labels, the network scores every document 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows, id_col, text_col)
    chunked = expand_struct(
        sample,
        map_text_batches(
            "text",
            "chunks array<short>",
            partial(_build_training_chunks, most=max_chunks),
        ),
    )
    table = chunked.drop("text").toArrow().sort_by("id")
    chunks = table["chunks"].combine_chunks()
    counts = chunks.value_lengths().to_numpy() // CHUNK_BYTES
    return train_network(
        chunks.flatten().to_numpy().reshape(-1, CHUNK_BYTES),
        counts,
        np.asarray(table["label"]),
        steps,
    )


def classify_quality(
    docs: DataFrame, network: ByteNetwork, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column with the probability that each document is high quality.

    The score depends only on the text, which is never truncated. Null text is scored as empty text, i.e. a single
    chunk of padding. Duplicate rows get the same score.
    """
    score = map_text_batches(
        text_col,
        "score double",
        lambda texts: {"score": predict_probabilities(network, texts)},
    )
    return expand_struct(docs, score)
