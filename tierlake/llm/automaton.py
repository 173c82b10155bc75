"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each task builds only the states reachable from its own texts. Token 0 marks both the end of one text and the
start of the next.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tierlake.llm.arrays import GOLDEN_RATIO, mix64, sizes_to_offsets

END = 0
ROOT, START = 0, 1
# Pseudocount added to every unigram, including out-of-vocabulary tokens.
SMOOTHING_COUNT = 0.1
# A context with count c reserves BACKOFF_SCALE * c ** BACKOFF_POWER counts for the lower-order context. This
# is Witten-Bell smoothing, using Heaps' law to estimate the number of distinct continuations.
BACKOFF_SCALE, BACKOFF_POWER = 5.0, 0.75

_LANE_SIZE = 256


@dataclass(frozen=True)
class NgramTrie:
    """A trie of the n-grams in a token stream, with nodes sorted by length and then by (``context``, last ``word``).

    Node 0 is the empty n-gram, and node w + 1 is word w. ``suffix`` links to the n-gram without its first word.
    ``key`` identifies an n-gram across streams, and ``count`` is its weighted occurrence count. Nodes of length n
    start at ``levels[n]``. ``stream`` holds the tokens encoded as word IDs.
    """

    stream: np.ndarray
    levels: np.ndarray
    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    key: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, token_hashes: np.ndarray, weights: np.ndarray, order: int) -> NgramTrie:
        """Build a trie from the token hashes of complete texts. N-grams never cross text boundaries."""
        word_keys, stream = np.unique(token_hashes, return_inverse=True)
        stream = stream.astype(np.int32)
        word_ids = np.arange(len(word_keys), dtype=np.int32)
        root = np.zeros(1, np.int32)
        levels = [
            (root, root, root, np.zeros(1, np.uint64), np.zeros(1)),
            (
                np.zeros_like(word_ids),
                word_ids,
                np.zeros_like(word_ids),
                word_keys,
                np.bincount(stream, weights),
            ),
        ]
        # The stream ends with END, so np.roll also places a start-of-text marker before the first token.
        nodes, level_start, keys = stream, 1, word_keys
        for length in range(2, order + 1):
            prev_nodes = np.roll(nodes, 1)
            indices = np.flatnonzero(
                (prev_nodes >= 0) & ((length == 2) | (np.roll(stream, 1) != END))
            )
            pairs, inverse = np.unique(
                prev_nodes[indices].astype(np.int64) << 32 | stream[indices],
                return_inverse=True,
            )
            context = (pairs >> 32).astype(np.int32)
            word = pairs.astype(np.int32)
            suffix = np.empty_like(word)
            suffix[inverse] = nodes[indices]
            next_start = level_start + len(keys)
            keys = mix64((keys[context] + 1) * GOLDEN_RATIO + word_keys[word])
            counts = np.bincount(inverse, weights[indices])
            levels.append(
                (level_start + context, word, level_start + suffix, keys, counts)
            )
            nodes = np.full_like(stream, -1)
            level_start = next_start
            nodes[indices] = inverse
        return cls(
            stream,
            sizes_to_offsets([len(level[0]) for level in levels]),
            *map(np.concatenate, zip(*levels)),
        )


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with a state per context, an arc per observed next word, and a failure arc for all other words.

    Arcs are sorted by ``state << 32 | word``. Weights are base-10 logarithms. The root has an arc for every word.
    """

    order: int
    start: int
    arcs: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def of(
        cls, trie: NgramTrie, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> BackoffAutomaton:
        """Build the automaton from the training corpus's per-node counts, total token count and vocabulary size."""
        backoff = 1 / (1 + counts ** (1 - BACKOFF_POWER) / BACKOFF_SCALE)
        probs = (counts + SMOOTHING_COUNT) / (
            num_tokens + SMOOTHING_COUNT * (vocab_size + 1)
        )
        for level in (slice(*bounds) for bounds in pairwise(trie.levels[2:])):
            context = trie.context[level]
            mle_probs = counts[level] / np.maximum(counts[context], 1)
            probs[level] = mle_probs + backoff[context] * (
                probs[trie.suffix[level]] - mle_probs
            )

        has_arc = counts > 0
        has_arc[: trie.levels[2]] = True
        nodes = np.flatnonzero(has_arc)[1:]
        targets = np.where(nodes < trie.levels[-2], nodes, trie.suffix[nodes])
        targets[trie.word[nodes] == END] = start = (
            START if len(trie.levels) > 3 else ROOT
        )
        arcs = trie.context[nodes].astype(np.int64) << 32 | trie.word[nodes]
        return cls(
            len(trie.levels) - 2,
            start,
            arcs,
            np.log10(probs[nodes]),
            targets,
            np.log10(backoff),
            trie.suffix,
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, returning the next states and the accumulated arc weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current_states = states[pending]
            arc_keys = current_states << 32 | words[pending]
            arc_idx = np.searchsorted(self.arcs, arc_keys, "right") - 1
            needs_backoff = self.arcs[arc_idx] != arc_keys
            weights[pending] += np.where(
                needs_backoff,
                self.failure_weight[current_states],
                self.arc_weight[arc_idx],
            )
            states[pending] = np.where(
                needs_backoff,
                self.failure_target[current_states],
                self.arc_target[arc_idx],
            )
            pending = pending[needs_backoff]
        return states, weights

    def read(self, stream: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token in a single left-to-right traversal.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane warms up on those to recover the previous lane's final state.
        """
        num_lanes = -(-len(stream) // _LANE_SIZE)
        warmup_steps = self.order - 1
        padded = np.pad(
            stream,
            (warmup_steps, num_lanes * _LANE_SIZE - len(stream)),
            constant_values=END,
        )
        states = np.full(num_lanes, self.start)
        weights = np.empty((warmup_steps + _LANE_SIZE, num_lanes))
        for position in range(warmup_steps + _LANE_SIZE):
            states, weights[position] = self.step(
                states, padded[position::_LANE_SIZE][:num_lanes]
            )
        return weights[warmup_steps:].T.ravel()[: len(stream)]
