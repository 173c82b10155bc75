"""Toxic passage detection using maximal-scoring segments.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document. Stems are also scored,
to cover unseen forms of an insult. One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean
text, segment scores follow an extreme value distribution (Karlin and Altschul, 1990), which gives a segment's
significance for the length of its text. Short passages are therefore detected in long documents, and document
length alone does not cause false positives. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tierlake.llm.arrays import (
    HashSet,
    to_list_array,
    expand_list_indices,
    mix64,
    find_run_starts,
    window_hashes,
    hash_with_group,
)
from tierlake.llm.frames import (
    Columns,
    map_text_batches,
    sample_labelled_docs,
    expand_struct,
)
from tierlake.llm.texts import ALPHANUMERIC, Spans, TextBatch, iter_text_batches
from tierlake.llm.trees import sigmoid
from tierlake.session import materialize

SIGNIFICANCE_LEVEL = 0.05
# Expected fraction of terms that are toxicity markers, and the Dirichlet prior on their (clean, toxic) counts.
MARKER_SHARE = 0.003
MARKER_PRIOR = np.array([0.5, 10.0])
MIN_CONFIDENCE = 0.9
# Lengths in bytes of the word prefixes used as stems.
STEM_BYTES = range(4, 9)

_NUM_FOLDS = 5
# A frequent term that is only slightly more common in toxic text reflects topic or language, not toxicity.
_MIN_LOG_ODDS = 3.0
# Minimum penalty for a non-marker word, so that passages do not extend beyond the toxic content.
_MIN_PENALTY = 0.01
# Prior on the calibration intercept and coefficients: a text with no evidence of toxicity is assumed clean.
_PRIOR_CURVE = np.array([-3.5, 0.5, 1.5, 0.0])
_PRIOR_PRECISION = 0.2
# Maximum number of top-scoring segments collected per training document for calibration.
_CALIBRATION_SEGMENTS = 32


def find_maximal_segments(
    positions: Sequence[int], start_sums: Sequence[float], end_sums: Sequence[float]
) -> list[tuple]:
    """Find all maximal-scoring segments in linear time, as (first position, last position, score) tuples.

    Takes the positions with a positive score and the cumulative score just before and after each one.
    """
    stack: list[tuple] = []
    for last, start_sum, end_sum in zip(positions, start_sums, end_sums, strict=True):
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            first, _, start_sum, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, start_sum, end_sum, prev_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _words(texts: TextBatch) -> Spans:
    return texts.lower().split(ALPHANUMERIC)


def _iter_term_hashes(words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashes) for whole words, then for each stem length. Stems and words hash differently."""
    yield np.arange(len(words)), words.hashes()
    for stem_length in STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts > stem_length)
        starts = words.starts[word_idx]
        offsets = np.searchsorted(word_idx, words.offsets)
        yield word_idx, ~replace(
            words, starts=starts, ends=starts + stem_length, offsets=offsets
        ).hashes()


def _log_beta(counts: np.ndarray) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(counts).sum(axis=-1) - log_gamma(counts.sum(axis=-1))


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxicity marker terms, with a negative default (``ordinary``) for all other words."""

    terms: HashSet
    log_odds: np.ndarray
    ordinary: float

    @classmethod
    def of(cls, terms: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
        """Build a lexicon from sorted term hashes, their (clean, toxic) counts, and the totals over all terms.

        A term is kept if its counts are far more likely under the marker Dirichlet prior than under the class
        base rates. Its log-odds are computed from the posterior mean.
        """
        base_rates = (totals + 1) / (totals.sum() + 2)
        posterior = counts + MARKER_PRIOR
        log_bayes_factor = (
            _log_beta(posterior) - _log_beta(MARKER_PRIOR) - counts @ np.log(base_rates)
        )
        confidence = sigmoid(log_bayes_factor + np.log(MARKER_SHARE))
        expected = base_rates + confidence[:, None] * (
            posterior / posterior.sum(axis=1, keepdims=True) - base_rates
        )
        log_odds = np.log(expected / base_rates) @ [-1, 1]
        is_marker = (confidence > MIN_CONFIDENCE) & (log_odds > _MIN_LOG_ODDS)
        default_log_odds = np.log1p(-counts[is_marker].sum(axis=0) / (totals + 1)) @ [
            -1,
            1,
        ]
        return cls(
            HashSet(terms[is_marker]),
            log_odds[is_marker],
            min(default_log_odds, -_MIN_PENALTY),
        )

    def segments(
        self, words: Spans
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return maximal segments as (text index, first word, last word, score), using each word's top term score."""
        word_scores = np.zeros(len(words))
        for word_idx, hashes in _iter_term_hashes(words):
            matched, term_idx = self.terms.find(hashes)
            np.maximum.at(word_scores, word_idx[matched], self.log_odds[term_idx])
        hits = np.flatnonzero(word_scores)
        text_idx = np.searchsorted(words.offsets, hits, "right") - 1
        rows = []
        for start, end in pairwise([*find_run_starts(text_idx), len(hits)]):
            positions = hits[start:end]
            hit_scores = word_scores[hits[start:end]]
            end_sums = np.cumsum(hit_scores) + self.ordinary * (
                positions - positions[0] - np.arange(end - start)
            )
            segments = find_maximal_segments(
                positions.tolist(), (end_sums - hit_scores).tolist(), end_sums.tolist()
            )
            rows += [(text_idx[start], *segment) for segment in segments]
        *indices, scores = np.array(rows).reshape(-1, 4).T
        return *np.array(indices, np.int64), scores


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution: a clean text of n words averages ``rate * n * exp(-decay * s)`` segments scoring above s."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log of the expected segment count. Its maximum in a clean text is standard Gumbel."""
        return self.decay * scores - np.log(self.rate * n_words)

    def evidence(
        self, text_idx: np.ndarray, scores: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Build calibration features for each text from its segments with positive ``surprise``.

        The columns are an intercept and the log1p of total surprise, total score, and score per 100 words.
        """
        surprise = np.maximum(self.surprise(scores, n_words[text_idx]), 0)
        surprise_sum, score_sum = (
            np.bincount(text_idx, values, len(n_words))
            for values in (surprise, scores * (surprise > 0))
        )
        density = 100 * score_sum / np.maximum(n_words, 1)
        return np.column_stack(
            [np.ones(len(n_words)), *np.log1p([surprise_sum, score_sum, density])]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the distribution of segment scores in clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    curve: np.ndarray


def _compute_minhashes(texts: TextBatch) -> Columns:
    """Compute the MinHash of each text's word trigrams. Near duplicates usually have the same value."""
    words = _words(texts)
    text_idx = words.owners()
    minhashes = np.full(len(texts), 2**64 - 1, np.uint64)
    trigram_starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    np.minimum.at(
        minhashes,
        text_idx[trigram_starts],
        mix64(window_hashes(words.hashes(), 3)[trigram_starts]),
    )
    return {"sketch": pa.array(minhashes.view(np.int64), mask=words.counts < 3)}


def _extract_distinct_terms(texts: TextBatch) -> Columns:
    """Extract term hashes from each text's distinct words. A stem appears once per distinct word form."""
    words = _words(texts)
    text_idx = words.owners()
    is_first = np.zeros(len(words), bool)
    is_first[
        np.unique(hash_with_group(words.hashes(), text_idx), return_index=True)[1]
    ] = True
    word_idx, terms = map(np.concatenate, zip(*_iter_term_hashes(words), strict=True))
    order = np.argsort(word_idx, kind="stable")
    selected_idx = order[is_first[word_idx[order]]]
    return {
        "terms": to_list_array(
            terms[selected_idx].view(np.int64),
            text_idx[word_idx[selected_idx]],
            len(texts),
        )
    }


def _count_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the most frequent terms in toxic documents, their counts by (term, fold, label), and all-term totals."""
    terms = map_text_batches("text", "terms array<long>", _extract_distinct_terms)[
        "terms"
    ]
    occurrences = sample.select(
        (2 * col("fold") + col("label")).alias("cell"), explode(terms).alias("term")
    )
    count_cols = [f"cell_{i}" for i in range(2 * _NUM_FOLDS)]
    counts_df = occurrences.groupBy("term").agg(
        *[count_if(col("cell") == i).alias(name) for i, name in enumerate(count_cols)]
    )
    counts_df, toxic_count = materialize(counts_df, "toxicity_terms"), sum(
        map(col, count_cols[1::2])
    )
    totals = [total or 0 for total in counts_df.agg(*map(F.sum, count_cols)).first()]
    top_terms = (
        counts_df.filter(toxic_count > 1)
        .orderBy(toxic_count.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    hashes = np.asarray(top_terms["term"]).view(np.uint64)
    counts = np.column_stack([top_terms[name] for name in count_cols])
    order = np.argsort(hashes)
    return (
        hashes[order],
        counts[order].reshape(-1, _NUM_FOLDS, 2),
        np.reshape(totals, (_NUM_FOLDS, 2)),
    )


def _score_out_of_fold_segments(
    sample: DataFrame, lexicons: Sequence[Lexicon]
) -> pa.Table:
    """Return each document's label, word count and top segment scores, using the lexicon fitted on the other folds."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                holdout = batch.filter(np.asarray(batch["fold"]) == fold)
                for rows, texts in iter_text_batches(holdout["text"]):
                    words = _words(texts)
                    text_idx, _, _, scores = lexicon.segments(words)
                    columns = [
                        holdout["id"][rows],
                        holdout["label"][rows],
                        words.counts,
                        to_list_array(scores, text_idx, len(texts)),
                    ]
                    yield pa.record_batch(columns, ["id", "label", "n_words", "scores"])

    scored = sample.mapInArrow(
        find_segments, "id long, label int, n_words long, scores array<double>"
    )
    top_scores = F.slice(sort_array("scores", asc=False), 1, _CALIBRATION_SEGMENTS)
    return scored.withColumn("scores", top_scores).toArrow().sort_by("id")


def _fit_calibration_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps and a Gaussian prior with mean ``_PRIOR_CURVE``."""
    coefs = _PRIOR_CURVE.copy()
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_PRECISION * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probs) + _PRIOR_PRECISION * (_PRIOR_CURVE - coefs),
        )
        coefs += step / max(1, np.abs(step).max())
    return coefs


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit on up to ``max_rows`` labelled documents, using the ``max_terms`` most frequent terms in the toxic ones.

    Words are counted once per document and near duplicates are removed, so repetition cannot make a word toxic.
    A stem is counted once per distinct word form in a document. The null distribution and calibration curve are
    fitted on out-of-fold scores. A model trained without toxic labels flags nothing as toxic.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, max_rows, id_col, text_col
    ).withColumn("id", xxhash64("id"))
    with_minhash = expand_struct(
        sample, map_text_batches("text", "sketch long", _compute_minhashes)
    )
    duplicate_groups = with_minhash.groupBy(
        coalesce("sketch", "id").alias("sketch"), "label"
    )
    deduplicated = duplicate_groups.agg(F.min(struct("id", "text")).alias("document"))
    fold = pmod(F.hash("sketch"), lit(_NUM_FOLDS)).alias("fold")
    sample = materialize(
        deduplicated.select("document.*", "label", fold), "toxicity_sample"
    )

    terms, counts, totals = _count_terms(sample, max_terms)
    all_counts = counts.sum(axis=1)
    all_totals = totals.sum(axis=0)
    lexicons = [
        Lexicon.of(terms, all_counts - counts[:, fold], all_totals - totals[fold])
        for fold in range(_NUM_FOLDS)
    ]
    scored = _score_out_of_fold_segments(sample, lexicons)

    is_toxic = np.asarray(scored["label"])
    n_words = np.asarray(scored["n_words"])
    score_lists = scored["scores"].combine_chunks()
    text_idx = expand_list_indices(score_lists.value_lengths().to_numpy())[0]
    scores = score_lists.flatten().to_numpy()
    clean_scores = np.append(scores[is_toxic[text_idx] == 0], 1.0)
    null_distribution = ExtremeValueLaw(
        len(clean_scores) / (n_words[is_toxic == 0].sum() + 1), 1 / clean_scores.mean()
    )
    coefs = _fit_calibration_curve(
        null_distribution.evidence(text_idx, scores, n_words), is_toxic
    )
    return ToxicityModel(
        Lexicon.of(terms, all_counts, all_totals), null_distribution, coefs
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = SIGNIFICANCE_LEVEL,
    text_col: str = "text",
) -> DataFrame:
    """Add each row's toxicity probability as ``score`` and its toxic passages as ``passages``.

    A passage is (start, end, log_odds, p_value), where start and end are UTF-8 byte offsets. The p-value is the
    probability of a segment scoring at least as high in a clean text of the same length. Only passages with a
    p-value below ``significance`` are included. Existing columns with either name are overwritten. Only the text
    column is read, without truncation. Null and empty texts get no passages and the baseline score. Duplicate
    rows get identical scores.
    """

    def score_batch(texts: TextBatch) -> Columns:
        words = _words(texts)
        text_idx, first, last, scores = model.lexicon.segments(words)
        p_value = -np.expm1(
            -np.exp(-model.law.surprise(scores, words.counts[text_idx]))
        )
        passages = {
            "start": words.starts[first],
            "end": words.ends[last],
            "log_odds": scores,
            "p_value": p_value,
        }
        significant = p_value < significance
        return {
            "score": sigmoid(
                model.law.evidence(text_idx, scores, words.counts) @ model.curve
            ),
            "passages": to_list_array(
                pa.record_batch(passages).to_struct_array().filter(significant),
                text_idx[significant],
                len(texts),
            ),
        }

    schema = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
    return expand_struct(docs, map_text_batches(text_col, schema, score_batch))
