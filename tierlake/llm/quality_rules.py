"""Document quality rules: two fixed thresholds, followed by boosted trees over text statistics.

Monotonic constraints ensure that more symbols, capitals, exclamation marks or repetition never raise a document's
score. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierlake.llm.arrays import (
    range_coverage_mask,
    find_run_starts,
    segment_sums,
    window_hashes,
    hash_with_group,
)
from tierlake.llm.frames import (
    Columns,
    map_text_batches,
    sample_labelled_docs,
    packed,
    expand_struct,
)
from tierlake.llm.texts import NON_SPACE, TextBatch, byte_class
from tierlake.llm.trees import Forest, fit_forest, sigmoid

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_SCORE = 0.5

# Constraint on the score as each feature increases: 1 is non-decreasing, -1 non-increasing, 0 unconstrained.
MONOTONIC_CONSTRAINTS = {
    "log_words": 0,
    "word_length": 0,
    "log_words_per_line": 0,
    "stops_per_word": 0,
    "digit_share": 0,
    "distinct_word_share": 0,
    "letter_share": 1,
    "capital_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "echoed_word_share": -1,
}

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULT_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    + ", base_failed boolean, kept boolean, score double"
)

# Matches the leading byte of every non-whitespace UTF-8 character.
_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_LETTER = byte_class(rb"[A-Za-z\xC0-\xFF]")
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_STOP = byte_class(rb"[.?]")
_EXCLAMATION = byte_class(rb"!")
_NON_NEWLINE = byte_class(rb"[^\n]")


def _group_equal_hashes(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order that groups equal hashes within each text, and each group's start in that order."""
    keys = hash_with_group(hashes, text_idx)
    order = np.argsort(keys)
    return order, find_run_starts(keys[order])


def _count_distinct_per_text(
    hashes: np.ndarray, text_idx: np.ndarray, texts: int
) -> np.ndarray:
    order, run_starts = _group_equal_hashes(hashes, text_idx)
    return np.bincount(text_idx[order[run_starts]], minlength=texts)


def _repeated_window_mask(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(text_idx[: len(windows)] == text_idx[REPEAT_WINDOW - 1 :])
    order, run_starts = _group_equal_hashes(windows[starts], text_idx[starts])
    run_sizes = np.diff(run_starts, append=len(order))
    repeated_starts = starts[order[np.repeat(run_sizes > 1, run_sizes)]]
    return range_coverage_mask(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(hashes)
    )


def _compute_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.split(NON_SPACE)
    hashes, text_idx = words.hashes(), words.owners()
    is_consecutive_dup = np.ones(len(words), bool)
    is_consecutive_dup[find_run_starts(hashes, text_idx)] = False
    n_repeat_words = segment_sums(
        _repeated_window_mask(hashes, text_idx), words.offsets
    )

    lines = texts.split(_NON_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_lines = segment_sums(has_words, lines.offsets)
    n_dup_lines = n_lines - _count_distinct_per_text(
        lines.hashes()[has_words], lines.owners()[has_words], len(texts)
    )

    word_chars = texts.count(_WORD_CHARACTER)
    n_symbols = texts.count(_SYMBOL)
    per_word, per_char, per_line = (
        1 / np.maximum(count, 1) for count in (words.counts, word_chars, n_lines)
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(words.counts),
        "word_length": word_chars * per_word,
        "log_words_per_line": np.log1p(words.counts * per_line),
        "stops_per_word": texts.count(_STOP) * per_word,
        "digit_share": texts.count(_DIGIT) * per_char,
        "distinct_word_share": _count_distinct_per_text(hashes, text_idx, len(texts))
        * per_word,
        "letter_share": texts.count(_LETTER) * per_char,
        "capital_share": texts.count(_CAPITAL) * per_char,
        "symbols_per_word": n_symbols * per_word,
        "exclamations_per_word": texts.count(_EXCLAMATION) * per_word,
        "dup_line_share": n_dup_lines * per_line,
        "repeat_word_share": n_repeat_words * per_word,
        "echoed_word_share": segment_sums(is_consecutive_dup, words.offsets) * per_word,
    }


def _build_feature_matrix(statistics: Columns | pa.Table) -> np.ndarray:
    return np.column_stack(
        [np.asarray(statistics[name]) for name in MONOTONIC_CONSTRAINTS]
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Forest:
    """Fit the trees on up to ``max_rows`` labelled documents, collecting only their statistics to the driver.

    Label 1 means high quality. With no labels, the model accepts every document.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows, id_col, text_col)
    statistics = map_text_batches(
        "text",
        ", ".join(f"{name} double" for name in MONOTONIC_CONSTRAINTS),
        _compute_statistics,
    )
    table = expand_struct(sample, statistics).drop("text").toArrow().sort_by("id")
    return fit_forest(
        _build_feature_matrix(table),
        np.asarray(table["label"]),
        list(MONOTONIC_CONSTRAINTS.values()),
        min_gain=4.0,
    )


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics, a quality score and pass/fail flags to every row.

    Words are split on ASCII whitespace. The following columns are added, replacing any of the same name:

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the count of ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: the text has fewer than 20 words, or over 30% of them are in repeated 8-grams.
    - ``score``: the predicted probability that the document is high quality.
    - ``kept``: not ``base_failed``, and ``score`` is at least ``min_score``.

    Null text is treated as empty, so all its counts are zero and ``kept`` is false. Duplicate rows get the same
    result, and long texts are not truncated. Lines and 8-grams are compared by 64-bit hashes.
    """

    def score_batch(texts: TextBatch) -> Columns:
        statistics = _compute_statistics(texts)
        n_words = statistics["n_words"]
        score = sigmoid(forest.log_odds(_build_feature_matrix(statistics)))
        failed = (n_words < MIN_WORDS) | (
            100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return statistics | {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }

    return expand_struct(docs, map_text_batches(text_col, _RESULT_SCHEMA, score_batch))


def drop_low_quality(
    docs: DataFrame,
    forest: Forest,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns unchanged."""
    return (
        apply_quality_rules(packed(docs, text=text_col), forest, min_score)
        .filter("kept")
        .select("row.*")
    )
