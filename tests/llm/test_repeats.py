"""Tests for suffix array construction and repeated passage removal against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tierlake.llm.queries import repeated_passages
from tierlake.llm.repeats import drop_repeated_passages, remove_repeats
from tierlake.llm.suffix_array import build_suffix_array
from tierlake.llm.tables import read_table
from tierlake.llm.texts import SLICE_BYTES


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return results


def reference_passage_ranges(rows: list[tuple], size: int) -> list[tuple]:
    """Return each row's byte ranges for the maximal runs of words covered by repeated n-grams of ``size`` words."""
    texts = [tuple(split_words(text)) for _, text in rows]
    counts = Counter(
        hash(words[start : start + size])
        for words in texts
        for start in range(len(words) - size + 1)
    )
    results = []
    for (_, text), words in zip(rows, texts):
        mask, spans = bytearray(len(words)), [
            word.span() for word in re.finditer(rb"\S+", (text or "").encode())
        ]
        for start in range(len(words) - size + 1):
            if counts[hash(words[start : start + size])] > 1:
                mask[start : start + size] = b"x" * size
        results.append(
            tuple(
                (spans[run.start()][0], spans[run.end() - 1][1])
                for run in re.finditer(b"x+", mask)
            )
        )
    return results


def generate_small_vocab_rows(seed: int) -> list[tuple]:
    """Generate heavily overlapping texts with a small vocabulary and irregular whitespace."""
    rng = random.Random(seed)
    vocab = ["a", "né", "a-longer-word"]
    separators = [" "] * 6 + ["\n", " \t"]
    texts = [
        "".join(
            rng.choice(vocab) + rng.choice(separators)
            for _ in range(rng.randint(3, 60))
        )
        for _ in range(40)
    ]
    return with_edge_case_rows(
        [*texts, "x " * 7, "y " * 8, "from " + "p q r " * 30 + "to"]
    )


def test_suffix_array_matches_naive_sort():
    rng = random.Random(1)
    short = [
        "".join(letters) for size in range(8) for letters in product("abc", repeat=size)
    ]
    periodic = [
        "".join(rng.choices(["ab", "aab", "b", "abab"], k=80)) for _ in range(200)
    ]
    for text in [*short, *periodic, "a" * 500, generate_text(1, 400).encode()]:
        assert build_suffix_array(text) == sorted(
            range(len(text)), key=lambda start: text[start:]
        )


@pytest.mark.parametrize(("length", "max_bucket"), [(1, 1024), (13, 1024), (13, 6)])
def test_finds_partial_overlaps_in_sorted_and_split_buckets(spark, length, max_bucket):
    rng = random.Random(length)
    rows = with_edge_case_rows(
        "".join(rng.choices("ab", k=rng.randint(5, 90))) for _ in range(40)
    )
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), length, max_bucket=max_bucket
    )
    assert collect_row_counts(result, "doc_id", "removed", "kept") == Counter(
        reference_remove_repeats(rows, length)
    )


def test_applies_minimum_repeat_length_including_periodic_and_long_texts(spark):
    passage = random.Random(1).randbytes(1000).hex()
    long_text = random.Random(2).randbytes(SLICE_BYTES // 2 + 2000).hex()
    shared = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{passage[500:899]}>",
        f"({passage[500:899]})",
    ]
    halves = [passage[1000:1300], passage[1300:1600], passage[1000:1600]]
    periodic = ["z" * 400, "y" * 401, "start" + "abc" * 900 + "end"]
    rows = with_edge_case_rows(
        [
            generate_text(0, 200),
            *shared,
            *halves,
            *periodic,
            long_text,
            long_text[SLICE_BYTES - 90 : SLICE_BYTES + 500],
        ]
    )
    result = remove_repeats(documents(spark, rows))
    assert collect_row_counts(result, "doc_id", "removed", "kept") == Counter(
        reference_remove_repeats(rows, 400)
    )


def test_keeps_utf8_valid_and_drops_emptied_documents(spark):
    rows = [
        (1, "one é0123456789ä"),
        (2, "two ĩ0123456789ö"),
        (3, " 0123456789 "),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(-1)
    )
    result = drop_repeated_passages(docs, 10, "n_chars")
    assert result.dtypes == docs.dtypes
    expected = [
        (1, "one ", 4, "mine"),
        (2, "two ", 4, "mine"),
        (4, None, -1, "mine"),
        (5, "", -1, "mine"),
    ]
    assert collect_row_counts(result, "doc_id", "text", "n_chars", "kept") == Counter(
        expected
    )


@pytest.mark.parametrize(("words", "max_bucket"), [(1, 1024), (7, 1024), (7, 12)])
def test_detects_word_and_byte_repeats_on_original_input(
    spark, monkeypatch, words, max_bucket
):
    monkeypatch.setattr("tierlake.llm.repeats.MAX_BUCKET", max_bucket)
    rows = generate_small_vocab_rows(words)
    expected = []
    byte_repeats = reference_remove_repeats(rows, 60)
    word_repeats = reference_passage_ranges(rows, words)
    for (doc_id, text), (_, byte_spans, _), passage_spans in zip(
        rows, byte_repeats, word_repeats
    ):
        removed = {
            offset for span in byte_spans + passage_spans for offset in range(*span)
        }
        remaining = bytes(
            0xFF if offset in removed else byte
            for offset, byte in enumerate((text or "").encode())
        )
        remaining = remaining.decode(errors="ignore") if removed else text
        if not removed or split_words(remaining):
            expected.append((doc_id, remaining))
    result = drop_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), 60, words=words
    )
    assert collect_row_counts(result, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize("max_bucket", [1024, 12])
def test_marks_exact_passage_ranges_without_affecting_removal(spark, max_bucket):
    rows = generate_small_vocab_rows(7)
    expected = [
        (*row, passages)
        for row, passages in zip(
            reference_remove_repeats(rows, 60), reference_passage_ranges(rows, 7)
        )
    ]
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)),
        60,
        max_bucket=max_bucket,
        mark_words=7,
    )
    assert collect_row_counts(
        result, "doc_id", "removed", "kept", "passages"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_report_hashes_remaining_text(spark, small_data):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining) in zip(
            rows, reference_remove_repeats(rows, 400)
        )
    ]
    passage_bytes = [
        sum(end - start for start, end in passages)
        for passages in reference_passage_ranges(rows, 50)
    ]
    expected = [(*row, size) for row, size in zip(expected, passage_bytes)]
    assert collect_row_counts(repeated_passages(spark, small_data), "*") == Counter(
        expected
    )


def test_report_counts_50_word_passages_below_removal_threshold(spark, tmp_path):
    words_50, words_49 = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in [("é", 50), ("b", 49)]
    )
    texts = [
        f"one {words_50} two",
        words_50.replace(" ", "\n"),
        f"three {words_49} four",
        f"five {words_49} six",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    size = len(words_50.encode())
    expected = [(0, 0, size), (1, 0, size), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    report = repeated_passages(spark, str(tmp_path))
    assert collect_row_counts(
        report, "doc_id", "n_removed", "n_passage_bytes"
    ) == Counter(expected)
