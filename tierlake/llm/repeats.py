"""Exact substring deduplication across a corpus, using suffix arrays over small independent buckets.

A *window* is any ``length`` consecutive *symbols* of a text, where symbols are bytes or word hashes. Its *anchor*
is its minimizer: the fixed-length substring with the smallest hash. Identical windows have the same anchor, so they
land in the same bucket. Consecutive windows sharing an anchor form a *chunk* (``piece`` in column names). Chunks are
the unit of shuffling, initially as fingerprints without symbols. Byte and word windows share all scans and shuffles.

Duplicate chunks are reduced to one representative flagged as repeated. When distinct chunks share an anchor, their
symbols are fetched and their suffixes sorted, making identical windows adjacent. Skewed (``crowded``) anchors with
too many chunks for one bucket are partitioned by full window instead. None of these paths skips a window.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    isnull,
    lit,
    md5,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tierlake.functions.columns import evaluate_once
from tierlake.llm.arrays import (
    range_coverage_mask,
    expand_list_indices,
    sizes_to_offsets,
    find_run_starts,
)
from tierlake.llm.frames import document_join_key, unique_column_name
from tierlake.llm.suffix_array import build_suffix_array
from tierlake.llm.texts import NON_SPACE, SLICE_BYTES, TextBatch, iter_text_batches
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.session import materialize, get_shuffle_partitions

MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
# Maximum number of chunks that a task combines into one suffix array.
MAX_BUCKET = 1024

_ROLLING_HASH_BASE = 0x9E3779B5
_ANCHOR_SYMBOL, _END_SYMBOL = 256, 257
_CHUNK_FIELDS = ["of_words", "anchor", "start", "windows", "lead"]
_RANGES_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowKind:
    """Window definition: ``length`` bytes, or ``length`` words separated by any whitespace."""

    length: int
    of_words: bool = False

    def __post_init__(self):
        if self.length < 1:
            raise ValueError(
                f"{'words' if self.of_words else 'length'} must be at least 1"
            )

    @property
    def anchor_length(self) -> int:
        """Anchor size in symbols. Longer anchors mean more chunks to shuffle; shorter ones, more symbols to sort."""
        return self.length - (2 * self.length if self.of_words else self.length) // 3

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype(np.uint64 if self.of_words else np.uint8)

    def symbols(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all texts and the per-text offsets."""
        if not self.of_words:
            return texts.codes, texts.offsets
        words = texts.split(NON_SPACE)
        return words.hashes(), words.offsets


def _keyed_schema(df: DataFrame, fields: str) -> StructType:
    return StructType([df.schema["key"], *StructType.fromDDL(fields)])


class _TextChunker:
    """Splits texts into chunks. Anchors are selected by minimum rolling hash, breaking ties by leftmost position."""

    def __init__(self, kind: _WindowKind):
        self.kind = kind
        self.length = kind.length
        self.anchor_length = kind.anchor_length
        self._powers, self._inverse_powers = (
            np.cumprod(
                np.full(SLICE_BYTES + kind.length, base, np.uint32), dtype=np.uint32
            )
            for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 2**32))
        )

    def _anchors(self, codes: np.ndarray) -> np.ndarray:
        """Return the anchor start position for each window in a bounded slice of symbols."""
        prefix = np.zeros(len(codes) + 1, np.uint32)
        np.cumsum(codes.astype(np.uint32) * self._powers[: len(codes)], out=prefix[1:])
        hashes = prefix[self.anchor_length :] - prefix[: -self.anchor_length]
        hashes *= self._inverse_powers[: len(hashes)]
        minima = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
        width = 1
        n_candidates = self.length - self.anchor_length + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & 0xFFFFFFFF

    def cut(self, texts: TextBatch) -> Iterator[dict[str, np.ndarray]]:
        """Yield batches of chunks, merging consecutive duplicates (as in periodic text) into one flagged as repeated."""
        codes, offsets = self.kind.symbols(texts)
        data = codes.tobytes()
        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        for base in range(0, len(codes) - self.length + 1, SLICE_BYTES):
            anchors = self._anchors(codes[base : base + SLICE_BYTES + self.length - 1])
            bounds = np.concatenate(
                [base + find_run_starts(anchors), offsets, start_limits]
            )
            bounds = np.unique(bounds.clip(base, base + len(anchors)))
            row = np.searchsorted(offsets, bounds[:-1], "right") - 1
            within_text = bounds[:-1] < start_limits[row]
            row = row[within_text]
            start = bounds[:-1][within_text]
            n_windows = np.diff(bounds)[within_text]
            chunk_hashes = self._fingerprints(
                data, start, start + n_windows + self.length - 1
            )
            run_starts = find_run_starts(chunk_hashes, row)
            run_sizes = np.diff(run_starts, append=len(chunk_hashes))
            row = row[run_starts]
            start = start[run_starts]
            n_windows = n_windows[run_starts]
            anchor_start = base + anchors[start - base]
            offset = start - offsets[row]
            yield {
                "row": row,
                "of_words": np.full(len(row), self.kind.of_words),
                "anchor": self._fingerprints(
                    data, anchor_start, anchor_start + self.anchor_length
                ),
                "piece": chunk_hashes[run_starts],
                "start": offset,
                "end": offset + run_sizes * n_windows + self.length - 1,
                "windows": n_windows,
                "lead": anchor_start - start,
                "repeats": run_sizes > 1,
            }

    def _fingerprints(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        itemsize = self.kind.symbol_type.itemsize
        ranges = zip(
            (starts * itemsize).tolist(), (ends * itemsize).tolist(), strict=True
        )
        return np.array(
            [xxh3_64_intdigest(data[start:end]) for start, end in ranges], np.uint64
        ).view(np.int64)


def _chunk_texts(texts: DataFrame, kinds: Sequence[_WindowKind]) -> DataFrame:
    """Split texts into chunks. Duplicates within a batch are all flagged ``repeats``; only one keeps its anchor."""
    fields = "of_words boolean, anchor long, piece long, start int, end int, windows int, lead int, repeats boolean"
    schema = _keyed_schema(texts, fields)
    arrow_schema = to_arrow_schema(schema)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunkers = [_TextChunker(kind) for kind in kinds]
        for batch in batches:
            parts = [
                part | {"row": part["row"] + rows.start}
                for rows, text_batch in iter_text_batches(batch["text"])
                for chunker in chunkers
                for part in chunker.cut(text_batch)
            ]
            if not parts:
                continue
            chunks = {
                name: np.concatenate([part[name] for part in parts])
                for name in parts[0]
            }
            order = np.argsort(chunks["piece"], kind="stable")
            run_starts = find_run_starts(
                chunks["piece"][order], chunks["anchor"][order]
            )
            is_duplicate = np.ones(len(order), bool)
            is_duplicate[order[run_starts]] = False
            is_repeated = chunks["repeats"] | is_duplicate
            is_repeated[
                order[run_starts[np.diff(run_starts, append=len(order)) > 1]]
            ] = True
            keys = batch["key"].take(chunks["row"])
            anchors = pa.array(chunks["anchor"], mask=is_duplicate)
            yield pa.record_batch(
                chunks | {"key": keys, "anchor": anchors, "repeats": is_repeated},
                arrow_schema,
            )

    return texts.mapInArrow(chunk_batches, schema)


def _find_candidate_chunks(chunks: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Return the chunks that are duplicates (``repeats``) or need a symbol-level comparison (``compare``)."""
    flagged = chunks.join(
        broadcast_if_small(skewed_anchors.withColumn("crowded", lit(True))),
        "anchor",
        "left",
    )
    flagged = flagged.fillna(False, "crowded")
    # Rows with null or skewed anchors need no co-location, so salt them to keep every bucket within the size limit.
    salt = when(
        isnull("anchor") | col("crowded"), F.hash("key", "start", spark_partition_id())
    )
    flagged = flagged.withColumn("apart", salt)
    by_bucket = Window.partitionBy("anchor", "apart")
    by_chunk = Window.partitionBy("anchor", "apart", "piece")
    candidates = flagged.withColumn("shared", count("*").over(by_bucket) > 1).where(
        "shared OR repeats OR crowded"
    )
    candidates = candidates.withColumns(
        {
            "repeats": col("repeats") | (count("*").over(by_chunk) > 1),
            "is_first": row_number().over(by_chunk.orderBy("key", "start")) == 1,
        }
    )
    needs_comparison = col("crowded") | (
        col("is_first") & ~every("repeats").over(by_bucket)
    )
    return candidates.select(
        "key",
        *_CHUNK_FIELDS,
        "end",
        "repeats",
        "crowded",
        needs_comparison.alias("compare"),
    )


def _fetch_symbols(
    keyed_docs: DataFrame,
    key_col: str,
    text_col: str,
    chunks: DataFrame,
    kinds: Sequence[_WindowKind],
) -> DataFrame:
    """Join the chunks to their documents and add their symbols as ``content``.

    All document columns are passed through so that this join and the final join reuse the same shuffle.
    """
    chunks_col = unique_column_name(keyed_docs, "pieces")
    fields = "of_words boolean, anchor long, start int, windows int, lead int, crowded boolean, content binary"
    schema = _keyed_schema(chunks, fields)
    arrow_schema = to_arrow_schema(schema)

    def fetch_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["document"].field(text_col)):
                chunk_lists = batch["pieces"][rows]
                flat_chunks = pa.RecordBatch.from_struct_array(chunk_lists.flatten())
                text_idx = expand_list_indices(chunk_lists.value_lengths())[0]
                for kind in kinds:
                    kind_mask = (
                        flat_chunks["of_words"].to_numpy(zero_copy_only=False)
                        == kind.of_words
                    )
                    selected = flat_chunks.filter(kind_mask)
                    row = text_idx[kind_mask]
                    codes, offsets = kind.symbols(texts)
                    starts = offsets[row] + selected["start"].to_numpy()
                    ends = starts + selected["windows"].to_numpy() + kind.length - 1
                    content = [
                        codes[start:end].tobytes()
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ]
                    yield pa.record_batch(
                        [batch["key"][rows].take(row), *selected.columns, content],
                        arrow_schema,
                    )

    chunk_list = collect_set(struct(*_CHUNK_FIELDS, "crowded")).alias(chunks_col)
    chunks_per_doc = chunks.groupBy(col("key").alias(key_col)).agg(chunk_list)
    joined = lookup_join(keyed_docs, chunks_per_doc, [key_col], "inner")
    udf_input = joined.select(
        key_col, chunks_col, struct("*").dropFields(key_col, chunks_col)
    ).toDF("key", "pieces", "document")
    return udf_input.mapInArrow(fetch_symbols, schema)


def _find_repeated_windows(
    chunks: Sequence[dict], kind: _WindowKind
) -> Iterator[tuple[int, int, int]]:
    """Yield (chunk index, start, end) for each run of repeated windows among chunks that share an anchor.

    Offsets are relative to the chunk's source text. Every window contains the anchor, so it is collapsed to a single
    placeholder symbol. A sentinel symbol terminates each chunk.
    """
    length = kind.length
    anchor_length = kind.anchor_length
    symbol_type = kind.symbol_type
    symbols, sizes = array("Q"), []
    for chunk in chunks:
        content = np.frombuffer(chunk["content"], symbol_type).tolist()
        anchor_offset = chunk["lead"]
        content[anchor_offset : anchor_offset + anchor_length] = [_ANCHOR_SYMBOL]
        symbols.fromlist([*content, _END_SYMBOL])
        sizes.append(len(content) + 1)
    offsets = sizes_to_offsets(sizes)
    is_window_start = range_coverage_mask(
        offsets[:-1],
        offsets[:-1] + [chunk["windows"] for chunk in chunks],
        len(symbols),
    )

    suffix_array = np.array(build_suffix_array(symbols))
    width = length - anchor_length + 1
    is_repeated = bytearray(len(symbols))
    for left, right in pairwise(suffix_array[is_window_start[suffix_array]].tolist()):
        if symbols[left : left + width] == symbols[right : right + width]:
            is_repeated[left] = is_repeated[right] = 1

    starts, ends = (
        np.flatnonzero(np.diff(np.frombuffer(is_repeated, np.int8), prepend=0))
        .reshape(-1, 2)
        .T
    )
    for chunk_idx, start, end in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends, strict=True
    ):
        shift = chunks[chunk_idx]["start"] - offsets[chunk_idx]
        yield chunk_idx, start + shift, end + shift + length - 1


def _find_spans_by_sorting(
    chunks: DataFrame, kinds: Sequence[_WindowKind]
) -> DataFrame:
    """Find the repeated spans in each anchor bucket with a suffix array, returning (key, of_words, start, end)."""
    schema = _keyed_schema(chunks, "of_words boolean, start int, end int")
    arrow_schema = to_arrow_schema(schema)
    kind_lookup = {kind.of_words: kind for kind in kinds}

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, offsets = batch["pieces"], sizes_to_offsets(
                batch["pieces"].value_lengths()
            )
            spans = [
                (row, offsets[row] + chunk_idx, start, end)
                for row, of_words in enumerate(batch["of_words"].to_pylist())
                for chunk_idx, start, end in _find_repeated_windows(
                    buckets[row].as_py(), kind_lookup[of_words]
                )
            ]
            row, flat_idx, start, end = np.array(spans, np.int64).reshape(-1, 4).T
            keys = buckets.flatten().field("key").take(flat_idx)
            yield pa.record_batch(
                [keys, batch["of_words"].take(row), start, end], arrow_schema
            )

    chunk_list = collect_set(
        struct("key", "start", "windows", "lead", "content")
    ).alias("pieces")
    # Repartition explicitly: sorting costs far more per byte than AQE assumes when it coalesces small partitions.
    buckets = (
        chunks.groupBy("of_words", "anchor")
        .agg(chunk_list)
        .repartition(get_shuffle_partitions(chunks.sparkSession))
    )
    return buckets.mapInArrow(sort_buckets, schema)


def _find_spans_by_splitting(
    chunks: DataFrame, kinds: Sequence[_WindowKind]
) -> DataFrame:
    """Find the repeated spans for skewed anchors by exploding chunks into windows and grouping by window digest."""
    length = coalesce(
        *(when(col("of_words") == kind.of_words, kind.length) for kind in kinds)
    )
    itemsize = coalesce(
        *(
            when(col("of_words") == kind.of_words, kind.symbol_type.itemsize)
            for kind in kinds
        )
    )
    windows = chunks.withColumn("shift", explode(sequence(lit(0), col("windows") - 1)))
    digest = unhex(
        md5(substring("content", col("shift") * itemsize + 1, length * itemsize))
    ).alias("digest")
    windows = windows.select(
        "key", "of_words", (col("start") + col("shift")).alias("start"), digest
    )
    repeated_digests = windows.groupBy("of_words", "digest").count().where("count > 1")
    repeated_windows = lookup_join(
        windows, repeated_digests, ["of_words", "digest"], "left_semi"
    )
    return repeated_windows.select(
        "key", "of_words", "start", (col("start") + length).alias("end")
    )


def _find_repeated_spans(
    keyed_docs: DataFrame,
    key_col: str,
    text_col: str,
    kinds: Sequence[_WindowKind],
    max_bucket: int,
) -> DataFrame:
    """Return possibly overlapping symbol spans (key, of_words, start, end) that cover exactly the repeated windows."""
    chunks = _chunk_texts(
        keyed_docs.select(col(key_col).alias("key"), col(text_col).alias("text")), kinds
    )
    anchor_counts = chunks.dropna(subset="anchor").groupBy("anchor").count()
    skewed_anchors = materialize(
        anchor_counts.where(col("count") > max_bucket).select("anchor"),
        "crowded_anchors",
    )
    candidates = materialize(
        _find_candidate_chunks(chunks, skewed_anchors), "shared_pieces"
    )
    chunks_to_compare = _fetch_symbols(
        keyed_docs, key_col, text_col, candidates.where("compare"), kinds
    )
    spans = candidates.where("repeats").select("key", "of_words", "start", "end")
    if not skewed_anchors.isEmpty():
        spans = spans.union(
            _find_spans_by_splitting(chunks_to_compare.where("crowded"), kinds)
        )
    return spans.union(
        _find_spans_by_sorting(chunks_to_compare.where("NOT crowded"), kinds)
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the ranges and merge any that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _spans_to_byte_ranges(
    texts: TextBatch, spans: pa.Array, of_words: bool
) -> list[list[tuple[int, int]]]:
    """Merge each text's symbol spans of the given kind and convert them to byte ranges."""
    flat_spans = spans.flatten()
    kind_mask = flat_spans.field("of_words").to_numpy(zero_copy_only=False) == of_words
    row = expand_list_indices(spans.value_lengths().fill_null(0))[0][kind_mask]
    ranges = list(
        zip(
            *(
                flat_spans.field(name).to_numpy()[kind_mask].tolist()
                for name in ("start", "end")
            ),
            strict=True,
        )
    )
    bounds = pairwise(np.searchsorted(row, np.arange(len(texts) + 1)).tolist())
    merged = [_merge_ranges(ranges[lo:hi]) for lo, hi in bounds]
    if not (of_words and ranges):
        return merged
    words = texts.split(NON_SPACE)
    return [
        [
            (
                words.starts[first_word + start] - base,
                words.ends[first_word + end - 1] - base,
            )
            for start, end in word_ranges
        ]
        for word_ranges, first_word, base in zip(merged, words.offsets, texts.offsets)
    ]


def _remove_ranges(
    text: bytes, ranges: Sequence[tuple[int, int]], whole_characters: bool
) -> bytes:
    parts = [
        text[before[1] : after[0]]
        for before, after in pairwise([(0, 0), *ranges, (len(text), 0)])
    ]
    return b"".join(
        part.decode(errors="ignore").encode() if whole_characters else part
        for part in parts
    )


def _with_dedup_result(
    docs: DataFrame,
    length: int,
    words: int | None,
    whole_characters: bool,
    max_bucket: int,
    id_col: str,
    text_col: str,
    cut_passages: bool,
) -> tuple[DataFrame, str]:
    """Add a struct column of ``removed`` ranges and ``kept`` bytes, and return the DataFrame and the column name.

    The struct also holds the ``passages`` of repeated words, which are removed only if ``cut_passages`` is set.
    """
    kinds = [_WindowKind(length)] + (
        [] if words is None else [_WindowKind(words, of_words=True)]
    )
    key_col = unique_column_name(docs, "key")
    ranges_col = unique_column_name(docs, "ranges")
    schema = StructType.fromDDL(
        f"removed {_RANGES_TYPE}, kept binary, passages {_RANGES_TYPE}"
    )
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def remove_spans(text_array: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept, passages = [], [], []
        for rows, texts in iter_text_batches(text_array):
            ranges_by_kind = (
                _spans_to_byte_ranges(texts, spans[rows], of_words)
                for of_words in (False, True)
            )
            for text, substring_ranges, passage_ranges in zip(
                texts, *ranges_by_kind, strict=True
            ):
                removed.append(
                    _merge_ranges(substring_ranges + passage_ranges)
                    if cut_passages
                    else substring_ranges
                )
                kept.append(_remove_ranges(text, removed[-1], whole_characters))
                passages.append(passage_ranges)
        return pa.record_batch(
            [removed, kept, passages], arrow_schema
        ).to_struct_array()

    keyed_docs = docs.withColumn(key_col, document_join_key(id_col, text_col))
    spans = _find_repeated_spans(keyed_docs, key_col, text_col, kinds, max_bucket)
    span_list = collect_set(struct("of_words", "start", "end")).alias(ranges_col)
    joined = lookup_join(
        keyed_docs, spans.groupBy(col("key").alias(key_col)).agg(span_list), [key_col]
    )
    return (
        joined.withColumn(
            ranges_col, evaluate_once(remove_spans(text_col, ranges_col))
        ).drop(key_col),
        ranges_col,
    )


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    max_bucket: int = MAX_BUCKET,
    id_col: str = "doc_id",
    text_col: str = "text",
    mark_words: int | None = None,
) -> DataFrame:
    """Return every row with the UTF-8 bytes left after removing repeated ``length``-byte substrings from its text.

    A substring is repeated if it occurs at two or more positions, within or across texts, even if they overlap. All
    occurrences are removed. Two columns are added, replacing any of the same name: ``removed``, the merged
    (start, end) byte ranges that were removed, and ``kept``, the remaining bytes. With ``whole_characters``, partial
    characters at range boundaries are also dropped, so ``kept`` is valid UTF-8.

    With ``mark_words``, a third column, ``passages``, holds the byte ranges of the maximal runs of words covered by
    repeated n-grams of that many words, regardless of byte length. Marking removes nothing. Words are split on any
    run of ASCII whitespace and compared by 64-bit hashes.

    Null text is treated as empty, and long texts are not truncated. IDs may be null or duplicated; a duplicate row
    counts as another occurrence of its text. ``max_bucket`` affects the query plan but not the result. Duplicate
    chunks are identified by two 64-bit hashes.
    """
    deduped, result_col = _with_dedup_result(
        docs,
        length,
        mark_words,
        whole_characters,
        max_bucket,
        id_col,
        text_col,
        cut_passages=False,
    )
    output_cols = ["removed", "kept"] + ([] if mark_words is None else ["passages"])
    return deduped.withColumns(
        {name: col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def drop_repeated_passages(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    length_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int | None = None,
) -> DataFrame:
    """Deduplicate the text column as in ``remove_repeats``, updating ``length_col`` if present.

    With ``words``, n-grams of that many words that occur more than once in the input are also removed, regardless
    of byte length. Words are split on any run of ASCII whitespace and compared by 64-bit hashes.

    Documents left empty or with only whitespace are dropped. Rows without repeats are unchanged, even if their text
    is null or empty.
    """
    deduped, result_col = _with_dedup_result(
        docs, length, words, True, MAX_BUCKET, id_col, text_col, cut_passages=True
    )
    is_unchanged = size(col(result_col)["removed"]) == 0
    text = col(result_col)["kept"].cast("string")
    new_values = {text_col: text} | (
        {length_col: F.length(text)} if length_col in docs.columns else {}
    )
    updates = {
        name: when(is_unchanged, col(name)).otherwise(value)
        for name, value in new_values.items()
    }
    return (
        deduped.where(is_unchanged | text.rlike(r"\S"))
        .withColumns(updates)
        .drop(result_col)
    )
