"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A text that contains the
window must contain all of them, so the prefix filter needs only the rarest shingle, which serves as the join key.
Its position in the window determines the candidate's start offset. Candidates that extend past either end of the
text are discarded, and the rest are verified word by word.

A benchmark within the size limit is broadcast as an index, so the texts are scanned without a shuffle. A larger
one stays distributed, and only the context words around each prefix occurrence are shuffled to join with it. In
both cases, the number of corpus scans does not grow with the benchmark size.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.functions.columns import null_to_zero
from tierlake.llm.arrays import BloomFilter, HashSet, to_list_array, expand_list_indices
from tierlake.llm.frames import (
    map_text_batches,
    packed,
    document_join_key,
    unique_column_name,
    expand_struct,
)
from tierlake.llm.prefix_index import (
    SHINGLE_WORDS,
    PrefixIndex,
    ShingleSet,
    Windows,
    tokenize_words,
)
from tierlake.llm.texts import Spans, iter_text_batches
from tierlake.operators.joins import lookup_join
from tierlake.session import materialize

WINDOW_WORDS = 10
# Maximum benchmark size to broadcast. The index uses about twenty times as much memory.
MAX_BROADCAST_BYTES = 4 << 20
# Number of leading hash bits used to filter shingles before a shuffle. The filter takes 16 MB.
FILTER_BITS = 27

_OCCURRENCES_PER_BATCH = 1 << 16
_ARRAY_FIELDS = ("hit_words", "item_ids")
_MATCHES_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions, since broadcast variables use plain pickle."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _broadcast(df: DataFrame, value: object) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def _count_corpus_shingles(texts: DataFrame, shingles: ShingleSet) -> np.ndarray:
    """Count the occurrences of each given shingle across the corpus."""
    shingles_bc = _broadcast(texts, shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shingles_bc.value.members.hashes), np.int64)
        for batch in batches:
            for _, chunk in iter_text_batches(batch.column(0)):
                np.add.at(counts, shingles_bc.value.find(tokenize_words(chunk))[1], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_shingles, "shingle long, count long")
    corpus_counts = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    shingles_bc.unpersist()
    totals = np.zeros(len(shingles.members.hashes), np.int64)
    totals[np.asarray(corpus_counts["shingle"])] = corpus_counts["count"]
    return totals


def _match_by_broadcast(
    docs: DataFrame, items: pa.Table, window_words: int, text_col: str
) -> DataFrame:
    """Match each text against a broadcast index of a small benchmark, keyed by each window's rarest shingle."""
    windows = Windows.of(items, window_words)
    window_ids, positions, hashes = windows.shingles()
    unique_hashes, shingle_ids, benchmark_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    counts = _count_corpus_shingles(
        docs.select(text_col),
        ShingleSet(HashSet(unique_hashes), windows.shingle_sizes()),
    )

    by_rarity = np.lexsort(
        (shingle_ids, benchmark_counts[shingle_ids], counts[shingle_ids], window_ids)
    )
    rarest = by_rarity[np.searchsorted(window_ids, np.arange(len(windows.sizes)))]
    entries = rarest[counts[shingle_ids[rarest]] > 0]
    entries = entries[np.argsort(shingle_ids[entries])]
    prefixes, starts = np.unique(hashes[entries], return_index=True)
    prefix_set = ShingleSet(HashSet(prefixes), windows.shingle_sizes())
    index = PrefixIndex(
        windows,
        prefix_set,
        np.append(starts, len(entries)),
        window_ids[entries],
        positions[entries],
    )
    index_bc = _broadcast(docs, index)
    return expand_struct(
        docs,
        map_text_batches(
            text_col, _MATCHES_SCHEMA, lambda texts: index_bc.value.match(texts)
        ),
    )


def _explode_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return a (words, shingles, item_id, window) row per item window, where ``window`` is a digest of the words."""
    schema = StructType.fromDDL(
        "words array<binary>, shingles array<long>, item_id string"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows, _ in iter_text_batches(batch["text"])
        ):
            windows = Windows.of(pa.table(chunk), window_words)
            (window_ids, _, hashes), num_windows = windows.shingles(), len(
                windows.sizes
            )
            words = windows.vocabulary.take(windows.words[windows.words >= 0])
            list_columns = to_list_array(
                words, expand_list_indices(windows.sizes)[0], num_windows
            ), to_list_array(hashes.view(np.int64), window_ids, num_windows)
            item_window_ids, item_ids = expand_list_indices(
                np.diff(windows.item_offsets)
            )[0], windows.item_ids.take(windows.items)
            yield pa.record_batch(
                [*(column.take(item_window_ids) for column in list_columns), item_ids],
                arrow_schema,
            )

    digest = unhex(md5(array_join(col("words").cast("array<string>"), " ")))
    return items.mapInArrow(generate_windows, schema).withColumn("window", digest)


def _build_shingle_filter(shingles: DataFrame, shingle_sizes: list[int]) -> Broadcast:
    """Broadcast a fixed-size Bloom filter of shingles. False positives add shuffle cost, but the join drops them."""
    slot = shiftrightunsigned("shingle", 64 - FILTER_BITS)
    slots = shingles.select(
        shiftright(slot, 6).cast("int").alias("cell"),
        (slot % 64).cast("int").alias("bit"),
    )
    nonzero_cells = (
        slots.groupBy("cell")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**FILTER_BITS // 64, np.int64)
    bitmap[np.asarray(nonzero_cells["cell"])] = nonzero_cells["bits"]
    return _broadcast(shingles, ShingleSet(BloomFilter(bitmap), shingle_sizes))


def _find_rarest_shingles(
    texts: DataFrame, windows: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Return each window's rarest shingle as (window, words, shingle, position).

    Windows with a shingle that never occurs in the corpus are dropped.
    """
    unique_windows = windows.dropDuplicates(["window"])
    shingles = unique_windows.select(
        "window", posexplode("shingles").alias("position", "shingle")
    )
    filter_bc = _build_shingle_filter(
        windows.select(explode("shingles").alias("shingle")), shingle_sizes
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_text_batches(batch["text"]):
                hashes, counts = np.unique(
                    filter_bc.value.find(tokenize_words(chunk))[1], return_counts=True
                )
                yield pa.record_batch({"shingle": hashes, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    shingle_counts = lookup_join(
        shingles,
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")),
        ["shingle"],
    )
    rarest = F.min(
        struct(null_to_zero("count").alias("count"), "shingle", "position")
    ).alias("rarest")
    prefixes = shingle_counts.groupBy("window").agg(rarest).where("rarest.count > 0")
    return prefixes.join(unique_windows, "window").select(
        "window", "words", "rarest.shingle", "rarest.position"
    )


def _find_prefix_occurrences(
    texts: DataFrame, prefixes_bc: Broadcast, window_words: int
) -> DataFrame:
    """Return one row per prefix occurrence, with its context words in ``around``.

    The context begins at word offset ``start``, which is ``lead`` words before the prefix.
    """
    fields = StructType.fromDDL(
        "shingle long, start int, lead int, around array<binary>"
    )
    schema = StructType([texts.schema["key"], *fields])
    arrow_schema = to_arrow_schema(schema)

    def extract_contexts(keys: pa.Array, words: Spans) -> Iterator[pa.RecordBatch]:
        matches = np.stack(prefixes_bc.value.find(words))
        word_to_text = words.owners()
        for word_idx, hashes in (
            matches[:, i : i + _OCCURRENCES_PER_BATCH]
            for i in range(0, matches.shape[1], _OCCURRENCES_PER_BATCH)
        ):
            text_idx = word_to_text[word_idx]
            starts = np.maximum(word_idx - window_words + 1, words.offsets[text_idx])
            match_idx, positions = expand_list_indices(
                np.minimum(word_idx + window_words, words.offsets[text_idx + 1])
                - starts
            )
            contexts = to_list_array(
                words.take(starts[match_idx] + positions), match_idx, len(word_idx)
            )
            columns = [
                keys.take(text_idx),
                hashes,
                starts - words.offsets[text_idx],
                word_idx - starts,
                contexts,
            ]
            yield pa.record_batch(columns, arrow_schema)

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_batches(batch["text"]):
                yield from extract_contexts(batch["key"][rows], tokenize_words(chunk))

    return texts.mapInArrow(find_occurrences, schema)


def _find_hits_by_join(
    texts: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Return (key, hits) for (key, text) rows containing a window. ``hits`` is a struct of hit_words and item_ids."""
    windows = materialize(
        _explode_item_windows(items, window_words), "benchmark_windows"
    )
    window_size = size("words")
    shingle_sizes = windows.agg(
        collect_set(least(window_size, lit(SHINGLE_WORDS)))
    ).first()[0]
    prefixes = materialize(
        _find_rarest_shingles(texts, windows, shingle_sizes), "benchmark_prefixes"
    )
    candidates = _find_prefix_occurrences(
        texts, _build_shingle_filter(prefixes, shingle_sizes), window_words
    ).join(prefixes, "shingle")

    offset = col("lead") - col("position")
    in_bounds = (offset >= 0) & (offset + window_size <= size("around"))
    match_start = col("start") + offset
    verified = candidates.where(
        when(in_bounds, F.slice("around", offset + 1, window_size) == col("words"))
    )
    positions = sequence(match_start, match_start + window_size - 1).alias("places")
    matches = materialize(
        verified.select("key", "window", positions), "benchmark_occurrences"
    )

    matched_items = (
        matches.select("key", "window")
        .distinct()
        .join(windows, "window")
        .select("key", "item_id")
    )
    items_and_positions = matched_items.unionByName(
        matches.select("key", explode("places").alias("place")), True
    )
    hits = struct(
        collect_set("place").alias("hit_words"),
        collect_set("item_id").alias("item_ids"),
    )
    return materialize(
        items_and_positions.groupBy("key").agg(hits.alias("hits")), "benchmark_hits"
    )


def _match_by_join(
    docs: DataFrame, items: DataFrame, window_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Match each text against a benchmark of any size using a distributed join on prefix shingles."""
    key_col = unique_column_name(docs, "key")
    hits_col = unique_column_name(docs, "hits")
    keyed_docs = docs.withColumn(key_col, document_join_key(id_col, text_col))
    doc_hits = _find_hits_by_join(
        keyed_docs.select(key_col, text_col).toDF("key", "text"), items, window_words
    )
    joined = keyed_docs.join(doc_hits.toDF(key_col, hits_col), key_col, "left")
    joined = expand_struct(
        joined,
        map_text_batches(
            text_col,
            "n_words long",
            lambda texts: {"n_words": tokenize_words(texts).counts},
        ),
    )
    array_columns = {
        name: coalesce(col(hits_col)[name], array()) for name in _ARRAY_FIELDS
    }
    return joined.withColumns(array_columns).drop(key_col, hits_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with the words that match a window of the ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item; a shorter item forms one window, and an item with no words has none.
    Adds these columns, replacing any of the same name: ``n_words``; ``hit_words``, the sorted zero-based
    positions of all matched words; ``item_ids``, the distinct IDs of the matched items, sorted as strings;
    and ``contaminated``.

    Null text has no words, and long texts are not truncated. An item with a null ID contributes to ``hit_words``
    but not ``item_ids``. Benchmark items are deduplicated, while duplicate documents are preserved. An empty
    benchmark produces no matches. ``max_broadcast_bytes`` affects the query plan but not the result.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = materialize(items, "benchmark")
    benchmark_bytes = items.agg(
        null_to_zero(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    ).first()[0]
    if benchmark_bytes <= max_broadcast_bytes:
        annotated = _match_by_broadcast(docs, items.toArrow(), window_words, text_col)
    else:
        annotated = _match_by_join(docs, items, window_words, id_col, text_col)
    sorted_arrays = {name: sort_array(array_compact(name)) for name in _ARRAY_FIELDS}
    return annotated.withColumns(
        sorted_arrays | {"contaminated": size("hit_words") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the input columns unchanged."""
    annotated = find_contamination(
        packed(docs, doc_id=id_col, text=text_col), benchmark, window_words
    )
    return annotated.where("NOT contaminated").select("row.*")
