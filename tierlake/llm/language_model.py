"""Score texts with a distributed, unpruned n-gram language model of the whole corpus.

Documents are partitioned into blocks of bounded size. Each block sends its distinct n-grams and their local counts
to hash-partitioned shards, which return the global counts. The block then builds only the part of the backoff
automaton needed to score its texts. A frequent n-gram costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tierlake.functions.columns import is_true, null_to_zero
from tierlake.llm import varints
from tierlake.llm.arrays import sizes_to_offsets, find_run_starts, segment_sums
from tierlake.llm.automaton import END, BackoffAutomaton, NgramTrie
from tierlake.llm.frames import replicate_rows
from tierlake.llm.texts import NON_SPACE, iter_text_batches
from tierlake.session import get_shuffle_partitions

ORDER = 2
# Target bytes of text per block. Scoring a block uses about 15x this much memory per n-gram order.
BLOCK_BYTES = 8 << 20

_ROW_BYTES = 16
_REQUESTS_SCHEMA = "block int, shard int, keys binary, counts binary"
_RESPONSES_SCHEMA = "block int, shard int, counts binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def _tokenize(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes, with END appended to each text, and the token count per text."""
    tokens, lengths = [], []
    for _, texts in iter_text_batches(column):
        words = texts.lower().split(NON_SPACE)
        tokens.append(np.insert(words.hashes(), words.offsets[1:], END))
        lengths.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = np.unique(_tokenize(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})


@dataclass(frozen=True)
class _BlockScorer:
    """The three executor-side steps: request n-gram counts, aggregate them per shard, and score each block."""

    order: int
    shards: int
    tokens: int
    vocabulary: int

    def _trie(self, block: pa.Table) -> tuple[NgramTrie, np.ndarray]:
        tokens, lengths = _tokenize(block["text"])
        weights = np.repeat(
            np.asarray(block["copies"]) * np.asarray(block["trains"], float), lengths
        )
        return NgramTrie.of(tokens, weights, self.order), lengths

    def ask(self, block: pa.Table) -> pa.Table:
        """Build one request row per shard, containing the block's n-gram keys for that shard and their local counts."""
        trie, _ = self._trie(block)
        sort_order = np.argsort(trie.key[1:]) + 1
        keys = trie.key[sort_order]
        shard_ids = ((keys >> 32) * self.shards >> 32).astype(np.int32)
        offsets = np.append(find_run_starts(shard_ids), len(keys))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]],
                "keys": varints.pack_sorted(keys, offsets),
                "counts": varints.pack(trie.count[sort_order], offsets),
            }
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Return the global counts in request order, so the keys do not need to be shuffled back."""
        keys, offsets = varints.unpack_sorted(requests["keys"])
        _, ngram_idx = np.unique(keys, return_inverse=True)
        totals = np.bincount(ngram_idx, varints.unpack(requests["counts"])[0])
        return requests.select(["block", "shard"]).append_column(
            "counts", varints.pack(totals[ngram_idx], offsets)
        )

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the block's rows using the global counts in ``responses``."""
        trie, lengths = self._trie(block)
        counts = np.zeros(len(trie.key))
        counts[np.argsort(trie.key[1:]) + 1] = varints.unpack(
            responses.sort_by("shard")["counts"]
        )[0]
        automaton = BackoffAutomaton.of(trie, counts, self.tokens, self.vocabulary)
        offsets = sizes_to_offsets(lengths)
        return pa.table(
            {
                "id": block["id"],
                "copies": block["copies"],
                "n_tokens": lengths,
                "n_known": segment_sums(counts[trie.stream + 1] > 0, offsets),
                "base_score": segment_sums(automaton.arc_weight[trie.stream], offsets),
                "score": segment_sums(automaton.read(trie.stream), offsets),
            }
        )


def _group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Assign equal-sized groups to partitions round-robin, avoiding the skew of hash partitioning."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_col
    ).groupBy(group_col)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Each output row has the
    id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the base-10 log-probability
    of its text under the add-0.1 unigram model (``base_score``) and the full model (``score``).

    Null text is treated as empty and has only the end token. Long texts are not truncated. Duplicate rows each
    count towards training and each produce an output row. Ids may be null. With no training rows, every score
    is 0. No other columns are read. N-grams are identified by 64-bit hashes, and ``block_bytes`` does not affect
    the result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    df = docs.select(
        col(id_col).alias("id"),
        col(text_col).alias("text"),
        is_true(is_training).alias("trains"),
    )
    token_counts = (
        df.filter("trains")
        .select("text")
        .mapInArrow(_count_tokens, "token long, count long")
    )
    total_tokens, vocab_size = token_counts.agg(
        null_to_zero(F.sum("count")), count_distinct("token")
    ).first()

    row_hash = xxhash64("id", "text")
    row_bytes = null_to_zero(octet_length("text")) + _ROW_BYTES
    duplicate_counts = df.groupBy(row_hash).agg(
        count("*").alias("copies"), F.max(row_bytes).alias("size")
    )
    stats = duplicate_counts.selectExpr(
        "sum(copies * size)", "max((copies - 1) * size)", "max(copies)"
    ).first()
    total_bytes, max_duplicate_bytes, max_copies = (value or 0 for value in stats)
    # Duplicate rows hash to the same block, so pre-aggregate them if they would cause skew.
    if max_duplicate_bytes > block_bytes // 4:
        df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    else:
        df = df.withColumn("copies", lit(1).cast("long"))
        max_copies = 1

    block_count = max(
        total_bytes // block_bytes + 1, get_shuffle_partitions(docs.sparkSession)
    )
    scorer = _BlockScorer(order, block_count, total_tokens, vocab_size)
    blocks = _group_round_robin(
        df.withColumn("block", pmod(row_hash, lit(block_count)).cast("int")), "block"
    )
    requests = blocks.applyInArrow(lambda block: scorer.ask(block), _REQUESTS_SCHEMA)
    responses = _group_round_robin(requests, "shard").applyInArrow(
        lambda shard: scorer.answer(shard), _RESPONSES_SCHEMA
    )
    schema = StructType(
        [df.schema["id"], *StructType.fromDDL(f"copies long, {_SCORES_SCHEMA}")]
    )
    cogrouped = blocks.cogroup(_group_round_robin(responses, "block"))
    scores = cogrouped.applyInArrow(
        lambda block, counts: scorer.score(block, counts), schema
    )
    train_tokens = lit(total_tokens).cast("long").alias("train_tokens")
    return replicate_rows(scores, "copies", max_copies).select(
        col("id").alias(id_col),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
