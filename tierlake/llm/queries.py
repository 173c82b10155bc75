"""Predefined queries that run each text operator with default parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tierlake.functions.columns import is_true, null_to_zero
from tierlake.llm.decontamination import find_contamination
from tierlake.llm.html_extraction import extract_main_text
from tierlake.llm.language_model import score_texts
from tierlake.llm.mixing import mix_sources
from tierlake.llm.quality_classifier import classify_quality, fit_quality_classifier
from tierlake.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tierlake.llm.repeats import MIN_REPEAT_WORDS, remove_repeats
from tierlake.llm.simhash import near_duplicate_groups
from tierlake.llm.tables import read_table
from tierlake.llm.toxicity import fit_toxicity, score_toxicity
from tierlake.llm.warc import read_warc, write_warc
from tierlake.session import make_work_path

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return a predicate for the fold excluded from training. Documents with a null ID are never held out."""
    return is_true(crc32(col("doc_id").cast("string")) % n_folds == fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability and perplexity under a model trained on 90% of the corpus."""
    held_out = _is_held_out(10, 0)
    scores = score_texts(_texts(spark, data_dir), ~held_out)
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *scores.columns[1:],
        perplexity.alias("perplexity"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a network trained on 80% of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(5, 0)
    network = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(classify_quality(docs, network), held_out)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its connected component of near duplicates."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = _texts(spark, data_dir)
    return apply_quality_rules(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matched items."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled corpus of similar size, weighting each source by the square root of its document count."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic passages with a model trained on 75% of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, "passages")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive, read it back and return each record's metadata."""
    archive_dir = make_work_path(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 400-byte substrings that occur more than once in the corpus.

    ``n_passage_bytes`` counts bytes in repeated passages of 50 or more words, including those too short to remove.
    """
    deduped = remove_repeats(_texts(spark, data_dir), mark_words=MIN_REPEAT_WORDS)
    n_bytes = null_to_zero(octet_length("text")).cast("long")
    n_passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_passage_bytes.alias("n_passage_bytes"),
    )
