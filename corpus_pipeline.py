"""Build a shuffled training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Its output is materialized
to shared storage before the next stage reads it, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tierlake.llm.decontamination import drop_contaminated
from tierlake.llm.mixing import mix_sources
from tierlake.llm.quality_rules import drop_low_quality, fit_quality_rules
from tierlake.llm.repeats import MIN_REPEAT_WORDS, drop_repeated_passages
from tierlake.llm.simhash import drop_near_duplicates
from tierlake.llm.tables import read_table
from tierlake.session import build_session, cleanup_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules fitted on the labelled documents in ``sf_dir``. Null and empty texts are dropped."""
    forest = fit_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, forest)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining repeated passages of at least 50 words or 400 bytes, and drop documents left empty."""
    return drop_repeated_passages(docs, length_col="n_chars", words=MIN_REPEAT_WORDS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. The caller is responsible for writing the final output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize ``training_mix`` to shared storage and return it."""
    return materialize(training_mix(spark, sf_dir), "training_mix")


def main() -> None:
    """Write the training mix of one folder's documents to a new folder, and free the working data."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder to create")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    training_mix(spark, args.tables).write.parquet(args.output)
    cleanup_materialized(spark)


if __name__ == "__main__":
    main()
