"""Tests for the corpus pipeline stages, using constructed examples and edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tierlake.llm.decontamination import drop_contaminated
from tierlake.llm.tables import read_table


def test_each_cleaning_stage_takes_effect_and_keeps_clean_documents(
    spark, medium_data, tmp_path
):
    source, labels, benchmark = (
        read_table(spark, medium_data, name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_df = drop_contaminated(source.filter("n_chars > 1500"), benchmark).join(
        labels.filter("quality = 1"), "doc_id"
    )
    distinct_df = clean_df.groupBy(substring("text", 300, 20)).agg(
        F.min("text").alias("text")
    )
    a, b, c, d, passage = (row.text for row in distinct_df.sort(F.hash("text")).take(5))
    # The low-quality text is synthetic.
    low_quality = "$$$ ".join(a.split())
    item_text = benchmark.first().text
    texts = [
        a,
        a,
        a.replace("\n", "\n\n"),
        low_quality,
        None,
        f"{b}\n{passage}",
        f"{c} {passage}",
        f"{d} {item_text}",
    ]
    docs = documents(spark, list(enumerate(texts))).selectExpr(
        "*", "'en' lang", "'web' source", "0L n_chars"
    )

    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, medium_data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == source.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [[0, 1, 2, 5, 6, 7], [0, 5, 6, 7], [0, 5, 6, 7], [0, 5, 6]]
    expected = [(a, 0), (f"{b}\n", len(b) + 1), (f"{c} ", len(c) + 1)]
    assert docs.sort("doc_id").select("text", "n_chars").collect() == expected


def test_removes_repeated_passages_of_at_least_50_words_or_400_bytes(spark, small_data):
    words_50, words_49 = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in [("a", 50), ("b", 49)]
    )
    long_word = "-".join(f"c{n}" for n in range(110))
    wrapped = words_50.replace("9 ", "9\r\n")
    assert len(words_50) < 200 and len(long_word) > 400
    with_repeats = [
        f"one {words_50} two",
        f"three {wrapped} four",
        f"<{long_word}>",
        f"({long_word})",
    ]
    unchanged = [
        f"five {words_49} six",
        f"seven {words_49} eight",
        generate_text(1, 90),
    ]
    docs = documents(spark, list(enumerate([*with_repeats, words_50, *unchanged])))
    result = corpus_pipeline.remove_repeated_passages(spark, docs, small_data)
    assert [row.text for row in sorted(result.collect())] == [
        "one  two",
        "three  four",
        "<>",
        "()",
        *unchanged,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, small_data, name, stage
):
    docs = with_conflicting_columns(
        documents(spark, with_edge_case_rows([generate_text(1, 90)])).withColumn(
            "source", lit("web")
        )
    )
    result = stage(spark, docs, small_data)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert all(row.kept == row.key == row.row == "mine" for row in result.collect())
    assert stage(spark, docs.limit(0), small_data).isEmpty()


def test_end_to_end_run_resamples_deduplicated_documents(spark, small_data):
    mix = corpus_pipeline.run(spark, small_data).collect()
    assert (
        50
        < len({row.doc_id for row in mix})
        == len({row.text for row in mix})
        < len(mix)
    )
