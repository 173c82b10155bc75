"""Tests for source mixing: Poisson sampling, source proportions and shuffle order."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    documents,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tierlake.llm.mixing import mix_sources, poisson_inverse_cdf, poisson_distribution
from tierlake.sources.small_lists import create_local_df


@pytest.fixture(scope="module")
def docs(spark):
    doc_id = col("id")
    source = (
        when(doc_id < 16_000, "web")
        .when(doc_id < 20_000, "books")
        .when(doc_id < 21_000, "code")
    )
    return spark.range(22_000).select(
        doc_id.alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def test_poisson_inverse_cdf_matches_reference_across_rates(spark):
    def inverse_cdf(rate: float, draw: float) -> int:
        probabilities = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, total in enumerate(accumulate(probabilities)) if total > draw)
            if rate
            else 0
        )

    cases = [
        (rate, draw)
        for rate in (0.0, 0.01, 1.0, 7.5, 5000.0)
        for draw in (1e-9, 0.2, 0.5, 0.995, 0.999999)
    ]
    sampled_count = poisson_inverse_cdf(poisson_distribution(col("rate")), col("draw"))
    result = create_local_df(spark, cases, "rate double, draw double").withColumn(
        "count", sampled_count
    )
    assert collect_row_counts(result, "*") == Counter(
        (*case, inverse_cdf(*case)) for case in cases
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, {"web": 11_000, "books": 5500, "code": 2750, None: 2750}),
        (
            {"weights": {"web": 1, None: 3, "absent": 9}, "total": 8000},
            {"web": 2000, None: 6000},
        ),
    ],
)
def test_source_counts_match_weights(docs, options, expected):
    actual = dict(mix_sources(docs, **options).groupBy("source").count().collect())
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[source] - mean) < 4 * math.sqrt(mean)
        for source, mean in expected.items()
    )


def test_weights_support_custom_size_column(docs):
    num_tokens = when(col("source") == "books", 8).when(col("source") == "web", 1)
    mixed = mix_sources(docs, {"web": 1, "books": 1, "code": 1}, size=num_tokens)
    assert dict(mixed.select("source", "rate").distinct().collect()) == {
        "web": 1.5,
        "books": 0.75,
    }


def test_global_order_depends_on_seed_but_not_partitioning(docs):
    mixed = mix_sources(docs).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert (
        mixed
        == mix_sources(docs.repartition(3)).collect()
        != mix_sources(docs, seed=1).collect()
    )


def test_upsamples_single_document_to_large_total(docs):
    copies = sorted(
        row["copy"]
        for row in mix_sources(docs.filter("doc_id = 0"), total=35_000).collect()
    )
    assert copies == list(range(len(copies))) and abs(len(copies) - 35_000) < 800


def test_mixing_preserves_edge_case_rows(spark):
    rows = with_edge_case_rows([generate_text(1, 20), generate_text(2, 100_000)])
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "source", lit(None).cast("string")
    )
    row_counts = collect_row_counts(
        mix_sources(docs, total=20 * len(rows)), "doc_id", "text", "_draw"
    )
    assert (
        row_counts.keys() == {(*row, "mine") for row in rows}
        and row_counts[*rows[0], "mine"] % 2 == 0
    )
    assert mix_sources(docs.limit(0)).isEmpty()
