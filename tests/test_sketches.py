"""Check that sketch estimates match the exact values within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import connect_duckdb, rows_of, query_duckdb
from tierlake.operators.sketches import heavy_keys, quantiles, running_distinct
from tierlake.queries import skew, weather
from tierlake.sources.small_lists import create_local_df

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def assert_heavy_hitters_within_bounds(
    approx_counts: dict, exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    } <= set(approx_counts)
    for value, approx_count in approx_counts.items():
        assert (
            exact_counts[value] >= 0.005 * total
            and abs(approx_count - exact_counts[value]) <= 0.005 * total
        )


def test_heavy_hitters_are_detected_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id < 2000 THEN -1 WHEN id < 2990 THEN -2 WHEN id < 200000 THEN id END AS key"
    df = spark.range(300_000, numPartitions=3).selectExpr(
        key_expr, "bigint(NULL) AS unused"
    )
    approx_counts = {
        row.key_value: row.approx_rows
        for row in heavy_keys(df, ["key", "unused"]).collect()
    }
    assert_heavy_hitters_within_bounds(
        approx_counts, Counter([-1] * 2000 + [-2] * 990 + list(range(2990, 200_000)))
    )


def test_invoice_heavy_hitters_are_within_error_bounds(spark, medium_data):
    estimates = skew.approx_hot_keys(spark, medium_data).collect()
    for key_col in ("item_sid", "div_sid", "cust_sid"):
        rows = query_duckdb(
            f"SELECT {key_col} FROM invoice_detail WHERE {key_col} IS NOT NULL",
            medium_data,
        )
        approx_counts = {
            row.key_value: row.approx_rows
            for row in estimates
            if row.key_column == key_col
        }
        assert_heavy_hitters_within_bounds(
            approx_counts, Counter(row[key_col] for row in rows)
        )


def test_distinct_invoice_key_counts_are_within_five_percent(spark, medium_data):
    estimates = skew.approx_distinct_keys(spark, medium_data).collect()
    connection = connect_duckdb(medium_data)
    assert len(estimates) == 3 * len(
        connection.sql("SELECT DISTINCT last_loaded_ts FROM invoice_detail")
    )
    for load_time, key_col, *metrics in estimates:
        non_null_count, *distinct_counts = connection.execute(
            f"""SELECT count({key_col}) FILTER (last_loaded_ts = $1), count(DISTINCT {key_col}) FILTER (last_loaded_ts = $1),
                       count(DISTINCT {key_col}) FROM invoice_detail WHERE last_loaded_ts <= $1""",
            [load_time],
        ).fetchone()
        assert metrics[0] == non_null_count and metrics[1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_all_null_period_has_zero_distinct_count(spark):
    df = spark.range(6).selectExpr(
        "id div 2 AS period", "if(id div 2 = 1, NULL, id % 4) AS key"
    )
    assert rows_of(running_distinct(df, "period", ["key"])) == Counter(
        [(0, "key", 2, 2, 2), (1, "key", 0, 0, 2), (2, "key", 2, 2, 2)]
    )


def assert_quantiles_within_one_percent_in_rank(row, sorted_values: list[int]) -> None:
    assert row.value_count == len(sorted_values) and row.p05 <= row.p50 <= row.p95
    for col_name, probability in QUANTILES.items():
        ranks = range(
            bisect_left(sorted_values, row[col_name]) + 1,
            bisect_right(sorted_values, row[col_name]) + 1,
        )
        assert any(
            abs(rank - probability * len(sorted_values))
            <= 0.01 * len(sorted_values) + 1
            for rank in ranks
        )


def test_quantiles_handle_large_input_with_nulls_duplicates_and_extremes(spark):
    values_by_group = {
        "many": [*range(20_000), *[7] * 10_000, 2**31 - 1, -(2**31)],
        "one": [3],
    }
    rows = [
        (group, value, None)
        for group, group_values in values_by_group.items()
        for value in [*group_values, None]
    ]
    df = create_local_df(
        spark, rows, "group string, level int, unused int"
    ).repartition(4)
    estimates = quantiles(df, "group", ["level", "unused"], QUANTILES).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        assert_quantiles_within_one_percent_in_rank(
            row, sorted(values_by_group[row.group])
        )


def test_hourly_weather_quantiles(spark, odd_data):
    exact = connect_duckdb(odd_data).sql(weather.HOURLY_VALUES_SQL).fetchall()
    estimates = weather.approx_weather_quantiles(spark, odd_data).collect()
    for row, (*key, sorted_values) in zip(
        sorted(estimates), sorted(exact), strict=True
    ):
        assert [row.hour_start, row.measure_name] == key
        assert_quantiles_within_one_percent_in_rank(row, sorted_values)
