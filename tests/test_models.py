"""Tests for the three models: holdout performance against baselines, data leakage and edge cases."""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean, median, mode

import pytest
from pyspark.sql.functions import col, lit, replace, when

from tests.compare import assert_matches_sql, rows_of, query_duckdb
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.plans.conditions import backtest_conditions, predict_labels
from tierlake.plans.forecasts import forecast_demand, predict_lead_days
from tierlake.queries import inventory, purchasing, weather
from tierlake.queries.workspace import read
from tierlake.sources.small_lists import create_local_df
from tierlake.streaming.readings import filter_weather_messages

READINGS_SCHEMA = (
    "temperature int, humidity int, wind_speed int, precipitation int, label string"
)
DELIVERIES_SCHEMA = "vndr_sid bigint, div_sid string, promised_days int, lead_days int"
INT32_MAX = 2**31 - 1


def test_demand_forecast_beats_previous_week_baseline(spark, medium_data):
    forecasts = {
        row.master_sid: row.forecast
        for row in inventory.weekly_demand_forecast(spark, medium_data).collect()
    }
    items = query_duckdb("SELECT * FROM item_master WHERE is_current", medium_data)
    assert forecasts.keys() == {item["master_sid"] for item in items}
    eval_items = [
        item
        for item in items
        if None not in (item["week_movement_1"], item["week_movement_2"])
    ]
    mae = fmean(
        abs(forecasts[item["master_sid"]] - item["week_movement_1"])
        for item in eval_items
    )
    assert len(eval_items) >= 500 and mae < fmean(
        abs(item["week_movement_2"] - item["week_movement_1"]) for item in eval_items
    )


def test_forecast_is_independent_of_holdout_week_and_partitioning(
    spark, odd_data, tmp_path
):
    modified_df = (
        read(spark, odd_data, "item_master")
        .withColumn("week_movement_1", lit(999))
        .repartition(3)
    )
    modified_df.write.parquet(str(tmp_path / "item_master.parquet"))
    before, after = (
        dict(
            inventory.weekly_demand_forecast(spark, data_dir)
            .select("master_sid", "forecast")
            .collect()
        )
        for data_dir in (odd_data, str(tmp_path))
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    "rows",
    [
        [(None, None, None)],
        [
            (5, None, None),
            (-9, -9, -9),
            (INT32_MAX, -INT32_MAX, 0),
            (None, 1, 2),
            (4, 4, 4),
        ],
    ],
    ids=["nothing to learn from", "extremes"],
)
def test_every_item_gets_a_finite_non_negative_forecast(spark, rows):
    forecasts = forecast_demand(
        create_local_df(spark, rows, "a int, b int, c int"), ["a", "b", "c"]
    ).collect()
    assert len(forecasts) == len(rows) and all(
        0 <= row.forecast < math.inf for row in forecasts
    )


def test_lead_time_model_beats_training_median_baseline(spark, medium_data):
    examples_sql = f"({purchasing.LEAD_TIME_EXAMPLES_SQL})"
    predictions_df = purchasing.po_lead_time_model(spark, medium_data)
    holdout_sql = (
        f"SELECT * EXCLUDE (is_training) FROM {examples_sql} WHERE NOT is_training"
    )
    assert_matches_sql(predictions_df.drop("predicted_days"), holdout_sql, medium_data)
    median_days = median(
        row["actual_days"]
        for row in query_duckdb(f"FROM {examples_sql} WHERE is_training", medium_data)
    )
    po_lines = predictions_df.collect()
    mae = fmean(abs(line.predicted_days - line.actual_days) for line in po_lines)
    assert len(po_lines) >= 200 and mae < fmean(
        abs(median_days - line.actual_days) for line in po_lines
    )


def test_unseen_vendors_fall_back_to_promised_or_median_lead_time(spark):
    train_df = create_local_df(
        spark,
        [(1, "a", 3, 4), (1, "a", 3, 4), (1, "a", 3, 300), (2, "a", 9, 10)],
        DELIVERIES_SCHEMA,
    )
    orders_df = create_local_df(
        spark,
        [(1, "a", 50, 1), (8, "b", 20, 1), (None, None, None, 1), (9, "a", -4, 1)],
        DELIVERIES_SCHEMA,
    )
    predictions_df = predict_lead_days(train_df, orders_df).select(
        "vndr_sid", "predicted_days"
    )
    assert rows_of(predictions_df) == Counter(
        [(1, 4.0), (8, 21.0), (None, 7.0), (9, 7.0)]
    )
    assert {
        row.predicted_days
        for row in predict_lead_days(train_df.limit(0), orders_df).collect()
    } == {50, 20, 0}


def test_conditions_model_beats_majority_class_without_label_leakage(
    spark, medium_data
):
    examples_sql = f"({weather.LABELLED_READINGS_SQL})"
    predictions_df = weather.weather_conditions_model(spark, medium_data)
    holdout_sql = (
        f"SELECT * EXCLUDE (is_training) FROM {examples_sql} WHERE NOT is_training"
    )
    assert_matches_sql(predictions_df.drop("predicted_label"), holdout_sql, medium_data)
    train_rows = query_duckdb(
        f"FROM {examples_sql} WHERE is_training AND sent_label IS NOT NULL", medium_data
    )
    majority_label = mode(row["sent_label"] for row in train_rows)
    labelled_rows = predictions_df.dropna(subset="sent_label").collect()
    accuracy = fmean(row.predicted_label == row.sent_label for row in labelled_rows)
    assert (
        len(labelled_rows) >= 1000
        and accuracy
        >= fmean(row.sent_label == majority_label for row in labelled_rows) + 0.15
    )

    unlabelled_body = replace(
        col("body").cast("string"), lit("conditions"), lit("remark")
    ).cast("binary")
    body = when(
        col("enqueued_time") < timestamp_ntz_literal(weather.SECOND_DAY), col("body")
    ).otherwise(unlabelled_body)
    modified_df = (
        filter_weather_messages(read(spark, medium_data, "hub_messages"))
        .withColumn("body", body)
        .repartition(5)
    )
    rerun_df = backtest_conditions(modified_df, weather.SECOND_DAY)
    assert rows_of(rerun_df.drop("sent_label")) == rows_of(
        predictions_df.drop("sent_label")
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([(1, 1, 1, 1, None)], [None, None]),
        ([(1, 1, 1, 1, "fog")], ["fog", "fog"]),
        (
            [
                (-5, 50, 5, 0, "frost"),
                (30, 50, 5, 0, "heat"),
                (INT32_MAX, 50, 5, 0, "heat"),
            ],
            ["frost", "heat"],
        ),
    ],
    ids=["no label", "one label", "absurd values"],
)
def test_predicted_labels_come_from_training_data(spark, training, expected):
    readings_df = create_local_df(
        spark, [(-INT32_MAX, 0, 0, 0, "x"), (999, 999, 999, 999, None)], READINGS_SCHEMA
    )
    predictions_df = predict_labels(
        create_local_df(spark, training, READINGS_SCHEMA), readings_df, "label"
    ).orderBy("temperature")
    assert [row.predicted_label for row in predictions_df.collect()] == expected


@pytest.mark.parametrize("classes", [256, 30])
def test_predict_labels_handles_arbitrary_feature_ranges_and_class_counts(
    spark, classes
):
    rows = [
        (500 + i % 80, i % 7, -i % 11, 40, f"label {i % 80 // 2}") for i in range(3200)
    ]
    readings_df = create_local_df(spark, rows, READINGS_SCHEMA)
    correct_df = predict_labels(readings_df, readings_df, "label", classes).filter(
        "label = predicted_label"
    )
    assert correct_df.select("label").distinct().count() >= min(classes + 5, 40)
