"""Forecasting models for purchasing: next week's item demand and purchase order line lead times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    get,
    greatest,
    lit,
    median,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tierlake.functions.columns import null_to_zero
from tierlake.operators.joins import lookup_join
from tierlake.plans.purchasing import deliveries
from tierlake.session import materialize

# The demand model adjusts the historical weekly mean using each of these statistics' deviation from it.
DEMAND_FEATURES = ("median", "last_week", "last_four", "last_eight")
_RIDGE = 1.0

MAX_LEAD_DAYS = 365


def _mean(values: Column) -> Column:
    return null_to_zero(
        try_divide(
            aggregate(values, lit(0.0), lambda total, value: total + value),
            size(values),
        )
    )


def _with_demand_features(df: DataFrame, week_columns: Sequence[str]) -> DataFrame:
    """Add ``_known`` (the non-null weekly values), their ``_mean`` and the ``_features`` struct."""
    non_null_values = col("_known")
    sorted_values = col("_ranked")
    mean = col("_mean")
    middle_values = [
        get(sorted_values, ((size(sorted_values) - offset) / 2).cast("int"))
        for offset in (0, 1)
    ]
    levels = [
        null_to_zero((middle_values[0] + middle_values[1]) / 2),
        *[_mean(F.slice(non_null_values, 1, length)) for length in (1, 4, 8)],
    ]
    features = [
        (level - mean).alias(name)
        for name, level in zip(DEMAND_FEATURES, levels, strict=True)
    ]
    return (
        df.withColumn(
            "_known", array_compact(array(*week_columns).cast("array<double>"))
        )
        .withColumns(
            {"_ranked": sort_array(non_null_values), "_mean": _mean(non_null_values)}
        )
        .withColumn("_features", struct(*features))
    )


def fit_demand(df: DataFrame, week_columns: Sequence[str]) -> dict[str, float]:
    """Fit one weight per feature across all items by predicting the first of ``week_columns`` from the older ones.

    Uses ridge regression on residuals scaled by each item's demand level, so that high-volume items do not
    dominate. The normal equations are aggregated in a single pass, and only those sums are collected to the driver.
    """
    training = _with_demand_features(
        df.dropna(subset=week_columns[0]).dropna("all", subset=week_columns[1:]),
        week_columns[1:],
    )
    scale = 1 + F.abs("_mean")
    features = [col(f"_features.{name}") / scale for name in DEMAND_FEATURES]
    residual = (col(week_columns[0]) - col("_mean")) / scale
    sums = training.agg(
        *[
            null_to_zero(F.sum(left * right))
            for left in features
            for right in (*features, residual)
        ]
    ).first()
    equations = np.array(sums).reshape(len(features), -1)
    weights = np.linalg.solve(
        equations[:, :-1] + _RIDGE * np.eye(len(features)), equations[:, -1]
    )
    return dict(zip(DEMAND_FEATURES, weights.tolist(), strict=True))


def forecast_demand(df: DataFrame, week_columns: Sequence[str]) -> DataFrame:
    """Add ``forecast``, the next week's predicted movement. ``week_columns`` must be ordered newest to oldest."""
    corrections = [
        weight * col(f"_features.{name}")
        for name, weight in fit_demand(df, week_columns).items()
    ]
    forecast = greatest(sum(corrections, col("_mean")), lit(0.0))
    return _with_demand_features(df, week_columns).select(
        *df.columns, forecast.alias("forecast")
    )


def predict_lead_days(training: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to ``orders``, based on the ``lead_days`` of the training rows.

    The prediction is the vendor's median plus the division's median residual from the vendor medians.
    Medians minimise absolute error and are robust to outliers. An unseen vendor falls back to
    ``promised_days`` plus the median delay, and then to the overall median.
    """
    lead_days = col("lead_days")
    promised_days = col("promised_days")
    median_lead_days, median_delay = training.agg(
        null_to_zero(median(lead_days)), null_to_zero(median(lead_days - promised_days))
    ).first()
    vendor_medians = training.groupBy("vndr_sid").agg(
        median(lead_days).alias("_vendor_days")
    )
    division_offsets = (
        lookup_join(training, vendor_medians, ["vndr_sid"], "inner")
        .groupBy("div_sid")
        .agg(median(lead_days - col("_vendor_days")).alias("_division_days"))
    )
    adjusted_promised_days = when(
        promised_days.between(0, MAX_LEAD_DAYS), promised_days + median_delay
    )
    predicted_days = coalesce(
        "_vendor_days", adjusted_promised_days, lit(median_lead_days)
    ) + null_to_zero("_division_days")
    enriched_orders = lookup_join(
        lookup_join(orders, vendor_medians, ["vndr_sid"]), division_offsets, ["div_sid"]
    )
    return enriched_orders.select(
        *orders.columns, greatest(predicted_days, lit(0.0)).alias("predicted_days")
    )


def backtest_lead_days(
    po_lines: DataFrame, po_headers: DataFrame, train_before: date
) -> DataFrame:
    """Train on received lines ordered before ``train_before``; return actual and predicted lead days for the rest."""
    id_columns = ["po_nbr", "po_line_nbr", "div_sid", "vndr_sid"]
    valid_deliveries = deliveries(po_lines, po_headers, id_columns).filter(
        col("lead_days").between(0, MAX_LEAD_DAYS)
    )
    examples = materialize(valid_deliveries, "deliveries")
    is_training = col("ordered_on") < train_before
    predictions = predict_lead_days(
        examples.filter(is_training), examples.filter(~is_training)
    )
    return predictions.select(
        *id_columns, col("lead_days").alias("actual_days"), "predicted_days"
    )
