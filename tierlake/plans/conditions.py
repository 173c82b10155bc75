"""Predict the weather label from the four measures, to impute and cross-check the labels reported by stations."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    lit,
    lower,
    nullif,
    pmod,
    trim,
    when,
)

from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.session import materialize
from tierlake.streaming.readings import MEASURES, MESSAGE_KEY, parse_readings

_DEPTH = 10
_MIN_LEAF_FRACTION = 0.002
# Enough bins for the tree to choose split thresholds from all values of a measure rather than a sample.
_BINS = 8192


def predict_labels(
    train_df: DataFrame, readings: DataFrame, label_col: str, max_classes: int = 256
) -> DataFrame:
    """Add ``predicted_label``, the most frequent training label in each reading's decision tree leaf.

    Training rows are aggregated by measures and label, and the counts are used as sample weights, so the data is
    scanned once and the fit does not grow with the row count. Every label is used in training and can be predicted.
    Beyond ``max_classes``, rarer labels are hashed into shared classes for split selection, to bound memory use.
    """
    counts = materialize(
        train_df.dropna(subset=label_col).groupBy(*MEASURES, label_col).count(),
        "label_counts",
    )
    by_frequency = (
        counts.groupBy(label_col)
        .agg(F.sum("count").alias("rows"))
        .orderBy(desc("rows"), label_col)
    )
    top_labels = [row[label_col] for row in by_frequency.take(max_classes)]
    if len(top_labels) < 2:
        return readings.withColumn(
            "predicted_label", lit(top_labels[0] if top_labels else None).cast("string")
        )

    rank = array_position(lit(top_labels), col(label_col))
    class_index = (
        when(rank > 0, rank - 1)
        .otherwise(pmod(F.hash(label_col), lit(len(top_labels))))
        .cast("double")
    )
    class_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(top_labels)}}
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="features")
    examples = assembler.transform(counts).select(
        "*", class_index.alias("class", metadata=class_metadata)
    )
    tree = DecisionTreeClassifier(
        labelCol="class", weightCol="count", maxDepth=_DEPTH, maxBins=_BINS, seed=0
    )
    model = (
        tree.setImpurity("entropy")
        .setMinWeightFractionPerNode(_MIN_LEAF_FRACTION)
        .fit(examples)
    )
    model.setRawPredictionCol("").setProbabilityCol("").setLeafCol("leaf")

    leaf_counts = (
        model.transform(examples)
        .groupBy("leaf", col(label_col).alias("predicted_label"))
        .agg(F.sum("count"))
    )
    leaf_labels = deduplicate_by_key(
        leaf_counts.toDF("leaf", "predicted_label", "rows"), ["leaf"], ["rows"]
    ).drop("rows")
    predictions = model.transform(assembler.transform(readings)).join(
        broadcast(leaf_labels), "leaf", "left"
    )
    return predictions.select(*readings.columns, "predicted_label")


def _get_complete_readings(messages: DataFrame) -> DataFrame:
    sent_label = nullif(lower(trim("conditions")), lit(""))
    readings = parse_readings(messages, MESSAGE_KEY).dropna(subset=MEASURES)
    return readings.select(
        *MESSAGE_KEY, *MEASURES, sent_label.alias("sent_label")
    ).distinct()


def backtest_conditions(messages: DataFrame, train_before: datetime) -> DataFrame:
    """Train on complete readings before the cutoff, and return ``sent_label`` and ``predicted_label`` for the rest."""
    is_training = col("enqueued_time") < timestamp_ntz_literal(train_before)
    train_df, test_df = (
        _get_complete_readings(messages.filter(condition))
        for condition in (is_training, ~is_training)
    )
    return predict_labels(train_df, test_df, "sent_label").drop(*MEASURES)
