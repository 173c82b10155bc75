"""Profile join key skew and benchmark skew mitigation strategies."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, row_number

from tierlake.operators.joins import SALT, heavy_key_join, lookup_join, salted_join
from tierlake.session import scoped_settings
from tierlake.sources.small_lists import create_local_df

DEFAULT_SALTS = 7

# Row hashes are reduced modulo this value so that their sum cannot overflow.
_HASH_RANGE = 1 << 16

# Disable broadcast joins, which would make every strategy run the same join.
_STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
_ADAPTIVE_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def profile_key_distribution(df: DataFrame, key: str) -> DataFrame:
    """Return each key's ``row_count``, ``row_share`` and ``count_rank`` (dense rank by ascending row count).

    Only distinct counts are ranked. N rows have fewer than sqrt(2N) distinct counts, so the
    unpartitioned window stays small for any table.
    """
    rank_window = Window.orderBy("row_count")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(key).agg(count("*").alias("row_count"))
    ranks = (
        counts.groupBy("row_count")
        .agg(F.sum("row_count").alias("held"))
        .select(
            "row_count",
            (col("row_count") / F.sum("held").over(total_window)).alias("row_share"),
            row_number().over(rank_window).cast("bigint").alias("count_rank"),
        )
    )
    return lookup_join(counts, ranks, ["row_count"]).select(
        key, "row_count", "row_share", "count_rank"
    )


def _compute_join_totals(
    joined: DataFrame, key: str, measure_columns: Sequence[str]
) -> DataFrame:
    return joined.agg(
        count("*").alias("row_count"),
        count_distinct(key).alias("key_count"),
        *[F.sum(name).alias(name) for name in measure_columns],
        F.sum(F.hash("*") % _HASH_RANGE).alias("fingerprint"),
    )


def compare_strategies(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    measure_columns: Sequence[str],
    num_salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Run the same join with each skew mitigation strategy and report its totals and ``run_seconds``.

    'baseline' is a plain join, 'hinted' treats ``key`` as skewed and splits only the hot keys,
    'adaptive' lets AQE detect skew at runtime, and 'salted' salts every key. The ``fingerprint``
    sums a hash of every joined row, which prevents column pruning and serves as a checksum of the result.
    The joined rows are not written, and the session configuration is restored afterwards.
    """
    strategies = {
        "baseline": (_STATIC_PLAN_CONF, lambda: fact.join(dimension, key)),
        "hinted": (_STATIC_PLAN_CONF, lambda: heavy_key_join(fact, dimension, key)),
        "adaptive": (_ADAPTIVE_PLAN_CONF, lambda: fact.join(dimension, key)),
        "salted": (
            _STATIC_PLAN_CONF,
            lambda: salted_join(fact, dimension, key, num_salts).drop(SALT),
        ),
    }
    report_rows = []
    for strategy, (conf, join_fn) in strategies.items():
        with scoped_settings(fact.sparkSession, conf):
            start_time = time.perf_counter()
            totals = _compute_join_totals(join_fn(), key, measure_columns).select(
                lit(strategy).alias("strategy"), "*"
            )
            report_rows.append((*totals.first(), time.perf_counter() - start_time))
    return create_local_df(
        fact.sparkSession,
        report_rows,
        totals.schema.toNullable().add("run_seconds", "double"),
    )
