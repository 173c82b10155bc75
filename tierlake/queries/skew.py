"""Skewed joins of invoice lines to items, and key frequency and cardinality estimates for sizing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tierlake.operators.joins import SALT, heavy_key_join, salted_join
from tierlake.operators.loads import LOAD_TIME, newest_load
from tierlake.operators.sketches import heavy_keys, running_distinct
from tierlake.plans.skew_study import (
    DEFAULT_SALTS,
    compare_strategies,
    profile_key_distribution,
)
from tierlake.queries.sql_parts import newest
from tierlake.queries.workspace import read

_ITEM_COLUMNS = ["item_num", "div_part", "item_desc", "dept_code", "list_price"]


def _read_lines_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    items = newest_load(read(spark, data_dir, "item_dim")).select(
        "item_sid", *_ITEM_COLUMNS
    )
    return read(spark, data_dir, "invoice_detail").drop(LOAD_TIME), items


def skew_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines per item, with each item's share of rows and its rank by ascending count."""
    return profile_key_distribution(read(spark, data_dir, "invoice_detail"), "item_sid")


ITEM_KEY_PROFILE_SQL = """
    SELECT item_sid, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
           dense_rank() OVER (ORDER BY count(*)) AS count_rank
    FROM invoice_detail GROUP BY item_sid"""


def skew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoice lines to items, detecting hot keys first and splitting only those."""
    lines, items = _read_lines_and_items(spark, data_dir)
    return heavy_key_join(lines, items, "item_sid").select(
        *lines.columns, *_ITEM_COLUMNS
    )


LINES_WITH_ITEMS_SQL = f"""
    SELECT l.* EXCLUDE (last_loaded_ts), {", ".join(_ITEM_COLUMNS)}
    FROM invoice_detail l JOIN {newest("item_dim")} i ON i.item_sid = l.item_sid"""


def skew_join_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoice lines to items, salting every key across seven buckets and keeping the salt in the result."""
    lines, items = _read_lines_and_items(spark, data_dir)
    joined = salted_join(lines, items, "item_sid", DEFAULT_SALTS).select(
        *lines.columns, *_ITEM_COLUMNS, SALT
    )
    return joined.withColumn("salted_item_sid", concat_ws("_", "item_sid", SALT))


def skew_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark four strategies for the skewed join of invoice lines to items; their totals must match."""
    report = compare_strategies(
        *_read_lines_and_items(spark, data_dir), "item_sid", ["sales_amt", "list_price"]
    )
    amounts = [col(name).cast("decimal(22,2)") for name in ("sales_amt", "list_price")]
    return report.select(
        "strategy",
        "row_count",
        col("key_count").alias("item_count"),
        *amounts,
        "run_seconds",
    )


# All columns except the measured run time.
JOIN_TOTALS_PER_STRATEGY_SQL = f"""
    SELECT unnest(['baseline', 'hinted', 'adaptive', 'salted']) AS strategy, count(*) AS row_count,
           count(DISTINCT item_sid) AS item_count, sum(sales_amt)::DECIMAL(22,2) AS sales_amt,
           sum(list_price)::DECIMAL(22,2) AS list_price
    FROM ({LINES_WITH_ITEMS_SQL})"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in a single pass which items, divisions and customers account for at least 1% of invoice lines."""
    return heavy_keys(
        read(spark, data_dir, "invoice_detail"), ["item_sid", "div_sid", "cust_sid"]
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct counts of invoices, items and customers."""
    return running_distinct(
        read(spark, data_dir, "invoice_detail"),
        LOAD_TIME,
        ["invc_num", "item_sid", "cust_sid"],
    )
