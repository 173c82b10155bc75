"""Semantic layer and table maintenance queries."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_date

from tierlake.functions.columns import all_not_null
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.loads import LOAD_TIME, newest_load, oldest_load
from tierlake.plans.audits import compute_control_totals
from tierlake.plans.loading import build_load_metadata, iter_new_loads, repair_layout
from tierlake.plans.semantic import (
    MergeResult,
    SemanticLayer,
    dedupe_in_place,
    merge_by_flag,
)
from tierlake.queries.sql_parts import (
    ITEM_VALUES,
    LATEST_LINES,
    max_row_per_key_sql,
    newest,
    oldest,
)
from tierlake.queries.workspace import create_lakehouse, published, read
from tierlake.session import PROLEPTIC_WRITES, materialize, scoped_settings
from tierlake.sources.schemas import INVOICE_KEY
from tierlake.sources.small_lists import create_local_df
from tierlake.sources.table import Snapshot

CURATED_DIMENSIONS = ("item_dim", "entity_dim", "date_dim")


def _merge_report_row(row: Row, result: MergeResult) -> tuple:
    counts = (result.inserted, result.updated, result.unchanged, result.target_rows)
    return row.control_id, row.target_table, result.outcome, *counts


def curated_to_semantic_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each semantic table from its earliest source load, merge the latest, and return the merge metrics."""
    lake = create_lakehouse(spark)
    control = read(spark, data_dir, "load_control")
    for select_load in (oldest_load, newest_load):
        sources = {
            name: Snapshot(select_load(read(spark, data_dir, name)))
            for name in CURATED_DIMENSIONS
        }
        results = SemanticLayer(lake, sources.get).run(control)
    return create_local_df(
        spark,
        [_merge_report_row(row, result) for row, result in results],
        """control_id bigint, target_table string, outcome string, inserted bigint, updated bigint, unchanged bigint,
           target_rows bigint""",
    )


def semantic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest item extract into a table seeded with the earliest, and tag each row with its merge action."""
    items = read(spark, data_dir, "item_dim")
    target = create_lakehouse(spark).table("item_dim").replace(oldest_load(items))
    merge_by_flag(
        target, Snapshot(newest_load(items)), "item_sid", action_column="merge_action"
    )
    return (
        target.read()
        .select(*items.columns, "merge_action")
        .fillna({"merge_action": "kept"})
    )


MERGED_ITEMS_SQL = f"""
    WITH stored AS {oldest("item_dim")}, source AS {max_row_per_key_sql(newest("item_dim"), "item_sid", ITEM_VALUES)}
    SELECT source.*, 'updated' AS merge_action
    FROM stored JOIN source ON stored.item_sid = source.item_sid AND stored.is_current <> source.is_current
    UNION ALL
    SELECT *, 'kept'
    FROM stored ANTI JOIN source ON stored.item_sid = source.item_sid AND stored.is_current <> source.is_current
    UNION ALL
    SELECT *, 'inserted' FROM source ANTI JOIN stored USING (item_sid)"""


def semantic_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a missing semantic table from a source partitioned by division, and return totals per partition."""
    lake = create_lakehouse(spark)
    lake.table("invoice_detail_curated").replace(
        read(spark, data_dir, "invoice_detail"), ["div_sid"]
    )
    target = lake.table("invoice_fact")
    merge_by_flag(
        target,
        lake.find("invoice_detail_curated"),
        "div_sid, invc_num, dt_sid, seq_num",
    )
    totals = compute_control_totals(target.read(), target.partition_by, "sales_amt")
    return totals.select(
        lit(",".join(target.partition_by)).alias("partition_columns"), "*"
    )


DIVISION_PARTITIONS_SQL = """
    SELECT 'div_sid' AS partition_columns, div_sid, count(*) AS row_count, sum(sales_amt)::DECIMAL(22,2) AS sales_amt
    FROM invoice_detail GROUP BY div_sid"""


def dimension_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a semantic table with the earliest item extract, then overwrite it with the latest."""
    items = read(spark, data_dir, "item_dim")
    dimension = create_lakehouse(spark).table("item_dim").replace(oldest_load(items))
    return dimension.replace(newest_load(items)).read()


LATEST_ITEM_SNAPSHOT_SQL = f"SELECT * FROM {newest('item_dim')}"


def item_dim_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the item dimension in place, keeping the most recently loaded row per surrogate key."""
    dimension = (
        create_lakehouse(spark)
        .table("item_dim")
        .replace(read(spark, data_dir, "item_dim"))
    )
    dedupe_in_place(dimension, ["item_sid"], [LOAD_TIME])
    return dimension.read()


LAST_LOADED_ITEMS_SQL = f"SELECT * FROM {max_row_per_key_sql('item_dim', 'item_sid', f'last_loaded_ts, {ITEM_VALUES}')}"


def partition_layout_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair an unpartitioned invoice fact table twice and return daily totals per run; only the first rewrites it."""
    fact = (
        create_lakehouse(spark)
        .table("invoice_fact")
        .replace(read(spark, data_dir, "invoice_detail"))
    )

    def run_repair(run_number: int) -> DataFrame:
        rewritten = repair_layout(fact, ["dt_sid"])
        totals = compute_control_totals(fact.read(), fact.partition_by, "sales_amt")
        return totals.select(
            lit(run_number).alias("run_number"), lit(rewritten).alias("rewritten"), "*"
        )

    return run_repair(1).union(run_repair(2))


DAY_PARTITIONS_PER_REPAIR_SQL = """
    SELECT unnest([1, 2]) AS run_number, unnest([true, false]) AS rewritten, dt_sid, count(*) AS row_count,
           sum(sales_amt)::DECIMAL(22,2) AS sales_amt
    FROM invoice_detail GROUP BY dt_sid"""


def legacy_date_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dates from year 1 to 2999 and read them back as strings and epoch days to show they do not shift."""
    items = read(spark, data_dir, "item_dim").withColumn(
        "created_ts", col("created_dt").cast("timestamp_ntz")
    )
    with scoped_settings(spark, PROLEPTIC_WRITES):
        stored_items = published(items, "item_dim")
    return stored_items.select(
        "item_sid",
        LOAD_TIME,
        col("created_dt").cast("string").alias("created_text"),
        col("created_ts").cast("string").alias("created_ts_text"),
        unix_date("created_dt").alias("created_epoch_day"),
        col("end_dt").cast("string").alias("end_text"),
    )


ITEM_DATES_AS_TEXT_SQL = """
    SELECT item_sid, last_loaded_ts, created_dt::VARCHAR AS created_text,
           created_dt::TIMESTAMP::VARCHAR AS created_ts_text,
           (created_dt - DATE '1970-01-01')::INTEGER AS created_epoch_day, end_dt::VARCHAR AS end_text
    FROM item_dim"""


def _fail_before_commit() -> dict:
    raise InterruptedError("the job stops after its files are written")


def catalog_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a catalog table's daily totals after appends, a failed write, overwrite, format conversion and cleanup."""
    invoices = read(spark, data_dir, "invoice_detail")
    lake = create_lakehouse(spark)
    reports = []
    fact = replace(lake, namespace=lake.root.rpartition("/")[2]).table("invoice_fact")

    def record_totals(stage: str) -> None:
        grouped_by_day = spark.table(fact.entry.name).groupBy(
            lit(stage).alias("stage"), "dt_sid"
        )
        agg_exprs = [
            "count(*) AS row_count",
            "sum(sales_amt) AS sales_amt",
            "count(line_note) AS noted_rows",
        ]
        reports.append(materialize(grouped_by_day.agg(*map(expr, agg_exprs)), stage))

    for load_time, batch in iter_new_loads(
        fact.create_if_absent(invoices.schema, ["dt_sid"]), invoices
    ):
        fact.append(batch, build_load_metadata(load_time))
    record_totals("loaded")
    latest_lines = deduplicate_by_key(
        invoices.filter(all_not_null(INVOICE_KEY)), INVOICE_KEY, [LOAD_TIME]
    )
    with suppress(InterruptedError):
        fact.replace(latest_lines, ["dt_sid"], notes=_fail_before_commit)
    record_totals("stopped")
    fact.replace(latest_lines, ["dt_sid"])
    record_totals("replaced")
    fact.convert("orc")
    record_totals("converted")
    fact.free_superseded()
    record_totals("cleaned")
    return reduce(DataFrame.union, reports)


DAYS_PER_STAGE_SQL = f"""
    SELECT stage, dt_sid, count(*) AS row_count, CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt,
           count(line_note) AS noted_rows
    FROM (SELECT *, unnest(['loaded', 'stopped']) AS stage FROM invoice_detail
          UNION ALL SELECT *, unnest(['replaced', 'converted', 'cleaned']) FROM {LATEST_LINES})
    GROUP BY ALL"""
