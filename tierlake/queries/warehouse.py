"""Warehouse queries: upserts, the end-to-end invoice pipeline and invoice reports."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.loads import LOAD_TIME
from tierlake.plans.backfill import copy_slices, reconcile
from tierlake.plans.invoice_flow import InvoiceFlow
from tierlake.plans.refresh import WarehouseRefresh
from tierlake.plans.sales import find_invoice_orphan_keys, build_sales_rollup
from tierlake.plans.warehouse import (
    DIVISIONS,
    ORDER_TYPES,
    CodeDimension,
    stage_invoices,
)
from tierlake.queries.sql_parts import (
    CURRENT_DAYS,
    INVOICE_KEY_LIST,
    INVOICE_VERSIONS,
    LATEST_LINES,
    not_null_sql,
    newest,
)
from tierlake.queries.workspace import (
    SOURCE_NAME,
    create_lakehouse,
    create_stream_store,
    read_latest_codes_and_items,
    read,
)
from tierlake.sources.extracts import ExtractReader
from tierlake.streaming.store import BATCH_BYTES
from tierlake.streaming.upserts import DAILY_SALES, upsert_daily_sales


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "invoice_detail")


def _read_invoice_star_schema(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _invoices(spark, data_dir),
        *read_latest_codes_and_items(spark, data_dir),
        read(spark, data_dir, "date_dim"),
    ]


def invoice_insert_only_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each invoice load into the warehouse fact table, inserting new keys and never updating existing rows."""
    fact = create_lakehouse(spark).table("invoice_fact")
    stage_invoices(fact, _invoices(spark, data_dir))
    return fact.read()


FIRST_STAGED_LINES_SQL = f"""
    SELECT * FROM invoice_detail
    QUALIFY NOT ({not_null_sql(INVOICE_KEY_LIST)})
         OR last_loaded_ts = min(last_loaded_ts) OVER (PARTITION BY {INVOICE_KEY_LIST})"""


def _staged_dimension_sql(dimension: CodeDimension) -> str:
    """Build a query that takes the rows of each key's first load and applies updates from later loads in order."""
    return f"""
        WITH RECURSIVE staged AS (
            SELECT * EXCLUDE (last_loaded_ts), dense_rank() OVER (ORDER BY last_loaded_ts) AS step
            FROM entity_dim WHERE cls_typ = '{dimension.code_class}'),
        closings AS (SELECT step, entity_sid, start_dt, is_current, max(end_dt) AS end_dt FROM staged GROUP BY ALL),
        stored AS (
            SELECT * FROM (SELECT * FROM staged QUALIFY step = min(step) OVER (PARTITION BY entity_sid))
            UNION ALL
            SELECT s.* REPLACE (s.step + 1 AS step, coalesce(c.is_current, s.is_current) AS is_current,
                                CASE WHEN c.step IS NULL THEN s.end_dt ELSE c.end_dt END AS end_dt)
            FROM stored s LEFT JOIN closings c
              ON c.step = s.step + 1 AND c.entity_sid = s.entity_sid AND c.start_dt = s.start_dt
             AND c.is_current <> s.is_current
            WHERE s.step < (SELECT max(step) FROM staged))
        SELECT {", ".join(dimension.columns)} FROM stored WHERE step = (SELECT max(step) FROM staged)"""


def division_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each code table extract into the division dimension."""
    dimension = create_lakehouse(spark).table("division_dim")
    DIVISIONS.stage(dimension, read(spark, data_dir, "entity_dim"))
    return dimension.read()


DIVISION_DIMENSION_SQL = _staged_dimension_sql(DIVISIONS)


def order_type_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each code table extract into the order type dimension."""
    dimension = create_lakehouse(spark).table("order_type_dim")
    ORDER_TYPES.stage(dimension, read(spark, data_dir, "entity_dim"))
    return dimension.read()


ORDER_TYPE_DIMENSION_SQL = _staged_dimension_sql(ORDER_TYPES)


def warehouse_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse's dimensions and facts at every load time, and return their totals after each refresh."""
    warehouse = WarehouseRefresh(
        create_lakehouse(spark), partial(read, spark, data_dir)
    )
    warehouse.catch_up()
    return warehouse.totals.read()


def division_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the invoice fact table by division: one run stops halfway, the next resumes, and a third is a no-op."""
    invoices = _invoices(spark, data_dir)
    lake = create_lakehouse(spark)
    copy_slices(invoices, lake.table("invoice_fact"), "div_sid", steps=2, stop_after=1)
    for _ in range(2):
        copy_slices(invoices, lake.table("invoice_fact"), "div_sid")
    return lake.table("invoice_fact").read()


LINES_WITH_DIVISION_SQL = "SELECT * FROM invoice_detail WHERE div_sid IS NOT NULL"


def backfill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the invoice fact table by division against the rows loaded before 2024-03-20."""
    source = _invoices(spark, data_dir)
    target = source.filter(
        col(LOAD_TIME) < timestamp_ntz_literal(datetime(2024, 3, 20))
    )
    return reconcile(source, target, "div_sid", "sales_amt").withColumnRenamed(
        "gap", "sales_gap"
    )


DIVISION_RECONCILIATION_SQL = """
    SELECT div_sid, count(*) AS source_rows, count(*) FILTER (WHERE copied) AS target_rows,
           coalesce(sum(sales_amt) FILTER (WHERE NOT copied), 0)::DECIMAL(22,2) AS sales_gap,
           CASE target_rows WHEN 0 THEN 'pending' WHEN source_rows THEN 'complete' ELSE 'partial' END AS copy_status
    FROM (SELECT *, last_loaded_ts < TIMESTAMP '2024-03-20' AS copied FROM invoice_detail)
    WHERE div_sid IS NOT NULL GROUP BY div_sid"""


def invoice_source_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each invoice load through all four layers and return per-layer control totals after each load."""
    pipeline = InvoiceFlow(
        create_lakehouse(spark), read(spark, data_dir, "date_dim"), SOURCE_NAME
    )
    pipeline.catch_up(_invoices(spark, data_dir))
    return pipeline.totals.read()


LAYER_TOTALS_SQL = f"""
    WITH loads AS (
        SELECT DISTINCT last_loaded_ts, unnest(['raw', 'curated', 'semantic', 'warehouse']) AS layer
        FROM invoice_detail),
    versions AS {INVOICE_VERSIONS},
    held AS (
        SELECT 'raw' AS layer, last_loaded_ts AS added, NULL::TIMESTAMP AS closed, sales_amt FROM invoice_detail
        UNION ALL
        SELECT unnest(['curated', 'semantic']), effective_start_date, effective_end_date, sales_amt FROM versions
        UNION ALL
        SELECT 'warehouse', min(effective_start_date), NULL, arg_min_null(sales_amt, effective_start_date)
        FROM versions GROUP BY {INVOICE_KEY_LIST})
    SELECT loads.layer, last_loaded_ts, count(added) AS row_count,
           count(added) FILTER (WHERE closed IS NULL OR closed > last_loaded_ts) AS current_rows,
           (sum(sales_amt) FILTER (WHERE closed IS NULL OR closed > last_loaded_ts))::DECIMAL(22,2) AS sales_amt
    FROM loads LEFT JOIN held ON held.layer = loads.layer AND added <= last_loaded_ts GROUP BY ALL"""


def invoice_star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by division, department and day, with subtotals and a grand total."""
    return build_sales_rollup(*_read_invoice_star_schema(spark, data_dir))


SALES_ROLLUP_SQL = f"""
    WITH divisions AS (SELECT entity_sid AS div_sid, max(cls_id) AS div_id FROM {newest("entity_dim")} GROUP BY 1),
    items AS (SELECT item_sid, max(dept_code) AS dept_code FROM {newest("item_dim")} GROUP BY 1)
    SELECT (3 - bit_count(grouping(div_id, dept_code, dt)))::INTEGER AS group_depth, div_id, dept_code, dt,
           count(*) AS line_count, count(DISTINCT invc_num) AS invoice_count, sum(ship_qty)::BIGINT AS ship_qty,
           sum(sales_amt)::DECIMAL(22,2) AS sales_amt, sum(cost_amt)::DECIMAL(22,2) AS cost_amt
    FROM {LATEST_LINES}
    LEFT JOIN divisions USING (div_sid) LEFT JOIN items USING (item_sid) LEFT JOIN {CURRENT_DAYS} USING (dt_sid)
    GROUP BY ROLLUP (div_id, dept_code, dt) HAVING line_count > 0"""


def invoice_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice foreign keys (date, item, division and order type) with no matching dimension row."""
    return find_invoice_orphan_keys(*_read_invoice_star_schema(spark, data_dir))


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS row_count,
               sum(sales_amt)::DECIMAL(22,2) AS sales_amt
        FROM invoice_detail ANTI JOIN ({dimension_keys_sql}) USING ({key}) GROUP BY {key}"""
    for key, dimension_keys_sql in {
        "dt_sid": "SELECT dt_sid FROM date_dim WHERE is_current",
        "item_sid": f"SELECT item_sid FROM {newest('item_dim')}",
        "div_sid": f"SELECT entity_sid AS div_sid FROM {newest('entity_dim')} WHERE cls_typ = 'DIV'",
        "order_typ_sid": f"SELECT entity_sid AS order_typ_sid FROM {newest('entity_dim')} WHERE cls_typ = 'OPORD'",
    }.items()
)


def invoice_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines into daily totals per division, with corrections replacing earlier versions of a line."""
    store = create_stream_store(spark)
    reader = ExtractReader(spark, data_dir)
    upsert_daily_sales(
        store, reader.stream("invoice_detail", BATCH_BYTES), reader.read("date_dim")
    )
    return store.stored(DAILY_SALES).read()


DAILY_SALES_SQL = f"""
    SELECT div_sid, dt, count(*) AS line_count, coalesce(sum(ship_qty), 0)::BIGINT AS ship_qty,
           coalesce(sum(sales_amt), 0)::DECIMAL(22,2) AS sales_amt
    FROM {LATEST_LINES} JOIN {CURRENT_DAYS} USING (dt_sid) GROUP BY div_sid, dt"""
