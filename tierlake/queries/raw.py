"""Raw layer ingestion queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from tierlake.operators.dedupe import find_key_violations
from tierlake.operators.loads import LOAD_TIME
from tierlake.plans.control import (
    Selection,
    layer_table_name,
    get_table_loads,
    collect_work_rows,
)
from tierlake.plans.raw import MergedRawTable, RawLayer
from tierlake.plans.run_log import LogTarget, LoadOutcome, RunLog
from tierlake.plans.runs import RunFailed
from tierlake.queries.control import RUN_TIME, pending_loads_sql
from tierlake.queries.sql_parts import (
    INVOICE_KEY_LIST,
    INVOICE_VALUES,
    LATEST_LINES,
    not_null_sql,
)
from tierlake.queries.workspace import SOURCE_NAME, create_lakehouse, read
from tierlake.sources.schemas import INVOICE_KEY
from tierlake.sources.small_lists import create_local_df
from tierlake.sources.table import TableNotFoundError

SOURCE_TABLES = ("invoice_detail", "item_history", "item_dim", "date_dim", "entity_dim")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source system extract by table name."""
    if name not in SOURCE_TABLES:
        raise TableNotFoundError(f"the source systems deliver no table {name!r}")
    return read(spark, data_dir, name)


def _ingestion_report_row(row: Row, outcome: LoadOutcome) -> tuple:
    raw_table = row.stored_name and layer_table_name(row, "raw")
    return (
        row.control_id,
        raw_table,
        outcome.load_time,
        outcome.succeeded,
        outcome.counts and outcome.counts.new,
    )


def source_to_raw_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted raw ingestion of the core topic and return the outcome of each attempted table load."""
    lake = create_lakehouse(spark)
    control = read(spark, data_dir, "load_control")
    RunLog(lake).take_over(read(spark, data_dir, "load_log"))
    layer = RawLayer(lake, SOURCE_NAME, partial(read_source, spark, data_dir))
    try:
        results = layer.run(control, Selection("core"), RUN_TIME)
    except RunFailed as exc:
        results = exc.results
    loads_by_id = {
        row.control_id: row for row in collect_work_rows(get_table_loads(control))
    }
    return create_local_df(
        spark,
        [
            _ingestion_report_row(loads_by_id[control_id], outcome)
            for control_id, (outcome,) in results.items()
        ],
        """control_id bigint, raw_table string, last_loaded_ts timestamp_ntz, is_successful_flag boolean,
           new_records bigint""",
    )


_SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_table, count(*) AS size, (SELECT list(column_name) FROM (DESCRIBE {name})) AS names
        FROM {name}"""
    for name in SOURCE_TABLES
)
INGESTION_RESULTS_SQL = f"""
    SELECT control_id, target_schema || '_' || target_table || '_raw' AS raw_table,
           TIMESTAMP '{RUN_TIME}' AS last_loaded_ts,
           coalesce(raw_table IS NOT NULL AND list_has_all(names, string_split(lower(primary_key), ',')), false)
               AS is_successful_flag,
           CASE WHEN is_successful_flag THEN size END AS new_records
    FROM {pending_loads_sql("core", "raw")} LEFT JOIN ({_SOURCE_ROW_COUNTS}) USING (source_table)"""


def raw_invoice_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the invoice extracts into a raw table in load order, keeping the latest record for each line."""
    lake = create_lakehouse(spark)
    log_target = LogTarget("raw", SOURCE_NAME, "sales", "invoice_detail")
    raw = MergedRawTable(
        lake.table("invoice_raw"),
        lake.table("invoice_rejects"),
        INVOICE_KEY,
        partition_by=["dt_sid"],
    )
    raw.catch_up(read(spark, data_dir, "invoice_detail"), log_target, RunLog(lake))
    return raw.table.read()


LATEST_INVOICE_LINES_SQL = f"SELECT * FROM {LATEST_LINES}"


def merge_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice merge keys that are null, duplicated or conflicting within a single load."""
    keys = [LOAD_TIME, "div_sid", "invc_num", "dt_sid", "seq_num"]
    return find_key_violations(read(spark, data_dir, "invoice_detail"), keys)


INVOICE_KEY_VIOLATIONS_SQL = f"""
    SELECT last_loaded_ts, {INVOICE_KEY_LIST}, count(*) AS row_count, count(DISTINCT row({INVOICE_VALUES})) AS variants,
           CASE WHEN NOT ({not_null_sql(INVOICE_KEY_LIST)}) THEN 'null_key' WHEN variants > 1 THEN 'conflict'
                ELSE 'repeat' END AS problem
    FROM invoice_detail GROUP BY last_loaded_ts, {INVOICE_KEY_LIST} HAVING row_count > 1 OR problem = 'null_key'"""
