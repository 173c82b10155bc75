"""Control table and run log queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.audits import check_log_coverage, summarize_log_health
from tierlake.plans.control import (
    CONTROL_TABLE,
    NewTable,
    Selection,
    add_from_template,
    with_run_order,
    get_pending_loads,
    promote,
)
from tierlake.plans.routes import resolve_table_routes
from tierlake.plans.run_log import RunLog, get_latest_logged_load
from tierlake.queries.sql_parts import max_row_per_key_sql, not_null_sql
from tierlake.queries.workspace import create_lakehouse, published, read

# Run hour of the interrupted run that the predefined queries resume.
RUN_TIME = datetime(2024, 3, 25, 3)

_RAW_LIST_COLUMNS = """control_id topic primary_key source_schema source_table target_schema target_table source_format
    target_workspace_name target_destination_workspace target_destination_lakehouse merge_file_path""".split()
_CURATED_LIST_COLUMNS = """control_id primary_key load_type database_name source_schema source_table target_schema
    target_table source_format target_destination_workspace target_destination_lakehouse target_workspace_name
    load_by_date_column_name""".split()


def pending_loads_sql(topic: str, layer: str) -> str:
    """Build SQL for a topic's loadable control rows that have no successful ``layer`` log entry at ``RUN_TIME``."""
    return f"""(
        SELECT * REPLACE (replace(primary_key, ' ', '') AS primary_key) FROM load_control
        WHERE is_enabled AND source_layer = 'OnPrem' AND topic = '{topic}' AND merge_flag = 0
          AND source_table IS NOT NULL AND primary_key IS NOT NULL
          AND NOT EXISTS (
              SELECT 1 FROM load_log
              WHERE layer = '{layer}' AND is_successful_flag AND last_loaded_ts = TIMESTAMP '{RUN_TIME}'
                AND schema_name = target_schema AND table_name = target_table))"""


def raw_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply topic's hourly database tables that are pending ingestion into the raw layer."""
    hourly_selection = Selection(
        "supply",
        source_type="Database",
        trigger_frequency="Hourly",
        source_schemas=["DC", "GL", "EDW"],
    )
    control = read(spark, data_dir, "load_control")
    log = read(spark, data_dir, "load_log")
    return get_pending_loads(control, hourly_selection, log, "raw", RUN_TIME).select(
        *_RAW_LIST_COLUMNS
    )


RAW_WORK_LIST_SQL = f"""
    SELECT {", ".join(_RAW_LIST_COLUMNS)} FROM {pending_loads_sql("supply", "raw")}
    WHERE trigger_frequency = 'Hourly' AND source_type = 'Database' AND source_schema IN ('DC', 'GL', 'EDW')"""


def curated_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply tables pending a curated load, with their run order and load settings."""
    control = read(spark, data_dir, "load_control")
    log = read(spark, data_dir, "load_log")
    pending = get_pending_loads(control, Selection("supply"), log, "curated", RUN_TIME)
    return with_run_order(
        pending.select(*_CURATED_LIST_COLUMNS, "is_edw", "is_incremental")
    )


CURATED_WORK_LIST_SQL = f"""
    SELECT {", ".join(_CURATED_LIST_COLUMNS)},
           (contains(target_schema, 'edw') AND contains(lower(load_by_date_column_name), 'start_dt')) IS TRUE AS is_edw,
           (trim(load_type, ' ') = 'Incremental') IS TRUE AS is_incremental,
           row_number() OVER (ORDER BY target_workspace_name NULLS FIRST, target_schema NULLS FIRST,
                                       target_table NULLS FIRST, control_id)::INTEGER AS run_order
    FROM {pending_loads_sql("supply", "curated")}"""


def control_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the control table with every row targeting the production workspace and lakehouse."""
    promoted = promote(read(spark, data_dir, "load_control"), "ws-prod", "lh-prod")
    return published(promoted, CONTROL_TABLE).drop("field_mapping")


PROMOTED_CONTROL_SQL = """
    SELECT * EXCLUDE (field_mapping)
             REPLACE ('ws-prod' AS target_destination_workspace, 'lh-prod' AS target_destination_lakehouse)
    FROM load_control"""


def control_add_from_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register three fleet dimensions in the control table, using its latest row as the template."""
    new_tables = [
        NewTable("depot_curated", "depot_sid", "depot_dim"),
        NewTable("driver_curated", "driver_sid", "driver_dim"),
        NewTable("trailer_curated", "trailer_sid", "trailer_dim"),
    ]
    extended = add_from_template(read(spark, data_dir, "load_control"), new_tables)
    return published(extended, CONTROL_TABLE).drop("field_mapping")


EXTENDED_CONTROL_SQL = """
    SELECT * EXCLUDE (field_mapping) FROM load_control
    UNION ALL
    SELECT * EXCLUDE (field_mapping, step, stem)
             REPLACE (control_id + step AS control_id, stem || 'curated' AS source_table,
                      stem || 'sid' AS primary_key, stem || 'dim' AS target_table)
    FROM (SELECT *, unnest([1, 2, 3]) AS step, unnest(['depot_', 'driver_', 'trailer_']) AS stem
          FROM load_control WHERE control_id = (SELECT max(control_id) FROM load_control))"""


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every logged attempt to an empty run log, which deduplicates entries by outcome."""
    entries = read(spark, data_dir, "load_log")
    log = RunLog(create_lakehouse(spark))
    log.append(entries)
    return log.read().to(entries.schema)


_OUTCOME_COLUMNS = (
    "layer, source_name, schema_name, table_name, last_loaded_ts, is_successful_flag"
)
_DETAIL_COLUMNS = """expired_records, new_records, updated_records, unchanged_records, error_text,
    target_destination_workspace, target_destination_lakehouse"""
DISTINCT_OUTCOMES_SQL = f"""
    SELECT * FROM {max_row_per_key_sql(f"load_log WHERE {not_null_sql(_OUTCOME_COLUMNS)}", _OUTCOME_COLUMNS, _DETAIL_COLUMNS)}
    UNION ALL
    SELECT * FROM load_log WHERE NOT ({not_null_sql(_OUTCOME_COLUMNS)})"""


def run_log_clear_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete failure entries from a stored run log for runs that also have a successful entry."""
    entries = read(spark, data_dir, "load_log")
    log = RunLog(create_lakehouse(spark))
    log.take_over(entries)
    log.clear_errors()
    return log.read().to(entries.schema)


CLEARED_LOG_SQL = """
    SELECT * FROM load_log entry
    WHERE is_successful_flag IS DISTINCT FROM false OR NOT EXISTS (
        SELECT 1 FROM load_log good
        WHERE good.is_successful_flag AND good.layer = entry.layer AND good.source_name = entry.source_name
          AND good.table_name = entry.table_name AND good.last_loaded_ts = entry.last_loaded_ts)"""


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's unrecovered failure count, last successful load time and changed record count."""
    return summarize_log_health(read(spark, data_dir, "load_log"))


LOG_HEALTH_SQL = """
    WITH runs AS (
        SELECT layer, schema_name, table_name, source_name, last_loaded_ts, bool_or(is_successful_flag) AS succeeded,
               max(coalesce(new_records, 0)::BIGINT + coalesce(updated_records, 0))
                   FILTER (WHERE is_successful_flag) AS changed
        FROM load_log WHERE last_loaded_ts IS NOT NULL AND is_successful_flag IS NOT NULL GROUP BY ALL),
    marked AS (
        SELECT *, max(last_loaded_ts) FILTER (WHERE succeeded)
                      OVER (PARTITION BY layer, schema_name, table_name) AS last_good
        FROM runs)
    SELECT layer, schema_name, table_name, count(*) AS runs, count(*) FILTER (WHERE NOT succeeded) AS failed_runs,
           max(last_good) AS last_success_ts,
           count(*) FILTER (WHERE NOT succeeded AND (last_loaded_ts <= last_good) IS NOT TRUE) AS failures_since,
           coalesce(sum(changed), 0)::BIGINT AS changed_records
    FROM marked GROUP BY ALL"""


def load_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load of three raw tables against the raw layer's log entries."""
    raw_tables = {
        name: read(spark, data_dir, name)
        for name in ("invoice_detail", "item_history", "item_dim")
    }
    return check_log_coverage(raw_tables, read(spark, data_dir, "load_log"))


LOG_COVERAGE_SQL = """
    WITH landed AS (
        SELECT 'invoice_detail' AS table_name, last_loaded_ts, count(*) AS row_count FROM invoice_detail GROUP BY 2
        UNION ALL SELECT 'item_history', last_loaded_ts, count(*) FROM item_history GROUP BY 2
        UNION ALL SELECT 'item_dim', last_loaded_ts, count(*) FROM item_dim GROUP BY 2),
    logged AS (
        SELECT table_name, last_loaded_ts, count(*) FILTER (WHERE is_successful_flag) AS successes FROM load_log
        WHERE layer = 'raw' AND last_loaded_ts IS NOT NULL
          AND table_name IN ('invoice_detail', 'item_history', 'item_dim')
        GROUP BY ALL)
    SELECT table_name, last_loaded_ts, coalesce(row_count, 0) AS row_count,
           CASE WHEN successes > 0 THEN 'succeeded' WHEN successes = 0 THEN 'failed' ELSE 'unlogged' END AS log_status
    FROM landed FULL JOIN logged USING (table_name, last_loaded_ts)"""


def incremental_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw item history from the latest load logged as successful."""
    return get_latest_logged_load(
        read(spark, data_dir, "item_history"),
        read(spark, data_dir, "load_log"),
        "item_history",
    )


NEWEST_LOGGED_HISTORY_SQL = """
    SELECT * FROM item_history
    WHERE last_loaded_ts = coalesce(
        (SELECT max(last_loaded_ts) FROM load_log
         WHERE layer = 'raw' AND table_name = 'item_history' AND is_successful_flag),
        last_loaded_ts)"""


def workspace_table_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each control row's raw and curated table locations in production, and flag collisions."""
    return resolve_table_routes(read(spark, data_dir, "load_control"), "prod").drop(
        "target_workspace_name"
    )


TABLE_ROUTES_SQL = """
    WITH routes AS (
        SELECT control_id, layer,
               'prod - ' || if(target_workspace_name = 'sales_invoice', 'Sales & Invoice', target_workspace_name)
                   AS workspace,
               replace(lower(target_workspace_name), ' ', '_') || '_' || layer AS lakehouse,
               target_schema || '_' || target_table || '_' || layer AS table_name
        FROM (SELECT *, unnest(['raw', 'curated']) AS layer FROM load_control)
        WHERE is_enabled AND source_layer = 'OnPrem' AND merge_flag = 0
          AND source_table IS NOT NULL AND primary_key IS NOT NULL)
    SELECT *, CASE WHEN workspace || lakehouse || table_name IS NULL THEN 'incomplete'
                   WHEN count(*) OVER (PARTITION BY lower(workspace), lower(lakehouse), lower(table_name)) > 1
                   THEN 'shared' ELSE 'ok' END AS route_status
    FROM routes"""
