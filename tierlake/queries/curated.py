"""Curated layer queries. The reference SQL for SCD2 tables omits ``version_sid``, whose values are arbitrary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierlake.functions.columns import resolve_keys
from tierlake.operators.casting import cast_by_mapping
from tierlake.operators.changes import build_change_feed
from tierlake.operators.loads import is_in_loads, get_load_times
from tierlake.operators.versions import diff_versions
from tierlake.plans.calendar import translate_date_keys, with_calendar_keys
from tierlake.plans.chain import ChainFailed, LayerChain, find_raw_date_dim
from tierlake.plans.control import Selection, get_table_loads, collect_work_rows
from tierlake.plans.curated import (
    CuratedLayer,
    CuratedTable,
    build_calendar_rules,
    mapped_file_name,
    find_source_period_columns,
)
from tierlake.plans.history import HISTORY_FIELDS, HISTORY_WEEK, with_history_week
from tierlake.plans.raw import RawLayer
from tierlake.plans.routes import Routes
from tierlake.plans.run_log import LogTarget, LoadOutcome, RunLog
from tierlake.plans.runs import RunFailed
from tierlake.queries.control import RUN_TIME
from tierlake.queries.raw import read_source
from tierlake.queries.sql_parts import (
    INVOICES_WITH_DATE_KEYS,
    INVOICE_KEY_LIST,
    INVOICE_VALUES,
    INVOICE_VERSIONS,
    ITEM_VALUES,
    REKEYED_DATE_DIM,
    TYPED_HISTORY,
    max_row_per_key_sql,
    incremental_versions_sql,
    not_null_sql,
)
from tierlake.queries.workspace import SOURCE_NAME, create_lakehouse, published, read
from tierlake.sources.mapping import MAPPING_TABLE, get_fields_by_file, build_mapping_df
from tierlake.sources.schemas import HISTORY_FIELD_TYPES, HISTORY_KEY, INVOICE_KEY
from tierlake.sources.small_lists import create_local_df
from tierlake.sources.table import Lakehouse


def _to_load_report_row(control_id: int, outcome: LoadOutcome) -> tuple:
    counts = outcome.counts
    if counts is None:
        return control_id, None, False, None, None, None, None
    return (
        control_id,
        outcome.load_time,
        True,
        counts.new,
        counts.updated,
        counts.unchanged,
        counts.expired,
    )


def _build_history_mapping(control: DataFrame) -> DataFrame:
    history_loads = collect_work_rows(control.filter("source_table = 'item_history'"))
    return build_mapping_df(
        control.sparkSession,
        {mapped_file_name(row): HISTORY_FIELDS for row in history_loads},
    )


def raw_to_curated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 table for every control row in the core topic and return the record counts of each load."""
    control = read(spark, data_dir, "load_control")
    layer = CuratedLayer(
        create_lakehouse(spark),
        SOURCE_NAME,
        build_calendar_rules(lambda: read(spark, data_dir, "date_dim")),
        read_raw=lambda row: read_source(spark, data_dir, row.source_table),
        honour_source_dates=False,
    )
    try:
        results = layer.run(
            control, Selection("core"), RUN_TIME, _build_history_mapping(control)
        )
    except RunFailed as exc:
        results = exc.results
    return create_local_df(
        spark,
        [
            _to_load_report_row(control_id, outcome)
            for control_id, outcomes in results.items()
            for outcome in outcomes
        ],
        """control_id bigint, last_loaded_ts timestamp_ntz, is_successful_flag boolean, new_records bigint,
           updated_records bigint, unchanged_records bigint, expired_records bigint""",
    )


def source_to_semantic_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the core topic through the raw, curated and semantic layers and return each stored table's control totals."""
    control = read(spark, data_dir, "load_control")
    lake = create_lakehouse(spark)
    routes = Routes.of(control, "prod", lake.root)
    raw_layer = RawLayer(
        lake,
        SOURCE_NAME,
        partial(read_source, spark, data_dir),
        routes,
        keep_load_times=True,
    )
    rules = build_calendar_rules(
        lambda: find_raw_date_dim(control, lake, routes)
        or read(spark, data_dir, "date_dim")
    )
    pipeline = LayerChain(
        raw_layer,
        CuratedLayer(
            lake, SOURCE_NAME, rules, honour_source_dates=False, routes=routes
        ),
    )
    try:
        return pipeline.run(
            control, Selection("core"), RUN_TIME, _build_history_mapping(control)
        )
    except ChainFailed as exc:
        return exc.totals


def _read_dated_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return translate_date_keys(
        read(spark, data_dir, "invoice_detail"), read(spark, data_dir, "date_dim")
    )


def _curate_invoices(lake: Lakehouse, invoice_lines: DataFrame) -> DataFrame:
    curated = CuratedTable(
        lake.table("invoice_detail_curated"),
        INVOICE_KEY,
        incremental=True,
        partition_by=["dt_sid"],
    )
    curated.catch_up(
        invoice_lines,
        LogTarget("curated", SOURCE_NAME, "sales", "invoice_detail"),
        RunLog(lake),
    )
    return curated.table.read()


def curated_invoice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load invoice lines into an SCD2 fact table with calendar keys, partitioned by day."""
    return _curate_invoices(
        create_lakehouse(spark), _read_dated_invoice_lines(spark, data_dir)
    )


INVOICE_VERSIONS_SQL = f"SELECT * FROM {INVOICE_VERSIONS}"


def curated_late_load_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the second invoice load as a late arrival and return the versions it adds, removes or redates."""
    lake = create_lakehouse(spark)
    invoice_lines = _read_dated_invoice_lines(spark, data_dir)
    is_late_load = is_in_loads(
        get_load_times(read(spark, data_dir, "invoice_detail"))[1:2]
    )
    before = _curate_invoices(lake, invoice_lines.filter(~is_late_load))
    after = _curate_invoices(lake, invoice_lines)
    return diff_versions(
        before,
        after,
        ["div_sid", "invc_num", "dt_sid", "seq_num"],
        ["ship_qty", "sales_amt"],
    )


_ON_TIME_INVOICES = f"""(
    SELECT * FROM {INVOICES_WITH_DATE_KEYS} WHERE last_loaded_ts IS DISTINCT FROM
        (SELECT DISTINCT last_loaded_ts FROM invoice_detail ORDER BY last_loaded_ts LIMIT 1 OFFSET 1))"""
SPLICED_VERSIONS_SQL = f"""
    SELECT {INVOICE_KEY_LIST}, effective_start_date,
           CASE WHEN b.is_current IS NULL THEN 'added' WHEN a.is_current IS NULL THEN 'removed'
                WHEN a.effective_end_date IS DISTINCT FROM b.effective_end_date THEN 'redated' END AS change_type,
           b.effective_end_date AS old_end_date, a.effective_end_date AS new_end_date,
           coalesce(a.ship_qty, b.ship_qty) AS ship_qty, coalesce(a.sales_amt, b.sales_amt) AS sales_amt
    FROM {incremental_versions_sql(_ON_TIME_INVOICES, INVOICE_KEY_LIST, INVOICE_VALUES, order=INVOICE_VALUES)} b
    FULL JOIN {INVOICE_VERSIONS} a USING ({INVOICE_KEY_LIST}, effective_start_date)
    WHERE change_type IS NOT NULL"""


def curated_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the mainframe history using its stored field mapping and load it incrementally into an SCD2 table."""
    lake = create_lakehouse(spark)
    file_name = "vsam_item_history"
    mapping = lake.table(MAPPING_TABLE).replace(
        build_mapping_df(spark, {file_name: HISTORY_FIELDS})
    )
    fields = get_fields_by_file(mapping.read(), [file_name])[file_name]
    curated = CuratedTable(
        lake.table(f"{file_name}_curated"),
        keys=[*HISTORY_KEY, HISTORY_WEEK],
        incremental=True,
        partition_by=[HISTORY_WEEK],
        columns=[*(field.name for field in fields), HISTORY_WEEK],
    )
    typed_history = with_history_week(
        cast_by_mapping(read(spark, data_dir, "item_history"), fields)
    )
    curated.catch_up(
        typed_history,
        LogTarget("curated", SOURCE_NAME, "vsam", "item_history"),
        RunLog(lake),
    )
    return curated.table.read().drop(HISTORY_WEEK)


HISTORY_VERSIONS_SQL = "SELECT * FROM " + incremental_versions_sql(
    TYPED_HISTORY,
    "history_div, history_item_number, history_record_type, history_date_yyddd",
    ", ".join(name for name in HISTORY_FIELD_TYPES if name not in HISTORY_KEY),
    order="record_sid",
)


def curated_item_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current items of each full extract into an SCD2 table, expiring items missing from the extract."""
    lake = create_lakehouse(spark)
    log_target = LogTarget("curated", SOURCE_NAME, "stock", "item")
    curated = CuratedTable(
        lake.table("item_curated"),
        keys=["item_num", "div_part"],
        incremental=False,
        columns=[
            "div_part",
            "item_num",
            "item_desc",
            "dept_code",
            "list_price",
            "storage_class",
        ],
        condition="is_current",
    )
    curated.catch_up(read(spark, data_dir, "item_dim"), log_target, RunLog(lake))
    return curated.table.read()


_ITEM_LOADS = """(
    SELECT last_loaded_ts, lag(last_loaded_ts) OVER loads AS previous_load, lead(last_loaded_ts) OVER loads AS next_load
    FROM (SELECT DISTINCT last_loaded_ts FROM item_dim) WINDOW loads AS (ORDER BY last_loaded_ts))"""
_ITEM_KEY = "div_part, item_num"
_SNAPSHOTS = max_row_per_key_sql(
    f"item_dim WHERE is_current AND {not_null_sql(_ITEM_KEY)}",
    f"{_ITEM_KEY}, last_loaded_ts",
    f"item_sid, {ITEM_VALUES}",
)
_TRACKED_COLUMNS = "item_desc, dept_code, list_price, storage_class"
ITEM_VERSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, lag(row(last_loaded_ts, {_TRACKED_COLUMNS})) OVER (PARTITION BY {_ITEM_KEY} ORDER BY last_loaded_ts)
                  IS DISTINCT FROM row(previous_load, {_TRACKED_COLUMNS}) AS opens
        FROM {_SNAPSHOTS} JOIN {_ITEM_LOADS} USING (last_loaded_ts)),
    numbered AS (
        SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY {_ITEM_KEY} ORDER BY last_loaded_ts) AS version
        FROM marked)
    SELECT {_ITEM_KEY}, {_TRACKED_COLUMNS}, min(last_loaded_ts) AS effective_start_date,
           arg_max_null(next_load, last_loaded_ts) AS effective_end_date, effective_end_date IS NULL AS is_current
    FROM numbered GROUP BY {_ITEM_KEY}, version, {_TRACKED_COLUMNS}"""


def curated_source_dated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item dimension using the source's effective dates, retaining versions missing from later extracts.

    The key and load type come from the dimension's first control row, defaulting to a full load keyed by ``item_sid``.
    """
    lake = create_lakehouse(spark)
    items = read(spark, data_dir, "item_dim")
    loads = get_table_loads(
        read(spark, data_dir, "load_control"),
        Selection("core", source_tables=["item_dim"]),
    )
    control_row = (
        loads.filter("target_table = 'item_dim'").orderBy("control_id").first()
    )
    start_column = (
        control_row.load_by_date_column_name
        if control_row and control_row.is_edw
        else "start_dt"
    )
    curated = CuratedTable(
        lake.table("item_dim_curated"),
        keys=resolve_keys(
            control_row.primary_key if control_row else "item_sid", items.columns
        ),
        incremental=bool(control_row and control_row.is_incremental),
        source_period=find_source_period_columns(start_column, items.columns),
    )
    curated.catch_up(
        items, LogTarget("curated", SOURCE_NAME, "stock", "item_dim"), RunLog(lake)
    )
    return curated.table.read()


_ITEMS_WITH_START_DATE = "(SELECT *, coalesce(start_dt, DATE '1900-01-01')::TIMESTAMP AS effective_start_date FROM item_dim)"
_LAST_SEEN_ITEMS = max_row_per_key_sql(
    _ITEMS_WITH_START_DATE,
    "item_sid, effective_start_date",
    f"last_loaded_ts, {ITEM_VALUES}",
)
SOURCE_DATED_ITEMS_SQL = f"""
    SELECT *, effective_end_date IS NULL AS is_current FROM (
        SELECT item_sid, {ITEM_VALUES} AS source_is_current, effective_start_date,
               CASE WHEN end_dt < DATE '2999-01-01' THEN end_dt::TIMESTAMP
                    WHEN next_load IS NOT NULL THEN greatest(next_load, effective_start_date) END AS effective_end_date
        FROM {_LAST_SEEN_ITEMS} JOIN {_ITEM_LOADS} USING (last_loaded_ts))"""


def item_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive item extracts, including those that do not affect the current flag."""
    return build_change_feed(read(spark, data_dir, "item_dim"), ["item_sid"])


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in ITEM_VALUES.split(", ")
)
ITEM_CHANGES_SQL = f"""
    WITH extracts AS (
        FROM {max_row_per_key_sql("item_dim", "item_sid, last_loaded_ts", ITEM_VALUES)} JOIN {_ITEM_LOADS} USING (last_loaded_ts))
    SELECT coalesce(b.last_loaded_ts, a.next_load) AS last_loaded_ts, coalesce(b.item_sid, a.item_sid) AS item_sid,
           CASE WHEN a.item_sid IS NULL THEN 'insert' WHEN b.item_sid IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
    FROM (FROM extracts WHERE next_load IS NOT NULL) a
    FULL JOIN (FROM extracts WHERE previous_load IS NOT NULL) b
      ON b.item_sid = a.item_sid AND b.last_loaded_ts = a.next_load
    WHERE changed_columns IS DISTINCT FROM ''"""


def curated_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension with calendar keys, retaining the legacy key so that fact tables can be remapped."""
    return published(
        with_calendar_keys(read(spark, data_dir, "date_dim")), "date_dim_curated"
    )


CALENDAR_KEYED_DATES_SQL = f"SELECT * FROM {REKEYED_DATE_DIM}"


def invoice_date_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the invoice lines' legacy date keys with calendar keys from the current date dimension."""
    return translate_date_keys(
        read(spark, data_dir, "invoice_detail"), read(spark, data_dir, "date_dim")
    )


CALENDAR_KEYED_INVOICES_SQL = f"SELECT * FROM {INVOICES_WITH_DATE_KEYS}"
