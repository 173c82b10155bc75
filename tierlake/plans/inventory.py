"""Inventory: item master snapshots, weekly measures and weeks of cover."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    sequence,
    size,
    when,
)

from tierlake.functions.columns import all_not_null, row_mean, null_to_zero
from tierlake.functions.dates import UNKNOWN_DATE_KEY, date_key
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.as_of import as_of_join
from tierlake.operators.joins import tiled_left_join
from tierlake.operators.timelines import merge_timelines, repair_versions
from tierlake.operators.versions import (
    END,
    START,
    get_versions_changed_by_load,
    build_daily_snapshots,
)
from tierlake.plans.purchasing import outstanding_fact
from tierlake.session import materialize
from tierlake.sources.schemas import STOCK_KEY, WEEKLY_MEASURES, get_weekly_columns
from tierlake.sources.table import StoredTable

# Versions that start on or after this date are placeholders and do not belong to any load.
PLACEHOLDER_START = datetime(2400, 1, 1)

ALLOCATION_COLUMNS = [
    "distr_qty_type_1",
    "distr_qty_amount_1",
    "distr_qty_type_2",
    "distr_qty_amount_2",
]
DAILY_STOCK_COLUMNS = [
    "vendor_nbr",
    "total_boh",
    "total_due_in_cases",
    "avg_wkly_mvmnt",
    "temp_out_of_stock_fl",
]


def stock_snapshot(master: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return all item master versions, left-joining the current ones to their item's current allocations.

    Versions that are not current or have a null key get no allocation. They make up most of a long history and
    bypass the join. Rows keep ``master_sid``, ``allocation_sid`` and the validity period. The join can fan out,
    so count each current ``master_sid`` once when summing stock.
    """
    current_allocations = allocations.filter("is_current").withColumnRenamed(
        "item_number", "record_key"
    )
    current_allocations = current_allocations.select(
        *STOCK_KEY, "allocation_sid", *ALLOCATION_COLUMNS
    )
    can_match = all_not_null([*STOCK_KEY, "is_current"]) & col("is_current")
    joined = tiled_left_join(master.filter(can_match), current_allocations, STOCK_KEY)
    return master.filter(~can_match).unionByName(joined, allowMissingColumns=True)


def hourly_stock_snapshot(master: DataFrame, allocations: DataFrame) -> DataFrame:
    """Build the ``stock_snapshot`` of versions opened or closed by the latest load, with its time as ``load_ts``."""
    latest_load_time = (
        master.filter(col(START) < timestamp_ntz_literal(PLACEHOLDER_START))
        .select(F.max(START))
        .scalar()
    )
    return stock_snapshot(
        get_versions_changed_by_load(master, latest_load_time), allocations
    ).withColumn("load_ts", latest_load_time)


def build_allocation_timeline(master: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return each item's stock, allocated cases and free cases for every period in which neither history changed."""
    total_allocated = null_to_zero("distr_qty_amount_1").cast("bigint") + null_to_zero(
        "distr_qty_amount_2"
    )
    keyed_allocations = allocations.withColumnRenamed("item_number", "record_key")
    histories = {
        "stock": master.select(*STOCK_KEY, START, END, "master_sid", "total_boh"),
        "set_aside": keyed_allocations.select(
            *STOCK_KEY, START, END, "allocation_sid", total_allocated.alias("cases")
        ),
    }
    stock_periods = merge_timelines(histories, STOCK_KEY).filter(isnotnull("stock"))
    allocated_cases = null_to_zero("set_aside.cases")
    return stock_periods.select(
        "div_id",
        "record_key",
        "valid_from",
        "valid_to",
        "stock.master_sid",
        "set_aside.allocation_sid",
        "stock.total_boh",
        allocated_cases.alias("allocated_cases"),
        (col("stock.total_boh") - allocated_cases).alias("free_cases"),
    )


def repair_history(
    table: StoredTable, rejects: StoredTable, keys: Sequence[str], sid_column: str
) -> DataFrame:
    """Repair a versioned table in place, and return all its rows with their ``repair_action``.

    Unrepairable rows are appended to ``rejects`` first, so an interrupted run neither loses nor duplicates them.
    """
    repaired = materialize(
        repair_versions(table.read(), keys, sid_column, PLACEHOLDER_START),
        "repaired_versions",
    )
    is_valid = col("repair_action").isin("kept", "repaired")
    if (
        rejects.create_if_absent(repaired.schema).notes.get("source_version")
        != table.version
    ):
        rejects.append(repaired.filter(~is_valid), {"source_version": table.version})
    table.replace(repaired.filter(is_valid).drop("repair_action"), table.partition_by)
    return repaired


def backfill_daily_stock(
    snapshots: StoredTable, master: DataFrame, first_day: date, last_day: date
) -> None:
    """Write each item's stock as of midnight for each day in the range, overwriting only those partitions."""
    versions = master.select(
        "div_id", "record_key", "master_sid", *DAILY_STOCK_COLUMNS, START, END
    )
    daily_stock = build_daily_snapshots(
        versions, STOCK_KEY, "master_sid", first_day, last_day
    )
    partitions = {
        ((first_day + timedelta(offset)).isoformat(),)
        for offset in range((last_day - first_day).days + 1)
    }
    snapshots.create_if_absent(daily_stock.schema, ["snapshot_date"]).rewrite(
        partitions, daily_stock
    )


def join_stock_as_of(po_lines: DataFrame, master: DataFrame) -> DataFrame:
    """Join each purchase order line version to its item's stock as of the version's start time."""
    lines = po_lines.select(
        "po_line_sid",
        "div_id",
        col("item_number").alias("record_key"),
        col(START).alias("as_of"),
    )
    joined = as_of_join(
        lines.distinct(),
        master,
        STOCK_KEY,
        "as_of",
        "master_sid",
        ["total_boh", "avg_wkly_mvmnt"],
    )
    return joined.withColumnRenamed("record_key", "item_number")


def unpivot_weeks(master: DataFrame, moving_avg_weeks: int = 4) -> DataFrame:
    """Unpivot to one row per current version and week, with a trailing moving average of movement.

    All weeks of a version are in one input row, so the moving average needs no window function or shuffle.
    """
    id_columns = ["master_sid", "div_id", "record_key"]
    position = col("_position")
    measure_arrays = [
        array(*get_weekly_columns(measure)).alias(measure)
        for measure in WEEKLY_MEASURES
    ]
    recent_movement = [
        get("movement", position + offset) for offset in range(moving_avg_weeks)
    ]
    return (
        master.filter("is_current")
        .select(*id_columns, *measure_arrays)
        .withColumn("_position", explode(sequence(lit(0), size("movement") - 1)))
        .select(
            *id_columns,
            (position + 1).alias("weeks_ago"),
            *[get(measure, position).alias(measure) for measure in WEEKLY_MEASURES],
            row_mean(recent_movement).alias(f"movement_avg{moving_avg_weeks}"),
        )
    )


def get_current_items(master: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the current version per division and item, deduplicated by the highest ``master_sid``."""
    versions = master.filter(col("is_current") & all_not_null(STOCK_KEY))
    return versions.groupBy("div_id", "record_key").agg(
        *[max_by(name, "master_sid").alias(name) for name in columns]
    )


def weeks_of_cover(
    master: DataFrame, po_lines: DataFrame, po_headers: DataFrame, today: date
) -> DataFrame:
    """Compute each item's open and overdue cases, and the weeks of demand covered by stock plus open orders."""
    required_columns = [
        "div_id",
        "item_number",
        "total_cases_prchsd",
        "total_cases_rcvd",
        "delivery_due_yyddd",
    ]
    open_cases = greatest(
        null_to_zero("total_cases_prchsd").cast("bigint")
        - null_to_zero("total_cases_rcvd"),
        lit(0),
    )
    due_date_key = col("delivery_due_yyddd")
    demand = col("avg_wkly_mvmnt").cast("double")
    is_overdue = (due_date_key < date_key(lit(today))) & (
        due_date_key != UNKNOWN_DATE_KEY
    )
    on_order = (
        outstanding_fact(po_lines, po_headers, required_columns)
        .groupBy("div_id", col("item_number").alias("record_key"))
        .agg(
            count("*").alias("open_lines"),
            F.sum(open_cases).alias("open_cases"),
            F.sum(when(is_overdue, open_cases)).alias("overdue_cases"),
        )
    )
    return (
        get_current_items(master, ["total_boh", "avg_wkly_mvmnt"])
        .join(on_order, ["div_id", "record_key"], "left")
        .fillna(0, ["open_lines", "open_cases", "overdue_cases"])
        .withColumn(
            "weeks_of_cover",
            when(demand > 0, (col("total_boh") + col("open_cases")) / demand),
        )
    )
