"""Inventory queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.operators.versions import PERIOD_COLUMNS, find_integrity_violations
from tierlake.plans import inventory, item_links
from tierlake.plans.forecasts import forecast_demand
from tierlake.queries.purchasing import OUTSTANDING_LINES_SQL, read_lines_and_headers
from tierlake.queries.sql_parts import max_row_per_key_sql, not_null_sql
from tierlake.queries.workspace import create_lakehouse, build_semantic_fact, read
from tierlake.sources.schemas import (
    STOCK_KEY,
    WEEKLY_MEASURES,
    HISTORY_WEEKS,
    get_weekly_columns,
)

# Date of the latest extracts.
TODAY = date(2024, 3, 25)

_KEY = "div_id, record_key"
_ITEMS = max_row_per_key_sql(
    f"item_master WHERE is_current AND {not_null_sql(_KEY)}", _KEY, "master_sid"
)


def _read_item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "item_master")


def _snapshot_sql(extra_columns: str = "") -> str:
    return f"""
        SELECT m.*, allocation_sid, {", ".join(inventory.ALLOCATION_COLUMNS)}{extra_columns}
        FROM item_master m LEFT JOIN item_allocation a
          ON a.div_id = m.div_id AND a.item_number = m.record_key AND m.is_current AND a.is_current"""


def inventory_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily inventory fact table: the item master with allocations joined to its current versions."""
    return build_semantic_fact(spark, data_dir, "inventory_daily_fact")


STOCK_SNAPSHOT_SQL = _snapshot_sql()


def inventory_hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly inventory fact table: versions opened or closed by the latest load, with their allocations."""
    return build_semantic_fact(spark, data_dir, "inventory_hourly_fact")


_LATEST_START = "(SELECT max(effective_start_date) FROM item_master WHERE year(effective_start_date) < 2400)"
HOURLY_STOCK_SNAPSHOT_SQL = f"""
    {_snapshot_sql(f", {_LATEST_START} AS load_ts")}
    WHERE {_LATEST_START} IN (m.effective_start_date, m.effective_end_date)"""


def inventory_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-to-date inventory snapshots, as of midnight each day, from the SCD2 item master."""
    snapshots = create_lakehouse(spark).table("inventory_daily_history")
    inventory.backfill_daily_stock(
        snapshots, _read_item_master(spark, data_dir), TODAY.replace(day=1), TODAY
    )
    return snapshots.read()


_EFFECTIVE_VERSIONS = f"""(SELECT DATE '2024-03-01' + range::INTEGER AS snapshot_date FROM range(25))
    JOIN item_master ON effective_start_date <= snapshot_date AND coalesce(effective_end_date > snapshot_date, true)
    WHERE {not_null_sql(_KEY)}"""
DAILY_STOCK_SQL = f"""
    SELECT snapshot_date, {_KEY}, master_sid, {", ".join(inventory.DAILY_STOCK_COLUMNS)}
    FROM {max_row_per_key_sql(_EFFECTIVE_VERSIONS, f"snapshot_date, {_KEY}", "effective_start_date, master_sid")}"""


def po_item_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase order line to its item's inventory as of the time the line was recorded."""
    return inventory.join_stock_as_of(
        read(spark, data_dir, "po_lines"), _read_item_master(spark, data_dir)
    )


_CANDIDATES = """(
    SELECT po_line_sid, l.div_id, item_number, l.effective_start_date AS as_of, master_sid, m.total_boh, avg_wkly_mvmnt,
           m.effective_start_date AS started
    FROM po_lines l LEFT JOIN item_master m
      ON m.div_id = l.div_id AND m.record_key = l.item_number AND m.effective_start_date <= l.effective_start_date
     AND coalesce(m.effective_end_date, 'infinity') > l.effective_start_date)"""
STOCK_AS_OF_SQL = f"""
    SELECT * EXCLUDE (started) FROM {max_row_per_key_sql(_CANDIDATES, "po_line_sid", "started, master_sid")}"""


def version_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose SCD2 history has overlaps, gaps, inverted date ranges or multiple current versions."""
    return find_integrity_violations(
        _read_item_master(spark, data_dir), ["div_id", "record_key"], "master_sid"
    )


VERSION_VIOLATIONS_SQL = f"""
    SELECT {_KEY}, count(*) AS version_count, count(*) FILTER (WHERE is_current) AS current_versions,
           count(*) FILTER (WHERE ends > next_start) AS overlap_count,
           count(*) FILTER (WHERE ends < next_start) AS gap_count,
           count(*) FILTER (WHERE ends < starts) AS inverted_count
    FROM (SELECT *, effective_start_date AS starts, coalesce(effective_end_date, 'infinity') AS ends,
                 lead(starts) OVER (PARTITION BY {_KEY} ORDER BY starts, master_sid) AS next_start
          FROM item_master WHERE {not_null_sql(_KEY)})
    GROUP BY {_KEY} HAVING current_versions > 1 OR overlap_count + gap_count + inverted_count > 0"""


def inventory_weeks_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the item master's 39 weekly columns to one row per item and week, with a four-week moving average."""
    return inventory.unpivot_weeks(_read_item_master(spark, data_dir))


_WEEK_ROWS = " UNION ALL ".join(f"""SELECT master_sid, {_KEY}, {week} AS weeks_ago,
               {", ".join(f"week_{measure}_{week} AS {measure}" for measure in WEEKLY_MEASURES)}
        FROM item_master WHERE is_current""" for week in range(1, HISTORY_WEEKS + 1))
ITEM_WEEKS_SQL = f"""
    SELECT *, avg(movement) OVER (PARTITION BY master_sid ORDER BY weeks_ago ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
              AS movement_avg4
    FROM ({_WEEK_ROWS})"""


def inventory_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weeks of cover per item from on-hand inventory and outstanding orders."""
    return inventory.weeks_of_cover(
        _read_item_master(spark, data_dir),
        *read_lines_and_headers(spark, data_dir),
        TODAY,
    )


WEEKS_OF_COVER_SQL = f"""
    WITH orders AS (
        SELECT *, greatest(coalesce(total_cases_prchsd, 0)::BIGINT - coalesce(total_cases_rcvd, 0), 0) AS cases,
               delivery_due_yyddd BETWEEN 19000102 AND 20240324 AS overdue
        FROM ({OUTSTANDING_LINES_SQL}))
    SELECT i.div_id, record_key, i.total_boh, avg_wkly_mvmnt, count(po_nbr) AS open_lines,
           coalesce(sum(cases), 0)::BIGINT AS open_cases,
           coalesce(sum(cases) FILTER (WHERE overdue), 0)::BIGINT AS overdue_cases,
           CASE WHEN avg_wkly_mvmnt > 0 THEN (i.total_boh + open_cases) / avg_wkly_mvmnt::DOUBLE END AS weeks_of_cover
    FROM {_ITEMS} i LEFT JOIN orders o ON o.div_id = i.div_id AND o.item_number = i.record_key
    GROUP BY i.div_id, record_key, i.total_boh, avg_wkly_mvmnt"""


def item_replacement_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each item's replacement chain, at any depth, to the final stocked item and flag cycles."""
    return item_links.resolve_replacement_chains(_read_item_master(spark, data_dir))


REPLACEMENT_CHAINS_SQL = f"""
    WITH RECURSIVE items AS MATERIALIZED (SELECT {_KEY}, nullif(repl_itm, 0) AS successor FROM {_ITEMS}),
    chains AS (
        SELECT {_KEY}, record_key AS final_item, 0 AS hops, if(successor IS NULL, 'resolved', 'dangling') AS status
        FROM items i ANTI JOIN items s ON s.div_id = i.div_id AND s.record_key = i.successor
        UNION ALL
        SELECT i.div_id, i.record_key, final_item, hops + 1, status
        FROM chains c JOIN items i ON i.div_id = c.div_id AND i.successor = c.record_key)
    SELECT {_KEY}, final_item, hops, coalesce(status, 'loop') AS chain_status
    FROM items LEFT JOIN chains USING ({_KEY})"""


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items connected by replacement, full-case or single-unit links, and sum inventory per family."""
    return item_links.families(_read_item_master(spark, data_dir))


ITEM_FAMILIES_SQL = f"""
    WITH RECURSIVE items AS MATERIALIZED {_ITEMS},
    links AS MATERIALIZED (
        SELECT l.div_id, unnest([l.record_key, other]) AS here, unnest([other, l.record_key]) AS there
        FROM (SELECT {_KEY}, unnest([repl_itm, itemnofull, itemnounit]) AS other FROM items) l
        JOIN items i ON i.div_id = l.div_id AND i.record_key = other AND other <> 0),
    reached AS (
        SELECT {_KEY}, record_key AS relative FROM items
        UNION
        SELECT r.div_id, there, relative FROM reached r JOIN links l ON l.div_id = r.div_id AND here = record_key
        WHERE relative < there)
    SELECT {_KEY}, family_key, count(*) OVER family AS family_size,
           coalesce(sum(total_boh) OVER family, 0)::BIGINT AS family_boh
    FROM items JOIN (SELECT {_KEY}, min(relative) AS family_key FROM reached GROUP BY ALL) USING ({_KEY})
    WINDOW family AS (PARTITION BY div_id, family_key)"""


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's demand for the latest week from the previous twelve, and include the held-out actual."""
    holdout_column, *history_columns = get_weekly_columns("movement")
    current_items = _read_item_master(spark, data_dir).filter("is_current")
    items = current_items.select(
        "master_sid",
        "div_id",
        "record_key",
        col(holdout_column).alias("actual"),
        *history_columns,
    )
    return forecast_demand(items, history_columns).drop(*history_columns)


def inventory_allocation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the inventory and allocation histories into a timeline of unallocated cases per item."""
    return inventory.build_allocation_timeline(
        _read_item_master(spark, data_dir), read(spark, data_dir, "item_allocation")
    )


def _effective_versions_sql(relation: str, value_columns: str) -> str:
    return f"""(
        SELECT {_KEY}, valid_from, max(struct_pack(effective_start_date, {value_columns})) AS winner
        FROM moments JOIN {relation} USING ({_KEY})
        WHERE effective_start_date <= valid_from AND coalesce(valid_from < effective_end_date, true) GROUP BY ALL)"""


FREE_STOCK_PERIODS_SQL = f"""
    WITH allocations AS (
        SELECT *, item_number AS record_key,
               coalesce(distr_qty_amount_1, 0)::BIGINT + coalesce(distr_qty_amount_2, 0) AS cases
        FROM item_allocation),
    moments AS (
        SELECT DISTINCT {_KEY}, unnest([effective_start_date, effective_end_date]) AS valid_from
        FROM (FROM item_master UNION ALL BY NAME FROM allocations)),
    changes AS (
        SELECT {_KEY}, valid_from, m.winner.master_sid, a.winner.allocation_sid, m.winner.total_boh,
               coalesce(a.winner.cases, 0) AS allocated_cases
        FROM moments LEFT JOIN {_effective_versions_sql("item_master", "master_sid, total_boh")} m USING ({_KEY}, valid_from)
        LEFT JOIN {_effective_versions_sql("allocations", "allocation_sid, cases")} a USING ({_KEY}, valid_from)
        WHERE valid_from IS NOT NULL
        QUALIFY lag(row(m.winner, a.winner)) OVER (PARTITION BY {_KEY} ORDER BY valid_from)
                IS DISTINCT FROM row(m.winner, a.winner))
    SELECT {_KEY}, valid_from, lead(valid_from) OVER (PARTITION BY {_KEY} ORDER BY valid_from) AS valid_to,
           master_sid, allocation_sid, total_boh, allocated_cases, total_boh - allocated_cases AS free_cases
    FROM changes QUALIFY master_sid IS NOT NULL"""


def version_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overlapping SCD2 versions in the item master table and return the action taken for each row."""
    lake = create_lakehouse(spark)
    item_master = lake.table("item_master").replace(_read_item_master(spark, data_dir))
    repaired = inventory.repair_history(
        item_master, lake.table("item_master_rejects"), STOCK_KEY, "master_sid"
    )
    return repaired.select(
        "master_sid", "div_id", "record_key", *PERIOD_COLUMNS, "repair_action"
    )


REPAIRED_VERSIONS_SQL = f"""
    WITH faults AS (
        SELECT *, CASE WHEN NOT ({not_null_sql(_KEY)}) THEN 'no_key' WHEN year(effective_start_date) >= 2400 THEN 'placeholder'
                       WHEN effective_end_date <= effective_start_date THEN 'empty' END AS fault
        FROM item_master),
    reasons AS (
        SELECT *, coalesce(fault, if(master_sid < max(master_sid) OVER rivals, 'duplicate', NULL)) AS reason
        FROM faults WINDOW rivals AS (PARTITION BY {_KEY}, effective_start_date, fault)),
    ends AS (
        SELECT *, least(effective_end_date, lead(effective_start_date) OVER in_order) AS new_end
        FROM reasons WINDOW in_order AS (PARTITION BY {_KEY}, reason ORDER BY effective_start_date))
    SELECT master_sid, {_KEY}, effective_start_date,
           if(reason IS NULL, new_end, ends.effective_end_date) AS effective_end_date,
           if(reason IS NULL, new_end IS NULL, ends.is_current) AS is_current,
           coalesce(reason, if(row(new_end, new_end IS NULL) IS DISTINCT FROM
                               row(ends.effective_end_date, ends.is_current), 'repaired', 'kept')) AS repair_action
    FROM ends"""
