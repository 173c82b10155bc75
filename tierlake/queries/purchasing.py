"""Purchase order queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.functions.dates import FAR_FUTURE_KEY, UNKNOWN_DATE_KEY, ordinal_date_key
from tierlake.plans.forecasts import backtest_lead_days
from tierlake.plans.purchasing import (
    OUTSTANDING_COLUMNS,
    RECEIVED_COLUMNS,
    build_vendor_scorecard,
)
from tierlake.queries.sql_parts import max_row_per_key_sql, ordinal_date_key_sql
from tierlake.queries.workspace import build_semantic_fact, read


def read_lines_and_headers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the curated purchase order lines and headers."""
    return [read(spark, data_dir, name) for name in ("po_lines", "po_headers")]


_PO_LINES_WITH_HEADERS = f"""(
    SELECT l.* REPLACE ({ordinal_date_key_sql("key_date_yyddd", 29990101)} AS key_date_yyddd,
                        {ordinal_date_key_sql("rcvd_yyddd", 19000101)} AS rcvd_yyddd),
           h.* EXCLUDE (po_nbr, po_level, effective_start_date, effective_end_date, is_current)
               REPLACE ({ordinal_date_key_sql("delivery_due_yyddd", 19000101)} AS delivery_due_yyddd,
                        {ordinal_date_key_sql("ordered_yyddd", 19000101)} AS ordered_yyddd)
    FROM po_lines l JOIN po_headers h ON h.po_nbr = l.po_nbr AND h.po_level = l.po_level)"""
_LATEST_PO_LINES = max_row_per_key_sql(
    _PO_LINES_WITH_HEADERS,
    "po_nbr, po_line_nbr, div_id",
    "key_date_yyddd, po_line_sid, po_header_sid",
)


def po_outstanding_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outstanding orders fact table: the latest version of each line whose order is open."""
    return build_semantic_fact(spark, data_dir, "po_outstanding_fact")


OUTSTANDING_LINES_SQL = f"""
    SELECT {", ".join(OUTSTANDING_COLUMNS)} FROM {_LATEST_PO_LINES}
    WHERE po_status_code IN ('A', 'E', 'F', 'G', 'H', 'I', 'K', 'L', 'M', 'N', 'O', 'P')"""


def po_received_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the received orders fact table: the latest version of each line, with warehouse column names."""
    return build_semantic_fact(spark, data_dir, "po_received_fact")


RECEIVED_LINES_SQL = f"""
    SELECT {", ".join(RECEIVED_COLUMNS)} FROM (
        SELECT *, div_id AS div_sid, vendor_number AS vndr_sid, item_number AS item_sid, key_date_yyddd AS dt_sid,
               key_date_yyddd AS key_dt_sid, rcvd_yyddd AS received_dt_sid, rcvd_hhmm AS received_hhmm,
               delivery_due_yyddd AS delivery_due_dt_sid, ordered_yyddd AS ordered_dt_sid
        FROM {_LATEST_PO_LINES})
    WHERE po_status_code IN ('C', 'Q', 'S', 'T', 'U', 'V', 'W', 'X', 'Y', 'Z')"""


def ordinal_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order line's ordinal dates to date keys, including the legacy keys that are one day late."""
    return read(spark, data_dir, "po_lines").select(
        "po_line_sid",
        "key_date_yyddd",
        "rcvd_yyddd",
        ordinal_date_key("key_date_yyddd", FAR_FUTURE_KEY).alias("key_dt_sid"),
        ordinal_date_key("key_date_yyddd", FAR_FUTURE_KEY, day_late=True).alias(
            "legacy_key_dt_sid"
        ),
        ordinal_date_key("rcvd_yyddd", UNKNOWN_DATE_KEY).alias("received_dt_sid"),
        ordinal_date_key("rcvd_yyddd", UNKNOWN_DATE_KEY, day_late=True).alias(
            "legacy_received_dt_sid"
        ),
    )


ORDER_DATE_KEYS_SQL = f"""
    SELECT po_line_sid, key_date_yyddd, rcvd_yyddd,
           {ordinal_date_key_sql("key_date_yyddd", 29990101)} AS key_dt_sid,
           {ordinal_date_key_sql("key_date_yyddd", 29990101, first_day=0)} AS legacy_key_dt_sid,
           {ordinal_date_key_sql("rcvd_yyddd", 19000101)} AS received_dt_sid,
           {ordinal_date_key_sql("rcvd_yyddd", 19000101, first_day=0)} AS legacy_received_dt_sid
    FROM po_lines"""


def vendor_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rate, on-time deliveries and median lead time per vendor from received orders."""
    return build_vendor_scorecard(*read_lines_and_headers(spark, data_dir))


_DELIVERIES = f"""(
    SELECT *, 19000101 NOT IN (ordered_dt_sid, delivery_due_dt_sid, received_dt_sid) AS dated,
           date_diff('day', strptime(ordered_dt_sid::VARCHAR, '%Y%m%d'), strptime(received_dt_sid::VARCHAR, '%Y%m%d'))
               AS lead_days
    FROM ({RECEIVED_LINES_SQL}))"""
VENDOR_SCORECARD_SQL = f"""
    SELECT vndr_sid, count(*) AS line_count, coalesce(sum(total_cases_prchsd), 0)::BIGINT AS cases_ordered,
           coalesce(sum(total_cases_rcvd), 0)::BIGINT AS cases_received,
           cases_received / nullif(cases_ordered, 0) AS fill_rate, count(*) FILTER (WHERE dated) AS dated_lines,
           count(*) FILTER (WHERE dated AND received_dt_sid <= delivery_due_dt_sid) AS on_time_lines,
           median(lead_days) FILTER (WHERE dated) AS median_lead_days
    FROM {_DELIVERIES} GROUP BY vndr_sid"""


def po_lead_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lead time model on lines ordered before 2024-02-15 and predict lead times for the rest."""
    return backtest_lead_days(
        *read_lines_and_headers(spark, data_dir), train_before=date(2024, 2, 15)
    )


# The model's training and test rows, excluding predictions.
LEAD_TIME_EXAMPLES_SQL = f"""
    SELECT po_nbr, po_line_nbr, div_sid, vndr_sid, lead_days::INTEGER AS actual_days,
           ordered_dt_sid < 20240215 AS is_training
    FROM {_DELIVERIES} WHERE 19000101 NOT IN (ordered_dt_sid, received_dt_sid) AND lead_days BETWEEN 0 AND 365"""
