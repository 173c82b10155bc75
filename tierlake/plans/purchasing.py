"""Fact tables for outstanding and received purchase orders, and the vendor scorecard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    isnotnull,
    median,
    try_divide,
    when,
)

from tierlake.functions.columns import null_to_zero
from tierlake.functions.dates import (
    FAR_FUTURE_KEY,
    UNKNOWN_DATE_KEY,
    key_date,
    ordinal_date_key,
)
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import lookup_join

# Status codes for open and received orders.
OPEN_STATUSES = ("A", "E", "F", "G", "H", "I", "K", "L", "M", "N", "O", "P")
RECEIVED_STATUSES = ("C", "Q", "S", "T", "U", "V", "W", "X", "Y", "Z")

# Default date key for each ordinal date column, used when the value is not a valid date.
DATE_DEFAULTS = {
    "key_date_yyddd": FAR_FUTURE_KEY,
    "rcvd_yyddd": UNKNOWN_DATE_KEY,
    "delivery_due_yyddd": UNKNOWN_DATE_KEY,
    "ordered_yyddd": UNKNOWN_DATE_KEY,
}

# Columns of the two fact tables, in output order.
_QUANTITIES = """shipto_division shipto_whse buyer_idx dept_code total_boh total_on_order total_cases_prchsd
    total_cases_rcvd total_weight_rcvd"""
_COSTS = """cases_available wtd_movement wtd_stockout actual_order_type_1 actual_order_qty_1 inventory_cost
    invoice_cost invoice_cost_code_1 amount_1 amount_type_code_1 inventory_cost_code_1 boh_at_rcvng exception_cases
    backorder_rcvng_code gallons_per_case next_cost last_received_cost deal_number deal_on_order_qty
    orig_po_bracket item_list_cost dispersed_flag"""
OUTSTANDING_COLUMNS = (
    f"""div_id vendor_number item_number key_date_yyddd po_nbr po_level po_line_nbr
    po_line_nbr_suffix po_key_status {_QUANTITIES} rcvd_yyddd rcvd_hhmm po_status_code delivery_due_yyddd
    ordered_yyddd {_COSTS} effective_start_date effective_end_date is_current""".split()
)
RECEIVED_COLUMNS = (
    f"""div_sid vndr_sid item_sid dt_sid po_nbr po_level po_line_nbr po_line_nbr_suffix
    po_key_status key_dt_sid {_QUANTITIES} received_dt_sid received_hhmm po_status_code delivery_due_dt_sid
    delivery_due_hhmm ordered_dt_sid {_COSTS} is_current""".split()
)

# Maps warehouse column names in the received fact to their source columns.
_RECEIVED_SOURCES = {
    "div_sid": "div_id",
    "vndr_sid": "vendor_number",
    "item_sid": "item_number",
    "dt_sid": "key_date_yyddd",
    "key_dt_sid": "key_date_yyddd",
    "received_dt_sid": "rcvd_yyddd",
    "received_hhmm": "rcvd_hhmm",
    "delivery_due_dt_sid": "delivery_due_yyddd",
    "ordered_dt_sid": "ordered_yyddd",
}

_ORDER_KEY = ["po_nbr", "po_level"]
_LINE_KEY = ["po_nbr", "po_line_nbr", "div_id"]
_RECENCY_COLUMNS = ["key_date_yyddd", "po_line_sid"]


def _get_latest_lines(
    lines: DataFrame,
    headers: DataFrame,
    statuses: Sequence[str],
    columns: Sequence[str],
    day_late: bool,
) -> DataFrame:
    """Return the latest record for each line, joined to its latest order header and filtered by header status.

    Headers are deduplicated per order before the join to avoid fan-out. The status filter is applied
    last so that a received line is not reported as open because of an earlier record.
    """
    required_columns = {
        *columns,
        *_ORDER_KEY,
        *_LINE_KEY,
        *_RECENCY_COLUMNS,
        "po_status_code",
    }
    line_columns = [name for name in lines.columns if name in required_columns]
    header_columns = [
        name
        for name in headers.columns
        if name in required_columns and name not in line_columns
    ]
    latest_headers_df = deduplicate_by_key(
        headers.select(*_ORDER_KEY, "po_header_sid", *header_columns), _ORDER_KEY
    )
    joined_df = lookup_join(
        lines.select(*line_columns),
        latest_headers_df.drop("po_header_sid"),
        _ORDER_KEY,
        "inner",
    )
    with_date_keys_df = joined_df.withColumns(
        {
            name: ordinal_date_key(name, default, day_late)
            for name, default in DATE_DEFAULTS.items()
            if name in required_columns
        }
    )
    return deduplicate_by_key(with_date_keys_df, _LINE_KEY, _RECENCY_COLUMNS).filter(
        col("po_status_code").isin(*statuses)
    )


def outstanding_fact(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str] = OUTSTANDING_COLUMNS,
    day_late: bool = False,
) -> DataFrame:
    """Return the latest record for each open order line, with ordinal dates converted to date keys.

    Pass fewer ``columns`` to reduce the data read and shuffled. See ``ordinal_date_key`` for ``day_late``.
    """
    return _get_latest_lines(lines, headers, OPEN_STATUSES, columns, day_late).select(
        *columns
    )


def received_fact(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str] = RECEIVED_COLUMNS,
    day_late: bool = False,
) -> DataFrame:
    """Return the equivalent of ``outstanding_fact`` for received orders, using warehouse column names."""
    source_columns = [_RECEIVED_SOURCES.get(name, name) for name in columns]
    return (
        _get_latest_lines(lines, headers, RECEIVED_STATUSES, source_columns, day_late)
        .select(*source_columns)
        .toDF(*columns)
    )


def deliveries(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the received fact and add actual and promised lead times in days, where known.

    The added columns are ``ordered_on``, ``lead_days`` and ``promised_days``.
    """
    date_columns = ["ordered_dt_sid", "delivery_due_dt_sid", "received_dt_sid"]
    order_date, due_date, received_date = map(key_date, date_columns)
    return received_fact(lines, headers, [*columns, *date_columns]).select(
        *columns,
        order_date.alias("ordered_on"),
        date_diff(received_date, order_date).alias("lead_days"),
        date_diff(due_date, order_date).alias("promised_days"),
    )


def build_vendor_scorecard(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute the fill rate, on-time line count and median lead time for each vendor.

    The median is exact. Spark computes it from a count per distinct lead time, so the aggregation state
    is bounded by the date range regardless of how many lines a vendor has.
    """
    cases_ordered = null_to_zero(F.sum("total_cases_prchsd"))
    cases_received = null_to_zero(F.sum("total_cases_rcvd"))
    comparable_lead_days = when(isnotnull("promised_days"), col("lead_days"))
    return (
        deliveries(
            lines, headers, ["vndr_sid", "total_cases_prchsd", "total_cases_rcvd"]
        )
        .groupBy("vndr_sid")
        .agg(
            count("*").alias("line_count"),
            cases_ordered.alias("cases_ordered"),
            cases_received.alias("cases_received"),
            try_divide(cases_received, cases_ordered).alias("fill_rate"),
            count(comparable_lead_days).alias("dated_lines"),
            count_if(comparable_lead_days <= col("promised_days")).alias(
                "on_time_lines"
            ),
            median(comparable_lead_days).alias("median_lead_days"),
        )
    )
