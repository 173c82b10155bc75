"""Tests for the purchase order, inventory and sales fact tables, using inputs small enough to verify by hand."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.odd_rows import make_extract
from tierlake.plans import inventory, purchasing, sales


def march_date(day: int | None) -> datetime | None:
    return day and datetime(2024, 3, day)


def table(spark, name: str, columns: str, *rows: tuple, **constants: object):
    return make_extract(
        spark,
        name,
        [constants | dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


@pytest.fixture(scope="module")
def orders(spark):
    """Return purchase order lines and headers.

    Order 1 is open at level 0 and received at level 1. Order 2's latest header is open. Order 3 has no header.
    """
    headers = [(1, 1, 0, "A"), (2, 1, 1, "C"), (3, 2, 0, "C"), (4, 2, 0, "A")]
    lines = [(1, 1, 0, 2024001, 0), (2, 1, 1, 2024060, 10), (3, 2, 0, 2024061, 4)]
    lines += [(4, 2, 0, 2024002, 0), (5, 3, 0, 2024002, 0)]
    line_defaults = {
        "po_line_nbr": 1,
        "div_id": "01",
        "item_number": 7,
        "total_cases_prchsd": 10,
    }
    header_defaults = {"delivery_due_yyddd": 2024070}
    return (
        table(
            spark,
            "po_lines",
            "po_line_sid po_nbr po_level key_date_yyddd total_cases_rcvd",
            *lines,
            **line_defaults,
        ),
        table(
            spark,
            "po_headers",
            "po_header_sid po_nbr po_level po_status_code",
            *headers,
            **header_defaults,
        ),
    )


@pytest.fixture(scope="module")
def stock(spark):
    """Return one item's expired and current versions, and three allocations where the latest expires first."""
    scd_columns = "effective_start_date effective_end_date is_current"
    versions = [
        (1, 50, march_date(1), march_date(5), False),
        (2, 30, march_date(5), None, True),
    ]
    allocations = [
        (1, 4, march_date(2), None, True),
        (2, 6, march_date(2), None, True),
        (3, 9, march_date(6), march_date(8), False),
    ]
    item_defaults = {"div_id": "01", "record_key": 7, "avg_wkly_mvmnt": Decimal(12)}
    item_key = {"div_id": "01", "item_number": 7}
    return (
        table(
            spark,
            "item_master",
            f"master_sid total_boh {scd_columns}",
            *versions,
            **item_defaults,
        ),
        table(
            spark,
            "item_allocation",
            f"allocation_sid distr_qty_amount_1 {scd_columns}",
            *allocations,
            **item_key,
        ),
    )


def test_latest_state_classifies_lines_as_outstanding_or_received(orders):
    outstanding_df = purchasing.outstanding_fact(*orders).select(
        "po_nbr", "key_date_yyddd", "rcvd_yyddd"
    )
    received_df = purchasing.received_fact(*orders).select(
        "po_nbr", "dt_sid", "delivery_due_dt_sid", "item_sid"
    )
    assert rows_of(outstanding_df) == Counter([(2, 20240301, 19000101)])
    assert rows_of(received_df) == Counter([(1, 20240229, 20240310, 7)])


def test_snapshots_include_item_version_and_allocation_keys(stock):
    columns = ["master_sid", "is_current", "total_boh", "allocation_sid"]
    expected = Counter([(1, False, 50, None), (2, True, 30, 1), (2, True, 30, 2)])
    assert rows_of(inventory.stock_snapshot(*stock).select(*columns)) == expected
    hourly_df = inventory.hourly_stock_snapshot(*stock).select(*columns, "load_ts")
    assert rows_of(hourly_df) == Counter((*row, march_date(5)) for row in expected)


def test_timeline_reverts_to_older_allocation_when_newer_expires(stock):
    timeline_df = inventory.build_allocation_timeline(*stock).select(
        F.day("valid_from"), F.day("valid_to"), "free_cases"
    )
    assert rows_of(timeline_df) == Counter(
        [(1, 2, 50), (2, 5, 44), (5, 6, 24), (6, 8, 21), (8, None, 24)]
    )


def test_weeks_of_cover_includes_current_stock_and_open_cases(stock, orders):
    cover_df = inventory.weeks_of_cover(stock[0], *orders, date(2024, 3, 25))
    assert rows_of(
        cover_df.select("open_lines", "open_cases", "overdue_cases", "weeks_of_cover")
    ) == {(1, 6, 6, 3.0): 1}


def test_sales_rollup_deduplicates_corrections_and_counts_distinct_invoices(spark):
    columns = "invc_num seq_num item_sid sales_amt last_loaded_ts"
    lines = [(1, 1, 1, 99, 4), (1, 1, 1, 10, 11), (1, 2, 2, 5, 4), (2, 1, 2, 1, 4)]
    lines = [(*line[:3], Decimal(line[3]), march_date(line[4])) for line in lines]
    rollup_df = sales.build_sales_rollup(
        table(spark, "invoice_detail", columns, *lines, div_sid=1, dt_sid=1),
        table(
            spark,
            "entity_dim",
            "entity_sid cls_id",
            (1, "01"),
            last_loaded_ts=march_date(4),
        ),
        table(
            spark,
            "item_dim",
            "item_sid dept_code",
            (1, "dairy"),
            (2, "bread"),
            last_loaded_ts=march_date(4),
        ),
        table(spark, "date_dim", "dt_sid dt is_current", (1, date(2024, 3, 1), True)),
    )
    actual_df = rollup_df.filter("group_depth IN (0, 2)").select(
        "dept_code", "line_count", "invoice_count", "sales_amt"
    )
    assert rows_of(actual_df) == Counter(
        [(None, 3, 2, 16), ("dairy", 1, 1, 10), ("bread", 2, 2, 6)]
    )
