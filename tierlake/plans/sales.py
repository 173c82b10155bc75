"""Sales reporting from the invoice fact and its dimensions."""

from __future__ import annotations

from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    equal_null,
    get,
    grouping_id,
    isnull,
    lag,
    lit,
    struct,
)

from tierlake.functions.columns import all_not_null
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.operators.loads import LOAD_TIME
from tierlake.plans.audits import find_orphan_keys
from tierlake.plans.calendar import get_current_dates
from tierlake.plans.warehouse import DIVISIONS, ORDER_TYPES
from tierlake.session import materialize, tasks_sized_for
from tierlake.sources.schemas import INVOICE_KEY

_ROLLUP_LEVELS = ["div_id", "dept_code", "dt"]
_AMOUNTS = ["sales_amt", "cost_amt"]


def get_latest_lines(invoices_df: DataFrame) -> DataFrame:
    """Return the latest record for each invoice line, excluding rows with a null key column.

    ``line_note`` is dropped before the shuffle. It is the widest column and is compared last, so it
    would only break ties between rows with identical measures.
    """
    return deduplicate_by_key(
        invoices_df.filter(all_not_null(INVOICE_KEY)).drop("line_note"),
        INVOICE_KEY,
        [LOAD_TIME],
    )


def _build_sum_expressions() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("line_count", "ship_qty", *_AMOUNTS)]


def _aggregate_cells(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines into (division, department, day) cells, with invoice counts per rollup depth in ``_invoices``.

    Each invoice is counted only in its first cell within a group, which makes distinct invoice counts
    additive without duplicating lines for each depth. Lines are pre-aggregated by invoice and cell before
    the window is applied, so each window partition is bounded by the size of the report.
    """
    invoice_cells_df = lines_df.groupBy("invc_num", *_ROLLUP_LEVELS).agg(
        *_build_sum_expressions()
    )
    previous_cell = lag(struct(*_ROLLUP_LEVELS)).over(
        Window.partitionBy("invc_num").orderBy(*_ROLLUP_LEVELS)
    )
    level_changed = [
        ~equal_null(level, f"_previous.{level}") for level in _ROLLUP_LEVELS
    ]
    invoice_counts = array(
        *map(count_if, accumulate([isnull("_previous"), *level_changed], or_))
    )
    return (
        invoice_cells_df.withColumn("_previous", previous_cell)
        .groupBy(*_ROLLUP_LEVELS)
        .agg(invoice_counts.alias("_invoices"), *_build_sum_expressions())
    )


def sales_cells(
    invoices_df: DataFrame,
    codes_df: DataFrame,
    items_df: DataFrame,
    dates_df: DataFrame,
) -> DataFrame:
    """Aggregate the latest invoice lines by division, department and day, the base grain for all subtotals.

    Each dimension is first reduced to one row per join key, so duplicate dimension rows cannot cause fan-out.
    """
    divisions_df = codes_df.groupBy(col("entity_sid").alias("div_sid")).agg(
        F.max("cls_id").alias("div_id")
    )
    lookups = {
        "item_sid": items_df.groupBy("item_sid").agg(
            F.max("dept_code").alias("dept_code")
        ),
        "div_sid": broadcast_if_small(divisions_df),
        "dt_sid": get_current_dates(dates_df),
    }
    lines_df = get_latest_lines(invoices_df).withColumn("line_count", lit(1))
    for join_key, lookup_df in lookups.items():
        lines_df = lookup_join(lines_df, lookup_df, [join_key])
    return _aggregate_cells(lines_df)


def build_sales_rollup(
    invoices_df: DataFrame,
    codes_df: DataFrame,
    items_df: DataFrame,
    dates_df: DataFrame,
) -> DataFrame:
    """Roll up sales by division, department and day. ``group_depth`` is the number of levels a row is grouped by.

    ``sales_cells`` is materialized eagerly, with parallelism scaled to the number of invoice lines.
    """
    with tasks_sized_for(invoices_df):
        cells_df = materialize(
            sales_cells(invoices_df, codes_df, items_df, dates_df), "sales_cells"
        )

    depth = len(_ROLLUP_LEVELS) - bit_count(grouping_id())
    invoice_counts = array(
        *[F.sum(col("_invoices")[index]) for index in range(len(_ROLLUP_LEVELS) + 1)]
    )
    grouped = cells_df.rollup(*_ROLLUP_LEVELS)
    totals_df = grouped.agg(
        depth.alias("group_depth"),
        get(invoice_counts, depth).alias("invoice_count"),
        *_build_sum_expressions(),
    )
    amount_columns = [col(name).cast("decimal(22,2)") for name in _AMOUNTS]
    return totals_df.select(
        "group_depth",
        *_ROLLUP_LEVELS,
        "line_count",
        "invoice_count",
        "ship_qty",
        *amount_columns,
    )


def find_invoice_orphan_keys(
    invoices_df: DataFrame,
    codes_df: DataFrame,
    items_df: DataFrame,
    dates_df: DataFrame,
) -> DataFrame:
    """Return date, item, division and order type keys missing from their dimensions, with row counts and sales totals."""
    dimensions_by_key = {
        "dt_sid": dates_df.filter("is_current"),
        "item_sid": items_df,
        "div_sid": DIVISIONS.rows_in(codes_df),
        "order_typ_sid": ORDER_TYPES.rows_in(codes_df),
    }
    return find_orphan_keys(
        invoices_df,
        {
            key: dimension_df.select(key)
            for key, dimension_df in dimensions_by_key.items()
        },
        "sales_amt",
    )
