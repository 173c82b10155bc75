"""Incremental warehouse refresh, one load at a time. Dimensions are loaded before the facts that reference them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from tierlake.functions.columns import null_to_zero
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.joins import broadcast_if_small
from tierlake.operators.loads import LOAD_TIME
from tierlake.plans.history import item_keys, moved_keys
from tierlake.plans.loading import (
    has_load,
    build_load_metadata,
    iter_new_loads,
    get_applied_loads,
)
from tierlake.plans.warehouse import (
    DIVISIONS,
    ORDER_TYPES,
    stage_invoices,
    upsert_history,
)
from tierlake.session import materialized
from tierlake.sources.table import Lakehouse

_STAGED_TABLES = ("entity_dim", "item_dim", "invoice_detail", "item_history")
# Maps each warehouse table's logical name to its physical name and control total expression.
_TABLES = {
    "division": ("division_dim", "count_if(is_current)"),
    "order_type": ("order_type_dim", "count_if(is_current)"),
    "item": ("warehouse_item_dim", "count_if(is_current)"),
    "invoice": ("invoice_fact", "sum(sales_amt)"),
    "history": ("item_history_fact", "sum(history_movement_qty)"),
}
_TOTALS_SCHEMA = "refresh_time timestamp_ntz, table_name string, row_count bigint, control_total decimal(22,2)"


def _build_keys_metadata(history_df: DataFrame, refresh_time: datetime) -> dict:
    record_count = history_df.filter(
        col(LOAD_TIME) <= timestamp_ntz_literal(refresh_time)
    ).count()
    return {"refresh_time": refresh_time.isoformat(), "records": record_count}


class WarehouseRefresh:
    """Refreshes the five warehouse tables and records their ``totals``. ``read_staged`` reads an input by name."""

    def __init__(self, lake: Lakehouse, read_staged: Callable[[str], DataFrame]):
        self.tables = {
            logical_name: lake.table(name)
            for logical_name, (name, _) in _TABLES.items()
        }
        self.totals = lake.table("warehouse_totals").create_if_absent(
            StructType.fromDDL(_TOTALS_SCHEMA)
        )
        self._item_keys = lake.table("item_history_keys")
        self._staged = [read_staged(name) for name in _STAGED_TABLES]

    def catch_up(self) -> None:
        """Run a refresh for each new load time in any input. On restart, skip tables that already have the load."""
        load_times_df = reduce(
            DataFrame.union, (df.select(LOAD_TIME) for df in self._staged)
        )
        for refresh_time, _ in iter_new_loads(self.totals, load_times_df):
            self._refresh(refresh_time)
            totals_df = reduce(DataFrame.union, map(self._totals_of, _TABLES))
            self.totals.append(
                totals_df.withColumn(
                    "refresh_time", timestamp_ntz_literal(refresh_time)
                ),
                build_load_metadata(refresh_time),
            )

    def _refresh(self, refresh_time: datetime) -> None:
        as_of_filter = col(LOAD_TIME) <= timestamp_ntz_literal(refresh_time)
        codes_df, items_df, invoices_df, history_df = (
            df.filter(as_of_filter) for df in self._staged
        )
        DIVISIONS.stage(self.tables["division"], codes_df)
        ORDER_TYPES.stage(self.tables["order_type"], codes_df)
        for load_time, load_df in iter_new_loads(
            self.tables["item"].create_if_absent(items_df.schema), items_df
        ):
            self.tables["item"].replace(load_df, notes=build_load_metadata(load_time))
        stage_invoices(self.tables["invoice"], invoices_df)
        if not has_load(self.tables["history"], refresh_time):
            self._refresh_history(history_df, refresh_time)

    def _refresh_history(self, history_df: DataFrame, refresh_time: datetime) -> None:
        """Upsert new records and reprocess older ones whose item key has changed since the last refresh.

        This includes records that previously matched no item. All others are already up to date in the fact table.
        """
        fact_table = self.tables["history"]
        watermark = self._settled_until(history_df)
        previous_keys_df = watermark and self._item_keys.read()
        divisions_df = (
            self.tables["division"]
            .read()
            .filter("is_current")
            .selectExpr("div_id AS history_div", "div_part")
        )
        keys_df = item_keys(
            broadcast_if_small(divisions_df.distinct()), self.tables["item"].read()
        )
        keys_df = self._item_keys.replace(
            keys_df, notes=_build_keys_metadata(history_df, refresh_time)
        ).read()
        if not watermark or previous_keys_df.isEmpty():
            return upsert_history(fact_table, history_df, keys_df, refresh_time)
        is_new = col(LOAD_TIME) > timestamp_ntz_literal(watermark)
        with materialized(
            moved_keys(previous_keys_df, keys_df), "moved_keys"
        ) as changed_keys_df:
            reprocess_inputs = (
                None
                if changed_keys_df.isEmpty()
                else (history_df.filter(~is_new), changed_keys_df)
            )
            upsert_history(
                fact_table,
                history_df.filter(is_new),
                keys_df,
                refresh_time,
                reprocess_inputs,
            )

    def _settled_until(self, history_df: DataFrame) -> datetime | None:
        """Return the fact's last refresh time, if that refresh used the stored keys and no late records have arrived."""
        last_refresh = max(get_applied_loads(self.tables["history"]), default=None)
        return (
            last_refresh
            if last_refresh
            and self._item_keys.notes == _build_keys_metadata(history_df, last_refresh)
            else None
        )

    def _totals_of(self, logical_name: str) -> DataFrame:
        control_total = (
            null_to_zero(expr(_TABLES[logical_name][1]))
            .cast("decimal(22,2)")
            .alias("control_total")
        )
        return (
            self.tables[logical_name]
            .read()
            .agg(
                lit(logical_name).alias("table_name"),
                count("*").alias("row_count"),
                control_total,
            )
        )
