"""Semantic fact tables that are fully refreshed from their curated sources instead of being merged."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierlake.plans.history import weekly_fact
from tierlake.plans.inventory import hourly_stock_snapshot, stock_snapshot
from tierlake.plans.purchasing import outstanding_fact, received_fact
from tierlake.sources.table import Lakehouse, StoredTable


class Fact(NamedTuple):
    """A fact table's ``build`` function and its source tables, in argument order."""

    build: Callable[..., DataFrame]
    sources: Sequence[str]


FACTS = {
    "po_outstanding_fact": Fact(outstanding_fact, ["po_lines", "po_headers"]),
    "po_received_fact": Fact(received_fact, ["po_lines", "po_headers"]),
    "history_weekly_fact": Fact(weekly_fact, ["item_history"]),
    "inventory_daily_fact": Fact(stock_snapshot, ["item_master", "item_allocation"]),
    "inventory_hourly_fact": Fact(
        hourly_stock_snapshot, ["item_master", "item_allocation"]
    ),
}


def publish_fact(
    lake: Lakehouse, name: str, read_source: Callable[[str], DataFrame]
) -> StoredTable:
    """Create or overwrite the named fact table, including its schema."""
    fact = FACTS[name]
    return lake.table(name).replace(fact.build(*map(read_source, fact.sources)))
