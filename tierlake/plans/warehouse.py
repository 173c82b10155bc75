"""Staging-to-warehouse upserts for the invoice fact, the small dimensions and the item history fact.

Each ``stage`` job is idempotent: it applies only the loads missing from its target table, oldest first.
The result depends on load order, so a load that arrives after a newer one raises ``LateLoadError``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import anti_join, prevent_broadcast
from tierlake.operators.loads import LOAD_TIME, newest_load
from tierlake.operators.merge import merge_scd2_versions
from tierlake.plans.history import (
    HISTORY_MEASURES,
    get_current_divisions,
    item_keys,
    build_keyed_history,
    prefilter_by_item_keys,
    weekly_fact,
)
from tierlake.plans.loading import (
    create_or_evolve_table,
    build_partition_filter,
    build_load_metadata,
    iter_new_loads,
    read_split_by_key_match,
    upsert_load,
)
from tierlake.session import materialized
from tierlake.sources.schemas import INVOICE_KEY
from tierlake.sources.table import CommitMetadata, StoredTable, rebalance_for_write

HISTORY_FACT_KEY = ["history_item_sid", "history_record_type", "history_date_yyddd"]


def insert_new_rows(
    fact: StoredTable,
    staged: DataFrame,
    keys: Sequence[str],
    metadata: CommitMetadata = None,
    shuffle: bool = True,
) -> None:
    """Append the staged rows whose key is not yet in the fact table. Existing rows are never modified.

    Only the key columns of the affected partitions are read, and rows in new partitions skip the anti-join.
    Pass ``shuffle=False`` if the staged rows are already clustered by partition.
    """
    partitions = fact.partitions_matching(staged, keys)
    (existing, _), partition_filter = read_split_by_key_match(
        fact, partitions, staged, keys
    ), build_partition_filter(fact, partitions, keys)
    unmatched = anti_join(
        staged.filter(partition_filter), prevent_broadcast(existing), keys
    )
    new_partition_rows = staged.filter(~partition_filter)
    fact.append(
        (
            unmatched if shuffle else rebalance_for_write(unmatched, fact.partition_by)
        ).union(new_partition_rows),
        metadata,
        shuffle,
    )


def stage_invoices(fact: StoredTable, invoices: DataFrame) -> None:
    """Insert invoice lines with new keys into a fact table partitioned by day. Corrections are ignored."""
    create_or_evolve_table(fact, invoices.schema, ["dt_sid"])
    for load_time, load_df in iter_new_loads(fact, invoices):
        insert_new_rows(fact, load_df, INVOICE_KEY, build_load_metadata(load_time))


@dataclass(frozen=True)
class CodeDimension:
    """A warehouse dimension built from one class of the shared code table. ``columns`` are select expressions."""

    code_class: str
    columns: Sequence[str]
    sid: str
    start: str
    end: str

    def rows_in(self, codes: DataFrame) -> DataFrame:
        """Filter the code table to this code class and select the dimension's columns."""
        return codes.filter(col("cls_typ") == self.code_class).selectExpr(*self.columns)

    def stage(
        self, dimension: StoredTable, codes: DataFrame, sid_is_reused: bool = False
    ) -> None:
        """Merge each new code table extract as SCD2: close or reopen existing versions, then insert new ones."""
        dimension.create_if_absent(self.rows_in(codes).schema)
        for load_time, load_df in iter_new_loads(dimension, codes):
            merged = merge_scd2_versions(
                dimension.read(),
                self.rows_in(load_df),
                self.sid,
                self.start,
                self.end,
                sid_is_reused,
            )
            dimension.replace(merged, notes=build_load_metadata(load_time))


DIVISIONS = CodeDimension(
    code_class="DIV",
    columns=[
        "entity_sid AS div_sid",
        "cls_id AS div_id",
        "descr",
        "div_part",
        "start_dt",
        "end_dt",
        "is_current",
    ],
    sid="div_sid",
    start="start_dt",
    end="end_dt",
)
ORDER_TYPES = CodeDimension(
    code_class="OPORD",
    columns=[
        "entity_sid AS order_typ_sid",
        "cls_id",
        "descr",
        "start_dt AS eff_start_dt",
        "end_dt AS eff_end_dt",
        "is_current",
    ],
    sid="order_typ_sid",
    start="eff_start_dt",
    end="eff_end_dt",
)


def _create_history_fact(fact: StoredTable, keyed_history: DataFrame) -> None:
    create_or_evolve_table(
        fact,
        keyed_history.select(*HISTORY_FACT_KEY, *HISTORY_MEASURES).schema,
        ["history_date_yyddd"],
    )


def upsert_history(
    fact: StoredTable,
    history: DataFrame,
    key_lookup: DataFrame,
    load_time: datetime,
    retry: tuple[DataFrame, DataFrame] | None = None,
) -> None:
    """Upsert raw history using the ``item_keys`` lookup, deduplicating by latest load, then highest ``record_sid``.

    ``retry`` pairs older history to reprocess with the item keys to restrict it to. It may affect any week partition.
    """
    keyed_history = build_keyed_history(history, key_lookup)
    order_columns = [LOAD_TIME, "record_sid"]
    if retry:
        retry_history, retry_keys = retry
        keyed_history = keyed_history.unionByName(
            build_keyed_history(
                prefilter_by_item_keys(retry_history, retry_keys), retry_keys
            )
        )
    _create_history_fact(fact, keyed_history)
    deduplicated = deduplicate_by_key(
        keyed_history.select(*order_columns, *HISTORY_FACT_KEY, *HISTORY_MEASURES),
        HISTORY_FACT_KEY,
    )
    partitions = (
        None
        if retry
        else fact.partitions_matching(weekly_fact(history), HISTORY_FACT_KEY)
    )
    upsert_load(
        fact, deduplicated.drop(*order_columns), HISTORY_FACT_KEY, load_time, partitions
    )


def stage_history(
    fact: StoredTable, history: DataFrame, codes: DataFrame, items: DataFrame
) -> None:
    """Upsert raw item history into a fact table partitioned by week, overwriting all measures on a key match."""
    with materialized(
        item_keys(get_current_divisions(codes), items), "item_keys"
    ) as key_lookup:
        _create_history_fact(fact, build_keyed_history(history, key_lookup))
        for load_time, load_df in iter_new_loads(fact, history):
            upsert_history(fact, load_df, key_lookup, load_time)


# Upsert job for each warehouse table. Each takes the target table and a function that reads a staging table by name.
UPSERTS: dict[str, Callable[[StoredTable, Callable[[str], DataFrame]], None]] = {
    "invoice_fact": lambda table, read: stage_invoices(table, read("invoice_detail")),
    "division_dim": lambda table, read: DIVISIONS.stage(table, read("entity_dim")),
    "order_type_dim": lambda table, read: ORDER_TYPES.stage(table, read("entity_dim")),
    "item_history_fact": lambda table, read: stage_history(
        table,
        read("item_history"),
        newest_load(read("entity_dim")),
        newest_load(read("item_dim")),
    ),
}
