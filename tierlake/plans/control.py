"""The manually maintained control table, with one row per table load, and the work lists derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    expr,
    lit,
    lower,
    posexplode,
    row_number,
    trim,
)

from tierlake.functions.columns import is_true
from tierlake.operators.loads import filter_by_load_time
from tierlake.plans.run_log import get_successful_entries
from tierlake.sources.small_lists import collect_bounded
from tierlake.sources.table import Lakehouse, StoredTable

CONTROL_TABLE = "load_control"

LOADABLE_FILTER = """is_enabled AND source_layer = 'OnPrem' AND merge_flag = 0
              AND source_table IS NOT NULL AND primary_key IS NOT NULL"""
_MERGEABLE_FILTER = (
    "is_enabled AND source_layer = 'Curated' AND primary_key IS NOT NULL"
)


@dataclass(frozen=True)
class Selection:
    """Selects the control rows for a run, either by topic with optional filters or by a single control id."""

    topic: str | None = None
    workspace: str | None = None
    source_type: str | None = None
    trigger_frequency: str | None = None
    source_schemas: Sequence[str] | None = None
    source_tables: Sequence[str] | None = None
    control_id: int | None = None

    def __post_init__(self) -> None:
        if self.topic is None and self.control_id is None:
            raise ValueError("name a topic or a control id")

    def narrow(self, control: DataFrame) -> DataFrame:
        """Filter the control table to the selected rows."""
        if self.control_id is not None:
            return control.filter(col("control_id") == self.control_id)
        filters = {
            "topic": self.topic,
            "target_workspace_name": self.workspace,
            "source_type": self.source_type,
            "trigger_frequency": self.trigger_frequency,
            "source_schema": self.source_schemas,
            "source_table": self.source_tables,
        }
        for name, value in filters.items():
            if value is not None:
                control = control.filter(
                    col(name).isin([value] if isinstance(value, str) else list(value))
                )
        return control


def _with_stored_name(control: DataFrame, name: Column) -> DataFrame:
    first_id = F.min("control_id").over(Window.partitionBy(lower(name)))
    return control.withColumns(
        {
            "primary_key": F.replace("primary_key", lit(" ")),
            "stored_name": name,
            "name_is_taken": col("control_id") > first_id,
        }
    )


def get_table_loads(
    control: DataFrame, selection: Selection | None = None
) -> DataFrame:
    """Return the selected source system loads (all by default), with flags for how each is loaded.

    ``is_incremental`` loads contain only changes. ``is_edw`` tables come from a warehouse and have their
    own start and end dates. ``stored_name`` is the base name of the raw and curated tables.
    """
    loadable = _with_stored_name(
        control.filter(LOADABLE_FILTER),
        concat("target_schema", lit("_"), "target_table"),
    )
    is_edw = col("target_schema").contains("edw") & lower(
        "load_by_date_column_name"
    ).contains("start_dt")
    flags = {
        "is_edw": is_true(is_edw),
        "is_incremental": is_true(trim("load_type") == "Incremental"),
    }
    return (selection.narrow(loadable) if selection else loadable).withColumns(flags)


def get_pending_loads(
    control: DataFrame,
    selection: Selection,
    log: DataFrame,
    layer: str,
    run_time: datetime,
) -> DataFrame:
    """Return the selected loads with no successful log entry for this layer and run time."""
    completed = filter_by_load_time(
        get_successful_entries(log, layer), run_time
    ).selectExpr("schema_name", "table_name", "control_id AS done_id")
    join_condition = "schema_name = target_schema AND table_name = target_table AND ifnull(done_id = control_id, true)"
    return get_table_loads(control, selection).join(
        completed.distinct(), expr(join_condition), "left_anti"
    )


def with_run_order(loads: DataFrame) -> DataFrame:
    """Add ``run_order``, numbering the loads by workspace, schema and table.

    The control table is manually maintained, so it is small enough for an unpartitioned window.
    """
    window = Window.orderBy(
        "target_workspace_name", "target_schema", "target_table", "control_id"
    )
    return loads.withColumn("run_order", row_number().over(window))


def get_semantic_merges(
    control: DataFrame, target_table: str | None = None
) -> DataFrame:
    """Return the control rows for curated-to-semantic merges, optionally filtered to one target table."""
    merges = _with_stored_name(control.filter(_MERGEABLE_FILTER), col("target_table"))
    return (
        merges
        if target_table is None
        else merges.filter(col("target_table") == target_table)
    )


def collect_work_rows(work_list: DataFrame) -> list[Row]:
    """Collect a work list to the driver. Each row represents a Spark job."""
    return collect_bounded(work_list.drop("field_mapping"), "control rows")


def layer_table_name(row: Row, layer: str) -> str:
    """Return the name of a control row's raw, curated or semantic table."""
    if row.stored_name is None:
        raise ValueError("the control row does not name its target")
    return row.stored_name if layer == "semantic" else f"{row.stored_name}_{layer}"


def get_layer_table(lake: Lakehouse, row: Row, layer: str) -> StoredTable:
    """Return a control row's table in the given layer.

    If its name collides with an earlier row's, the table gets its own ``control_<id>`` directory and namespace,
    so two sources are never mixed in one table.
    """
    if row.name_is_taken:
        suffix = f"control_{row.control_id}".replace("-", "_")
        lake = replace(
            lake,
            root=f"{lake.root}/{suffix}",
            namespace=lake.namespace and f"{lake.namespace}_{suffix}",
        )
    return lake.table(layer_table_name(row, layer))


def promote(control: DataFrame, workspace: str, lakehouse: str) -> DataFrame:
    """Point every control row at another environment's workspace and lakehouse."""
    return control.withColumns(
        {
            "target_destination_workspace": lit(workspace),
            "target_destination_lakehouse": lit(lakehouse),
        }
    )


class NewTable(NamedTuple):
    """The values that override the template in a new control row."""

    source_table: str
    primary_key: str
    target_table: str


def add_from_template(control: DataFrame, new_tables: Sequence[NewTable]) -> DataFrame:
    """Append one control row per new table, copying the row with the highest id and assigning the next free id."""
    if not new_tables:
        return control
    template = control.orderBy(desc("control_id")).limit(1)
    copies = template.select(
        "*",
        posexplode(lit([list(table) for table in new_tables])).alias("_number", "_new"),
    )
    overrides = {
        name: col("_new")[index] for index, name in enumerate(NewTable._fields)
    }
    new_rows = copies.withColumns(
        {"control_id": col("control_id") + col("_number") + 1, **overrides}
    )
    return control.unionByName(new_rows.drop("_number", "_new"))
