"""Routing of each control row's raw and curated tables to one lakehouse per workspace and layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    translate,
    when,
)

from tierlake.functions.columns import all_not_null
from tierlake.plans.control import LOADABLE_FILTER, get_layer_table
from tierlake.sources.small_lists import collect_bounded
from tierlake.sources.table import Lakehouse, StoredTable, escape_folder_name

# Workspace display names that differ from the name used in the control table.
WORKSPACE_TITLES = {"sales_invoice": "Sales & Invoice"}


def resolve_table_routes(control_df: DataFrame, environment: str) -> DataFrame:
    """Resolve an environment's ``workspace``, ``lakehouse`` and ``table_name`` for each loadable control row and layer.

    ``route_status`` is 'incomplete' if any name is null, 'shared' if another row has the same three, otherwise 'ok'.
    """
    target_workspace = col("target_workspace_name")
    suffix = concat(lit("_"), "layer")
    title = coalesce(
        *[
            when(target_workspace == name, title)
            for name, title in WORKSPACE_TITLES.items()
        ],
        target_workspace,
    )
    route_columns = {
        "workspace": concat(lit(f"{environment} - "), title),
        "lakehouse": concat(translate(lower(target_workspace), " ", "_"), suffix),
        "table_name": concat("target_schema", lit("_"), "target_table", suffix),
    }
    routes_df = (
        control_df.filter(LOADABLE_FILTER)
        .withColumn("layer", explode(lit(["raw", "curated"])))
        .withColumns(route_columns)
    )
    rows_per_route = count("*").over(Window.partitionBy(*map(lower, route_columns)))
    status = (
        when(~all_not_null(route_columns), "incomplete")
        .when(rows_per_route > 1, "shared")
        .otherwise("ok")
    )
    return routes_df.select(
        "control_id",
        "layer",
        target_workspace,
        *route_columns,
        status.alias("route_status"),
    )


@dataclass(frozen=True)
class Routes:
    """Maps each (control id, layer) to a folder. Unmapped tables default to the run's lakehouse."""

    folders: Mapping[tuple[int, str], str] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        control_df: DataFrame,
        environment: str,
        root: str,
        folders: Mapping[tuple[str, str], str] | None = None,
    ) -> Routes:
        """Route tables to ``root/workspace/lakehouse``, unless ``folders`` overrides their (target workspace, layer)."""
        routes = collect_bounded(
            resolve_table_routes(control_df, environment).dropna(subset="workspace"),
            "routes",
        )

        def resolve_folder(route: Row) -> str:
            default = f"{root}/{escape_folder_name(route.workspace)}/{escape_folder_name(route.lakehouse)}"
            return (folders or {}).get(
                (route.target_workspace_name, route.layer), default
            )

        return cls(
            {(route.control_id, route.layer): resolve_folder(route) for route in routes}
        )

    def table(self, lake: Lakehouse, row: Row, layer: str) -> StoredTable:
        """Return the raw or curated table for a control row."""
        return get_layer_table(
            replace(lake, root=self.folders.get((row.control_id, layer), lake.root)),
            row,
            layer,
        )
