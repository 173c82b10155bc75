"""Run the raw, curated and semantic layers as one pipeline, each reading the stored tables of the previous layer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tierlake.functions.columns import resolve_keys
from tierlake.plans.control import Selection, get_table_loads, collect_work_rows
from tierlake.plans.curated import CuratedLayer
from tierlake.plans.raw import RawLayer
from tierlake.plans.routes import Routes
from tierlake.plans.runs import LoadFailed, RunFailed
from tierlake.plans.semantic import Feed, SemanticLayer
from tierlake.sources.small_lists import create_local_df
from tierlake.sources.table import Lakehouse, StoredTable

_TOTALS_SCHEMA = """control_id bigint, layer string, is_successful_flag boolean, row_count bigint, current_rows bigint,
             sales_amt decimal(22,2)"""


class ChainFailed(LoadFailed):
    """Raised when any table in a chain fails. ``totals`` reports on both the successful and the failed tables."""

    def __init__(self, errors: Mapping[tuple[int, str], str], totals: DataFrame):
        super().__init__(
            "; ".join(
                f"control row {control_id}, {layer}: {message}"
                for (control_id, layer), message in errors.items()
            )
        )
        self.totals = totals


def find_raw_date_dim(
    control: DataFrame, lake: Lakehouse, routes: Routes
) -> DataFrame | None:
    """Read the first existing raw table for the source ``date_dim``, in control id order, or return None."""
    loads = (
        get_table_loads(control)
        .filter("source_table = 'date_dim' AND stored_name IS NOT NULL")
        .orderBy("control_id")
    )
    tables = (routes.table(lake, row, "raw") for row in collect_work_rows(loads))
    return next((table.read() for table in tables if table.exists), None)


def make_curated_feed_resolver(
    curated: CuratedLayer, loads: Collection[Row]
) -> Callable[[Row], Feed | None]:
    """Build a resolver from a semantic control row to the first existing curated table in ``loads`` with its source."""

    def resolve_feed(merge_row: Row) -> Feed | None:
        for row in sorted(loads, key=lambda load: load.control_id):
            if (
                row.source_table == merge_row.source_table
                and row.stored_name
                and (table := curated.table_of(row)).exists
            ):
                resolve_keys(merge_row.primary_key, curated.raw_rows(row).columns)
                return Feed(table, curated.keeps_source_dates(row))
        return None

    return resolve_feed


def _collect_run_errors(run: Callable[[], object]) -> Mapping[int, str]:
    try:
        run()
    except RunFailed as exc:
        return exc.errors
    return {}


def _compute_table_totals(control_id: int, layer: str, table: StoredTable) -> DataFrame:
    is_current = lit(True) if layer == "raw" else col("is_current")
    sales = col("sales_amt") if "sales_amt" in table.schema.names else lit(None)
    agg_exprs = [
        count("*"),
        count_if(is_current),
        F.sum(when(is_current, sales.try_cast("decimal(12,2)"))),
    ]
    return table.read().agg(lit(control_id), lit(layer), lit(True), *agg_exprs)


@dataclass(frozen=True)
class LayerChain:
    """Runs all three layers from one control table. Semantic tables are stored in the curated layer's lakehouse."""

    raw: RawLayer
    curated: CuratedLayer

    def run(
        self,
        control: DataFrame,
        selection: Selection,
        run_time: datetime,
        initial_mapping: DataFrame,
    ) -> DataFrame:
        """Run each layer's pending loads, and return the row count, current row count and sales total per table.

        A failure blocks only its downstream tables, and ``ChainFailed`` is raised at the end.
        """
        lake = self.curated.lake
        loads = collect_work_rows(get_table_loads(control, selection))
        raw_errors = _collect_run_errors(
            lambda: self.raw.run(control, selection, run_time)
        )

        def read_raw_table(row: Row) -> DataFrame:
            if row.control_id in raw_errors:
                raise LoadFailed("the raw load failed")
            return self.raw.table_of(row).read()

        curated = replace(self.curated, read_raw=read_raw_table)
        curated_errors = _collect_run_errors(
            lambda: curated.run(control, selection, run_time, initial_mapping)
        )
        resolve_feed = make_curated_feed_resolver(
            curated, [row for row in loads if row.control_id not in curated_errors]
        )
        semantic = SemanticLayer(
            lake, find_source=lambda name: None, find_feed=resolve_feed
        )
        merges = semantic.run(control)
        semantic_errors = {
            row.control_id: result.error or "no source"
            for row, result in merges
            if result.target_rows is None
        }

        errors, totals = {}, []
        for layer, job, rows, layer_errors in (
            ("raw", self.raw, loads, raw_errors),
            ("curated", curated, loads, curated_errors),
            ("semantic", semantic, [row for row, _ in merges], semantic_errors),
        ):
            errors |= {
                (control_id, layer): message
                for control_id, message in layer_errors.items()
            }
            tables = {
                row.control_id: job.table_of(row)
                for row in rows
                if row.control_id not in layer_errors
            }
            totals += [
                _compute_table_totals(control_id, layer, table)
                for control_id, table in tables.items()
            ]
        failures = create_local_df(
            lake.spark,
            [(*key, False, None, None, None) for key in errors],
            _TOTALS_SCHEMA,
        )
        report = reduce(DataFrame.union, totals, failures)
        if errors:
            raise ChainFailed(errors, report)
        return report
