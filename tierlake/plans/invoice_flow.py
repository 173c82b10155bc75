"""Invoice line pipeline through the raw, curated, semantic and warehouse layers, with control totals."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.loads import LOAD_TIME, filter_by_load_time
from tierlake.operators.versions import START, VERSION_SID, get_versions_changed_by_load
from tierlake.plans.calendar import translate_date_keys
from tierlake.plans.curated import CuratedTable
from tierlake.plans.loading import (
    create_or_evolve_table,
    has_load,
    build_load_metadata,
    iter_new_loads,
)
from tierlake.plans.raw import land
from tierlake.plans.run_log import LoadCounts, LogTarget, RunLog
from tierlake.plans.runs import apply_in_order, log_and_raise_on_failure
from tierlake.plans.semantic import merge_by_flag
from tierlake.plans.warehouse import insert_new_rows
from tierlake.sources.schemas import INVOICE_KEY
from tierlake.sources.table import Lakehouse, Snapshot

LAYERS = ("raw", "curated", "semantic", "warehouse")

_DAY_PARTITION_COLUMNS = ["dt_sid"]
_TOTALS_SCHEMA = """
    layer string, last_loaded_ts timestamp_ntz, row_count bigint, current_rows bigint, sales_amt decimal(22,2)"""


class InvoiceFlow:
    """Loads the four invoice tables of a lakehouse, each from the previous layer."""

    def __init__(
        self,
        lake: Lakehouse,
        dates: DataFrame,
        source_name: str,
        schema_name: str = "sales",
    ):
        self.tables = {
            layer: lake.table(f"{schema_name}_invoice_detail_{layer}")
            for layer in LAYERS
        }
        self.totals = lake.table(f"{schema_name}_invoice_totals").create_if_absent(
            StructType.fromDDL(_TOTALS_SCHEMA)
        )
        self._log = RunLog(lake)
        self._dates = dates
        self._log_targets = {
            layer: LogTarget(layer, source_name, schema_name, "invoice_detail")
            for layer in LAYERS
        }

    def catch_up(self, invoices: DataFrame) -> None:
        """Run each load that has not completed all layers, oldest first."""
        for load_time, load in iter_new_loads(self.totals, invoices):
            self.run_load(load, load_time)

    def run_load(self, extract: DataFrame, load_time: datetime) -> None:
        """Process one extract through all layers. Safe to rerun after an interruption: completed layers are skipped."""
        outcomes = apply_in_order(
            [load_time],
            partial(land, self.tables["raw"], extract),
            self._log_targets["raw"],
        )
        if outcomes[0].succeeded:
            outcomes += apply_in_order(
                [load_time], self._curate, self._log_targets["curated"]
            )
        log_and_raise_on_failure(outcomes, self._log)

        partitions = self.tables["curated"].partitions_of(self._lines(load_time))
        if not has_load(self.tables["semantic"], load_time):
            self._merge_semantic(self.tables["curated"].read(partitions), load_time)
        if not has_load(self.tables["warehouse"], load_time):
            self._fill_warehouse(self.tables["semantic"].read(partitions), load_time)
        if not has_load(self.totals, load_time):
            self._record_totals(load_time)

    def _lines(self, load_time: datetime) -> DataFrame:
        return translate_date_keys(
            filter_by_load_time(self.tables["raw"].read(), load_time), self._dates
        )

    def _curate(self, load_time: datetime) -> LoadCounts:
        curated = CuratedTable(
            self.tables["curated"],
            INVOICE_KEY,
            incremental=True,
            partition_by=_DAY_PARTITION_COLUMNS,
        )
        return curated.apply(self._lines(load_time), load_time)

    def _merge_semantic(self, versions: DataFrame, load_time: datetime) -> None:
        # A version's dt_sid never changes, so adding it to the merge key enables partition pruning.
        changes = Snapshot(
            get_versions_changed_by_load(versions, timestamp_ntz_literal(load_time)),
            _DAY_PARTITION_COLUMNS,
        )
        merge_keys = f"{VERSION_SID}, dt_sid"
        merge_by_flag(
            self.tables["semantic"],
            changes,
            merge_keys,
            notes=build_load_metadata(load_time),
            unique=True,
        )

    def _fill_warehouse(self, versions: DataFrame, load_time: datetime) -> None:
        new_versions = versions.filter(col(START) == timestamp_ntz_literal(load_time))
        create_or_evolve_table(
            self.tables["warehouse"], new_versions.schema, _DAY_PARTITION_COLUMNS
        )
        insert_new_rows(
            self.tables["warehouse"],
            new_versions,
            INVOICE_KEY,
            build_load_metadata(load_time),
            shuffle=False,
        )

    def _record_totals(self, load_time: datetime) -> None:
        totals = reduce(DataFrame.union, map(self._layer_totals, LAYERS))
        self.totals.append(
            totals.withColumn(LOAD_TIME, timestamp_ntz_literal(load_time)),
            build_load_metadata(load_time),
        )

    def _layer_totals(self, layer: str) -> DataFrame:
        is_current = lit(True) if layer == "raw" else col("is_current")
        return (
            self.tables[layer]
            .read()
            .agg(
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
                count_if(is_current).alias("current_rows"),
                F.sum(when(is_current, col("sales_amt"))).alias("sales_amt"),
            )
        )
