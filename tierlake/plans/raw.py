"""Source-to-raw ingestion: land extracts as is, timestamped with the hour of the run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import coalesce, col, count

from tierlake.functions.columns import all_not_null, resolve_keys
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.loads import (
    LOAD_TIME,
    SOURCE_LOAD_TIME,
    is_in_loads,
    filter_by_load_time,
)
from tierlake.plans.control import Selection, get_pending_loads, collect_work_rows
from tierlake.plans.loading import (
    apply_pending_loads,
    create_or_evolve_table,
    has_load,
    build_load_metadata,
    raise_if_late,
    get_applied_loads,
    upsert_load,
)
from tierlake.plans.routes import Routes
from tierlake.plans.run_log import LoadCounts, LogTarget, LoadOutcome, RunLog
from tierlake.plans.runs import (
    apply_in_order,
    log_and_raise_on_failure,
    make_log_target,
    run_and_log,
)
from tierlake.sources.table import Lakehouse, StoredTable


def _with_load_time(
    table: StoredTable, extract: DataFrame, run_time: datetime, keep_load_times: bool
) -> DataFrame:
    run_ts = timestamp_ntz_literal(run_time)
    source_ts = col(LOAD_TIME).try_cast("timestamp_ntz")
    if LOAD_TIME not in extract.columns:
        return extract.withColumn(LOAD_TIME, run_ts)
    if not keep_load_times:
        return extract.withColumns({SOURCE_LOAD_TIME: source_ts, LOAD_TIME: run_ts})
    existing_times = (
        datetime.fromisoformat(load_time) for (load_time,) in table.partitions
    )
    return extract.withColumn(LOAD_TIME, coalesce(source_ts, run_ts)).filter(
        ~is_in_loads(existing_times)
    )


def land(
    table: StoredTable,
    extract: DataFrame,
    run_time: datetime,
    keep_load_times: bool = False,
) -> LoadCounts:
    """Append an extract to a raw table as the load for ``run_time``, unless that load is already applied.

    The extract's original load time is preserved as ``source_loaded_ts``. With ``keep_load_times`` it remains the
    load time, and only loads missing from the table are appended. Each load is one partition, so downstream layers
    read only the loads they need. Rows are not shuffled. A run older than the table's latest is rejected.
    """
    if not has_load(table, run_time):
        raise_if_late(table, run_time)
        timestamped_df = _with_load_time(table, extract, run_time, keep_load_times)
        observation = Observation()
        create_or_evolve_table(table, timestamped_df.schema, [LOAD_TIME])
        observed_df = timestamped_df.observe(observation, count("*").alias("new"))
        table.append(
            observed_df,
            lambda: build_load_metadata(run_time, LoadCounts(**observation.get)),
            shuffle=False,
        )
    return get_applied_loads(table)[run_time]


@dataclass(frozen=True)
class RawLayer:
    """Ingests the source tables listed in a control table. ``read_extract`` reads a source table by name."""

    lake: Lakehouse
    source_name: str
    read_extract: Callable[[str], DataFrame]
    routes: Routes = field(default_factory=Routes)
    keep_load_times: bool = False

    def table_of(self, row: Row) -> StoredTable:
        """Return the raw table for a control row."""
        return self.routes.table(self.lake, row, "raw")

    def run(
        self, control_df: DataFrame, selection: Selection, run_time: datetime
    ) -> dict[int, list[LoadOutcome]]:
        """Ingest each selected table still pending for this run, and return the outcomes by control id.

        A failed table is logged with its error and does not block the others; ``RunFailed`` is raised at the end.
        Rerunning with the same ``run_time`` retries only the tables that have not succeeded, and a
        successful retry replaces the failure in the log.
        """

        def ingest_table(row: Row) -> list[LoadOutcome]:
            return apply_in_order(
                [run_time],
                partial(self._land, row),
                make_log_target(row, "raw", self.source_name),
            )

        log = RunLog(self.lake)
        return run_and_log(
            collect_work_rows(
                get_pending_loads(control_df, selection, log.read(), "raw", run_time)
            ),
            ingest_table,
            log,
        )

    def _land(self, row: Row, run_time: datetime) -> LoadCounts:
        extract = self.read_extract(row.source_table)
        resolve_keys(row.primary_key, extract.columns)
        return land(self.table_of(row), extract, run_time, self.keep_load_times)


@dataclass(frozen=True)
class MergedRawTable:
    """A raw table that keeps only the latest record for each key.

    Duplicates within a load resolve to the row that sorts highest. Rows with a null key column go to ``rejects``.
    If the table is partitioned by a subset of the key, a load rewrites only the partitions with updated rows.
    """

    table: StoredTable
    rejects: StoredTable
    keys: Sequence[str]
    partition_by: Sequence[str] = ()

    def catch_up(self, extracts_df: DataFrame, target: LogTarget, log: RunLog) -> None:
        """Merge and log each pending load, oldest first. A late-arriving load is logged as a failure."""
        create_or_evolve_table(self.table, extracts_df.schema, self.partition_by)
        create_or_evolve_table(self.rejects, extracts_df.schema)
        log_and_raise_on_failure(
            apply_pending_loads(
                self.table,
                extracts_df,
                partial(self._merge, extracts_df),
                target,
                log.read(),
            ),
            log,
        )

    def _merge(self, extracts_df: DataFrame, load_time: datetime) -> LoadCounts:
        raise_if_late(self.table, load_time)
        load_df = filter_by_load_time(extracts_df, load_time)
        has_valid_key = all_not_null(self.keys)
        if not has_load(self.rejects, load_time):
            self.rejects.append(
                load_df.filter(~has_valid_key), build_load_metadata(load_time)
            )
        candidate_partitions = self.table.partitions_matching(load_df, self.keys)
        return upsert_load(
            self.table,
            deduplicate_by_key(load_df.filter(has_valid_key), self.keys),
            self.keys,
            load_time,
            candidate_partitions,
        )
