"""The run log: one row per table load attempt, used by reruns to find pending work.

Two control rows may share a target, so each attempt also records its ``control_id``. An entry without one, such as
an entry imported from another log, applies to every control row for its target.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import astuple, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, month, struct, year
from pyspark.sql.types import StructType

from tierlake.functions.columns import all_not_null
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import anti_join, lookup_join
from tierlake.operators.loads import LOAD_TIME, filter_by_load_time, get_load_times
from tierlake.sources.small_lists import collect_bounded, create_local_df
from tierlake.sources.table import Lakehouse, Partition

LOG_TABLE = "run_log"
LOG_SCHEMA = """
    layer string, source_name string, schema_name string, table_name string, last_loaded_ts timestamp_ntz,
    is_successful_flag boolean, expired_records bigint, new_records bigint, updated_records bigint,
    unchanged_records bigint, error_text string, target_destination_workspace string,
    target_destination_lakehouse string, control_id bigint"""

# A success resolves the failures that match it on these columns.
_RUN_KEY = ["layer", "source_name", "table_name", LOAD_TIME]
# Failures with a control id are excluded: only a success for the same control row clears them.
_FAILED_FILTER = "is_successful_flag IS FALSE AND control_id IS NULL"
_MONTH = "run_month"


class _AttemptKey(NamedTuple):
    """Deduplication key for run log entries."""

    layer: str
    source_name: str
    schema_name: str | None
    table_name: str | None
    last_loaded_ts: datetime
    is_successful_flag: bool | None
    control_id: int | None


@dataclass(frozen=True)
class LoadCounts:
    """Number of keys per change type for one load."""

    expired: int = 0
    new: int = 0
    updated: int = 0
    unchanged: int = 0


class LogTarget(NamedTuple):
    """Identifies a target table in the run log."""

    layer: str
    source_name: str
    schema_name: str | None
    table_name: str | None
    workspace: str | None = None
    lakehouse: str | None = None
    control_id: int | None = None


@dataclass(frozen=True)
class LoadOutcome:
    """Result of one load attempt: change counts on success, or an error message on failure."""

    target: LogTarget
    load_time: datetime
    counts: LoadCounts | None = None
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the load was applied to its table."""
        return self.error is None


def _get_attempt_key(outcome: LoadOutcome) -> _AttemptKey:
    return _AttemptKey(
        *outcome.target[:4],
        outcome.load_time,
        outcome.succeeded,
        outcome.target.control_id,
    )


def _to_log_row(outcome: LoadOutcome) -> tuple:
    counts = astuple(outcome.counts) if outcome.counts else (None, None, None, None)
    return (
        *_get_attempt_key(outcome)[:-1],
        *counts,
        outcome.error,
        *outcome.target[4:],
    )


def _resolves_failure(success: _AttemptKey, failure: _AttemptKey) -> bool:
    is_same_run = all(
        getattr(success, name) == getattr(failure, name) for name in _RUN_KEY
    )
    is_success_failure_pair = (
        success.is_successful_flag and failure.is_successful_flag is False
    )
    return (
        is_same_run
        and is_success_failure_pair
        and failure.control_id in (None, success.control_id)
    )


def _with_control_id(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df
        if "control_id" in entries_df.columns
        else entries_df.withColumn("control_id", lit(None).cast("bigint"))
    )


def _get_month_partition(load_time: datetime) -> Partition:
    return (str(load_time.year * 100 + load_time.month),)


def _with_month(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(_MONTH, year(LOAD_TIME) * 100 + month(LOAD_TIME))


def get_successful_entries(log_df: DataFrame, layer: str) -> DataFrame:
    """Return the successful log entries for a layer."""
    return (
        _with_control_id(log_df)
        .filter("is_successful_flag")
        .filter(col("layer") == layer)
    )


def get_logged_load_times(log_df: DataFrame, target: LogTarget) -> list[datetime]:
    """Return the load times logged as successful for a table, from any source."""
    matches_table = (col("schema_name") == target.schema_name) & (
        col("table_name") == target.table_name
    )
    matches_control_id = isnull("control_id") | (col("control_id") == target.control_id)
    return get_load_times(
        get_successful_entries(log_df, target.layer).filter(
            matches_table & matches_control_id
        )
    )


def get_latest_logged_load(
    raw_df: DataFrame, log_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the rows of a raw table's latest load logged as successful, or all rows if there is none."""
    latest_load_time = (
        get_successful_entries(log_df, "raw")
        .filter(col("table_name") == table_name)
        .agg(F.max(LOAD_TIME))
        .first()[0]
    )
    return (
        raw_df
        if latest_load_time is None
        else filter_by_load_time(raw_df, latest_load_time)
    )


class RunLog:
    """The run log table for all layers of a lakehouse, created if it does not exist.

    It is partitioned by run month, so checking a run or clearing its failures touches only one partition.
    """

    def __init__(self, lake: Lakehouse):
        self.table = lake.table(LOG_TABLE).create_if_absent(
            StructType.fromDDL(f"{LOG_SCHEMA}, {_MONTH} int"), [_MONTH]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the log. Later writes do not affect the result."""
        return self.table.read().drop(_MONTH)

    def take_over(self, entries_df: DataFrame) -> None:
        """Import entries from another log unchanged."""
        self.table.append(_with_month(entries_df))

    def append(self, entries_df: DataFrame) -> None:
        """Deduplicate entries and append those not yet logged. Rows with a null key column are always appended."""
        entries_df = _with_month(entries_df)
        dedupe_keys = _AttemptKey._fields[:-1]
        existing_df = self.table.read(
            self.table.partitions_matching(entries_df, [_MONTH])
        )
        new_entries_df = anti_join(
            deduplicate_by_key(
                entries_df.filter(all_not_null(dedupe_keys)), dedupe_keys
            ),
            existing_df,
            dedupe_keys,
        )
        self.table.append(
            new_entries_df.unionByName(entries_df.filter(~all_not_null(dedupe_keys)))
        )

    def clear_errors(self) -> None:
        """Delete failures without a control id whose run also succeeded. Only affected months are rewritten."""
        existing_df = self.table.read()
        successful_runs_df = (
            existing_df.filter("is_successful_flag").select(*_RUN_KEY).distinct()
        )
        resolved_df = lookup_join(
            existing_df.filter(_FAILED_FILTER),
            successful_runs_df,
            _RUN_KEY,
            "left_semi",
        )
        months = self.table.partitions_of(resolved_df)
        if months:
            entries_df = self.table.read(months)
            unresolved_df = anti_join(
                entries_df.filter(_FAILED_FILTER),
                entries_df.filter("is_successful_flag"),
                _RUN_KEY,
            )
            self.table.rewrite(
                months,
                entries_df.filter(f"NOT ({_FAILED_FILTER})").unionByName(unresolved_df),
            )

    def record(self, outcomes: Collection[LoadOutcome]) -> None:
        """Log a job's outcomes idempotently and delete the failures they resolve in the same commit.

        Runs for other topics may write concurrently. On a commit conflict, refresh the table and retry.
        """
        while outcomes:
            try:
                return self._record(outcomes)
            except FileExistsError:
                self.table.refresh()

    def _record(self, outcomes: Collection[LoadOutcome]) -> None:
        outcomes_by_key = {_get_attempt_key(outcome): outcome for outcome in outcomes}
        months = {_get_month_partition(outcome.load_time) for outcome in outcomes}
        existing_df = self.table.read(months)
        entries_df = self._entries(outcomes)
        run_key = struct(*_RUN_KEY).alias("_run")
        matching_runs_df = (
            existing_df.select(run_key, *_AttemptKey._fields)
            .join(entries_df.select(run_key), "_run", "left_semi")
            .drop("_run")
        )
        logged_keys = {
            _AttemptKey(*row)
            for row in collect_bounded(
                matching_runs_df.distinct(), "attempts of these runs"
            )
        }

        new_entries_df = self._entries(
            outcome
            for attempt, outcome in outcomes_by_key.items()
            if attempt not in logged_keys
        )
        if resolved_failures := [
            (failure,)
            for failure in logged_keys
            if any(_resolves_failure(attempt, failure) for attempt in outcomes_by_key)
        ]:
            attempts_df = existing_df.withColumn(
                "_attempt", struct(*_AttemptKey._fields)
            )
            resolved_df = create_local_df(
                self.table.spark,
                resolved_failures,
                attempts_df.select("_attempt").schema,
            )
            self.table.rewrite(
                months,
                attempts_df.join(resolved_df, "_attempt", "anti")
                .drop("_attempt")
                .unionByName(new_entries_df),
            )
        elif not outcomes_by_key.keys() <= logged_keys:
            self.table.append(new_entries_df.coalesce(1), shuffle=False)

    def _entries(self, outcomes: Iterable[LoadOutcome]) -> DataFrame:
        return _with_month(
            create_local_df(self.table.spark, map(_to_log_row, outcomes), LOG_SCHEMA)
        )
