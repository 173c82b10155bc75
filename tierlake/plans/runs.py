"""Load orchestration for one or more tables, with per-load logging and per-table failure isolation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Row, SparkSession

from tierlake.plans.run_log import LoadCounts, LogTarget, LoadOutcome, RunLog

# Small tables leave most of a cluster idle, so Spark jobs for up to this many tables are submitted concurrently.
MAX_CONCURRENT_TABLES = 8

logger = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised for a load failure that is recorded in the run log."""


class RunFailed(LoadFailed):
    """Raised when any table in a run fails. ``errors`` holds the messages and ``results`` all outcomes, by control id."""

    def __init__(
        self, errors: Mapping[int, str], results: Mapping[int, list[LoadOutcome]]
    ):
        super().__init__(
            "; ".join(
                f"control row {control_id}: {message}"
                for control_id, message in sorted(errors.items())
            )
        )
        self.errors, self.results = errors, results


def error_text(error: Exception) -> str:
    """Format an exception for the run log."""
    return f"{type(error).__name__}: {error}"


def make_failure_outcome(
    target: LogTarget, load_time: datetime, error: Exception
) -> LoadOutcome:
    """Log a warning and return the outcome for a load that raised an exception."""
    logger.warning(
        "the %s load of %s at %s failed: %s",
        target.layer,
        target.table_name,
        load_time,
        error,
    )
    return LoadOutcome(target, load_time, error=error_text(error))


def make_log_target(row: Row, layer: str, source_name: str) -> LogTarget:
    """Build the ``LogTarget`` for a control row."""
    destination = (row.target_destination_workspace, row.target_destination_lakehouse)
    return LogTarget(
        layer,
        source_name,
        row.target_schema,
        row.target_table,
        *destination,
        row.control_id,
    )


def apply_in_order(
    load_times: Iterable[datetime],
    apply_load: Callable[[datetime], LoadCounts],
    target: LogTarget,
) -> list[LoadOutcome]:
    """Apply loads oldest first, stopping at the first failure because later loads depend on earlier ones."""
    outcomes = []
    for load_time in sorted(load_times):
        try:
            counts = apply_load(load_time)
        except Exception as error:
            return [*outcomes, make_failure_outcome(target, load_time, error)]
        logger.info(
            "the %s load of %s at %s: %s",
            target.layer,
            target.table_name,
            load_time,
            counts,
        )
        outcomes.append(LoadOutcome(target, load_time, counts))
    return outcomes


def log_and_raise_on_failure(outcomes: Sequence[LoadOutcome], log: RunLog) -> None:
    """Log the outcomes, then raise ``LoadFailed`` if any load failed."""
    log.record(outcomes)
    for outcome in outcomes:
        if not outcome.succeeded:
            raise LoadFailed(
                f"{outcome.target.table_name} at {outcome.load_time}: {outcome.error}"
            )


def run_concurrently[Result](
    spark: SparkSession, control_rows: Sequence[Row], job: Callable[[Row], Result]
) -> Iterator[dict[int, Result]]:
    """Run ``job`` concurrently for the control rows, yielding batches of results by control id as they complete."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        pending_futures = {
            pool.submit(inheritable_thread_target(spark)(job), row): row.control_id
            for row in control_rows
        }
        while pending_futures:
            yield {
                pending_futures.pop(future): future.result()
                for future in wait(pending_futures, return_when=FIRST_COMPLETED).done
            }


def run_and_log(
    control_rows: Sequence[Row], job: Callable[[Row], list[LoadOutcome]], log: RunLog
) -> dict[int, list[LoadOutcome]]:
    """Run ``job`` for each control row and log outcomes on completion. Failures are raised after all jobs finish."""
    results = {}
    for completed in run_concurrently(log.table.spark, control_rows, job):
        log.record([outcome for outcomes in completed.values() for outcome in outcomes])
        results |= completed
    errors = {
        control_id: outcome.error
        for control_id, outcomes in results.items()
        for outcome in outcomes
        if outcome.error
    }
    if errors:
        raise RunFailed(errors, results)
    return results
