"""Select rows by load: a batch of rows sharing one ``last_loaded_ts``, the hour of the run that ingested them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tierlake.functions.times import timestamp_ntz_literal
from tierlake.sources.small_lists import collect_bounded

LOAD_TIME = "last_loaded_ts"
# Raw table column that preserves a row's original load time from the source extract.
SOURCE_LOAD_TIME = "source_loaded_ts"


def get_load_times(rows: DataFrame) -> list[datetime]:
    """Return the distinct load times, oldest first."""
    load_times = rows.select(LOAD_TIME).dropna().distinct()
    return sorted(row[LOAD_TIME] for row in collect_bounded(load_times, "load times"))


def filter_by_load_time(rows: DataFrame, load_time: datetime) -> DataFrame:
    """Return the rows loaded at ``load_time``."""
    return rows.filter(col(LOAD_TIME) == timestamp_ntz_literal(load_time))


def is_in_loads(load_times: Iterable[datetime]) -> Column:
    """Return a predicate that matches rows from any of the given loads."""
    literals = ", ".join(
        f"TIMESTAMP_NTZ '{load_time.isoformat()}'" for load_time in load_times
    )
    return expr(f"{LOAD_TIME} IN ({literals})" if literals else "false")


def newest_load(rows: DataFrame) -> DataFrame:
    """Return the rows of the latest load."""
    return rows.filter(col(LOAD_TIME) == rows.select(F.max(LOAD_TIME)).scalar())


def oldest_load(rows: DataFrame) -> DataFrame:
    """Return the rows of the earliest load."""
    return rows.filter(col(LOAD_TIME) == rows.select(F.min(LOAD_TIME)).scalar())
