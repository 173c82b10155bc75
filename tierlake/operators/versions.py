"""SCD Type 2 tables: one row per version of a key, effective from its start (inclusive) to its end (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tierlake.functions.columns import all_not_null, is_true
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.merge import CHANGE_TYPE

VERSION_SID = "version_sid"
START = "effective_start_date"
END = "effective_end_date"
PERIOD_COLUMNS = [START, END, "is_current"]

# Source systems mark an open version with this end date, or a later one.
OPEN_END = datetime(2999, 1, 1)
# Default start date when the source does not provide one.
UNKNOWN_START = datetime(1900, 1, 1)


def build_versioned_schema(business_schema: StructType) -> StructType:
    """Build the schema of a versioned table with the given business columns."""
    schema = StructType([*StructType().add(VERSION_SID, "long"), *business_schema])
    return (
        schema.add(START, "timestamp_ntz")
        .add(END, "timestamp_ntz")
        .add("is_current", "boolean")
    )


def open_new_versions(df: DataFrame, load_time: datetime) -> DataFrame:
    """Mark rows as current versions starting at ``load_time``. Does not assign ``version_sid``."""
    return df.withColumns(
        {START: timestamp_ntz_literal(load_time), "is_current": lit(True)}
    )


def close_versions_where(
    versions: DataFrame, condition: Column, load_time: datetime
) -> DataFrame:
    """Close the current versions matching ``condition`` at ``load_time``, or at their start if that is later."""
    should_close = is_true(condition & col("is_current"))
    end = when(
        should_close, greatest(START, timestamp_ntz_literal(load_time))
    ).otherwise(col(END))
    return versions.withColumns(
        {END: end, "is_current": col("is_current") & ~should_close}
    )


def replay_incremental_loads(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build version history from incremental loads, given one row per key and load with the load time as its start.

    Each row is tagged with its ``CHANGE_TYPE``; 'unchanged' rows do not represent versions. The number of loads
    bounds the rows per key, so there are no hot keys.
    """
    values = struct(
        lit(0), *[name for name in loads.columns if name not in (*keys, START)]
    )
    key_window = Window.partitionBy(*keys)
    previous = lag(values).over(key_window.orderBy(START))
    change_type = (
        when(previous.isNull(), "new")
        .when(previous == values, "unchanged")
        .otherwise("updated")
    )
    later_loads_window = key_window.orderBy(desc(START)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    end = F.min(when(col(CHANGE_TYPE) != "unchanged", col(START))).over(
        later_loads_window
    )
    return loads.withColumn(CHANGE_TYPE, change_type).withColumns(
        {END: end, "is_current": end.isNull()}
    )


def diff_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Return the versions 'added', 'removed' or 'redated' between two table snapshots, with old and new end dates."""
    join_keys = [*keys, START]
    old_df, new_df = (
        df.select(*join_keys, struct(END, *extra_cols).alias(side))
        for df, side in ((before, "_old"), (after, "_new"))
    )
    old_end = col("_old")[END]
    new_end = col("_new")[END]
    change_type = when(isnull("_old"), "added").when(isnull("_new"), "removed")
    differences = old_df.join(new_df, join_keys, "full").select(
        *join_keys,
        change_type.when(~old_end.eqNullSafe(new_end), "redated").alias("change_type"),
        old_end.alias("old_end_date"),
        new_end.alias("new_end_date"),
        *[coalesce("_new", "_old")[name].alias(name) for name in extra_cols],
    )
    return differences.dropna(subset="change_type")


def with_source_period(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Derive the effective period of already versioned rows from the source's start and end columns."""
    source_start, source_end = (
        col(name).cast("timestamp_ntz") for name in (start_col, end_col)
    )
    end = when(source_end < timestamp_ntz_literal(OPEN_END), source_end)
    return df.withColumns(
        {
            START: coalesce(source_start, timestamp_ntz_literal(UNKNOWN_START)),
            END: end,
            "is_current": end.isNull(),
        }
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions effective at ``as_of``."""
    return versions.filter(
        (col(START) <= timestamp_ntz_literal(as_of))
        & ~is_true(col(END) <= timestamp_ntz_literal(as_of))
    )


def get_versions_changed_by_load(versions: DataFrame, load_time: Column) -> DataFrame:
    """Return the versions opened or closed by the given load."""
    return versions.filter((col(START) == load_time) | (col(END) == load_time))


def build_daily_snapshots(
    versions: DataFrame,
    keys: Sequence[str],
    sid_col: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the version effective at midnight for each ``snapshot_date`` and key.

    Overlaps are resolved by the latest start, then the highest ``sid_col``. A version is exploded only into the
    days it covers, and each task deduplicates its rows by key and day.
    """

    def last_midnight_before(name: str) -> Column:
        return (col(name) - timedelta(microseconds=1)).cast("date")

    first_snapshot = greatest(date_add(last_midnight_before(START), 1), lit(first_day))
    last_snapshot = least(last_midnight_before(END), lit(last_day))
    snapshots = versions.filter(
        all_not_null(keys) & (first_snapshot <= last_snapshot)
    ).select(
        explode(sequence(first_snapshot, last_snapshot)).alias("snapshot_date"), "*"
    )
    return deduplicate_by_key(
        snapshots.drop(END), [*keys, "snapshot_date"], [START, sid_col]
    ).drop(START)


def _ends_after(end_col: str, time_col: str) -> Column:
    return isnotnull(time_col) & ~is_true(col(end_col) <= col(time_col))


def _merge_version_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's version ranges into one, counting the overlaps and gaps between consecutive ranges."""
    with_next = ranges.withColumn(
        "_next_start", lead(START).over(Window.partitionBy(*group_cols).orderBy(START))
    )
    return with_next.groupBy(*group_cols).agg(
        F.min(START).alias(START),
        max_by(END, START).alias(END),
        F.sum("version_count").alias("version_count"),
        F.sum("current_versions").alias("current_versions"),
        (F.sum("overlap_count") + count_if(_ends_after(END, "_next_start"))).alias(
            "overlap_count"
        ),
        (F.sum("gap_count") + count_if(col(END) < col("_next_start"))).alias(
            "gap_count"
        ),
        F.sum("inverted_count").alias("inverted_count"),
    )


def find_integrity_violations(
    versions: DataFrame, keys: Sequence[str], sid_col: str
) -> DataFrame:
    """Find keys with overlaps, gaps, inverted periods or multiple current versions, ordering by start and ``sid_col``.

    A range of versions is summarized by its first start, last end and violation counts. Ranges are aggregated
    per start, then per day and finally per key, so no single task processes all versions of a hot key.
    """
    # Among versions that share a start, the next start is that same start for all but the last.
    last_end = max_by(END, sid_col)
    inverted_count = count_if(col(END) < col(START))
    last_overlaps = ~is_true(last_end <= col(START))
    last_is_inverted = is_true(last_end < col(START))
    per_start = (
        versions.filter(all_not_null(keys))
        .groupBy(*keys, START)
        .agg(
            last_end.alias(END),
            count("*").alias("version_count"),
            count_if("is_current").alias("current_versions"),
            (count_if(_ends_after(END, START)) - last_overlaps.cast("int")).alias(
                "overlap_count"
            ),
            (inverted_count - last_is_inverted.cast("int")).alias("gap_count"),
            inverted_count.alias("inverted_count"),
        )
    )
    per_day = _merge_version_ranges(
        per_start.withColumn("_day", col(START).cast("date")), [*keys, "_day"]
    )
    per_key = _merge_version_ranges(per_day, keys).drop(START, END)
    return per_key.filter(
        "current_versions > 1 OR overlap_count + gap_count + inverted_count > 0"
    )
