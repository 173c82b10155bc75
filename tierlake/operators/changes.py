"""Snapshot-based change data capture (CDC) for sources that provide only full extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    equal_null,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.loads import LOAD_TIME, get_load_times
from tierlake.sources.small_lists import create_local_df


def _get_adjacent_load_times(extracts: DataFrame) -> DataFrame:
    load_times = get_load_times(extracts)
    return create_local_df(
        extracts.sparkSession,
        zip(load_times, [None, *load_times], [*load_times[1:], None], strict=False),
        f"{LOAD_TIME} timestamp_ntz, _previous_load timestamp_ntz, _next_load timestamp_ntz",
    )


def _change(
    load_time_col: str, change_type: str, changed_columns: Column | None = None
) -> Column:
    return struct(
        col(load_time_col).alias(LOAD_TIME),
        lit(change_type).alias("change_type"),
        lit(changed_columns).cast("string").alias("changed_columns"),
    )


def build_change_feed(extracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff each full extract against the previous one, returning ``change_type`` and ``changed_columns`` per key.

    Each load is first deduplicated to its highest-sorting row per key, so the window sees one row per key and load.
    """
    tracked_cols = [name for name in extracts.columns if name not in (*keys, LOAD_TIME)]
    key_window = Window.partitionBy(*keys).orderBy(LOAD_TIME)
    key_history = deduplicate_by_key(extracts, [*keys, LOAD_TIME]).withColumns(
        {
            "_before": lag(struct(*tracked_cols)).over(key_window),
            "_seen_before": lag(LOAD_TIME).over(key_window),
            "_seen_next": lead(LOAD_TIME).over(key_window),
        }
    )
    changed_columns = concat_ws(
        ",",
        *[when(~equal_null(name, f"_before.{name}"), name) for name in tracked_cols],
    )
    changes = array(
        when(
            ~equal_null("_seen_before", "_previous_load"), _change(LOAD_TIME, "insert")
        ).when(
            isnotnull("_before") & (changed_columns != ""),
            _change(LOAD_TIME, "update", changed_columns),
        ),
        when(~equal_null("_seen_next", "_next_load"), _change("_next_load", "delete")),
    )
    feed = key_history.join(_get_adjacent_load_times(extracts), LOAD_TIME).select(
        *keys, inline(changes)
    )
    return feed.dropna(subset="change_type").select(
        LOAD_TIME, *keys, "change_type", "changed_columns"
    )
