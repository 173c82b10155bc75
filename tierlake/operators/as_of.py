"""Point-in-time (as-of) joins that avoid a per-key cross product of events and versions.

Most keys have few versions, which are collected into a small array and filtered for each event. For
heavy keys, taking the most recently started version is not enough, because validity intervals overlap:
that version may have ended while an older one is still open.

Instead, the time axis is recursively bisected into blocks of 2**n ticks at *level* n. Each version
crosses exactly one highest-level block boundary, so it covers a suffix of the block before that boundary
and a prefix of the block after it::

    block 2k    |    block 2k+1
        [-------|----)              version
    ----------> | <----------       scan direction

When a block is scanned towards the boundary, versions become valid but never expire, so the best match at
each timestamp is a running maximum. Each version produces two rows, and each event timestamp produces one
row per level used by its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tierlake.functions.columns import all_not_null
from tierlake.functions.times import epoch_micros
from tierlake.operators.joins import lookup_join, reset_partitioning
from tierlake.operators.series import running_max
from tierlake.operators.versions import END, START
from tierlake.session import materialize

# Ticks are epoch microseconds, offset so that every timestamp is positive and less than _LAST_TICK.
_EPOCH_TICK = 1 << 60
_LAST_TICK = (1 << 62) - 1


def _tick(time_col: str) -> Column:
    return epoch_micros(time_col) + _EPOCH_TICK


def _periods(
    versions: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return each ``_version`` with a non-empty validity period, its first and last tick, and its boundary level."""
    first_tick = col("_first")
    last_tick = col("_last")
    level = length(F.bin(first_tick.bitwiseXOR(last_tick))) - 1
    return (
        versions.withColumns(
            {"_first": _tick(START), "_last": coalesce(_tick(END) - 1, lit(_LAST_TICK))}
        )
        .filter(all_not_null(keys) & (first_tick <= last_tick))
        .select(
            *keys,
            first_tick,
            last_tick,
            level.alias("_level"),
            struct(*version_cols).alias("_version"),
        )
    )


def _match_versions_by_array(
    events: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each event's best matching version as ``_best`` by filtering a small per-key array of periods."""
    period_arrays = periods.groupBy(*keys).agg(
        collect_list(struct("_first", "_last", "_version")).alias("_periods")
    )
    matches = F.filter(
        "_periods",
        lambda period: col("_tick").between(period["_first"], period["_last"]),
    )
    return (
        lookup_join(events, period_arrays, keys)
        .withColumn("_best", array_max(matches["_version"]))
        .drop("_periods")
    )


def _match_versions_by_level(
    event_times: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the best version per key and tick as ``_walked``. ``event_times`` must include each key's ``_levels``."""
    tick = col("_tick")
    endpoints = (
        periods.withColumn("_tick", explode(array("_first", "_last")))
        .groupBy(*keys, tick, "_level")
        .agg(F.max("_version").alias("_version"))
    )
    probes = event_times.select(*keys, tick, explode("_levels").alias("_level"))
    points = endpoints.unionByName(probes, allowMissingColumns=True)
    block = call_function("shiftright", tick, "_level")
    with_blocks = points.withColumns(
        {"_block": block, "_towards_cut": when(block % 2 == 0, tick).otherwise(-tick)}
    )
    scanned = running_max(
        with_blocks, [*keys, "_level", "_block"], "_towards_cut", "_version", "_walked"
    )
    return (
        scanned.filter(isnull("_version"))
        .groupBy(*keys, tick)
        .agg(F.max("_walked").alias("_walked"))
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sid_col: str,
    value_cols: Sequence[str],
    max_array_size: int = 256,
) -> DataFrame:
    """Add ``sid_col`` and ``value_cols`` from the version valid for each event's key at ``time_col``, or nulls.

    If several versions are valid, the latest start is chosen, then the highest ``sid_col``. Keys with more than
    ``max_array_size`` versions use a block scan instead of an array lookup, which affects only performance.
    """
    with_ticks = events.withColumn("_tick", _tick(time_col))
    periods = _periods(versions, keys, [START, sid_col, *value_cols])
    key_stats = periods.groupBy(*keys).agg(
        count("*").alias("_size"), collect_set("_level").alias("_levels")
    )
    heavy_keys = materialize(
        key_stats.filter(col("_size") > max_array_size), "heavy_keys"
    )

    if heavy_keys.isEmpty():
        matched = _match_versions_by_array(with_ticks, periods, keys)
    else:
        light_periods, heavy_periods = (
            reset_partitioning(periods.join(heavy_keys, list(keys), how), keys)
            for how in ("left_anti", "left_semi")
        )
        event_times = reset_partitioning(
            with_ticks.select(*keys, "_tick")
            .dropna()
            .distinct()
            .join(heavy_keys, list(keys)),
            keys,
        )
        joined = lookup_join(
            _match_versions_by_array(with_ticks, light_periods, keys),
            _match_versions_by_level(event_times, heavy_periods, keys),
            [*keys, "_tick"],
        )
        matched = joined.withColumn("_best", coalesce("_best", "_walked"))
    return matched.select(
        *events.columns, *[f"_best.{name}" for name in (sid_col, *value_cols)]
    )
