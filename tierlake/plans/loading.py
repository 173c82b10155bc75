"""Load utilities shared by all layers: schema evolution, partition layout and exactly-once writes.

Each load is recorded in the table metadata in the same commit that makes its rows visible. A job
interrupted at any point can therefore tell which loads were applied, even if it never updated the run log.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import astuple
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tierlake.functions.columns import row_index_in_partition
from tierlake.operators.joins import KeyBloomFilter
from tierlake.operators.loads import (
    LOAD_TIME,
    is_in_loads,
    filter_by_load_time,
    get_load_times,
)
from tierlake.operators.merge import CHANGE_TYPE, classify_changes, evolve_schema
from tierlake.operators.versions import PERIOD_COLUMNS, VERSION_SID
from tierlake.plans.run_log import (
    LoadCounts,
    LogTarget,
    LoadOutcome,
    get_logged_load_times,
)
from tierlake.plans.runs import LoadFailed, apply_in_order
from tierlake.session import materialized
from tierlake.sources.table import (
    Partition,
    StoredTable,
    rebalance_for_write,
    conform_to_schema,
)

# Columns that track row history rather than business data. They stay last when the schema evolves.
AUDIT_COLUMNS = ("start_dt", "end_dt", *PERIOD_COLUMNS, LOAD_TIME)

# Stride between the surrogate keys generated by one write task. It exceeds the task count of any stage.
# At a million rows per task, 63 bits are enough for four million loads.
_SID_STEP = 1 << 21

# Limits the broadcast to a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

_LOAD_METADATA_PREFIX = "load "


class LateLoadError(LoadFailed, ValueError):
    """Raised when a load arrives after a newer one and the table requires loads to be applied in order."""


def create_or_evolve_table(
    table: StoredTable, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Create the table if needed and add any missing columns from ``schema``, without rewriting data files."""
    evolved_schema = evolve_schema(
        table.create_if_absent(schema, partition_by).schema, schema, AUDIT_COLUMNS
    )
    if evolved_schema.names != table.schema.names:
        table.set_schema(evolved_schema)


def repair_layout(table: StoredTable, partition_by: Sequence[str]) -> bool:
    """Rewrite the table if it is not partitioned by ``partition_by``. Return whether it was rewritten."""
    if table.partition_by == list(partition_by):
        return False
    table.replace(table.read(), partition_by)
    return True


def build_load_metadata(load_time: datetime, counts: LoadCounts | None = None) -> dict:
    """Build the table metadata entry that marks a load as applied."""
    return {
        _LOAD_METADATA_PREFIX + load_time.isoformat(): astuple(counts or LoadCounts())
    }


def get_applied_loads(table: StoredTable) -> dict[datetime, LoadCounts]:
    """Return the change counts of each applied load, keyed by load time, oldest first."""
    entries = sorted(
        (key, counts)
        for key, counts in table.notes.items()
        if key.startswith(_LOAD_METADATA_PREFIX)
    )
    return {
        datetime.fromisoformat(key.removeprefix(_LOAD_METADATA_PREFIX)): LoadCounts(
            *counts
        )
        for key, counts in entries
    }


def has_load(table: StoredTable, load_time: datetime) -> bool:
    """Return whether the load has been applied to the table."""
    return build_load_metadata(load_time).keys() <= table.notes.keys()


def is_late(table: StoredTable, load_time: datetime) -> bool:
    """Return whether the load is unapplied and older than the latest applied load."""
    return not has_load(table, load_time) and load_time < max(
        get_applied_loads(table), default=load_time
    )


def raise_if_late(table: StoredTable, load_time: datetime) -> None:
    """Raise ``LateLoadError`` if the load is late (see ``is_late``)."""
    if is_late(table, load_time):
        raise LateLoadError(
            f"the load of {load_time} is older than the newest one in {table.path}"
        )


def iter_new_loads(
    table: StoredTable, source: DataFrame
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the load time and rows of each source load not yet applied to the table, oldest first.

    Late loads do not block newer ones: ``LateLoadError`` is raised after the newer loads are yielded.
    """
    pending_times = get_load_times(
        source.filter(~is_in_loads(get_applied_loads(table)))
    )
    for load_time in sorted(pending_times, key=lambda ts: is_late(table, ts)):
        raise_if_late(table, load_time)
        yield load_time, filter_by_load_time(source, load_time)


def apply_pending_loads(
    table: StoredTable,
    source: DataFrame,
    apply_load: Callable[[datetime], LoadCounts],
    target: LogTarget,
    log_df: DataFrame,
) -> list[LoadOutcome]:
    """Apply each source load that is missing from the table or the run log, processing late loads last."""
    applied_loads = get_applied_loads(table)
    completed_times = (
        applied_loads.keys() & get_logged_load_times(log_df, target)
        if applied_loads
        else set()
    )
    pending_times = set(get_load_times(source.filter(~is_in_loads(completed_times))))
    late_times = {load_time for load_time in pending_times if is_late(table, load_time)}
    return apply_in_order(
        pending_times - late_times, apply_load, target
    ) + apply_in_order(late_times, apply_load, target)


def build_partition_filter(
    table: StoredTable, partitions: Collection[Partition], keys: Collection[str]
) -> Column:
    """Build a predicate that is false for rows whose ``keys`` place them outside the given partitions."""
    predicates = [
        coalesce(col(name).cast("string"), lit("")).isin(
            sorted({values[level] or "" for values in partitions})
        )
        for level, name in enumerate(table.partition_by)
        if name in keys
    ]
    return reduce(and_, predicates, lit(bool(partitions)))


def build_key_bloom_filter(
    table: StoredTable,
    partitions: Collection[Partition],
    df: DataFrame,
    keys: Sequence[str],
) -> KeyBloomFilter:
    """Build a Bloom filter over the keys in ``df`` that could belong to the given partitions."""
    if not set(table.partition_by) <= set(keys):
        return KeyBloomFilter(df, keys)
    return KeyBloomFilter(
        df.filter(build_partition_filter(table, partitions, keys)),
        keys,
        table.partition_by,
        len(partitions),
    )


def read_split_by_key_match(
    table: StoredTable,
    partitions: Collection[Partition],
    df: DataFrame,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Read the partitions and split them into rows that may match a key in ``df`` and rows that cannot."""
    existing_df = table.read(partitions)
    return (
        build_key_bloom_filter(table, partitions, df, keys).split(existing_df)
        if partitions
        else (existing_df, existing_df)
    )


def with_sids_and_change_metrics(
    table: StoredTable, df: DataFrame, load_time: datetime | None
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return ``df`` with ``version_sid`` assigned where needed, and a post-write callback for its ``CHANGE_TYPE`` counts.

    Call this after the last shuffle, where Spark keeps only one attempt per task, so that task retries
    cannot double-count rows or generate duplicate surrogate keys.
    """
    change_type = when(col(CHANGE_TYPE) == "restamped", "unchanged").otherwise(
        col(CHANGE_TYPE)
    )
    metrics = [
        count_if(change_type == kind).alias(kind)
        for kind in ("expired", "new", "updated", "unchanged")
    ]
    if VERSION_SID in table.schema.names:
        last_sid = lit(table.notes.get("last_sid", 0)).cast("bigint")
        new_sid = (
            last_sid + 1 + row_index_in_partition() * _SID_STEP + spark_partition_id()
        )
        existing_sid = col(VERSION_SID) if VERSION_SID in df.columns else lit(None)
        df = df.withColumn(VERSION_SID, coalesce(existing_sid, new_sid))
        metrics.append(greatest(F.max(VERSION_SID), last_sid).alias("last_sid"))
    observation = Observation()

    def build_metadata() -> dict:
        counts = dict(observation.get)
        sid_metadata = (
            {"last_sid": counts.pop("last_sid")} if "last_sid" in counts else {}
        )
        return sid_metadata | (
            build_load_metadata(load_time, LoadCounts(**counts)) if load_time else {}
        )

    return df.observe(observation, *metrics), build_metadata


def write_changes(
    table: StoredTable,
    classified_df: DataFrame,
    keys: Sequence[str],
    load_time: datetime | None,
    update_existing: Callable[[DataFrame], DataFrame],
) -> None:
    """Write the output of ``classify_changes``. Cost scales with the changes rather than the table size.

    Unchanged rows are skipped and new keys are appended. Only partitions containing a changed key are rewritten:
    ``update_existing`` receives their rows with each key's ``CHANGE_TYPE`` and returns the rows to retain. It must
    leave rows without a change unmodified. Existing rows are not shuffled unless there are too many changed keys to
    broadcast, in which case only the rows that pass a Bloom filter on those keys are shuffled.
    """
    if not table.partitions:
        df, build_metadata = with_sids_and_change_metrics(
            table, rebalance_for_write(classified_df, table.partition_by), load_time
        )
        return table.append(df.drop(CHANGE_TYPE), build_metadata, shuffle=False)

    (df, build_metadata), change_type, observation = (
        with_sids_and_change_metrics(table, classified_df, load_time),
        col(CHANGE_TYPE),
        Observation(),
    )
    metrics = count("*").alias("changed"), count_if(change_type != "new").alias(
        "superseding"
    )
    with materialized(
        df.filter(change_type != "unchanged").observe(observation, *metrics), "changes"
    ) as changes_df:
        inserts_df = rebalance_for_write(
            conform_to_schema(
                changes_df.filter(change_type != "expired").drop(CHANGE_TYPE),
                table.schema,
            ),
            table.partition_by,
        )
        if not observation.get["changed"]:
            table.annotate(build_metadata)
        elif not observation.get["superseding"]:
            table.append(inserts_df, build_metadata, shuffle=False)
        else:
            changed_keys_df = changes_df.filter(change_type != "new").select(
                *keys, CHANGE_TYPE
            )
            affected_partitions = table.partitions_matching(changed_keys_df, keys)
            if observation.get["superseding"] <= MAX_BROADCAST_KEYS:
                retained_df = update_existing(
                    table.read(affected_partitions).join(
                        broadcast(changed_keys_df), list(keys), "left"
                    )
                )
            else:
                candidate_df, unmatched_df = read_split_by_key_match(
                    table, affected_partitions, changed_keys_df, keys
                )
                retained_df = rebalance_for_write(
                    update_existing(
                        candidate_df.join(changed_keys_df, list(keys), "left")
                    ),
                    table.partition_by,
                )
                retained_df = retained_df.drop(CHANGE_TYPE).unionByName(unmatched_df)
            table.rewrite(
                affected_partitions,
                retained_df.drop(CHANGE_TYPE).unionByName(inserts_df),
                build_metadata,
                shuffle=False,
            )


def upsert_rows(
    table: StoredTable,
    incoming_df: DataFrame,
    keys: Sequence[str],
    load_time: datetime | None = None,
    reach: Collection[Partition] | None = None,
) -> None:
    """Upsert ``incoming_df``, which must have one row per key. Matching rows are replaced in full.

    ``reach`` lists the partitions that may contain the keys (default: all). The input is evaluated only once.
    """
    classified_df = classify_changes(
        table.read(reach),
        conform_to_schema(incoming_df, table.schema),
        keys,
        [LOAD_TIME],
    )
    write_changes(
        table,
        classified_df,
        keys,
        load_time,
        lambda existing_df: existing_df.filter(isnull(CHANGE_TYPE)),
    )


def upsert_load(
    table: StoredTable,
    incoming_df: DataFrame,
    keys: Sequence[str],
    load_time: datetime,
    reach: Collection[Partition] | None = None,
) -> LoadCounts:
    """Apply a load with ``upsert_rows`` unless it is already applied, and return its change counts."""
    if not has_load(table, load_time):
        raise_if_late(table, load_time)
        upsert_rows(table, incoming_df, keys, load_time, reach)
    return get_applied_loads(table)[load_time]
