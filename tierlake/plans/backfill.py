"""Backfill a very large fact table into another environment by slice (target partition), and reconcile the copy."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    spark_partition_id,
    when,
)

from tierlake.functions.columns import null_to_zero
from tierlake.operators.joins import anti_join, broadcast_if_small
from tierlake.session import materialized, make_work_path
from tierlake.sources.files import remove_if_owned
from tierlake.sources.table import StoredTable

DEFAULT_STEPS = 8

_STEP = "backfill_step"


def get_completed_slices(target: StoredTable) -> set[str]:
    """Return the target's partition values as strings. A partition is visible only once it is fully written."""
    return {value for (value,) in target.partitions}


def get_pending_slices(
    source: DataFrame, target: StoredTable, key: str, already_loaded: Collection = ()
) -> DataFrame:
    """Return the non-null values of ``key`` that are neither in the target nor in ``already_loaded``.

    Creates the target, partitioned by ``key``, if it does not exist.
    """
    if target.create_if_absent(source.schema, [key]).partition_by != [key]:
        raise ValueError(f"{target.path} must be partitioned by {key}")
    candidates = (
        source.select(key)
        .dropna()
        .filter(~col(key).cast("string").isin(list(map(str, already_loaded))))
    )
    return anti_join(candidates.distinct(), target.read(), [key])


def copy_slices(
    source: DataFrame,
    target: StoredTable,
    key: str,
    already_loaded: Collection = (),
    steps: int = DEFAULT_STEPS,
    stop_after: int | None = None,
    source_partition_by: Sequence[str] = (),
) -> list[str]:
    """Append the pending slices to the target in up to ``steps`` writes, and return the ones copied.

    Each slice is written atomically, and completed steps survive an interruption. A source partitioned by ``key``
    is read slice by slice. Any other source is scanned once and staged by step, without a shuffle.
    ``stop_after`` ends the run after that many steps, to spread a long copy over several maintenance windows.
    """
    pending = get_pending_slices(
        source, target, key, already_loaded
    ).repartitionByRange(steps, key)
    existing_slices = get_completed_slices(target)
    staging = StoredTable(target.spark, make_work_path(target.spark, "backfill"))
    with_step = pending.withColumn(_STEP, spark_partition_id())
    observation = Observation()
    with materialized(
        with_step.observe(observation, collect_set(_STEP).alias("steps")),
        "backfill_plan",
    ) as plan:
        step_ids = sorted(observation.get["steps"])[:stop_after]
        if not step_ids:
            return []
        df = source.join(
            broadcast_if_small(plan.filter(col(_STEP).isin(step_ids))), key
        )
        try:
            if len(step_ids) > 1 and key not in source_partition_by:
                df = staging.replace(df, [_STEP], shuffle=False).read()
            for step_id in step_ids:
                target.append(df.filter(col(_STEP) == step_id).drop(_STEP))
        finally:
            remove_if_owned(target.spark, staging.path)
    return sorted(get_completed_slices(target) - existing_slices)


def reconcile(
    source: DataFrame, target: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Return both row counts, the amount difference (``gap``) and a ``copy_status`` for each source slice."""

    def compute_totals(df: DataFrame, side: str) -> DataFrame:
        slices = df.filter(isnotnull(key)).groupBy(key)
        return slices.agg(
            count("*").alias(f"{side}_rows"), F.sum(amount_col).alias(f"{side}_amount")
        )

    totals = (
        compute_totals(source, "source")
        .join(compute_totals(target, "target"), key, "left")
        .fillna({"target_rows": 0})
    )
    amount_diff = (null_to_zero("source_amount") - null_to_zero("target_amount")).cast(
        totals.schema["source_amount"].dataType
    )
    target_rows = col("target_rows")
    status = (
        when(target_rows == 0, "pending")
        .when(target_rows == col("source_rows"), "complete")
        .otherwise("partial")
    )
    return totals.select(
        key,
        "source_rows",
        "target_rows",
        amount_diff.alias("gap"),
        status.alias("copy_status"),
    )
