"""Lakehouse merge logic implemented as joins. Performs no writes; keys containing nulls never match."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField, StructType

from tierlake.functions.columns import all_not_null, quoted
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import anti_join, lookup_join, prevent_broadcast

# Temporary columns: the change type for a key, and a struct of its incoming values.
CHANGE_TYPE = "_change"
OFFERED = "_offered"


def _content_hash(fields: Iterable[StructField]) -> Column:
    """Return a null-aware hash of the values. Spark's hash skips nulls, so (null, 5) and (5, null) would collide."""
    hash_inputs = [lit(0)]
    for field in fields:
        value = col(quoted(field.name))
        hash_inputs += [
            value.isNull(),
            value,
            *([] if isinstance(field.dataType, AtomicType) else [value.cast("string")]),
        ]
    return xxhash64(*hash_inputs)


def classify_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    audit_cols: Collection[str] = (),
    preserved_cols: Sequence[str] = (),
    expires: Column | None = None,
) -> DataFrame:
    """Label each source row with its ``CHANGE_TYPE``. Both inputs must have one row per key and matching types.

    Rows are 'new', 'updated', 'restamped' (only ``audit_cols`` differ) or 'unchanged', using null-safe value
    comparison, and take ``preserved_cols`` from the target row. A target key missing from the source is added as
    'expired' if its row satisfies ``expires``. Target values are reduced to two 64-bit hashes before the shuffle.
    """
    value_fields = [field for field in source.schema if field.name not in keys]
    content_hash, audit_hash = (
        _content_hash(f for f in value_fields if (f.name in audit_cols) == is_audit)
        for is_audit in (False, True)
    )
    hashes = struct(content_hash.alias("content"), audit_hash.alias("stamp"))
    change_if_missing = when(lit(False) if expires is None else expires, "expired")
    target_hashes = prevent_broadcast(
        target.select(
            *keys,
            *preserved_cols,
            hashes.alias("_old"),
            change_if_missing.alias("_absence"),
        )
    )
    joined = source.withColumn("_new", hashes).join(
        target_hashes, list(keys), "left" if expires is None else "full"
    )
    change_type = (
        when(isnull("_new"), col("_absence"))
        .when(isnull("_old"), "new")
        .when(col("_old.content") != col("_new.content"), "updated")
        .when(col("_old.stamp") != col("_new.stamp"), "restamped")
        .otherwise("unchanged")
    )
    return (
        joined.withColumn(CHANGE_TYPE, change_type)
        .filter(isnotnull(CHANGE_TYPE))
        .drop("_old", "_new", "_absence")
    )


def classify_changes_by_flag(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate the source to its highest-sorting row per key and label each row with its ``CHANGE_TYPE``.

    A row is 'inserted' if its key is not in the target, 'updated' if a matching target row has the opposite
    ``is_current``, and otherwise 'unchanged'. Rows with a null in the key are not deduplicated.
    """
    has_key = all_not_null(keys)
    is_current = col("is_current")
    flag_counts = target.groupBy(*keys).agg(
        count_if(is_current).alias("_current"), count_if(~is_current).alias("_closed")
    )
    opposite_count = when(is_current, col("_closed")).when(~is_current, col("_current"))
    change_type = (
        when(isnull("_current"), "inserted")
        .when(opposite_count > 0, "updated")
        .otherwise("unchanged")
    )
    joined = deduplicate_by_key(source.filter(has_key), keys).join(
        prevent_broadcast(flag_counts), list(keys), "left"
    )
    null_key_rows = source.filter(~has_key).withColumn(CHANGE_TYPE, lit("inserted"))
    return null_key_rows.unionByName(
        joined.withColumn(CHANGE_TYPE, change_type).drop("_current", "_closed")
    )


def update_on_flag_change(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update each target row from the row in ``updates`` with the same key and the opposite ``is_current``.

    ``updates`` must have at most one row per key and flag. Target rows that share a key are not deduplicated.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    values_struct = struct(*update_cols)
    is_current = col("is_current")
    lookup = updates.select(
        *keys, (~is_current).alias("_flag"), values_struct.alias(OFFERED)
    )
    joined = lookup_join(
        target.withColumn("_flag", is_current), lookup, [*keys, "_flag"]
    )
    merged = joined.withColumn("_row", coalesce(OFFERED, values_struct))
    return merged.select(
        *[f"_row.{name}" if name in update_cols else name for name in target.columns]
    )


def merge_scd2_versions(
    target: DataFrame,
    staged: DataFrame,
    sid_col: str,
    start_col: str,
    end_col: str,
    sid_is_reused: bool = False,
) -> DataFrame:
    """Close or reopen existing SCD Type 2 versions, then insert staged rows with a new surrogate key (``sid_col``).

    A target row takes ``end_col`` and ``is_current`` from the staged row with the same ``sid_col`` and ``start_col``
    and the opposite flag; if several match, the latest end is used. Set ``sid_is_reused`` if the source reuses
    surrogate keys for new versions, so that they are distinguished by ``start_col`` instead of being ignored.
    """
    updates = staged.groupBy(sid_col, start_col, "is_current").agg(
        F.max(end_col).alias(end_col)
    )
    inserts = anti_join(
        staged, target, [sid_col, start_col] if sid_is_reused else [sid_col]
    )
    return update_on_flag_change(target, updates, [sid_col, start_col]).unionByName(
        inserts
    )


def evolve_schema(
    target: StructType, source: StructType, audit_cols: Collection[str]
) -> StructType:
    """Return the target schema with new source columns added after its data columns and before the audit columns."""
    existing_names = {name.lower() for name in target.names}
    new_fields = [field for field in source if field.name.lower() not in existing_names]
    if not new_fields:
        return target
    return StructType(
        sorted(
            [*target, *new_fields], key=lambda field: field.name.lower() in audit_cols
        )
    )
