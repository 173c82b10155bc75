"""Joins that handle data skew, where a heavy key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tierlake.operators.sketches import heavy_keys
from tierlake.session import materialize, get_shuffle_partitions
from tierlake.sources.small_lists import collect_bounded

SALT = "salt"

# A few megabytes of keys and codes; enough for a date dimension covering over two centuries.
MAX_BROADCAST_ROWS = 100_000

# Bloom filter size in 64-bit words: tens of megabytes when broadcast, with few false positives at ten million keys.
SIEVE_WORDS = 1_000_000

# Up to this many matches per row, join output stays proportional to the input seen by adaptive query execution (AQE).
_MAX_SAFE_FAN_OUT = 8


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if its row count is small; otherwise let Spark choose.

    Spark estimates size from the underlying files, so it would shuffle an entire fact table by day or
    division just to join a few rows from a table that contains many loads.
    """
    return (
        broadcast(lookup)
        if lookup.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
        else lookup
    )


def reset_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning by ``keys`` from the planner without changing the data.

    AQE does not split a skewed join that shares its shuffle with an upstream or downstream aggregation.
    Wrapping each key in ``greatest(key, key)`` preserves its value and prevents that sharing.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup aggregated by ``keys``, allowing AQE to split skewed partitions of ``df``."""
    return df.join(reset_partitioning(lookup, keys), list(keys), how)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Fact table keys compress so well that Spark can mistake them for a small table."""
    return df.hint("merge")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other``, preserving duplicates. Keys containing nulls never match."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti").select(
        *df.columns
    )


class KeyBloomFilter:
    """A Bloom filter on join keys, used to avoid shuffling rows that cannot match.

    At most ``SIEVE_WORDS`` words are broadcast regardless of key count; more keys only raise the false positive
    rate. Each of the ``num_groups`` values of the ``group_by`` key columns gets its own share of the words, so a
    high-cardinality group does not saturate the filter for the others.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        group_by: Sequence[str] = (),
        num_groups: int = 1,
    ):
        self._keys = df.select(*keys)
        self._group_by = group_by
        self._words_per_group = max(SIEVE_WORDS // max(num_groups, 1), 1)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        # Equal values are only guaranteed equal hashes if they have the same type and use binary collation.
        dtype_pairs = zip(
            self._keys.dtypes, df.select(*self._keys.columns).dtypes, strict=True
        )
        keys = [
            name
            for (name, dtype), (_, probe_dtype) in dtype_pairs
            if dtype == probe_dtype and "collate" not in dtype
        ]
        key_hash = xxhash64(lit(0), *keys)
        group_hash = F.hash(lit(0), *[key for key in keys if key in self._group_by])
        word_index = (
            shiftleft(group_hash.cast("bigint"), 32)
            + shiftrightunsigned(key_hash, 18) % self._words_per_group
        )
        bit_positions = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        ]
        mask = reduce(
            Column.bitwiseOR,
            [
                call_function("shiftleft", lit(1).cast("bigint"), pos)
                for pos in bit_positions
            ],
        )
        words = self._keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        probed = df.join(broadcast(words), word_index == col("_word"), "left")
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_match).drop(*words.columns), probed.filter(
            ~might_match
        ).drop(*words.columns)


def salted_join(
    fact: DataFrame, dimension: DataFrame, key: str, salts: int
) -> DataFrame:
    """Inner join with every key salted into ``salts`` buckets. The result includes an extra ``salt`` column.

    The salt is a hash of the fact row, so a retried task sends each row to the same partition.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salted_fact = fact.withColumn(SALT, pmod(xxhash64("*"), lit(salts)).cast("int"))
    replicated_dim = dimension.withColumn(
        SALT, explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_fact.join(replicated_dim, [key, SALT])


def heavy_key_join(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    heavy_values: Collection | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Inner join with only the heavy keys salted, so only their dimension rows are replicated.

    Unless ``heavy_values`` is given, one pass over the key column finds every key with 1% of the rows or more than
    one shuffle partition's share, down to a threshold of 1 in 10,000. ``salts`` defaults to four per shuffle
    partition, which distributes a heavy key evenly. The salt hashes the row and its input partition id, so exact
    duplicates are also distributed, and retried tasks assign the same salts.
    """
    if heavy_values is None:
        min_share = 1 / min(max(get_shuffle_partitions(fact.sparkSession), 100), 10_000)
        heavy_values = [
            row.key_value
            for row in collect_bounded(heavy_keys(fact, [key], min_share), "heavy keys")
        ]
    salts = salts or 4 * get_shuffle_partitions(fact.sparkSession)
    is_heavy = col(key).isin(list(heavy_values))
    row_salt = when(
        is_heavy, pmod(F.hash("*", spark_partition_id()), lit(salts))
    ).otherwise(0)
    salt_values = sequence(lit(0), when(is_heavy, salts - 1).otherwise(0))
    replicated_dim = dimension.withColumn("_salt", explode(salt_values))
    return (
        fact.dropna(subset=key)
        .withColumn("_salt", row_salt)
        .join(replicated_dim, [key, "_salt"])
        .drop("_salt")
    )


def tiled_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Left join on many-to-many keys that may be heavily skewed on both sides.

    AQE detects skew from input size, so it would assign all row pairs of such a key to one task. This splits the
    pairs into tiles of about ``tile_rows`` rows per side and distributes the tiles across all shuffle partitions.
    """
    fan_out = (
        right.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("_right"))
    )
    high_fan_out = materialize(
        fan_out.filter(col("_right") > _MAX_SAFE_FAN_OUT), "heavy_keys"
    )
    if high_fan_out.isEmpty():
        return left.join(right, list(keys), "left")
    key_counts = (
        left.join(broadcast_if_small(high_fan_out), list(keys))
        .groupBy(*high_fan_out.columns)
        .agg(count("*").alias("_left"))
    )
    key_counts = broadcast_if_small(materialize(key_counts, "heavy_keys"))
    tile_keys = [*keys, "_left_strip", "_right_strip"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            ceil(col(side) / tile_rows) for side in (this_side, other_side)
        )
        bucket = pmod(xxhash64(*df.columns), num_buckets).alias(f"{this_side}_strip")
        other_buckets = explode(sequence(lit(0), num_other_buckets - 1)).alias(
            f"{other_side}_strip"
        )
        tiled = df.join(key_counts, list(keys)).select(
            *df.columns, bucket, other_buckets
        )
        return tiled.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    heavy_pairs = assign_tiles(left, "_left", "_right").join(
        prevent_broadcast(assign_tiles(right, "_right", "_left")), tile_keys
    )
    light_left, light_right = (
        df.join(key_counts, list(keys), "left_anti") for df in (left, right)
    )
    return light_left.join(light_right, list(keys), "left").unionByName(
        heavy_pairs.drop(*tile_keys[-2:])
    )
