"""Mix data sources to target weights using Poisson sampling.

Each document's copy count is drawn from a Poisson distribution whose mean brings its source to the target weight.
Sampling evaluates the inverse CDF at a hash of the document, so task retries produce the same copies and no
source has to be collected into a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tierlake.llm.frames import replicate_rows, unique_column_name
from tierlake.operators.joins import broadcast_if_small
from tierlake.session import materialize, get_shuffle_partitions

# Beyond this many standard deviations from the mean, probabilities are below the resolution of a 53-bit sample.
_TAIL_CUTOFF = 9


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def poisson_distribution(rate: Column) -> Column:
    """Build the distribution struct used by ``poisson_inverse_cdf``.

    It holds the ``rate``, the count bounds ``least`` and ``most``, and ``chance``, the probability of ``least``.
    Probabilities are computed relative to the lower bound and then normalised, so large rates do not underflow.
    """
    min_count = greatest(floor(rate - _TAIL_CUTOFF * sqrt(rate)), lit(0))
    max_count = ceil(rate + _TAIL_CUTOFF * sqrt(rate)) + 2 * _TAIL_CUTOFF

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * rate / count
        return struct(term.alias("term"), (acc["total"] + term).alias("total"))

    initial = struct(lit(1.0).alias("term"), lit(1.0).alias("total"))
    total = aggregate(sequence(min_count + 1, max_count), initial, add_term)["total"]
    return struct(
        rate.alias("rate"),
        min_count.alias("least"),
        max_count.alias("most"),
        (1 / total).alias("chance"),
    )


def poisson_inverse_cdf(distribution: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``uniform``."""

    def advance_count(acc: Column, count: Column) -> Column:
        remaining = acc["left"] - acc["chance"]
        probability = acc["chance"] * distribution["rate"] / count
        updated = struct(
            count.alias("count"), remaining.alias("left"), probability.alias("chance")
        )
        return when(remaining >= 0, updated).otherwise(acc)

    min_count = distribution["least"]
    initial = struct(
        min_count.alias("count"),
        uniform.alias("left"),
        distribution["chance"].alias("chance"),
    )
    return aggregate(
        sequence(min_count + 1, distribution["most"]), initial, advance_count
    )["count"]


def _compute_sampling_rates(
    sizes: DataFrame, weights: Mapping | None, temperature: float, total: float | None
) -> DataFrame:
    """Compute each source's copy count distribution from (source, size) rows."""
    size = col("size")
    if weights is None:
        weight = F.pow(size, 1 / temperature)
    else:
        weight_cases = [
            when(col("source.name").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0.0))
    corpus_size, total_weight = (
        sizes.filter(size > 0).agg(F.sum(size), F.sum(weight)).first()
    )
    scale = (
        (corpus_size if total is None else total) / total_weight
        if total_weight
        else 0.0
    )
    return sizes.filter(size > 0).select(
        "source", poisson_distribution(weight * scale / size).alias("distribution")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping | None = None,
    temperature: float = 2.0,
    total: float | None = None,
    size: Column | None = None,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Resample and globally shuffle documents so each source's expected share of ``total`` matches its weight.

    ``weights`` maps sources to relative weights. Unlisted sources are dropped, and the weight of a source with
    no documents is redistributed to the others. By default, a source's weight is its size raised to
    1 / ``temperature``. Source size is the document count, or the sum of the ``size`` column with null and
    negative values treated as zero. ``total`` uses the same unit and defaults to the input size.

    Adds three columns, replacing any with the same name: the source's sampling ``rate``, the zero-based ``copy``
    index, and the ``shuffle_key`` in [0, 1) that the result is sorted by. Null is treated as a separate source.
    Sampling hashes the id and full text, either of which may be null, so duplicate rows get the same copy count
    and shuffle keys. Empty input produces empty output.
    """
    if (
        temperature <= 0
        or (total or 0) < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and the weights and total not negative"
        )
    source = struct(col(source_col).alias("name"))
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    sizes = materialize(
        docs.groupBy(source.alias("source")).agg(F.sum(doc_size).alias("size")),
        "source_sizes",
    )
    rates = materialize(
        _compute_sampling_rates(sizes, weights, temperature, total), "source_rates"
    )
    max_copies = rates.agg(F.max("distribution.most")).first()[0] or 0

    key_col, dist_col, hash_col = (
        unique_column_name(docs, name) for name in ("source", "distribution", "draw")
    )
    keyed_docs = docs.withColumns(
        {key_col: source, hash_col: xxhash64(lit(seed), id_col, text_col)}
    )
    joined = keyed_docs.join(broadcast_if_small(rates.toDF(key_col, dist_col)), key_col)
    count = poisson_inverse_cdf(col(dist_col), _hash_to_uniform(col(hash_col)))
    copies = replicate_rows(
        joined.withColumns({"rate": col(dist_col)["rate"], "copy": count}),
        "copy",
        max_copies,
    )
    copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64(hash_col, "copy"))
    ).drop(key_col, dist_col, hash_col)

    # The keys are uniform, so equal-width range partitions give a global sort without a sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = copies.repartitionById(
        num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")
