"""Resolve link chains and connected components of any size in a logarithmic number of passes.

Edges are rows of (``scope_cols``, ``node``, ``target``) with integer node ids, and never cross
scopes. Each pass is materialized to shared storage, so losing an executor recomputes at most one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tierlake.functions.columns import null_to_zero
from tierlake.operators.joins import lookup_join
from tierlake.session import materialize

# Following n materialized pointers per pass multiplies the distance each pointer covers by n + 1.
_JUMPS_PER_PASS = 3


def _materialize_and_count(
    df: DataFrame, condition: Column, label: str
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        df.observe(observation, count_if(condition).alias("matches")), label
    )
    return materialized, observation.get["matches"]


def _jump_pointers(pointers: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Run one pass of pointer jumping, setting ``arrived`` when the target has no outgoing pointer."""
    successors = pointers.select(
        *scope_cols,
        col("node").alias("target"),
        struct("target", "hops", "arrived").alias("next"),
    )
    jump_exprs = [
        coalesce("next.target", "target").alias("target"),
        (col("hops") + null_to_zero("next.hops")).alias("hops"),
        coalesce("next.arrived", lit(True)).alias("arrived"),
    ]
    for _ in range(_JUMPS_PER_PASS):
        pointers = pointers.join(successors, [*scope_cols, "target"], "left").select(
            *scope_cols, "node", *jump_exprs
        )
    return pointers


def resolve_link_chains(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Resolve each node to the terminal node of its chain, returning (scope columns, node, target, hops).

    ``edges`` must have one target per node. In the result, ``target`` is the first node reached that has no
    outgoing edge. Both ``target`` and ``hops`` are null if the chain enters a cycle.
    """
    is_resolved = col("arrived")
    pointers = materialize(
        edges.withColumns({"hops": lit(1).cast("bigint"), "arrived": lit(False)}),
        "chains",
    )
    unresolved_count = None
    while unresolved_count != 0:
        previous_count = unresolved_count
        pointers, unresolved_count = _materialize_and_count(
            _jump_pointers(pointers, scope_cols), ~is_resolved, "chains"
        )
        # An acyclic chain has a node at every distance from its terminal node, so if a pass resolves
        # no new nodes, all remaining chains lead to cycles.
        if unresolved_count == previous_count:
            break
    return pointers.select(
        *scope_cols,
        "node",
        *[when(is_resolved, col(name)).alias(name) for name in ("target", "hops")],
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Replace each node in ``node_col`` with its ``component`` from ``labels``, if it has one."""
    joined = lookup_join(
        df, labels.toDF(*scope_cols, node_col, "_new_name"), [*scope_cols, node_col]
    )
    return joined.withColumn(node_col, coalesce("_new_name", node_col)).select(
        *df.columns
    )


def connected_components(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Label each node linked to another with its connected component, returning (scope columns, node, component).

    The label is one of the component's node ids. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into the neighbour with the lowest hash, the resulting self-loops are
    dropped, and the graph shrinks by a constant factor per pass. Representatives are chosen by an aggregation
    and applied by a join that Spark can split, so high-degree nodes do not cause task skew.
    """
    sorted_endpoints = [
        least("node", "target").alias("node"),
        greatest("node", "target").alias("target"),
    ]
    contractions: list[DataFrame] = []
    for seed in map(lit, count()):
        distinct_edges = (
            edges.filter("node != target")
            .select(*scope_cols, *sorted_endpoints)
            .distinct()
        )
        edges, edge_count = _materialize_and_count(
            distinct_edges, lit(True), "components"
        )
        if not edge_count:
            break
        node_has_lower_hash = xxhash64(seed, "node") < xxhash64(seed, "target")
        candidates = edges.select(
            *scope_cols,
            when(node_has_lower_hash, col("node"))
            .otherwise(col("target"))
            .alias("offer"),
            explode(array("node", "target")).alias("node"),
        )
        contraction = candidates.groupBy(*scope_cols, "node").agg(
            min_by("offer", xxhash64(seed, "offer")).alias("component")
        )
        contractions.append(contraction)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", contraction, scope_cols),
            "target",
            contraction,
            scope_cols,
        )

    labels = edges.withColumnRenamed("target", "component")
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, "component", labels, scope_cols)
    return labels
