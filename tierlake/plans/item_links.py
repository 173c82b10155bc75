"""Item relationships within a division: replacement chains and families of related items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tierlake.functions.columns import null_to_zero
from tierlake.operators.graph import connected_components, resolve_link_chains
from tierlake.operators.joins import lookup_join
from tierlake.plans.inventory import get_current_items
from tierlake.session import materialize

# Columns referencing an item's replacement, full-case item and single-unit item.
LINK_COLUMNS = ["repl_itm", "itemnofull", "itemnounit"]


def _nodes(master: DataFrame, columns: Sequence[str]) -> DataFrame:
    return materialize(
        get_current_items(master, columns).withColumnRenamed("record_key", "node"),
        "items",
    )


def _links(items: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Build edges between items in the same division, ignoring null, zero and unknown item numbers."""
    edges = items.select(
        "div_id", "node", explode(array(*link_columns)).alias("target")
    ).filter("target != 0")
    return edges.join(
        items.select("div_id", col("node").alias("target")),
        ["target", "div_id"],
        "left_semi",
    )


def resolve_replacement_chains(master: DataFrame) -> DataFrame:
    """Follow each item's replacement chain and return its ``final_item``, number of ``hops`` and ``chain_status``.

    The status is 'resolved', 'dangling' if the final item references a replacement that is not stocked, or 'loop'.
    """
    items = _nodes(master, ["repl_itm"])
    chain_ends = (
        resolve_link_chains(_links(items, ["repl_itm"]), ["div_id"])
        .join(items.withColumnRenamed("node", "target"), ["target", "div_id"], "left")
        .select("div_id", "node", struct("target", "hops", "repl_itm").alias("end"))
    )
    zero_hop_end = struct(col("node").alias("target"), lit(0).alias("hops"), "repl_itm")
    status = (
        when(isnull("end.target"), "loop")
        .when(col("end.repl_itm") != 0, "dangling")
        .otherwise("resolved")
    )
    return (
        items.join(chain_ends, ["node", "div_id"], "left")
        .withColumn("end", coalesce("end", zero_hop_end))
        .select(
            "div_id",
            col("node").alias("record_key"),
            col("end.target").alias("final_item"),
            col("end.hops").cast("int").alias("hops"),
            status.alias("chain_status"),
        )
    )


def families(master: DataFrame) -> DataFrame:
    """Return the minimum item number, size and total stock of each item's family (connected component)."""
    items = _nodes(master, ["total_boh", *LINK_COLUMNS])
    labelled = items.join(
        connected_components(_links(items, LINK_COLUMNS), ["div_id"]),
        ["node", "div_id"],
        "left",
    )
    members = materialize(
        labelled.select(
            "div_id",
            "node",
            "total_boh",
            coalesce("component", "node").alias("component"),
        ),
        "families",
    )
    totals = members.groupBy("component", "div_id").agg(
        F.min("node").alias("family_key"),
        count("*").alias("family_size"),
        null_to_zero(F.sum("total_boh")).alias("family_boh"),
    )
    return lookup_join(members, totals, ["component", "div_id"], "inner").select(
        "div_id",
        col("node").alias("record_key"),
        "family_key",
        "family_size",
        "family_boh",
    )
