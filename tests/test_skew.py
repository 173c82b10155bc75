"""Check that joins on skewed keys return complete results and distribute the work across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_matches_sql, rows_of
from tierlake import session
from tierlake.operators import joins
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import (
    anti_join,
    heavy_key_join,
    lookup_join,
    prevent_broadcast,
    salted_join,
)
from tierlake.plans import sales
from tierlake.plans.skew_study import compare_strategies
from tierlake.queries import curated, history, inventory, purchasing, skew, warehouse
from tierlake.session import scoped_settings
from tierlake.sources.extracts import ExtractReader

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}
AQE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def fact(spark):
    """Return a skewed fact table in which a third of the rows have key 0 and some have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 1000 END AS key"
    )
    return spark.range(12_000, numPartitions=4).selectExpr(
        key_expr, "xxhash64(id) % 1000000 AS amount"
    )


@pytest.fixture(scope="module")
def dimension(spark):
    """Return a dimension table in which keys 0 to 99 appear twice and keys 800 and above are missing."""
    return spark.range(900, numPartitions=2).selectExpr(
        "id % 800 AS key", "id AS label"
    )


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_skew_joins_match_plain_join(fact, dimension):
    expected = rows_of(fact.join(dimension, "key"))
    assert rows_of(salted_join(fact, dimension, "key", 7).drop("salt")) == expected
    assert rows_of(heavy_key_join(fact, dimension, "key")) == expected
    assert rows_of(heavy_key_join(fact, dimension, "key", heavy_values=[])) == expected


def test_hot_key_is_detected_and_distributed_without_aqe(spark, fact, dimension):
    with scoped_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        rows_per_partition = rows_of(
            heavy_key_join(fact, dimension, "key").select(spark_partition_id())
        )
    assert max(rows_per_partition.values()) < 0.12 * rows_per_partition.total()


def test_aqe_splits_skewed_partition_when_joining_aggregated_lookup(
    spark, fact, dimension, capsys
):
    lookup_df = deduplicate_by_key(dimension, ["key"])
    with scoped_settings(spark, AQE_SKEW_JOIN_CONF):
        for joined_df in (
            lookup_join(fact, lookup_df, ["key"]),
            anti_join(fact, dimension, ["key"]),
        ):
            joined_df.collect()
            assert "skew=true" in capture_plan(joined_df, capsys)


def test_prevent_broadcast_forces_shuffle_despite_small_size_estimate(
    fact, dimension, capsys
):
    assert "Broadcast" in capture_plan(anti_join(dimension, fact, ["key"]), capsys)
    joined_df = anti_join(dimension, prevent_broadcast(fact), ["key"])
    joined_df.collect()
    assert "Broadcast" not in capture_plan(joined_df, capsys)


def test_join_to_size_checked_date_dimension_does_not_shuffle_fact(
    spark, small_data, capsys
):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        assert "hashpartitioning" not in capture_plan(
            curated.invoice_date_translate(spark, small_data), capsys
        )


def test_strategies_have_equal_fingerprints(fact, dimension):
    report_df = compare_strategies(fact, dimension, "key", ["amount"]).drop(
        "strategy", "run_seconds"
    )
    assert list(rows_of(report_df).values()) == [4]


def test_salts_are_evenly_distributed_and_deterministic(spark, medium_data):
    salted_df = skew.skew_join_salted(spark, medium_data)
    assert_matches_sql(
        salted_df.drop("salt", "salted_item_sid"),
        skew.LINES_WITH_ITEMS_SQL,
        medium_data,
    )
    salt_counts = rows_of(salted_df.select("item_sid", "salt", "salted_item_sid"))
    assert salt_counts == rows_of(
        skew.skew_join_salted(spark, medium_data).select(
            "item_sid", "salt", "salted_item_sid"
        )
    )
    (hot_key, _, _), _ = salt_counts.most_common(1)[0]
    bucket_sizes = [
        salt_counts[hot_key, salt, f"{hot_key}_{salt}"] for salt in range(7)
    ]
    assert sum(bucket_sizes) > 1000 and all(
        0.08 < size / sum(bucket_sizes) < 0.21 for size in bucket_sizes
    )


@pytest.mark.parametrize(
    "query",
    [
        curated.invoice_date_translate,
        history.history_key_lookup,
        history.history_demand_smoothing,
        inventory.po_item_as_of,
        inventory.inventory_cover,
        inventory.version_integrity_audit,
        purchasing.vendor_delivery_scorecard,
        skew.skew_join_salted,
        warehouse.invoice_orphan_keys,
        warehouse.invoice_star_rollup,
    ],
    ids=lambda query: query.__name__,
)
def test_query_plan_has_no_unchecked_broadcast_cross_join_or_python_udf(
    spark, small_data, query, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        plan = capture_plan(query(spark, small_data), capsys)
    assert not [
        operator
        for operator in ("Broadcast", "Cartesian", "Python", "Arrow")
        if operator in plan
    ]


def test_tiled_left_join_distributes_two_sided_skew_without_losing_rows(spark):
    left_df = spark.range(640).selectExpr(
        "CASE WHEN id < 600 THEN 0 WHEN id < 639 THEN id END AS key", "id AS version"
    )
    right_df = spark.range(620).selectExpr(
        "CASE WHEN id < 500 THEN 0 WHEN id > 550 THEN id END AS key", "id AS share"
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.tiled_left_join(left_df, right_df, ["key"], tile_rows=64)
        assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key", "left"))
        rows_per_partition = rows_of(joined_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < 0.2 * rows_per_partition.total()


def test_sales_cells_plan_has_no_unchecked_broadcast_cross_join_or_python_udf(
    spark, small_data, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    star_schema_dfs = map(
        ExtractReader(spark, small_data).read,
        ["invoice_detail", "entity_dim", "item_dim", "date_dim"],
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        plan = capture_plan(sales.sales_cells(*star_schema_dfs), capsys)
    assert not [
        operator
        for operator in ("Broadcast", "Cartesian", "Python", "Arrow")
        if operator in plan
    ]


def test_sales_rollup_task_count_scales_with_input_rows(spark, small_data, monkeypatch):
    monkeypatch.setattr(
        session,
        "ROWS_PER_TASK",
        ExtractReader(spark, small_data).read("invoice_detail").count() // 20,
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_matches_sql(
            warehouse.invoice_star_rollup(spark, small_data),
            warehouse.SALES_ROLLUP_SQL,
            small_data,
        )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 20
    assert session.get_shuffle_partitions(spark) == 2
