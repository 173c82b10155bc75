"""Tests that small loads into large tables give complete results and shuffle in proportion to load size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import rows_of
from tests.odd_rows import make_extract
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators import joins
from tierlake.plans import loading
from tierlake.plans.curated import CuratedTable
from tierlake.plans.invoice_flow import InvoiceFlow
from tierlake.plans.refresh import WarehouseRefresh
from tierlake.plans.run_log import LoadCounts, LogTarget
from tierlake.session import scoped_settings
from tierlake.sources.schemas import INVOICE_KEY

FIRST, SECOND, THIRD = (datetime(2024, 3, day, 2) for day in (4, 11, 18))
STORED_ROW_COUNT = 20_000


def count_shuffled_rows(spark, action: Callable[[], None]) -> int:
    """Run ``action`` with automatic broadcast joins disabled and count the shuffle records written."""
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def lines(
    spark, start: int, end: int, day: int, sales: int, load_time: datetime
) -> DataFrame:
    columns = [
        "id AS invc_num",
        "1L AS div_sid",
        f"{day}L AS dt_sid",
        "1 AS seq_num",
        f"{sales}.00 AS sales_amt",
    ]
    return (
        spark.range(start, end)
        .selectExpr(*columns)
        .withColumn("last_loaded_ts", timestamp_ntz_literal(load_time))
    )


@pytest.mark.parametrize(
    ("words", "kind", "most"),
    [(10_000, "bigint", 310), (1, "bigint", 3000), (99, "int", 3000)],
)
def test_bloom_filter_split_preserves_rows_and_matches_at_any_saturation(
    spark, monkeypatch, words, kind, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(3000).selectExpr("nullif(id % 1500, 7) AS key")
    keys_df = df.filter("key % 10 = 0").select(col("key").cast(kind))
    candidates, non_matches = map(
        rows_of, joins.KeyBloomFilter(keys_df, ["key"]).split(df)
    )
    assert candidates + non_matches == rows_of(df)
    assert candidates >= rows_of(keys_df) and candidates.total() <= most


@pytest.mark.parametrize("broadcast_keys", [loading.MAX_BROADCAST_KEYS, 0])
def test_invoice_flow_does_not_shuffle_unaffected_lines(
    spark, lake, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(loading, "MAX_BROADCAST_KEYS", broadcast_keys)
    date_rows = [
        {"dt_sid": day, "dt": date(2024, 3, day), "is_current": True} for day in (1, 2)
    ]
    flow = InvoiceFlow(lake, make_extract(spark, "date_dim", date_rows), "till")
    flow.run_load(lines(spark, 0, STORED_ROW_COUNT, 1, 1, FIRST), FIRST)
    load_df = lines(
        spark, STORED_ROW_COUNT - 5, STORED_ROW_COUNT + 5, 1, 2, SECOND
    ).union(lines(spark, 0, 10, 2, 3, SECOND))
    assert (
        0
        < count_shuffled_rows(spark, lambda: flow.run_load(load_df, SECOND))
        < STORED_ROW_COUNT / 10
    )
    assert rows_of(
        flow.totals.read()
        .filter(F.day("last_loaded_ts") == SECOND.day)
        .drop("last_loaded_ts")
    ) == Counter(
        [
            (
                "raw",
                STORED_ROW_COUNT + 20,
                STORED_ROW_COUNT + 20,
                STORED_ROW_COUNT + 50,
            ),
            *[
                (
                    layer,
                    STORED_ROW_COUNT + 20,
                    STORED_ROW_COUNT + 15,
                    STORED_ROW_COUNT + 45,
                )
                for layer in ("curated", "semantic")
            ],
            (
                "warehouse",
                STORED_ROW_COUNT + 15,
                STORED_ROW_COUNT + 15,
                STORED_ROW_COUNT + 40,
            ),
        ]
    )


def test_late_load_does_not_shuffle_versions_of_unaffected_keys(spark, lake, log):
    curated = CuratedTable(
        lake.table("lines"), INVOICE_KEY, incremental=True, partition_by=["dt_sid"]
    )
    on_time_df = lines(spark, 0, STORED_ROW_COUNT, 1, 1, THIRD)
    target = LogTarget("curated", "till", "shop", "lines")
    curated.catch_up(on_time_df, target, log)
    before = rows_of(curated.table.read())
    late_df = lines(spark, 0, 5, 1, 2, SECOND).union(lines(spark, 0, 3, 2, 2, SECOND))
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: curated.catch_up(on_time_df.union(late_df), target, log)
        )
        < STORED_ROW_COUNT / 10
    )
    after = rows_of(curated.table.read())
    assert (
        after > before
        and len({version[0] for version in after}) == STORED_ROW_COUNT + 8
    )
    assert Counter(version[-3:] for version in after - before) == {
        (SECOND, THIRD, False): 5,
        (SECOND, None, True): 3,
    }


def test_refresh_upserts_history_only_for_new_records_and_rekeyed_items(spark, lake):
    base_row = {"div_part": 1, "is_current": True}
    # Surrogate keys: item 1 is unchanged, 2 is rekeyed, 3 is new, and 5, which shared a key with 4, is removed.
    item_sids_by_load = {
        FIRST: {1: 10, 2: 20, 4: 40, 5: 40},
        SECOND: {1: 10, 2: 21, 3: 30, 4: 40},
    }
    records = [
        *((item_num, item_num, "2024060", FIRST) for item_num in range(1, 6)),
        (6, 1, "2024067", SECOND),
    ]
    staged_rows = {
        "entity_dim": [
            base_row
            | {
                "entity_sid": 1,
                "cls_typ": "DIV",
                "cls_id": "A",
                "last_loaded_ts": FIRST,
            }
        ],
        "item_dim": [
            base_row
            | {"item_sid": sid, "item_num": item_num, "last_loaded_ts": load_time}
            for load_time in item_sids_by_load
            for item_num, sid in item_sids_by_load[load_time].items()
        ],
        "invoice_detail": [],
        "item_history": [
            {
                "record_sid": sid,
                "history_div": "A",
                "history_item_number": f" 0{item_num}",
                "history_record_type": "W",
            }
            | {
                "history_date_yyddd": week,
                "history_movement_qty": str(sid),
                "last_loaded_ts": load_time,
            }
            for sid, item_num, week, load_time in records
        ],
    }
    warehouse = WarehouseRefresh(
        lake, lambda name: make_extract(spark, name, staged_rows[name])
    )
    warehouse.catch_up()
    stored_rows = rows_of(
        warehouse.tables["history"]
        .read()
        .select("history_item_sid", "history_movement_qty")
    )
    assert stored_rows == Counter(
        [(10, 1), (10, 6), (20, 2), (21, 2), (30, 3), (40, 4)]
    )
    assert loading.get_applied_loads(warehouse.tables["history"])[SECOND] == LoadCounts(
        new=3, updated=1
    )
