"""Tests for layer runs on small hand-built tables: stored data, run logging and failure recovery."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tests.compare import rows_of
from tests.odd_rows import make_control_row, make_extract
from tierlake.plans import loading
from tierlake.plans.backfill import copy_slices
from tierlake.plans.control import Selection
from tierlake.plans.curated import CuratedLayer, CuratedTable
from tierlake.plans.history import with_history_week
from tierlake.plans.inventory import backfill_daily_stock, repair_history
from tierlake.plans.invoice_flow import InvoiceFlow
from tierlake.plans.loading import LateLoadError
from tierlake.plans.raw import MergedRawTable, RawLayer, land
from tierlake.plans.routes import Routes
from tierlake.plans.run_log import LoadCounts, LogTarget, RunLog
from tierlake.plans.runs import LoadFailed, RunFailed
from tierlake.plans.warehouse import stage_invoices
from tierlake.sources.mapping import build_mapping_df
from tierlake.sources.small_lists import create_local_df
from tierlake.sources.table import Lakehouse

FIRST, SECOND, THIRD = (datetime(2024, 3, day, 2) for day in (9, 10, 11))
LOADS_SCHEMA = "id int, day int, price int, last_loaded_ts timestamp_ntz"
PRICES_TARGET = LogTarget("curated", "till", "shop", "prices")
COUNT_COLUMNS = [
    "new_records",
    "updated_records",
    "unchanged_records",
    "expired_records",
]


def collect_log_rows(lake, *columns) -> Counter:
    return rows_of(RunLog(lake).read().select(*columns))


def test_raw_run_isolates_table_failure_and_resumes(spark, lake):
    control_df = make_extract(
        spark,
        "load_control",
        [make_control_row(1, "prices", "ID"), make_control_row(2, "late", "id")],
    )
    sources = {"prices": create_local_df(spark, [(1,), (1,), (None,)], "id int")}
    layer = RawLayer(lake, "till", sources.__getitem__)
    with pytest.raises(RunFailed, match="control row 2: KeyError"):
        layer.run(control_df, Selection("core"), SECOND)
    log_rows = collect_log_rows(lake, "table_name", "new_records", "error_text")
    assert log_rows == Counter(
        [("prices", 3, None), ("late", None, "KeyError: 'late'")]
    )

    sources["late"] = create_local_df(spark, [], "id int")
    assert list(layer.run(control_df, Selection("core"), SECOND)) == [2]
    assert layer.run(control_df, Selection("core"), SECOND) == {}
    assert collect_log_rows(lake, "table_name", "new_records") == Counter(
        [("prices", 3), ("late", 0)]
    )
    assert rows_of(lake.table("shop_prices_raw").read()) == Counter(
        [(1, SECOND), (1, SECOND), (None, SECOND)]
    )


def test_retried_task_writes_and_counts_rows_exactly_once(spark, lake):
    @udf("bigint", useArrow=False)
    def fail_on_first_attempt(value):
        if value == 999 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")
        return value

    table = lake.table("numbers")
    assert land(
        table, spark.range(1000).select(fail_on_first_attempt("id").alias("id")), SECOND
    ) == LoadCounts(new=1000)
    assert land(table, spark.range(5), SECOND) == LoadCounts(new=1000)
    assert rows_of(table.read().select("id")) == Counter(zip(range(1000)))
    with pytest.raises(ValueError, match="older than the newest"):
        land(table, spark.range(5), FIRST)


def test_interrupted_raw_merge_preserves_table_and_writes_rejects_once(
    spark, lake, outage
):
    rows = [
        (1, 1, 5, FIRST),
        (1, 1, 6, FIRST),
        (2, 2, 5, FIRST),
        (1, 1, None, SECOND),
        (None, 1, 7, SECOND),
    ]

    def run() -> None:
        raw = MergedRawTable(
            lake.table("prices"), lake.table("rejects"), ["id", "day"], ["day"]
        )
        raw.catch_up(
            create_local_df(spark, rows, LOADS_SCHEMA), PRICES_TARGET, RunLog(lake)
        )

    with outage("prices", after_writes=2):
        run()
    after_failure_df = lake.table("prices").read()
    assert rows_of(after_failure_df) == Counter(rows[1:3])
    run()
    assert rows_of(lake.table("prices").read()) == Counter(rows[2:4])
    assert (
        len(
            set(after_failure_df.inputFiles())
            & set(lake.table("prices").read().inputFiles())
        )
        == 1
    )
    assert rows_of(lake.table("rejects").read()) == Counter(rows[4:])
    assert collect_log_rows(lake, "last_loaded_ts", *COUNT_COLUMNS) == Counter(
        [(FIRST, 2, 0, 0, 0), (SECOND, 0, 1, 0, 0)]
    )


def test_rerun_logs_committed_loads_without_reapplying_them(spark, lake, outage):
    rows = [
        (1, 1, 5, FIRST),
        (2, 1, None, FIRST),
        (3, 1, 5, FIRST),
        (1, 1, 6, SECOND),
        (2, 1, None, SECOND),
    ]
    rows += [(3, 1, 5, THIRD), (None, 1, 5, THIRD)]

    def run() -> Counter:
        curated = CuratedTable(
            lake.table("prices"), ["id"], incremental=False, columns=["id", "price"]
        )
        curated.catch_up(
            create_local_df(spark, rows, LOADS_SCHEMA), PRICES_TARGET, RunLog(lake)
        )
        return rows_of(curated.table.read())

    with outage("run_log", after_writes=1):
        run()
    stored_rows = rows_of(lake.table("prices").read())
    assert run() == run() == stored_rows
    assert len({sid for sid, *_ in stored_rows}) == stored_rows.total()
    assert {tuple(version) for _, *version in stored_rows} == {
        (1, 5, FIRST, SECOND, False),
        (1, 6, SECOND, THIRD, False),
        (2, None, FIRST, THIRD, False),
        (3, 5, FIRST, SECOND, False),
        (3, 5, THIRD, None, True),
    }
    expected_counts = Counter(
        [(FIRST, 3, 0, 0, 0), (SECOND, 0, 1, 1, 1), (THIRD, 1, 0, 0, 2)]
    )
    assert collect_log_rows(lake, "last_loaded_ts", *COUNT_COLUMNS) == expected_counts


def test_curated_table_evolves_schema_and_partitioning(spark, lake):
    CuratedTable(lake.table("prices"), ["id"], True).apply(
        create_local_df(spark, [(1,), (2,)], "id int"), FIRST
    )
    curated = CuratedTable(lake.table("prices"), ["id"], True, partition_by=["id"])
    evolved_df = create_local_df(
        spark, [(1, None), (2, "red")], "id int, colour string"
    )
    assert curated.apply(evolved_df, SECOND) == LoadCounts(updated=1, unchanged=1)
    assert curated.table.schema.names[:3] == ["version_sid", "id", "colour"]
    assert curated.table.partitions == {("1",), ("2",)}


def test_warehouse_source_effective_dates_are_preserved(spark, lake):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    open_end = date(2999, 1, 1)
    rows = [(1, january, open_end, FIRST), (2, None, None, FIRST)]
    rows += [(1, january, february, SECOND), (1, february, open_end, SECOND)]
    raw_df = create_local_df(
        spark,
        rows,
        "id int, row_start_dt date, row_end_dt date, last_loaded_ts timestamp_ntz",
    )
    control_row = make_control_row(
        1, "vendors", "id", target_schema="edw", load_by_date_column_name="ROW_START_DT"
    )
    layer = CuratedLayer(lake, "till", rules={}, read_raw=lambda _: raw_df)
    layer.run(
        make_extract(spark, "load_control", [control_row]),
        Selection("core"),
        THIRD,
        build_mapping_df(spark, {}),
    )
    versions_df = lake.table("edw_vendors_curated").read()
    assert rows_of(
        versions_df.select(
            "id", "effective_start_date", "effective_end_date", "is_current"
        )
    ) == Counter(
        [
            (1, datetime(2024, 1, 1), datetime(2024, 2, 1), False),
            (1, datetime(2024, 2, 1), None, True),
            (2, datetime(1900, 1, 1), SECOND, False),
        ]
    )


def test_invoice_flow_resumes_at_first_incomplete_layer(spark, lake, outage):
    date_dim_df = make_extract(
        spark, "date_dim", [{"dt_sid": 7, "dt": date(2024, 3, 1), "is_current": True}]
    )
    invoice_lines = [
        {
            "invc_num": 1,
            "div_sid": 1,
            "dt_sid": 7,
            "seq_num": seq_num,
            "sales_amt": Decimal(sales),
            "last_loaded_ts": load_time,
        }
        for seq_num, sales, load_time in [
            (1, 10, FIRST),
            (None, 5, FIRST),
            (1, 12, SECOND),
            (2, 100, SECOND),
        ]
    ]
    invoices_df = make_extract(spark, "invoice_detail", invoice_lines)
    with outage("sales_invoice_detail_semantic", after_writes=1):
        InvoiceFlow(lake, date_dim_df, "till").catch_up(invoices_df)
    flow = InvoiceFlow(lake, date_dim_df, "till")
    curated_version = flow.tables["curated"].version
    flow.catch_up(invoices_df)

    assert flow.tables["curated"].version == curated_version
    first_totals = [
        ("raw", FIRST, 2, 2, 15),
        *((layer, FIRST, 1, 1, 10) for layer in ("curated", "semantic")),
    ]
    second_totals = [
        ("raw", SECOND, 4, 4, 127),
        *((layer, SECOND, 3, 2, 112) for layer in ("curated", "semantic")),
    ]
    warehouse_totals = [
        ("warehouse", FIRST, 1, 1, 10),
        ("warehouse", SECOND, 2, 2, 110),
    ]
    assert rows_of(flow.totals.read()) == Counter(
        first_totals + second_totals + warehouse_totals
    )
    assert collect_log_rows(lake, "layer", "is_successful_flag") == {
        ("raw", True): 2,
        ("curated", True): 2,
    }


def test_partially_written_slice_is_neither_lost_nor_duplicated(spark, lake, outage):
    rows = [
        (1, "done before"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
        (4, "c"),
        (None, "no division"),
    ]
    source_df = create_local_df(spark, rows, "division int, note string")
    with outage("copy", after_writes=2):
        copy_slices(
            source_df, lake.table("copy"), "division", already_loaded=[1], steps=3
        )
    assert copy_slices(
        source_df, lake.table("copy"), "division", already_loaded=[1]
    ) == ["3", "4"]
    assert (
        copy_slices(source_df, lake.table("copy"), "division", already_loaded=[1]) == []
    )
    assert rows_of(lake.table("copy").read()) == Counter(rows[1:-1])


def test_snapshot_backfill_overwrites_date_range_including_empty_days(spark, lake):
    original = {
        "master_sid": 1,
        "div_id": "01",
        "record_key": 1,
        "effective_start_date": datetime(2024, 3, 1),
    }
    corrected = original | {"master_sid": 2, "effective_end_date": datetime(2024, 3, 3)}
    snapshots = lake.table("snapshots")
    for row, start_day in ((original, 1), (corrected, 2)):
        master_df = make_extract(spark, "item_master", [row])
        backfill_daily_stock(
            snapshots, master_df, date(2024, 3, start_day), date(2024, 3, 3)
        )
    assert rows_of(
        snapshots.read().select(F.day("snapshot_date"), "master_sid")
    ) == Counter([(1, 1), (2, 2)])


@pytest.mark.parametrize("layer", ["raw", "curated"])
def test_control_rows_with_same_target_are_tracked_independently(spark, lake, layer):
    control_df = make_extract(
        spark,
        "load_control",
        [make_control_row(n, f"source_{n}", "id", target_table="t") for n in (1, 2)],
    )
    sources = {"source_1": create_local_df(spark, [(1, 1, 5, FIRST)], LOADS_SCHEMA)}

    def run() -> None:
        if layer == "raw":
            RawLayer(lake, "till", sources.__getitem__).run(
                control_df, Selection("core"), FIRST
            )
        else:
            curated = CuratedLayer(
                lake, "till", {}, read_raw=lambda row: sources[row.source_table]
            )
            curated.run(
                control_df, Selection("core"), FIRST, build_mapping_df(spark, {})
            )

    for _ in range(2):
        with pytest.raises(RunFailed, match="control row 2"):
            run()
        RunLog(lake).clear_errors()
        assert collect_log_rows(lake, "control_id", "is_successful_flag") == Counter(
            [(1, True), (2, False)]
        )
    sources["source_2"] = create_local_df(spark, [(2, 1, 5, FIRST)], LOADS_SCHEMA)
    run()
    assert collect_log_rows(lake, "control_id", "is_successful_flag") == Counter(
        [(1, True), (2, True)]
    )
    lakehouses = [lake, Lakehouse(spark, f"{lake.root}/control_2")]
    assert [
        lakehouse.table(f"shop_t_{layer}").read().first().id for lakehouse in lakehouses
    ] == [1, 2]


def test_single_run_routes_tables_to_multiple_workspaces(spark, lake, tmp_path):
    workspaces = {1: "sales_invoice", 2: "Transport & Yard"}
    rows = [
        make_control_row(n, f"t{n}", "id", target_workspace_name=name)
        for n, name in workspaces.items()
    ]
    control_df = make_extract(spark, "load_control", rows)
    routes = Routes.of(
        control_df,
        "test",
        lake.root,
        {("Transport & Yard", "curated"): f"{tmp_path}/yard"},
    )
    RawLayer(lake, "till", lambda name: spark.range(2), routes).run(
        control_df, Selection("core"), FIRST
    )
    CuratedLayer(lake, "till", {}, routes=routes).run(
        control_df, Selection("core"), FIRST, build_mapping_df(spark, {})
    )
    assert {str(path.relative_to(tmp_path)) for path in tmp_path.rglob("shop_t*")} == {
        "lake/test - Sales & Invoice/sales_invoice_raw/shop_t1_raw",
        "lake/test - Sales & Invoice/sales_invoice_curated/shop_t1_curated",
        "lake/test - Transport & Yard/transport_&_yard_raw/shop_t2_raw",
        "yard/shop_t2_curated",
    }


@pytest.mark.parametrize("broadcast_keys", [loading.MAX_BROADCAST_KEYS, 0])
def test_load_rewrites_only_partitions_with_updates(
    spark, lake, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(loading, "MAX_BROADCAST_KEYS", broadcast_keys)
    curated = CuratedTable(
        lake.table("prices"), ["id", "day"], incremental=True, partition_by=["day"]
    )

    def load_and_list_files(hour: int, *rows: tuple) -> set[str]:
        curated.apply(
            create_local_df(spark, rows, "id int, day int, low int, high int"),
            FIRST.replace(hour=hour),
        )
        return set(curated.table.read().inputFiles())

    initial_files = load_and_list_files(1, (1, 1, None, 5), (2, 2, None, 5))
    assert (
        load_and_list_files(2, (1, 1, None, 5)) == initial_files
        and len(list(tmp_path.rglob("*.parquet"))) == 2
    )
    files_after_insert = load_and_list_files(3, (1, 1, None, 5), (3, 1, 7, 7))
    assert initial_files < files_after_insert
    files_after_update = load_and_list_files(4, (1, 1, None, 5), (2, 2, 5, None))
    assert files_after_update & files_after_insert == {
        path for path in files_after_insert if "day=1" in path
    }
    versions = rows_of(curated.table.read().select("id", "low", "is_current"))
    assert versions == Counter(
        [(1, None, True), (2, None, False), (2, 5, True), (3, 7, True)]
    )


def test_late_load_raises_when_target_requires_ordered_loads(spark, lake, log):
    invoice_lines = [
        {"invc_num": load_time.day, "last_loaded_ts": load_time}
        for load_time in (FIRST, SECOND, THIRD)
    ]
    stage_invoices(
        lake.table("fact"), make_extract(spark, "invoice_detail", invoice_lines[1:2])
    )
    with pytest.raises(LateLoadError, match=str(FIRST)):
        stage_invoices(
            lake.table("fact"), make_extract(spark, "invoice_detail", invoice_lines)
        )
    assert rows_of(lake.table("fact").read().select("invc_num")) == Counter(
        [(10,), (11,)]
    )

    snapshots = CuratedTable(lake.table("prices"), ["invc_num"], incremental=False)
    snapshots.catch_up(
        make_extract(spark, "invoice_detail", invoice_lines[1:2]), PRICES_TARGET, log
    )
    with pytest.raises(LoadFailed, match="older than the newest"):
        snapshots.catch_up(
            make_extract(spark, "invoice_detail", invoice_lines), PRICES_TARGET, log
        )
    log_rows = collect_log_rows(lake, "last_loaded_ts", "is_successful_flag")
    assert log_rows == Counter([(FIRST, False), (SECOND, True), (THIRD, True)])


def test_late_load_is_merged_into_incremental_history(spark, lake, outage):
    on_time_rows = [
        (1, 1, 5, FIRST),
        (1, 1, 5, THIRD),
        (2, 1, 5, FIRST),
        (2, 1, 6, THIRD),
        (3, 1, 5, FIRST),
    ]
    late_rows = [
        (1, 1, 6, SECOND),
        (2, 1, 6, SECOND),
        (3, 1, 5, SECOND),
        (4, 2, 5, SECOND),
    ]

    def run(rows: list[tuple]) -> dict:
        curated = CuratedTable(
            lake.table("prices"), ["id", "day"], incremental=True, partition_by=["day"]
        )
        curated.catch_up(
            create_local_df(spark, rows, LOADS_SCHEMA), PRICES_TARGET, RunLog(lake)
        )
        return {
            (row[1], row[3], row[4]): (row.version_sid, row[5])
            for row in curated.table.read().collect()
        }

    before = run(on_time_rows)
    with outage("prices"):
        run(on_time_rows + late_rows)
    assert run(on_time_rows) == before
    after = run(on_time_rows + late_rows)
    assert after == run(on_time_rows + late_rows) and len(
        {sid for sid, _ in after.values()}
    ) == len(after)
    assert all(
        before[version][0] == after[version][0]
        for version in before.keys() & after.keys()
    )
    assert {(*version, end) for version, (_, end) in after.items()} == {
        *[(1, 5, FIRST, SECOND), (1, 6, SECOND, THIRD), (1, 5, THIRD, None)],
        *[
            (2, 5, FIRST, SECOND),
            (2, 6, SECOND, None),
            (3, 5, FIRST, None),
            (4, 5, SECOND, None),
        ],
    }
    assert (
        collect_log_rows(lake, "last_loaded_ts", *COUNT_COLUMNS)[SECOND, 1, 2, 1, 0]
        == 1
        and collect_log_rows(lake, "layer").total() == 3
    )


def test_history_is_partitioned_by_week_with_default_for_invalid_dates(spark):
    week_by_ordinal = {
        2024069: 20240304,
        2024070: 20240304,
        2024071: 20240311,
        2023366: 0,
        9999001: 0,
        -5: 0,
        None: 0,
    }
    history_df = create_local_df(spark, zip(week_by_ordinal), "history_date_yyddd int")
    assert dict(with_history_week(history_df).collect()) == week_by_ordinal


def test_interrupted_backfill_keeps_completed_slices_by_default(spark, lake, outage):
    source_df = spark.range(12).selectExpr("id % 4 AS division", "id")
    with outage("copy", after_writes=3):
        copy_slices(source_df, lake.table("copy"), "division")
    assert copy_slices(source_df, lake.table("copy"), "division") == ["2", "3"]
    assert rows_of(lake.table("copy").read()) == rows_of(source_df)


def test_interrupted_history_repair_does_not_lose_or_duplicate_rows(
    spark, lake, outage
):
    start_dates = enumerate([FIRST, FIRST, THIRD])
    versions = [
        {"master_sid": sid, "div_id": "01", "effective_start_date": start}
        for sid, start in start_dates
    ]
    lake.table("master").replace(make_extract(spark, "item_master", versions))

    def repair() -> Counter:
        repaired_df = repair_history(
            lake.table("master"), lake.table("rejects"), ["div_id"], "master_sid"
        )
        return rows_of(
            repaired_df.select("master_sid", "effective_end_date", "repair_action")
        )

    with outage("master"):
        repair()
    assert repair() == Counter(
        [(0, None, "duplicate"), (1, THIRD, "repaired"), (2, None, "repaired")]
    )
    assert repair() == Counter([(1, THIRD, "kept"), (2, None, "kept")])
    assert rows_of(lake.table("rejects").read().select("master_sid")) == Counter([(0,)])
