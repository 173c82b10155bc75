"""Tests for load selection from the control table and for the run log."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tests.compare import rows_of
from tests.odd_rows import make_control_row, make_extract
from tierlake.plans.control import (
    NewTable,
    Selection,
    add_from_template,
    get_layer_table,
    get_pending_loads,
    promote,
    get_table_loads,
)
from tierlake.plans.run_log import (
    LoadCounts,
    LogTarget,
    LoadOutcome,
    RunLog,
    get_latest_logged_load,
)
from tierlake.sources.small_lists import create_local_df

EARLIER = datetime(2024, 2, 29, 23)
NOW = datetime(2024, 3, 10, 2)


@pytest.fixture(scope="module")
def control(spark):
    rows = [
        make_control_row(
            1, "a", " id , day", source_schema="DC", trigger_frequency="Hourly"
        ),
        make_control_row(
            2,
            "b",
            "id",
            source_schema="GL",
            target_workspace_name="Stock",
            source_type="File",
        ),
        make_control_row(3, "c", "id", topic="supply", target_table="a"),
        make_control_row(4, "d", "id", is_enabled=None),
        make_control_row(5, "e", None),
        make_control_row(6, "f", "id", merge_flag=1),
        make_control_row(7, "g", "id", source_layer="onprem"),
    ]
    return make_extract(spark, "load_control", rows)


def make_log_row(table_name, succeeded, run_time=NOW, **overrides):
    row = {
        "layer": "raw",
        "source_name": "till",
        "schema_name": "shop",
        "table_name": table_name,
    }
    return (
        row | {"last_loaded_ts": run_time, "is_successful_flag": succeeded} | overrides
    )


def collect_attempts(run_log) -> Counter:
    return rows_of(
        run_log.read().select("table_name", "is_successful_flag", "last_loaded_ts")
    )


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection("core"), {1, 2}),
        (Selection("core", workspace="Stock", source_type="File"), {2}),
        (
            Selection("core", trigger_frequency="Hourly", source_schemas=["DC", "GL"]),
            {1},
        ),
        (Selection("core", source_tables=[]), set()),
        (Selection("core", workspace="Stock", control_id=3), {3}),
        (Selection(control_id=4), set()),
    ],
)
def test_selection_applies_only_specified_filters(control, selection, expected):
    assert {
        row.control_id for row in get_table_loads(control, selection).collect()
    } == expected


def test_selection_requires_topic_or_control_id():
    with pytest.raises(ValueError, match="topic"):
        Selection(workspace="Stock")


def test_control_rows_with_same_target_get_distinct_paths(control, lake):
    rows = [
        get_table_loads(control, Selection(control_id=control_id)).first()
        for control_id in (1, 3)
    ]
    paths = [
        get_layer_table(lake, row, "raw").path.removeprefix(lake.root) for row in rows
    ]
    assert paths == ["/shop_a_raw", "/control_3/shop_a_raw"]


def test_pending_loads_exclude_only_successes_in_same_run_and_layer(spark, control):
    rows = [
        make_log_row("a", False),
        make_log_row("a", True, EARLIER),
        make_log_row("a", True, layer="curated"),
        make_log_row("b", True),
    ]
    pending_df = get_pending_loads(
        control, Selection("core"), make_extract(spark, "load_log", rows), "raw", NOW
    )
    assert rows_of(pending_df.select("control_id", "primary_key")) == Counter(
        [(1, "id,day")]
    )


def test_promote_is_idempotent(control):
    promoted_df = promote(control, "workspace", "lakehouse")
    assert rows_of(promote(promoted_df, "workspace", "lakehouse")) == rows_of(
        promoted_df
    )


def test_new_control_rows_use_latest_row_as_template(control):
    added_df = add_from_template(control, [NewTable("x", "k", "y")]).filter(
        "control_id > 7"
    )
    assert rows_of(
        added_df.select("control_id", "source_layer", "target_table")
    ) == Counter([(8, "onprem", "y")])
    assert add_from_template(control, []).count() == 7


def test_append_deduplicates_outcomes_unless_key_contains_null(spark, log):
    log_rows = [
        make_log_row("a", True, new_records=1),
        make_log_row("a", False),
        make_log_row(None, True),
        make_log_row("a", True, None),
    ]
    log.append(make_extract(spark, "load_log", log_rows))
    log.append(
        make_extract(spark, "load_log", [row | {"new_records": 9} for row in log_rows])
    )
    assert collect_attempts(log) == {
        ("a", True, NOW): 1,
        ("a", False, NOW): 1,
        (None, True, NOW): 2,
        ("a", True, None): 2,
    }
    assert rows_of(log.read().select("new_records")) == {(1,): 1, (None,): 3, (9,): 2}


def test_clear_errors_is_sql_injection_safe_and_idempotent(spark, log):
    injection_name = "a' OR '1'='1"
    retained_rows = [
        make_log_row(injection_name, True),
        make_log_row(injection_name, None),
        make_log_row(injection_name, False, EARLIER),
        make_log_row("a", False),
    ]
    log.take_over(
        make_extract(
            spark,
            "load_log",
            [*retained_rows, make_log_row(injection_name, False, schema_name="other")],
        )
    )
    log.clear_errors()
    version = log.table.version
    log.clear_errors()
    assert log.table.version == version
    assert rows_of(log.read().drop("control_id")) == rows_of(
        make_extract(spark, "load_log", retained_rows)
    )


def test_recorded_success_replaces_only_failure_from_same_run(spark, log):
    log.take_over(
        make_extract(
            spark, "load_log", [make_log_row("b", False), make_log_row("b", True)]
        )
    )
    target = LogTarget("raw", "till", "shop", "a")
    log.record(
        [LoadOutcome(target, run_time, error="no route") for run_time in (EARLIER, NOW)]
    )
    for _ in range(2):
        log.record([LoadOutcome(target, NOW, LoadCounts(new=2**40))])
    assert collect_attempts(log) == Counter(
        [("a", False, EARLIER), ("a", True, NOW), ("b", False, NOW), ("b", True, NOW)]
    )


def test_run_log_supports_multiple_writers(lake, log):
    other_log = RunLog(lake)
    for run_log, table_name in ((other_log, "a"), (log, "b")):
        run_log.record(
            [
                LoadOutcome(
                    LogTarget("raw", "till", "shop", table_name), NOW, LoadCounts()
                )
            ]
        )
    assert collect_attempts(RunLog(lake)) == Counter(
        [("a", True, NOW), ("b", True, NOW)]
    )


def test_falls_back_to_full_load_without_logged_success(spark):
    raw_df = create_local_df(
        spark, [(EARLIER,), (NOW,)], "last_loaded_ts timestamp_ntz"
    )
    log_df = make_extract(
        spark,
        "load_log",
        [
            make_log_row("a", True, EARLIER),
            make_log_row("a", False),
            make_log_row("b", True, None),
        ],
    )
    assert [get_latest_logged_load(raw_df, log_df, name).count() for name in "abc"] == [
        1,
        2,
        2,
    ]
