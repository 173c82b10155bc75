"""Check row counts from control-driven runs and the warehouse refresh against Python or SQL reference implementations."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import connect_duckdb, nulls_first_key, rows_of, query_duckdb
from tests.odd_rows import make_control_row, make_extract
from tierlake.plans.refresh import WarehouseRefresh
from tierlake.queries import warehouse
from tierlake.queries.curated import raw_to_curated_run, source_to_semantic_run
from tierlake.queries.semantic import curated_to_semantic_run
from tierlake.queries.sql_parts import (
    INVOICES_WITH_DATE_KEYS,
    REKEYED_DATE_DIM,
    TYPED_HISTORY,
    strict_ordinal_date_sql,
    newest,
    oldest,
)
from tierlake.sources.extracts import ExtractReader
from tierlake.sources.schemas import HISTORY_KEY

TRANSFORM_SQL = {
    "invoice_detail": INVOICES_WITH_DATE_KEYS,
    "date_dim": REKEYED_DATE_DIM,
    "item_history": TYPED_HISTORY,
}
LOADED_LAYERS = ("raw", "curated")

VALID_LOADS = [
    make_control_row(
        1,
        "invoice_detail",
        "div_sid, invc_num, dt_sid, seq_num",
        load_type=" Incremental ",
    ),
    make_control_row(2, "item_history", ",".join(HISTORY_KEY), load_type="Incremental"),
    make_control_row(3, "item_dim", "ITEM_SID"),
    make_control_row(4, "date_dim", "dt_sid"),
    make_control_row(
        5, "entity_dim", "cls_id , is_current", load_type=None, target_table="item_dim"
    ),
]
INVALID_LOADS = [
    make_control_row(6, "refunds", "refund_id"),
    make_control_row(7, "item_dim", "item_code", target_table="by_code"),
    make_control_row(8, "item_dim", "item_sid", target_schema=None),
]
VALID_MERGES = [
    make_control_row(
        21, "item_dim", "div_part, item_num, START_DT", source_layer="Curated"
    ),
    make_control_row(
        22, "entity_dim", "entity_sid", source_layer="Curated", target_table="item_dim"
    ),
    make_control_row(23, "date_dim", "dt", source_layer="Curated"),
]
INVALID_MERGES = [
    make_control_row(24, None, "id", source_layer="Curated"),
    make_control_row(25, "entity_dim", "class_code", source_layer="Curated"),
    make_control_row(
        26, "entity_dim", "entity_sid", source_layer="Curated", target_table=None
    ),
]


@pytest.fixture(scope="module")
def data_dir(spark, odd_data, tmp_path_factory) -> str:
    extracts_dir = shutil.copytree(
        odd_data, tmp_path_factory.mktemp("runs") / "extracts"
    )
    control_df = make_extract(
        spark,
        "load_control",
        VALID_LOADS + INVALID_LOADS + VALID_MERGES + INVALID_MERGES,
    )
    pq.write_table(control_df.toArrow(), extracts_dir / "load_control.parquet")
    return str(extracts_dir)


def get_primary_key(row: dict, control: dict) -> tuple:
    return tuple(
        row[col_name.strip().lower()] for col_name in control["primary_key"].split(",")
    )


def get_max_row_per_key(rows: list[dict], control: dict) -> dict[tuple, dict]:
    sorted_rows = sorted(rows, key=lambda row: nulls_first_key(row.values()))
    return {
        key: row
        for row in sorted_rows
        if None not in (key := get_primary_key(row, control))
    }


def expected_load_counts(control: dict, data_dir: str):
    batches, current = defaultdict(list), {}
    for row in query_duckdb(
        f"FROM {TRANSFORM_SQL.get(control['source_table'], control['source_table'])}",
        data_dir,
    ):
        batches[row.pop("last_loaded_ts")].append(row)
    for load_time in sorted(batches):
        batch = get_max_row_per_key(batches[load_time], control)
        inserted = len(batch.keys() - current)
        unchanged = sum(current.get(key) == row for key, row in batch.items())
        retained = (
            current if (control["load_type"] or "").strip() == "Incremental" else {}
        )
        expired, current = (
            len(current.keys() - batch - retained.keys()),
            retained | batch,
        )
        yield control["control_id"], load_time, True, inserted, len(
            batch
        ) - inserted - unchanged, unchanged, expired


def expected_merge_counts(control: dict, data_dir: str) -> tuple:
    target, source = (
        query_duckdb(f"FROM {snapshot_sql(control['source_table'])}", data_dir)
        for snapshot_sql in (oldest, newest)
    )
    target_flags = defaultdict(set)
    source_by_key = get_max_row_per_key(source, control)
    for row in target:
        target_flags[get_primary_key(row, control)].add(row["is_current"])
    matched = {
        key: row["is_current"]
        for key, row in source_by_key.items()
        if key in target_flags
    }
    inserted = (
        len(source_by_key)
        - len(matched)
        + sum(None in get_primary_key(row, control) for row in source)
    )
    updated = sum(
        is_current is not None and (not is_current) in target_flags[key]
        for key, is_current in matched.items()
    )
    counts = (inserted, updated, len(matched) - updated, len(target) + inserted)
    return control["control_id"], control["target_table"], "merged", *counts


def test_curated_run_reports_load_counts(spark, data_dir):
    expected = [
        counts
        for control in VALID_LOADS
        for counts in expected_load_counts(control, data_dir)
    ]
    expected += [
        (control["control_id"], None, False, None, None, None, None)
        for control in INVALID_LOADS
    ]
    assert rows_of(raw_to_curated_run(spark, data_dir)) == Counter(expected)


def test_semantic_run_reports_merge_counts(spark, data_dir):
    failures = [
        (24, None, "missing"),
        (25, "entity_dim", "failed"),
        (26, None, "failed"),
    ]
    expected = [
        expected_merge_counts(control, data_dir) for control in VALID_MERGES
    ] + [row + (None,) * 4 for row in failures]
    assert rows_of(curated_to_semantic_run(spark, data_dir)) == Counter(expected)


def expected_open_versions(control: dict, data_dir: str):
    """Yield the open versions by key and the cumulative version count after each load."""
    batches, current, version_count = defaultdict(list), {}, 0
    for row in query_duckdb(
        f"FROM {TRANSFORM_SQL.get(control['source_table'], control['source_table'])}",
        data_dir,
    ):
        batches[row.pop("last_loaded_ts")].append(row)
    for batch in (
        get_max_row_per_key(batches[load_time], control)
        for load_time in sorted(batches)
    ):
        version_count += sum(current.get(key) != row for key, row in batch.items())
        current = (
            current | batch
            if (control["load_type"] or "").strip() == "Incremental"
            else batch
        )
        yield current, version_count


def totals(
    control: dict, layer: str, row_count: int, current_rows: list[dict]
) -> tuple:
    sales = [
        row["sales_amt"] for row in current_rows if row.get("sales_amt") is not None
    ]
    return (
        control["control_id"],
        layer,
        True,
        row_count,
        len(current_rows),
        sum(sales) if sales else None,
    )


def test_pipeline_loads_each_layer_from_upstream_layer(spark, data_dir):
    expected = [
        (row["control_id"], layer, False, None, None, None)
        for row in INVALID_LOADS
        for layer in LOADED_LAYERS
    ]
    expected += [
        (row["control_id"], "semantic", False, None, None, None)
        for row in INVALID_MERGES
    ]
    snapshots = {}
    for control in VALID_LOADS:
        raw_rows = query_duckdb(f"FROM {control['source_table']}", data_dir)
        *_, (current, version_count) = snapshots[control["source_table"]] = list(
            expected_open_versions(control, data_dir)
        )
        expected.append(totals(control, "raw", len(raw_rows), raw_rows))
        expected.append(
            totals(control, "curated", version_count, list(current.values()))
        )
    for control in VALID_MERGES:
        target, *later_snapshots = (
            list(current.values()) for current, _ in snapshots[control["source_table"]]
        )
        for source in later_snapshots:
            source_by_key, target_keys = get_max_row_per_key(source, control), {
                get_primary_key(row, control) for row in target
            }
            pairs = [
                (row, source_by_key.get(get_primary_key(row, control), row))
                for row in target
            ]
            target = [
                new if {old["is_current"], new["is_current"]} == {True, False} else old
                for old, new in pairs
            ]
            target += [
                row for key, row in source_by_key.items() if key not in target_keys
            ]
            target += [row for row in source if None in get_primary_key(row, control)]
        expected.append(
            totals(
                control,
                "semantic",
                len(target),
                [row for row in target if row["is_current"]],
            )
        )
    assert rows_of(source_to_semantic_run(spark, data_dir)) == Counter(expected)


def expected_refresh_totals(data_dir: str):
    connection, history = connect_duckdb(data_dir), {}
    staged_tables = ["entity_dim", "item_dim", "invoice_detail", "item_history"]
    load_times = connection.sql(
        " UNION ".join(f"SELECT last_loaded_ts FROM {table}" for table in staged_tables)
    ).fetchall()
    for table in staged_tables:
        connection.execute(f"ALTER VIEW {table} RENAME TO all_{table}")
    for (load_time,) in sorted(load_times):
        for table in staged_tables:
            connection.execute(
                f"CREATE OR REPLACE VIEW {table} AS FROM all_{table} WHERE last_loaded_ts <= '{load_time}'"
            )
        for table, table_sql, measure_expr in [
            ("division", warehouse.DIVISION_DIMENSION_SQL, "is_current::INT"),
            ("order_type", warehouse.ORDER_TYPE_DIMENSION_SQL, "is_current::INT"),
            ("item", newest("item_dim"), "is_current::INT"),
            ("invoice", warehouse.FIRST_STAGED_LINES_SQL, "sales_amt"),
        ]:
            yield load_time, table, *connection.sql(
                f"SELECT count(*), coalesce(sum({measure_expr}), 0) FROM ({table_sql})"
            ).fetchall()[0]
        history_sql = f"""
            SELECT row(item_sid, history_record_type, day), history_movement_qty
            FROM (SELECT *, {strict_ordinal_date_sql("history_date_yyddd")} AS day FROM {TYPED_HISTORY})
            JOIN (SELECT div_id AS history_div, item_num AS history_item_number, max(item_sid) AS item_sid
                  FROM ({warehouse.DIVISION_DIMENSION_SQL}) d JOIN {newest("item_dim")} i USING (div_part)
                  WHERE d.is_current AND i.is_current GROUP BY ALL) USING (history_div, history_item_number)
            WHERE history_record_type IS NOT NULL AND day IS NOT NULL ORDER BY last_loaded_ts, record_sid"""
        history.update(connection.sql(history_sql).fetchall())
        yield load_time, "history", len(history), sum(filter(None, history.values()))


def test_resumed_warehouse_refresh_matches_uninterrupted_run_totals(
    spark, odd_data, lake, outage
):
    read_staged = ExtractReader(spark, odd_data).read
    with outage("item_history_fact", after_writes=2):
        WarehouseRefresh(lake, read_staged).catch_up()
    WarehouseRefresh(lake, read_staged).catch_up()
    assert rows_of(lake.table("warehouse_totals").read()) == Counter(
        expected_refresh_totals(odd_data)
    )
