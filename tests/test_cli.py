"""End-to-end tests that invoke the CLI commands as an orchestrator would."""

from __future__ import annotations

import shlex
from collections import Counter
from datetime import date

import pytest

from tests.compare import assert_matches_sql, rows_of
from tests.odd_rows import make_control_row, make_extract
from tierlake.cli import main
from tierlake.queries import broker, curated, purchasing, warehouse, weather
from tierlake.sources.broker import FolderBroker
from tierlake.sources.table import Lakehouse
from tierlake.streaming.consumer import get_consumer_group_table, get_lag_table
from tierlake.streaming.quality import PAYLOAD_FIELDS
from tierlake.streaming.restatement import RESTATED_GOLD
from tierlake.streaming.store import StreamStore


@pytest.fixture
def run(spark, lake):
    return lambda command: main([*shlex.split(command), "--lake", lake.root], spark)


def test_csv_extracts_load_through_raw_curated_and_semantic_layers(
    spark, lake, run, tmp_path
):
    price_field = {"vsam_field_name": "price", "col_order": 1, "spark_data_type": "int"}
    control_rows = [
        make_control_row(1, "prices", "code", field_mapping=[price_field]),
        make_control_row(2, "refunds", "id", topic="finance"),
        make_control_row(
            3,
            "shop_prices_curated",
            "version_sid",
            source_layer="Curated",
            target_table="price_dim",
        ),
    ]
    lake.table("load_control").replace(
        make_extract(spark, "load_control", control_rows)
    )
    for hour, records in (("01", "a,0005\nb,7\n"), ("02", "a, 5\nb,8\n")):
        (tmp_path / "prices.csv").write_text(f"code,price\n{records}")
        assert (
            run(
                f"raw --topic core --extracts {tmp_path} --format csv --run-time 2024-03-10T{hour}:00"
            )
            == 0
        )
        assert run("curated --topic core") == 0
        assert run("semantic --target-table price_dim") == 0
    versions_df = lake.table("price_dim").read().select("code", "price", "is_current")
    assert rows_of(versions_df) == Counter(
        [("a", 5, True), ("b", 7, False), ("b", 8, True)]
    )
    assert run(f"raw --control-id 2 --extracts {tmp_path}") == 1


def test_invoice_lines_resolve_date_keys_from_raw_date_dimension(
    spark, lake, run, tmp_path
):
    control_rows = [
        make_control_row(1, "date_dim", "dt_sid"),
        make_control_row(2, "invoice_detail", "invc_num, dt_sid"),
    ]
    extracts = {
        "load_control": control_rows,
        "date_dim": [{"dt_sid": 7, "dt": date(2024, 3, 1), "is_current": True}],
        "invoice_detail": [{"invc_num": 1, "dt_sid": 7}, {"invc_num": 2, "dt_sid": 8}],
    }
    for name, rows in extracts.items():
        make_extract(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(f"import load_control --extracts {tmp_path}") == 0
    assert run(f"raw --topic core --extracts {tmp_path}") == 0
    assert run("curated --control-id 2 --dates shop_date_dim_raw") == 0
    assert lake.table("shop_invoice_detail_curated").partitions == {("20240301",)}


def test_registers_new_table_and_promotes_control_table(spark, lake, run, tmp_path):
    lake.table("load_control").replace(
        make_extract(spark, "load_control", [make_control_row(1, "prices", "code")])
    )
    assert run("register --new vans van_sid van_dim") == 0
    assert run(f"promote --to {tmp_path}/production --destination works house") == 0
    promoted_df = (
        Lakehouse(spark, f"{tmp_path}/production").table("load_control").read()
    )
    destinations_df = promoted_df.select("target_table", "target_destination_lakehouse")
    assert rows_of(destinations_df) == Counter(
        [("prices", "house"), ("van_dim", "house")]
    )
    assert (
        lake.table("load_control")
        .read()
        .dropna(subset="target_destination_lakehouse")
        .isEmpty()
    )


def test_builds_fact_and_warehouse_tables_from_stored_tables(lake, run, small_data):
    for name in ("po_lines", "po_headers", "entity_dim"):
        assert run(f"import {name} --extracts {small_data}") == 0
    assert run("copy po_lines lines_curated") == run("drop po_lines") == 0
    assert (
        run("fact po_received_fact --source po_lines lines_curated")
        == run("warehouse order_type_dim")
        == 0
    )
    assert_matches_sql(
        lake.table("po_received_fact").read(), purchasing.RECEIVED_LINES_SQL, small_data
    )
    assert_matches_sql(
        lake.table("order_type_dim").read(),
        warehouse.ORDER_TYPE_DIMENSION_SQL,
        small_data,
    )


def test_maintenance_sql_backfill_and_publish_commands(
    spark, lake, run, tmp_path, capsys
):
    lake.table("sales").replace(
        spark.range(6).selectExpr("id % 2 AS division", "id % 4 AS line")
    )
    for command in (
        "dedupe sales --keys line",
        "repair-layout sales --partition-by division",
        "compact sales",
    ):
        assert run(command) == 0
    assert capsys.readouterr().out.count("/data/tierlake_write=") == 2
    assert run("sql 'SELECT 1000 + sum(line) FROM sales'") == 0
    assert "1006" in capsys.readouterr().out

    target_lake = Lakehouse(spark, f"{tmp_path}/other")
    assert (
        run(f"backfill sales --to {target_lake.root} --key division --already-loaded 0")
        == 0
    )
    assert rows_of(target_lake.table("sales").read()) == Counter([(1, 1), (1, 3)])
    assert run(f"publish sales feed --broker-folder {target_lake.root}") == 0
    assert FolderBroker(target_lake).records("feed").count() == 4


def test_semantic_fails_on_invalid_key_or_no_sources_but_tolerates_one_missing_source(
    spark, lake, run
):
    control_rows = [
        make_control_row(
            1, "items", "item_code", source_layer="Curated", target_table="item_dim"
        )
    ]
    control_rows += [
        make_control_row(
            2, "vans", "id", source_layer="Curated", target_table="van_dim"
        )
    ]
    lake.table("load_control").replace(
        make_extract(spark, "load_control", control_rows)
    )
    assert run("semantic") == 1
    lake.table("vans").replace(spark.range(1).selectExpr("id", "true AS is_current"))
    assert run("semantic") == 0
    lake.table("items").replace(spark.range(1))
    assert run("semantic") == 1


def test_skew_study_and_query_commands_print_results(
    spark, lake, run, small_data, capsys
):
    lake.table("numbers").replace(spark.range(5))
    assert run("skew-study numbers numbers --key id --salts 2") == 0
    assert (
        main(["query", "broker.partition_end_offsets", "--extracts", small_data], spark)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "salted" in stdout and "heartbeat" in stdout


def test_probe_and_consume_commands(spark, lake, run, small_data):
    assert main(["probe", "numbers", "--broker-folder", lake.root], spark) == 0
    assert FolderBroker(lake).records("numbers").count() == 100
    assert (
        run(
            f"consume monitor weather heartbeat --archive {small_data} --prefix command_"
        )
        == 0
    )
    consumed_df = StreamStore(spark, lake.root, "command_").read(
        get_consumer_group_table("monitor")
    )
    assert_matches_sql(consumed_df, broker.CONSUMED_MESSAGES_SQL, small_data)


def test_weather_stream_resumes_from_checkpoint(spark, lake, run, small_data):
    for _ in range(2):
        assert run(f"weather payload-fields --archive {small_data}") == 0
    totals_df = StreamStore(spark, lake.root).stored(PAYLOAD_FIELDS).read()
    assert_matches_sql(totals_df, weather.PAYLOAD_FIELDS_SQL, small_data)


def test_sample_control_table_loads_extracts_into_semantic_catalog_tables(
    spark, lake, run, small_data
):
    assert run(f"import load_control --extracts {small_data}") == 0
    control_table = lake.table("load_control")
    valid_rows_filter = "primary_key NOT ILIKE '%code%' AND (topic = 'core' OR source_layer = 'Curated')"
    control_table.replace(
        control_table.read().filter(
            f"source_table IN ('invoice_detail', 'date_dim', 'entity_dim') AND {valid_rows_filter}"
        )
    )
    assert run(f"raw --topic core --environment test --extracts {small_data}") == 0
    assert (
        run("curated --topic core --environment test --free-storage --namespace sample")
        == 0
    )
    assert run("semantic --environment test --namespace sample") == 0

    for row in (
        control_table.read().filter("is_enabled AND source_layer = 'Curated'").collect()
    ):
        assert not spark.table(f"sample.{row.target_table}").isEmpty()
    (invoice_table,) = spark.catalog.listTables("sample", "*invoice_detail_curated")
    columns = "div_sid, invc_num, dt_sid, seq_num, ship_qty, sales_amt, line_note"
    current_df = spark.sql(
        f"SELECT {columns} FROM sample.{invoice_table.name} WHERE is_current"
    )
    assert_matches_sql(
        current_df,
        f"SELECT {columns} FROM ({curated.INVOICE_VERSIONS_SQL}) WHERE is_current",
        small_data,
    )


def test_chain_reports_totals_and_rerun_retries_only_failed_loads(
    spark, lake, run, tmp_path, capsys
):
    control_rows = [
        make_control_row(1, "vans", "id"),
        make_control_row(2, "yards", "id"),
    ]
    control_rows += [
        make_control_row(
            3, "yards", "id", source_layer="Curated", target_table="yard_dim"
        )
    ]
    lake.table("load_control").replace(
        make_extract(spark, "load_control", control_rows)
    )
    versions = []
    for name, exit_code in (("vans", 1), ("yards", 0)):
        spark.range(37).selectExpr("id", "true AS is_current").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
        assert (
            run(
                f"chain --topic core --extracts {tmp_path} --run-time 2024-03-10 --table-format orc"
            )
            == exit_code
        )
        versions.append(
            [lake.table(f"shop_vans_{layer}").version for layer in ("raw", "curated")]
        )
    assert versions[0] == versions[1] and "37" in capsys.readouterr().out
    assert (
        lake.table("yard_dim").file_format,
        lake.table("yard_dim").read().count(),
    ) == ("orc", 37)


def test_stores_consumer_lag_and_restates_gold_table(spark, lake, run, small_data):
    assert (
        run(f"lag monitor weather heartbeat --extracts {small_data} --minutes 1440")
        == 0
    )
    assert (
        run(f"weather medallion --archive {small_data} --prefix restated_")
        == run("restate --prefix unseen_")
        == 0
    )
    store = StreamStore(spark, lake.root)
    assert not store.stored(get_lag_table("monitor")).read().isEmpty()
    gold_df = store.stored(RESTATED_GOLD).read().drop("readings", "window_day")
    assert_matches_sql(gold_df, weather.WINDOW_AVERAGES_SQL, small_data)
