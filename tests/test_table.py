"""Tests for stored tables, extracts and the shared work directory."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import rows_of
from tierlake.plans.loading import create_or_evolve_table, repair_layout
from tierlake.session import scoped_settings, make_work_path
from tierlake.sources.extracts import ExtractReader
from tierlake.sources.small_lists import create_local_df
from tierlake.sources.table import TableNotFoundError

SCHEMA = "day int, amount int"
ROWS = [(1, 10), (1, 10), (2, 20), (None, 30)]


@pytest.fixture
def table(spark, lake):
    return lake.table("facts").replace(create_local_df(spark, ROWS, SCHEMA), ["day"])


def test_reopened_table_preserves_rows_schema_and_partitioning(lake, table):
    df, partition_by = lake.find("facts")
    assert (rows_of(df), df.dtypes, partition_by) == (
        Counter(ROWS),
        [("day", "int"), ("amount", "int")],
        ["day"],
    )
    assert lake.find("other") is None and lake.find(None) is None
    with pytest.raises(TableNotFoundError):
        lake.table("other").read()


def test_partition_rewrite_preserves_other_files_and_earlier_snapshots(spark, table):
    snapshot_df = table.read()
    table.rewrite(
        {("1",), (None,)},
        create_local_df(spark, [(1, 11), (3, 33)], SCHEMA),
        {"step": 1},
    )
    assert rows_of(table.read()) == Counter([(1, 11), (2, 20), (3, 33)])
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 1
    assert rows_of(snapshot_df) == Counter(ROWS)
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=1",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]
    assert table.notes == {"step": 1}


def test_failed_write_preserves_previous_version(lake, table):
    failing_df = table.read().selectExpr(
        "day", "if(amount = 20, raise_error('stopped'), amount) AS amount"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df, notes={"done": True})
    assert rows_of(lake.table("facts").read()) == Counter(ROWS)
    assert not lake.table("facts").notes


def test_rejects_conflicting_concurrent_write(lake, table):
    lake.table("facts").annotate({"writer": "first"})
    with pytest.raises(FileExistsError):
        table.annotate({"writer": "second"})
    assert lake.table("facts").notes == {"writer": "first"}


def test_schema_evolution_does_not_rewrite_files(spark, table):
    files_before = table.read().inputFiles()
    new_column_df = create_local_df(spark, [("x", 4)], "note string, day int")
    with pytest.raises(ValueError, match="note"):
        table.append(new_column_df)
    create_or_evolve_table(table, new_column_df.schema)
    assert table.read().inputFiles() == files_before
    table.append(new_column_df)
    assert rows_of(table.read()) == Counter(
        [*((*row, None) for row in ROWS), (4, None, "x")]
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(create_local_df(spark, [(1, 11)], SCHEMA))
    files_before = set(table.read().inputFiles())
    table.compact()
    files_after = set(table.read().inputFiles())
    version = table.version
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        3,
        2,
    )
    table.compact()
    assert (table.version, rows_of(table.read())) == (
        version,
        Counter([*ROWS, (1, 11)]),
    )


def test_table_can_be_dropped_and_recreated(spark, lake, table):
    table.annotate({"old": True})
    for _ in range(2):
        lake.table("facts").drop()
    assert lake.find("facts") is None and len(lake.table("facts").unused_folders()) == 1
    recreated_table = lake.table("facts").replace(
        create_local_df(spark, [("a",)], "code string")
    )
    assert (rows_of(recreated_table.read()), recreated_table.notes) == (
        Counter([("a",)]),
        {},
    )


def test_repair_layout_is_idempotent(table):
    assert repair_layout(table, ["amount"])
    version = table.version
    assert not repair_layout(table, ["amount"])
    assert (table.version, rows_of(table.read())) == (version, Counter(ROWS))


def test_reads_and_rewrites_partitions_with_edge_case_values(spark, lake):
    rows = [
        (code, date(1, 1, 1), 1)
        for code in ("007", "a/b=c", "50% *", "é ü+", "{x,y}", None)
    ]
    df = create_local_df(spark, rows, "code string, day date, n int")
    table = lake.table("odd").replace(df, ["code", "day"])
    assert rows_of(table.read(table.partitions_of(df))) == Counter(rows)
    table.rewrite(
        {("a/b=c", "0001-01-01")},
        create_local_df(spark, [("a/b=c", date(1, 1, 1), 2)], df.schema),
    )
    assert rows_of(table.read().filter("code = 'a/b=c'")) == Counter(
        [("a/b=c", date(1, 1, 1), 2)]
    )


def test_table_names_cannot_escape_lakehouse_root(lake):
    for name in ("..", "../other", "a/b", "*"):
        assert Path(lake.table(name).path).resolve().parent == Path(lake.root).resolve()


def test_tables_can_be_queried_by_name(spark, lake, table):
    assert lake.register_views() == ["facts"]
    assert spark.sql("SELECT sum(amount) FROM facts").first()[0] == 70


def test_missing_extract_raises_table_not_found(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        ExtractReader(spark, str(tmp_path)).read_as_delivered("deposit_refund")


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_work_path(spark, "job")
    second_path = make_work_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scoped_settings_restores_config_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        raise KeyError(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.getAll == original_conf


def test_catalog_table_returns_only_current_rows(spark, lake, outage):
    catalog_lake = replace(lake, namespace="published")
    edge_case_rows = [(code, 1) for code in ("a/b=c", "50% *", "it's \\", None)]
    table = catalog_lake.table("facts").replace(
        create_local_df(spark, edge_case_rows, "code string, amount int"), ["code"]
    )
    assert rows_of(spark.table("published.facts")) == Counter(edge_case_rows)
    table.replace(create_local_df(spark, ROWS, SCHEMA), ["day"])
    with outage("facts"):
        table.replace(spark.range(3))
    assert rows_of(spark.table("published.facts")) == Counter(ROWS)

    lake.table("facts").rewrite({("1",)}, create_local_df(spark, [(1, 11)], SCHEMA))
    catalog_lake.table("facts").convert("orc")
    assert rows_of(spark.newSession().table("published.facts")) == Counter(
        [(1, 11), *ROWS[2:]]
    )
    assert all(
        path.endswith(".orc") for path in spark.table("published.facts").inputFiles()
    )
    catalog_lake.table("facts").drop()
    assert not [
        entry
        for entry in spark.catalog.listTables("published")
        if not entry.isTemporary
    ]


def test_cleanup_deletes_only_superseded_folders_written_by_this_process(spark, table):
    other_writer_dir = Path(table.path, "data", "tierlake_write=wother")
    other_writer_dir.mkdir()
    table.rewrite({("1",)}, create_local_df(spark, [(1, 11)], SCHEMA))
    assert [Path(path).name for path in table.free_superseded()] == ["day=1"]
    assert table.unused_folders() == [str(other_writer_dir)]
    assert rows_of(table.read()) == Counter([(1, 11), *ROWS[2:]])


def test_resolves_latest_version_after_each_write(lake, table):
    for i in range(10):
        table.annotate({"number": i})
        assert lake.table("facts").notes == {"number": i}
