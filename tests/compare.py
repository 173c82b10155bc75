"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tierlake.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per extract."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows_of(frame: DataFrame) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(_to_tuples(frame.toArrow()))


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run a query in DuckDB and return the rows as dicts keyed by column name."""
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()


def _is_close(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))

    def diff_rows(rows: Counter, others: Counter) -> list[tuple]:
        return sorted(
            (rows - others).elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    extra = diff_rows(actual_rows, expected_rows)
    missing = diff_rows(expected_rows, actual_rows)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def nulls_first_key(row: tuple) -> list[tuple]:
    """Return a sort key that compares rows column by column with nulls first, matching Spark's struct ordering."""
    return [(value is not None, value) for value in row]
