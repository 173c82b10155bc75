"""Test helpers for adding synthetic edge-case rows to the sample extracts and building small custom extracts."""

from __future__ import annotations

import random
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.sources.schemas import SCHEMAS
from tierlake.sources.small_lists import create_local_df

# Columns that are never null in the source systems.
NON_NULL_COLUMNS = {
    "hub_messages": {
        "sequence_number",
        "topic",
        "partition_id",
        "enqueued_time",
        "fetched_time",
    },
    "invoice_detail": {"last_loaded_ts"},
    "item_history": {"record_sid", "last_loaded_ts"},
    "item_dim": {"item_sid", "last_loaded_ts"},
    "entity_dim": {"entity_sid", "last_loaded_ts"},
    "date_dim": {"dt_sid", "last_loaded_ts"},
    "item_master": {"master_sid", "effective_start_date"},
    "item_allocation": {"allocation_sid", "effective_start_date"},
    "po_headers": {"po_header_sid", "effective_start_date"},
    "po_lines": {"po_line_sid", "effective_start_date"},
    "load_control": {"control_id"},
    "load_log": {"layer"},
}
# The first column is unique in UNIQUE_KEY_TABLES. In the other TABLES_WITH_ID, it repeats only in exact duplicates.
UNIQUE_KEY_TABLES = {"item_master", "item_allocation", "po_headers", "load_control"}
TABLES_WITH_ID = {"hub_messages", "item_history", "po_lines", *UNIQUE_KEY_TABLES}


def _generate_edge_case_rows(table_name: str, rows: list[dict]) -> list[dict]:
    """Generate duplicate keys with random nulls, exact duplicates, and enough copies of one row to cause data skew."""
    rng = random.Random(table_name)
    id_column = next(iter(rows[0]))
    unused_ids = count(10**12)

    def assign_new_id(row: dict) -> dict:
        return row | {id_column: next(unused_ids)}

    def inject_nulls(row: dict) -> dict:
        return row | {
            column: None
            for column in row
            if column not in NON_NULL_COLUMNS[table_name] and rng.random() < 0.1
        }

    null_variants = [inject_nulls(row) for row in rng.sample(rows, len(rows) // 5)]
    duplicates = rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
        2 * len(rows) // 3
    )
    return [
        *(
            map(assign_new_id, null_variants)
            if table_name in TABLES_WITH_ID
            else null_variants
        ),
        *(
            map(assign_new_id, duplicates)
            if table_name in UNIQUE_KEY_TABLES
            else duplicates
        ),
    ]


def write_edge_case_extracts(sample_dir: str, output_dir: Path) -> str:
    """Write each sample extract to ``output_dir`` with edge-case rows mixed in."""
    for name in SCHEMAS:
        sample = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        rows = sample.to_pylist()
        rows += _generate_edge_case_rows(name, rows)
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_extract(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named extract's schema. Columns missing from a row default to null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    assert all(row.keys() <= set(schema.names) for row in rows)
    return create_local_df(spark, [map(row.get, schema.names) for row in rows], schema)


def make_control_row(
    control_id: int,
    source_table: str | None,
    primary_key: str | None,
    **overrides: object,
) -> dict:
    """Build a control row. Defaults to an enabled full load in the core topic, with the target named after the source."""
    row = {
        "control_id": control_id,
        "source_table": source_table,
        "primary_key": primary_key,
        "load_type": "Full",
    }
    row |= {
        "is_enabled": True,
        "topic": "core",
        "source_layer": "OnPrem",
        "merge_flag": 0,
    }
    return row | {"target_schema": "shop", "target_table": source_table} | overrides
