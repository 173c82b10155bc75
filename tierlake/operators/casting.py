"""Convert mainframe text fields or binary records to typed columns using a field mapping."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tierlake.functions.record_bytes import decode_record_fields
from tierlake.functions.text import try_cast_text
from tierlake.sources.mapping import Field

# Data types the warehouse uses for mainframe fields.
WAREHOUSE_TYPES = ("string", "int", "bigint", "decimal(9,2)")

_REPORT_TYPE = """array<struct<vsam_field_name: string, spark_data_type: string, field_status: string,
                               blank_values: bigint, good_values: bigint, bad_values: bigint>>"""


def _sort_fields(fields: Iterable[Field]) -> list[Field]:
    return sorted(fields, key=lambda field: field.order)


def cast_by_mapping(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Cast and reorder the mapped text columns. Unmapped columns keep their values and positions.

    An invalid value becomes null without affecting other fields. Fields missing from ``df``, such as
    fillers, are skipped. If a field is mapped more than once, the first entry is used.
    """
    column_types: dict[str, str] = {}
    for field in _sort_fields(fields):
        if field.name in df.columns:
            column_types.setdefault(
                field.name, (field.type_name or "string").strip().lower()
            )
    casts = (
        try_cast_text(name, type_name).alias(name)
        for name, type_name in column_types.items()
    )
    return df.select(
        *[next(casts) if name in column_types else name for name in df.columns]
    )


def build_cast_report(
    df: DataFrame,
    casts: Iterable[tuple[str, str]],
    supported_types: Collection[str] = WAREHOUSE_TYPES,
) -> DataFrame:
    """Report ``field_status`` and blank, valid and invalid value counts per (field name, type) in a single pass."""

    def build_entry(name: str, type_name: str) -> Column:
        if name in df.columns and type_name in supported_types:
            non_blank_count, valid_count = (
                count(try_cast_text(name, dtype)) for dtype in ("string", type_name)
            )
            metrics = [
                "checked",
                count("*") - non_blank_count,
                valid_count,
                non_blank_count - valid_count,
            ]
        else:
            metrics = [
                "unsupported" if name in df.columns else "absent",
                None,
                None,
                None,
            ]
        return struct(*map(lit, [name, type_name, *metrics]))

    entries = array(*[build_entry(name, type_name) for name, type_name in casts]).cast(
        _REPORT_TYPE
    )
    return df.agg(entries.alias("lines")).select(inline("lines"))


def decode_records(
    df: DataFrame, record_col: str, fields: Sequence[Field], code_page: str = "cp037"
) -> DataFrame:
    """Replace a column of fixed-length binary records with its fields, typed by their COBOL PICTURE clauses.

    Fields are contiguous and in mapping order. Fillers occupy bytes but are not returned. A blank,
    malformed or truncated field becomes null without affecting the rest of the record.
    """
    layout, offset = {}, 0
    for field in _sort_fields(fields):
        if not field.name.lower().endswith("filler"):
            layout[field.name] = (offset, field.storage)
        offset += field.storage.width
    if not layout:
        return df.drop(record_col)
    decoded = df.withColumn(
        record_col, decode_record_fields(record_col, layout, code_page)
    )
    return decoded.withColumns({name: col(record_col)[name] for name in layout}).drop(
        record_col
    )
