"""Tests for field mappings, mapping-driven casts and binary mainframe record decoding."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.compare import rows_of
from tierlake.functions.mainframe import Picture
from tierlake.operators.casting import (
    cast_by_mapping,
    build_cast_report,
    decode_records,
)
from tierlake.sources.mapping import (
    Field,
    get_fields_by_file,
    read_mapping_csv,
    write_mapping_if_absent,
)
from tierlake.sources.small_lists import create_local_df

LAYOUT = [
    Field(name, order, picture, None)
    for order, (name, picture) in enumerate(
        {
            "label": "PIC X(6)",
            "filler": "PIC X(2)",
            "zoned": "PIC S9(3)V9",
            "packed": "PIC S9(3)V99 COMP-3",
            "halfword": "PIC S9(4) COMP",
            "edited": "PIC $$,$$9.99-",
        }.items()
    )
]


def record(label: str, numeric_hex: str, edited: str) -> bytes:
    return (
        f"{label:<6}??".encode("cp037")
        + bytes.fromhex(numeric_hex)
        + f"{edited:>10}".encode("cp037")
    )


@pytest.mark.parametrize(
    ("clause", "encoding", "width", "type_name"),
    [
        ("PIC X(10)", "text", 10, "string"),
        ("pic 9(13)", "zoned", 13, "bigint"),
        ("PIC S9(7).", "zoned", 7, "int"),
        ("PIC S9(7)V99 COMP-3", "packed", 5, "decimal(9,2)"),
        ("PICTURE IS S9(9) USAGE BINARY", "binary", 4, "int"),
        ("PIC -9(7).99", "edited", 11, "decimal(9,2)"),
        ('PIC $$,$$9.99 VALUE "0"', "edited", 9, "decimal(6,2)"),
    ],
)
def test_parses_picture_clauses(clause, encoding, width, type_name):
    picture = Picture.of(clause)
    assert (picture.encoding, picture.width, picture.type_name) == (
        encoding,
        width,
        type_name,
    )


@pytest.mark.parametrize(
    "clause", ["", "X(3)", "PIC X(3) COMP-3", "PIC 9(4) COMP-1", "PIC N(4)"]
)
def test_unsupported_picture_clause_raises(clause):
    with pytest.raises(ValueError, match="unsupported picture"):
        Picture.of(clause)


def test_decode_records_returns_typed_fields_and_nulls_only_corrupt_ones(spark):
    # Synthetic records; all but the first two are deliberately corrupted.
    valid_record = record("Café!", "F1F2F3D4 12345C FFFE", "$1,204.50-")
    expected = {
        valid_record: (
            "Café!",
            Decimal("-123.4"),
            Decimal("123.45"),
            -2,
            Decimal("-1204.50"),
        ),
        record(" a[b]", "F0F0F0C0 00001D 270F", "$0.05 "): (
            "a[b]",
            0,
            Decimal("-0.01"),
            9999,
            Decimal("0.05"),
        ),
        record("", "40404040 1A345C 0000", "1-2"): (None, None, None, 0, None),
        record("x", "F1F2F394 123456 7FFF", "1234567.89"): (
            "x",
            None,
            None,
            None,
            None,
        ),
        record("y", "F1C2F3C4 12345F D8F1", "-."): (
            "y",
            None,
            Decimal("123.45"),
            -9999,
            None,
        ),
        valid_record[:14]: ("Café!", Decimal("-123.4"), None, None, None),
        bytes(len(valid_record)): (None, None, None, 0, None),
        None: (None,) * 5,
    }
    decoded_df = decode_records(
        create_local_df(spark, enumerate(expected), "id int, record binary"),
        "record",
        LAYOUT[::-1],
    )
    assert decoded_df.columns == [
        "id",
        "label",
        "zoned",
        "packed",
        "halfword",
        "edited",
    ]
    assert [tuple(row)[1:] for row in decoded_df.collect()] == list(expected.values())


def test_decode_records_tolerates_random_bytes(spark):
    # Synthetic fuzz input, drawn from the bytes most likely to form valid numbers.
    rng = random.Random(3)
    alphabet = "0123456789+-.,$ ".encode("cp037") + bytes(
        [0x00, 0x1C, 0x99, 0xD5, 0xFF]
    )
    records = [
        (bytes(rng.choices(alphabet, k=rng.randrange(24, 30))),) for _ in range(5000)
    ]
    decoded = decode_records(
        create_local_df(spark, records, "record binary"), "record", LAYOUT
    ).toArrow()
    assert decoded.num_rows == len(records)
    assert all(column.null_count < len(records) for column in decoded.columns)


def test_field_without_picture_clause_raises(spark):
    with pytest.raises(ValueError, match="no picture"):
        decode_records(
            create_local_df(spark, [], "record binary"),
            "record",
            [Field("a", 1, None, "int")],
        )


def test_cast_by_mapping_applies_order_and_types_and_skips_missing_fields(spark):
    df = create_local_df(
        spark,
        [(1, " 2 ", " x ", "keep ")],
        "id int, `a b` string, c string, other string",
    )
    fields = [
        Field("a b", 5, None, "INT"),
        Field("filler", 2, None, "string"),
        Field("c", 1, None, None),
    ]
    typed_df = cast_by_mapping(df, fields)
    assert typed_df.columns == ["id", "c", "a b", "other"]
    assert rows_of(typed_df) == Counter([(1, "x", 2, "keep ")])


def test_cast_report_counts_each_value_once(spark):
    df = create_local_df(spark, [("1",), ("1",), (" ",), (None,), ("1.5",)], "a string")
    report_df = build_cast_report(
        df, [("a", "int"), ("a", "decimal(9,2)"), ("a", "money"), ("b", "money")]
    )
    assert rows_of(report_df) == Counter(
        [
            ("a", "int", "checked", 2, 2, 1),
            ("a", "decimal(9,2)", "checked", 2, 3, 0),
            ("a", "money", "unsupported", None, None, None),
            ("b", "money", "absent", None, None, None),
        ]
    )
    assert build_cast_report(df, [("b", "int")]).count() == 1


def test_mapping_csv_is_loaded_once_and_preserves_values(spark, lake, tmp_path):
    csv_path = tmp_path / "mapping.csv"
    header = (
        "vsam_file_name,vsam_field_name,col_order,cobol_data_type,spark_data_type\n"
    )
    csv_path.write_text(
        header + 'f, é ,2,"PIC 9,9 VALUE ""0""\nX",int\nf,a,1,"",\nf,,3,PIC X,string\n',
        encoding="utf-8",
    )
    assert write_mapping_if_absent(
        lake.table("mapping"), read_mapping_csv(spark, str(csv_path))
    )
    csv_path.write_text(header)
    assert not write_mapping_if_absent(
        lake.table("mapping"), read_mapping_csv(spark, str(csv_path))
    )
    mapping_df = lake.table("mapping").read()
    assert mapping_df.count() == 3
    assert get_fields_by_file(mapping_df, ["f"]) == {
        "f": [("a", 1, None, None), (" é ", 2, 'PIC 9,9 VALUE "0"\nX', "int")]
    }
