"""Edge case tests for column functions."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, inline, lit, trim

from tests.compare import rows_of
from tierlake.functions import dates, times
from tierlake.functions.columns import resolve_keys
from tierlake.functions.json_values import json_type, parse_json_members, json_string
from tierlake.functions.mainframe import Picture, decode_packed_decimal
from tierlake.functions.text import try_cast_text, try_decode_utf8
from tierlake.plans.history import weekly_fact
from tierlake.sources.small_lists import create_local_df
from tierlake.streaming.readings import (
    LABEL_KEYS,
    READING_COLUMNS,
    validate_messages,
    parse_readings,
)


def evaluate(spark, column, type_name, inputs) -> dict:
    """Evaluate a column expression over ``x`` and map each input to its result."""
    results = (
        create_local_df(spark, [(value,) for value in inputs], f"x {type_name}")
        .select(column)
        .collect()
    )
    return {value: row[0] for value, row in zip(inputs, results, strict=True)}


def test_ordinal_date_key_rolls_over_and_falls_back_to_default(spark):
    expected = {
        2024001: 20240101,
        2024060: 20240229,
        2023366: 20240101,
        2024000: 20231231,
        1996367: 19970101,
    }
    expected |= {2049365: 20491231, 2050000: 20491231}
    expected |= dict.fromkeys(
        [None, 0, -2024001, 24083, 1996366, 2050001, 9999999, 2**31 - 1, -(2**31)], 7
    )
    assert evaluate(spark, dates.ordinal_date_key("x", 7), "int", expected) == expected


def test_ordinal_date_key_adds_one_day_when_day_late(spark):
    expected = {2024001: 20240102, 2024366: 20250101, 1996366: 19970101, 2049365: 7}
    assert (
        evaluate(spark, dates.ordinal_date_key("x", 7, day_late=True), "int", expected)
        == expected
    )


def test_ordinal_date_string_must_be_a_valid_date(spark):
    expected = {
        " 2024060 ": "20240229",
        "0001001": "00010101",
        "9999365": "99991231",
        "2000366": "20001231",
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2023366",
            "1900366",
            "2024000",
            "24083",
            "0000100",
            "+202406",
            "2024060\n",
        ]
    )
    history_df = create_local_df(
        spark, list(enumerate(expected)), "record_sid bigint, history_date_yyddd string"
    )
    assert [
        row.history_date_yyddd for row in weekly_fact(history_df).collect()
    ] == list(expected.values())


def test_date_keys_convert_to_dates(spark):
    expected = {20240229: date(2024, 2, 29), dates.UNKNOWN_DATE_KEY: None, None: None}
    assert evaluate(spark, dates.key_date("x"), "int", expected) == expected


def test_run_hour_rounds_to_nearest_local_hour(spark):
    expected = {
        datetime(2024, 3, 10, 7, 29, 59, 999999): datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 7, 45): datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 8, 0): datetime(2024, 3, 10, 3),
        datetime(2024, 3, 10, 5, 30): datetime(2024, 3, 10, 0),
        datetime(2024, 11, 3, 7, 10): datetime(2024, 11, 3, 1),
        None: None,
    }
    assert evaluate(spark, times.run_hour("x"), "timestamp_ntz", expected) == expected


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    expected = {
        datetime(2024, 3, 10, 2, 34, 0, 1): datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 55),
    }
    assert (
        evaluate(
            spark,
            times.floor_time("x", timedelta(minutes=5)),
            "timestamp_ntz",
            expected,
        )
        == expected
    )
    round_trip = times.instant_to_utc_ntz(times.utc_ntz_to_instant("x"))
    assert evaluate(spark, round_trip, "timestamp_ntz", expected) == {
        ts: ts for ts in expected
    }


@pytest.mark.parametrize(
    ("type_name", "good", "bad"),
    [
        ("string", {" a b ": "a b", "\tx": "\tx"}, []),
        (
            "int",
            {" +007 ": 7, "-2147483648": -(2**31), "0" * 50 + "1": 1},
            ["3.5", "12-", "1e3", "2147483648", "1\n", "١"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "-", "\t1"],
        ),
        (
            "decimal(9,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["1,204.50", ".5", "5.", "9999999.995"],
        ),
        ("date", {" 2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024"]),
    ],
)
def test_text_is_cast_strictly(spark, type_name, good, bad):
    expected = good | dict.fromkeys([*bad, None, "", "  "])
    assert (
        evaluate(spark, try_cast_text("x", type_name), "string", expected) == expected
    )


def test_unknown_type_name_raises(spark):
    with pytest.raises(ValueError, match="money"):
        try_cast_text("x", "money")


def test_decodes_packed_decimals(spark):
    expected = {
        "000001348C": Decimal("13.48"),
        " 000000250d ": Decimal("-2.50"),
        "000000000B": Decimal("0.00"),
    }
    expected |= {"999999999f": Decimal("9999999.99")}
    expected |= dict.fromkeys([None, "", "00001348C", "0000A1348C", "0000013481"])
    amount = decode_packed_decimal(trim("x"), Picture.of("PIC S9(7)V99 COMP-3"))
    assert evaluate(spark, amount, "string", expected) == expected


def test_resolve_keys_ignores_spaces_and_case():
    assert resolve_keys(" B , a,b", ["a", "b", "c"]) == ["b", "a"]
    with pytest.raises(ValueError, match="code"):
        resolve_keys("a, code", ["a"])


def generate_message_bodies() -> list[bytes | None]:
    """Generate synthetic message bodies, many of them deliberately malformed."""
    rng = random.Random(7)
    values = [
        "7",
        "-0",
        "20.0",
        '"7"',
        "true",
        "null",
        "2147483648",
        "-2147483648",
        "9" * 45,
        '""',
        '" N "',
        '"s"',
    ]
    values += [r'"a\"b\\"', r'"é\n"', '"é"', "[1, 2]", '{"z": 1, "temperature": "x"}']
    keys = [*READING_COLUMNS, "Temperature", "extra", "", r"humidity"]
    members = [f'"{key}" : {value}' for key in keys for value in values]
    objects = [
        "{" + " ,\n".join(rng.choices(members, k=rng.randrange(9))) + "}"
        for _ in range(400)
    ]
    valid_body = '{"temperature":1,"humidity":2,"windSpeed":3,"windDirection":"N","precipitation":4,"conditions":"Fog"}'
    edge_cases = [text[: rng.randrange(len(text))] for text in objects[:100]]
    edge_cases += [
        valid_body + suffix
        for suffix in ("", " \n", "x", "}", "]", ",1", valid_body, ',"a":1')
    ]
    edge_cases += [
        f"[{valid_body}]",
        "null",
        "42",
        '"x"',
        "{'temperature':1}",
        '{"temperature":NaN}',
        '{"temperature":01}',
    ]
    edge_cases += [
        '{"temperature":1,}',
        '{"conditions":"a\nb"}',
        r'{"temperature":1,"conditions":"\q"}',
        '{"extra":1e3}',
    ]
    edge_cases += [
        valid_body + suffix
        for suffix in (
            ',{"temperature":2}]',
            ",null]",
            ',{"end":0}]',
            r',{"\u0065nd":0}]',
        )
    ]
    edge_cases += [
        f'{{"a":"1e999","extra":[-1.5,{number}],{valid_body[1:]}'
        for number in ("9" * 1200, "0" * 20, "1.e999")
    ]
    edge_cases += [
        f'{{"extra":-{"9" * 1200},"other":1e999}}',
        "{1e999:1}",
        '{"conditions":"#1e999"}',
    ]
    non_text_bodies = [None, b"", b"\xfe\x81", b'{"temperature":1,"conditions":"\xff"}']
    return [*non_text_bodies, *(text.encode() for text in objects + edge_cases)]


def parse_in_python(body: bytes | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = (
            json.loads(body.decode(), parse_constant=reject_constant) if body else None
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def matches_field_type(key: str, value: object) -> bool:
    return (
        isinstance(value, str)
        if key in LABEL_KEYS
        else type(value) is int and -(2**31) <= value < 2**31
    )


@pytest.fixture(scope="module")
def messages(spark):
    df = create_local_df(
        spark, [(body,) for body in generate_message_bodies()], "body binary"
    )
    return df.withColumn("enqueued_time", lit(None).cast("timestamp_ntz"))


def test_parse_readings_matches_python_json_parser(messages):
    for row in parse_readings(messages, ["body"]).collect():
        parsed = parse_in_python(row.body) or {}
        for key, column_name in READING_COLUMNS.items():
            value = parsed.get(key)
            json_text = (
                json.dumps(value, separators=(",", ":"))
                if key in LABEL_KEYS and value is not None
                else None
            )
            assert row[column_name] == (
                value if matches_field_type(key, value) else json_text
            ), row.body


def test_labels_preserve_numbers_not_representable_as_double(spark):
    labels = [
        "1e999",
        "12345678901234567890.123",
        '[-1E-999,{"a":"#1","b":0.12345678901234567890}]',
    ]
    rows = [(f'{{"conditions": {label}}}'.encode(), None) for label in labels]
    readings_df = parse_readings(
        create_local_df(spark, rows, "body binary, enqueued_time timestamp_ntz")
    )
    assert [row.conditions for row in readings_df.collect()] == labels


def test_validation_errors_match_python_json_parser(messages):
    for row in validate_messages(messages).collect():
        parsed = parse_in_python(row.body)
        if parsed is None:
            errors = [("unreadable" if row.body else "empty", None)]
        else:
            present_keys = [
                key for key in READING_COLUMNS if parsed.get(key) is not None
            ]
            errors = [
                ("wrong_type", key)
                for key in present_keys
                if not matches_field_type(key, parsed[key])
            ]
            errors += [
                ("missing", key) for key in READING_COLUMNS if key not in present_keys
            ]
        assert (row.reason, row.bad_field) == (
            errors[0] if errors else (None, None)
        ), row.body


def test_json_member_types_match_python_json_parser(messages):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        int: "integer",
    }
    expected = Counter(
        (body, key, type_names.get(type(value), "fraction"))
        for body in generate_message_bodies()
        for key, value in (parse_in_python(body) or {}).items()
    )
    members_df = messages.select(
        "body", inline(parse_json_members(try_decode_utf8("body")))
    )
    assert (
        rows_of(
            members_df.select("body", json_string(col("key")), json_type(col("value")))
        )
        == expected
    )
