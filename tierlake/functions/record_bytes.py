"""Decode binary mainframe records into typed fields.

Spark has no EBCDIC support or efficient nibble access, so this step runs in Python. Decoding is
vectorized: each batch of records is a byte matrix, and each field is a slice of its columns.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tierlake.functions
from tierlake.functions.columns import ColumnOrName, quoted
from tierlake.functions.mainframe import Picture

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tierlake.functions)


def _code_points_to_strings(code_points: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(code_points, np.uint32)
        .view(f"U{code_points.shape[1]}")
        .ravel()
    )


def _decode_signed_digits(digits: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Convert each row's digit and sign nibbles to a string. Invalid nibbles produce non-numeric text."""
    prefix = np.select(
        [(signs == 0xB) | (signs == 0xD), signs > 9], [ord("-"), ord("0")], ord("?")
    )
    return _code_points_to_strings(np.column_stack([prefix, digits + ord("0")]))


def _decode_field(
    field_bytes: np.ndarray, picture: Picture, decoding_table: np.ndarray
) -> np.ndarray:
    """Decode a field's bytes to strings, without applying the implied decimal point of numeric fields."""
    if picture.encoding in ("text", "edited"):
        return _code_points_to_strings(decoding_table[field_bytes])
    if picture.encoding == "binary":
        return (
            field_bytes.copy()
            .view(f">{'i' if picture.signed else 'u'}{picture.width}")
            .ravel()
            .astype(str)
        )
    high, low = field_bytes >> 4, field_bytes & 0xF
    if picture.encoding == "zoned":
        return np.where(
            (high[:, :-1] == 0xF).all(axis=1),
            _decode_signed_digits(low, high[:, -1]),
            "",
        )
    nibbles = np.dstack([high, low]).reshape(len(field_bytes), 2 * picture.width)
    return _decode_signed_digits(nibbles[:, :-1], nibbles[:, -1])


def _null_unless_matches(text: pa.Array, pattern: str) -> pa.Array:
    return pc.if_else(pc.match_substring_regex(text, pattern), text, None)


def _to_castable_text(text: pa.Array, picture: Picture) -> pa.Array:
    """Normalize text for a safe cast to the picture's type. Blank, malformed or overflowing values become null."""
    if picture.encoding == "text":
        return _null_unless_matches(pc.utf8_trim(text, " "), "[^ ]")
    if picture.encoding == "edited":
        stripped = pc.replace_substring_regex(text, r"[$*, ]", "")
        number = pc.replace_substring_regex(
            stripped, r"^(?:\+([0-9.]+)|([0-9.]+)(?:\+|(-)))$", r"\3\1\2"
        )
        valid_pattern = rf"^-?0*[0-9]{{0,{picture.digits - picture.scale}}}(\.[0-9]{{0,{picture.scale}}})?$"
        return _null_unless_matches(
            _null_unless_matches(number, "[0-9]$"), valid_pattern
        )
    digits = _null_unless_matches(text, f"^-?0*[0-9]{{1,{picture.digits}}}$")
    return (
        pc.binary_join_element_wise(digits, f"E-{picture.scale}", "")
        if picture.scale
        else digits
    )


def decode_record_fields(
    record: ColumnOrName, fields: Mapping[str, tuple[int, Picture]], code_page: str
) -> Column:
    """Decode a record into a struct using each field's offset and picture. ``code_page`` is a Python codec name."""
    characters = bytes(range(256)).decode(code_page, "replace").replace("\0", " ")
    decoding_table = np.array([ord(character) for character in characters], np.uint32)
    width = max(start + picture.width for start, picture in fields.values())
    columns = [
        f"{quoted(name)} {picture.type_name}" for name, (_, picture) in fields.items()
    ]
    schema = StructType.fromDDL(", ".join(columns))
    arrow_types = to_arrow_schema(schema).types

    @arrow_udf(schema)
    def decode_batch(records: pa.Array) -> pa.Array:
        non_null = records.fill_null(b"")
        lengths = pc.binary_length(non_null).to_numpy()
        matrix = (
            non_null.to_numpy(zero_copy_only=False)
            .astype(f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        values = []
        for (start, picture), arrow_type in zip(
            fields.values(), arrow_types, strict=True
        ):
            end = start + picture.width
            text = pa.array(
                _decode_field(matrix[:, start:end], picture, decoding_table),
                mask=lengths < end,
            )
            values.append(_to_castable_text(text, picture).cast(arrow_type))
        return pa.StructArray.from_arrays(values, list(fields))

    return decode_batch(record)
