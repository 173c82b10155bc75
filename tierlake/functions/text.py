"""Strict parsing of text from external sources. Invalid values become null instead of raising an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, try_validate_utf8, when

from tierlake.functions.columns import ColumnOrName, as_column

# Accepted input format for each family of Spark types. Spark's casts are much more lenient
# (exponents, tabs, a bare decimal point) and would turn corrupt fields into plausible numbers.
_TYPE_PATTERNS = {
    r"tinyint|smallint|int|integer|bigint|long": r"[+-]?[0-9]+",
    r"decimal\(\d+, ?\d+\)|double": r"[+-]?[0-9]+(\.[0-9]+)?",
    r"date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def try_decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(content).cast("string"))


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def try_cast_text(text: ColumnOrName, type_name: str) -> Column:
    """Trim spaces and cast to ``type_name``. Blank, malformed or overflowing values become null."""
    trimmed = trim(text)
    if type_name == "string":
        return nullif(trimmed, lit(""))
    for type_pattern, value_pattern in _TYPE_PATTERNS.items():
        if re.fullmatch(type_pattern, type_name):
            return null_unless_matches(trimmed, value_pattern).try_cast(type_name)
    raise ValueError(f"unsupported field type {type_name!r}")
