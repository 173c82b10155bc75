"""Strict JSON object parsing that preserves the JSON type of each value.

With a string schema, Spark's parser accepts any JSON type and cannot distinguish ``"7"`` from ``7``. With an
int schema, it keeps an earlier value when the last value of a duplicate key is invalid. To avoid both problems,
every JSON string is prefixed with a space before parsing, and every value is read as text. The resulting *marked*
value is a string if and only if it starts with a space; the functions below convert it to the requested type.
Numbers that the parser would round or reject are encoded as strings prefixed with ``#``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tierlake.functions.columns import bind_once
from tierlake.functions.text import null_unless_matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+")'
_INTEGER = "-?[0-9]+"

# Match numbers that may exceed the precision or exponent range of a double, and the tokens preceding them.
_LONG_NUMBER = r"[0-9.]{17}|[0-9][eE][+-]?[0-9]{3}"
_LONG_NUMBER_LOOKAHEAD = r"(?=-?(?:[0-9.]{17}|[0-9.]++[eE][+-]?[0-9]{3}))"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_OTHER_TOKENS = (
    rf'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER_LOOKAHEAD}){_NUMBER})*+'
)
_UP_TO_LONG_NUMBER = rf"\G({_OTHER_TOKENS})({_NUMBER})(?!\s*:)"

# Every marked key starts with a space, so the sentinel cannot collide with an input key.
_SENTINEL_KEY = "end"


def _add_type_markers(text: Column) -> Column:
    def quote_long_numbers(marked: Column) -> Column:
        quoted_numbers = regexp_replace(marked, _UP_TO_LONG_NUMBER, '$1"#$2"')
        return when(marked.rlike(_LONG_NUMBER), quoted_numbers).otherwise(marked)

    # Fast path for text without escapes: add a space after every quote. The parser ignores it after a closing quote.
    after_every_quote = replace(text, lit('"'), lit('" '))
    after_opening_quotes = regexp_replace(text, '"' + _REST_OF_STRING, '" $1')
    return bind_once(
        when(text.contains("\\"), after_opening_quotes).otherwise(after_every_quote),
        quote_long_numbers,
    )


def _parse_strict(text: Column, value_type: DataType) -> Column:
    """Parse exactly one JSON value, returning null if the text is malformed or has trailing content."""
    # from_json ignores trailing content. Wrap the value in an array followed by a sentinel to detect it.
    wrapped = concat(
        lit("["), bind_once(text, _add_type_markers), lit(f',{{"{_SENTINEL_KEY}":0}}]')
    )
    items = from_json(wrapped, ArrayType(value_type), _STRICT_JSON_OPTIONS)
    return bind_once(
        items,
        lambda parsed: when(get(parsed, 1)[_SENTINEL_KEY].isNotNull(), get(parsed, 0)),
    )


def parse_json_fields(text: Column, keys: Collection[str]) -> Column:
    """Parse ``keys`` into a struct of marked values, or null if the text is not exactly one JSON object."""

    def build_schema(prefix: str) -> StructType:
        return StructType([StructField(prefix + key, StringType()) for key in keys])

    parsed = _parse_strict(text, build_schema(" ").add(_SENTINEL_KEY, StringType()))
    return bind_once(parsed, lambda fields: fields.dropFields(_SENTINEL_KEY)).cast(
        build_schema("")
    )


def parse_json_members(text: Column) -> Column:
    """Return an array of marked ``key``/``value`` entries, or null if the text is not exactly one JSON object.

    Entries are deduplicated by key, keeping the last value.
    """

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        entries = map_entries(members)
        last_entries = F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            last_entries
        )

    return bind_once(
        _parse_strict(text, MapType(StringType(), StringType())), deduplicate_keys
    )


def json_int(marked: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return null_unless_matches(marked, _INTEGER).try_cast("int")


def json_string(marked: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(marked.startswith(" "), substr(marked, lit(2)))


def json_text(marked: Column) -> Column:
    """Return the contents of a JSON string, or compact JSON for any other type."""
    unmarked = regexp_replace(
        marked, '^#|(") ' + _REST_OF_STRING + '|"#([^"]*+)"', "$1$2$3"
    )
    return coalesce(json_string(marked), unmarked)


def json_type(marked: Column) -> Column:
    """Return the value's type: 'null', 'string', 'integer', 'fraction', 'boolean', 'array' or 'object'."""
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(" "), "string")
        .when(null_unless_matches(marked, f"#?{_INTEGER}").isNotNull(), "integer")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("fraction")
    )
