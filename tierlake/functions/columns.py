"""Helpers for building column expressions and parsing user-supplied key column lists."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    transform,
    try_divide,
)

ColumnOrName = Column | str

# monotonically_increasing_id() stores the zero-based row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return reduce(and_, map(isnotnull, col_names))


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so it can be safely negated."""
    return coalesce(condition, lit(False))


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace nulls with zero."""
    return coalesce(col, lit(0))


def row_mean(cols: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    total = sum((null_to_zero(col) for col in cols), lit(0.0))
    return try_divide(total, sum(col.isNotNull().cast("int") for col in cols))


def evaluate_once(col: ColumnOrName) -> Column:
    """Wrap an expensive expression in a generator so downstream steps reuse the resulting column.

    Predicate pushdown inlines a plain expression into every pushed filter, so Spark may parse the same
    string many times. Generator output is never inlined.
    """
    return explode(array(col))


def bind_once(col: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``col``, evaluating ``col`` once no matter how often ``func`` references it."""
    return transform(array(col), lambda x: func(x))[0]


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % _IDS_PER_PARTITION


def resolve_keys(key_list: str, columns: Sequence[str]) -> list[str]:
    """Resolve a comma-separated key list to column names, ignoring spaces and case."""
    columns_by_lower_name = {column.lower(): column for column in columns}
    requested_keys = list(dict.fromkeys(key_list.replace(" ", "").lower().split(",")))
    missing_keys = [
        name for name in requested_keys if name not in columns_by_lower_name
    ]
    if missing_keys:
        raise ValueError(f"key columns {missing_keys} are not among {list(columns)}")
    return [columns_by_lower_name[name] for name in requested_keys]
