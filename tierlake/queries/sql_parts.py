"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

from __future__ import annotations

from tierlake.sources.schemas import HISTORY_FIELD_TYPES

INVOICE_KEY_LIST = "div_sid, invc_num, dt_sid, seq_num"
INVOICE_VALUES = (
    "item_sid, cust_sid, order_typ_sid, ship_qty, sales_amt, cost_amt, line_note"
)
ITEM_VALUES = "item_num, div_part, item_desc, dept_code, list_price, created_dt, storage_class, start_dt, end_dt, is_current"


def newest(table: str) -> str:
    """Build a subquery that selects the rows of a table's latest load."""
    return f"(SELECT * FROM {table} WHERE last_loaded_ts = (SELECT max(last_loaded_ts) FROM {table}))"


def oldest(table: str) -> str:
    """Build a subquery that selects the rows of a table's earliest load."""
    return f"(SELECT * FROM {table} WHERE last_loaded_ts = (SELECT min(last_loaded_ts) FROM {table}))"


def not_null_sql(columns: str) -> str:
    """Build a predicate that requires all of the comma-separated columns to be non-null."""
    return " AND ".join(
        f"{column.strip()} IS NOT NULL" for column in columns.split(",")
    )


def max_row_per_key_sql(relation: str, keys: str, order: str) -> str:
    """Build a subquery that keeps the top row per key, sorted by the ``order`` columns descending, nulls last."""
    order_by = ", ".join(
        f"{column.strip()} DESC NULLS LAST" for column in order.split(",")
    )
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def date_key_sql(date_expr: str) -> str:
    """Build an expression that converts a date to an integer yyyymmdd key."""
    return f"CAST(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}) AS INTEGER)"


def ordinal_date_key_sql(ordinal: str, default: int, first_day: int = 1) -> str:
    """Build an expression that converts a yyyyddd ordinal date to a date key.

    Days past year end roll over. Dates outside the calendar range (1997-2049) map to ``default``.
    """
    date_expr = f"try(make_date({ordinal} // 1000, 1, 1) + CAST({ordinal} % 1000 - {first_day} AS INTEGER))"
    return f"CASE WHEN year({date_expr}) BETWEEN 1997 AND 2049 THEN {date_key_sql(date_expr)} ELSE {default} END"


def strict_ordinal_date_sql(ordinal: str) -> str:
    """Build an expression that parses a yyyyddd ordinal date, returning null if the date does not exist."""
    year = f"({ordinal} // 1000)"
    days_in_year = f"CASE WHEN {year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0) THEN 366 ELSE 365 END"
    return f"""CASE WHEN {year} BETWEEN 1 AND 9999 AND {ordinal} % 1000 BETWEEN 1 AND {days_in_year}
                    THEN make_date({year}, 1, 1) + CAST({ordinal} % 1000 - 1 AS INTEGER) END"""


def strict_cast_sql(text_expr: str, type_name: str) -> str:
    """Build an expression that trims and casts a mainframe text field, returning null if it is blank or malformed."""
    trimmed = f"nullif(trim({text_expr}, ' '), '')"
    if type_name == "string":
        return trimmed
    pattern = (
        r"[+-]?[0-9]+(\.[0-9]+)?" if type_name.startswith("decimal") else "[+-]?[0-9]+"
    )
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {type_name}) END"


def incremental_versions_sql(
    source: str, keys: str, value_columns: str, order: str
) -> str:
    """Build a subquery of SCD2 versions from incremental loads, keeping the top row by ``order`` per key and load."""
    deduplicated = max_row_per_key_sql(
        f"{source} WHERE {not_null_sql(keys)}", f"{keys}, last_loaded_ts", order
    )
    window = f"OVER (PARTITION BY {keys} ORDER BY last_loaded_ts)"
    return f"""(
        SELECT {keys}, {value_columns}, last_loaded_ts AS effective_start_date,
               lead(last_loaded_ts) {window} AS effective_end_date, effective_end_date IS NULL AS is_current
        FROM (SELECT * FROM {deduplicated} QUALIFY lag(row({value_columns})) {window} IS DISTINCT FROM row({value_columns})))"""


TYPED_HISTORY = f"""(
    SELECT record_sid, {", ".join(f"{strict_cast_sql(name, type_name)} AS {name}" for name, type_name in HISTORY_FIELD_TYPES.items())},
           last_loaded_ts
    FROM item_history)"""

INVOICES_WITH_DATE_KEYS = f"""(
    SELECT i.* REPLACE ({date_key_sql("d.dt")} AS dt_sid)
    FROM invoice_detail i JOIN date_dim d ON d.dt_sid = i.dt_sid AND d.is_current)"""

REKEYED_DATE_DIM = f"(SELECT d.* REPLACE ({date_key_sql('dt')} AS dt_sid), d.dt_sid AS old_dt_sid FROM date_dim d)"

LATEST_LINES = max_row_per_key_sql(
    f"invoice_detail WHERE {not_null_sql(INVOICE_KEY_LIST)}",
    INVOICE_KEY_LIST,
    f"last_loaded_ts, {INVOICE_VALUES}",
)

INVOICE_VERSIONS = incremental_versions_sql(
    INVOICES_WITH_DATE_KEYS,
    "invc_num, div_sid, dt_sid, seq_num",
    INVOICE_VALUES,
    order=INVOICE_VALUES,
)

CURRENT_DAYS = "(SELECT dt_sid, max(dt) AS dt FROM date_dim WHERE is_current AND dt IS NOT NULL GROUP BY dt_sid)"
