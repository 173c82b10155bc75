"""Queries on the weekly item history from the mainframe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.casting import WAREHOUSE_TYPES, build_cast_report
from tierlake.operators.loads import LOAD_TIME
from tierlake.plans.history import (
    HISTORY_MEASURES,
    look_up_items,
    smooth_demand,
    cast_history,
    with_unit_cost,
)
from tierlake.plans.warehouse import stage_history
from tierlake.queries.sql_parts import (
    TYPED_HISTORY,
    strict_ordinal_date_sql,
    max_row_per_key_sql,
    not_null_sql,
    newest,
    strict_cast_sql,
)
from tierlake.queries.workspace import (
    create_lakehouse,
    read_latest_codes_and_items,
    build_semantic_fact,
    read,
)
from tierlake.sources.mapping import extract_control_mapping
from tierlake.sources.schemas import HISTORY_FIELD_TYPES
from tierlake.sources.small_lists import collect_bounded


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "item_history")


def mapping_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the history's string fields to their mapped types, in mapping order. Invalid values become null."""
    return cast_history(_read_history(spark, data_dir))


TYPED_HISTORY_SQL = f"SELECT * FROM {TYPED_HISTORY}"


def mapping_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would fail to cast for each history field and type mapped in the control table."""
    mapping = extract_control_mapping(
        read(spark, data_dir, "load_control").filter("source_table = 'item_history'")
    )
    casts = set(
        collect_bounded(
            mapping.select("vsam_field_name", "spark_data_type").dropna(),
            "mapped fields",
        )
    )
    return build_cast_report(
        _read_history(spark, data_dir).select(*HISTORY_FIELD_TYPES), sorted(casts)
    )


_CASTABLE_CASES = " ".join(
    f"WHEN '{type_name}' THEN {strict_cast_sql('text', type_name)} IS NOT NULL"
    for type_name in WAREHOUSE_TYPES
)
CAST_LOSSES_SQL = f"""
    WITH fields AS (
        SELECT DISTINCT vsam_field_name, spark_data_type,
               CASE WHEN vsam_field_name NOT IN {tuple(HISTORY_FIELD_TYPES)} THEN 'absent'
                    WHEN spark_data_type NOT IN {WAREHOUSE_TYPES} THEN 'unsupported' ELSE 'checked' END AS field_status
        FROM (SELECT unnest(field_mapping, recursive := true) FROM load_control WHERE source_table = 'item_history')
        WHERE vsam_field_name IS NOT NULL AND spark_data_type IS NOT NULL),
    cells AS (FROM item_history UNPIVOT INCLUDE NULLS (text FOR name IN ({", ".join(HISTORY_FIELD_TYPES)}))),
    counted AS (
        SELECT fields.*, count(name) AS size, count({strict_cast_sql("text", "string")}) AS filled,
               count(*) FILTER (WHERE CASE spark_data_type {_CASTABLE_CASES} END) AS good
        FROM fields LEFT JOIN cells ON name = vsam_field_name GROUP BY ALL)
    SELECT vsam_field_name, spark_data_type, field_status,
           CASE WHEN field_status = 'checked' THEN size - filled END AS blank_values,
           CASE WHEN field_status = 'checked' THEN good END AS good_values,
           CASE WHEN field_status = 'checked' THEN filled - good END AS bad_values
    FROM counted"""


def packed_decimal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each history record's unit cost from packed decimal (COMP-3)."""
    return with_unit_cost(
        _read_history(spark, data_dir).select(
            "record_sid", LOAD_TIME, "history_cost_comp3"
        )
    )


UNIT_COSTS_SQL = """
    SELECT record_sid, last_loaded_ts, history_cost_comp3,
           CASE WHEN regexp_full_match(packed, '[0-9]{9}[A-Fa-f]')
                THEN (packed[:9]::BIGINT * if(upper(packed[10]) IN ('B', 'D'), -0.01, 0.01))::DECIMAL(9,2)
           END AS unit_cost
    FROM (SELECT *, trim(history_cost_comp3, ' ') AS packed FROM item_history)"""


def history_weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly history fact table with its key renamed and its ordinal date formatted as ``yyyyMMdd``."""
    return build_semantic_fact(spark, data_dir, "history_weekly_fact")


_ORDINAL = "(CASE WHEN regexp_full_match(history_date_yyddd, ' *[0-9]{7} *') THEN history_date_yyddd::INTEGER END)"
_DATE_TEXT = f"replace(({strict_ordinal_date_sql(_ORDINAL)})::VARCHAR, '-', '')"
WEEKLY_HISTORY_FACT_SQL = f"""
    SELECT record_sid AS history_item_sid, * EXCLUDE (record_sid, history_date_yyddd),
           {_DATE_TEXT} AS history_date_yyddd
    FROM item_history"""


def history_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each history record's item key via the division and item dimensions, and report the lookup status."""
    return look_up_items(
        _read_history(spark, data_dir), *read_latest_codes_and_items(spark, data_dir)
    )


_DIVISIONS = (
    f"(SELECT * FROM {newest('entity_dim')} WHERE is_current AND cls_typ = 'DIV')"
)
_ITEMS = f"(SELECT * FROM {newest('item_dim')} WHERE is_current)"
ITEM_LOOKUPS_SQL = f"""
    SELECT record_sid, h.last_loaded_ts, max(i.item_sid) AS item_sid,
           CASE WHEN count(d.entity_sid) = 0 THEN 'no_division' WHEN history_item_number IS NULL THEN 'bad_number'
                WHEN count(i.item_sid) = 0 THEN 'no_item' WHEN count(DISTINCT i.item_sid) > 1 THEN 'ambiguous'
                ELSE 'found' END AS lookup_status
    FROM (SELECT *, row_number() OVER () AS position FROM {TYPED_HISTORY}) h
    LEFT JOIN {_DIVISIONS} d ON d.cls_id = history_div
    LEFT JOIN {_ITEMS} i ON i.div_part = d.div_part AND i.item_num = history_item_number
    GROUP BY position, record_sid, h.last_loaded_ts, history_item_number"""


def history_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each history load into the warehouse fact table, keyed by item, record type and week."""
    fact = create_lakehouse(spark).table("item_history_fact")
    stage_history(
        fact,
        _read_history(spark, data_dir),
        *read_latest_codes_and_items(spark, data_dir),
    )
    return fact.read()


_FACT_KEY = "history_item_sid, history_record_type, history_date_yyddd"
_STAGED_HISTORY = f"""(
    SELECT history_item_sid, {strict_cast_sql("history_record_type", "string")} AS history_record_type,
           {_DATE_TEXT} AS history_date_yyddd,
           {", ".join(f"{strict_cast_sql(name, HISTORY_FIELD_TYPES[name])} AS {name}" for name in HISTORY_MEASURES)},
           record_sid, last_loaded_ts
    FROM item_history
    JOIN (SELECT cls_id, item_num, max(item_sid) AS history_item_sid
          FROM {_DIVISIONS} JOIN {_ITEMS} USING (div_part) GROUP BY ALL)
      ON cls_id = {strict_cast_sql("history_div", "string")} AND item_num = {strict_cast_sql("history_item_number", "bigint")})"""
LATEST_HISTORY_SQL = f"""
    SELECT * EXCLUDE (record_sid, last_loaded_ts)
    FROM {max_row_per_key_sql(f"{_STAGED_HISTORY} WHERE {not_null_sql(_FACT_KEY)}", _FACT_KEY, "last_loaded_ts, record_sid")}"""


def history_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each item's full weekly movement history to produce a purchasing baseline."""
    return smooth_demand(_read_history(spark, data_dir))


_ITEM_KEY = "history_div, history_item_number"
_WEEKS = f"""(SELECT *, {strict_ordinal_date_sql("history_date_yyddd")} AS week_end FROM {TYPED_HISTORY})
    WHERE history_record_type = 'W' AND {not_null_sql(_ITEM_KEY)} AND year(week_end) BETWEEN 1997 AND 2049"""
SMOOTHED_DEMAND_SQL = f"""
    WITH RECURSIVE weeks AS MATERIALIZED (
        SELECT {_ITEM_KEY}, week_end, history_movement_qty AS movement,
               row_number() OVER (PARTITION BY {_ITEM_KEY} ORDER BY week_end) AS step
        FROM {max_row_per_key_sql(_WEEKS, f"{_ITEM_KEY}, week_end", "last_loaded_ts, record_sid")}
        WHERE history_movement_qty IS NOT NULL),
    levels AS (
        SELECT *, movement::DOUBLE AS smoothed, NULL::DOUBLE AS forecast FROM weeks WHERE step = 1
        UNION ALL
        SELECT w.*, 0.25::DOUBLE * w.movement + 0.75::DOUBLE * l.smoothed, l.smoothed
        FROM levels l JOIN weeks w
          ON w.history_div = l.history_div AND w.history_item_number = l.history_item_number AND w.step = l.step + 1)
    SELECT * EXCLUDE (step) FROM levels"""
