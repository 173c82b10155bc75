"""Weekly item history from the mainframe: type casting, item key lookup and demand smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, trim, trunc, when

from tierlake.functions.columns import evaluate_once, null_to_zero
from tierlake.functions.dates import (
    date_key,
    date_key_text,
    in_calendar,
    ordinal_date,
    parse_ordinal_number,
)
from tierlake.functions.mainframe import Picture, decode_packed_decimal
from tierlake.operators.casting import cast_by_mapping
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import KeyBloomFilter, broadcast_if_small, lookup_join
from tierlake.operators.loads import LOAD_TIME
from tierlake.operators.series import exponential_smoothing
from tierlake.sources.mapping import fields_from_types
from tierlake.sources.schemas import HISTORY_FIELD_TYPES, HISTORY_KEY

HISTORY_FIELDS = fields_from_types(HISTORY_FIELD_TYPES)
HISTORY_MEASURES = [
    name
    for name in HISTORY_FIELD_TYPES
    if name not in (*HISTORY_KEY, "history_cost_comp3")
]
UNIT_COST_PICTURE = Picture.of("PIC S9(7)V99 COMP-3")
HISTORY_WEEK = "history_week"

_DATE = "history_date_yyddd"
_ITEM = ["history_item_number", "history_div"]


def cast_history(history: DataFrame) -> DataFrame:
    """Trim each raw history field and cast it to its mapped type."""
    return cast_by_mapping(history, HISTORY_FIELDS)


def with_history_week(history: DataFrame) -> DataFrame:
    """Add the partition column: the calendar key of the Monday of each record's week, or 0 for invalid dates."""
    record_date = ordinal_date(col(_DATE).try_cast("int"))
    return history.withColumn(
        HISTORY_WEEK,
        null_to_zero(
            when(in_calendar(record_date), date_key(trunc(record_date, "week")))
        ),
    )


def with_unit_cost(history: DataFrame) -> DataFrame:
    """Add ``unit_cost`` by decoding the packed decimal cost field, which arrives as a padded hex string."""
    return history.withColumn(
        "unit_cost",
        decode_packed_decimal(trim("history_cost_comp3"), UNIT_COST_PICTURE),
    )


def _with_calendar_date_text(history: DataFrame) -> DataFrame:
    parsed = history.withColumn(
        "_ordinal", evaluate_once(parse_ordinal_number(_DATE))
    ).drop(_DATE)
    return parsed.withColumn(_DATE, date_key_text(ordinal_date("_ordinal"))).drop(
        "_ordinal"
    )


def weekly_fact(history: DataFrame) -> DataFrame:
    """Format history for warehouse staging: rename the key and move the date last, as a yyyymmdd string or null."""
    return _with_calendar_date_text(history).withColumnRenamed(
        "record_sid", "history_item_sid"
    )


def get_current_divisions(codes: DataFrame) -> DataFrame:
    """Return the distinct pairs of code (as ``history_div``) and number for current divisions."""
    divisions = codes.filter("is_current AND cls_typ = 'DIV'").select(
        col("cls_id").alias("history_div"), "div_part"
    )
    return broadcast_if_small(divisions.distinct())


def item_keys(divisions: DataFrame, items: DataFrame) -> DataFrame:
    """Return the maximum current ``item_sid`` and an ``is_ambiguous`` flag per division code and item number.

    Joining the two dimensions first means that the much larger history table needs only one join.
    """
    sid_ranges = (
        items.filter("is_current")
        .groupBy("item_num", "div_part")
        .agg(
            F.min("item_sid").alias("least_sid"),
            F.max("item_sid").alias("greatest_sid"),
        )
    )
    max_sid = F.max("greatest_sid")
    return (
        lookup_join(sid_ranges, divisions, ["div_part"], "inner")
        .groupBy(col("item_num").alias("history_item_number"), "history_div")
        .agg(
            max_sid.alias("item_sid"),
            (F.min("least_sid") < max_sid).alias("is_ambiguous"),
        )
    )


def look_up_items(history: DataFrame, codes: DataFrame, items: DataFrame) -> DataFrame:
    """Look up each raw record's ``item_sid``, with a ``lookup_status`` explaining missing or ambiguous matches."""
    divisions = get_current_divisions(codes)
    known_codes = divisions.select(
        "history_div", lit(True).alias("has_division")
    ).distinct()
    records = cast_history(history.select("record_sid", LOAD_TIME, *_ITEM))
    joined = lookup_join(
        lookup_join(records, known_codes, ["history_div"]),
        item_keys(divisions, items),
        _ITEM,
    )
    status = (
        when(isnull("has_division"), "no_division")
        .when(isnull("history_item_number"), "bad_number")
        .when(isnull("item_sid"), "no_item")
        .when(col("is_ambiguous"), "ambiguous")
        .otherwise("found")
    )
    return joined.select(
        "record_sid", LOAD_TIME, "item_sid", status.alias("lookup_status")
    )


def build_keyed_history(history: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Cast raw history, parse its dates and add ``history_item_sid`` from the ``item_keys`` lookup.

    Records without an item key, a record type or a valid date are dropped.
    """
    fields = [field for field in HISTORY_FIELDS if field.name != _DATE]
    typed = cast_by_mapping(_with_calendar_date_text(history), fields).dropna(
        subset=["history_record_type", _DATE]
    )
    return lookup_join(
        typed,
        item_lookup.select(*_ITEM, col("item_sid").alias("history_item_sid")),
        _ITEM,
        "inner",
    )


def moved_keys(previous_lookup: DataFrame, current_lookup: DataFrame) -> DataFrame:
    """Return the current ``item_keys`` rows whose ``item_sid`` gained or lost a (division code, item number) pair."""
    mapping_counts = (
        previous_lookup.unionByName(current_lookup).groupBy(*_ITEM, "item_sid").count()
    )
    return current_lookup.join(
        mapping_counts.filter("count = 1").select("item_sid"), "item_sid", "left_semi"
    )


def prefilter_by_item_keys(history: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Bloom-filter raw records by ``item_lookup``, parsing only their item fields. False positives may remain."""
    records = cast_history(history.select(*_ITEM, struct("*").alias("_raw")))
    typed_keys = item_lookup.withColumns(
        {name: col(name).try_cast(records.schema[name].dataType) for name in _ITEM}
    )
    return KeyBloomFilter(typed_keys, _ITEM).split(records)[0].select("_raw.*")


def smooth_demand(history: DataFrame, weight: float = 0.25) -> DataFrame:
    """Return the latest ``movement`` per item and week, with its exponentially ``smoothed`` level and ``forecast``."""
    weekly_records = (
        cast_history(
            history.select(
                "record_sid", LOAD_TIME, *HISTORY_KEY, "history_movement_qty"
            )
        )
        .filter(
            "history_record_type = 'W' AND history_div IS NOT NULL AND history_item_number IS NOT NULL"
        )
        .withColumn("_ordinal", evaluate_once(_DATE))
        .withColumn("week_end", ordinal_date("_ordinal"))
        .filter(in_calendar("week_end"))
        .select(
            *_ITEM,
            "week_end",
            LOAD_TIME,
            "record_sid",
            col("history_movement_qty").alias("movement"),
        )
    )
    latest_records = deduplicate_by_key(
        weekly_records, [*_ITEM, "week_end"], [LOAD_TIME, "record_sid"]
    ).dropna(subset="movement")
    smoothed = exponential_smoothing(
        latest_records, _ITEM, "week_end", "movement", weight
    )
    return smoothed.select(
        "history_div",
        "history_item_number",
        "week_end",
        "movement",
        "smoothed",
        "forecast",
    )
