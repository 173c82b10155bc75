"""Convert the source system's sequential date keys to calendar keys (yyyymmdd)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierlake.functions.dates import date_key
from tierlake.operators.joins import broadcast_if_small


def with_calendar_keys(dates: DataFrame) -> DataFrame:
    """Replace the date dimension's ``dt_sid`` with a calendar key, keeping the source key as ``old_dt_sid``."""
    return dates.withColumns({"old_dt_sid": col("dt_sid"), "dt_sid": date_key("dt")})


def translate_date_keys(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace ``dt_sid`` with the calendar key of each matching current date row. Unmatched fact rows are dropped."""
    key_lookup = broadcast_if_small(
        dates.filter("is_current").select(
            "dt_sid", date_key("dt").alias("_calendar_key")
        )
    )
    return (
        fact.join(key_lookup, "dt_sid")
        .withColumn("dt_sid", col("_calendar_key"))
        .select(*fact.columns)
    )


def get_current_dates(dates: DataFrame) -> DataFrame:
    """Return the latest non-null date among each source key's current rows, as (dt_sid, dt)."""
    current_dates = (
        dates.filter("is_current AND dt IS NOT NULL")
        .groupBy("dt_sid")
        .agg(F.max("dt").alias("dt"))
    )
    return broadcast_if_small(current_dates)
