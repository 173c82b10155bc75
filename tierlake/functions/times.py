"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Spark's casts, ``date_trunc`` and ``timestampdiff`` all interpret a TIMESTAMP_NTZ in the session time
zone, which shifts values that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    current_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_timestamp_ntz,
    unix_micros,
)

from tierlake.functions.columns import ColumnOrName, as_column

RUN_TIME_ZONE = "America/Chicago"

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal; ``F.lit`` would interpret it in the system time zone."""
    return to_timestamp_ntz(lit(value.isoformat()))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00."""
    return call_function(
        "div", as_column(timestamp) - timestamp_ntz_literal(_EPOCH), lit(_MICROSECOND)
    )


def _from_epoch_micros(micros: Column) -> Column:
    return timestamp_ntz_literal(_EPOCH) + lit(_MICROSECOND) * micros


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a TIMESTAMP_NTZ down to the start of its epoch-aligned interval."""
    micros = epoch_micros(timestamp)
    return _from_epoch_micros(micros - pmod(micros, lit(interval // _MICROSECOND)))


def utc_ntz_to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to an instant (TIMESTAMP_LTZ), as required for watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def instant_to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant (TIMESTAMP_LTZ) to a UTC TIMESTAMP_NTZ."""
    return _from_epoch_micros(unix_micros(instant))


def run_hour(utc_timestamp: ColumnOrName, time_zone: str = RUN_TIME_ZONE) -> Column:
    """Return the load timestamp: a UTC TIMESTAMP_NTZ converted to ``time_zone`` and rounded to the nearest hour."""
    local_timestamp = convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)
    return floor_time(local_timestamp + timedelta(minutes=30), timedelta(hours=1))


def current_run_hour(spark: SparkSession, time_zone: str = RUN_TIME_ZONE) -> datetime:
    """Return the ``run_hour`` for a load starting now."""
    return (
        spark.range(1)
        .select(run_hour(instant_to_utc_ntz(current_timestamp()), time_zone))
        .first()[0]
    )
