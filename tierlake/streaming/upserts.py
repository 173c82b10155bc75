"""Streaming upserts. The highest-ranked row per key is kept, so arrival order and duplicates do not matter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions.columns import all_not_null, null_to_zero
from tierlake.operators.dedupe import deduplicate_by_key
from tierlake.operators.joins import lookup_join
from tierlake.plans.calendar import get_current_dates
from tierlake.plans.loading import upsert_rows
from tierlake.plans.sales import get_latest_lines
from tierlake.sources.schemas import INVOICE_KEY
from tierlake.streaming.readings import (
    MESSAGE_KEY,
    READING_COLUMNS,
    filter_station_messages,
    parse_readings,
)
from tierlake.streaming.store import StreamStore, StreamTable

LATEST_READINGS = StreamTable("gold", "latest_readings")
INVOICE_LINES = StreamTable("silver", "invoice_lines")
DAILY_SALES = StreamTable("gold", "daily_sales")


def keep_latest_readings(store: StreamStore, messages: DataFrame) -> StreamingQuery:
    """Upsert each station's latest reading with any non-null value. Late-arriving older readings are ignored."""
    parsed_df = parse_readings(
        filter_station_messages(messages), ["publisher", *MESSAGE_KEY]
    )
    readings_df = parsed_df.dropna("all", subset=list(READING_COLUMNS.values()))
    table = store.stored(LATEST_READINGS).create_if_absent(readings_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(table.read())
        table.replace(
            deduplicate_by_key(
                combined_df, ["publisher"], ["reading_time", *MESSAGE_KEY]
            )
        )

    return store.each_batch(readings_df, LATEST_READINGS, upsert_batch)


def _aggregate_daily_sales(lines_df: DataFrame) -> DataFrame:
    sum_exprs = [
        null_to_zero(F.sum(name)).alias(name) for name in ("ship_qty", "sales_amt")
    ]
    return lines_df.groupBy("div_sid", "dt").agg(
        count("*").alias("line_count"), *sum_exprs
    )


def upsert_daily_sales(
    store: StreamStore, invoices_df: DataFrame, dates_df: DataFrame
) -> StreamingQuery:
    """Maintain sales per division and day from a stream of invoice lines, where corrections replace earlier lines.

    The latest version of each line is stored, partitioned by date. New lines are appended, and only partitions with
    corrections are rewritten. Totals are recomputed for each batch's dates, so replays after a restart are idempotent.
    """
    current_dates_df = get_current_dates(dates_df)

    def join_dates(df: DataFrame) -> DataFrame:
        return lookup_join(df, current_dates_df, ["dt_sid"], "inner")

    valid_df = invoices_df.filter(all_not_null(INVOICE_KEY)).drop("line_note")
    lines_table = store.stored(INVOICE_LINES).create_if_absent(
        join_dates(valid_df).schema, ["dt"]
    )
    totals_table = store.stored(DAILY_SALES).create_if_absent(
        _aggregate_daily_sales(lines_table.read()).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = lines_table.partitions_matching(
            join_dates(batch_df.select("dt_sid").distinct()), ["dt"]
        )
        unaffected_partitions = lines_table.partitions - affected_partitions
        existing_df = lookup_join(
            lines_table.read(affected_partitions),
            batch_df.select(*INVOICE_KEY).distinct(),
            INVOICE_KEY,
            "left_semi",
        )
        upsert_rows(
            lines_table,
            join_dates(get_latest_lines(batch_df.unionByName(existing_df.drop("dt")))),
            [*INVOICE_KEY, "dt"],
            reach=affected_partitions,
        )
        unchanged_totals_df = totals_table.read().filter(
            col("dt").cast("string").isin([day for (day,) in unaffected_partitions])
        )
        totals_table.replace(
            unchanged_totals_df.unionByName(
                _aggregate_daily_sales(
                    lines_table.read(lines_table.partitions - unaffected_partitions)
                )
            )
        )

    return store.each_batch(valid_df, DAILY_SALES, upsert_batch)
