"""Compare each built-in query expressible in SQL with its reference SQL, using sample extracts plus edge-case rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tierlake.queries import (
    broker,
    control,
    curated,
    history,
    inventory,
    purchasing,
    raw,
    semantic,
    skew,
    warehouse,
    weather,
)
from tierlake.session import materialize
from tierlake.sources.extracts import ExtractReader
from tierlake.sources.schemas import SCHEMAS

REFERENCE_SQL = {
    warehouse.invoice_source_to_warehouse: warehouse.LAYER_TOTALS_SQL,
    weather.weather_medallion_stream: weather.WINDOW_AVERAGES_SQL,
    weather.weather_bronze_ingest: weather.WEATHER_MESSAGES_SQL,
    weather.weather_silver_parse: weather.PARSED_READINGS_SQL,
    weather.weather_gold_late_drop: weather.ON_TIME_WINDOW_AVERAGES_SQL,
    weather.weather_gold_restate: weather.RESTATED_WINDOWS_SQL,
    weather.weather_restart_recovery: weather.LAYER_ROW_COUNTS_PER_RUN_SQL,
    weather.weather_quarantine: weather.INVALID_MESSAGES_SQL,
    weather.weather_stream_dedupe: weather.DISTINCT_READINGS_SQL,
    weather.weather_sliding_summary: weather.STATION_HOURS_SQL,
    weather.weather_publisher_sessions: weather.STATION_SESSIONS_SQL,
    weather.weather_latest_reading: weather.LATEST_READINGS_SQL,
    weather.weather_payload_drift: weather.PAYLOAD_FIELDS_SQL,
    weather.weather_late_arrivals: weather.LATENESS_SQL,
    broker.topic_consume: broker.CONSUMED_MESSAGES_SQL,
    broker.consumer_lag_statistics: broker.CONSUMER_LAG_SQL,
    broker.partition_end_offsets: broker.PARTITION_OFFSETS_SQL,
    broker.run_hour_stamp: broker.RUN_HOURS_SQL,
    control.raw_work_list: control.RAW_WORK_LIST_SQL,
    control.curated_work_list: control.CURATED_WORK_LIST_SQL,
    control.workspace_table_routes: control.TABLE_ROUTES_SQL,
    control.control_promote: control.PROMOTED_CONTROL_SQL,
    control.control_add_from_template: control.EXTENDED_CONTROL_SQL,
    control.run_log_append: control.DISTINCT_OUTCOMES_SQL,
    control.run_log_clear_errors: control.CLEARED_LOG_SQL,
    control.run_log_health: control.LOG_HEALTH_SQL,
    control.load_log_coverage: control.LOG_COVERAGE_SQL,
    control.incremental_slice: control.NEWEST_LOGGED_HISTORY_SQL,
    raw.source_to_raw_run: raw.INGESTION_RESULTS_SQL,
    raw.raw_invoice_merge: raw.LATEST_INVOICE_LINES_SQL,
    raw.merge_key_check: raw.INVOICE_KEY_VIOLATIONS_SQL,
    curated.curated_late_load_splice: curated.SPLICED_VERSIONS_SQL,
    curated.item_change_feed: curated.ITEM_CHANGES_SQL,
    curated.curated_date_dim: curated.CALENDAR_KEYED_DATES_SQL,
    curated.invoice_date_translate: curated.CALENDAR_KEYED_INVOICES_SQL,
    semantic.semantic_merge: semantic.MERGED_ITEMS_SQL,
    semantic.semantic_first_load: semantic.DIVISION_PARTITIONS_SQL,
    semantic.dimension_replace: semantic.LATEST_ITEM_SNAPSHOT_SQL,
    semantic.item_dim_dedupe: semantic.LAST_LOADED_ITEMS_SQL,
    semantic.partition_layout_repair: semantic.DAY_PARTITIONS_PER_REPAIR_SQL,
    semantic.catalog_table_publish: semantic.DAYS_PER_STAGE_SQL,
    semantic.legacy_date_roundtrip: semantic.ITEM_DATES_AS_TEXT_SQL,
    warehouse.invoice_insert_only_upsert: warehouse.FIRST_STAGED_LINES_SQL,
    warehouse.division_dim_upsert: warehouse.DIVISION_DIMENSION_SQL,
    warehouse.order_type_dim_upsert: warehouse.ORDER_TYPE_DIMENSION_SQL,
    warehouse.division_backfill: warehouse.LINES_WITH_DIVISION_SQL,
    warehouse.backfill_reconciliation: warehouse.DIVISION_RECONCILIATION_SQL,
    warehouse.invoice_star_rollup: warehouse.SALES_ROLLUP_SQL,
    warehouse.invoice_orphan_keys: warehouse.ORPHAN_KEYS_SQL,
    warehouse.invoice_stream_totals: warehouse.DAILY_SALES_SQL,
    history.mapping_cast: history.TYPED_HISTORY_SQL,
    history.mapping_cast_report: history.CAST_LOSSES_SQL,
    history.packed_decimal_decode: history.UNIT_COSTS_SQL,
    history.history_weekly_fact: history.WEEKLY_HISTORY_FACT_SQL,
    history.history_key_lookup: history.ITEM_LOOKUPS_SQL,
    history.history_snapshot_upsert: history.LATEST_HISTORY_SQL,
    history.history_demand_smoothing: history.SMOOTHED_DEMAND_SQL,
    purchasing.po_outstanding_fact: purchasing.OUTSTANDING_LINES_SQL,
    purchasing.po_received_fact: purchasing.RECEIVED_LINES_SQL,
    purchasing.ordinal_date_keys: purchasing.ORDER_DATE_KEYS_SQL,
    purchasing.vendor_delivery_scorecard: purchasing.VENDOR_SCORECARD_SQL,
    inventory.inventory_daily_snapshot: inventory.STOCK_SNAPSHOT_SQL,
    inventory.inventory_hourly_snapshot: inventory.HOURLY_STOCK_SNAPSHOT_SQL,
    inventory.inventory_daily_backfill: inventory.DAILY_STOCK_SQL,
    inventory.inventory_allocation_timeline: inventory.FREE_STOCK_PERIODS_SQL,
    inventory.po_item_as_of: inventory.STOCK_AS_OF_SQL,
    inventory.version_integrity_audit: inventory.VERSION_VIOLATIONS_SQL,
    inventory.version_history_repair: inventory.REPAIRED_VERSIONS_SQL,
    inventory.inventory_weeks_long: inventory.ITEM_WEEKS_SQL,
    inventory.inventory_cover: inventory.WEEKS_OF_COVER_SQL,
    inventory.item_replacement_chain: inventory.REPLACEMENT_CHAINS_SQL,
    inventory.item_families: inventory.ITEM_FAMILIES_SQL,
    skew.skew_key_profile: skew.ITEM_KEY_PROFILE_SQL,
    skew.skew_join: skew.LINES_WITH_ITEMS_SQL,
}

VERSIONED_REFERENCE_SQL = {
    curated.curated_invoice_load: curated.INVOICE_VERSIONS_SQL,
    curated.curated_history_load: curated.HISTORY_VERSIONS_SQL,
    curated.curated_item_full_load: curated.ITEM_VERSIONS_SQL,
    curated.curated_source_dated_load: curated.SOURCE_DATED_ITEMS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, odd_data):
    """Map each selected query to a future. Small jobs are mostly idle, so they run concurrently in separate sessions."""

    def run_query(query):
        return materialize(query(spark.newSession(), odd_data), "result")

    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


def test_declared_schemas_match_extracts(spark, small_data):
    reader = ExtractReader(spark, small_data)
    for table_name in SCHEMAS:
        assert (
            reader.read(table_name).schema
            == reader.read_as_delivered(table_name).schema
        )


@pytest.mark.parametrize(
    "query", VERSIONED_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_versioned_table_matches_reference_sql_and_has_unique_surrogate_keys(
    results, odd_data, query
):
    versions_df = results[query].result()
    assert_matches_sql(
        versions_df.drop("version_sid"), VERSIONED_REFERENCE_SQL[query], odd_data
    )
    sids = [row.version_sid for row in versions_df.select("version_sid").collect()]
    assert None not in sids and len(set(sids)) == len(sids)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, odd_data, query):
    assert_matches_sql(results[query].result(), REFERENCE_SQL[query], odd_data)


def test_progress_report_has_metrics_for_each_batch(spark, odd_data):
    report_df = broker.stream_progress_report(spark, odd_data)
    assert_matches_sql(
        report_df.drop("duration_ms"), broker.DELIVERY_FIGURES_SQL, odd_data
    )
    assert all(row.duration_ms >= 0 for row in report_df.collect())


def test_skew_strategies_produce_same_totals_and_preserve_session_config(
    spark, odd_data
):
    original_conf = spark.conf.getAll
    report_df = skew.skew_strategy_comparison(spark, odd_data)
    assert spark.conf.getAll == original_conf
    assert_matches_sql(
        report_df.drop("run_seconds"), skew.JOIN_TOTALS_PER_STRATEGY_SQL, odd_data
    )
    assert all(row.run_seconds > 0 for row in report_df.collect())
