"""Schema definitions for the distributor's extracts and the sensor feed."""

from __future__ import annotations

HISTORY_WEEKS = 13
WEEKLY_MEASURES = ("distribution", "movement", "out_of_stocks")


def get_weekly_columns(measure: str) -> list[str]:
    """Return the item master's weekly history columns for a measure, most recent week first."""
    return [f"week_{measure}_{week}" for week in range(1, HISTORY_WEEKS + 1)]


# Mainframe item history fields, in record order, mapped to their Spark SQL types.
HISTORY_FIELD_TYPES = {
    "history_div": "string",
    "history_item_number": "bigint",
    "history_record_type": "string",
    "history_date_yyddd": "int",
    "history_movement_qty": "int",
    "history_out_of_stock_qty": "int",
    "history_distribution_qty": "int",
    "history_boh_total": "int",
    "history_promotion_flag": "string",
    "history_deal_flag": "string",
    "history_po_rcvd_promo": "int",
    "history_cost_effective_day": "int",
    "history_deal_effective_day": "int",
    "history_number_hits": "int",
    "history_list_type": "string",
    "history_deal_amt": "decimal(9,2)",
    "history_boh_turn": "int",
    "history_boh_buyin": "int",
    "history_boh_promo": "int",
    "history_seas_fcst_flag": "string",
    "history_buffer_stk_flag": "string",
    "history_special_flag": "string",
    "history_current_list": "decimal(9,2)",
    "history_cost_comp3": "string",
}

# Business keys. The most selective column comes first, because Spark sorts fastest on it.
INVOICE_KEY = ["invc_num", "div_sid", "dt_sid", "seq_num"]
HISTORY_KEY = [
    "history_item_number",
    "history_div",
    "history_record_type",
    "history_date_yyddd",
]
STOCK_KEY = ["record_key", "div_id"]

_EFFECTIVE_PERIOD = "effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, is_current boolean"
_SOURCE_PERIOD = (
    "start_dt date, end_dt date, is_current boolean, last_loaded_ts timestamp_ntz"
)

SCHEMAS = {
    "hub_messages": """
        sequence_number bigint, topic string, partition_id bigint, enqueued_time timestamp_ntz,
        fetched_time timestamp_ntz, publisher string, body binary""",
    "invoice_detail": """
        invc_num bigint, div_sid bigint, dt_sid bigint, seq_num int, item_sid bigint, cust_sid bigint,
        order_typ_sid bigint, ship_qty int, sales_amt decimal(12,2), cost_amt decimal(12,2), line_note string,
        last_loaded_ts timestamp_ntz""",
    "item_history": f"""
        record_sid bigint, {", ".join(f"{name} string" for name in HISTORY_FIELD_TYPES)},
        last_loaded_ts timestamp_ntz""",
    "item_dim": f"""
        item_sid bigint, item_num bigint, div_part bigint, item_desc string, dept_code string,
        list_price decimal(9,2), created_dt date, storage_class string, {_SOURCE_PERIOD}""",
    "entity_dim": f"entity_sid bigint, cls_typ string, cls_id string, descr string, div_part bigint, {_SOURCE_PERIOD}",
    "date_dim": """
        dt_sid bigint, dt date, fiscal_year int, fiscal_week int, is_current boolean, last_loaded_ts timestamp_ntz""",
    "item_master": f"""
        master_sid bigint, div_id string, record_key bigint, vendor_nbr bigint, avg_wkly_mvmnt decimal(9,2),
        total_boh int, d_product_on_hand int, wtd_stockout int, buying_system_fl string, temp_out_of_stock_fl string,
        next_due_cases int, itemnofull bigint, ship_case_cube decimal(9,2), pick_slot_number_msc string,
        pick_slot_whse string, repl_itm bigint, vendor_case_cube decimal(9,2), buying_multiple int,
        multiple_w_v_flag string, multiple_p_t_flag string, multiple_multiplier int, ti int, hi int,
        repack_factor int, vendor_ti int, vendor_hi int, total_due_in_cases int, itemnounit bigint,
        ship_case_weight decimal(9,2), termination_date date, vendor_case_weight decimal(9,2), ytd_distribution int,
        ytd_movement int, ytd_out_of_stocks int, wtd_distribution int, wtd_movement int,
        {", ".join(f"{name} int" for measure in WEEKLY_MEASURES for name in get_weekly_columns(measure))},
        {_EFFECTIVE_PERIOD}""",
    "item_allocation": f"""
        allocation_sid bigint, div_id string, item_number bigint, distr_qty_type_1 string, distr_qty_amount_1 int,
        distr_qty_type_2 string, distr_qty_amount_2 int, {_EFFECTIVE_PERIOD}""",
    "po_headers": f"""
        po_header_sid bigint, po_nbr bigint, po_level int, po_status_code string, delivery_due_yyddd int,
        delivery_due_hhmm int, ordered_yyddd int, invoice_cost_code_1 string, amount_1 decimal(9,2),
        amount_type_code_1 string, inventory_cost_code_1 string, {_EFFECTIVE_PERIOD}""",
    "po_lines": f"""
        po_line_sid bigint, div_id string, vendor_number bigint, item_number bigint, key_date_yyddd int,
        po_nbr bigint, po_level int, po_line_nbr int, po_line_nbr_suffix string, po_key_status string,
        shipto_division string, shipto_whse string, buyer_idx int, dept_code string, total_boh int,
        total_on_order int, total_cases_prchsd int, total_cases_rcvd int, total_weight_rcvd decimal(9,2),
        rcvd_yyddd int, rcvd_hhmm int, cases_available int, wtd_movement int, wtd_stockout int,
        actual_order_type_1 string, actual_order_qty_1 int, inventory_cost decimal(9,2), invoice_cost decimal(9,2),
        boh_at_rcvng int, exception_cases int, backorder_rcvng_code string, gallons_per_case decimal(9,2),
        next_cost decimal(9,2), last_received_cost decimal(9,2), deal_number int, deal_on_order_qty int,
        orig_po_bracket int, item_list_cost decimal(9,2), dispersed_flag string, {_EFFECTIVE_PERIOD}""",
    "load_control": """
        control_id bigint, is_enabled boolean, topic string, trigger_frequency string, database_name string,
        source_type string, source_format string, source_layer string, source_schema string, source_table string,
        primary_key string, load_type string, load_by_date_column_name string, target_schema string,
        target_table string, target_workspace_name string, target_destination_workspace string,
        target_destination_lakehouse string, merge_flag int, merge_file_path string,
        field_mapping array<struct<
            vsam_field_name: string, col_order: int, cobol_data_type: string, spark_data_type: string>>""",
    "load_log": """
        layer string, source_name string, schema_name string, table_name string, last_loaded_ts timestamp_ntz,
        is_successful_flag boolean, expired_records int, new_records int, updated_records int, unchanged_records int,
        error_text string, target_destination_workspace string, target_destination_lakehouse string""",
}
