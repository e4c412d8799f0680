"""Explicit schemas for the input tables. Jobs never infer them."""

SCHEMAS = {
    "raw_customers": """
        customer_id bigint, revision int, customer_name string, email string, phone string,
        segment string, is_deleted boolean, updated_at timestamp_ntz, ingested_at timestamp_ntz""",
    "raw_orders": """
        order_id bigint, revision int, customer_id bigint, order_status string,
        sales_channel string, total decimal(12,2), ordered_at timestamp_ntz, note string,
        updated_at timestamp_ntz, ingested_at timestamp_ntz""",
    "raw_payments": """
        payment_id bigint, order_id bigint, product_id bigint, amount decimal(12,2),
        pay_method string, paid_at timestamp_ntz, ingested_at timestamp_ntz""",
    "raw_products": """
        product_id bigint, revision int, product_name string, category string, price_text string,
        updated_at timestamp_ntz, ingested_at timestamp_ntz""",
    "landed_lines": """
        line_id bigint, feed_name string, file_name string, line_text string,
        ingested_at timestamp_ntz""",
    "catalog_entries": """
        entry_id bigint, environment string, catalog_name string, schema_name string,
        table_name string, column_defs array<struct<column_name: string, data_type: string>>,
        refreshed_at timestamp_ntz""",
    "saved_queries": "sql_query_id string, title string, sql_text string",
    "workflow_runs": """
        run_id bigint, workflow_id bigint, workflow_kind string, interval_minutes int,
        logical_date timestamp_ntz, execution_date timestamp_ntz, started_at timestamp_ntz""",
    "query_calls": """
        call_id bigint, run_id bigint, try_number int, org_id bigint, environment string,
        sql_query_id string, params array<struct<param_name: string, param_value: string>>,
        url string, started_at timestamp_ntz, elapsed_ms int, http_code int,
        headers array<struct<header_name: string, header_value: string>>, body string""",
    "job_polls": """
        job_id bigint, attempt int, run_id bigint, cluster_name string, polled_at timestamp_ntz,
        payload string""",
    "task_runs": """
        run_id bigint, task_name string, stage_name string, upstream_tasks array<string>,
        task_state string, started_at timestamp_ntz, ended_at timestamp_ntz""",
}
