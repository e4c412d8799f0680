"""DuckDB reference SQL that the tests use to verify the results of the call log queries.

Queries that return JSON text have no reference SQL, since equal values can serialize differently.
"""

from martflow.functions.spec_sql import (
    code,
    json_object,
    json_string,
    launch_day,
    percentile,
)
from martflow.sources.spec_sql import DISTINCT_CALLS

_EMPTY = """('null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}')"""

DECODED_CALLS = f"""(
SELECT *,
    [p.param_value FOR p IN params IF p.param_name = 'launch_date'][-1] AS launch_date,
    [p.param_value FOR p IN params IF p.param_name = 'tableName'][-1] AS table_name,
    coalesce(http_code BETWEEN 200 AND 299, false) AS answered,
    [e FOR e IN json_extract(doc, '$.results[*].error') IF e::VARCHAR NOT IN {_EMPTY}] AS errors,
    [e FOR e IN json_extract(doc, '$.results[*].events[*]')
        IF {json_string("e", "$.event")} = 'row'] AS row_events,
    CASE WHEN len(json_keys(doc, '$.executed_query')) > 0
        THEN {json_string("doc", "$.executed_query.status")}
        ELSE {json_string("doc", "$.executedQuery.status")} END AS status,
    NOT answered OR doc IS NULL OR len(errors) > 0 AS failed
FROM (SELECT *, {json_object("body")} AS doc FROM {DISTINCT_CALLS}))"""

_LOOKUP_CALLS = f"""(
SELECT c.*, workflow_id FROM {DECODED_CALLS} c JOIN workflow_runs USING (run_id)
WHERE workflow_kind = 'lookup')"""

PARAMETER_BINDING_AUDIT = rf"""
WITH entries AS (
    SELECT call_id, unnest(params) AS p, generate_subscripts(params, 1) AS position
    FROM {DISTINCT_CALLS}),
last_entries AS (
    FROM entries WHERE p.param_name IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY call_id, p.param_name)),
given AS (
    SELECT call_id, list(p.param_name) AS names FROM last_entries
    WHERE p.param_value IS NOT NULL GROUP BY call_id),
needed AS (
    SELECT sql_query_id, list_distinct(regexp_extract_all(
        coalesce(sql_text, ''), '\{{\{{ *([A-Za-z0-9_]+) *\}}\}}', 1)) AS placeholders
    FROM saved_queries),
compared AS (
    SELECT call_id, placeholders,
        list_sort([n FOR n IN placeholders IF list_contains(names, n) IS NOT TRUE]) AS unbound,
        list_sort([n FOR n IN names IF NOT list_contains(placeholders, n)]) AS unused
    FROM {DISTINCT_CALLS} LEFT JOIN given USING (call_id) LEFT JOIN needed USING (sql_query_id))
SELECT call_id,
    CASE WHEN placeholders IS NULL THEN 'unknown_query' WHEN len(unbound) > 0 THEN 'unbound'
        WHEN len(unused) > 0 THEN 'unused' END AS problem,
    CASE WHEN len(unbound) > 0 THEN array_to_string(unbound, ',') END AS unbound_names,
    CASE WHEN len(unused) > 0 THEN array_to_string(unused, ',') END AS unused_names
FROM compared WHERE problem IS NOT NULL"""

CALL_OUTCOMES = f"""
SELECT call_id,
    CASE WHEN (environment IN ('prod', 'preprod')) IS NOT TRUE THEN 'bad_environment'
        WHEN http_code IS NULL THEN 'network_error' WHEN NOT answered THEN 'http_error'
        WHEN doc IS NULL THEN 'malformed' WHEN failed THEN 'query_error' ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN status END AS status,
    CASE WHEN outcome = 'ok' THEN len(row_events) END AS n_rows
FROM {DECODED_CALLS}"""

RESPONSE_PARSE = f"""
SELECT call_id, doc IS NULL AS is_malformed, status,
    len(json_extract(doc, '$.results[*]')) AS n_results,
    len(json_extract(doc, '$.results[*].events[*]')) AS n_events, len(row_events) AS n_rows
FROM {DECODED_CALLS}"""

RESPONSE_STATUS = f"SELECT call_id, status FROM {DECODED_CALLS} WHERE doc IS NOT NULL"

RESPONSE_ROW_COUNT = f"""
SELECT call_id, len(row_events) AS n_rows FROM {DECODED_CALLS} WHERE doc IS NOT NULL"""

HTTP_FAILURE_TRIAGE = f"""
SELECT call_id, http_code,
    nullif(lower(regexp_extract(url, '://(?:[^/?#]*@)?([^/?#:]*)', 1)), '') AS host,
    nullif([h.header_value FOR h IN headers IF lower(h.header_name) = 'x-request-id'][1], '')
        AS request_id,
    CASE WHEN http_code IS NULL THEN 'network'
        WHEN coalesce(body, '') = '' AND request_id IS NULL THEN 'intermediary'
        ELSE 'service' END AS origin
FROM {DECODED_CALLS} WHERE environment IN ('prod', 'preprod') AND NOT answered"""

ERROR_CODE_RANKING = f"""
WITH counts AS (
    SELECT date_trunc('week', started_at)::DATE AS week_start,
        coalesce({code(json_string("e", "$.code"))}, 'UNCODED') AS error_code, count(*) AS n_errors,
        count(DISTINCT call_id) AS n_calls, count(DISTINCT org_id) AS n_orgs
    FROM (SELECT *, unnest(errors) AS e FROM {DECODED_CALLS}) GROUP BY 1, 2)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY n_errors DESC, error_code))::INT AS place,
    error_code, n_errors, n_calls, n_orgs
FROM counts QUALIFY place <= 5"""

RETRY_OUTCOMES = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY try_number, started_at, call_id) AS n
    FROM {DECODED_CALLS})
SELECT run_id, count(call_id) AS n_calls,
    CASE WHEN count(call_id) = 0 THEN 'no_call' WHEN bool_or(n = 1 AND NOT failed) THEN 'first_try'
        WHEN bool_or(NOT failed) THEN 'recovered' ELSE 'failed' END AS outcome,
    arg_min(call_id, n) FILTER (NOT failed) AS good_call_id,
    coalesce(sum(elapsed_ms), 0)::BIGINT AS spent_ms
FROM workflow_runs LEFT JOIN attempts USING (run_id)
WHERE workflow_kind IN ('reload', 'lookup') GROUP BY run_id"""

SAVED_QUERY_HEALTH = f"""
SELECT sql_query_id, started_at::DATE AS call_date, title, count(*) AS n_calls,
    count(*) FILTER (failed) AS n_failed, count(DISTINCT org_id) AS n_orgs,
    {percentile("elapsed_ms", 50)} AS p50_ms, {percentile("elapsed_ms", 95)} AS p95_ms
FROM {DECODED_CALLS} JOIN saved_queries USING (sql_query_id) GROUP BY 1, 2, 3"""

LAUNCH_DATE_AUDIT = f"""
SELECT call_id, launch_date AS sent_text,
    strftime(coalesce(logical_date, execution_date), '%d-%m-%Y') AS expected_text,
    CASE WHEN expected_text IS NULL THEN 'no_run_date' WHEN sent_text IS NULL THEN 'missing'
        WHEN sent_text = expected_text THEN 'correct'
        WHEN sent_text = strftime(coalesce(logical_date, execution_date), '%m-%d-%Y') THEN 'swapped'
        WHEN {launch_day("sent_text")} IS NULL THEN 'invalid' ELSE 'other_day' END AS verdict
FROM {DECODED_CALLS} JOIN workflow_runs USING (run_id) WHERE workflow_kind = 'reload'"""

OVERLAPPING_RELOADS = f"""
WITH spans AS (
    SELECT *, epoch_us(started_at) AS since, since + 1000 * elapsed_ms::BIGINT AS till
    FROM {DECODED_CALLS} WHERE elapsed_ms > 0)
SELECT a.call_id AS first_call_id, b.call_id AS second_call_id, launch_date,
    (least(a.till, b.till) - b.since) / 1e6 AS overlap_seconds
FROM spans a JOIN spans b USING (org_id, environment, sql_query_id, launch_date)
WHERE (a.since, a.call_id) < (b.since, b.call_id) AND b.since < a.till"""

STALE_PARTITIONS = f"""
WITH reloads AS (
    SELECT launch_date, max(started_at) AS last_reload_at
    FROM {DECODED_CALLS} JOIN saved_queries USING (sql_query_id)
    WHERE contains(sql_text, 'marts.mart_orders') AND NOT failed GROUP BY 1)
SELECT ordered_at::DATE AS order_date, last_reload_at, count(*) AS n_changes,
    count(*) FILTER (last_reload_at IS NULL OR ingested_at > last_reload_at) AS n_unloaded
FROM (SELECT DISTINCT * FROM raw_orders WHERE ordered_at IS NOT NULL)
LEFT JOIN reloads ON launch_date = strftime(ordered_at, '%d-%m-%Y') GROUP BY 1, 2"""

SILENT_LOOKUP_FAILURES = f"""
SELECT workflow_id, count(*) AS n_calls,
    count(*) FILTER (len(row_events) > 0 AND NOT failed) AS n_found,
    count(*) FILTER (len(row_events) = 0 AND NOT failed) AS n_empty,
    count(*) FILTER (len(row_events) > 0 AND failed) AS n_partial,
    count(*) FILTER (len(row_events) = 0 AND failed) AS n_false_empty
FROM {_LOOKUP_CALLS} WHERE answered AND doc IS NOT NULL GROUP BY workflow_id"""

LOOKUP_RESULT_CHANGES = f"""
WITH answers AS (
    SELECT *, list_distinct([{json_string("e", "$.data.schema_name")} FOR e IN row_events]) AS found
    FROM {_LOOKUP_CALLS} WHERE NOT failed),
pairs AS (
    SELECT call_id, workflow_id, found, lag(found) OVER w AS found_before,
        lag(call_id) OVER w AS previous_call_id
    FROM answers WINDOW w AS (PARTITION BY workflow_id ORDER BY started_at, call_id))
SELECT call_id, schema_name, workflow_id, previous_call_id,
    CASE WHEN list_contains(found, schema_name) THEN 'appeared' ELSE 'vanished' END AS change_kind
FROM (SELECT *, unnest(list_concat(found, found_before)) AS schema_name FROM pairs)
WHERE list_contains(found, schema_name) <> list_contains(found_before, schema_name)"""
