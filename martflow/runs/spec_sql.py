"""DuckDB reference SQL used by the tests to verify the run log queries."""

from martflow.functions.spec_sql import json_object, json_string, percentile, seconds
from martflow.sources.spec_sql import DISTINCT_POLLS, DISTINCT_TASKS

_NOMINAL_TIME = "coalesce(logical_date, execution_date)"
_IS_TERMINAL = "status IN ('ERROR', 'DONE', 'CANCELLED', 'CANCELLING')"

_POLLS = f"""(
SELECT *, {json_string("doc", "$.status")} AS status, {json_string("doc", "$.connect_url")} AS url,
    CASE WHEN attempt NOT BETWEEN 1 AND 60 THEN NULL
        WHEN status = 'RUNNING' AND url <> '' THEN 'ready'
        WHEN doc IS NULL OR {_IS_TERMINAL} THEN 'failed' END AS decision
FROM (SELECT *, {json_object("payload")} AS doc FROM {DISTINCT_POLLS}))"""

DECIDED_JOBS = f"""(
SELECT j.*, decision, attempt, url, polled_at FROM (
    SELECT job_id, arg_min(cluster_name, attempt) AS cluster_name,
        arg_min(polled_at, attempt) AS first_polled_at, max(attempt) AS last_attempt
    FROM job_polls GROUP BY job_id
) j LEFT JOIN (
    FROM {_POLLS} WHERE decision IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY job_id)
) USING (job_id))"""

_TASK_DEPENDENCIES = f"""(
SELECT DISTINCT t.run_id, u.task_name AS upstream, t.task_name
FROM (SELECT *, unnest(upstream_tasks) AS name FROM {DISTINCT_TASKS}) t
JOIN {DISTINCT_TASKS} u ON u.run_id = t.run_id AND u.task_name = t.name)"""

LAUNCH_DATE_FORMAT = f"""
SELECT run_id, strftime({_NOMINAL_TIME}, '%d-%m-%Y') AS launch_date FROM workflow_runs"""

RUN_KEY = f"""
SELECT run_id, strftime({_NOMINAL_TIME}, '%d-%m-%Y') AS launch_date,
    'hw-spark-worker-' || strftime({_NOMINAL_TIME}, '%Y%m%dt%H%M%S') AS run_key,
    nullif(count(run_key) OVER (PARTITION BY workflow_id, run_key), 0) AS n_same_key
FROM workflow_runs"""

MISSED_TICKS = f"""
WITH ticks AS (
    SELECT DISTINCT workflow_id, interval_minutes, epoch_us({_NOMINAL_TIME}) AS tick,
        interval_minutes * 60000000::BIGINT AS step
    FROM workflow_runs WHERE tick % nullif(greatest(step, 0), 0) = 0)
SELECT workflow_id, interval_minutes, make_timestamp(lag(tick) OVER w + step) AS first_missed_at,
    make_timestamp(tick - step) AS last_missed_at, (tick - lag(tick) OVER w) // step - 1 AS n_missed
FROM ticks WINDOW w AS (PARTITION BY workflow_id, interval_minutes ORDER BY tick)
QUALIFY n_missed > 0"""

RUN_START_DELAYS = f"""
SELECT workflow_kind, started_at::DATE AS run_date, count(*) AS n_runs,
    count(*) FILTER (interval_minutes > 0 AND delay / 60 >= interval_minutes) AS n_overdue,
    {percentile("delay", 50)} AS p50_seconds, {percentile("delay", 95)} AS p95_seconds
FROM (SELECT *, {seconds(_NOMINAL_TIME, "started_at")} AS delay FROM workflow_runs)
WHERE delay IS NOT NULL GROUP BY 1, 2"""

OVERLAPPING_RUNS = f"""
WITH work AS (
    SELECT run_id, ended_at FROM task_runs
    UNION ALL SELECT run_id, started_at + to_milliseconds(elapsed_ms) FROM query_calls),
spans AS (
    SELECT run_id, workflow_id, started_at, max(ended_at) AS ended_at
    FROM workflow_runs JOIN work USING (run_id) GROUP BY 1, 2, 3)
SELECT r.run_id, workflow_id, last(a.run_id ORDER BY ended_at, a.run_id) AS active_run_id,
    {seconds("r.started_at", "max(ended_at)")} AS early_by_seconds
FROM workflow_runs r JOIN spans a USING (workflow_id)
WHERE (a.started_at, a.run_id) < (r.started_at, r.run_id) AND ended_at > r.started_at
GROUP BY r.run_id, workflow_id, r.started_at"""

TASK_TIMEOUT_AUDIT = f"""
SELECT task_name, date_trunc('week', started_at)::DATE AS week_start, count(*) AS n_tasks,
    count(*) FILTER (duration >= allowed) AS n_timed_out,
    count(*) FILTER (ended_at IS NULL) AS n_without_end,
    count(*) FILTER (ended_at < started_at) AS n_end_before_start,
    {percentile("duration", 50)} AS p50_seconds, {percentile("duration", 95)} AS p95_seconds
FROM (SELECT *, if(ended_at >= started_at, {seconds("started_at", "ended_at")}, NULL) AS duration
    FROM {DISTINCT_TASKS})
JOIN (VALUES ('create', 300), ('poll', 720), ('script', 900), ('teardown', 300))
    timeouts(task_name, allowed) USING (task_name)
WHERE started_at IS NOT NULL GROUP BY 1, 2"""

JOB_READINESS = f"""
SELECT job_id, coalesce(decision, 'timed_out') AS outcome, attempt,
    CASE WHEN decision = 'ready' THEN url END AS connect_url
FROM {DECIDED_JOBS}"""

JOB_STARTUP_STATS = f"""
SELECT cluster_name, count(*) FILTER (decision = 'ready') AS n_ready,
    count(*) FILTER (decision = 'failed') AS n_failed,
    count(*) FILTER (decision IS NULL) AS n_timed_out,
    {percentile("startup", 50)} AS p50_seconds, {percentile("startup", 95)} AS p95_seconds
FROM (
    SELECT *, CASE WHEN decision = 'ready' THEN {seconds("first_polled_at", "polled_at")} END
        AS startup
    FROM {DECIDED_JOBS})
GROUP BY cluster_name"""

POLLING_BUDGET_USE = f"""
SELECT n::INT AS attempt, count(*) FILTER (decision = 'ready') AS n_ready,
    count(*) FILTER (decision = 'failed') AS n_failed
FROM generate_series(1, 60) s(n) LEFT JOIN {DECIDED_JOBS} j ON j.attempt = n GROUP BY n"""

POLL_PHASES = f"""
SELECT cluster_name,
    CASE WHEN status IN ('QUEUED', 'PENDING') THEN 'starting' WHEN status = 'RUNNING' THEN 'running'
        WHEN {_IS_TERMINAL} THEN 'over' ELSE 'unrecognised' END AS phase,
    count(*) AS n_polls
FROM {_POLLS} GROUP BY 1, 2"""

TEARDOWN_AUDIT = f"""
SELECT run_id,
    CASE WHEN t.task_name IS NULL THEN 'missing' WHEN t.task_state IS NULL THEN 'not_run'
        ELSE 'failed' END AS problem,
    job_id, polled_at AS last_polled_at, status AS last_status,
    ({_IS_TERMINAL}) IS NOT TRUE AS maybe_alive
FROM (FROM {DISTINCT_TASKS} WHERE task_name = 'create' AND task_state = 'success')
LEFT JOIN (FROM {DISTINCT_TASKS} WHERE task_name = 'teardown') t USING (run_id)
LEFT JOIN (
    FROM {_POLLS} QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY polled_at DESC, job_id DESC, attempt DESC) = 1
) USING (run_id)
WHERE t.task_state IS DISTINCT FROM 'success'"""

STAGE_BARRIER_WAITS = f"""
SELECT run_id, stage_name, count(*) AS n_tasks,
    min(task_name) FILTER (ended_at = stage_end) AS straggler,
    {seconds("min(started_at)", "max(ended_at)")} AS stage_seconds,
    sum(epoch_us(stage_end) - epoch_us(ended_at)) / 1e6 AS idle_seconds
FROM (
    SELECT *, max(ended_at) OVER (PARTITION BY run_id, stage_name) AS stage_end
    FROM {DISTINCT_TASKS} WHERE stage_name IS NOT NULL AND ended_at >= started_at)
GROUP BY run_id, stage_name HAVING count(*) >= 2"""

RUN_CRITICAL_PATH = f"""
WITH RECURSIVE tasks AS (
    SELECT run_id, task_name, count(*) OVER (PARTITION BY run_id) AS n_tasks,
        greatest(coalesce(epoch_us(ended_at) - epoch_us(started_at), 0), 0) AS micros
    FROM {DISTINCT_TASKS}),
waits AS MATERIALIZED (FROM {_TASK_DEPENDENCIES} JOIN tasks USING (run_id, task_name)),
chains AS (
    SELECT run_id, task_name, n_tasks, 0 AS links, micros FROM tasks
    UNION ALL
    SELECT w.run_id, w.task_name, w.n_tasks, links + 1, max(c.micros + w.micros)
    FROM chains c JOIN waits w ON w.run_id = c.run_id AND w.upstream = c.task_name
    WHERE links < c.n_tasks GROUP BY ALL)
SELECT run_id, task_name, CASE WHEN max(links) < n_tasks THEN max(links) END AS depth,
    CASE WHEN max(links) < n_tasks THEN max(micros) / 1e6 END AS path_seconds
FROM chains GROUP BY run_id, task_name, n_tasks"""

TASK_FAILURE_IMPACT = f"""
WITH RECURSIVE tasks AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS n_tasks FROM {DISTINCT_TASKS}),
waits AS MATERIALIZED (FROM {_TASK_DEPENDENCIES}),
chains AS (
    SELECT run_id, task_name AS failed_task, task_name, n_tasks, 0 AS links
    FROM tasks WHERE task_state = 'failed'
    UNION
    SELECT w.run_id, failed_task, w.task_name, n_tasks, links + 1
    FROM chains c JOIN waits w ON w.run_id = c.run_id AND w.upstream = c.task_name
    WHERE links < n_tasks)
SELECT run_id, failed_task, task_name AS affected_task, min(links) AS hops,
    bool_or(started_at IS NOT NULL) AS ran_anyway
FROM chains JOIN tasks USING (run_id, task_name) WHERE task_name <> failed_task GROUP BY 1, 2, 3"""
