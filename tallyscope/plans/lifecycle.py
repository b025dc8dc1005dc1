"""Jobs over lifecycle events: ``query_events`` of structured queries, ``app_events`` of apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyscope.operators import lifecycle as L
from tallyscope.sources.tables import read_table

# Status-setting query events (one row per distinct event) with the code they set.
_QUERY_CODES_SQL = """
WITH ev AS (SELECT DISTINCT ON (query_id, seq) * FROM query_events),
setting AS (SELECT query_id, seq, ts, CASE WHEN kind = 'query_started' THEN 1
    WHEN kind = 'query_terminated' AND error IS NOT NULL THEN 2 WHEN kind = 'query_terminated' THEN 3 END AS code
  FROM ev WHERE kind IN ('query_started', 'query_terminated')),
qstatus AS (SELECT q.query_id, CAST(coalesce(arg_max(s.code, s.seq), 0) AS INTEGER) AS status_code
  FROM (SELECT DISTINCT query_id FROM ev) q LEFT JOIN setting s USING (query_id) GROUP BY q.query_id)
"""

_APP_CODES_SQL = """
WITH aev AS (SELECT DISTINCT ON (app_id, seq) * FROM app_events),
asetting AS (SELECT app_id, seq, CASE WHEN kind = 'streaming_started' THEN 1 WHEN kind = 'receiver_error' THEN 2
    WHEN kind = 'receiver_stopped' AND active = false THEN 2 WHEN kind = 'application_end' THEN 3 END AS code FROM aev),
astatus AS (SELECT a.app_id, CAST(coalesce(arg_max(s.code, s.seq) FILTER (WHERE s.code IS NOT NULL), 0) AS INTEGER) AS status_code
  FROM (SELECT DISTINCT app_id FROM aev) a LEFT JOIN asetting s USING (app_id) GROUP BY a.app_id)
"""

_NAME_SQL = "['WAITING','RUNNING','FAILED','FINISHED','KILLED','UNKNOWN'][status_code + 1]"


def query_status(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, status_code, status: the last status-setting event wins."""
    return L.query_status(read_table(spark, folder, "query_events"))


QUERY_STATUS_SQL = _QUERY_CODES_SQL + f"SELECT query_id, status_code, {_NAME_SQL} AS status FROM qstatus"


def app_status(spark: SparkSession, folder: str) -> DataFrame:
    """app_id, status_code, status of every micro-batch app."""
    return L.app_status(read_table(spark, folder, "app_events"))


APP_STATUS_SQL = _APP_CODES_SQL + f"SELECT app_id, status_code, {_NAME_SQL} AS status FROM astatus"


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, reason: error of the latest termination (NULL after a clean stop)."""
    return L.failure_reasons(read_table(spark, folder, "query_events"))


FAILURE_REASONS_SQL = """
WITH ev AS (SELECT DISTINCT ON (query_id, seq) * FROM query_events)
SELECT q.query_id, t.error AS reason FROM (SELECT DISTINCT query_id FROM ev) q
LEFT JOIN (SELECT query_id, error, row_number() OVER (PARTITION BY query_id ORDER BY seq DESC) AS rn
           FROM ev WHERE kind = 'query_terminated') t ON t.query_id = q.query_id AND t.rn = 1"""


def receiver_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Latest receiver error of each (app, stream)."""
    return L.receiver_errors(read_table(spark, folder, "app_events"))


RECEIVER_ERRORS_SQL = """
SELECT app_id, stream_id, seq, ts_ms, active, error FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id, stream_id ORDER BY seq DESC) AS rn
  FROM app_events WHERE kind = 'receiver_error' AND stream_id IS NOT NULL) WHERE rn = 1"""


def receiver_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (app, stream): errors, distinct messages, first and last error time."""
    return L.receiver_error_counts(read_table(spark, folder, "app_events"))


RECEIVER_ERROR_COUNTS_SQL = """
SELECT app_id, stream_id, CAST(count(*) AS BIGINT) AS errors, CAST(count(DISTINCT error) AS BIGINT) AS distinct_messages,
  min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM (SELECT DISTINCT ON (app_id, seq) * FROM app_events) WHERE kind = 'receiver_error' AND stream_id IS NOT NULL
GROUP BY app_id, stream_id"""


def job_status_labels(spark: SparkSession, folder: str) -> DataFrame:
    """job_type ('query' or 'app'), job_id, status_code, status."""
    return L.job_status_labels(read_table(spark, folder, "query_events"), read_table(spark, folder, "app_events"))


JOB_STATUS_LABELS_SQL = (
    _QUERY_CODES_SQL
    + "," + _APP_CODES_SQL.strip()[len("WITH"):]
    + f"""
SELECT 'query' AS job_type, query_id AS job_id, status_code, {_NAME_SQL} AS status FROM qstatus
UNION ALL SELECT 'app', app_id, status_code, {_NAME_SQL} FROM astatus"""
)


def application_spans(spark: SparkSession, folder: str) -> DataFrame:
    """app_id, started_ms, ended_ms, duration_ms."""
    return L.application_spans(read_table(spark, folder, "app_events"))


APPLICATION_SPANS_SQL = """
SELECT app_id, min(ts_ms) FILTER (WHERE kind = 'application_start') AS started_ms,
  max(ts_ms) FILTER (WHERE kind = 'application_end') AS ended_ms,
  max(ts_ms) FILTER (WHERE kind = 'application_end') - min(ts_ms) FILTER (WHERE kind = 'application_start') AS duration_ms
FROM app_events GROUP BY app_id"""


def query_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status change of each query and the event that caused it."""
    return L.query_status_history(read_table(spark, folder, "query_events"))


QUERY_STATUS_HISTORY_SQL = _QUERY_CODES_SQL + """
SELECT query_id, seq, ts, status_code, previous_code FROM (
  SELECT query_id, seq, ts, code AS status_code,
    CAST(coalesce(lag(code) OVER (PARTITION BY query_id ORDER BY seq), 0) AS INTEGER) AS previous_code FROM setting)
WHERE status_code <> previous_code"""


def query_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: starts, failures, clean stops and restarts after a failure."""
    return L.query_restarts(read_table(spark, folder, "query_events"))


QUERY_RESTARTS_SQL = _QUERY_CODES_SQL + """
, s AS (SELECT *, coalesce(lag(code) OVER (PARTITION BY query_id ORDER BY seq), 0) AS prev FROM setting)
SELECT q.query_id, CAST(count(*) FILTER (WHERE code = 1) AS BIGINT) AS starts,
  CAST(count(*) FILTER (WHERE code = 2) AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE code = 3) AS BIGINT) AS clean_stops,
  CAST(count(*) FILTER (WHERE code = 1 AND prev = 2) AS BIGINT) AS restarts_after_failure
FROM (SELECT DISTINCT query_id FROM ev) q LEFT JOIN s USING (query_id) GROUP BY q.query_id"""


def query_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per query run: start, end, outcome, error, events and duration."""
    return L.query_runs(read_table(spark, folder, "query_events"))


QUERY_RUNS_SQL = """
WITH ev AS (SELECT DISTINCT ON (query_id, seq) * FROM query_events),
coded AS (SELECT *, CASE WHEN kind = 'query_started' THEN 1 WHEN kind = 'query_terminated' AND error IS NOT NULL THEN 2
    WHEN kind = 'query_terminated' THEN 3 END AS code FROM ev)
SELECT query_id, run_id,
  min(ts) FILTER (WHERE kind = 'query_started') AS started_at,
  max(ts) FILTER (WHERE kind = 'query_terminated') AS ended_at,
  ['WAITING','RUNNING','FAILED','FINISHED','KILLED','UNKNOWN'][coalesce(arg_max(code, seq) FILTER (WHERE code IS NOT NULL), 0) + 1] AS outcome,
  arg_max_null(error, seq) FILTER (WHERE kind = 'query_terminated') AS error,
  CAST(count(*) AS BIGINT) AS events,
  (epoch_us(max(ts) FILTER (WHERE kind = 'query_terminated')) - epoch_us(min(ts) FILTER (WHERE kind = 'query_started'))) / 1e6 AS duration_s
FROM coded GROUP BY query_id, run_id"""


def failure_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """signature, errors, jobs, first_ts, last_ts: which faults recur, and how many jobs they hit."""
    return L.failure_signatures(read_table(spark, folder, "query_events"), read_table(spark, folder, "app_events"))


FAILURE_SIGNATURES_SQL = r"""
WITH errors AS (
  SELECT 'q' || query_id AS job, error, ts FROM (SELECT DISTINCT ON (query_id, seq) * FROM query_events)
  WHERE kind = 'query_terminated' AND error IS NOT NULL
  UNION ALL
  SELECT 'a' || app_id, error, make_timestamptz(ts_ms * 1000) FROM (SELECT DISTINCT ON (app_id, seq) * FROM app_events)
  WHERE kind = 'receiver_error'),
lines AS (SELECT job, ts, list_filter(list_transform(regexp_split_to_array(coalesce(error, ''), '[\n\r]'),
    lambda x: trim(x, chr(9) || chr(11) || chr(12) || ' ')), lambda x: x <> '') AS l FROM errors)
SELECT regexp_replace(coalesce(l[1], ''), '[0-9]+', '#', 'g') AS signature, CAST(count(*) AS BIGINT) AS errors,
  CAST(count(DISTINCT job) AS BIGINT) AS jobs, min(ts) AS first_ts, max(ts) AS last_ts
FROM lines GROUP BY 1"""
