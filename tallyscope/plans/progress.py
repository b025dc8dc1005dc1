"""Jobs over query progress logs (``progress_log``) and query lifecycle events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallyscope.operators import lifecycle as L
from tallyscope.operators import progress as P
from tallyscope.sources import progress as S
from tallyscope.sources.tables import read_table


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return S.parse_progress(read_table(spark, folder, "progress_log"))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return P.current_reports(_reports(spark, folder))


# Valid report lines and the current report of each (query, batch), in SQL for the checks below.
_REPORTS_SQL = """
WITH parsed AS (
  SELECT logged_at, source_file, value,
    CASE WHEN json_valid(value) AND trim(value, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{%}'
      THEN CAST(value AS JSON) END AS j FROM progress_log),
reports AS (
  SELECT logged_at, j->>'$.id' AS query_id, j->>'$.runId' AS run_id, CAST(j->>'$.batchId' AS BIGINT) AS batch_id,
    CAST(strptime(j->>'$.timestamp', '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ) AS ts,
    CAST(j->>'$.numInputRows' AS BIGINT) AS num_input_rows,
    TRY_CAST(j->>'$.durationMs.triggerExecution' AS BIGINT) AS trigger_ms,
    coalesce(list_transform(CAST(j->'$.stateOperators' AS JSON[]), lambda o: {
        'num_rows_total': TRY_CAST(o->>'$.numRowsTotal' AS BIGINT),
        'memory_used_bytes': TRY_CAST(o->>'$.memoryUsedBytes' AS BIGINT)}), []) AS state_operators
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.batchId') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.numInputRows') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.timestamp') = 'VARCHAR'
    AND regexp_matches(j->>'$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z$')),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY query_id, batch_id
          ORDER BY ts DESC, logged_at DESC) AS rn FROM reports) WHERE rn = 1),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY batch_id DESC) AS rn
          FROM cur) WHERE rn = 1)
"""


def parse_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per valid report line, repeats kept."""
    return _reports(spark, folder)


PARSE_PROGRESS_SQL = _REPORTS_SQL + """
SELECT logged_at, query_id, run_id, batch_id, ts, num_input_rows, trigger_ms, state_operators FROM reports"""


def rejected_progress_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not valid reports, unchanged."""
    return S.rejected_progress_lines(read_table(spark, folder, "progress_log"))


REJECTED_PROGRESS_LINES_SQL = _REPORTS_SQL + """
SELECT logged_at, source_file, value FROM progress_log
EXCEPT ALL SELECT p.logged_at, p.source_file, p.value FROM parsed p
  WHERE p.j IS NOT NULL AND json_type(p.j, '$.id') = 'VARCHAR' AND json_type(p.j, '$.batchId') IN ('BIGINT', 'UBIGINT')
    AND json_type(p.j, '$.numInputRows') IN ('BIGINT', 'UBIGINT') AND json_type(p.j, '$.timestamp') = 'VARCHAR'
    AND regexp_matches(p.j->>'$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z$')"""


def last_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, input_rows of its latest current report."""
    return P.last_input_rows(_reports(spark, folder))


LAST_INPUT_ROWS_SQL = _REPORTS_SQL + "SELECT query_id, num_input_rows AS input_rows FROM latest"


def state_size(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, state_rows, state_bytes of the first state operator of the latest report."""
    return P.state_size(_reports(spark, folder))


STATE_SIZE_SQL = _REPORTS_SQL + """
SELECT query_id, state_operators[1].num_rows_total AS state_rows, state_operators[1].memory_used_bytes AS state_bytes
FROM latest"""


def processed_records(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, state_minus_input, total_input_rows."""
    return P.processed_records(_current(spark, folder))


PROCESSED_RECORDS_SQL = _REPORTS_SQL + """
SELECT l.query_id, l.state_operators[1].num_rows_total - l.num_input_rows AS state_minus_input,
  CAST(t.total AS BIGINT) AS total_input_rows
FROM latest l JOIN (SELECT query_id, sum(num_input_rows) AS total FROM cur GROUP BY query_id) t USING (query_id)"""


def query_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per current report: input_rate, processing_rate, latency_ms."""
    return P.query_rates(_current(spark, folder))


QUERY_RATES_SQL = _REPORTS_SQL + """
SELECT query_id, batch_id,
  CASE WHEN gap > 0 THEN num_input_rows / gap END AS input_rate,
  CASE WHEN trigger_ms > 0 THEN num_input_rows / (trigger_ms / 1000.0) END AS processing_rate,
  trigger_ms AS latency_ms
FROM (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY query_id ORDER BY batch_id))) / 1e6 AS gap FROM cur)"""


def state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per stateful query: first and last state rows, last bytes, rows gained per hour."""
    return P.state_growth(_current(spark, folder))


STATE_GROWTH_SQL = _REPORTS_SQL + """
, st AS (SELECT query_id, batch_id, ts, state_operators[1].num_rows_total AS r, state_operators[1].memory_used_bytes AS b
         FROM cur WHERE len(state_operators) > 0),
fl AS (SELECT query_id, arg_min({'ts': ts, 'r': r}, batch_id) AS f, arg_max({'ts': ts, 'r': r, 'b': b}, batch_id) AS l
       FROM st GROUP BY query_id)
SELECT query_id, f.r AS first_rows, l.r AS last_rows, l.b AS last_bytes,
  CASE WHEN epoch_us(l.ts) <> epoch_us(f.ts) THEN (l.r - f.r) / ((epoch_us(l.ts) - epoch_us(f.ts)) / 3.6e9) END AS rows_per_hour
FROM fl"""


def stalled_queries(spark: SparkSession, folder: str, stall_ms: int = 600_000, as_of: Column | None = None) -> DataFrame:
    """RUNNING queries whose newest report is more than ten minutes old, or that have none."""
    statuses = L.query_status(read_table(spark, folder, "query_events"))
    return P.stalled_queries(_reports(spark, folder), statuses, stall_ms, as_of)


def query_throughput_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: reports, input rows, empty reports, mean and max trigger time."""
    return P.query_throughput_summary(_current(spark, folder))


QUERY_THROUGHPUT_SUMMARY_SQL = _REPORTS_SQL + """
SELECT query_id, CAST(count(*) AS BIGINT) AS reports, CAST(sum(num_input_rows) AS BIGINT) AS total_input_rows,
  CAST(count(*) FILTER (WHERE num_input_rows = 0) AS BIGINT) AS empty_reports,
  avg(CAST(trigger_ms AS DOUBLE)) AS avg_trigger_ms, max(trigger_ms) AS max_trigger_ms
FROM cur GROUP BY query_id"""


def failed_queries_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed queries with reason, failure time, name and last progress."""
    events = read_table(spark, folder, "query_events")
    return P.failed_queries_report(events, L.query_status(events), _reports(spark, folder))


_STATUS_AND_REPORTS_SQL = _REPORTS_SQL + """,
ev AS (SELECT DISTINCT ON (query_id, seq) * FROM query_events),
setting AS (SELECT query_id, seq, CASE WHEN kind = 'query_started' THEN 1
    WHEN kind = 'query_terminated' AND error IS NOT NULL THEN 2 ELSE 3 END AS code
  FROM ev WHERE kind IN ('query_started', 'query_terminated')),
qstatus AS (SELECT q.query_id, coalesce(arg_max(s.code, s.seq), 0) AS status_code
  FROM (SELECT DISTINCT query_id FROM ev) q LEFT JOIN setting s USING (query_id) GROUP BY q.query_id)
"""

FAILED_QUERIES_REPORT_SQL = _STATUS_AND_REPORTS_SQL + """
, term AS (SELECT query_id, arg_max_null(error, seq) AS reason, arg_max(ts, seq) AS failed_at
           FROM ev WHERE kind = 'query_terminated' GROUP BY query_id),
names AS (SELECT query_id, arg_max(query_name, seq) AS query_name FROM ev WHERE query_name IS NOT NULL GROUP BY query_id)
SELECT q.query_id, n.query_name, t.reason, t.failed_at, l.batch_id AS last_batch_id, l.num_input_rows AS last_input_rows
FROM qstatus q JOIN term t USING (query_id) LEFT JOIN names n USING (query_id) LEFT JOIN latest l USING (query_id)
WHERE q.status_code = 2"""

STALLED_QUERIES_SQL = _STATUS_AND_REPORTS_SQL + """
, last AS (SELECT query_id, max(ts) AS last_report_ts FROM reports GROUP BY query_id)
SELECT q.query_id, l.last_report_ts,
  (epoch_us((SELECT max(ts) FROM reports)) - epoch_us(l.last_report_ts)) / 60000000.0 AS minutes_since
FROM qstatus q LEFT JOIN last l USING (query_id)
WHERE q.status_code = 1 AND (l.last_report_ts IS NULL
  OR epoch_us(l.last_report_ts) < epoch_us((SELECT max(ts) FROM reports)) - 600000 * 1000)"""


def query_recovery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that ran again after a restart, and stretches of batches that left no report."""
    return P.query_recovery_audit(_reports(spark, folder))


QUERY_RECOVERY_AUDIT_SQL = _REPORTS_SQL + """,
runs AS (SELECT query_id, batch_id, run_id, max(num_input_rows) AS n, min(ts) AS since FROM reports GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY query_id, batch_id ORDER BY since, run_id NULLS FIRST) AS nth FROM runs),
seen AS (SELECT query_id, batch_id, lag(batch_id) OVER (PARTITION BY query_id ORDER BY batch_id) AS before
  FROM (SELECT DISTINCT query_id, batch_id FROM reports))
SELECT query_id, 'rerun' AS kind, batch_id AS first_batch_id, batch_id AS last_batch_id,
  CAST(sum(n) FILTER (WHERE nth > 1) AS BIGINT) AS rows_again
FROM placed GROUP BY query_id, batch_id HAVING count(*) > 1
UNION ALL
SELECT query_id, 'missing', before + 1, batch_id - 1, NULL FROM seen WHERE batch_id - before > 1"""
