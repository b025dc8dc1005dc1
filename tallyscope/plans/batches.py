"""Jobs over micro-batch listener records: ``batches``, ``batch_inputs``, ``input_streams``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyscope.operators import batches as B
from tallyscope.operators import incidents as I
from tallyscope.operators.outages import batches_during_outage
from tallyscope.sources.metric_lines import parse_metric_lines
from tallyscope.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _three(spark, folder):
    return _t(spark, folder, "batches"), _t(spark, folder, "batch_inputs"), _t(spark, folder, "input_streams")


# Distinct batches, completed batches and registered streams, as SQL views for the checks below.
_BASE_SQL = """
WITH b AS (SELECT DISTINCT app_id, batch_id, submitted_ms, started_ms, ended_ms FROM batches),
done AS (SELECT * FROM b WHERE ended_ms IS NOT NULL),
last AS (SELECT * FROM done WHERE (app_id, batch_id) IN (SELECT (app_id, max(batch_id)) FROM done GROUP BY app_id)),
reg AS (SELECT DISTINCT app_id, stream_id FROM input_streams),
by_stream AS (
  SELECT r.app_id, r.stream_id, CAST(coalesce(sum(i.num_records), 0) AS BIGINT) AS num_records
  FROM reg r LEFT JOIN last l ON l.app_id = r.app_id
  LEFT JOIN batch_inputs i ON i.app_id = r.app_id AND i.batch_id = l.batch_id AND i.stream_id = r.stream_id
  GROUP BY r.app_id, r.stream_id),
records AS (SELECT app_id, CAST(sum(num_records) AS BIGINT) AS records FROM by_stream GROUP BY app_id)
"""


def last_completed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The newest completed batch of each app with all its columns."""
    return B.last_completed_batch(_t(spark, folder, "batches"))


LAST_COMPLETED_BATCH_SQL = _BASE_SQL + "SELECT app_id, batch_id, submitted_ms, started_ms, ended_ms FROM last"


def batch_delays(spark: SparkSession, folder: str) -> DataFrame:
    """scheduling_ms, processing_ms and total_delay_ms of every batch."""
    return B.batch_delays(_t(spark, folder, "batches"))


BATCH_DELAYS_SQL = _BASE_SQL + """
SELECT app_id, batch_id, started_ms - submitted_ms AS scheduling_ms, ended_ms - started_ms AS processing_ms,
  (started_ms - submitted_ms) + (ended_ms - started_ms) AS total_delay_ms FROM b"""


def last_batch_records_by_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each registered stream in its app's last completed batch, zero-filled."""
    return B.last_batch_records_by_stream(*_three(spark, folder))


LAST_BATCH_RECORDS_BY_STREAM_SQL = _BASE_SQL + "SELECT app_id, stream_id, num_records FROM by_stream"


def last_batch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each app's last completed batch over its registered streams."""
    return B.last_batch_records(*_three(spark, folder))


LAST_BATCH_RECORDS_SQL = _BASE_SQL + "SELECT app_id, records FROM records"


def last_batch_process_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Records per second of each app's last completed batch."""
    return B.last_batch_process_rate(*_three(spark, folder))


LAST_BATCH_PROCESS_RATE_SQL = _BASE_SQL + """
SELECT r.app_id, CASE WHEN l.batch_id IS NULL THEN 0.0
  WHEN l.ended_ms - l.submitted_ms = 0 THEN NULL
  ELSE CAST(r.records AS DOUBLE) / CAST(l.ended_ms - l.submitted_ms AS DOUBLE) * 1000.0 END AS rate
FROM records r LEFT JOIN last l USING (app_id)"""


def recent_batches(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The ``n`` newest batches of each app."""
    return B.recent_batches(_t(spark, folder, "batches"), n)


RECENT_BATCHES_SQL = _BASE_SQL + """
SELECT app_id, batch_id, submitted_ms, started_ms, ended_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY batch_id DESC) AS rn FROM b) WHERE rn <= 1000"""


def batch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: waiting, running and completed batches."""
    return B.batch_backlog(_t(spark, folder, "batches"))


BATCH_BACKLOG_SQL = _BASE_SQL + """
SELECT app_id,
  CAST(count(*) FILTER (WHERE started_ms IS NULL AND ended_ms IS NULL) AS BIGINT) AS waiting,
  CAST(count(*) FILTER (WHERE started_ms IS NOT NULL AND ended_ms IS NULL) AS BIGINT) AS running,
  CAST(count(*) FILTER (WHERE ended_ms IS NOT NULL) AS BIGINT) AS completed
FROM b GROUP BY app_id"""


def slow_batches(spark: SparkSession, folder: str, interval_ms: int = B.BATCH_INTERVAL_MS) -> DataFrame:
    """Completed batches that took longer than the batch interval to process."""
    return B.slow_batches(_t(spark, folder, "batches"), interval_ms)


SLOW_BATCHES_SQL = _BASE_SQL + """
SELECT app_id, batch_id, ended_ms - started_ms AS processing_ms, ended_ms - submitted_ms AS total_delay_ms
FROM done WHERE ended_ms - started_ms > 5000"""


def batch_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: completed batches and approximate p50, p95, p99 of total delay."""
    return B.batch_delay_percentiles(_t(spark, folder, "batches"))


BATCH_DELAY_PERCENTILES_SQL = _BASE_SQL + """
, d AS (SELECT app_id, ended_ms - submitted_ms AS d,
          row_number() OVER (PARTITION BY app_id ORDER BY ended_ms - submitted_ms) AS rk,
          count(*) OVER (PARTITION BY app_id) AS n FROM done)
SELECT app_id, CAST(max(n) AS BIGINT) AS batches,
  max(d) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS p50_ms,
  max(d) FILTER (WHERE rk = greatest(1, ceil(0.95 * n))) AS p95_ms,
  max(d) FILTER (WHERE rk = greatest(1, ceil(0.99 * n))) AS p99_ms
FROM d GROUP BY app_id"""


def stream_record_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered stream: records and batches with input over completed batches."""
    return B.stream_record_totals(*_three(spark, folder))


STREAM_RECORD_TOTALS_SQL = _BASE_SQL + """
, per AS (SELECT i.app_id, i.stream_id, i.batch_id, sum(i.num_records) AS rec
          FROM batch_inputs i JOIN done USING (app_id, batch_id) GROUP BY ALL)
SELECT r.app_id, r.stream_id, CAST(coalesce(sum(rec), 0) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE rec > 0) AS BIGINT) AS batches_with_input
FROM reg r LEFT JOIN per p USING (app_id, stream_id) GROUP BY r.app_id, r.stream_id"""


def hourly_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per app and UTC hour: completed batches, records and mean processing time."""
    return B.hourly_throughput(_t(spark, folder, "batches"), _t(spark, folder, "batch_inputs"))


HOURLY_THROUGHPUT_SQL = _BASE_SQL + """
, rec AS (SELECT app_id, batch_id, sum(num_records) AS records FROM batch_inputs GROUP BY ALL)
SELECT app_id, to_timestamp((ended_ms // 3600000) * 3600) AS hour_start, CAST(count(*) AS BIGINT) AS batches,
  CAST(coalesce(sum(records), 0) AS BIGINT) AS records, avg(CAST(ended_ms - started_ms AS DOUBLE)) AS avg_processing_ms
FROM done LEFT JOIN rec USING (app_id, batch_id) GROUP BY ALL"""


def batch_delay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Completed batches more than three standard deviations slower than their app's mean."""
    return B.batch_delay_outliers(_t(spark, folder, "batches"))


BATCH_DELAY_OUTLIERS_SQL = _BASE_SQL + """
, d AS (SELECT app_id, batch_id, ended_ms - submitted_ms AS total_delay_ms FROM done),
s AS (SELECT app_id, count(*) AS n, avg(CAST(total_delay_ms AS DOUBLE)) AS m,
        stddev_pop(CAST(total_delay_ms AS DOUBLE)) AS s FROM d GROUP BY app_id)
SELECT app_id, batch_id, total_delay_ms, (total_delay_ms - m) / s AS z
FROM d JOIN s USING (app_id) WHERE n >= 30 AND s > 0 AND total_delay_ms > m + 3 * s"""


def batch_capacity_replay(spark: SparkSession, folder: str) -> DataFrame:
    """app_id, batch_id, replay_start_ms, replay_end_ms, wait_ms had each app run one batch at a time:
    apps whose waits keep growing need a longer batch interval."""
    return B.batch_capacity_replay(_t(spark, folder, "batches"))


BATCH_CAPACITY_REPLAY_SQL = _BASE_SQL + """,
w AS (SELECT app_id, batch_id, submitted_ms, greatest(ended_ms - started_ms, 0) AS work
  FROM done WHERE started_ms IS NOT NULL),
s AS (SELECT *, sum(work) OVER (PARTITION BY app_id ORDER BY submitted_ms, batch_id ROWS UNBOUNDED PRECEDING) AS spent
  FROM w),
e AS (SELECT *, spent + max(submitted_ms - spent + work)
    OVER (PARTITION BY app_id ORDER BY submitted_ms, batch_id ROWS UNBOUNDED PRECEDING) AS replay_end FROM s)
SELECT app_id, batch_id, CAST(replay_end - work AS BIGINT) AS replay_start_ms, CAST(replay_end AS BIGINT) AS replay_end_ms,
  CAST(replay_end - work - submitted_ms AS BIGINT) AS wait_ms FROM e"""


def batches_during_receiver_outage(spark: SparkSession, folder: str) -> DataFrame:
    """app_id, batch_id, stream_id, down_since_ms, num_records: finished batches that ran while a
    receiver was failing, and what its stream still delivered to them."""
    return batches_during_outage(*(read_table(spark, folder, n) for n in ("app_events", "batches", "batch_inputs")))


BATCHES_DURING_RECEIVER_OUTAGE_SQL = """
WITH ev AS (SELECT DISTINCT ON (app_id, seq) * FROM app_events),
errors AS (SELECT app_id, stream_id, seq, ts_ms AS down FROM ev WHERE kind = 'receiver_error' AND stream_id IS NOT NULL),
ends AS (SELECT e.app_id, e.stream_id, e.seq, e.down, min_by(x.ts_ms, x.seq) AS up, count(x.seq) > 0 AS over, min(x.seq) AS end_seq
  FROM errors e LEFT JOIN ev x ON x.app_id = e.app_id AND x.seq > e.seq
    AND (x.kind = 'application_end' OR x.kind = 'receiver_started' AND x.stream_id = e.stream_id) GROUP BY ALL),
outages AS (SELECT app_id, stream_id, min_by(down, seq) AS down, any_value(up) AS up, bool_or(over) AS over
  FROM ends GROUP BY app_id, stream_id, end_seq),
ran AS (SELECT DISTINCT ON (app_id, batch_id) * FROM batches WHERE started_ms IS NOT NULL AND ended_ms IS NOT NULL),
hit AS (SELECT r.app_id, r.batch_id, o.stream_id, min(o.down) AS down_since_ms FROM ran r JOIN outages o ON r.app_id = o.app_id
    AND r.ended_ms >= o.down AND (NOT o.over OR r.started_ms < o.up AND o.up > o.down) GROUP BY ALL)
SELECT h.app_id, h.batch_id, h.stream_id, h.down_since_ms, CAST(coalesce(sum(i.num_records), 0) AS BIGINT) AS num_records
FROM hit h LEFT JOIN batch_inputs i USING (app_id, batch_id, stream_id) GROUP BY ALL"""


def slow_batch_executor_load(spark: SparkSession, folder: str) -> DataFrame:
    """How loaded an app's executors were when a batch ran slowly."""
    return I.slow_batch_executor_load(_t(spark, folder, "batches"), parse_metric_lines(read_table(spark, folder, "executor_lines")))


SLOW_BATCH_EXECUTOR_LOAD_SQL = _BASE_SQL + r""",
slow AS (SELECT app_id, batch_id, ended_ms, ended_ms - started_ms AS processing_ms FROM done WHERE ended_ms - started_ms > 5000),
f AS (SELECT string_split(value, ' ') AS p FROM executor_lines),
samples AS (SELECT string_split(p[1], '.') AS s, CAST(p[2] AS DOUBLE) AS value, 1000 * CAST(p[3] AS BIGINT) AS at_ms FROM f
  WHERE len(p) = 3 AND p[1] <> '' AND regexp_matches(p[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND regexp_matches(p[3], '^[+-]?[0-9]+$') AND TRY_CAST(p[3] AS HUGEINT) BETWEEN 0 AND 253402300799),
near AS (SELECT b.app_id, b.batch_id, s[2] AS executor, array_to_string(s[3:], '.') AS metric, arg_max(value, (at_ms, value)) AS value
  FROM slow b JOIN samples ON b.app_id = s[1] AND at_ms <= ended_ms AND at_ms > ended_ms - 120000
  WHERE array_to_string(s[3:], '.') IN ('jvm.heap.used', 'executor.threadpool.activeTasks') GROUP BY ALL),
loads AS (SELECT app_id, batch_id, count(DISTINCT executor) AS executors, sum(value) FILTER (metric = 'jvm.heap.used') AS heap_used_bytes,
    sum(value) FILTER (metric <> 'jvm.heap.used') AS active_tasks FROM near GROUP BY ALL)
SELECT app_id, batch_id, processing_ms, CAST(coalesce(executors, 0) AS BIGINT) AS executors, heap_used_bytes, active_tasks
FROM slow LEFT JOIN loads USING (app_id, batch_id)"""
