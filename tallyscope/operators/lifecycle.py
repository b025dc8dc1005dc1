"""Job status and failures from lifecycle events.

Structured queries report ``query_events`` (started, progress, idle, terminated); micro-batch
apps report listener ``app_events``. Rows equal in (job, seq) are copies of one event. Because
no new status depends on the old one, the current status is the code of the last
status-setting event: a ``max_by`` aggregation that Spark evaluates partially per partition,
so it gives the same answer as a sequential fold whatever the row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.status import app_event_code, query_event_code, status_name
from tallyscope.operators.ranking import with_previous

# Event sequence numbers per ordering range when finding the previous status change.
EVENTS_PER_RANGE = 1_000_000


def label_status(df: DataFrame, code: str = "status_code") -> DataFrame:
    """``df`` with ``status``, the name of its status code (UNKNOWN for NULL or out of range)."""
    return df.withColumn("status", status_name(code))


def _latest_code(code, seq: str = "seq"):
    setting = code.isNotNull()
    return F.coalesce(F.max_by(code, F.when(setting, F.col(seq))), F.lit(0)).cast("int")


def query_status(query_events: DataFrame) -> DataFrame:
    """query_id, status_code, status of every query in the events."""
    code = query_event_code()
    return (
        query_events.groupBy("query_id")
        .agg(_latest_code(code).alias("status_code"))
        .withColumn("status", status_name("status_code"))
    )


def app_status(app_events: DataFrame) -> DataFrame:
    """app_id, status_code, status of every app in the events."""
    code = app_event_code()
    return (
        app_events.groupBy("app_id")
        .agg(_latest_code(code).alias("status_code"))
        .withColumn("status", status_name("status_code"))
    )


def failure_reasons(query_events: DataFrame) -> DataFrame:
    """Error text of each query's latest termination, verbatim; NULL after a clean stop."""
    terminated = F.col("kind") == "query_terminated"
    return query_events.groupBy("query_id").agg(
        F.max_by(F.when(terminated, F.col("error")), F.when(terminated, F.col("seq"))).alias("reason")
    )


def receiver_errors(app_events: DataFrame) -> DataFrame:
    """Latest receiver_error of each (app, stream): seq, ts_ms, active, error (never cleared)."""
    errors = app_events.where((F.col("kind") == "receiver_error") & F.col("stream_id").isNotNull())
    latest = F.max_by(F.struct("seq", "ts_ms", "active", "error"), "seq").alias("_e")
    return errors.groupBy("app_id", "stream_id").agg(latest).select(
        "app_id", "stream_id", "_e.seq", "_e.ts_ms", "_e.active", "_e.error"
    )


def receiver_error_counts(app_events: DataFrame) -> DataFrame:
    """Per (app, stream): errors, distinct messages, first and last error time."""
    errors = (
        app_events.where((F.col("kind") == "receiver_error") & F.col("stream_id").isNotNull())
        .dropDuplicates(["app_id", "seq"])
    )
    return errors.groupBy("app_id", "stream_id").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("error").alias("distinct_messages"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )


def job_status_labels(query_events: DataFrame, app_events: DataFrame) -> DataFrame:
    """All queries and apps with their status code and name, in one table."""
    queries = query_status(query_events).select(
        F.lit("query").alias("job_type"), F.col("query_id").alias("job_id"), "status_code", "status"
    )
    apps = app_status(app_events).select(
        F.lit("app").alias("job_type"), F.col("app_id").alias("job_id"), "status_code", "status"
    )
    return queries.unionByName(apps)


def application_spans(app_events: DataFrame) -> DataFrame:
    """First application start and last application end of each app, and the time between."""
    kind = F.col("kind")
    return (
        app_events.groupBy("app_id")
        .agg(
            F.min(F.when(kind == "application_start", F.col("ts_ms"))).alias("started_ms"),
            F.max(F.when(kind == "application_end", F.col("ts_ms"))).alias("ended_ms"),
        )
        .withColumn("duration_ms", F.col("ended_ms") - F.col("started_ms"))
    )


def _status_setting_query_events(query_events: DataFrame) -> DataFrame:
    """Distinct status-setting events with the code each sets and the code before it.

    Only started/terminated events set a status, so only a query's lifecycle changes are
    ordered, not its (far more numerous) progress events, and they are ordered range by range
    of ``seq``.
    """
    events = (
        query_events.withColumn("status_code", query_event_code())
        .where(F.col("status_code").isNotNull())
        .dropDuplicates(["query_id", "seq"])
    )
    bucket = F.floor(F.col("seq") / EVENTS_PER_RANGE)
    with_prev = with_previous(events, ["query_id"], "seq", ["status_code"], bucket)
    return with_prev.withColumn("previous_code", F.coalesce("prev_status_code", F.lit(0)).cast("int")).drop(
        "prev_seq", "prev_status_code"
    )


def query_status_history(query_events: DataFrame) -> DataFrame:
    """Every event that changed a query's status: query_id, seq, ts, status_code, previous_code."""
    return (
        _status_setting_query_events(query_events)
        .where(F.col("status_code") != F.col("previous_code"))
        .select("query_id", "seq", "ts", "status_code", "previous_code")
    )


def query_restarts(query_events: DataFrame) -> DataFrame:
    """Per query: starts, failures, clean stops and starts that directly follow a failure."""
    setting = _status_setting_query_events(query_events)
    code = F.col("status_code")
    per_query = setting.groupBy("query_id").agg(
        F.count_if(code == 1).alias("starts"),
        F.count_if(code == 2).alias("failures"),
        F.count_if(code == 3).alias("clean_stops"),
        F.count_if((code == 1) & (F.col("previous_code") == 2)).alias("restarts_after_failure"),
    )
    all_queries = query_events.select("query_id").distinct()
    return all_queries.join(per_query, "query_id", "left").fillna(
        0, ["starts", "failures", "clean_stops", "restarts_after_failure"]
    )


def query_runs(query_events: DataFrame) -> DataFrame:
    """One row per run of each query: when it started and ended, how it ended, and its error.

    outcome is the status of the run's last status-setting event (RUNNING while it has not
    terminated); duration_s is NULL while the run has not both started and ended."""
    events = query_events.dropDuplicates(["query_id", "seq"])
    code = query_event_code()
    started = F.col("kind") == "query_started"
    terminated = F.col("kind") == "query_terminated"
    runs = events.groupBy("query_id", "run_id").agg(
        F.min(F.when(started, F.col("ts"))).alias("started_at"),
        F.max(F.when(terminated, F.col("ts"))).alias("ended_at"),
        F.max_by(code, F.when(code.isNotNull(), F.col("seq"))).alias("_code"),
        F.max_by(F.when(terminated, F.col("error")), F.when(terminated, F.col("seq"))).alias("error"),
        F.count(F.lit(1)).alias("events"),
    )
    outcome = F.coalesce(F.col("_code"), F.lit(0)).cast("int")
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / F.lit(1e6)
    return runs.select(
        "query_id", "run_id", "started_at", "ended_at", status_name(outcome).alias("outcome"), "error",
        "events", duration.alias("duration_s"),
    )


_BLANKS = "\t\n\x0b\x0c\r "


def error_signature(error: Column) -> Column:
    """First line of an error text that isn't blank, trimmed, each number in it written as ``#``;
    '' for a NULL or blank text."""
    line = F.rtrim(F.regexp_extract(error, r"[^\x09-\x0D\x20][^\n\r]*", 0), F.lit(_BLANKS))
    return F.coalesce(F.regexp_replace(line, "[0-9]+", "#"), F.lit(""))


def failure_signatures(query_events: DataFrame, app_events: DataFrame) -> DataFrame:
    """Per error signature: errors of queries and receivers, jobs that had it, first and last time.

    Errors are counted per signature and job first, so a fault that hits everything at once doesn't
    meet in one task."""
    failed = query_events.where((F.col("kind") == "query_terminated") & F.col("error").isNotNull())
    broken = app_events.where(F.col("kind") == "receiver_error")
    errors = (
        failed.dropDuplicates(["query_id", "seq"])
        .select(F.lit("query").alias("_type"), F.col("query_id").alias("_job"), "error", "ts")
        .unionByName(
            broken.dropDuplicates(["app_id", "seq"])
            .select(F.lit("app").alias("_type"), F.col("app_id").alias("_job"), "error", F.timestamp_millis("ts_ms").alias("ts")))
    )
    per_job = errors.groupBy(error_signature(F.col("error")).alias("signature"), "_type", "_job").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return per_job.groupBy("signature").agg(
        F.sum("_n").alias("errors"), F.count(F.lit(1)).alias("jobs"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
    )
