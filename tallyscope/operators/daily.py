"""One table of what every job did each day, for apps and structured queries together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.functions.status import UNKNOWN, WAITING, app_event_code, query_event_code, status_name
from tallyscope.functions.timebuckets import utc_day
from tallyscope.operators.batches import completed_batches

KEYS = ["day", "job_type", "job_id"]


def _activity(df: DataFrame, job_type: str, ts: Column, **figures: Column) -> DataFrame:
    """Rows of a table in the common form; figures that it doesn't have are 0, or NULL for events."""
    def figure(name: str) -> Column:
        return F.coalesce(figures.get(name, F.lit(0)).cast("bigint"), F.lit(0)).alias(name)

    return df.select(
        utc_day(ts).alias("day"), F.lit(job_type).alias("job_type"), F.col(f"{job_type}_id").alias("job_id"),
        figure("failures"), figure("records"), figure("busy_ms"),
        figures.get("seq", F.lit(None)).cast("bigint").alias("_seq"), figures.get("code", F.lit(None)).cast("int").alias("_code"),
    )


def daily_job_report(app_events: DataFrame, batches: DataFrame, batch_inputs: DataFrame, query_events: DataFrame,
                     current: DataFrame) -> DataFrame:
    """Per UTC day and job with any activity: day, job_type, job_id, status, failures, records, busy_ms.

    ``status`` is the job's status at the end of the day, by all its events so far; ``current`` are
    the current progress reports. Everything is summed per job and day first, so that only one row
    a day is ordered to carry a status on to days without events."""
    inputs = batch_inputs.groupBy("app_id", "batch_id").agg(F.sum("num_records").alias("_records"))
    error = (F.col("kind") == "query_terminated") & F.col("error").isNotNull()
    parts = [
        _activity(app_events.dropDuplicates(["app_id", "seq"]), "app", F.timestamp_millis("ts_ms"),
                  failures=F.col("kind") == "receiver_error", seq=F.col("seq"), code=app_event_code()),
        _activity(completed_batches(batches).join(inputs, ["app_id", "batch_id"], "left"), "app",
                  F.timestamp_millis("ended_ms"), records=F.col("_records"), busy_ms=F.col("ended_ms") - F.col("started_ms")),
        _activity(query_events.dropDuplicates(["query_id", "seq"]), "query", F.col("ts"),
                  failures=error, seq=F.col("seq"), code=query_event_code()),
        _activity(current, "query", F.col("ts"), records=F.col("num_input_rows"), busy_ms=F.col("trigger_ms")),
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    daily = every.groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in ("failures", "records", "busy_ms")],
        F.max("_seq").alias("_seq"),
        F.max(F.when(F.col("_code").isNotNull(), F.struct("_seq", "_code"))).alias("_set"),
    )
    so_far = Window.partitionBy("job_type", "job_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    code = F.when(F.max("_seq").over(so_far).isNull(), F.lit(UNKNOWN)).otherwise(
        F.coalesce(F.max("_set").over(so_far)["_code"], F.lit(WAITING)))
    return daily.withColumn("_status", code).select(
        *KEYS, status_name("_status").alias("status"), "failures", "records", "busy_ms")
