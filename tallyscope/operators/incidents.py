"""Troubles of jobs: signs that belong together, and how loaded executors were meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.operators.batches import completed_batches, slow_batches
from tallyscope.operators.lifecycle import error_signature
from tallyscope.operators.ranking import with_session

GAP_MS = 600_000
#: How old an executor's reading may be when a batch ends.
READING_MS = 120_000
HEAP, TASKS = "jvm.heap.used", "executor.threadpool.activeTasks"


def _signs(app_events: DataFrame, batches: DataFrame, query_events: DataFrame) -> DataFrame:
    """Every error and slow batch of every job, with the time that it lasted."""
    error = F.struct("ts", "seq", error_signature(F.col("error")).alias("signature")).alias("first_error")
    none = F.lit(None).cast("struct<ts: timestamp, seq: bigint, signature: string>").alias("first_error")
    receivers = app_events.where("kind = 'receiver_error'").dropDuplicates(["app_id", "seq"]).select(
        F.lit("app").alias("job_type"), F.col("app_id").alias("job_id"), F.timestamp_millis("ts_ms").alias("ts"), "seq", "error")
    queries = query_events.where("kind = 'query_terminated' AND error IS NOT NULL").dropDuplicates(["query_id", "seq"]).select(
        F.lit("query").alias("job_type"), F.col("query_id").alias("job_id"), "ts", "seq", "error")
    slow = slow_batches(batches).select("app_id", "batch_id").join(completed_batches(batches), ["app_id", "batch_id"])
    return receivers.unionByName(queries).select(
        "job_type", "job_id", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), F.lit(1).alias("errors"),
        F.lit(0).alias("slow_batches"), error,
    ).unionByName(slow.select(
        F.lit("app").alias("job_type"), F.col("app_id").alias("job_id"), F.timestamp_millis("started_ms").alias("first_ts"),
        F.timestamp_millis("ended_ms").alias("last_ts"), F.lit(0).alias("errors"), F.lit(1).alias("slow_batches"), none))


def job_incidents(app_events: DataFrame, batches: DataFrame, query_events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per trouble of a job: errors and slow batches that follow each other within ``gap_ms``, with
    its start and end, their numbers and the signature of the first error. Signs are joined day by day
    first, so a job in constant trouble isn't ordered in one task."""
    keys = ["job_type", "job_id"]

    def joined(spans: DataFrame, by: list[str]) -> DataFrame:
        return with_session(spans, by, gap_ms).groupBy(*by, "_session").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("errors").alias("errors"),
            F.sum("slow_batches").alias("slow_batches"), F.min("first_error").alias("first_error")).drop("_session")

    signs = _signs(app_events, batches, query_events).withColumn("_day", F.floor(F.unix_seconds("first_ts") / 86_400))
    return joined(joined(signs, [*keys, "_day"]).drop("_day"), keys).select(
        *keys, F.col("first_ts").alias("started_ts"), F.col("last_ts").alias("ended_ts"), "errors", "slow_batches",
        F.col("first_error.signature").alias("first_signature"))


def slow_batch_executor_load(batches: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per slow batch: app_id, batch_id, processing_ms, and over the executors of its app that
    reported in the last ``READING_MS`` before it ended: their number, the heap that they used and
    their active tasks. Batches and samples meet by app and bin of time."""
    slow = slow_batches(batches).select("app_id", "batch_id", "processing_ms").join(
        completed_batches(batches).select("app_id", "batch_id", "ended_ms"), ["app_id", "batch_id"])
    parts = F.split("path", r"\.", 3)
    readings = samples.select(
        parts[0].alias("app_id"), parts[1].alias("executor"), parts[2].alias("metric"), F.unix_millis("ts").alias("at_ms"), "value",
    ).where(F.col("metric").isin(HEAP, TASKS)).withColumn("_bin", F.floor(F.col("at_ms") / READING_MS))
    last = F.floor(F.col("ended_ms") / READING_MS)
    near = slow.withColumn("_bin", F.explode(F.array(last - 1, last))).join(readings, ["app_id", "_bin"]).where(
        (F.col("at_ms") <= F.col("ended_ms")) & (F.col("at_ms") > F.col("ended_ms") - READING_MS))
    newest = near.groupBy("app_id", "batch_id", "executor").agg(*[
        F.max(F.when(F.col("metric") == metric, F.struct("at_ms", "value"))).alias(name) for metric, name in ((HEAP, "heap"), (TASKS, "tasks"))])
    loads = newest.groupBy("app_id", "batch_id").agg(
        F.count(F.lit(1)).alias("executors"), F.sum("heap.value").alias("heap_used_bytes"), F.sum("tasks.value").alias("active_tasks"))
    return slow.join(loads, ["app_id", "batch_id"], "left").select(
        "app_id", "batch_id", "processing_ms", F.coalesce("executors", F.lit(0)).cast("long").alias("executors"), "heap_used_bytes", "active_tasks")
