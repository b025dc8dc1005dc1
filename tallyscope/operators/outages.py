"""Batches that ran while a receiver was failing.

An outage of an input stream starts at an error of its receiver and ends when the receiver starts again or
the app ends. Outages and batches are both cut into bins of time and meet by app and bin, so an app with
many batches is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.operators.batches import completed_batches, stream_records
from tallyscope.operators.ranking import with_previous

#: Event numbers that are ordered on their own, and the length of a bin of time.
EVENTS_PER_RANGE, BIN_MS = 1_000_000, 3_600_000


def receiver_outages(app_events: DataFrame) -> DataFrame:
    """app_id, stream_id, down_since_ms, up_again_ms (NULL: not yet) of every outage. Errors before its
    end belong to an outage; the order of events is that of their numbers."""
    events = app_events.where(F.col("kind").isin("receiver_error", "receiver_started", "application_end")).select(
        "app_id", "seq", "ts_ms", "kind", "stream_id").dropDuplicates(["app_id", "seq"])
    of_streams = events.where("kind != 'application_end' AND stream_id IS NOT NULL")
    failing = of_streams.where("kind = 'receiver_error'").select("app_id", "stream_id").distinct()
    ends = events.where("kind = 'application_end'").drop("stream_id").join(failing, "app_id")
    steps = of_streams.join(failing, ["app_id", "stream_id"], "left_semi").unionByName(ends).withColumn(
        "down", F.col("kind") == "receiver_error")
    keys, ranges = ["app_id", "stream_id"], F.floor(F.col("seq") / EVENTS_PER_RANGE)
    # Where a stream goes down or comes up again; the two alternate.
    turns = with_previous(steps, keys, "seq", ["down"], ranges).where(F.col("down") != F.coalesce("prev_down", F.lit(False))).select(
        *keys, "seq", "ts_ms", "down")
    over = with_previous(turns, keys, "seq", ["ts_ms"], ranges).where("NOT down").select(
        *keys, F.col("prev_ts_ms").alias("down_since_ms"), F.col("ts_ms").alias("up_again_ms"))
    still = turns.groupBy(*keys).agg(F.max_by(F.struct("down", "ts_ms"), "seq").alias("_t")).where("_t.down").select(
        *keys, F.col("_t.ts_ms").alias("down_since_ms"), F.lit(None).cast("long").alias("up_again_ms"))
    return over.unionByName(still)


def batches_during_outage(app_events: DataFrame, batches: DataFrame, batch_inputs: DataFrame, bin_ms: int = BIN_MS) -> DataFrame:
    """app_id, batch_id, stream_id, down_since_ms (of the earliest outage) and num_records (what the
    stream still delivered to the batch) of every finished batch and stream that was down meanwhile."""
    ran = completed_batches(batches).where("started_ms IS NOT NULL").select("app_id", "batch_id", "started_ms", "ended_ms")
    # An outage that goes on covers batches up to the app's last one.
    last = ran.groupBy("app_id").agg(F.max("ended_ms").alias("_last"))
    outages = receiver_outages(app_events).join(last, "app_id").withColumn(
        "_end", F.coalesce("up_again_ms", F.col("_last") + 1)).where("_end > down_since_ms")

    def binned(df: DataFrame, begin: Column, end: Column) -> DataFrame:
        first, final = F.floor(begin / bin_ms), F.floor(end / bin_ms)
        return df.withColumn("_first", first).withColumn("_bin", F.explode(F.sequence(first, F.greatest(first, final))))

    down = binned(outages.withColumn("_end", F.least("_end", F.greatest("_last", "down_since_ms") + 1)), F.col("down_since_ms"), F.col("_end"))
    down = down.select("app_id", "_bin", "stream_id", "down_since_ms", "_end", F.col("_first").alias("_down_first"))
    both = binned(ran, F.col("started_ms"), F.col("ended_ms")).join(down, ["app_id", "_bin"]).where(
        (F.col("_bin") == F.greatest("_first", "_down_first"))  # a pair counts in its first common bin only
        & (F.col("started_ms") < F.col("_end")) & (F.col("ended_ms") >= F.col("down_since_ms")))
    affected = both.groupBy("app_id", "batch_id", "stream_id").agg(F.min("down_since_ms").alias("down_since_ms"))
    return affected.join(stream_records(batch_inputs), ["app_id", "batch_id", "stream_id"], "left").select(
        "app_id", "batch_id", "stream_id", "down_since_ms", F.coalesce("num_records", F.lit(0)).cast("long").alias("num_records"))
