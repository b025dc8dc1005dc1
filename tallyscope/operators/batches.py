"""Health figures of micro-batch apps from their listener records.

Tables: ``batches`` (one row per batch as last reported; copies possible), ``batch_inputs``
(records per input stream and batch) and ``input_streams`` (registered streams).

"Latest batch" figures are aggregations (``max`` over a struct led by ``batch_id``), which
Spark combines per partition before the shuffle, so an app holding a large share of all batches
does not land in a single task. Joins are on (app_id, batch_id), which spreads a hot app over
all shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.functions.timebuckets import hour_of_millis
from tallyscope.operators.ranking import top_n_per_group

BATCH_COLUMNS = ["app_id", "batch_id", "submitted_ms", "started_ms", "ended_ms"]
BATCH_INTERVAL_MS = 5000
#: Length of the submission ranges that a replay orders on their own.
REPLAY_RANGE_MS = 86_400_000


def distinct_batches(batches: DataFrame) -> DataFrame:
    """One row per (app_id, batch_id); repeated rows are copies of one report."""
    return batches.select(*BATCH_COLUMNS).dropDuplicates(["app_id", "batch_id"])


def completed_batches(batches: DataFrame) -> DataFrame:
    return distinct_batches(batches).where(F.col("ended_ms").isNotNull())


def registered_streams(input_streams: DataFrame) -> DataFrame:
    return input_streams.select("app_id", "stream_id").distinct()


def last_completed_batch(batches: DataFrame) -> DataFrame:
    """The completed batch with the largest batch_id of each app, with all its columns.

    batch_id is unique within an app (repeated rows are copies), so one ``max_by`` per numeric
    column picks the same batch, and the aggregation stays a hash aggregation."""
    return (
        batches.where(F.col("ended_ms").isNotNull())
        .groupBy("app_id")
        .agg(
            F.max("batch_id").alias("batch_id"),
            *[F.max_by(c, "batch_id").alias(c) for c in BATCH_COLUMNS[2:]],
        )
    )


def batch_delays(batches: DataFrame) -> DataFrame:
    """Scheduling, processing and total delay of every batch; NULL while an operand is NULL."""
    scheduling = F.col("started_ms") - F.col("submitted_ms")
    processing = F.col("ended_ms") - F.col("started_ms")
    return distinct_batches(batches).select(
        "app_id",
        "batch_id",
        scheduling.alias("scheduling_ms"),
        processing.alias("processing_ms"),
        (scheduling + processing).alias("total_delay_ms"),
    )


def stream_records(batch_inputs: DataFrame) -> DataFrame:
    """Records of each stream in each batch (several rows for one stream add up)."""
    return batch_inputs.groupBy("app_id", "batch_id", "stream_id").agg(
        F.sum("num_records").alias("num_records")
    )


def last_batch_records_by_stream(batches: DataFrame, batch_inputs: DataFrame,
                                 input_streams: DataFrame) -> DataFrame:
    """Records of each registered stream in its app's last completed batch, 0 when none."""
    last = last_completed_batch(batches).select("app_id", "batch_id")
    in_last = (
        batch_inputs.join(last, ["app_id", "batch_id"], "left_semi")
        .groupBy("app_id", "stream_id")
        .agg(F.sum("num_records").alias("num_records"))
    )
    return (
        registered_streams(input_streams)
        .join(in_last, ["app_id", "stream_id"], "left")
        .select("app_id", "stream_id", F.coalesce("num_records", F.lit(0)).cast("bigint").alias("num_records"))
    )


def last_batch_records(batches: DataFrame, batch_inputs: DataFrame, input_streams: DataFrame) -> DataFrame:
    """Records of each app's last completed batch over its registered streams (0 when none)."""
    return (
        last_batch_records_by_stream(batches, batch_inputs, input_streams)
        .groupBy("app_id")
        .agg(F.sum("num_records").cast("bigint").alias("records"))
    )


def last_batch_process_rate(batches: DataFrame, batch_inputs: DataFrame,
                            input_streams: DataFrame) -> DataFrame:
    """Records per second of the last completed batch: records / total delay * 1000.

    0.0 when the app has no completed batch; NULL when the total delay is 0.
    """
    last = last_completed_batch(batches)
    records = last_batch_records(batches, batch_inputs, input_streams)
    delay = F.col("ended_ms") - F.col("submitted_ms")
    rate = F.try_divide(F.col("records").cast("double"), delay.cast("double")) * F.lit(1000.0)
    rate = F.when(delay == 0, F.lit(None).cast("double")).otherwise(rate)
    return records.join(last, "app_id", "left").select(
        "app_id", F.when(F.col("batch_id").isNull(), F.lit(0.0)).otherwise(rate).alias("rate")
    )


def recent_batches(batches: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest batches of each app, in any state (a retention cut)."""
    ranked = top_n_per_group(
        distinct_batches(batches), ["app_id"], [F.col("batch_id").desc()], n, salt_cols=["batch_id"]
    )
    return ranked.select(*BATCH_COLUMNS)


def batch_backlog(batches: DataFrame) -> DataFrame:
    """Per app: waiting, running and completed batches."""
    b = distinct_batches(batches)
    return b.groupBy("app_id").agg(
        F.count_if(F.col("started_ms").isNull() & F.col("ended_ms").isNull()).alias("waiting"),
        F.count_if(F.col("started_ms").isNotNull() & F.col("ended_ms").isNull()).alias("running"),
        F.count_if(F.col("ended_ms").isNotNull()).alias("completed"),
    )


def slow_batches(batches: DataFrame, interval_ms: int = BATCH_INTERVAL_MS) -> DataFrame:
    """Completed batches whose processing took longer than the batch interval."""
    processing = F.col("ended_ms") - F.col("started_ms")
    return (
        completed_batches(batches)
        .where(processing > interval_ms)
        .select("app_id", "batch_id", processing.alias("processing_ms"),
                (F.col("ended_ms") - F.col("submitted_ms")).alias("total_delay_ms"))
    )


def batch_delay_percentiles(batches: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Per app: completed batches and the approximate 50th, 95th and 99th percentile of total
    delay, from a mergeable quantile sketch (rank error at most n / accuracy)."""
    d = (F.col("ended_ms") - F.col("submitted_ms"))
    q = F.percentile_approx(d, [0.5, 0.95, 0.99], accuracy)
    return (
        completed_batches(batches)
        .groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("batches"), q.alias("_q"))
        .select("app_id", "batches", *[F.col("_q")[i].cast("bigint").alias(name)
                                      for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])])
    )


def stream_record_totals(batches: DataFrame, batch_inputs: DataFrame, input_streams: DataFrame) -> DataFrame:
    """Per registered stream: records over completed batches and batches with input."""
    done = completed_batches(batches).select("app_id", "batch_id")
    per_batch = stream_records(batch_inputs).join(done, ["app_id", "batch_id"], "left_semi")
    totals = per_batch.groupBy("app_id", "stream_id").agg(
        F.sum("num_records").alias("records"),
        F.count_if(F.col("num_records") > 0).alias("batches_with_input"),
    )
    return registered_streams(input_streams).join(totals, ["app_id", "stream_id"], "left").select(
        "app_id", "stream_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("batches_with_input", F.lit(0)).cast("bigint").alias("batches_with_input"),
    )


def hourly_throughput(batches: DataFrame, batch_inputs: DataFrame) -> DataFrame:
    """Per app and UTC hour of completion: batches, records (all streams) and mean processing."""
    records = batch_inputs.groupBy("app_id", "batch_id").agg(F.sum("num_records").alias("records"))
    return (
        completed_batches(batches)
        .join(records, ["app_id", "batch_id"], "left")
        .groupBy("app_id", hour_of_millis("ended_ms").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
            F.avg((F.col("ended_ms") - F.col("started_ms")).cast("double")).alias("avg_processing_ms"),
        )
    )


def batch_delay_outliers(batches: DataFrame, min_batches: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Completed batches whose total delay exceeds their app's mean by more than ``sigmas``
    population standard deviations (apps with fewer than ``min_batches`` are skipped)."""
    done = completed_batches(batches).withColumn(
        "total_delay_ms", F.col("ended_ms") - F.col("submitted_ms")
    )
    stats = (
        done.groupBy("app_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(F.col("total_delay_ms").cast("double")).alias("_m"),
            F.stddev_pop(F.col("total_delay_ms").cast("double")).alias("_s"),
        )
        .where((F.col("_n") >= min_batches) & (F.col("_s") > 0))
    )
    return (
        done.join(stats, "app_id")
        .where(F.col("total_delay_ms") > F.col("_m") + F.lit(sigmas) * F.col("_s"))
        .select("app_id", "batch_id", "total_delay_ms",
                ((F.col("total_delay_ms") - F.col("_m")) / F.col("_s")).alias("z"))
    )


def batch_capacity_replay(batches: DataFrame, range_ms: int = REPLAY_RANGE_MS) -> DataFrame:
    """When each finished batch would start and end if its app ran one batch at a time, in order of
    submission, and how long it would wait.

    A batch ends at the work done up to it plus the largest idle time before any batch up to it:
    ``spent + max(submitted - spent before)``, a running sum and a running maximum. An app's batches
    are ordered range by range of submission times; a whole range acts on later ones like a single
    batch, so only one row per range is ordered across an app.
    """
    work = F.greatest(F.col("ended_ms") - F.col("started_ms"), F.lit(0))
    done = (
        completed_batches(batches).where(F.col("started_ms").isNotNull())
        .select("app_id", "batch_id", "submitted_ms", work.alias("_work"),
                F.floor(F.col("submitted_ms") / range_ms).alias("_range"))
    )
    so_far = (Window.partitionBy("app_id", "_range").orderBy("submitted_ms", "batch_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    done = done.withColumn("_spent", F.sum("_work").over(so_far))
    done = done.withColumn("_idle", F.max(F.col("submitted_ms") - F.col("_spent") + F.col("_work")).over(so_far))

    ranges = done.groupBy("app_id", "_range").agg(F.max("_spent").alias("_spent"), F.max("_idle").alias("_idle"))
    by_range = Window.partitionBy("app_id").orderBy("_range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("_total", F.sum("_spent").over(earlier))
    ranges = ranges.withColumn("_end", F.col("_total") + F.max(F.col("_idle") - F.col("_total") + F.col("_spent")).over(earlier))
    carry = ranges.select("app_id", "_range", F.lag("_end").over(by_range).alias("_free"))

    end = F.col("_spent") + F.greatest("_idle", "_free")
    return done.join(carry, ["app_id", "_range"]).select(
        "app_id", "batch_id", (end - F.col("_work")).alias("replay_start_ms"), end.alias("replay_end_ms"),
        (end - F.col("_work") - F.col("submitted_ms")).alias("wait_ms"),
    )
