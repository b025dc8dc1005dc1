"""Generic line streams in and results out.

``read_line_stream`` opens any line source Spark knows (``text`` folders for production and
tests, ``socket`` for demos) and stamps each line with its arrival time. ``write_stream``
emits a result on a fixed trigger; ``load_test_stream`` produces generated feed lines from
Spark's built-in ``rate-micro-batch`` source, so load tests need no separate feed process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyscope.operators.generate import MESSAGE_PREFIX, generate_messages


def read_line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options: str) -> DataFrame:
    """A stream of lines: ``value``, plus ``ts`` (arrival time) when the source has none."""
    reader = spark.readStream.format(fmt).options(**options)
    stream = reader.load(path) if path is not None else reader.load()
    if "ts" not in stream.columns:
        stream = stream.withColumn("ts", F.current_timestamp())
    return stream


def write_stream(df: DataFrame, fmt: str = "console", mode: str = "complete", interval: str | None = "10 seconds",
                 checkpoint: str | None = None, path: str | None = None, query_name: str | None = None,
                 **options: str) -> StreamingQuery:
    """Start ``df`` on a processing-time trigger of ``interval`` (``None``: process what is
    available, then stop). Console and memory sinks collect to the driver and suit small
    results only; file sinks (``parquet``) need a ``path`` and a ``checkpoint``."""
    writer = df.writeStream.outputMode(mode).format(fmt).options(**options)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def load_test_stream(spark: SparkSession, rows_per_batch: int = 50, prefix: str = MESSAGE_PREFIX,
                     step_ms: int = 100, seed: int = 42, max_size: int = 10) -> DataFrame:
    """Generated feed lines as a stream: ``seq`` (a counter from 0), ``ts`` (``step_ms`` apart,
    from the stream's start time) and ``value`` (prefix, counter, random base-36 tokens)."""
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch)
            .option("advanceMillisPerBatch", rows_per_batch * step_ms)
            .load())
    seq = rate.select(F.col("value").alias("seq"), F.col("timestamp").alias("ts"))
    return generate_messages(seq, "seq", prefix, max_size=max_size, seed=seed).select("seq", "ts", "value")
