"""Reading the workload's tables, as batch DataFrames or as streams.

Each table is stored as Parquet under ``<folder>/<name>.parquet`` (a file or a folder of part
files). Streams need a fixed schema, so the schemas of the raw tables are declared here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyscope.sources.published import current_version, read_version

SCHEMAS: dict[str, T.StructType] = {
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "batches": T.StructType([
        T.StructField("app_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("submitted_ms", T.LongType()),
        T.StructField("started_ms", T.LongType()),
        T.StructField("ended_ms", T.LongType()),
    ]),
    "batch_inputs": T.StructType([
        T.StructField("app_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stream_id", T.IntegerType()),
        T.StructField("num_records", T.LongType()),
    ]),
    "input_streams": T.StructType([
        T.StructField("app_id", T.StringType()),
        T.StructField("stream_id", T.IntegerType()),
        T.StructField("stream_name", T.StringType()),
        T.StructField("registered_ms", T.LongType()),
    ]),
    "app_events": T.StructType([
        T.StructField("app_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("stream_id", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    "query_events": T.StructType([
        T.StructField("query_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("error", T.StringType()),
    ]),
    "progress_log": T.StructType([
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "metric_lines": T.StructType([
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "run_samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("heap_used_bytes", T.LongType()),
        T.StructField("heap_max_bytes", T.LongType()),
        T.StructField("gc_ms", T.LongType()),
        T.StructField("failed_tasks", T.LongType()),
        T.StructField("source_lag_rows", T.LongType()),
    ]),
    "executor_lines": T.StructType([
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "metric_rules": T.StructType([
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the workload as a batch DataFrame (columns pruned and filters pushed by Spark).

    In a folder whose tables change together (see ``tallyscope.sources.published``), this is the
    table as the newest version has it."""
    version = current_version(spark, folder)
    if version and name in version["tables"]:
        return read_version(spark, version, name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table as a file stream, each file picked up once in order of arrival.

    A table stored as a folder of part files (the usual layout on cluster storage) is streamed
    from that folder; a table stored as a single local file ``<name>.parquet`` is streamed from
    its parent folder with a file-name filter, since a file stream needs a folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    local = path.removeprefix("file:") if path.startswith("file:") or "://" not in path else None
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landing folder of Parquet files holding rows of table ``name``, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``: ``value``, plus ``file_name`` of its file."""
    from pyspark.sql import functions as F

    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_name"))
