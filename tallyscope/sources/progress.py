"""Query progress reports from JSON log lines.

A line is a report when it is one JSON object whose ``id`` is a string, ``batchId`` an
integer, ``timestamp`` an ISO-8601 UTC string and ``numInputRows`` an integer. Lines are parsed
once into Spark's VARIANT type, which keeps the JSON type of every field, so a numeric ``id`` or
a fractional ``batchId`` is told apart from the real thing without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyscope.functions.once import with_column_once

STATE_OPERATOR = T.StructType([
    T.StructField("num_rows_total", T.LongType()),
    T.StructField("memory_used_bytes", T.LongType()),
])

REPORT_COLUMNS = [
    "query_id", "run_id", "batch_id", "ts", "num_input_rows", "trigger_ms", "state_operators",
]

_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


# Fields whose JSON type decides whether a line is a report: (JSON path, staged column, type).
_CHECKED_FIELDS = [
    ("$.id", "_pr_id", "STRING"),
    ("$.batchId", "_pr_batch", "BIGINT"),
    ("$.numInputRows", "_pr_rows", "BIGINT"),
    ("$.timestamp", "_pr_ts", "STRING"),
]
_STAGED = ["_pr_v", *[c for _, c, _ in _CHECKED_FIELDS]]


def _report_struct() -> Column:
    """STRUCT of the typed report fields, plus ``valid``, from the staged VARIANT columns."""
    v = F.col("_pr_v")
    # JSON allows space, tab, line feed and carriage return around the object.
    text = F.regexp_replace(F.col("_pr_text"), r"^[ \t\n\r]+|[ \t\n\r]+\z", "")
    ts_text = F.try_variant_get(F.col("_pr_ts"), "$", "string")
    ts = F.try_to_timestamp(F.regexp_replace(ts_text, "Z$", "+00:00"))
    valid = text.startswith("{") & text.endswith("}") & v.isNotNull()
    for _, col, json_type in _CHECKED_FIELDS:
        valid = valid & (F.schema_of_variant(F.col(col)) == json_type)
    valid = valid & ts_text.rlike(_TIMESTAMP_PATTERN) & ts.isNotNull()
    operators = F.try_variant_get(
        v, "$.stateOperators", "array<struct<numRowsTotal: bigint, memoryUsedBytes: bigint>>"
    )
    operators = F.coalesce(
        F.transform(
            operators,
            lambda o: F.struct(
                o["numRowsTotal"].alias("num_rows_total"),
                o["memoryUsedBytes"].alias("memory_used_bytes"),
            ),
        ),
        F.array().cast(T.ArrayType(STATE_OPERATOR)),
    )
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.try_variant_get(F.col("_pr_id"), "$", "string").alias("query_id"),
        F.try_variant_get(v, "$.runId", "string").alias("run_id"),
        F.try_variant_get(F.col("_pr_batch"), "$", "bigint").alias("batch_id"),
        F.date_trunc("millisecond", ts).alias("ts"),
        F.try_variant_get(F.col("_pr_rows"), "$", "bigint").alias("num_input_rows"),
        F.try_variant_get(v, "$.durationMs.triggerExecution", "bigint").alias("trigger_ms"),
        operators.alias("state_operators"),
    )


def with_parsed_reports(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with a ``report`` struct column (``report.valid`` tells reports from junk).

    Each line is parsed once into a VARIANT and each checked field is looked up once; the
    type test and the typed value both come from that lookup."""
    staged = lines.withColumn("_pr_text", F.col(value)).withColumn("_pr_v", F.try_parse_json(F.col(value)))
    staged = staged.withColumns({col: F.try_variant_get(F.col("_pr_v"), path, "variant")
                                 for path, col, _ in _CHECKED_FIELDS})
    return with_column_once(staged, "report", _report_struct()).drop("_pr_text", *_STAGED)


def parse_progress(lines: DataFrame) -> DataFrame:
    """One row per report line (repeats and idle re-reports kept): logged_at and typed fields."""
    parsed = with_parsed_reports(lines)
    return parsed.where("report.valid").select(
        "logged_at", *[F.col(f"report.{c}").alias(c) for c in REPORT_COLUMNS]
    )


def rejected_progress_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid reports, unchanged, as often as they occur."""
    parsed = with_parsed_reports(lines)
    return parsed.where(~F.col("report.valid")).select("logged_at", "source_file", "value")


def as_progress_log(lines: DataFrame) -> DataFrame:
    """Raw progress lines (a ``value`` column, batch or stream - for example from
    ``spark.read.text`` or ``streaming.io.read_line_stream``) in the progress log layout:
    ``logged_at`` (the line's ``ts`` if it has one, else the time it is read), ``source_file``
    (the file it came from) and ``value``."""
    logged_at = F.col("ts") if "ts" in lines.columns else F.current_timestamp()
    return lines.select(logged_at.alias("logged_at"), F.col("_metadata.file_path").alias("source_file"), "value")
