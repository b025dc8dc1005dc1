"""Plaintext metric lines (``path value epoch_seconds``) as samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.metric_text import format_metric_line, metric_fields_from_parts, metric_parts
from tallyscope.functions.once import with_column_once


def with_metric_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with the parsed fields in struct ``_m`` (``_m.valid`` tells good lines).

    The split, the number and the epoch are separate projection steps, so each is computed
    once per line even though the validity test refers to them several times."""
    pieces = metric_parts(value)
    staged = lines.withColumn("_mf_parts", pieces["_mf_parts"])
    staged = staged.withColumns({k: v for k, v in pieces.items() if k != "_mf_parts"})
    return with_column_once(staged, "_m", metric_fields_from_parts()).drop("_mf_parts", "_mf_number", "_mf_epoch")


def parse_metric_lines(lines: DataFrame) -> DataFrame:
    """One sample per valid line: path (byte-exact), value DOUBLE, ts, plus the other columns."""
    parsed = with_metric_fields(lines)
    keep = [c for c in lines.columns if c != "value"]
    return parsed.where("_m.valid").select(
        F.col("_m.path").alias("path"),
        F.col("_m.value").alias("value"),
        F.timestamp_seconds(F.col("_m.epoch")).alias("ts"),
        *keep,
    )


def rejected_metric_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines, unchanged, as often as they occur."""
    return with_metric_fields(lines).where(~F.col("_m.valid")).drop("_m")


def format_metric_lines(samples: DataFrame) -> DataFrame:
    """One ``path value epoch_seconds`` line per sample, in column ``value``."""
    return samples.select(format_metric_line("path", "value", "ts").alias("value"))
