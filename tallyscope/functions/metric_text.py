"""The plaintext metric line format ``path value epoch_seconds``.

A line is valid when splitting it on single spaces gives exactly three non-empty fields: the
path, a finite number (optional sign, decimal or exponent notation) and an integer count of
epoch seconds in [0, 253402300799] (up to the end of year 9999). Anything else - tabs, double
spaces, a trailing carriage return, text values, epoch milliseconds - is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` (not ``$``): the JVM's ``$`` also matches before a trailing line break such as ``\r``.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
MAX_EPOCH_SECONDS = 253402300799
LARGEST_EXACT_INTEGER = 2**53


def metric_parts(line: str | Column = "value") -> dict[str, Column]:
    """The pieces of a line, each to be computed once: fields, number and epoch (NULL when the
    text is not of that form)."""
    v = F.col(line) if isinstance(line, str) else line
    parts = F.split(v, " ", -1)
    num_text = F.get(F.col("_mf_parts"), 1)
    epoch_text = F.get(F.col("_mf_parts"), 2)
    return {
        "_mf_parts": parts,
        "_mf_number": F.when(num_text.rlike(NUMBER_PATTERN), num_text.try_cast("double")),
        "_mf_epoch": F.when(epoch_text.rlike(INTEGER_PATTERN), epoch_text.try_cast("decimal(38,0)")),
    }


def metric_fields_from_parts() -> Column:
    """STRUCT<path, value DOUBLE, epoch BIGINT, valid BOOLEAN> from the columns of ``metric_parts``."""
    parts, number, epoch = F.col("_mf_parts"), F.col("_mf_number"), F.col("_mf_epoch")
    path = F.get(parts, 0)
    valid = (
        parts.isNotNull()
        & (F.size(parts) == 3)
        & (F.length(path) > 0)
        & number.isNotNull()
        & ~F.isnan(number)
        & (F.abs(number) != F.lit(float("inf")))
        & epoch.isNotNull()
        & epoch.between(0, MAX_EPOCH_SECONDS)
    )
    return F.struct(
        path.alias("path"),
        number.alias("value"),
        epoch.cast("bigint").alias("epoch"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def format_number(value: str | Column) -> Column:
    """Text of a double that parses back to the same double.

    Integral values within 2^53 print as plain integers; others use the JVM's shortest
    round-trip form (for example ``0.25`` or ``1.0E20``).
    """
    x = F.col(value) if isinstance(value, str) else value
    integral = (x == F.floor(x)) & (F.abs(x) <= F.lit(float(LARGEST_EXACT_INTEGER)))
    return F.when(integral, x.cast("bigint").cast("string")).otherwise(x.cast("string"))


def format_metric_line(path: str | Column, value: str | Column, ts: str | Column) -> Column:
    """``path value epoch_seconds`` for one sample."""
    p = F.col(path) if isinstance(path, str) else path
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.concat_ws(" ", p, format_number(value), F.unix_seconds(t).cast("string"))
