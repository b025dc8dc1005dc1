"""Queries that fall silent.

A query's signs of life are joined into spans: times that follow each other within the allowed silence.
Where a span ends and the next one begins later, or nothing follows although other queries go on, the
query was silent. New times only lengthen spans, join them or add some, in whatever order they arrive,
so a few spans per query are all that has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.operators.ranking import with_session

SILENCE_MS = 15_000
#: Length of the ranges in which a query's times are ordered on their own.
RANGE_SECONDS = 86_400


def signs_of_life(reports: DataFrame, query_events: DataFrame) -> DataFrame:
    """query_id, ts, ended: when each query showed a sign of life, or was terminated."""
    return reports.select("query_id", "ts", F.lit(False).alias("ended")).unionByName(
        query_events.select("query_id", "ts", (F.col("kind") == "query_terminated").alias("ended")))


def _joined(spans: DataFrame, keys: list[str], silence_ms: int) -> DataFrame:
    """``spans`` of equal ``keys`` that lie no more than the silence apart, as one."""
    last = F.max(F.struct("last_ts", "ended")).alias("_last")
    return with_session(spans, keys, silence_ms).groupBy(*keys, "_session").agg(F.min("first_ts").alias("first_ts"), last).select(
        *keys, "first_ts", "_last.last_ts", "_last.ended")


def spans_of(signs: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """query_id, first_ts, last_ts, ended: spans of life; ``ended`` if the query was terminated at the
    last time of one. A busy query is ordered day by day first."""
    times = signs.where("query_id IS NOT NULL AND ts IS NOT NULL").select(
        "query_id", F.floor(F.unix_seconds("ts") / RANGE_SECONDS).alias("_range"),
        F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "ended")
    return joined_spans(_joined(times, ["query_id", "_range"], silence_ms), silence_ms)


def joined_spans(spans: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Old and new spans of all queries, joined where they meet."""
    return _joined(spans, ["query_id"], silence_ms).select("query_id", "first_ts", "last_ts", "ended")


def silence_alarms(spans: DataFrame, newest_us: int | None, silence_ms: int = SILENCE_MS) -> DataFrame:
    """query_id, last_sign_ts, raised_ts, cleared_ts (NULL while open): one row per silence.

    ``newest_us`` is the newest time of all queries, or the present, in microseconds since 1970."""
    following = F.lead("first_ts").over(Window.partitionBy("query_id").orderBy("first_ts"))
    raised = F.timestamp_micros(F.unix_micros("last_ts") + 1000 * silence_ms)
    silent = F.col("cleared_ts").isNotNull() | (F.unix_micros("raised_ts") < F.lit(newest_us).cast("long"))
    return spans.select("query_id", F.col("last_ts").alias("last_sign_ts"), raised.alias("raised_ts"),
                        following.alias("cleared_ts"), "ended").where(~F.col("ended") & silent).drop("ended")
