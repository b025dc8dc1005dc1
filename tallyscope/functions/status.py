"""Job status codes and the events that set them.

A job's status is set only by some events, and the new status never depends on the old one, so
the current status is the code of the last status-setting event: a plain "latest value"
aggregation, which Spark computes partially on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status names by code 0..5.
STATUS_NAMES = ["WAITING", "RUNNING", "FAILED", "FINISHED", "KILLED", "UNKNOWN"]
WAITING, RUNNING, FAILED, FINISHED, KILLED, UNKNOWN = range(6)


def status_name(code: str | Column) -> Column:
    """Name of a status code; NULL or a code outside 0..5 is UNKNOWN."""
    c = F.col(code) if isinstance(code, str) else code
    names = F.array(*[F.lit(n) for n in STATUS_NAMES])
    return F.coalesce(F.get(names, c.cast("int")), F.lit("UNKNOWN"))


def query_event_code(kind: str | Column = "kind", error: str | Column = "error") -> Column:
    """Status set by a structured-query event, NULL if the event sets none.

    query_started -> RUNNING; query_terminated -> FAILED with an error (even ''), else FINISHED.
    """
    k = F.col(kind) if isinstance(kind, str) else kind
    e = F.col(error) if isinstance(error, str) else error
    return (
        F.when(k == "query_started", F.lit(RUNNING))
        .when((k == "query_terminated") & e.isNotNull(), F.lit(FAILED))
        .when(k == "query_terminated", F.lit(FINISHED))
        .cast("int")
    )


def app_event_code(kind: str | Column = "kind", active: str | Column = "active") -> Column:
    """Status set by a micro-batch listener event, NULL if the event sets none.

    streaming_started -> RUNNING; receiver_error -> FAILED; receiver_stopped while not active ->
    FAILED; application_end -> FINISHED (also after FAILED).
    """
    k = F.col(kind) if isinstance(kind, str) else kind
    a = F.col(active) if isinstance(active, str) else active
    return (
        F.when(k == "streaming_started", F.lit(RUNNING))
        .when(k == "receiver_error", F.lit(FAILED))
        .when((k == "receiver_stopped") & (a == F.lit(False)), F.lit(FAILED))
        .when(k == "application_end", F.lit(FINISHED))
        .cast("int")
    )
