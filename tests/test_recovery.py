"""Replays, restarts, error signatures and daily reports on small cases worked out by hand.

All rows are made up for the tests."""

from __future__ import annotations

import datetime
import random

from tallyscope.operators import batches as B
from tallyscope.operators import lifecycle as L

REPORTS = "logged_at timestamp, query_id string, run_id string, batch_id bigint, ts timestamp, num_input_rows bigint, " \
          "trigger_ms bigint, state_operators array<struct<num_rows_total: bigint, memory_used_bytes: bigint>>"


def _at(second: int) -> datetime.datetime:
    return datetime.datetime(2026, 3, 2) + datetime.timedelta(seconds=second)


def _reports(spark, rows):
    """(query, run, batch, second, rows, trigger) as progress reports."""
    return spark.createDataFrame([(_at(s), q, r, b, _at(s), n, t, []) for q, r, b, s, n, t in rows], REPORTS)


def test_replay_carries_a_busy_app_over_ranges(spark):
    rng = random.Random(3)
    rows = []
    for app in ("busy", "idle"):
        for k in range(60):
            submitted = rng.randrange(1000)
            work = rng.randrange(40 if app == "busy" else 8) - 2
            rows.append((app, k, submitted, submitted + 5, submitted + 5 + work))
    rows += [("busy", 99, 4, None, None), ("idle", 99, 4, None, 9), rows[0]]
    want, free = {}, {}
    for app, batch, submitted, started, ended in sorted(set(r for r in rows if r[3] is not None), key=lambda r: (r[2], r[1])):
        begin = max(submitted, free.get(app, submitted))
        free[app] = begin + max(ended - started, 0)
        want[app, batch] = (begin, free[app], begin - submitted)
    table = spark.createDataFrame(rows, "app_id string, batch_id bigint, submitted_ms bigint, started_ms bigint, ended_ms bigint")
    got = {(r[0], r[1]): tuple(r[2:]) for r in B.batch_capacity_replay(table, range_ms=50).collect()}
    assert got == want


def test_error_signatures(spark):
    queries = spark.createDataFrame(
        [("q1", 1, _at(1), "query_terminated", "\n  Task 17 lost in stage 3.0 \t\r\nat line 5"),
         ("q1", 1, _at(1), "query_terminated", "\n  Task 17 lost in stage 3.0 \t\r\nat line 5"),
         ("q2", 4, _at(9), "query_terminated", "Task 8 lost in stage 12.1"), ("q2", 5, _at(9), "query_terminated", None),
         ("q2", 6, _at(9), "query_started", "Task 8")],
        "query_id string, seq bigint, ts timestamp, kind string, error string")
    apps = spark.createDataFrame(
        [("q1", 1, 0, "receiver_error", None), ("a", 2, 5000, "receiver_error", " \x0b\n"), ("a", 3, 5000, "receiver_stopped", "x")],
        "app_id string, seq bigint, ts_ms bigint, kind string, error string")
    got = {r.signature: (r.errors, r.jobs, r.last_ts - r.first_ts) for r in L.failure_signatures(queries, apps).collect()}
    assert got == {"Task # lost in stage #.#": (2, 2, datetime.timedelta(seconds=8)), "": (2, 2, datetime.timedelta(seconds=5))}
