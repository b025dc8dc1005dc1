"""Alarms of silent queries on live streams: raised without input of their own, cleared, taken back."""

from __future__ import annotations

import datetime
import time

from tallyscope.streaming import jobs as J

T0 = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)


def _at(seconds: float | None):
    return None if seconds is None else T0 + datetime.timedelta(seconds=seconds)


def _alarms(spark, out) -> set:
    def seconds(t):
        return None if t is None else (t.astimezone(datetime.timezone.utc) - T0).total_seconds()

    return {(r.query_id, *map(seconds, tuple(r)[1:])) for r in J.read_alarms(spark, out).collect()}


def test_alarms_follow_what_is_known(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    steps = [
        ([("a", 0, False), ("a", 10, False), ("b", 9, False)], set()),
        ([("b", 24, False), ("c", 24.5, True)], set()),                        # not more than 15 s yet
        ([("b", 30, False)], {("a", 10, 25, None)}),                           # raised without a row of a
        ([("a", 90, False), ("b", 90, True)], {("a", 10, 25, 90), ("b", 30, 45, 90)}),
        ([("b", 40, False), ("b", 55, False), ("b", 70, False), ("a", 10, True)], {("b", 70, 85, 90)}),  # late: two alarms were wrong
        ([("d", 200, False)], {("b", 70, 85, 90), ("a", 90, 105, None)}),      # b and c were stopped
    ]
    for n, (rows, want) in enumerate(steps):
        spark.createDataFrame([(q, _at(s), e) for q, s, e in rows * 2], "query_id string, ts timestamp, ended boolean").write.parquet(f"{landing}/{n}")
        signs = spark.readStream.schema("query_id string, ts timestamp, ended boolean").parquet(f"{landing}/*")
        J.silent_query_alarms(signs, out, checkpoint, trigger=None).awaitTermination()
        assert _alarms(spark, out) == want, n


def test_a_clock_raises_alarms_when_nothing_arrives(spark, tmp_path):
    spark.createDataFrame([("a", _at(0), False)], "query_id string, ts timestamp, ended boolean").write.parquet(f"{tmp_path}/landing")
    signs = spark.readStream.schema("query_id string, ts timestamp, ended boolean").parquet(f"{tmp_path}/landing")
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    query = J.silent_query_alarms(signs, f"{tmp_path}/out", f"{tmp_path}/checkpoint", clock=clock, trigger="1 second")
    try:
        deadline = time.time() + 90
        while not _alarms(spark, f"{tmp_path}/out") and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert _alarms(spark, f"{tmp_path}/out") == {("a", 0, 15, None)}
