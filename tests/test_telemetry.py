"""Hand-built cases for batch telemetry, job status and metric mapping."""

from __future__ import annotations

import random

from tallyscope.operators import batches as B
from tallyscope.operators import lifecycle as L
from tallyscope.sources.metric_lines import format_metric_lines, parse_metric_lines
from tallyscope.sources.progress import parse_progress

BATCHES = "app_id string, batch_id bigint, submitted_ms bigint, started_ms bigint, ended_ms bigint"
INPUTS = "app_id string, batch_id bigint, stream_id int, num_records bigint"
STREAMS = "app_id string, stream_id int, stream_name string, registered_ms bigint"


def test_process_rate_cases(spark):
    batches = spark.createDataFrame([
        ("none", 0, 0, None, None),
        ("rate", 1, 1000, 1100, 1250), ("rate", 0, 0, 10, 20),
        ("empty", 0, 0, 100, 250),
        ("zero", 3, 500, 500, 500), ("zero", 3, 500, 500, 500),
    ], BATCHES)
    inputs = spark.createDataFrame([("rate", 1, 0, 30), ("rate", 1, 1, 20), ("rate", 1, 9, 1000),
                                    ("zero", 3, 0, 7)], INPUTS)
    streams = spark.createDataFrame([(a, s, None, 0) for a in ["none", "rate", "empty", "zero"] for s in (0, 1)]
                                    + [("rate", 1, None, 0)], STREAMS)
    got = {r.app_id: r.rate for r in B.last_batch_process_rate(batches, inputs, streams).collect()}
    assert got == {"none": 0.0, "rate": 200.0, "empty": 0.0, "zero": None}
    per_stream = {(r.app_id, r.stream_id): r.num_records
                  for r in B.last_batch_records_by_stream(batches, inputs, streams).collect()}
    assert per_stream[("rate", 0)] == 30 and per_stream[("rate", 1)] == 20 and per_stream[("none", 0)] == 0
    assert ("rate", 9) not in per_stream


def _query_events(spark, rows):
    data = [("q", i, kind, err) for i, (kind, err) in enumerate(rows)]
    return spark.createDataFrame(data, "query_id string, seq bigint, kind string, error string")


def test_query_status_transitions(spark):
    cases = [
        ([("query_progress", None)], 0, None),
        ([("query_started", None), ("query_terminated", None)], 3, None),
        ([("query_started", None), ("query_terminated", "boom")], 2, "boom"),
        ([("query_started", None), ("query_terminated", "boom"), ("query_started", None)], 1, "boom"),
        ([("query_started", None), ("query_terminated", "boom"), ("query_started", None),
          ("query_terminated", None)], 3, None),
        ([("query_started", None), ("query_terminated", "")], 2, ""),
    ]
    for events, code, reason in cases:
        df = _query_events(spark, events)
        assert L.query_status(df).first().status_code == code, events
        assert L.failure_reasons(df).first().reason == reason, events


def test_status_is_a_fold_under_any_order(spark):
    rng = random.Random(3)
    kinds = ["query_started", "query_progress", "query_idle", "query_terminated"]
    events = [(rng.choice(kinds), rng.choice([None, "x"])) for _ in range(40)]
    code = 0
    for kind, err in events:
        if kind == "query_started":
            code = 1
        elif kind == "query_terminated":
            code = 2 if err is not None else 3
    rows = [("q", i, k, e) for i, (k, e) in enumerate(events)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "query_id string, seq bigint, kind string, error string").repartition(4)
    assert L.query_status(df).first().status_code == code


def _app_events(spark, rows):
    data = [("a", i, i * 10, kind, 0, active, None) for i, (kind, active) in enumerate(rows)]
    return spark.createDataFrame(data, "app_id string, seq bigint, ts_ms bigint, kind string, stream_id int, "
                                       "active boolean, error string")


def test_app_status_transitions(spark):
    cases = [
        ([("streaming_started", None), ("receiver_error", True), ("receiver_started", True),
          ("batch_completed", None)], 2),
        ([("streaming_started", None), ("receiver_stopped", True)], 1),
        ([("streaming_started", None), ("receiver_stopped", False)], 2),
        ([("streaming_started", None), ("receiver_error", True), ("application_end", None)], 3),
        ([("application_start", None)], 0),
    ]
    for events, code in cases:
        assert L.app_status(_app_events(spark, events)).first().status_code == code, events


MAPPING = [
    ("a.1.executor.jvmGCTime.count", "jvm_gcTime_count", {}),
    ("a.1.executor.threadpool.activeTasks", "executor_tasks", {"qty": "activeTasks"}),
    ("a.1.executor.cpuTime.count", "spark_executor", {"type": "cpuTime", "qty": "count"}),
    ("a.1.jvm.pools.Metaspace.used", "jvm_memory_pools", {"mem_type": "Metaspace", "qty": "used"}),
    ("a.1.jvm.pools.used", "jvm_memory_usage", {"mem_type": "pools", "qty": "used"}),
    ("a.1.wordapp.StreamingMetrics.streaming.applicationStatus", "streaming_metrics",
     {"app_name": "wordapp", "type": "streaming", "qty": "applicationStatus"}),
    ("a.1.StreamingMetrics.streaming.applicationStatus", None, None),
    ("a..executor.cpuTime.count", None, None),
    ("a.1.JVM.heap.used", None, None),
]


def test_metric_lines_round_trip(spark, odd):
    from tallyscope.sources.tables import read_table

    samples = parse_metric_lines(read_table(spark, odd, "metric_lines")).select("path", "value", "ts")
    lines = format_metric_lines(samples)
    again = parse_metric_lines(lines).select("path", "value", "ts")
    assert samples.count() == again.count()
    assert samples.exceptAll(again).count() == 0


def test_metric_line_validity(spark):
    lines = ["a.b 1 100", "a.b -1.5e3 0", "a.b +.5 253402300799", "a.b 1 253402300800", "a.b 1 1772409600000",
             "a.b  1 100", "a.b\t1\t100", "a.b 1 100\r", "a.b x 100", "a.b 1e999 100", "a.b 1.0 1.0", " 1 100",
             "a.b 1 100 7", ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    valid = [r.path + " " + str(r.value) for r in parse_metric_lines(df).collect()]
    assert valid == ["a.b 1.0", "a.b -1500.0", "a.b 0.5"]


def test_label_status_names_codes(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, 6, -1, None]], "status_code int")
    got = [r.status for r in L.label_status(df).collect()]
    assert got == ["WAITING", "RUNNING", "FAILED", "FINISHED", "KILLED", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_report_validity(spark):
    import datetime

    from tallyscope.sources.progress import rejected_progress_lines

    good = '{"id":"q","batchId":1,"timestamp":"2026-03-02T00:00:00.000Z","numInputRows":3}'
    # Made-up log lines for the test: one valid report in several wrappings and broken variants.
    values = [good, "\t" + good + "\r\n", good.replace('"q"', "5"), good.replace(":1,", ":1.5,"),
              good.replace('"numInputRows":3', '"numInputRows":"3"'), good[:-5], good + " tail", "[" + good + "]",
              good.replace("00.000Z", "00.000+01:00"), "", "INFO progress made"]
    at = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    lines = spark.createDataFrame([(at, "f", v) for v in values], "logged_at timestamp, source_file string, value string")
    parsed = parse_progress(lines).collect()
    assert len(parsed) == 2 and all(r.query_id == "q" and r.batch_id == 1 and r.num_input_rows == 3 for r in parsed)
    assert parsed[0].state_operators == [] and parsed[0].trigger_ms is None
    assert rejected_progress_lines(lines).count() == len(values) - 2
