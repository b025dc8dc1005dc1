"""Failure risk: figures of a moment know nothing later, and tell failures ahead on runs held out."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyscope.operators import failure_risk as R
from tallyscope.sources.progress import parse_progress
from tallyscope.sources.tables import SCHEMAS, read_table

T0 = datetime.datetime(2026, 3, 2, 11, 50, tzinfo=datetime.timezone.utc)


def _at(seconds: int) -> datetime.datetime:
    return T0 + datetime.timedelta(seconds=seconds)


def _tables(spark, folder):
    return parse_progress(read_table(spark, folder, "progress_log")), read_table(spark, folder, "run_samples")


@pytest.fixture()
def samples(spark):
    """Made up for the test: memory rises after 20 minutes, across the end of a range of time."""
    rows = [(k, "q", "r", _at(20 * k), 100 if k < 60 else 400, 1000, None if k % 7 == 0 else 10, 0, k) for k in range(90)]
    return spark.createDataFrame(rows * 2, SCHEMAS["run_samples"])


def test_figures_of_a_moment(spark, samples):
    reports = spark.createDataFrame([("q", "r", _at(100), 50)], "query_id string, run_id string, ts timestamp, trigger_ms long")
    whole = {r.ts: r for r in R.moments(samples, reports).collect()}
    assert len(whole) == 90
    early = R.moments(samples.where(F.col("sample_id") <= 70), reports).collect()
    assert all(whole[r.ts] == r for r in early)  # later samples change nothing
    values = sorted(whole.values(), key=lambda r: r.ts)
    assert values[0].heap_now == pytest.approx(0.1) and values[0].heap_rise == 0.0
    assert values[64].heap_now == pytest.approx(0.4) and values[64].heap_rise == pytest.approx(0.3)
    assert values[6].trigger_now == pytest.approx(3.93, abs=0.01)


def test_outcomes_within_the_horizon(spark, samples):
    def failed(error, kind="query_terminated"):
        events = spark.createDataFrame([("q", 1, _at(0), "query_started", "r", None, None), ("q", 2, _at(1790), kind, "r", None, error)],
                                       SCHEMAS["query_events"])
        empty = spark.createDataFrame([], "query_id string, run_id string, ts timestamp, trigger_ms long")
        return [r.failed for r in R.with_outcomes(R.moments(samples, empty), events, 300).orderBy("ts").collect()]

    assert failed("boom") == [0.0] * 75 + [1.0] * 15
    assert failed(None) == [0.0] * 90
    assert failed(None, "query_progress") == [0.0] * 75  # still running: the last five minutes are open


def test_failures_ahead_are_told_on_runs_held_out(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    reports, samples = _tables(spark, f"{data_root}/sf0.1")
    labelled = R.with_outcomes(R.moments(samples, reports), read_table(spark, f"{data_root}/sf0.1", "query_events")).persist()
    fold = F.pmod(F.xxhash64("query_id"), F.lit(3))
    scored = R.failure_probability(R.fit(labelled.where(fold != 0)), labelled.where(fold == 0)).persist()
    area = BinaryClassificationEvaluator(labelCol="failed", rawPredictionCol="failure_probability").evaluate(scored)
    share, mean = scored.agg(F.avg("failed"), F.avg("failure_probability")).first()
    print(f"area under the curve {area:.3f}, failures {share:.3f}, mean probability {mean:.3f}")
    assert area > 0.7 and 0.6 < mean / share < 1.6
