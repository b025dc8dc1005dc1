"""Mergeable summaries - frequent words, vocabularies - against exact counts, and outages by hand."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from tallyscope.operators import words as W
from tallyscope.operators.outages import batches_during_outage, receiver_outages
from tallyscope.sources.tables import SCHEMAS


@pytest.mark.parametrize("phi, eps", [(0.01, 0.005), (0.004, 0.001), (0.002, 0.0005)])
def test_frequent_words_within_their_bounds(spark, phi, eps):
    """Many more different words than a summary holds."""
    rng = random.Random(1)
    words = [f"w{int(rng.paretovariate(0.7))}" if rng.random() < 0.5 else f"once{i}" for i in range(120_000)]
    lines = spark.createDataFrame([(" ".join(words[k: k + 30]),) for k in range(0, len(words), 30)], "value string").repartition(7)
    exact, n = Counter(words), len(words)
    found = {r.word: r.est_count for r in W.heavy_hitters(lines, phi=phi, eps=eps).collect()}
    assert {w for w, c in exact.items() if c >= phi * n} <= set(found)
    for word, count in found.items():
        assert exact[word] >= (phi - eps) * n and abs(count - exact[word]) <= eps * n
    assert W.heavy_hitters(lines.limit(0)).collect() == []


def test_outages_by_hand(spark):
    def event(seq, ts, kind, stream=None):
        return ("a", seq, ts, kind, stream, None, None, None)

    events = spark.createDataFrame([
        event(1, 100, "receiver_started", 0), event(2, 1000, "receiver_error", 0), event(3, 1500, "receiver_error", 0),
        event(4, 1600, "receiver_error", 1), event(5, 2000, "receiver_started", 0), event(6, 2100, "receiver_error", None),
        event(7, 9000, "receiver_error", 0), event(8, 8000, "receiver_started", 0), event(9, 9500, "application_end"),
        event(10, 9900, "receiver_error", 2), event(2, 1000, "receiver_error", 0)], SCHEMAS["app_events"])
    assert {tuple(r) for r in receiver_outages(events).collect()} == {
        ("a", 0, 1000, 2000), ("a", 1, 1600, 9500), ("a", 0, 9000, 8000), ("a", 2, 9900, None)}
    batches = spark.createDataFrame([
        ("a", 1, 0, 500, 999), ("a", 2, 0, 500, 1000), ("a", 3, 0, 1999, 5000), ("a", 4, 0, 2000, 30_000), ("a", 5, 0, 9500, None),
        ("b", 6, 0, 1000, 2000)], SCHEMAS["batches"])
    inputs = spark.createDataFrame([("a", 2, 0, 7), ("a", 3, 1, 5), ("a", 4, 0, 3)], SCHEMAS["batch_inputs"])
    want = {("a", 2, 0, 1000, 7), ("a", 3, 0, 1000, 0), ("a", 3, 1, 1600, 5), ("a", 4, 1, 1600, 0), ("a", 4, 2, 9900, 0)}
    for bin_ms in (1000, 7, 10**9):
        assert {tuple(r) for r in batches_during_outage(events, batches, inputs, bin_ms).collect()} == want
