"""Word counts, rankings and per-batch figures beyond their SQL checks."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyscope.operators import words as W
from tallyscope.plans import words as P
from tallyscope.sources.tables import read_table


def test_rank_is_dense_and_ordered(spark, odd):
    ranked = P.rank_words(spark, odd).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["count"], r.word.encode("utf-8")) for r in ranked]
    assert keys == sorted(keys)


def test_top_words_cut_goes_to_smaller_word(spark):
    df = spark.createDataFrame([("b a",), ("c",), ("a b c d",)], "value string")
    top = W.top_words(W.word_counts(df), 2).orderBy("rank").collect()
    assert [(r["rank"], r.word, r["count"]) for r in top] == [(1, "a", 2), (2, "b", 2)]


def test_batch_counts_sum_to_word_counts(spark, odd):
    lines = read_table(spark, odd, "text_lines")
    per_batch = W.batch_word_counts(lines).groupBy("word").agg(F.sum("count").alias("count"))
    assert per_batch.exceptAll(W.word_counts(lines).select("word", "count")).count() == 0
    assert W.word_counts(lines).select("word", "count").exceptAll(per_batch).count() == 0


def test_feed_counts_sum_to_word_counts(spark, odd):
    by_feed = P.word_counts_by_feed(spark, odd).groupBy("word").agg(F.sum("count").alias("count"))
    assert by_feed.exceptAll(P.word_counts(spark, odd)).count() == 0


def test_batch_preview_hand_case(spark):
    import datetime

    t0 = datetime.datetime(2026, 3, 2, 0, 0, 1, tzinfo=datetime.timezone.utc)
    t1 = datetime.datetime(2026, 3, 2, 0, 0, 7, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(t0, "a b a"), (t0, "b c"), (t1, "d  a ")], "ts timestamp, value string")
    preview = W.batch_preview(W.batch_word_counts(df), n=2).orderBy("batch_start", "rank").collect()
    got = [(r.batch_start.second, r["rank"], r.word, r["count"]) for r in preview]
    assert got == [(0, 1, "a", 2), (0, 2, "b", 2), (5, 1, "", 1), (5, 2, "a", 1)]


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = P.word_counts(spark, folder).count()
    estimate = P.approx_distinct_words(spark, folder).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, odd):
    counts = {r.word: r["count"] for r in P.word_counts(spark, odd).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_count for r in P.heavy_hitter_words(spark, odd).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
        if c < (0.001 - 0.0001) * n:
            assert word not in got
    for word, est in got.items():
        assert counts[word] - 0.0001 * n <= est <= counts[word] + 0.0001 * n


def test_line_stats_blank_lines(spark):
    df = spark.createDataFrame([("f", "x", ""), ("f", "x", "   "), ("f", "y", None), ("f", "y", "a b"),
                                ("g", "z", None)], "feed string, file_name string, value string")
    got = {r.feed: r for r in W.line_stats(df).collect()}
    f = got["f"]
    assert (f.lines, f.null_lines, f.blank_lines, f.tokens, f.files, f.max_chars) == (4, 1, 2, 3, 2, 3)
    assert got["g"].max_chars is None and got["g"].tokens == 0


def test_checkpointed_counts_equal_plain_counts(spark, odd):
    lines = read_table(spark, odd, "text_lines")
    a = W.word_counts(lines, checkpoint=True)
    b = W.word_counts(lines)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trending_words_by_brute_force(spark, odd):
    lines = {r.line_id: r for r in spark.read.parquet(f"{odd}/text_lines.parquet").collect()}.values()
    uses: dict = {}
    for r in lines:
        text = unicodedata.normalize("NFKC", r.value or "").lower()
        day = uses.setdefault(r.ts.date(), Counter())
        day.update("".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split())
    want, before = {}, Counter()
    for day in sorted(uses):
        total, earlier = sum(uses[day].values()), sum(before.values())
        if earlier:
            scored = []
            for word, count in uses[day].items():
                expected = 1 + total * before[word] / earlier
                scored.append((-(count - expected) / expected**0.5, word.encode(), count, expected))
            want |= {(day, w.decode()): (c, e, -s) for s, w, c, e in sorted(scored)[:10]}
        before += uses[day]
    got = {(r.day, r.word): (r["count"], r.expected, r.score) for r in W.trending_words(read_table(spark, odd, "text_lines")).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(want[k]) for k in want)
