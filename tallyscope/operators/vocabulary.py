"""Small summaries of vocabularies that can be united and intersected later.

A theta sketch stands for a set of words. Uniting sketches gives the sketch of the united sets, so words
are read once and any span of hours is answered from the sketches of its hours. Up to
``2 ** SKETCH_SIZE`` words a sketch is exact; beyond, its estimate has a standard error below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.timebuckets import hour_start
from tallyscope.operators.words import tokenize

SKETCH_SIZE = 14


def hourly_vocabulary(lines: DataFrame) -> DataFrame:
    """feed, hour_start, words: the sketch of each feed's words in each UTC hour."""
    words = tokenize(lines.withColumn("hour_start", hour_start("ts")), keep=["feed", "hour_start"])
    # By their hashes, since a sketch passes over empty text.
    return words.groupBy("feed", "hour_start").agg(F.theta_sketch_agg(F.xxhash64("word"), SKETCH_SIZE).alias("words"))


def united(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch for each of ``keys``."""
    return sketches.groupBy(*keys).agg(F.theta_union_agg("words", SKETCH_SIZE).alias("words"))


def vocabulary_overlap(sketches: DataFrame) -> DataFrame:
    """feed_a, feed_b, all_words_estimate, shared_words_estimate for every two feeds of ``sketches``.

    There is one sketch per feed by then, so the pairs are as many as the report has rows."""
    a, b = (united(sketches, "feed").select(F.col("feed").alias(f"feed_{x}"), F.col("words").alias(f"_{x}")) for x in "ab")
    return a.join(b, F.col("feed_a") < F.col("feed_b")).select(
        "feed_a", "feed_b",
        F.theta_sketch_estimate(F.theta_union("_a", "_b", SKETCH_SIZE)).cast("double").alias("all_words_estimate"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("shared_words_estimate"))
