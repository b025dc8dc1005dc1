"""Word counting over lines of text.

Every count is one keyed aggregation: Spark adds a partial aggregate before the shuffle, so a
hot token (the empty token or a stop word holding a large share of all tokens) is combined on
each partition and reaches the final aggregate as one row per partition, not one per use.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.functions.timebuckets import floor_seconds, utc_day
from tallyscope.functions.tokens import normalized_words, split_tokens, token_count
from tallyscope.operators.ranking import global_rank, running_sum, top_n_per_group
from tallyscope.session import shared_dir

BATCH_SECONDS = 5
#: Summaries of frequent items that the last task merges.
MERGED_SUMMARIES = 128


def tokenize(lines: DataFrame, value: str = "value", keep: list[str] | None = None,
             with_position: bool = False) -> DataFrame:
    """One row per token: the ``keep`` columns, optionally ``pos`` (0-based), and ``word``."""
    keep = keep or []
    if with_position:
        return lines.select(*keep, F.posexplode(split_tokens(value)).alias("pos", "word")).withColumn(
            "pos", F.col("pos").cast("int")
        )
    return lines.select(*keep, F.explode(split_tokens(value)).alias("word"))


def word_counts(lines: DataFrame, value: str = "value", by: list[str] | None = None,
                checkpoint: bool = False) -> DataFrame:
    """``by`` columns, word, count: occurrences of each token over all lines.

    ``checkpoint=True`` writes the tokens to the shared checkpoint folder before counting,
    cutting the lineage so a lost executor re-reads tokens instead of re-reading the input.
    """
    by = by or []
    tokens = tokenize(lines, value, keep=by)
    if checkpoint:
        shared_dir(lines.sparkSession)
        tokens = tokens.checkpoint(eager=False)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def rank_order(count: str = "count", word: str = "word") -> list[Column]:
    """Count descending, then word ascending in UTF-8 byte order (Spark's string order)."""
    return [F.col(count).desc(), F.col(word).asc()]


def rank_words(counts: DataFrame) -> DataFrame:
    """All counts with a distinct, dense ``rank`` (1 = most frequent)."""
    return global_rank(counts, rank_order()).select("word", "count", "rank")


def sort_words(counts: DataFrame) -> DataFrame:
    """Counts sorted highest first, ties by word (a range-partitioned distributed sort)."""
    return counts.orderBy(*rank_order())


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens with rank 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of k rows per
    partition (TakeOrderedAndProject), so no full sort of the vocabulary.
    """
    top = counts.orderBy(*rank_order()).limit(k)
    return top_n_per_group(top.withColumn("_g", F.lit(0)), ["_g"], rank_order(), k).select(
        F.col("rank").cast("int").alias("rank"), "word", "count"
    )


def with_batch_start(lines: DataFrame, ts: str = "ts", seconds: int = BATCH_SECONDS) -> DataFrame:
    return lines.withColumn("batch_start", floor_seconds(ts, seconds))


def batch_word_counts(lines: DataFrame, ts: str = "ts", value: str = "value",
                      seconds: int = BATCH_SECONDS) -> DataFrame:
    """batch_start, word, count: counts within each epoch-aligned batch of arrival time."""
    return word_counts(with_batch_start(lines, ts, seconds), value, by=["batch_start"])


def batch_preview(batch_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest counts of each batch: batch_start, rank, word, count.

    The first cut runs per (batch, hash of word) slice, so a batch with a huge vocabulary is
    ranked by many tasks before the final per-batch ranking of a few hundred rows.
    """
    ranked = top_n_per_group(batch_counts, ["batch_start"], rank_order(), n, salt_cols=["word"])
    return ranked.select("batch_start", F.col("rank").cast("int").alias("rank"), "word", "count")


def vocabulary_growth(lines: DataFrame, ts: str = "ts", value: str = "value",
                      seconds: int = BATCH_SECONDS) -> DataFrame:
    """batch_start, new_words, total_words: tokens first seen in each batch, running vocabulary.

    Each token's first batch is a min-aggregation (partial before the shuffle); the running
    total is a distributed prefix sum over the batch list (one row per batch, not per token).
    """
    batched = with_batch_start(lines, ts, seconds)
    first_seen = (
        tokenize(batched, value, keep=["batch_start"])
        .groupBy("word")
        .agg(F.min("batch_start").alias("batch_start"))
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("new_words"))
    )
    batches = batched.select("batch_start").distinct()
    counted = batches.join(first_seen, "batch_start", "left").fillna(0, ["new_words"])
    return running_sum(counted, "batch_start", "new_words", "total_words").select(
        "batch_start", "new_words", F.col("total_words").cast("bigint").alias("total_words")
    )


def line_stats(lines: DataFrame, value: str = "value", feed: str = "feed",
               file_name: str = "file_name") -> DataFrame:
    """Per feed: lines, null and blank lines, tokens, distinct files, longest line in code points.

    Token counts come from the count of spaces, so lines are never exploded into tokens.
    """
    v = F.col(value)
    tokens = token_count(v)
    blank = v.isNotNull() & ((v == "") | (F.rtrim(v) == ""))
    return lines.groupBy(feed).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v.isNull()).alias("null_lines"),
        F.count_if(blank).alias("blank_lines"),
        F.sum(tokens).cast("bigint").alias("tokens"),
        F.count_distinct(F.col(file_name)).alias("files"),
        F.max(F.char_length(v)).cast("int").alias("max_chars"),
    )


def normalized_word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """word, count after NFKC folding and lower-casing; words are letter/mark/digit runs."""
    return (
        lines.where(F.col(value).isNotNull())
        .select(F.explode(normalized_words(value)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def trending_words(lines: DataFrame, top: int = 10) -> DataFrame:
    """day, word, count, expected, score: the ``top`` words of each UTC day whose use rose most against all
    earlier days. Copies of a line (equal ``line_id``) count once.

    ``expected`` is one more than the uses that the word's earlier share would give, and ``score`` the
    surplus in units of its square root. A word has one row a day at most before days are compared."""
    uses = (
        lines.dropDuplicates(["line_id"]).where("value IS NOT NULL").select(utc_day("ts").alias("day"), F.explode(normalized_words("value")).alias("word"))
        .groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = uses.groupBy("day").agg(F.sum("count").alias("_all")).select("day", "_all", F.sum("_all").over(earlier).alias("_before"))  # a row a day
    word_earlier = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("count").over(word_earlier), F.lit(0)).alias("_uses")
    compared = uses.select("day", "word", "count", share).join(days.where("_before > 0"), "day").withColumn(
        "expected", 1 + F.col("_all") * F.col("_uses") / F.col("_before"))
    scored = compared.withColumn("score", (F.col("count") - F.col("expected")) / F.sqrt("expected"))
    return top_n_per_group(scored, ["day"], [F.desc("score"), F.asc("word")], top, salt_cols=["word"]).select(
        "day", "word", "count", "expected", "score")


def approx_distinct_words(lines: DataFrame, value: str = "value", rsd: float = 0.01,
                          by: list[str] | None = None) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens (relative standard deviation ``rsd``).

    Each partition keeps one sketch per group; only sketches cross the shuffle.
    """
    by = by or []
    return tokenize(lines, value, keep=by).groupBy(*by).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_estimate")
    )


def heavy_hitters(lines: DataFrame, value: str = "value", phi: float = 0.001,
                  eps: float = 0.0001) -> DataFrame:
    """word, est_count: the tokens whose share of all tokens is at least ``phi``, and perhaps some whose
    share is above ``phi - eps``. Estimates are at most ``eps`` of all tokens too high.

    Each task keeps a summary of frequent items of a size set by ``eps`` and not by the vocabulary.
    Summaries merge in two steps, so that the last task gets a fixed number of them.
    """
    # The error of such a summary is 3.5 / size of all tokens; three quarters of its places hold items.
    size = 2 ** math.ceil(math.log2(3.5 / eps))
    most = math.ceil(1 / (phi - eps)) + 1
    summed = (
        tokenize(lines, value).groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGED_SUMMARIES)).alias("_part"))
        .agg(F.expr(f"approx_top_k_accumulate(word, {3 * size // 4})").alias("_summary"), F.count(F.lit(1)).alias("_n"))
        .groupBy(F.lit("all"))  # so that no summaries give no row; they can't be combined
        .agg(F.expr(f"approx_top_k_combine(_summary, {3 * size // 4})").alias("_summary"), F.sum("_n").alias("_n"))
    )
    found = summed.select("_n", F.explode(F.expr(f"approx_top_k_estimate(_summary, {most})")).alias("_w"))
    return found.where(F.col("_w.count") >= F.lit(phi) * F.col("_n")).select(
        F.col("_w.item").alias("word"), F.col("_w.count").alias("est_count"))


def duplicate_deliveries(lines: DataFrame, feed: str = "feed", line_id: str = "line_id") -> DataFrame:
    """Per feed: delivered rows, distinct deliveries (line ids), redelivered copies and their
    share of rows - the volume a deduplicating landing job removes."""
    per_id = lines.groupBy(feed, line_id).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy(feed).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("copies"),
    ).withColumn("copy_share", F.col("copies") / F.col("rows"))
