"""Jobs over ``text_lines``: token counts, rankings, per-batch counts and line statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyscope.functions.timebuckets import hour_start
from tallyscope.operators import generate as G
from tallyscope.operators import words as W
from tallyscope.sources.tables import read_table


def _lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "text_lines").select(*(cols or ("value",)))


# Tokens of each line in SQL: the empty line is one empty token, spaces-only lines have none,
# trailing empty tokens are dropped.
TOKENS_SQL_EXPR = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence: line_id, line_no, pos, word."""
    lines = _lines(spark, folder, "line_id", "line_no", "value")
    return W.tokenize(lines, keep=["line_id", "line_no"], with_position=True)


TOKENIZE_SQL = f"""
SELECT line_id, line_no, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS word
FROM (SELECT line_id, line_no, {TOKENS_SQL_EXPR} AS toks FROM text_lines WHERE value IS NOT NULL) t,
     range(1, len(toks) + 1) r(pos)
"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """word, count over all lines, repeated lines included."""
    return W.word_counts(_lines(spark, folder))


WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY word
"""


def rank_words(spark: SparkSession, folder: str) -> DataFrame:
    """word, count, rank (1 = most frequent, ties by word)."""
    return W.rank_words(W.word_counts(_lines(spark, folder)))


RANK_WORDS_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
FROM ({WORD_COUNTS_SQL})
"""


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """rank, word, count of the ``k`` most frequent tokens."""
    return W.top_words(W.word_counts(_lines(spark, folder)), k)


TOP_WORDS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM ({RANK_WORDS_SQL}) WHERE rank <= 10
"""


def word_counts_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """feed, word, count."""
    return W.word_counts(_lines(spark, folder, "feed", "value"), by=["feed"])


WORD_COUNTS_BY_FEED_SQL = f"""
SELECT feed, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT feed, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY feed, word
"""


def normalized_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """word, count after Unicode NFKC folding and lower-casing; punctuation dropped."""
    return W.normalized_word_counts(_lines(spark, folder))


def line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: lines, null_lines, blank_lines, tokens, files, max_chars."""
    return W.line_stats(_lines(spark, folder, "feed", "file_name", "value"))


LINE_STATS_SQL = f"""
SELECT feed, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_lines,
  CAST(count(*) FILTER (WHERE value IS NOT NULL AND rtrim(value, ' ') = '') AS BIGINT) AS blank_lines,
  CAST(coalesce(sum(len({TOKENS_SQL_EXPR})), 0) AS BIGINT) AS tokens,
  CAST(count(DISTINCT file_name) AS BIGINT) AS files,
  CAST(max(length(value)) AS INTEGER) AS max_chars
FROM text_lines GROUP BY feed
"""


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each day whose use rose most against all earlier days."""
    return W.trending_words(_lines(spark, folder, "line_id", "ts", "value"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct_words_estimate (HyperLogLog++, about 1% relative standard deviation)."""
    return W.approx_distinct_words(_lines(spark, folder))


def approx_distinct_words_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """hour_start, distinct_words_estimate per UTC hour of arrival."""
    lines = _lines(spark, folder, "ts", "value").withColumn("hour_start", hour_start("ts"))
    return W.approx_distinct_words(lines, by=["hour_start"])


def heavy_hitter_words(spark: SparkSession, folder: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """word, est_count of tokens holding at least ``phi`` of all tokens, within ``eps`` of all tokens."""
    return W.heavy_hitters(_lines(spark, folder), phi=phi, eps=eps)


HEAVY_HITTER_WORDS_SQL = f"""
SELECT word, count AS est_count FROM ({WORD_COUNTS_SQL})
WHERE count >= 0.001 * (SELECT sum(count) FROM ({WORD_COUNTS_SQL}))
"""


def batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """batch_start, word, count per 5-second batch of arrival time."""
    return W.batch_word_counts(_lines(spark, folder, "ts", "value"))


BATCH_START_SQL_EXPR = "to_timestamp((epoch_us(ts) // 5000000) * 5)"

BATCH_WORD_COUNTS_SQL = f"""
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {BATCH_START_SQL_EXPR} AS batch_start, unnest({TOKENS_SQL_EXPR}) AS word
      FROM text_lines WHERE value IS NOT NULL)
GROUP BY batch_start, word
"""


def batch_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """batch_start, rank, word, count: the ``n`` highest counts of each batch."""
    return W.batch_preview(W.batch_word_counts(_lines(spark, folder, "ts", "value")), n)


BATCH_PREVIEW_SQL = f"""
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS rank
  FROM ({BATCH_WORD_COUNTS_SQL})) WHERE rank <= 10
"""


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """batch_start, new_words, total_words per 5-second batch."""
    return W.vocabulary_growth(_lines(spark, folder, "ts", "value"))


VOCABULARY_GROWTH_SQL = f"""
WITH firsts AS (
  SELECT word, min(batch_start) AS batch_start FROM (
    SELECT {BATCH_START_SQL_EXPR} AS batch_start, unnest({TOKENS_SQL_EXPR}) AS word
    FROM text_lines WHERE value IS NOT NULL) GROUP BY word),
batches AS (SELECT DISTINCT {BATCH_START_SQL_EXPR} AS batch_start FROM text_lines),
news AS (SELECT batch_start, count(*) AS n FROM firsts GROUP BY batch_start)
SELECT b.batch_start, CAST(coalesce(n, 0) AS BIGINT) AS new_words,
  CAST(sum(coalesce(n, 0)) OVER (ORDER BY b.batch_start) AS BIGINT) AS total_words
FROM batches b LEFT JOIN news USING (batch_start)
"""


def random_tokens(spark: SparkSession, folder: str, seed: int = 42, max_size: int = 10) -> DataFrame:
    """line_id, tokens: 0..max_size-1 reproducible base-36 tokens per distinct line."""
    ids = read_table(spark, folder, "text_lines").select("line_id").distinct()
    return G.random_tokens(ids, "line_id", max_size=max_size, seed=seed)


# Prefix of generated load-test lines (a fixed four-word phrase); the line counter follows it.
def load_test_messages(spark: SparkSession, folder: str, prefix: str = G.MESSAGE_PREFIX, seed: int = 42,
                       max_size: int = 10) -> DataFrame:
    """line_id, value: a load-test feed line for every distinct delivered line id - the prefix,
    the id as counter (no space after it), then 0..max_size-1 random base-36 tokens."""
    ids = read_table(spark, folder, "text_lines").select("line_id").distinct()
    return G.generate_messages(ids, "line_id", prefix, max_size=max_size, seed=seed).select("line_id", "value")


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, distinct deliveries, redelivered copies and their share."""
    return W.duplicate_deliveries(_lines(spark, folder, "feed", "line_id"))


DUPLICATE_DELIVERIES_SQL = """
SELECT feed, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(sum(n - 1) AS BIGINT) AS copies, sum(n - 1) / sum(n) AS copy_share
FROM (SELECT feed, line_id, count(*) AS n FROM text_lines GROUP BY feed, line_id) GROUP BY feed"""
