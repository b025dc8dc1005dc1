"""Reproducible random tokens for load-test messages.

Each row gets ``n`` tokens, ``n`` uniform in 0..max_size-1, each a uniform 72-bit integer in
lower-case base 36. Values are hashes of (seed, key, position), so they depend only on the row
key, never on partitioning, row order or retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.base36 import digest, token_72bit, uniform_below

#: What generated messages begin with by default.
MESSAGE_PREFIX = "message "


def random_tokens(df: DataFrame, key: str, max_size: int = 10, seed: int = 42) -> DataFrame:
    """``df`` with ``tokens ARRAY<STRING>``; rows with equal ``key`` get equal tokens."""
    k = F.col(key)
    n = uniform_below(digest(seed, k, "n"), max_size)
    positions = F.sequence(F.lit(0), F.lit(max_size - 1))
    # Digests come first, in an array of their own: a token's text refers to its digest many times,
    # and Spark evaluates each reference inside a lambda function anew.
    digests = F.transform(F.slice(positions, 1, n), lambda i: digest(seed, k, "t", i))
    return df.withColumn("tokens", F.transform(digests, token_72bit))


def generate_messages(df: DataFrame, key: str, prefix: str = MESSAGE_PREFIX, max_size: int = 10, seed: int = 42) -> DataFrame:
    """``value`` = prefix, the key, then the tokens joined by spaces (no space after the key)."""
    with_tokens = random_tokens(df, key, max_size, seed)
    return with_tokens.withColumn(
        "value", F.concat(F.lit(prefix), F.col(key).cast("string"), F.array_join("tokens", " "))
    )
