"""Reproducible random base-36 tokens."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tallyscope.operators.generate import generate_messages, random_tokens

TOKEN = re.compile(r"^(0|[1-9a-z][0-9a-z]{0,13})$")


def base36(n: int) -> str:
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    out = ""
    while True:
        n, r = divmod(n, 36)
        out = digits[r] + out
        if n == 0:
            return out


def brute_force(key: int, seed: int = 42, max_size: int = 10) -> list[str]:
    n = int(hashlib.md5(f"{seed}:n:{key}".encode()).hexdigest()[:15], 16) % max_size
    tokens = []
    for i in range(n):
        h = hashlib.md5(f"{seed}:t:{key}:{i}".encode()).hexdigest()
        tokens.append(base36(int(h[:9], 16) * 2**36 + int(h[9:18], 16)))
    return tokens


def test_matches_brute_force(spark):
    df = random_tokens(spark.range(500), "id")
    for r in df.collect():
        assert list(r.tokens) == brute_force(r.id)
        assert all(TOKEN.match(t) for t in r.tokens)


def test_missing_and_repeated_keys(spark):
    """Rows of a repeated key are alike, and a missing key is a key of its own."""
    rows = random_tokens(spark.createDataFrame([(5,), (None,), (5,), (None,)], "id long"), "id").collect()
    n = int(hashlib.md5(b"42:n").hexdigest()[:15], 16) % 10
    digests = [hashlib.md5(f"42:t:{i}".encode()).hexdigest() for i in range(n)]
    missing = [base36(int(h[:18], 16)) for h in digests]
    assert [list(r.tokens) for r in rows] == [brute_force(5), missing, brute_force(5), missing]


def test_one_digest_for_each_token(spark):
    """One digest draws the number of tokens and one each token, however often its text needs it."""
    plan = random_tokens(spark.range(5), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 2


def test_independent_of_partitioning(spark):
    a = random_tokens(spark.range(2000).repartition(7), "id")
    b = random_tokens(spark.range(2000).coalesce(1).orderBy(F.desc("id")), "id")
    assert a.exceptAll(b).count() == 0


def test_count_distribution(spark):
    sizes = random_tokens(spark.range(200_000), "id").groupBy(F.size("tokens").alias("n")).count().collect()
    shares = {r.n: r["count"] / 200_000 for r in sizes}
    assert set(shares) == set(range(10))
    assert all(abs(s - 0.1) <= 0.01 for s in shares.values())


def test_message_has_no_space_after_counter(spark):
    row = generate_messages(spark.range(7, 8), "id", "m ").first()
    assert row.value == "m 7" + " ".join(row.tokens)


def test_load_test_messages_cover_every_line(spark, odd):
    from tallyscope.operators.generate import MESSAGE_PREFIX
    from tallyscope.plans.words import load_test_messages
    from tallyscope.sources.tables import read_table

    msgs = load_test_messages(spark, odd)
    ids = read_table(spark, odd, "text_lines").select("line_id").distinct()
    assert msgs.count() == ids.count() == msgs.select("line_id").distinct().count()
    pattern = "^" + MESSAGE_PREFIX + r"[0-9]+([0-9a-z]+( [0-9a-z]+)*)?$"
    assert msgs.where(~F.col("value").rlike(pattern)).count() == 0


def test_tokens_are_exact_base_36_at_every_carry(spark):
    from tallyscope.functions.base36 import token_72bit

    def text(n: int) -> str:
        digits = ""
        while n or not digits:
            n, rest = divmod(n, 36)
            digits = "0123456789abcdefghijklmnopqrstuvwxyz"[rest] + digits
        return digits

    size = 36**7
    numbers = [0, 1, size - 1, size, size + 1, 967483969929215, 12345 * size + size - 1, 12345 * size, 2**72 - 1]
    rows = spark.createDataFrame([(f"{n:018x}",) for n in numbers], "digest string")
    got = [r[0] for r in rows.select(token_72bit(F.col("digest"))).collect()]
    assert got == [text(n) for n in numbers]
