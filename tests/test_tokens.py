"""Tokenizer rules: single-space splitting with the JVM's handling of empty tokens."""

from __future__ import annotations

import unicodedata

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyscope.functions.tokens import split_tokens, token_count
from tallyscope.operators import words as W


def jvm_split(line: str | None) -> list[str]:
    """Brute-force split: split on every space, drop trailing empty tokens, '' -> ['']."""
    if line is None:
        return []
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = [("a  a", ["a", "", "a"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), ("   ", []),
         ("a\ta", ["a\ta"]), ("a \r", ["a", "\r"]), ("\t ", ["\t"]), ("Co co", ["Co", "co"])]


def test_examples(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES] + [(None,)], "value string")
    got = dict((r.value, list(r.t) if r.t is not None else None)
               for r in df.select("value", split_tokens("value").alias("t")).collect())
    for value, tokens in CASES:
        assert got[value] == tokens, value
    assert got[None] is None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="a \t\r", max_size=6), min_size=1, max_size=30))
def test_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: (list(r.t), r.n) for r in df.select("i", split_tokens("value").alias("t"),
                                                   token_count("value").alias("n")).collect()}
    for i, line in enumerate(lines):
        assert got[i][0] == jvm_split(line)
        assert got[i][1] == len(jvm_split(line))


def test_tokenize_positions_and_nulls(spark):
    df = spark.createDataFrame([(1, 1, " a b"), (2, 1, None), (2, 1, None), (3, 2, "   ")],
                               "line_id bigint, line_no int, value string")
    rows = W.tokenize(df, keep=["line_id"], with_position=True).orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.pos, r.word) for r in rows] == [(1, 0, ""), (1, 1, "a"), (1, 2, "b")]


def test_counts_sum_to_token_total(spark, odd):
    from tallyscope.sources.tables import read_table

    lines = read_table(spark, odd, "text_lines")
    total = lines.select(F.sum(token_count("value"))).first()[0]
    counts = W.word_counts(lines)
    assert counts.select(F.sum("count")).first()[0] == total


def test_normalized_words_brute_force(spark, odd):
    from tallyscope.sources.tables import read_table

    lines = read_table(spark, odd, "text_lines").select("value")
    got = {r.word: r["count"] for r in W.normalized_word_counts(lines).collect()}
    want: dict[str, int] = {}
    for (value,) in lines.collect():
        if value is None:
            continue
        folded = unicodedata.normalize("NFKC", value).lower()
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", folded):
            want[word] = want.get(word, 0) + 1
    assert got == want


def test_normalized_words_fold_case_and_forms(spark):
    # Made-up lines for the test: composed, decomposed and compatibility forms of the same words.
    df = spark.createDataFrame([("CAFÉ café",), ("café!",), ("ﬁle, file",)], "value string")
    got = {r.word: r["count"] for r in W.normalized_word_counts(df).collect()}
    assert got == {"café": 3, "file": 2}
