"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import numpy as np

from tallyscope.llm.periodic_runs import collapse_runs, find_runs, run_digests


def _all_runs(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            stretch = words[at: at + length]
            least = all(stretch[p:] != stretch[:-p] for p in range(1, period))
            if end > at and length >= max(min_length, min_repeats * period) and least:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(3000):
        n, kinds = rng.randint(0, 40), rng.choice([1, 2, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            period, at = rng.randint(1, 6), rng.randrange(n)
            for i in range(at + period, min(n, at + period * rng.randint(2, 8))):
                words[i] = words[i - period]
        limits = rng.choice([(6, 4), (2, 2), (4, 3)])
        got = find_runs(np.array(words, np.uint64), np.full(n, n), *limits)
        assert list(zip(*(x.tolist() for x in got))) == _all_runs(words, *limits)


def test_collapsed_texts(spark):
    """Texts made up for the test: loops at either end, within, none, and nothing at all."""
    loop = "buy now " * 40_000
    texts = ["a " * 6, "x\n" + "b c " * 4 + "b y", "a b a b a b a", loop + "end", None, "", " \t\n", "één twee " * 5, "a " * 6]
    docs = spark.createDataFrame([(i % 8, t, "r", 3) for i, t in enumerate(texts)] + [(None, "z " * 7, "r", 3)],
                                 "doc_id int, text string, runs string, n_words int").repartition(3)
    rows = collapse_runs(docs).collect()
    assert len(rows) == 10
    made = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.text) for r in rows}
    assert made == {
        0: (6, [(0, 6, 1)], "a"), 1: (11, [(1, 9, 2)], "x b c y"), 2: (7, [], "a b a b a b a"), 3: (80_001, [(0, 80_000, 2)], "buy now end"),
        4: (0, [], ""), 5: (0, [], ""), 6: (0, [], ""), 7: (10, [(0, 10, 2)], "één twee"), None: (7, [(0, 7, 1)], "z"),
    }
    assert collapse_runs(docs.limit(0)).collect() == []
    digests = {r.doc_id: tuple(r)[1:6] for r in run_digests(docs).collect()}
    assert digests[1] == (1, 1, 9, 2, 4500) and digests[2] == (0, None, None, None, None)
