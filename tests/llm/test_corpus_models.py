"""Operators that learn from the whole corpus, against brute-force versions on small tables."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyscope.llm import language_model, near_duplicates, quality_rules, repeated_spans, site_quality
from tallyscope.llm.text import Words


def _words(rng: random.Random, n: int, kinds: int = 400) -> list[str]:
    return [f"w{min(int(rng.paretovariate(0.6)), kinds)}" for _ in range(n)]


def test_every_probability_of_the_language_model(spark, monkeypatch):
    """Counts, base and mixture of every text, with small blocks so that counts meet across them."""
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, rng.randint(0, 80)))) for i in range(60)] + [(60, None), (None, "w1 w2"), (7, "W1\tw2\n"), (61, "w1 " * 3000)]
    mix = np.random.default_rng(1).dirichlet([1, 1, 1], language_model.CONTEXTS)
    monkeypatch.setattr(language_model, "mixture_weights", lambda *_: mix)
    monkeypatch.setattr(language_model, "BLOCK_TEXT", 2000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, block string").repartition(3)
    texts = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]) for i, t in rows]
    train = [t for i, t in texts if i is not None and zlib.crc32(str(i).encode()) % 7 != 2]
    count = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([None, *t], t))
    n, types = sum(count.values()), len(count)

    def score(text):
        total = 0.0
        for before, word in zip([None, *text], text):
            c = count[before]
            a, b, d = mix[1 + int(math.log2(c)) if c else 0]
            total += math.log10(a * pairs[before, word] / max(c, 1) + b * count[word] / n + d / (types + 1))
        return total

    want = sorted((i or -1, len(t), sum(count[w] > 0 for w in t), n, sum(math.log10((count[w] + 1) / (n + types + 1)) for w in t), score(t))
                  for i, t in texts)
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
                 for r in language_model.score_documents(docs).collect())
    np.testing.assert_allclose(np.array(got, float), np.array(want, float), rtol=1e-9)


def test_count_classes_hold_any_count():
    counts = np.array([1, 2**34, 2**45, 2**62], np.int64)
    assert language_model._class(counts).max() < language_model._CELLS
    assert language_model._context(counts).max() < language_model.CONTEXTS


def test_sorted_keys_round_trip():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64))
    assert (language_model._unpack_keys(language_model._pack_keys(keys)) == keys).all()


def test_site_shares_leave_the_document_out(spark, monkeypatch):
    """Evidence is fixed here; shares and scores are worked out document by document."""
    weights = np.zeros(site_quality.BUCKETS)
    good, bad = (site_quality.features([w])[0] for w in (b"good", b"bad"))
    weights[good] += 1.0
    weights[bad] -= 1.0
    monkeypatch.setattr(site_quality, "fit_classifier", lambda *_: (weights, 0.0))
    rng = random.Random(2)
    rows = []
    for i in range(120):
        site, section = rng.choice("abc"), rng.choice(["x", "y", None])
        rows.append((i, site, section, rng.choice(["good", "good", "bad" if site != "a" else "good", "", None])))
    rows.append((120, "alone", "x", None))
    docs = spark.createDataFrame(rows, "doc_id int, site string, section string, text string").repartition(3)
    got = {r.doc_id: r for r in site_quality.site_quality(docs, None, F.col("site"), F.col("section")).collect()}
    own = {i: got[i].text_score for i, *_, t in rows if t}

    def share(ids):
        return sum(own[j] for j in ids), len(ids)

    def strength(groups):  # of (sum, number, parent)
        groups = [g for g in groups if g[1]]
        n = sum(g[1] for g in groups)
        between = sum(g[1] * (g[0] / g[1] - g[2]) ** 2 - g[2] * (1 - g[2]) for g in groups) / n
        return min(max(sum(g[1] * g[2] * (1 - g[2]) for g in groups) / n / max(between, 1e-6), 1), 1e6)

    everywhere = sum(own.values()) / len(own)
    by_site = {s: [i for i, a, _, t in rows if a == s and t] for s in {r[1] for r in rows}}
    by_section = {(s, c): [i for i, a, b, t in rows if (a, b) == (s, c) and t] for s, c in {r[1:3] for r in rows}}
    of_sites = strength([(*share(ids), everywhere) for ids in by_site.values()])

    def posterior(ids, i, prior, weight):
        total, n = share([j for j in ids if j != i])
        return (total + weight * prior) / (n + weight)

    of_sections = strength([(*share(ids), posterior(by_site[s], None, everywhere, of_sites)) for (s, _), ids in by_section.items()])
    for i, site, section, text in rows:
        prior = posterior(by_section[site, section], i, posterior(by_site[site], i, everywhere, of_sites), of_sections)
        p = own.get(i, 0.5)
        assert got[i].section_share == pytest.approx(prior)
        assert got[i].score == pytest.approx(1 / (1 + (1 - p) / p * (1 - prior) / prior))
        if not text:
            assert got[i].score == pytest.approx(got[i].section_share)


def _texts(seed: int) -> list[str]:
    """Made up for the tests: unrelated texts, a phrase that many share, a large family of near copies, and
    copies with more and more changes."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    phrase = " ".join(word() for _ in range(12))
    plain = [[word() for _ in range(100)] for _ in range(300)]
    texts = [" ".join(t[:50]) + (f" {phrase} " if k % 3 == 0 else " ") + " ".join(t[50:]) for k, t in enumerate(plain)]
    base = [word() for _ in range(150)]
    for k in range(150):
        changed = list(base)
        changed[rng.randrange(150)] = word()
        texts.append(" ".join(changed))
    for k in range(120):
        changed = list(plain[k])
        for _ in range(k % 6):
            changed[rng.randrange(100)] = word()
        texts.append(" ".join(changed))
    return [*texts, phrase]


def test_near_duplicates_have_tf_idf_weights_and_lose_no_pair(spark):
    texts = _texts(1)
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(4)
    idf = near_duplicates.document_frequency_weights(docs)
    doc, key, count = near_duplicates.shingles([t.encode() for t in texts])
    weight = near_duplicates._weights(key, count, idf)
    common = np.isin(key, key[doc == len(texts) - 1])
    family = (doc >= 300) & (doc < 450)
    assert weight[common].max() < 0.5 * np.median(weight[~common])
    assert np.median(weight[family]) > 0.8 * np.median(weight[doc < 300])  # a family counts about once

    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    sets = [dict(zip(key[doc == k].tolist(), weight[doc == k].tolist())) for k in range(len(texts))]
    pairs = found = 0
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            shared = sum(min(sets[a][k], sets[b][k]) for k in sets[a].keys() & sets[b].keys())
            if shared and shared / (sum(sets[a].values()) + sum(sets[b].values()) - shared) >= 0.8:
                pairs += 1
                found += classes[a] == classes[b]
    assert pairs > 5000 and found >= 0.99 * pairs


def test_quality_threshold_comes_from_trusted_texts_held_out(spark):
    """Made up for the test: clean prose, a tenth of it trusted, and shouting in words of its own."""
    rng = random.Random(4)
    clean = [" ".join(f"{w}{rng.randrange(40)}" for w in _words(rng, 150)) for _ in range(600)]
    shouting = [" ".join(f"BUY{min(int(rng.paretovariate(1)), 50)}" if k % 2 else f"now{rng.randrange(50)}" for k in range(150)) for _ in range(60)]
    docs = spark.createDataFrame(enumerate([*clean, *shouting, "short"]), "doc_id long, text string").repartition(3)
    rows = sorted(quality_rules.quality_verdicts(docs, spark.range(60).toDF("doc_id")).collect(), key=lambda r: r.doc_id)
    kept = np.array([r.kept for r in rows])
    assert kept[:600].mean() > 0.95 and not kept[600:].any()
    unknown = quality_rules.quality_verdicts(docs, spark.range(0).toDF("doc_id")).collect()
    assert all(r.kept != r.base_failed for r in unknown) and sum(r.kept for r in unknown) > 600


def test_every_trusted_text_counts_in_the_quality_rules(spark):
    """Model and threshold of 30,000 texts made up for the test, 24,000 of them trusted, by brute force."""
    words = "transform(sequence(1, 50 + id % 3), k -> concat('w', pmod(hash(id, k), 40 + id % 200)))"
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"concat_ws(' ', {words}) AS text")
    trusted = docs.where("doc_id % 5 > 0").select("doc_id")
    ratio, threshold = quality_rules.fit_rules(docs, trusted.union(trusted.limit(10)))
    rows = docs.select("doc_id", "text", F.expr(f"pmod(xxhash64(1, doc_id), {quality_rules.PARTS})").alias("part")).toPandas()
    texts = Words([t.encode() for t in rows.text])
    bucket, doc = quality_rules._buckets(texts, texts.hashes())
    good, part = (rows.doc_id % 5 > 0).to_numpy(), rows.part.to_numpy()

    def count(of: np.ndarray) -> np.ndarray:
        return np.bincount(bucket[of[doc]], minlength=quality_rules.BUCKETS)

    every, own = count(good | True), count(good)
    np.testing.assert_allclose(ratio, quality_rules.log_ratio(every, own))
    scores = []
    for k in range(quality_rules.PARTS):
        rest = count(good & (part != k))
        held_out = quality_rules.log_ratio(every, rest * own.sum() / rest.sum())
        scores.append(quality_rules.mean_scores(texts, texts.hashes(), held_out)[good & (part == k)])
    scores = np.concatenate(scores)
    assert len(scores) == 24_000
    assert threshold == pytest.approx(np.quantile(scores, quality_rules.LOST) - 4 * scores.std() / len(scores) ** 0.5, abs=1e-5)


def test_repeated_passages_by_brute_force(spark):
    """Sentences of ten words each, some of them shared: every sentence in a repeated pair of them goes,
    but for its first place."""
    rng = random.Random(8)
    sentence = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(10)) + "."
    shared = [[sentence() for _ in range(rng.randint(1, 5))] for _ in range(12)]
    texts = []
    for _ in range(80):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(shared) if rng.random() < 0.4 else [sentence()]
        texts.append(text)
    texts += [shared[0]] * 200  # a hot passage
    first: dict = {}
    gone = [set() for _ in texts]
    for k, text in enumerate(texts):
        for at in range(len(text) - 1):
            if first.setdefault((text[at], text[at + 1]), (k, at)) != (k, at):
                gone[k] |= {at, at + 1}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in repeated_spans.without_repeats(docs).collect()}
    for k, text in enumerate(texts):
        assert got[k].split() == " ".join(s for at, s in enumerate(text) if at not in gone[k]).split()
