"""Quality rules: surface statistics plus an n-gram likelihood ratio against the trusted texts.

Every text gets plain counts (words, symbols, repeated lines, repeated three-word windows) and a
score: the mean, over its single words and word pairs, of ``log p(n-gram | trusted) - log p(n-gram
| corpus)``. Both distributions are multinomials over a fixed number of hash buckets, so the model
has the same size for any corpus. The trusted one is smoothed towards the corpus one: an n-gram
that the trusted texts never use scores low only if the corpus uses it often enough to expect it
there. A text is kept when it passes the surface rules and its score reaches a threshold, the same for
every text: the one that all but ``LOST`` of the trusted texts reach when the model hasn't seen them.

NULL and empty texts have no words and fail the length rule. Repeated rows are judged alike, each
on its own; other columns are passed over (or kept, by ``keep_good``) whatever their names. Without
trusted texts the surface rules decide alone. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.text import Words, blocks, filter_documents, map_documents

BUCKETS = 1 << 16
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of trusted texts that the threshold may reject, and the parts in which they are held out.
LOST, PARTS = 0.005, 4
#: Held-out scores are rounded down to this part of one for their quantile, which bounds the number of distinct ones.
SCORE_STEPS = 100_000
#: Hash cells of trusted ids; texts in other cells need not move to meet these ids.
CELLS = 1 << 20
#: Weight of the corpus distribution in the trusted one, in n-grams per bucket.
PRIOR = 1.0


def surface_counts(texts: list[bytes], words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, their code points, symbols, repeated lines, words in repeated windows."""
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    repeated_lines = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else []
        repeated_lines.append(len(lines) - len(set(lines)))
    keys, first = words.ngrams(hashes, 3)
    keys = keys + words.doc[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])[: len(keys) + 1]
    again = np.zeros(len(words.doc), bool)
    found = first[order[same[:-1] | same[1:]]] if len(keys) else first
    for k in range(3):
        again[found + k] = True
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(words.in_word & ((words.data & 0xC0) != 0x80)),
        "n_symbols": words.per_text(symbol[words.data]),
        "n_dup_lines": np.array(repeated_lines, np.int64),
        "n_repeat_words": np.bincount(words.doc[again], minlength=len(texts)),
    }


def _buckets(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every single word and word pair."""
    pairs, first = words.ngrams(hashes, 2)
    keys = np.concatenate([hashes, pairs])
    return (keys & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate([words.doc, words.doc[first]])


def log_ratio(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram bucket, from counts in all texts and in the trusted ones."""
    share = (corpus + 1) / (corpus + 1).sum()
    smoothed = (trusted + PRIOR * BUCKETS * share) / (trusted.sum() + PRIOR * BUCKETS)
    return np.log(smoothed / share)


def mean_scores(words: Words, hashes: np.ndarray, ratio: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
    """Mean log ratio of each text's n-grams; with ``row``, each text has its own row of ``ratio``."""
    bucket, doc = _buckets(words, hashes)
    size = np.maximum(np.bincount(doc, minlength=words.n_texts), 1)
    weights = ratio[bucket] if row is None else ratio[row[doc], bucket]
    return np.bincount(doc, weights=weights, minlength=words.n_texts) / size


def fit_rules(docs: DataFrame, trusted_ids: DataFrame) -> tuple[np.ndarray, float]:
    """Log ratio of each n-gram bucket, from all of ``docs`` and the trusted rows among them, and the
    score that a text has to reach.

    ``trusted_ids`` has a ``doc_id`` column. Every row of ``docs`` counts, and every trusted one
    takes part in the model and in the threshold.
    """
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS)).cast("int")
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("_cell")
    trusted = trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
    texts = docs.select("doc_id", "text")
    likely = texts.select("*", cell).join(F.broadcast(trusted.select(cell).distinct()), "_cell", "left_semi")
    known = likely.join(trusted.hint("shuffle_hash"), "doc_id", "left_semi")
    # A trusted text counts once for the corpus and once for its part.
    counted = texts.select(F.lit(0).alias("_row"), "text").union(known.select(part + 1, "text"))
    names = ["corpus", *(f"part{k}" for k in range(PARTS))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 + PARTS, BUCKETS), np.int64)
        for batch in batches:
            row = batch.column(0).to_numpy()
            for begin, end, texts in blocks(batch.column(0), batch.column(1)):
                words = Words(texts)
                bucket, doc = _buckets(words, words.hashes())
                totals += np.bincount(row[begin:end][doc] * BUCKETS + bucket, minlength=totals.size).reshape(totals.shape)
        used = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(t[used]) for t in totals]], ["bucket", *names])

    # One row per bucket, whatever the size of the corpus.
    rows = (
        counted.mapInArrow(count, ", ".join(f"{c} long" for c in ["bucket", *names]))
        .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    )
    totals = np.zeros((1 + PARTS, BUCKETS))
    totals[:, rows.bucket] = rows[names].to_numpy().T
    every = totals[1:].sum(0)
    # Scaled to all trusted texts, as n-grams that these lack weigh by their number.
    held_out = np.stack([log_ratio(totals[0], (every - own) * every.sum() / max((every - own).sum(), 1)) for own in totals[1:]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).to_numpy()
            for begin, end, texts in blocks(batch.column(0), batch.column(2)):
                words = Words(texts)
                made = pa.array(mean_scores(words, words.hashes(), held_out, parts[begin:end]))
                scored = pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), made], ["doc_id", "score"])
                yield scored.filter(pa.array(words.counts >= MIN_WORDS))

    # All texts are scored where they lie, so that only ids and scores move to meet the trusted ids.
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", part, "text").mapInArrow(score, f"doc_id {kind}, score double").join(trusted, "doc_id", "left_semi")
    n, spread, least = scores.agg(
        F.count("score"), F.stddev_pop("score"), F.percentile(F.floor(F.col("score") * SCORE_STEPS), F.lit(LOST))).first()
    # The fewer trusted texts there are, the less they tell of the worst of their kind.
    return log_ratio(totals[0], every), least / SCORE_STEPS - 4 * spread / n**0.5 if n else -np.inf


def judge(texts: list[bytes], ratio: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Surface counts, score and verdict of each text."""
    words = Words(texts)
    hashes = words.hashes()
    made = surface_counts(texts, words, hashes)
    score = mean_scores(words, hashes, ratio)
    failed = (made["n_words"] < MIN_WORDS) | (100 * made["n_repeat_words"] > MAX_REPEAT_PERCENT * made["n_words"])
    return made | {"base_failed": failed, "kept": ~failed & (score >= threshold), "score": score}


def quality_verdicts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its counts, whether the surface rules reject it, its score,
    and whether it is kept."""
    ratio, threshold = fit_rules(docs, trusted_ids)
    return map_documents(
        docs, lambda texts: judge(texts, ratio, threshold),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, score double",
    )


def keep_good(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    ratio, threshold = fit_rules(docs, trusted_ids)
    return filter_documents(docs, lambda texts: judge(texts, ratio, threshold)["kept"])
