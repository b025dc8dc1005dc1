"""Document quality from a classifier and from the sites that documents come from.

Three steps. A logistic regression over hashed words and word beginnings, fitted on labelled
documents, gives each document's odds of being good. Grouped sums of these probabilities then give
each site, and each section within a site, a posterior share of good documents: a beta prior
centred on the level above is updated with the group's own documents, so a sparse group stays near
its parent and a large one speaks for itself. The prior's strength comes from how much groups
differ (moments over all groups). Last, a document's own evidence is combined with its section's
share. The document itself is left out of the shares that it is judged by, so it doesn't count twice.

Sites are never gathered in one place, and a large site reaches its sum as one row per task. NULL
sites or sections form groups of their own; NULL, empty and blank texts have no evidence, so they add
nothing to the shares, and their score is their section's share. Repeated rows each count and each get
a row, an empty table has none. Columns of ``docs`` other than the id, the text and those that name
sites and sections are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.text import PUNCTUATION, Words, blocks, mixed, with_least_hashes
from tallyscope.session import shared_dir

BUCKETS = 1 << 18
#: Bytes that count as a word's beginning.
PREFIX = 5
#: Labelled documents that the classifier is fitted on at most; the smallest id hashes are taken.
TRAINING_ROWS = 10_000
#: Standard errors by which a feature's shares of good and of other documents must differ for it
#: to get a weight.
TELLING = 5.0


def features(texts: list[bytes], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of each text, and their texts: words with the punctuation glued
    to them, beginnings of plain lower-case words, and in tenths how often a word repeats the one
    before it. ``used`` flags the buckets that are wanted."""
    raw, plain = Words(texts), Words(texts, PUNCTUATION, lower=True)
    plain.end = np.minimum(plain.end, plain.start + PREFIX)
    hashes = raw.hashes()
    again = (hashes[1:] == hashes[:-1]) & (raw.doc[1:] == raw.doc[:-1])
    tenths = 10 * np.bincount(raw.doc[1:][again], minlength=len(texts)) // np.maximum(raw.counts, 1)
    keys = np.concatenate([hashes, mixed(plain.hashes() + np.uint64(1)), mixed(tenths.astype(np.uint64))])
    bucket = (keys & np.uint64(BUCKETS - 1)).astype(np.int64)
    doc = np.concatenate([raw.doc, plain.doc, np.arange(len(texts))])
    if used is not None:
        bucket, doc = bucket[used[bucket]], doc[used[bucket]]
    both = np.unique(doc * BUCKETS + bucket)
    return both & (BUCKETS - 1), both // BUCKETS


def _telling(bucket: np.ndarray, doc: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Which features are clearly more common in one kind of document."""
    count = np.bincount(bucket, minlength=BUCKETS)
    among_good = np.bincount(bucket, weights=good[doc], minlength=BUCKETS)
    n, n_good = len(good), good.sum()
    share = count / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / n_good + 1 / (n - n_good)))
    return np.abs(among_good / n_good - (count - among_good) / (n - n_good)) >= TELLING * spread


def fit_classifier(docs: DataFrame, labels: DataFrame, steps: int = 150, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept of the logistic regression.

    ``labels`` has ``doc_id`` and a boolean ``good``; rows without either are passed over. With no
    labelled document, or only one kind, every weight is 0.
    """
    chosen = (
        with_least_hashes(labels.where("good IS NOT NULL"), "doc_id", TRAINING_ROWS).groupBy("doc_id").agg(F.min("good").alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("_good", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in blocks(batch.column(0), batch.column(1)):
                bucket, doc = features(texts)
                parts = np.split(bucket.astype(np.int32), np.searchsorted(doc, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array([p.tobytes() for p in parts], pa.binary())],
                    ["good", "buckets"])

    rows = marked.mapInArrow(extract, "good boolean, buckets binary").toPandas()
    good = rows.good.to_numpy(float)
    weights, offset = np.zeros(BUCKETS), 0.0
    if len(good) == 0 or good.min() == good.max():
        return weights, offset
    parts = [np.frombuffer(b, np.int32) for b in rows.buckets]
    bucket, doc = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    telling = _telling(bucket, doc, good)[bucket]
    bucket, doc = bucket[telling], doc[telling]
    share = np.where(good == 1, 0.5 / good.sum(), 0.5 / (1 - good).sum())  # both kinds weigh the same
    squares, square = np.full(BUCKETS, 1e-12), 1e-12
    for _ in range(steps):
        odds = np.clip(np.bincount(doc, weights=weights[bucket], minlength=len(good)) + offset, -30, 30)
        error = share * (1 / (1 + np.exp(-odds)) - good)
        slope = np.bincount(bucket, weights=error[doc], minlength=BUCKETS) + decay * weights
        squares += slope**2
        square += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        offset -= 0.1 * error.sum() / np.sqrt(square)
    return weights, offset


def _strength(groups: DataFrame, good: Column, count: Column, parent: Column) -> float:
    """Prior strength of a level: ``m (1 - m) / v``, ``v`` being the variance of group shares around
    their parents beyond what their sizes explain."""
    between = F.sum(F.pow(good / count - parent, 2) * count - parent * (1 - parent)) / F.sum(count)
    within = F.sum(count * parent * (1 - parent)) / F.sum(count)
    strength = F.least(F.greatest(within / F.greatest(between, F.lit(1e-6)), F.lit(1.0)), F.lit(1e6))
    return groups.where(count > 0).agg(strength).first()[0] or 1.0


def site_quality(
    docs: DataFrame, labels: DataFrame, site: Column, section: Column, threshold: float = 0.5
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_score`` (the text's own probability),
    ``site_share``, ``section_share``, ``score`` (both combined) and ``kept``."""
    weights, offset = fit_classifier(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in blocks(batch.column(0), batch.column(3)):
                bucket, doc = features(texts, weights != 0)
                odds = np.bincount(doc, weights=weights[bucket], minlength=len(texts)) + offset
                blank = np.array([not text.strip() for text in texts], bool)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(begin, end - begin) for i in range(3)), pa.array(np.clip(odds, -30, 30), mask=blank)],
                    ["doc_id", "site", "section", "odds"])

    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (  # blank texts have odds of NULL
        docs.select("doc_id", site.cast("string").alias("site"), section.cast("string").alias("section"), "text")
        .mapInArrow(score, f"doc_id {kind}, site string, section string, odds double")
        .withColumn("text_score", 1 / (1 + F.exp(-F.col("odds"))))
        .checkpoint()  # a few bytes per row, used by the sums and by the result
    )
    # NULL groups join like any other.
    named = scored.withColumns({c: F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("site", "section")})
    sections = named.groupBy("site", "section").agg(
        F.coalesce(F.sum("text_score"), F.lit(0.0)).alias("_sum"), F.count("text_score").alias("_n"))
    sites = sections.groupBy("site").agg(F.sum("_sum").alias("_site_sum"), F.sum("_n").alias("_site_n"))
    total = sites.agg(F.sum("_site_sum") / F.sum("_site_n")).first()[0]
    everywhere = F.lit(0.5 if total is None else total)
    of_sites = F.lit(_strength(sites, F.col("_site_sum"), F.col("_site_n"), everywhere))
    sections = sections.join(sites, "site")
    site_share = (F.col("_site_sum") + of_sites * everywhere) / (F.col("_site_n") + of_sites)
    of_sections = F.lit(_strength(sections, F.col("_sum"), F.col("_n"), site_share))

    own, one = F.coalesce("text_score", F.lit(0.0)), F.when(F.col("odds").isNull(), 0).otherwise(1)
    site_share = (F.col("_site_sum") - own + of_sites * everywhere) / (F.col("_site_n") - one + of_sites)
    section_share = (F.col("_sum") - own + of_sections * F.col("site_share")) / (F.col("_n") - one + of_sections)

    def logit(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(p / (1 - p))

    # The classifier is fitted as if half of all documents were good, so its odds bring no share along.
    combined = F.coalesce("odds", F.lit(0.0)) + logit(F.col("section_share"))
    return (
        named.join(sections, ["site", "section"]).withColumn("site_share", site_share).withColumn("section_share", section_share)
        .select("doc_id", F.coalesce("text_score", F.lit(0.5)).alias("text_score"), "site_share", "section_share",
                (1 / (1 + F.exp(-combined))).alias("score"))
        .withColumn("kept", F.col("score") >= threshold)
    )
