"""Finding benchmark passages in training documents.

Every run of ten consecutive words of a benchmark item is a window; an item with fewer words is one
window. A document's words inside any occurrence of a window are hits. Words are runs of letters
and digits, with A-Z in lower case.

Each window is looked up by its longest word, its anchor. The anchors form a hash set inside the
query, so one pass over a document's words leaves only the few places worth comparing, and these
carry their neighbouring words along. The windows are then joined by anchor and compared word by
word. Documents are read once and never shuffled; only their counts and candidate places are. A
benchmark with more than ``MAX_ANCHORS`` anchors is not sent to every task: then every word is a
candidate place. Windows are sent to every task if there are ``MAX_WINDOWS`` at most; else Spark joins
the two sides by its usual means.

NULL and empty texts have no words and no hits; neither have items without words. Rows that are
equal in id and text count as one document. Other columns are passed over, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
MAX_ANCHORS, MAX_WINDOWS = 100_000, 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``item_id``, ``anchor``, ``before`` (words before the
    anchor) and ``window``."""
    items = benchmark.select("item_id", words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - size + 1, F.lit(1)))
    windows = items.select(
        "item_id", F.explode(F.transform(starts, lambda i: F.slice("_words", i, size))).alias("window")).distinct()
    longest = F.array_max(F.transform("window", lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    return windows.withColumn("anchor", longest).select(
        "item_id", "anchor", (F.array_position("window", F.col("anchor")) - 1).cast("int").alias("before"), "window")


def _places(docs: DataFrame, anchors: list[str] | None, size: int) -> DataFrame:
    """One row per candidate place (one without a place for other documents): ``_id``, ``_text``
    (a hash), ``n_words``, ``_place.at`` (0-based), ``.word``, and ``.near``, the words around it."""
    split = docs.select(
        F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), words(F.col("text")).alias("_words"))

    def place(word: Column, at: Column) -> Column:
        first = F.greatest(at - (size - 1), F.lit(0))
        found = F.struct(
            at.alias("at"), word.alias("word"), first.alias("first"),
            F.slice("_words", first + 1, F.lit(2 * size - 1)).alias("near"))
        return found if anchors is None else F.when(word.isin(anchors), found)

    places = F.filter(F.transform("_words", place), lambda p: p.isNotNull())
    return split.select("_id", "_text", F.size("_words").cast("long").alias("n_words"), F.explode_outer(places).alias("_place"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``hits`` (0-based positions of hit words, in
    order), ``items`` (ids of items found, sorted as strings) and ``_text``, a hash of the text."""
    windows = benchmark_windows(benchmark, size)
    counts = windows.groupBy("anchor").count().limit(MAX_ANCHORS + 1).collect()
    anchors = [r[0] for r in counts] if len(counts) <= MAX_ANCHORS else None
    small = anchors is not None and sum(r[1] for r in counts) <= MAX_WINDOWS
    places = _places(docs, anchors, size)
    place = F.col("_place")
    begin = place["at"] - F.col("before")
    same = (begin >= place["first"]) & (
        F.slice(place["near"], F.greatest(begin - place["first"], F.lit(0)) + 1, F.size("window")) == F.col("window"))
    found = places.join(F.broadcast(windows) if small else windows, (place["word"] == F.col("anchor")) & same, "left")
    covered = F.when(F.col("window").isNotNull(), F.struct(begin.alias("begin"), F.size("window").alias("n")))
    grouped = found.groupBy("_id", "_text").agg(
        F.max("n_words").alias("n_words"), F.collect_set(covered).alias("_runs"),
        F.collect_set(F.col("item_id").cast("string")).alias("_items"))
    spread = F.flatten(F.transform("_runs", lambda r: F.sequence(r["begin"], r["begin"] + r["n"] - 1)))
    return grouped.select(
        F.col("_id").alias("doc_id"), "_text", "n_words", F.array_sort(F.array_distinct(spread)).alias("hits"),
        F.array_sort("_items").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts per document: ``n_words``, ``n_hit``, ``n_items``, the SHA-256 of the comma-joined
    item ids, and whether anything was hit."""
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    hit = benchmark_hits(docs, benchmark).where(F.size("hits") > 0).select(F.col("doc_id").alias("_hit_id"), "_text")
    return docs.join(
        hit, docs["doc_id"].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(docs["text"]) == hit["_text"]), "left_anti")
