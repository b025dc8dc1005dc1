"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

1. A document is its five-word shingles, weighted by count times inverse document frequency. The
   latter comes from a hashed table of fixed size that covers every document. A family of copies
   counts about once in it, or its own text would weigh next to nothing: documents that share the
   least of their shingle hashes with many others count for less.
2. Improved consistent weighted sampling draws one shingle for each of 160 bins, likewise for equal
   weights; two documents agree in a bin about as often as their weighted Jaccard similarity. A bin
   draws from the shingles that fall into it, or from all of them if none does, so that this holds
   for short texts too. 32 bands of five bins each put similar documents into a common bucket.
3. Within a bucket every document is compared with the first one only. Comparison means the exact
   weighted Jaccard similarity. Where documents of a bucket are then still in different classes,
   those outside its largest class are compared with all others, so that no link is lost because the
   bucket's first document was the wrong partner. A sketch of each document (a bit per hashed
   shingle, set if an odd number falls on it) comes before any comparison: bits that differ are
   shingles that differ, so too many of them rule a pair out for certain, in a few instructions.
4. Classes are the connected components of the links.

Exact copies are one document from the start, so thousands of copies cost one comparison. Nothing
that grows with the corpus reaches the driver. Texts of one to four words are a single shingle.
NULL, empty and wordless texts, and rows without an id, are in no class but their own. Rows of equal
id are one document with all its texts. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.text import PUNCTUATION, Words, blocks, map_documents, mixed, range_hashes
from tallyscope.session import run_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 5
BUCKETS = 1 << 18
#: Cells in which families of copies are counted, for each of a few hash functions.
FAMILIES, FAMILY_HASHES = 1 << 17, 4
#: Bits of a shingle's hash that are kept.
BITS = 44
#: Sketch size in 64-bit words.
SKETCH = 16


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order: text, hash and count."""
    words = Words(texts, PUNCTUATION, lower=True)
    hashes = words.hashes()
    keys, first = words.ngrams(hashes, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    begin = np.searchsorted(words.doc, short)
    keys = np.concatenate([keys, range_hashes(hashes, begin, begin + words.counts[short])])
    doc = np.concatenate([words.doc[first], short]).astype(np.uint64)
    both, count = np.unique(doc << np.uint64(BITS) | keys >> np.uint64(64 - BITS), return_counts=True)
    return (both >> np.uint64(BITS)).astype(np.int64), both & np.uint64((1 << BITS) - 1), count


def _hashed_totals(docs: DataFrame, cells: int, count: Callable[[list[bytes], np.ndarray], None]) -> np.ndarray:
    """Sum over all texts of what ``count`` adds to an array of ``cells`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for batch in batches:
            for _, _, texts in blocks(batch.column(0), batch.column(0)):
                count(texts, total)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    # One row per cell, whatever the size of the corpus.
    rows = docs.select("text").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(cells)
    total[rows.cell] = rows.n
    return total


def _family_cells(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with shingles, and for each of them the cells of its least shingle hashes under
    ``FAMILY_HASHES`` hash functions. Near copies have nearly always one in common."""
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    least = [np.minimum.reduceat(mixed(key + np.uint64(k + 1 << BITS)), first) % np.uint64(FAMILIES) + np.uint64(k * FAMILIES)
             for k in range(FAMILY_HASHES)] if len(first) else [np.empty(0, np.uint64)]
    return doc[first], np.stack(least, 1).astype(np.int64)


def document_frequency_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each shingle bucket, from all of ``docs``: 1 for a shingle in every family of copies,
    and one more for about every halving of their number."""

    def members(texts: list[bytes], total: np.ndarray) -> None:
        doc, key, _ = shingles(texts)
        np.add.at(total, _family_cells(doc, key)[1], 1)

    sizes = _hashed_totals(docs, FAMILIES * FAMILY_HASHES, members)
    usual = max(sizes.sum() / len(sizes), 1.0)
    share = (usual / np.maximum(sizes, usual)).astype(np.float32)

    def frequency(texts: list[bytes], total: np.ndarray) -> None:
        doc, key, _ = shingles(texts)
        some, cells = _family_cells(doc, key)
        own = np.zeros(len(texts))
        own[some] = share[cells].min(1, initial=1)
        total[:BUCKETS] += np.bincount((key % np.uint64(BUCKETS)).astype(np.int64), weights=own[doc], minlength=BUCKETS)
        total[BUCKETS] += own.sum()

    total = _hashed_totals(docs, BUCKETS + 1, frequency)
    return np.log2(1 + np.maximum(total[-1], 1) / np.clip(total[:-1], 1, max(total[-1], 1))).astype(np.float32)


def heavy_weight(idf: np.ndarray) -> float:
    """A weight that nearly all shingle buckets reach."""
    return float(np.quantile(idf, 0.02))


def _weights(key: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return count * idf[(key % np.uint64(BUCKETS)).astype(np.int64)]


def _uniform(key: np.ndarray, seed: int) -> np.ndarray:
    return ((mixed(key + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def band_keys(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Bucket of each of ``n`` texts in each band; texts without shingles have none that counts.
    ``doc`` ascends."""
    r = -np.log(_uniform(key, 1) * _uniform(key, 2))
    c = -np.log(_uniform(key, 3) * _uniform(key, 4))
    shift = _uniform(key, 5)
    step = np.floor(np.log(weight) / r + shift)
    rank = np.log(c) - r * (step - shift + 1)
    bins = BANDS * ROWS
    drawn = np.full(n * bins, np.inf)
    np.minimum.at(drawn, doc * bins + (mixed(key) % np.uint64(bins)).astype(np.int64), rank)
    drawn = drawn.reshape(n, bins)
    # An empty bin draws from all shingles of the text: the first to ring, at a rate of its weight.
    # Two texts agree in such a draw at least as often as their weighted Jaccard similarity.
    empty = np.isinf(drawn) & (np.bincount(doc, minlength=n) > 0)[:, None]
    drawn = drawn.view(np.uint64)
    some = empty.any(1)[doc]
    doc, key, weight = doc[some], key[some], weight[some]
    for k in np.flatnonzero(empty.any(0)):
        own = np.flatnonzero(empty[doc, k])
        first = np.flatnonzero(np.diff(doc[own], prepend=-1))
        rings = -np.log(_uniform(key[own], 6 + int(k))) / weight[own]
        least = np.repeat(np.minimum.reduceat(rings, first), np.diff(first, append=len(own)))
        at = own[rings == least]
        drawn[doc[at], k] = key[at]
    drawn = drawn.reshape(n, ROWS, BANDS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
    for row in range(ROWS):
        keys = mixed(keys + drawn[:, row])
    return keys.view(np.int64)


def sketches(doc: np.ndarray, key: np.ndarray, idf: np.ndarray, n: int) -> np.ndarray:
    """Sketch of each text's heavy shingles."""
    full = idf[(key % np.uint64(BUCKETS)).astype(np.int64)] >= heavy_weight(idf)
    bits = SKETCH * 64
    at = doc[full] * bits + (mixed(key[full] + np.uint64(1)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(at, minlength=n * bits) & 1).astype(np.uint8).reshape(n, bits)
    return np.packbits(odd, axis=1).view(np.int64)


def _may_be_similar(x: str, y: str, similarity: float, heavy: float) -> Column:
    """False only for pairs below ``similarity``: ``x`` and ``y`` prefix their sketch and weight."""
    differ = sum((F.bit_count(F.col(f"{x}sketch")[k].bitwiseXOR(F.col(f"{y}sketch")[k])) for k in range(SKETCH)), F.lit(0))
    most = (F.col(f"{x}weight") + F.col(f"{y}weight")) * ((1 - similarity) / (1 + similarity))
    return differ * heavy <= most + 0.01


def _similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed shingle sets."""
    a, b = (np.frombuffer(x, [("key", "<u8"), ("weight", "<f4")]) for x in (a, b))
    _, i, j = np.intersect1d(a["key"], b["key"], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a["weight"][i], b["weight"][j]).sum())
    return shared / max(float(a["weight"].sum()) + float(b["weight"].sum()) - shared, 1e-9)


def _links(pairs: DataFrame, docs: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` (document ids) that are similar enough."""

    def pack(texts: list[bytes]) -> dict:
        doc, key, count = shingles(texts)
        rows = np.empty(len(key), [("key", "<u8"), ("weight", "<f4")])
        rows["key"], rows["weight"] = key, _weights(key, count, idf)
        parts = np.split(rows, np.searchsorted(doc, np.arange(1, len(texts))))
        return {"set": pa.array([p.tobytes() for p in parts], pa.binary())}

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = map_documents(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), pack, "set binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [_similarity(x.as_py(), y.as_py()) >= similarity for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(close, pa.bool_()))

    both = (
        pairs.join(sets.withColumnsRenamed({"doc_id": "a", "set": "set_a"}), "a")
        .join(sets.withColumnsRenamed({"doc_id": "b", "set": "set_b"}), "b")
    )
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, pairs.schema).distinct()


def components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``class`` (the least node it is linked to, over any number of links) for every
    node of ``links`` (``a``, ``b``).

    Each round points every node to the least class around it and then to that class's own class,
    and is written to ``path``; the number of rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    edges = links.union(links.select("b", "a"))
    state = edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("class"))
    step = 0
    while True:
        state.write.parquet(f"{path}/{step}")
        state = spark.read.parquet(f"{path}/{step}")
        if step and not changed(state):
            return state.select("node", "class")
        around = (
            edges.join(state.select(F.col("node").alias("b"), "class"), "b")
            .select(F.col("a").alias("node"), "class").union(state.select("node", "class"))
            # A node's class also learns of what the node sees.
            .union(edges.join(state.select(F.col("node").alias("b"), F.col("class").alias("seen")), "b")
                   .join(state.select(F.col("node").alias("a"), "class"), "a").select("class", "seen"))
            .groupBy("node").agg(F.min("class").alias("least"))
        )
        jumped = around.select(F.col("node").alias("least"), F.col("least").alias("further"))
        state = (
            around.join(jumped, "least").join(state.select("node", "class"), "node")
            .select("node", F.least("least", "further").alias("class"), (F.least("least", "further") < F.col("class")).alias("moved"))
        )
        step += 1


def changed(state: DataFrame) -> bool:
    return bool(state.where("moved").take(1))


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (least id of its class) and
    ``copy_of`` (least id with exactly its text)."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")
    kind = docs.schema["doc_id"].dataType.simpleString()
    idf = document_frequency_weights(docs)
    heavy = heavy_weight(idf)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in blocks(batch.column(0), batch.column(2)):
                doc, key, count = shingles(texts)
                weight = _weights(key, count, idf)
                bands = band_keys(doc, key, weight, len(texts))
                total = np.bincount(doc, weights=weight, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), batch.column(1).slice(begin, end - begin), pa.array(total),
                     _lists(bands), _lists(sketches(doc, key, idf, len(texts)))],
                    ["doc_id", "text_hash", "weight", "bands", "sketch"])

    (
        docs.select("doc_id", F.md5("text").alias("text_hash"), "text")
        .mapInArrow(sign, f"doc_id {kind}, text_hash string, weight double, bands array<long>, sketch array<long>")
        .write.parquet(f"{path}/signed")
    )
    signed = spark.read.parquet(f"{path}/signed")
    texts = signed.where("weight > 0 AND doc_id IS NOT NULL")
    originals = texts.groupBy("text_hash").agg(F.min("doc_id").alias("copy_of"))
    first = texts.join(originals.select(F.col("copy_of").alias("doc_id")).distinct(), "doc_id", "left_semi")
    in_bands = first.select("doc_id", F.explode("bands").alias("bucket"))
    leaders = in_bands.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("last > a")
    shared = in_bands.join(leaders.select("bucket", "a"), "bucket").withColumnRenamed("doc_id", "b")
    shared.write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    known = first.groupBy("doc_id").agg(F.max("weight").alias("weight"), F.first("sketch").alias("sketch"))
    a, b = (known.select(*[F.col(c).alias(f"{side}_{c}") for c in known.columns]) for side in "ab")
    pairs = (
        shared.where("b > a").select("a", "b").distinct()
        .join(a, F.col("a") == F.col("a_doc_id")).join(b, F.col("b") == F.col("b_doc_id"))
        .where(_may_be_similar("a_", "b_", similarity, heavy)).select("a", "b")
    )
    _links(pairs, docs, idf, similarity).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    classes = components(links, f"{path}/first_classes")

    # Buckets whose documents are in several classes; their largest class needs no second look.
    members = shared.join(classes.withColumnRenamed("node", "b"), "b", "left").select(
        "bucket", "b", F.coalesce("class", "b").alias("class"))
    sizes = members.groupBy("bucket", "class").agg(F.count("*").alias("n"))
    mixed_buckets = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("classes")).where("classes > 1")
    strays = members.join(mixed_buckets, "bucket").join(known.withColumnRenamed("doc_id", "b"), "b")
    x, y = strays.where("class != main").alias("x"), strays.alias("y")
    more = x.join(
        y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.class") != F.col("y.class"))
        & _may_be_similar("x.", "y.", similarity, heavy),
    ).select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()
    more.write.parquet(f"{path}/more")
    more = spark.read.parquet(f"{path}/more")
    if more.take(1):
        _links(more, docs, idf, similarity).write.parquet(f"{path}/more_links")
        classes = components(links.union(spark.read.parquet(f"{path}/more_links")), f"{path}/classes")

    found = originals.join(classes.withColumnRenamed("node", "copy_of"), "copy_of", "left")
    return signed.select("doc_id", F.when(F.col("weight") > 0, F.col("text_hash")).alias("text_hash")).join(
        found, "text_hash", "left"
    ).select("doc_id", F.coalesce("class", "copy_of", "doc_id").alias("class_id"), F.coalesce("copy_of", "doc_id").alias("copy_of"))


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without those whose class has a lesser id, all columns; of rows with
    equal id and text one stays. Rows without an id all stay."""
    path = run_dir(docs.sparkSession, "one_of_each")
    (
        duplicate_classes(docs, similarity).where("doc_id IS NOT NULL").groupBy("doc_id")
        .agg((F.min("class_id") < F.col("doc_id")).alias("gone"), (F.count("*") > 1).alias("repeated"))
        .where("gone OR repeated").select("doc_id", "gone").write.parquet(f"{path}/marked")
    )
    # Read from files, whose size is known, so that few marked ids don't shuffle the texts.
    marked = docs.sparkSession.read.parquet(f"{path}/marked")
    once = docs.join(marked.where("NOT gone"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, "doc_id", "left_anti").unionByName(once).select(docs.columns)
