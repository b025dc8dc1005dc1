"""Removing passages that a corpus repeats, by sliding spans of sentences.

A sentence ends with a full stop, an exclamation or a question mark, or a line. From every sentence
on, and up to every sentence, the shortest run of at least ``MIN_SENTENCES`` sentences and
``MIN_WORDS`` words is hashed (words in lower case, white space aside), so that a repeated passage
is covered to both its ends. The first document with a span, by id, keeps it, at its first place;
every other occurrence is cut out.

Spans meet by their hash alone: each task sends every distinct span of a document once, a hot span
shrinks to one row per task before it is counted, and only repeated spans are joined back: a table of
bits, of fixed size, tells the second pass which ones may be. Spark splits a hot span in that join. NULL and
empty texts have no spans; a NULL text stays NULL. Rows of the same id are one document, so they
don't lose what they share; rows without an id lose only what they repeat themselves. Columns of
``docs`` other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.text import Words, blocks, range_hashes
from tallyscope.session import run_dir

MIN_SENTENCES = 2
MIN_WORDS = 20
#: A sentence of more than ``MIN_WORDS`` words also ends at the word with the least hash of every so
#: many words in a row. Equal passages are thus cut at equal words, at most so many apart, and one of
#: 50 words holds a span wherever it stands.
REACH = 11

#: 64-bit cells of the table of repeated spans. With many more repeated spans than bits it lets all spans
#: through, and the join alone decides.
CELLS = 1 << 18

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _least_in_reach(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Whether each word has the least hash of some ``REACH`` words in a row within its sentence."""
    m = len(hashes) - REACH + 1
    if m <= 0:
        return np.zeros(len(hashes), bool)
    least = hashes[:m].copy()
    for k in range(1, REACH):
        np.minimum(least, hashes[k: m + k], out=least)
    least[sentence[:m] != sentence[REACH - 1:]] = 0
    # A word is the least of a run around it if the greatest of their minima is its own hash.
    greatest = np.zeros_like(hashes)
    for k in range(REACH):
        np.maximum(greatest[k: m + k], least, out=greatest[k: m + k])
    return greatest == hashes


def spans(texts: list[bytes], min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> dict[str, np.ndarray]:
    """Distinct sentence runs of each text: ``doc`` (its index), ``hash``, ``begin`` and ``end``
    (bytes, up to the next word), and ``again`` (an equal run begins earlier in the text)."""
    words = Words(texts, lower=True)
    n = len(words.start)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    following = np.append(words.start[1:], len(words.data))
    last = _ENDS[words.data[words.end - 1]] | (lines[following] > lines[words.end])
    hashes = words.hashes()
    size = np.diff(np.concatenate([[0], np.flatnonzero(last) + 1, [n]]))
    last |= np.repeat(size > min_words, size) & _least_in_reach(hashes, np.repeat(np.arange(len(size)), size))
    ends = np.flatnonzero(last) + 1
    starts = np.concatenate([[0], ends[:-1]])
    count = len(ends)
    if not count:
        return {"doc": np.empty(0, int), "hash": np.empty(0, np.int64), "begin": np.empty(0, int),
                "end": np.empty(0, int), "again": np.empty(0, bool)}
    number = np.arange(count)
    to = np.maximum(np.searchsorted(ends, starts + min_words), number + min_sentences - 1)
    back = np.minimum(np.searchsorted(starts, ends - min_words, side="right") - 1, number - min_sentences + 1)
    first, final = np.concatenate([number, back]), np.concatenate([to, number])
    inside = (first >= 0) & (final < count)
    first, final = first[inside], final[inside]
    one_text = words.doc[starts[first]] == words.doc[starts[final]]
    both = np.unique(first[one_text] * count + final[one_text])
    a, b = starts[both // count], ends[both % count]
    doc = words.doc[a]
    run = range_hashes(hashes, a, b)
    order = np.lexsort([a, run, doc])
    same = (np.diff(run[order].view(np.int64)) == 0) & (np.diff(doc[order]) == 0)
    again = np.zeros(len(a), bool)
    again[order[1:][same]] = True
    base = words.text_start[doc]
    next_word = np.where(b < n, words.start[np.minimum(b, n - 1)], len(words.data))
    end = np.minimum(next_word, words.text_start[doc + 1] - 1)
    return {"doc": doc, "hash": run.view(np.int64), "begin": words.start[a] - base, "end": end - base, "again": again}


def _cut(text: bytes, begins: list[int], ends: list[int]) -> tuple[bytes, int]:
    """The text without the given ranges, and how many separate pieces were cut out."""
    kept, at, pieces = [], 0, 0
    for begin, end in sorted(zip(begins, ends)):
        if begin > at or not pieces:
            kept.append(text[at:begin])
            pieces += 1
        at = max(at, end)
    return b"".join(kept) + text[at:], pieces


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text`` without repeated passages, ``n_cuts`` and
    ``cut_bytes``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")

    def found_spans(wanted: np.ndarray | None) -> DataFrame:
        """Spans of all documents; only those with a bit in ``wanted``, if given."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, _, texts in blocks(batch.column(0), batch.column(2)):
                    found = spans(texts)
                    if wanted is not None:
                        key = found["hash"].view(np.uint64)
                        bits = wanted[(key >> np.uint64(6)) & np.uint64(CELLS - 1)] >> (key & np.uint64(63))
                        found = {name: values[bits & np.uint64(1) == 1] for name, values in found.items()}
                    rows = pa.array(found.pop("doc") + begin)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found["hash"]),
                         pa.array(found["begin"].astype(np.int32)), pa.array(found["end"].astype(np.int32)),
                         pa.array(found["again"])],
                        ["doc_id", "_text", "hash", "begin", "end", "again"])

        return keyed.mapInArrow(find, f"doc_id {kind}, _text long, hash long, begin int, end int, again boolean")

    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "repeated_spans")
    (
        found_spans(None).groupBy("hash")
        .agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.max("again").alias("_again"))
        .where("_last > _first OR _again").select("hash", "_first").write.parquet(path)
    )
    repeated = spark.read.parquet(path)
    # One row per cell, whatever the size of the corpus.
    cells = repeated.groupBy(F.expr(f"shiftrightunsigned(hash, 6) & {CELLS - 1}L").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(hash & 63 AS INT)))").alias("bits")).toPandas()
    wanted = np.zeros(CELLS, np.uint64)
    wanted[cells.cell] = cells.bits.to_numpy(np.int64).view(np.uint64)
    cuts = (
        found_spans(wanted).join(repeated, "hash").where("again OR doc_id > _first")
        .groupBy("doc_id", "_text").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
        .withColumnRenamed("doc_id", "_id").withColumnRenamed("_text", "_of")
    )
    joined = keyed.join(cuts, keyed["doc_id"].eqNullSafe(cuts["_id"]) & (keyed["_text"] == cuts["_of"]), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[tuple] = []
            columns = [batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3)]
            for text, begins, ends in zip(*(c.to_pylist() for c in columns)):
                kept, pieces = _cut(text, begins, ends) if begins else (text, 0)
                made.append((kept, pieces, len(text or b"") - len(kept or b"")))
            text, pieces, size = zip(*made) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text, pa.binary()).cast(pa.string()), pa.array(pieces, pa.int64()),
                 pa.array(size, pa.int64())],
                ["doc_id", "text", "n_cuts", "cut_bytes"])

    return joined.select("doc_id", "text", "begins", "ends").mapInArrow(
        remove, f"doc_id {kind}, text string, n_cuts long, cut_bytes long")
