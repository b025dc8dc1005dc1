"""Texts of an Arrow batch as one byte array, with words and their hashes found by numpy.

Operators here work on whole texts inside Arrow tasks. ``map_documents`` hands them about a
megabyte of text at a time (a longer text comes alone), so memory follows the longest text and
not the number of rows. NULL texts are empty texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
#: Bytes whose words are hashed at a time.
HASHED_BYTES = 1 << 17

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII characters other than letters and digits.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Any odd multiplier has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        def powers(base: int) -> np.ndarray:
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _powers = (powers(_BASE), powers(_UNBASE))
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range ``values[start:end]``, equal for equal ranges anywhere."""
    up, down = _base_powers(len(values) + 1)
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((values + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


class Words:
    """Words of a list of UTF-8 texts: maximal runs of bytes outside ``separators``.

    ``start`` and ``end`` index ``data``; ``doc`` is each word's text. ``separators`` are ASCII
    and hold the newline, which also stands between texts.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITESPACE, lower: bool = False):
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        self.data = _LOWER[data] if lower else data
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        #: First byte of each text, and one past the last text's separator.
        self.text_start = np.concatenate([[1], 1 + np.cumsum(lengths + 1)]) if texts else np.ones(1, np.int64)
        table = np.ones(256, bool)
        table[list(separators)] = False
        self.in_word = table[data]
        edges = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        self.n_texts = len(texts)
        firsts = np.searchsorted(self.start, self.text_start)
        self.counts = np.diff(firsts)
        self.doc = np.repeat(np.arange(self.n_texts), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        made, at = np.empty(len(self.start), np.uint64), 0
        while at < len(made):  # a stretch of the text at a time, however long the text
            first = self.start[at]
            to = max(int(np.searchsorted(self.end, first + HASHED_BYTES, side="right")), at + 1)
            stretch = self.data[first:self.end[to - 1]]
            made[at:to] = range_hashes(stretch, self.start[at:to] - first, self.end[at:to] - first)
            at = to
        return made

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.text_start[1:] - 1] - sums[self.text_start[:-1]]

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each run of ``n`` words within a text, and the index of its first word."""
        m = len(hashes) - n + 1
        if m <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        first = np.flatnonzero(self.doc[:m] == self.doc[n - 1:])
        key = hashes[first]
        for k in range(1, n):
            key = key * np.uint64(_BASE) + hashes[first + k]
        return mixed(key), first


def blocks(ids: pa.Array, texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """Row ranges of at most ``limit`` bytes of text (one row at least) with their texts."""
    texts = texts.cast(pa.large_binary())

    def block(begin: int, end: int) -> tuple[int, int, list[bytes]]:
        return begin, end, [text or b"" for text in texts.slice(begin, end - begin).to_pylist()]

    begin = size = 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        length = length or 0
        if size and size + length > limit:
            yield block(begin, i)
            begin, size = i, 0
        size += length
    if begin < len(texts):
        yield block(begin, len(texts))


def map_documents(
    docs: DataFrame, function: Callable[[list[bytes]], dict], schema: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and the columns that ``function`` makes from each list of texts.

    ``schema`` lists the made columns; other columns of ``docs`` are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in blocks(batch.column(0), batch.column(1)):
                made = function(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), *[pa.array(v) for v in made.values()]],
                    [id_col, *made],
                )

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {schema}")


def filter_documents(docs: DataFrame, keep: Callable[[list[bytes]], np.ndarray], text_col: str = "text") -> DataFrame:
    """Rows of ``docs``, all columns, whose text ``keep`` accepts."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [keep(texts) for _, _, texts in blocks(batch.column(0), batch.column(at))]
            if masks:
                yield batch.filter(pa.array(np.concatenate(masks)))

    return docs.mapInArrow(run, docs.schema)


def with_least_hashes(df: DataFrame, column: str, rows: int) -> DataFrame:
    """The rows of ``df`` whose ``column`` has one of about ``2 * rows`` least hashes (``xxhash64``).

    A first cut for samples of ``rows`` distinct values: ordering and limiting all of ``df`` would
    gather that many rows of every partition in one place, and here a partition passes on only its
    share. With ``2 * rows`` values or fewer, every row stays but for NULLs.
    """
    values = df.agg(F.approx_count_distinct(column, 0.02)).first()[0]
    last = min((2 * rows << 64) // max(values, 1), (1 << 64) - 1) - (1 << 63)
    return df.where(F.col(column).isNotNull() & (F.xxhash64(column) <= F.lit(last)))
