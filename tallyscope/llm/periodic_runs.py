"""Finding and collapsing passages that repeat a few words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal), at least
``MIN_LENGTH`` words and ``MIN_REPEATS`` periods long, that no neighbouring word extends. Such loops
("buy now buy now buy now ...") teach a model to loop as well; ``collapse_runs`` keeps their first
period only.

Each block of texts is one array of words in which no two texts share a word. Its suffixes are
sorted by prefix doubling. Where two suffixes ``q`` words apart agree in exactly ``q`` words, these
words stand there twice and then change: the right end of a run. All such pairs are found interval
by interval of the sorted suffixes: those of an interval's smaller part are looked up ``q`` places
before and after in its other part. Going back from there as long as words ``q`` apart stay equal
gives the run's start. Everything is exact, and the time follows ``n log n`` for any text.

NULL, empty and wordless texts have no runs and collapse to an empty text. Repeated rows each get
their row; other columns are not read. A text is never cut, so memory follows the longest one:
4 bytes a word for every doubling of its longest repeat, and about 100 bytes a word besides.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.text import Words, map_documents, mixed

MIN_LENGTH = 6
MIN_REPEATS = 4
#: Suffixes looked up at a time.
LOOKUPS = 1 << 20


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, where each one's group of equal keys begins."""
    first = np.diff(keys, prepend=keys[:1] - 1) != 0
    return np.flatnonzero(first)[np.cumsum(first) - 1]


def _ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all stretches of 1, 2, 4, ... symbols, equal for equal stretches, up to the length
    at which all differ: there a suffix's rank is its place in sorted order. The stretch that begins
    after the last symbol has rank -1."""
    n = len(symbols)
    rank = np.full(n + 1, -1, np.int32)
    order = np.argsort(symbols)
    rank[order] = _group_starts(symbols[order])
    levels, width = [rank], 1
    open_ = np.arange(n)
    while True:
        # Suffixes alone in their group have found their place.
        open_ = open_[np.bincount(rank[open_], minlength=n)[rank[open_]] > 1] if n else open_
        if not len(open_):
            return levels
        following = rank[np.minimum(open_ + width, n)].astype(np.int64) + 1
        keys = rank[open_].astype(np.int64) * (n + 1) + following
        order = np.argsort(keys)
        keys, open_ = keys[order], open_[order]
        group = keys // (n + 1)
        rank = rank.copy()
        rank[open_] = group + _group_starts(keys) - _group_starts(group)
        levels.append(rank)
        width *= 2


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from ``a`` and from ``b`` on (or before them) are equal, for ``a < b``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        at, to = (a - length - step, b - length - step) if back else (a + length, b + length)
        last = len(levels[k]) - 1
        inside = at >= 0 if back else to <= last
        same = levels[k][np.maximum(at, 0)] == levels[k][np.clip(to, 0, last)]
        length += step * (inside & same)
    return length


def _last_at_most(values: np.ndarray, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """The last index before each ``at`` whose value is ``bound`` at most; there must be one."""
    minima = [values]
    while len(minima[-1]) > 1:
        level = minima[-1]
        if len(level) % 2:
            level = np.append(level, np.iinfo(level.dtype).max)
        minima.append(np.minimum(level[0::2], level[1::2]))
    # Up: past whole blocks to the left, each twice as wide, until one holds such a value.
    block, level_of = at.copy(), np.zeros(len(at), np.int64)
    open_ = np.arange(len(at))
    for k, level in enumerate(minima):
        odd = (block[open_] & 1) == 1
        left = np.maximum(block[open_] - 1, 0)
        found = odd & (level[left] <= bound[open_])
        level_of[open_[found]] = k
        block[open_[found]] = left[found]
        open_ = open_[~found]
        block[open_] >>= 1
        if not len(open_):
            break
    # Down: the right half if it holds such a value, else the left one.
    for k in range(int(level_of.max(initial=0)), 0, -1):
        down = np.flatnonzero(level_of >= k)
        right = np.minimum(2 * block[down] + 1, len(minima[k - 1]) - 1)
        block[down] = np.where(minima[k - 1][right] <= bound[down], right, 2 * block[down])
    return block


def find_runs(symbols: np.ndarray, longest: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``symbols``, in order of start, then period.
    ``longest`` bounds the length of runs that a symbol can be in."""
    n = len(symbols)
    none = np.empty(0, np.int64)
    levels = _ranks(symbols)
    place = levels[-1][:n].astype(np.int64)
    suffix = np.empty(n, np.int64)
    suffix[place] = np.arange(n)
    shared = np.zeros(n + 1, np.int64)  # of each suffix and the one before it in order
    if n:
        together = 1 + np.flatnonzero(np.diff(levels[0][suffix]) == 0)
        a, b = suffix[together - 1], suffix[together]
        shared[together] = _common(levels, np.minimum(a, b), np.maximum(a, b))
    cut = np.flatnonzero((shared[:n] > 0) & (shared[:n] * min_repeats <= longest[suffix]))
    depth = shared[cut]
    begin = _last_at_most(shared, cut, depth)
    end = n - _last_at_most(shared[::-1], n - cut, depth - 1)
    small = cut - begin <= end - cut
    first, size = np.where(small, begin, cut), np.where(small, cut - begin, end - cut)
    other, other_end = np.where(small, cut, begin), np.where(small, end, cut)

    starts, periods = [none], [none]
    upto = np.cumsum(size)
    at = 0
    while at < len(size):
        to = max(int(np.searchsorted(upto, (upto[at - 1] if at else 0) + LOOKUPS, side="right")), at + 1)
        interval = np.repeat(np.arange(at, to), size[at:to])
        within = np.arange(len(interval)) - np.repeat(upto[at:to] - size[at:to] - (upto[at - 1] if at else 0), size[at:to])
        one, q = suffix[first[interval] + within], depth[interval]
        for partner in (one - q, one + q):
            inside = np.flatnonzero((partner >= 0) & (partner < n))
            found = place[partner[inside]]
            hit = inside[(found >= other[interval[inside]]) & (found < other_end[interval[inside]])]
            starts.append(np.minimum(one[hit], partner[hit]))
            periods.append(q[hit])
        at = to
    square, period = np.concatenate(starts), np.concatenate(periods)
    start = square - _common(levels, square, square + period, back=True)
    length = square + 2 * period - start
    # A stretch found with several periods has the smallest; the others are its multiples.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    keep = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    keep &= length >= np.maximum(min_length, min_repeats * period)
    start, length, period = start[keep], length[keep], period[keep]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start as a word number, length
    and period, by start, then period) and ``text``: the words outside runs and of each run's first
    period, joined by single spaces."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(texts: list[bytes]) -> dict:
        words = Words(texts)
        own = mixed(words.hashes() + words.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        start, length, period = find_runs(own, words.counts[words.doc], min_length, min_repeats)
        doc = words.doc[start]
        offset = np.concatenate([[0], np.cumsum(words.counts)])
        edge = np.bincount(start + period, minlength=offset[-1] + 1) - np.bincount(start + length, minlength=offset[-1] + 1)
        kept = np.cumsum(edge)[:-1] == 0
        with_runs = {*doc.tolist()}
        made = []
        for k, text in enumerate(texts):
            split = text.split()
            made.append(b" ".join(compress(split, kept[offset[k]:offset[k + 1]].tolist()) if k in with_runs else split))
        rows = pa.StructArray.from_arrays([pa.array(start - offset[doc]), pa.array(length), pa.array(period)], fields=list(run))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))]).astype(np.int32)
        return {"n_words": words.counts, "runs": pa.ListArray.from_arrays(bounds, rows),
                "text": pa.array(made, pa.binary()).cast(pa.string())}

    return map_documents(docs, collapse, "n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_runs``, the longest run (``start``, ``length``,
    ``period`` and ``exponent_milli``, its length in thousandths of a period; NULL without a run), and
    SHA-256 digests of all runs, one ``start,length,period`` a line, and of the collapsed text."""
    run = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    longest = F.array_max(run)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select("doc_id", "runs", "text", longest.alias("_r")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_r.col2")).alias("start"), F.col("_r.length").alias("length"),
        (-F.col("_r.col3")).alias("period"), F.expr("1000 * _r.length div -_r.col3").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
