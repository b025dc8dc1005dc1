"""Scoring documents with an interpolated bigram model of the corpus itself.

The probability of a token after another mixes three estimates: the pair's share of the first
token's occurrences, the token's share of all tokens, and one over the number of known tokens. The
mixture depends on how often the first token occurs (a power of two each). Its weights come from
expectation-maximisation on deleted counts: every training document in turn is held out, its own
counts taken off the corpus counts.

Counts are exact and stay distributed. Documents are dealt to blocks of a few megabytes; a block
asks for each of its distinct words and word pairs once, so that a frequent one costs a row per
block. Requests meet by ranges of the key, are summed, and the sums go back to the blocks that asked.
Only tables of fixed size reach the driver: totals, and a histogram of count classes for the weights.

Words are runs without ASCII white space, with A-Z in lower case; a text ends with an end token.
NULL and empty texts are an end token alone. Documents are training documents unless CRC-32 of their
id modulo ``FOLDS`` is ``HELD_OUT`` (rows without an id are held out too). Repeated rows count and are
scored each. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.text import Words, blocks, mixed
from tallyscope.session import run_dir

FOLDS, HELD_OUT = 7, 2
#: Bytes of text in a block, about.
BLOCK_TEXT = 4 << 20
#: Classes of context counts, and classes per doubling in the histogram: enough for any 64-bit count.
CONTEXTS, STEPS = 65, 4
_END = np.uint64(0x5851F42D4C957F2D)
_CELLS = 1 << 9  # classes of one histogram axis


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with all their first bytes first, then all second ones, and so on: sorted keys
    and small counts then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, whose first bytes are mostly 0."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted values, and each value's number among them."""
    order = np.argsort(values)
    values = values[order]
    first = np.diff(values, prepend=~values[:1]) != 0
    number = np.empty(len(values), np.int32)
    number[order] = np.cumsum(first, dtype=np.int32) - 1
    return values[first], number


class _Tokens:
    """Tokens of a block: for each, its text, whether it is a training token, and the numbers of its
    word and its pair among the block's distinct sorted ``keys``."""

    def __init__(self, table: pa.Table):
        texts, parts, counts = table.column("text").combine_chunks(), [], []
        for _, _, part in blocks(texts, texts):
            words = Words(part, lower=True)
            ends = np.cumsum(words.counts)
            parts.append(np.insert(words.hashes(), ends, _END))
            counts.append(words.counts + 1)
        token = np.concatenate(parts)
        self.counts = np.concatenate(counts)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.train = np.array(table.column("train").to_pylist(), bool)
        before = np.concatenate([[_END], token[:-1]])
        # The last bit tells words from pairs; 48 bits do for pairs.
        pair = mixed(before * np.uint64(0x9E3779B97F4A7C15) + token) & ~np.uint64(0xFFFF)
        keys = np.concatenate([token | np.uint64(1), pair])
        del before, pair, parts
        self.keys, number = _numbered(keys)
        self.word, self.pair = number[: len(token)], number[len(token):]


def _requests(shards: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        mine = tokens.train[tokens.doc]
        counts = np.bincount(np.concatenate([tokens.word[mine], tokens.pair[mine]]), minlength=len(tokens.keys))
        shard = (tokens.keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        first = np.flatnonzero(np.diff(shard, prepend=np.uint64(shards)))
        bounds = [*first.tolist(), len(shard)]
        return pa.table({
            "shard": pa.array(shard[first].astype(np.int64)),
            "block": pa.array(np.full(len(first), key[0].as_py(), np.int64)),
            "keys": [_pack_keys(tokens.keys[a:b]) for a, b in zip(bounds, bounds[1:])],
            "counts": pa.array([_pack(counts[a:b].astype(np.int64)) for a, b in zip(bounds, bounds[1:])], pa.binary()),
        })

    return run


def _answers(table: pa.Table) -> pa.Table:
    """Corpus counts in place of each request's own, and how many training words it was the first
    to ask for."""
    keys = [_unpack_keys(k) for k in table.column("keys").to_pylist()]
    asked = np.concatenate([_unpack(c, np.int64) for c in table.column("counts").to_pylist()])
    every, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(number, weights=asked).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
    known = first[(every & np.uint64(1) == 1) & (totals > 0)]
    return pa.table({
        "shard": table.column("shard"), "block": table.column("block"),
        "counts": pa.array([_pack(totals[number[a:b]]) for a, b in zip(bounds, bounds[1:])], pa.binary()),
        "types": pa.array(np.histogram(known, bounds)[0], pa.int64()),
    })


def _class(x: np.ndarray) -> np.ndarray:
    """0 for 0, else a logarithmic class of ``x``, from 1 on for values from ``2^-30`` on."""
    return np.where(x > 0, 1 + np.round(STEPS * (30 + np.log2(np.maximum(x, 2.0**-30)))).astype(np.int64), 0)


def _middle(cell: np.ndarray) -> np.ndarray:
    return np.where(cell > 0, 2.0 ** ((cell - 1) / STEPS - 30), 0)


def _context(count: np.ndarray) -> np.ndarray:
    return np.where(count > 0, 1 + np.log2(np.maximum(count, 1)).astype(np.int64), 0)


def _previous(counts: np.ndarray, end: int, doc: np.ndarray) -> np.ndarray:
    """Each token's preceding count; a text's first token follows an end token."""
    first = np.diff(doc, prepend=-1) != 0
    return np.where(first, end, np.concatenate([[end], counts[:-1]]))


_SCHEMA = ("held_out boolean, n_tokens long, n_known long, log_counts double, words array<long>, pairs array<long>, "
           "cell long, weight long, types long, end long")


def _annotate(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Corpus counts of every document's tokens, and the block's part of the histogram."""
    tokens = _Tokens(docs)
    answers = answers.sort_by("shard")
    totals = np.concatenate([_unpack(c, np.int64) for c in answers.column("counts").to_pylist()])
    n, doc = len(tokens.counts), tokens.doc
    word, pair = totals[tokens.word], totals[tokens.pair]
    end = int(word[-1])
    bounds = np.concatenate([[0], np.cumsum(tokens.counts)]).astype(np.int32)

    def own(number: np.ndarray) -> np.ndarray:
        _, where = _numbered(doc * len(tokens.keys) + number)
        return np.bincount(where)[where]

    mine = tokens.train[doc]
    own_word = own(tokens.word)
    before = _previous(word, end, doc) - _previous(own_word, 1, doc)
    share = (pair - own(tokens.pair)) / np.maximum(before, 1)
    cells = (_context(before) * _CELLS + _class(share)) * _CELLS + _class(word - own_word)
    cell, weight = np.unique(cells[mine], return_counts=True)
    rows = pa.table({
        "doc_id": docs.column("doc_id"), "held_out": pa.array(~tokens.train), "n_tokens": pa.array(tokens.counts),
        "n_known": pa.array(np.bincount(doc, weights=word > 0, minlength=n).astype(np.int64)),
        "log_counts": pa.array(np.bincount(doc, weights=np.log10(word + 1), minlength=n)),
        "words": pa.ListArray.from_arrays(bounds, word), "pairs": pa.ListArray.from_arrays(bounds, pair),
    })
    sums = pa.table({"cell": pa.array([-1, *cell.tolist()], pa.int64()), "weight": pa.array([0, *weight.tolist()], pa.int64()),
                     "types": pa.array([sum(answers.column("types").to_pylist()), *[0] * len(cell)], pa.int64()),
                     "end": pa.array([end, *[0] * len(cell)], pa.int64())})
    return pa.concat_tables([rows, sums], promote_options="default").select(
        ["doc_id", *(c.split()[0] for c in _SCHEMA.split(", "))])


def mixture_weights(cells: np.ndarray, weight: np.ndarray, n: int, types: int, rounds: int = 50) -> np.ndarray:
    """Weights (contexts x 3: pair, word, any) by expectation-maximisation over the histogram."""
    context, rest = cells // _CELLS**2, cells % _CELLS**2
    parts = np.stack([
        _middle(rest // _CELLS), _middle(rest % _CELLS) / max(n, 1), np.full(len(cells), 1 / (types + 1))], 1)
    mix = np.full((CONTEXTS, 3), 1 / 3)
    mix[0] = 0, 0.5, 0.5
    for _ in range(rounds):
        share = mix[context] * parts
        share *= (weight / share.sum(1))[:, None]
        # One made-up count for each part keeps every weight above 0.
        total = np.stack([np.bincount(context, weights=share[:, k], minlength=CONTEXTS) for k in range(3)], 1) + 1
        total[0, 0] = 0
        mix = total / total.sum(1, keepdims=True)
    return mix


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``, both log10
    probabilities of the text."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "language_model")
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_TEXT
    train = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT, F.lit(False))
    # Rows without an id spread by their text.
    blocked = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"), "doc_id", "text", train.alias("train"))
    answers = (
        blocked.groupBy("block").applyInArrow(_requests(n_blocks), "shard long, block long, keys binary, counts binary")
        .groupBy("shard").applyInArrow(_answers, "shard long, block long, counts binary, types long")
    )
    (
        blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_annotate, f"doc_id {kind}, {_SCHEMA}")
        .write.option("compression", "zstd").parquet(path)
    )
    made = spark.read.parquet(path)
    totals = made.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("types"), F.max("end")).first()
    n, types, end = (x or 0 for x in totals)
    cells = made.where("cell >= 0").groupBy("cell").agg(F.sum("weight").alias("weight")).toPandas()
    mix = mixture_weights(cells.cell.to_numpy(np.int64), cells.weight.to_numpy(float), n, types)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(2).to_pylist(), np.int64)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            word, pair = (batch.column(k).flatten().to_numpy() for k in (5, 6))
            before = _previous(word, end, doc)
            weights = mix[_context(before)]
            chance = weights[:, 0] * pair / np.maximum(before, 1) + weights[:, 1] * word / max(n, 1) + weights[:, 2] / (types + 1)
            base = np.array(batch.column(4).to_pylist(), float) - sizes * np.log10(n + types + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(np.full(len(sizes), n, np.int64)), pa.array(base),
                 pa.array(np.bincount(doc, weights=np.log10(chance), minlength=len(sizes)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return made.where("n_tokens IS NOT NULL").select(
        "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "words", "pairs"
    ).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
