"""Token ids of a corpus as ORC files in document order.

Documents are dealt to tasks by ranges of their id, encoded there, and written in id order. ORC
packs the ids with its integer run-length encoding and keeps, per stripe and row group, the least
and greatest document id and a Bloom filter, so a reader of a few documents skips nearly all of a
file and a reader of everything takes its stripes in parallel.

NULL and empty texts hold only the end id. Rows with equal document ids lie next to each other, in
any order; rows without an id come first. Columns other than the id and the text are not written.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.llm.cuts import CutCache, offsets
from tallyscope.llm.text import map_documents
from tallyscope.operators.ranking import running_sum
from tallyscope.session import shared_dir

# Byte-level vocabularies of this family never join letters, digits and marks with each other, nor a
# character with the white space after it; of a run of spaces, the last belongs to the next word. Texts
# are cut there. _OPEN bytes give no reason for a cut: they may belong to a special token like "<|end|>",
# to white space of several bytes, or to the middle of a character. _SOLID ones, such as apostrophes, are
# no white space but may join their neighbours.
_OPEN, _SOLID, _LETTER, _DIGIT, _MARK, _SPACE, _BREAK = range(7)
_KINDS = np.full(256, _SOLID, np.uint8)
_KINDS[[*range(0x20), *range(0x7F, 0xC3), 0xE1, 0xE2, 0xE3, *b"<|>"]] = _OPEN
_KINDS[[c for c in range(128) if chr(c).isalpha()]] = _LETTER
_KINDS[list(b"0123456789")] = _DIGIT
_KINDS[list(b".,;:!?*%$#&()[]{}/+-=\"")] = _MARK
_KINDS[0x20], _KINDS[0x0A] = _SPACE, _BREAK
# First bytes of U+00C0 to U+027F, all letters but for two signs.
_LATIN = np.zeros(256, bool)
_LATIN[0xC3:0xCA] = True
_SIGNS = list("×÷".encode()[1::2])

# Cuts that the tokenizer hands to its merges in one piece, each byte as a printable character.
_WORD = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+)")
_PRINTED = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def cut_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the cuts of UTF-8 texts begin, the texts lying in ``data`` between ``bounds``."""
    kinds = _KINDS[data]
    latin = np.flatnonzero(_LATIN[data])
    latin = latin[(data[latin] != 0xC3) | ~np.isin(data[latin + 1], _SIGNS)]
    kinds[latin] = kinds[latin + 1] = _LETTER
    space, solid = kinds >= _SPACE, (kinds >= _SOLID) & (kinds < _SPACE)
    named = solid & (kinds != _SOLID)
    # White space before a character of the same text.
    last = np.zeros(len(data), bool)
    last[:-1] = space[:-1] & solid[1:]
    ends = bounds[1:][bounds[1:] > bounds[:-1]]
    last[ends - 1] = False
    starts = last
    starts[1:] |= solid[:-1] & space[1:]
    starts[1:] |= named[:-1] & named[1:] & (kinds[:-1] != kinds[1:])
    starts[1:] |= (kinds[:-1] == _BREAK) & solid[1:]
    starts[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    return np.flatnonzero(starts)


@lru_cache(1)
def load_encoder(path: str) -> CutCache:
    """Encoder of a byte-level tokenizer file, kept by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges = tokenizer.model

    def encode(cuts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The whole tokenizer takes over twice as long for a short cut as its merges alone.
        others = iter(tokenizer.encode_batch_fast([c for c in cuts if not _WORD.fullmatch(c)], add_special_tokens=False))
        ids = [
            [token.id for token in merges.tokenize(cut.encode().decode("latin-1").translate(_PRINTED))]
            if _WORD.fullmatch(cut) else next(others).ids
            for cut in cuts
        ]
        return np.array([i for x in ids for i in x], np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return CutCache(encode)


def encode(texts: list[str], tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after another, and where each text's ids begin (and end)."""
    return encode_utf8([text.encode() for text in texts], tokenizer_path)


def encode_utf8(texts: list[bytes], tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """The same for texts in UTF-8."""
    joined = b"".join(texts)
    bounds = offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    starts = cut_starts(np.frombuffer(joined, np.uint8), bounds)
    edges = pa.py_buffer(np.append(starts, len(joined)))
    cuts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, edges, pa.py_buffer(joined)]).dictionary_encode()
    return load_encoder(tokenizer_path).ids_of_numbered(
        cuts.dictionary.to_numpy(zero_copy_only=False), cuts.indices.to_numpy(), np.diff(np.searchsorted(starts, bounds)))


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Write ``doc_id`` and ``ids`` (each text's ids and then ``end_id``) to ORC files in ``path``."""

    def run(texts: list[bytes]) -> dict:
        ids, bounds = encode_utf8(texts, tokenizer_path)
        ids = np.insert(ids, bounds[1:], end_id)
        return {"ids": pa.ListArray.from_arrays((bounds + np.arange(len(bounds))).astype(np.int32), ids)}

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        map_documents(ordered, run, "ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "SNAPPY").orc(path)
    )


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, bounds = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.orc(path).select("doc_id", "ids")
    kind = files.schema["doc_id"].dataType.simpleString()
    shared_dir(spark)
    # A few bytes per document, kept because sorting reads its input twice.
    measured = files.mapInArrow(measure, f"doc_id {kind}, n_tokens long, ids_crc32 long").checkpoint()
    return running_sum(measured, "doc_id", "n_tokens", "end").select(
        "doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
