"""Compressing vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

Components are taken as whole numbers of 1/``SCALE``, so that codes and codebooks are exact and the
same on any cluster. Codebooks are fitted by Lloyd's rounds over all vectors. A round's table keeps,
for every part of every vector, its entry and its exact squared distance. In the next round only
entries that moved can change that: a part whose entry stayed compares just the moved ones with its
stored distance, and a part whose own entry moved looks at all entries. Ties go to the lower number.

Rounds read and write Parquet in the shared folder, so a lost executor costs a task and not a round;
a round's table goes as soon as the next one is there. The driver only sees the codebooks' sums,
whose size is fixed.

Vectors that are NULL, or hold NULL or non-finite components, are left out, and so are those that
differ in length from the vector with the least id. Rows without an id are coded but start no
entries. Repeated rows count and are coded each. With fewer vectors than ``ENTRIES`` there are fewer
entries, and an empty table has none. Other columns are kept, unless their names are those of the
columns made here. Components beyond ``2 ** 28 / SCALE`` raise an error, since sums could overflow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.session import remove_run_dir, run_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Vectors compared at a time.
ROWS = 4096


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry (the lower one of equals) and its squared distance, exact."""
    # Whole numbers in 64-bit floats are exact up to 2^53, and much faster to multiply.
    small = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 20
    x, y = (a.astype(np.float64 if small else np.int64) for a in (parts, entries))
    distance = (x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)
    code = distance.argmin(1)
    return code, distance[np.arange(len(x)), code].astype(np.int64)


def reassign(parts: np.ndarray, code: np.ndarray, error: np.ndarray, entries: np.ndarray, moved: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """``nearest``, given each part's entry and distance from before the entries in ``moved`` moved."""
    code, error = code.copy(), error.copy()
    lost = moved[code]
    if lost.any():
        code[lost], error[lost] = nearest(parts[lost], entries)
    stayed = np.flatnonzero(~lost)
    active = np.flatnonzero(moved)
    if len(active) and len(stayed):
        other, distance = nearest(parts[stayed], entries[active])
        other = active[other]
        closer = (distance < error[stayed]) | ((distance == error[stayed]) & (other < code[stayed]))
        code[stayed[closer]], error[stayed[closer]] = other[closer], distance[closer]
    return code, error


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], np.ascontiguousarray(rows).ravel())


def _assigned(table: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``table`` with ``_codes`` and ``_errors`` brought up to date with ``books`` (parts x entries x
    components), of which ``moved`` (parts x entries) have changed since; without it all are new."""
    parts, _, width = books.shape
    at = {name: table.columns.index(name) for name in ("_whole", "_codes", "_errors")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for begin in range(0, len(whole_batch), ROWS):
                batch = whole_batch.slice(begin, ROWS)
                whole = _matrix(batch.column(at["_whole"]), parts * width).reshape(-1, parts, width)
                if moved is None:
                    made = [nearest(whole[:, p], books[p]) for p in range(parts)]
                else:
                    codes, errors = (_matrix(batch.column(at[c]), parts) for c in ("_codes", "_errors"))
                    made = [reassign(whole[:, p], codes[:, p], errors[:, p], books[p], moved[p]) for p in range(parts)]
                columns = batch.columns
                columns[at["_codes"]] = _lists(np.stack([m[0] for m in made], 1).astype(np.int32))
                columns[at["_errors"]] = _lists(np.stack([m[1] for m in made], 1))
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return table.mapInArrow(run, table.schema)


def _sums(table: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each entry has, and their sum."""
    parts, entries, width = shape
    cells = parts * entries * (width + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            whole = _matrix(batch.column(0), parts * width).reshape(-1, parts, width)
            entry = _matrix(batch.column(1), parts) + np.arange(parts) * entries
            whole = np.concatenate([whole, np.ones((len(whole), parts, 1), np.int64)], 2)
            np.add.at(total.reshape(parts * entries, width + 1), entry, whole)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "total"])

    rows = table.select("_whole", "_codes").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros(cells, np.int64)
    for cell, value in rows.collect():  # one row per component of an entry at most
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    return total[:, :, -1], total[:, :, :-1]


def compress(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The usable rows of ``vectors`` with ``codes`` (an entry number per part) and ``error`` (squared
    distance from the entries, in units of ``1 / SCALE ** 2``) in place of the vector, and the
    codebooks: whole numbers, parts x entries x components."""
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "vector_codes")
    vectors = vectors.drop("codes", "error", "_whole", "_codes", "_errors")
    kept = vectors.where(usable(vector))
    first = kept.agg(F.min_by(F.size(vector), id_col), F.max(F.size(vector))).first()
    size = first[0] or first[1] or parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    whole = F.when(F.forall(vector, lambda x: F.abs(x) < (1 << 28) // SCALE), whole).otherwise(
        F.raise_error(F.lit("a vector has components that are too large to compress")))
    table = kept.where(F.size(vector) == size).withColumn("_whole", whole).drop(vector).withColumns(
        {"_codes": F.array().cast("array<int>"), "_errors": F.array().cast("array<long>")})

    seeds = [r[0] for r in table.where(F.col(id_col).isNotNull()).orderBy(id_col, "_whole").limit(entries).select("_whole").collect()]
    if not seeds:
        seeds = [r[0] for r in table.orderBy("_whole").limit(entries).select("_whole").collect()]
    books = np.array(seeds, np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    if not seeds:
        return table.select(*[c for c in table.columns if not c.startswith("_")], F.col("_codes").alias("codes"),
                            F.lit(0).cast("long").alias("error")), books
    moved = None
    for step in range(rounds + 1):
        _assigned(table, books, moved).write.parquet(f"{path}/{step}")
        table = spark.read.parquet(f"{path}/{step}")
        if step:
            remove_run_dir(spark, f"{path}/{step - 1}")
        if step < rounds:
            count, total = _sums(table, books.shape)
            means = np.where(count[:, :, None] > 0, total // np.maximum(count, 1)[:, :, None], books)
            moved = (means != books).any(2)
            books = means
    error = F.aggregate("_errors", F.lit(0).cast("long"), lambda a, b: a + b)
    return table.withColumns({"codes": F.col("_codes"), "error": error}).drop("_whole", "_codes", "_errors"), books


def decompress(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that rows of entry numbers stand for."""
    return np.concatenate([books[p][codes[:, p]] for p in range(len(books))], 1) / SCALE


def codes_by_label(vectors: DataFrame) -> DataFrame:
    """One row per usable row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, its
    ``code`` in hexadecimal, its ``error``, the ``label_error`` summed over equal labels (NULLs
    together), and a SHA-256 digest of the codebooks."""
    coded, books = compress(vectors.select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
