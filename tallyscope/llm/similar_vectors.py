"""Near-duplicate vectors by a pivot-permutation index.

1. Pivots are reference directions from a bounded sample of the vectors, one for about every
   ``PER_PIVOT`` vectors and ``MAX_PIVOTS`` at most. None is a near copy of another, so that a crowd
   of near copies has one pivot of its own.
2. A vector is described by its ``NEAR`` nearest pivots in order, and goes into these pivots' lists.
   Two vectors that share at least ``SHARED`` of them are compared, in the list of the first one that
   they share: no pair is looked at twice. The comparison is the exact cosine in double precision.
3. A list of more than ``BLOCK`` vectors is cut into blocks, and every pair of blocks is a group of
   its own, so no task ever holds a whole list. Tasks return counts and, for each set of linked
   vectors that they see, one link per vector, never all pairs.
4. Vectors within half the link angle of their nearest pivot are all linked with each other. Such a
   crowd, if larger than a block, is counted and not compared, so its cost grows with its size alone.
   Exact copies are one vector from the start.

All links reported are exact. A pair of cosine 0.9 is missed if it shares too few pivots, about one
time in a hundred; closer ones hardly ever.

Vectors that are NULL or zero, or hold NULL or non-finite components, link with nothing; neither do
rows without an id, which are always kept. Vectors of different length don't link. Repeated rows
count as separate vectors. Columns other than the id and the vector are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.near_duplicates import components
from tallyscope.llm.text import with_least_hashes
from tallyscope.llm.vector_codes import usable
from tallyscope.session import run_dir

COSINE = 0.9
PER_PIVOT, MAX_PIVOTS = 50, 16_384
#: Pivots at least; with fewer vectors than these, every vector is one.
MIN_PIVOTS = 64
NEAR, SHARED = 10, 2
BLOCK = 2000
#: Cosine from which two sampled vectors make one pivot.
SAME_PIVOT = 0.8


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision and safe from overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Directions such that every row of ``sample`` (unit vectors) is close to one and no two pivots
    are near copies; each is the mean of the rows that it stands for."""
    pivots, own = np.empty_like(sample), np.empty(len(sample), np.int64)
    count = 0
    for k, row in enumerate(sample):
        close = pivots[:count] @ row
        own[k] = close.argmax() if count and close.max() >= SAME_PIVOT else count
        if own[k] == count:
            pivots[count] = row
            count += 1
    sums = np.zeros((count, sample.shape[1]))
    np.add.at(sums, own, sample)
    return _unit(sums)


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, near: int = NEAR) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivots, in order, and its cosine with the first."""
    cosines = units @ pivots.T
    near = min(near, len(pivots))
    found = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
    order = np.argsort(-np.take_along_axis(cosines, found, 1), axis=1, kind="stable")
    found = np.take_along_axis(found, order, 1)
    return found, cosines[np.arange(len(units)), found[:, 0]]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks_of(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    crowd = np.cos(np.arccos(COSINE) / 2) + 1e-9

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                part = batch.slice(begin, BLOCK)
                found, cosine = nearest_pivots(_unit(_matrix(part.column(2))), pivots)
                bounds = np.arange(len(part) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(bounds, found.ravel().astype(np.int32)),
                     pa.array(found[:, 0].astype(np.int32), mask=cosine < crowd)],
                    ["node", "copies", "vector", "near", "crowd"])

    return describe


def linked_pairs(units: np.ndarray, near: np.ndarray, pivot: int, shared: int = SHARED, cosine: float = COSINE) -> np.ndarray:
    """Which vectors of a pivot's list link, among those that have it as the first shared pivot and
    share enough pivots: a symmetric boolean matrix without its diagonal."""
    known, at = np.unique(near, return_inverse=True)
    has = np.zeros((len(units), len(known)), np.float32)
    np.put_along_axis(has, at.reshape(near.shape), 1, 1)
    # One product counts the shared pivots, and in thousands those that come before this one.
    count = has @ (has * np.where(known < pivot, 1001, 1).astype(np.float32)).T
    found = (count >= min(shared, near.shape[1])) & (count < 1000) & (units @ units.T >= cosine)
    np.fill_diagonal(found, False)
    return found


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Counts and links of one group: a block with itself, or two blocks with each other."""
    pivot, pair = key[0].as_py(), key[1].as_py()
    node = table.column("node").combine_chunks()
    found = linked_pairs(_unit(_matrix(table.column("vector"))), _matrix(table.column("near")), pivot)
    if pair["one"] != pair["two"]:
        side = np.array([x == pair["one"] for x in table.column("own").to_pylist()])
        found &= side[:, None] != side
    links = found @ table.column("copies").to_numpy().astype(np.float64)
    one, two = np.nonzero(found)
    least = np.arange(len(node))
    while True:  # each vector learns the first one of its set
        before = least.copy()
        np.minimum.at(least, one, least[two])
        least = least[least]
        if (least == before).all():
            break
    some = np.flatnonzero(links)
    return pa.table({"node": node.take(pa.array(some)), "links": pa.array(links[some].astype(np.int64)),
                     "with": node.take(pa.array(least[some]))})


def _pivots(vectors: DataFrame) -> np.ndarray:
    """Pivots from the vectors with the least id hashes."""
    wanted = min(max(vectors.count() // PER_PIVOT, MIN_PIVOTS), MAX_PIVOTS)
    sample = with_least_hashes(vectors, "node", wanted).orderBy(F.xxhash64("node"), "node").limit(wanted)
    rows = sample.select("vector").toPandas().vector
    return choose_pivots(_unit(np.stack(rows)))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other vectors of cosine ``COSINE`` or more),
    ``component_id`` (least id that links lead to, its own included) and ``kept`` (that id is its own)."""
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "similar_vectors")
    able = usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).alias("id"), F.when(able, F.col(vector)).alias("vector"))
    # Two hashes stand for a vector where rows find their copies again.
    hashes: list[Column] = [F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")]
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct.select("node", "copies", "vector").write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    kind, item = (distinct.schema[c].dataType.simpleString() for c in ("node", "vector"))
    for size in sizes:  # one, unless vectors of several models are mixed
        alike = distinct.where(F.size("vector") == size)
        alike.mapInArrow(_blocks_of(_pivots(alike)), f"node {kind}, copies long, vector {item}, near array<int>, crowd int").withColumn(
            "size", F.lit(size)).write.mode("append").parquet(f"{path}/described")
    if not sizes:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    described = spark.read.parquet(f"{path}/described")

    # At most one row per pivot.
    crowds = described.where("crowd IS NOT NULL").groupBy("size", "crowd").agg(
        F.sum("copies").alias("members"), F.min("node").alias("head"), F.count("*").alias("_n")).where(F.col("_n") > BLOCK).drop("_n")
    (
        described.join(F.broadcast(crowds), ["size", "crowd"], "left")
        .withColumn("crowd", F.when(F.col("head").isNotNull(), F.col("crowd"))).write.parquet(f"{path}/crowded")
    )
    crowded = spark.read.parquet(f"{path}/crowded")

    # Blocks of every list: a crowd's members have blocks of their own.
    group = F.coalesce("crowd", F.lit(-1))
    blocks = (
        crowded.select("size", group.alias("crowd"), F.explode("near").alias("pivot")).groupBy("size", "pivot", "crowd").count()
        .withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("size", "pivot").agg(F.collect_list(F.struct("crowd", "part", "parts")).alias("blocks"))
    )
    blocks.write.parquet(f"{path}/blocks")
    own_parts = F.filter("blocks", lambda b: b["crowd"] == group)[0]["parts"]
    partners = F.filter("blocks", lambda b: (b["crowd"] != group) | (b["crowd"] == -1))
    own = F.struct(group.alias("crowd"), F.pmod(F.xxhash64("node"), own_parts).cast("int").alias("part"))
    listed = crowded.withColumn("pivot", F.explode("near")).join(spark.read.parquet(f"{path}/blocks"), ["size", "pivot"])
    listed = listed.withColumn("own", own).withColumn("other", F.explode(F.transform(
        partners, lambda b: F.struct(b["crowd"].alias("crowd"), b["part"].alias("part")))))
    pair = F.struct(F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    (
        listed.select("pivot", pair.alias("pair"), "size", "node", "copies", "vector", "near", "own")
        .groupBy("pivot", "pair", "size").applyInArrow(_compare, f"node {kind}, links long, with {kind}")
        .write.parquet(f"{path}/links")
    )
    links = spark.read.parquet(f"{path}/links")

    heads = crowded.select("node", F.coalesce("head", "node").alias("head"))
    edges = (
        links.select("node", "with").where("node != with").distinct()
        .join(heads, "node").select(F.col("head").alias("a"), F.col("with").alias("node"))
        .join(heads, "node").select("a", F.col("head").alias("b")).where("a != b").distinct()
    )
    edges.write.parquet(f"{path}/edges")
    classes = components(spark.read.parquet(f"{path}/edges"), f"{path}/classes").withColumnsRenamed({"node": "head", "class": "least"})
    found = (
        crowded.select("node", "copies", "members", F.coalesce("head", "node").alias("head"), *[h.alias(f"h{k}") for k, h in enumerate(hashes)])
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(classes, "head", "left")
        .select("h0", "h1", (F.coalesce("members", "copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("least", "head").alias("least"))
    )
    keyed = rows.select("id", *[F.when(F.col("vector").isNotNull(), h).alias(f"h{k}") for k, h in enumerate(hashes)])
    component = F.coalesce("least", "id")
    return keyed.join(found, ["h0", "h1"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
