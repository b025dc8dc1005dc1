"""Vector operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tallyscope.llm import similar_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, node int, n_links string"
#: Made up for the tests: no vector, an empty one, zeros, and components that are no numbers.
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]


def _directions(n: int, seed: int) -> np.ndarray:
    made = np.random.default_rng(seed).normal(size=(n, 16)).astype(np.float32)
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def _near(vectors: np.ndarray, cosines: np.ndarray, seed: int) -> np.ndarray:
    """A vector at the given cosine from each of ``vectors``."""
    other = _directions(len(vectors), seed)
    other -= (other * vectors).sum(1, keepdims=True) * vectors
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * other


def _table(spark, vectors):
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], i % 3 or None, "x", 7, "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, (None, rows[9][1], 1, "x", 7, "y")], SCHEMA).repartition(3)


def _components(linked: np.ndarray) -> np.ndarray:
    least = np.arange(len(linked))
    for _ in least:
        least = np.minimum(least, np.where(linked, least, len(linked)).min(1))
    return least


@pytest.mark.parametrize("block", [2000, 70])
def test_links_equal_brute_force(spark, monkeypatch, block):
    """With small blocks, the lists are cut up and the crowd of near copies is counted, not compared."""
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    base = _directions(400, 1)
    crowd = base[:1] + 0.15 * _directions(150, 2)
    pairs = _near(base[100:200], np.linspace(0.93, 1, 100), 3)
    vectors = [*ODD, *base, *crowd, *pairs, *base[50:60], *base[50:60], 3 * base[70]]
    rows = {r.vec_id: r for r in similar_vectors.similar_vectors(_table(spark, vectors)).collect()}
    assert len(rows) == len(vectors) + 1
    units = np.array([*vectors[len(ODD):]], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    got = [rows[i] for i in range(len(ODD), len(vectors))]
    exact = linked.sum(1)
    found = np.array([r.n_links for r in got])
    assert (found <= exact).all() and found.sum() >= 0.99 * exact.sum()
    if (found == exact).all():
        assert [r.component_id for r in got] == (_components(linked) + len(ODD)).tolist()
    for i in [None, *range(len(ODD))]:
        assert tuple(rows[i]) == (i, 0, i, True)


def test_index_recall_at_the_threshold():
    """Pairs of cosine 0.9 exactly share enough pivots."""
    rng = np.random.default_rng(5)
    units = similar_vectors._unit(rng.normal(size=(20_000, 64)))
    other = similar_vectors._unit(rng.normal(size=(3000, 64)))
    other = similar_vectors._unit(other - (other * units[:3000]).sum(1, keepdims=True) * units[:3000])
    near = 0.9 * units[:3000] + np.sqrt(1 - 0.81) * other
    pivots = similar_vectors.choose_pivots(units[-1000:])
    a, b = (similar_vectors.nearest_pivots(x, pivots)[0] for x in (units[:3000], near))
    shared = (a[:, :, None] == b[:, None, :]).sum((1, 2))
    assert (shared >= similar_vectors.SHARED).mean() > 0.95


def test_no_vectors(spark):
    none = _table(spark, ODD * 2)
    for empty in (none.limit(0), none.where("vec_id < 6")):
        assert similar_vectors.similar_vectors(empty).count() == empty.count()
    assert vector_codes.codes_by_label(none.limit(0)).count() == 0


def test_codes_equal_plain_rounds(spark):
    base = _directions(500, 7)
    vectors = [*ODD, *base, *base[:40], [1.0] * 8]
    coded, books = vector_codes.compress(_table(spark, vectors), entries=32)
    assert coded.columns == ["vec_id", "label", "node", "n_links", "codes", "error"]
    rows = [r for r in coded.collect() if r.vec_id is not None]
    able = [i for i, v in enumerate(vectors) if i == 2 or i >= len(ODD) and len(v) == 16]
    whole = np.floor(1024 * np.array([vectors[i] for i in able], float)).astype(int).reshape(-1, 4, 4)
    counted = np.concatenate([whole, whole[able.index(9)][None]])  # the row without an id counts as well
    want = whole[:32].transpose(1, 0, 2).copy()

    def nearest(x, p):
        distance = ((x[:, p, None] - want[p]) ** 2).sum(2)
        return distance.argmin(1), distance.min(1)

    for _ in range(4):
        for p in range(4):
            code, _ = nearest(counted, p)
            for k in {*code.tolist()}:
                part = counted[code == k, p]
                want[p, k] = part.sum(0) // len(part)
    np.testing.assert_array_equal(books, want)
    made = [nearest(whole, p) for p in range(4)]
    by_id = {r.vec_id: r for r in rows}
    assert sorted(by_id) == able
    for row, i in enumerate(able):
        assert by_id[i].codes == [int(m[0][row]) for m in made] and by_id[i].error == sum(int(m[1][row]) for m in made)
    back = vector_codes.decompress(np.array([by_id[i].codes for i in able]), books) * 1024
    assert ((back - whole.reshape(-1, 16)) ** 2).sum(1).tolist() == [by_id[i].error for i in able]


def test_moved_entries_alone_give_the_full_search():
    rng = np.random.default_rng(3)
    for _ in range(200):
        parts, old = rng.integers(-4, 5, (60, 2)), rng.integers(-4, 5, (9, 2))
        moved = rng.random(9) < 0.4
        new = np.where(moved[:, None], rng.integers(-4, 5, (9, 2)), old)
        want = vector_codes.nearest(parts, new)
        got = vector_codes.reassign(parts, *vector_codes.nearest(parts, old), new, moved)
        assert all((a == b).all() for a, b in zip(got, want))


def test_large_components(spark):
    df = spark.createDataFrame([(1, [3000.5, 0.0, -2e5, 1.0]), (2, [0.0] * 4), (3, [3000.0, 0.0, -2e5, 1.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(df, parts=2, entries=2, rounds=1)
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 256**2, 2: 0, 3: 256**2}
    assert books[0, 0].tolist() == [3000 * 1024 + 256, 0]
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress(df.selectExpr("vec_id", "transform(embedding, x -> x * 10) embedding"), parts=2, entries=2)
