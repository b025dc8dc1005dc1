"""Tables that change together: whole versions only, whatever is interrupted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tallyscope.sources import published
from tallyscope.sources.published import Layout, PublishedTables, current_version, read_version


def _largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


LAYOUTS = {"a": Layout("k % 3", _largest), "b": Layout("0", lambda rows: rows)}


def _files(folder) -> int:
    return sum(f.endswith(".parquet") for _, _, names in os.walk(folder) for f in names)


def _rows(spark, folder, name) -> list[tuple]:
    return sorted(tuple(r) for r in read_version(spark, current_version(spark, str(folder)), name).collect())


def test_changes_merge_and_old_files_go(spark, tmp_path):
    tables, want = PublishedTables(spark, str(tmp_path), LAYOUTS), {}
    assert current_version(spark, str(tmp_path)) is None
    for n in range(12):
        rows = [(k, n * k % 7) for k in range(n, n + 4)]
        for k, v in rows:
            want[k] = max(want.get(k, v), v)
        assert tables.change({"a": spark.createDataFrame(rows, "k int, v int")}, epoch=("s", n), notes={"n": n})
        assert not tables.change({"a": spark.createDataFrame([(0, 99)], "k int, v int")}, epoch=("s", n))
        assert _rows(spark, tmp_path, "a") == sorted(want.items())
    assert current_version(spark, str(tmp_path))["notes"] == {"n": 11}
    assert _files(tmp_path) <= 2 * 3 and len(os.listdir(tmp_path / "_versions")) <= 4  # with checksums


def test_a_stopped_change_leaves_the_tables_alone(spark, tmp_path, monkeypatch):
    tables = PublishedTables(spark, str(tmp_path), LAYOUTS)
    one = spark.createDataFrame([(1, 1)], "k int, v int")
    tables.change({"a": one, "b": one})

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(published, "write_new_text", stop)
        with pytest.raises(OSError):
            tables.change({"a": one.withColumn("v", F.lit(5)), "b": one})
    assert _rows(spark, tmp_path, "a") == [(1, 1)] == _rows(spark, tmp_path, "b")
    tables.change({"a": one.limit(0), "b": one})
    assert _rows(spark, tmp_path, "a") == [(1, 1)] and _rows(spark, tmp_path, "b") == [(1, 1)] * 2
