"""The command line runs jobs by name."""

from __future__ import annotations

from tallyscope.__main__ import main


def test_run_writes_the_result(spark, odd, tmp_path):
    out = str(tmp_path / "counts")
    main(["run", "word_counts", odd, out])
    from tallyscope.plans import words

    assert spark.read.parquet(out).exceptAll(words.word_counts(spark, odd)).count() == 0
