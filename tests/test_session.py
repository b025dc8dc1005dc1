"""Where jobs keep their files."""

from __future__ import annotations

from tallyscope.session import run_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_each_run_gets_a_new_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/job/")
