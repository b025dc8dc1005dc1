"""Session helpers: where jobs keep checkpoints and outputs.

Jobs that write (checkpoints, output tables, stream state) put their files under the shared
folder that the cluster names in ``spark.checkpoint.dir``. Only a local-mode session (one
machine, executors are threads of one process) without that setting gets a fresh scratch
folder; on a cluster a missing setting is an error, never a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyscope.files import delete


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Reads ``SparkContext.getCheckpointDir()`` first (set by ``setCheckpointDir`` or by the
    ``spark.checkpoint.dir`` setting), then the setting itself; a local-mode session with
    neither gets a scratch folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyscope-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that checkpoint or write outputs need a folder "
        "that every executor can reach"
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: int | str | None) -> Iterator[None]:
    """Give a setting another value for a while; None leaves it alone."""
    before = spark.conf.get(name)
    if value is not None:
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder within one that ``run_dir`` named and that its run has written, once
    nothing reads it any more."""
    inside = path.removeprefix(f"{shared_dir(spark)}/")
    if inside == path or inside.count("/") < 1 or ".." in inside.split("/"):
        raise ValueError(f"{path} is not a run's folder")
    delete(spark, path)
