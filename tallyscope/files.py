"""Small files and folders on any file system that Spark reaches, handled by the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The path and its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``; none if there is no such folder."""
    target, system = _at(spark, folder)
    if not system.exists(target):
        return []
    return [f.getPath().getName() for f in system.listStatus(target) if f.isFile()]


def read_text(spark: SparkSession, path: str) -> str:
    target, system = _at(spark, path)
    stream = system.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears complete or not at all. It must not exist yet."""
    target, system = _at(spark, path)
    draft, _ = _at(spark, f"{path}.draft")
    stream = system.create(draft, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if system.exists(target) or not system.rename(draft, target):
        raise FileExistsError(f"{path} was written by another job")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Only for what the same run has made."""
    target, system = _at(spark, path)
    system.delete(target, True)
