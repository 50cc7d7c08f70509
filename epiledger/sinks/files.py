"""Folders and marker files in any store that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession

COMPLETE = "_COMPLETE"


def filesystem(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return fs.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Leave the marker that says that a folder was written to its end."""
    fs, hpath = filesystem(spark, f"{folder}/{COMPLETE}")
    fs.create(hpath, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{COMPLETE}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = filesystem(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = filesystem(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
