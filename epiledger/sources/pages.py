"""Saved pages as a table: a Parquet archive, or a folder of HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def html_file_source(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` as one page: ``page_id, url, fetched_ms, html``.

    Each file is read whole as UTF-8 text.  ``url`` is the file's path,
    ``page_id`` a 64-bit hash of it and ``fetched_ms`` its modification time,
    so saved crawls can be fed to the same jobs as the page archive table.
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("_metadata.file_path").alias("url"),
        F.unix_millis(F.col("_metadata.file_modification_time")).alias("fetched_ms"),
        F.col("value").alias("html"))
