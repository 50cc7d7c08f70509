"""Results that several later steps read, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under ``spark.checkpoint.dir``.

    The table cuts the lineage, is computed once however many steps read it,
    and outlives the executors that wrote it.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored, with a unique number per row in ``_row``, which every later read repeats."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), "rows")


def set_aside(docs: DataFrame) -> DataFrame:
    """(doc_id, text, _others): ``docs`` with all other columns in one, so that their names can't clash with an operator's."""
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(True)])).alias("_others"))


def put_back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`set_aside` was given, in their order."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in columns])


def table(spark, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
