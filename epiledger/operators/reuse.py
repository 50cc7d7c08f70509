"""Materialise an intermediate result that several branches of a plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shared(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the session's shared checkpoint folder, which must be set.

    A DataFrame read by two branches of a plan (two sides of a join, a
    count and a join) is otherwise computed once per branch whenever Spark
    cannot reuse the exchange between them.  A reliable checkpoint computes
    it once, cuts the lineage and survives the loss of executors.
    """
    return df.checkpoint()
