"""A keyed Parquet table that micro-batches update by key, safely under replay.

Each write lands in its own folder ``write_batch=<id>`` (below an optional
partition column), written with dynamic partition overwrite: replaying a
batch id rewrites exactly its folders, so ``foreachBatch`` at-least-once
delivery leaves the table unchanged.  Readers resolve the current row per
key on read (merge on read):

* ``version`` columns: the row with the greatest (version..., batch) wins,
  so a late, older record written by a later batch never replaces a newer
  one;
* ``replace_by`` columns: a group (for example one date) is owned wholly by
  the last batch that wrote it, so rows a recompute no longer produces
  disappear;
* ``whole``: the table is rewritten by every batch and the newest batch's
  rows are the table.

``partition_by`` lays the table out by a column (a month) so that a batch
recomputing a few months reads only those months' folders.  Its values must be
few, as each is a folder and readers name the ones they want.

A job that adds to what it stored reads the table as it stood before its batch
(``before``), so a batch that runs again starts from the same rows.

Folders accumulate with every batch, so a table can be compacted into a new
*generation*: the resolved table is written as batch -1 of
``generation=<g>``, later batches write into the same generation, and the
generation counts only once its ``_COMPLETE`` marker exists.  Batch writes
never touch batch -1.  Compaction comes before a batch's write and takes in
earlier batches only, so the base is the same to a replay.  Readers and
writers use the newest complete generation; older generations are left in
place for the operator to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiledger.operators.latest import latest_per_key
from epiledger.sinks.files import child_names, is_complete, mark_complete

BATCH = "write_batch"

# Folder of the rows whose partition column is null, so that plain equality finds them.
NO_VALUE = "none"


GENERATION = "generation"
# Batch number given to the rows of a generation's base (older than any batch).
BASE_BATCH = -1


class KeyedTable:
    def __init__(self, path: str, keys: list[str], version: list[str] | None = None,
                 replace_by: list[str] | None = None, partition_by: str | None = None,
                 whole: bool = False, compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.version = list(version or [])
        self.replace_by = list(replace_by or [])
        self.partition_by = partition_by
        self.whole = whole
        self.compact_every = compact_every

    # -- generations ---------------------------------------------------------
    def _generations(self, spark: SparkSession) -> list[int]:
        gens = []
        for name in child_names(spark, self.path):
            if name.startswith(GENERATION + "="):
                gens.append(int(name.split("=", 1)[1]))
        return sorted(gens)

    def generation(self, spark: SparkSession) -> int:
        """The newest complete generation (0 when never compacted)."""
        done = [g for g in self._generations(spark)
                if g == 0 or is_complete(spark, self._gen_path(g))]
        return max(done, default=0)

    def _gen_path(self, gen: int) -> str:
        return f"{self.path}/{GENERATION}={gen}"

    def compact(self, spark: SparkSession, before: int | None = None) -> int:
        """Write the resolved table, as it stood before a batch, as a new generation; returns its number.

        Each attempt takes an unused generation number, so an attempt that
        stopped half way is never overwritten, only ignored.
        """
        current = self.read(spark, before=before)
        gen = max(self._generations(spark), default=0) + 1
        self._write_rows(current, BASE_BATCH, f"{self._gen_path(gen)}/rows")
        mark_complete(spark, self._gen_path(gen))
        return gen

    def write(self, df: DataFrame, batch_id: int, compact_every: int | None = None) -> None:
        """Write one batch's rows (already one row per key); replays overwrite.

        With ``compact_every`` (default: the table's own setting), every that
        many batches the table is first compacted into a new generation.
        """
        spark = df.sparkSession
        compact_every = compact_every or self.compact_every
        if compact_every and int(batch_id) > 0 and int(batch_id) % compact_every == 0 and self.exists(spark):
            self.compact(spark, before=int(batch_id))
        self._write_rows(df, batch_id, f"{self._gen_path(self.generation(spark))}/rows")

    def _write_rows(self, df: DataFrame, batch_id: int, folder: str) -> None:
        parts = ([self.partition_by] if self.partition_by else []) + [BATCH]
        out = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        if self.partition_by:
            # Gather each folder's rows in few tasks; a large folder is split over several.
            folder_value = F.coalesce(F.col(self.partition_by).cast("string"), F.lit(NO_VALUE))
            out = out.withColumn(self.partition_by, folder_value).hint("rebalance", F.col(self.partition_by))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(folder))

    def exists(self, spark: SparkSession) -> bool:
        """True once some batch has written rows into the current generation."""
        folder = f"{self._gen_path(self.generation(spark))}/rows"
        return any(not name.startswith(("_", ".")) for name in child_names(spark, folder))

    def raw(self, spark: SparkSession) -> DataFrame:
        """Every stored row version of the current generation, with ``write_batch``.

        Partition values keep their text.
        """
        folder = f"{self._gen_path(self.generation(spark))}/rows"
        inferred = spark.read.parquet(folder).schema
        fields = []
        for field in inferred.fields:
            if field.name == BATCH:
                fields.append(T.StructField(BATCH, T.LongType()))
            elif field.name == self.partition_by:
                fields.append(T.StructField(field.name, T.StringType()))
            else:
                fields.append(field)
        return spark.read.schema(T.StructType(fields)).parquet(folder)

    def read(self, spark: SparkSession, touched: DataFrame | None = None,
             empty: DataFrame | str | None = None, before: int | None = None) -> DataFrame:
        """Current rows; ``touched`` (one column, the partition column) limits the scan.

        With ``before`` the table is read as it stood before that batch.

        Before any row has been written the table has no files; ``empty`` (a
        DataFrame with the table's columns, or a DDL schema) then gives the
        shape of the empty result.
        """
        if not self.exists(spark):
            if empty is None:
                raise FileNotFoundError(f"keyed table {self.path} has no rows yet")
            if isinstance(empty, str):
                return spark.createDataFrame([], empty)
            return empty.limit(0).drop(BATCH)
        df = self.raw(spark)
        if before is not None:
            df = df.where(F.col(BATCH) < int(before))
        if touched is not None:
            df = restrict(df, touched, self.partition_by)
        cols = [F.nullif(F.col(c), F.lit(NO_VALUE)).alias(c) if c == self.partition_by else c
                for c in df.columns if c != BATCH]
        if self.whole:
            newest = df.agg(F.max(BATCH).alias("_newest"))
            return df.join(newest, F.col(BATCH) == F.col("_newest")).select(*cols)
        if self.replace_by:
            owner = Window.partitionBy(*[F.col(c) for c in self.replace_by])
            df = (df.withColumn("_owner", F.max(BATCH).over(owner))
                  .where(F.col(BATCH) == F.col("_owner")).drop("_owner"))
            return df.select(*cols)
        return latest_per_key(df, self.keys, self.version + [BATCH]).select(*cols)


def restrict(df: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """Stored rows whose partition ``column`` is among the ``touched`` values; other folders are not read.

    The values are collected, since Spark plans a scan's folders from constants;
    there are never more than the table has folders.
    """
    values = touched.select(F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE)).alias(column)).distinct().collect()
    return df.where(F.col(column).isin([r[0] for r in values]))
