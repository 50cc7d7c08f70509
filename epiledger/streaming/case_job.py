"""Case analytics as a stream: national totals, snapshots, trend and imports.

Two counting rules are served, as in :mod:`epiledger.operators.cases`:

* the deduplicating job (:func:`start_case_analytics`) keeps the newest
  version per reporting key.  Spark cannot run "latest per key, then sum" as
  one incremental aggregation, so each micro-batch upserts its newest rows
  into keyed stores and moves the totals by the difference: what a new row
  reports is added, what the row it replaces reported is taken off.  Stores
  are laid out by month, or by province for histories, so a batch reads back
  only folders that hold rows it may replace.
* the raw jobs (:func:`start_raw_totals`, :func:`start_imported_ranking`) add
  every distinct message to running totals.  Which messages were counted is
  kept as bitmaps of offsets, about a bit per message, so repeated and late
  messages count once however long the topic grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiledger.operators import cases as C
from epiledger.operators import decode as D
from epiledger.operators.latest import latest_per_key
from epiledger.operators.ranking import rank_rows
from epiledger.schemas import COUNTERS, MESSAGE_ORDER
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sinks.positions import ConsumedPositions
from epiledger.sinks.running_totals import RunningTotals

DEFAULT_PROVINCE = "澜川"


def _sums(columns: list[str]):
    return [F.sum(c).cast("bigint").alias(c) for c in columns]


# Micro-batches between compactions of each keyed table.
COMPACT_EVERY = 1000
_COUNTER_DDL = ", ".join(f"{c} bigint" for c in COUNTERS)


# How many records a total sums; one that has lost all of them is gone.
RECORDS = "records"
# Folders that histories are spread over by province.
PROVINCE_FOLDERS = 32


def _with_records(totals: RunningTotals, spark, ddl: str) -> DataFrame:
    return totals.read(spark, f"{ddl}, {RECORDS} bigint").where(F.col(RECORDS) > 0).drop(RECORDS)


class CaseTables:
    """The tables the deduplicating case job keeps under one folder."""

    def __init__(self, root: str, compact_every: int | None = COMPACT_EVERY):
        root = root.rstrip("/")
        every = {"compact_every": compact_every}
        self.rejects = KeyedTable(f"{root}/rejects", D.MESSAGE_KEY, **every)
        self.province_snapshot = KeyedTable(f"{root}/province_snapshot", ["datetime", "locationId"],
                                            version=MESSAGE_ORDER, partition_by="month", **every)
        self.city_snapshot = KeyedTable(f"{root}/city_snapshot", ["datetime", "provinceShortName", "cityName"],
                                        version=MESSAGE_ORDER, partition_by="month", **every)
        self.history_points = KeyedTable(f"{root}/history_points", ["locationId", "dateId"],
                                         version=C.POINT_ORDER, partition_by="provinces", **every)
        self.imported_cities = KeyedTable(f"{root}/imported_cities", ["datetime", "pid", "cityName"],
                                          version=MESSAGE_ORDER, partition_by="month", **every)
        self.national_summary = RunningTotals(f"{root}/national_summary", ["datetime"], [*COUNTERS, RECORDS], compact_every)
        self.national_trend = RunningTotals(f"{root}/national_trend", ["dateId"], [*C.TREND_MEASURES, RECORDS], compact_every)
        self.imported_by_province = RunningTotals(f"{root}/imported_by_province", ["datetime", "provinceShortName", "pid"],
                                                  ["confirmedCount", RECORDS], compact_every)

    # Reads of the maintained tables, shaped as the batch jobs return them.
    def read_national_summary(self, spark) -> DataFrame:
        return _with_records(self.national_summary, spark, f"datetime string, {_COUNTER_DDL}")

    def read_national_trend(self, spark) -> DataFrame:
        ddl = "dateId string, " + ", ".join(f"{c} bigint" for c in C.TREND_MEASURES)
        return _with_records(self.national_trend, spark, ddl)

    def read_province_snapshot(self, spark) -> DataFrame:
        ddl = f"datetime string, locationId bigint, provinceShortName string, {_COUNTER_DDL}"
        return self.province_snapshot.read(spark, empty=ddl).select(
            "datetime", "locationId", "provinceShortName", *COUNTERS)

    def read_city_snapshot(self, spark) -> DataFrame:
        ddl = f"datetime string, provinceShortName string, cityName string, locationId bigint, {_COUNTER_DDL}"
        return self.city_snapshot.read(spark, empty=ddl).select(
            "datetime", "provinceShortName", "cityName", "locationId", *COUNTERS)

    def read_imported_by_province(self, spark) -> DataFrame:
        ddl = "datetime string, provinceShortName string, pid bigint, confirmedCount bigint"
        return _with_records(self.imported_by_province, spark, ddl)

    def read_rejects(self, spark) -> DataFrame:
        ddl = "topic string, partition int, offset bigint, timestamp timestamp, value string, reason string"
        return self.rejects.read(spark, empty=ddl).select(*D.REJECT_COLUMNS)


def _with_month(df: DataFrame) -> DataFrame:
    """Add the storage folder key: the month that ``datetime`` begins with.

    Dates that name no month share one folder, so the calendar bounds the
    number of folders whatever text arrives.
    """
    return df.withColumn("month", F.nullif(F.regexp_extract("datetime", r"^(\d{4}-(?:0[1-9]|1[0-2]))-", 1), F.lit("")))


def _move_totals(totals: RunningTotals, store: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Move ``totals`` by what a batch's ``rows``, one per key of ``store``, change in that store.

    A row counts if it is newer than the stored one, which then no longer
    counts, wherever the two belong.  The store is read as it stood before the batch.
    """
    measures = [c for c in totals.sums if c != RECORDS]
    old = store.read(rows.sparkSession, touched=rows.select(store.partition_by), empty=rows, before=batch_id)
    old = old.withColumn("_stored", F.lit(True)).alias("old")
    same = reduce(lambda a, b: a & b, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in store.keys])
    version = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in store.version])
    stored = F.col("_stored").isNotNull()

    def counted(side: str, sign: int):
        return F.struct(*[F.col(f"{side}.{k}").alias(k) for k in totals.keys],
                        *[(F.col(f"{side}.{c}") * sign).alias(c) for c in measures], F.lit(sign).cast("bigint").alias(RECORDS))

    changes = (rows.alias("new").join(old, same, "left").where(~stored | (version("new") > version("old")))
               .select(F.inline(F.when(stored, F.array(counted("new", 1), counted("old", -1))).otherwise(F.array(counted("new", 1))))))
    totals.add(changes.groupBy(*totals.keys).agg(*_sums(totals.sums)), batch_id)


def _province_rows(provinces: DataFrame) -> DataFrame:
    """Within one batch, the newest province record per (datetime, locationId)."""
    cols = MESSAGE_ORDER + ["provinceShortName"] + COUNTERS
    return latest_per_key(provinces.select("datetime", "locationId", *cols),
                          ["datetime", "locationId"], MESSAGE_ORDER, cols)


def _city_rows(cities: DataFrame, province: str) -> DataFrame:
    """Within one batch, the newest record per named city of ``province``."""
    cols = MESSAGE_ORDER + ["locationId"] + COUNTERS
    chosen = cities.where((F.col("provinceShortName") == province) & F.col("cityName").isNotNull())
    keys = ["datetime", "provinceShortName", "cityName"]
    return latest_per_key(chosen.select(*keys, *cols), keys, MESSAGE_ORDER, cols)


def process_case_batch(batch: DataFrame, batch_id: int, tables: CaseTables,
                       province: str = DEFAULT_PROVINCE) -> None:
    """Apply one micro-batch of case messages to every table (idempotent per batch id)."""
    spark = batch.sparkSession
    held = []

    def once(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return df

    parsed = once(D.parse_case_messages(batch))
    try:
        tables.rejects.write(parsed.where(F.col("reason").isNotNull()).select(*D.REJECT_COLUMNS), batch_id)
        records = parsed.where(F.col("reason").isNull()).select(*D.CASE_RECORD_COLUMNS)
        provinces = D.province_records(records)
        cities = D.city_records(records)

        # Province snapshots and the national totals of their dates.
        snap = once(_with_month(_province_rows(provinces)))
        _move_totals(tables.national_summary, tables.province_snapshot, snap, batch_id)
        tables.province_snapshot.write(snap, batch_id)

        # History points and the national trend of their days.  Every province
        # message carries its whole history, so points are stored by province.
        point_cols = C.POINT_ORDER + C.TREND_MEASURES
        points = C.explode_history(provinces)
        kept = once(latest_per_key(points.select("locationId", "dateId", *point_cols),
                                   ["locationId", "dateId"], C.POINT_ORDER, point_cols)
                    .withColumn("provinces", F.pmod(F.xxhash64("locationId"), F.lit(PROVINCE_FOLDERS)).cast("string")))
        _move_totals(tables.national_trend, tables.history_points, kept, batch_id)
        tables.history_points.write(kept, batch_id)

        # Imported-case rows and the totals of their provinces.
        imp_cols = MESSAGE_ORDER + ["provinceShortName", "confirmedCount"]
        imported = C.imported_records(cities).where(F.col("cityName").isNotNull())
        imp = once(_with_month(latest_per_key(imported.select("datetime", "pid", "cityName", *imp_cols),
                                              ["datetime", "pid", "cityName"], MESSAGE_ORDER, imp_cols)))
        _move_totals(tables.imported_by_province, tables.imported_cities, imp, batch_id)
        tables.imported_cities.write(imp, batch_id)

        # City snapshots of the chosen province.
        tables.city_snapshot.write(_with_month(_city_rows(cities, province)), batch_id)
    finally:
        for df in held:
            df.unpersist()


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"}))


def start_case_analytics(messages: DataFrame, root: str, checkpoint: str,
                         province: str = DEFAULT_PROVINCE, trigger: dict | None = None,
                         compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Start the deduplicating case job; tables live under ``root`` (see :class:`CaseTables`)."""
    tables = CaseTables(root, compact_every)
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: process_case_batch(df, batch_id, tables, province))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


class RawTables:
    """The tables the raw jobs keep under one folder."""

    def __init__(self, root: str, compact_every: int | None = COMPACT_EVERY):
        root = root.rstrip("/")
        self.summary = RunningTotals(f"{root}/national_summary_raw", ["datetime"], COUNTERS, compact_every)
        self.trend = RunningTotals(f"{root}/national_trend_raw", ["dateId"], C.TREND_MEASURES, compact_every)
        self.totals_consumed = ConsumedPositions(f"{root}/totals_consumed", compact_every)
        self.imported = RunningTotals(f"{root}/imported_raw", ["datetime", "provinceShortName", "pid"],
                                      ["confirmedCount"], compact_every)
        self.imported_consumed = ConsumedPositions(f"{root}/imported_consumed", compact_every)
        self.ranking = KeyedTable(f"{root}/imported_ranking", ["rank"], whole=True, compact_every=compact_every)

    def read_summary(self, spark) -> DataFrame:
        return self.summary.read(spark, f"datetime string, {_COUNTER_DDL}")

    def read_trend(self, spark) -> DataFrame:
        return self.trend.read(spark, "dateId string, " + ", ".join(f"{c} bigint" for c in C.TREND_MEASURES))

    def read_ranking(self, spark) -> DataFrame:
        ddl = "rank int, datetime string, provinceShortName string, pid bigint, confirmedCount bigint"
        return self.ranking.read(spark, empty=ddl).select("rank", "datetime", "provinceShortName", "pid", "confirmedCount")


def _count_new(records: DataFrame, batch_id: int, consumed: ConsumedPositions, repeats: bool, add) -> None:
    """Call ``add`` with the records not counted by earlier batches, then record their positions."""
    fresh = (consumed.new_messages(records, batch_id) if repeats else records).persist()
    try:
        add(fresh)
        if repeats:
            consumed.add(fresh, batch_id)
    finally:
        fresh.unpersist()


def process_raw_batch(batch: DataFrame, batch_id: int, tables: RawTables, repeats: bool = True) -> None:
    """Add one micro-batch to the raw daily totals and the raw trend (idempotent per batch id)."""
    def add(provinces: DataFrame) -> None:
        tables.summary.add(provinces.groupBy("datetime").agg(*_sums(COUNTERS)), batch_id)
        points = C.explode_history(provinces)
        tables.trend.add(points.groupBy("dateId").agg(*_sums(C.TREND_MEASURES)), batch_id)

    _count_new(D.province_records(D.case_records(batch)), batch_id, tables.totals_consumed, repeats, add)


def start_raw_totals(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                     repeats: bool = True) -> StreamingQuery:
    """Start the raw daily totals and raw trend (every distinct message summed; see :class:`RawTables`).

    A late message always updates its day.  ``repeats=False`` is for sources
    that deliver each message once.
    """
    tables = RawTables(root)
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_raw_batch(df, batch_id, tables, repeats)))
    return _trigger(writer, trigger).start()


def process_imported_batch(batch: DataFrame, batch_id: int, tables: RawTables, repeats: bool = True) -> None:
    """Add one micro-batch to the raw imported totals and rank them anew (idempotent per batch id)."""
    keys = ["datetime", "provinceShortName", "pid"]

    def add(imported: DataFrame) -> None:
        tables.imported.add(imported.groupBy(*keys).agg(*_sums(["confirmedCount"])), batch_id)
        ranked = rank_rows(tables.imported.read(batch.sparkSession, imported), [
            F.col("confirmedCount").desc(), *[F.col(k).asc() for k in keys]])
        tables.ranking.write(ranked.select(F.col("rank").cast("int"), *keys, "confirmedCount"), batch_id)

    imported = C.imported_records(D.city_records(D.case_records(batch)))
    _count_new(imported, batch_id, tables.imported_consumed, repeats, add)


def start_imported_ranking(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                           repeats: bool = True) -> StreamingQuery:
    """Maintain the ranked raw imported totals; every batch rewrites the ranking.

    ``repeats=False`` is for sources that deliver each message once.
    """
    tables = RawTables(root)
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_imported_batch(df, batch_id, tables, repeats)))
    return _trigger(writer, trigger).start()


def start_snapshots(messages: DataFrame, root: str, checkpoint: str, province: str = DEFAULT_PROVINCE,
                    trigger: dict | None = None) -> StreamingQuery:
    """Stream province and one province's city rows into keyed snapshot tables (no state)."""
    tables = CaseTables(root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = D.case_records(batch).persist()
        try:
            tables.province_snapshot.write(_with_month(_province_rows(D.province_records(records))), batch_id)
            tables.city_snapshot.write(_with_month(_city_rows(D.city_records(records), province)), batch_id)
        finally:
            records.unpersist()

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_case_pipeline(messages: DataFrame, root: str, checkpoint: str, dedupe: bool = True,
                        province: str = DEFAULT_PROVINCE, trigger: dict | None = None,
                        repeats: bool = True) -> list[StreamingQuery]:
    """Feed every case table from one topic.

    ``dedupe=True`` keeps the newest record per reporting key (repeated crawls
    count once); ``dedupe=False`` sums every distinct message, so a repeated
    crawl adds its counts again, alongside the same keyed snapshots.  For the
    sums, ``repeats=False`` says that the source delivers each message once.
    """
    cp = checkpoint.rstrip("/")
    if dedupe:
        return [start_case_analytics(messages, root, f"{cp}/analytics", province, trigger)]
    return [start_raw_totals(messages, root, f"{cp}/totals", trigger, repeats),
            start_imported_ranking(messages, root, f"{cp}/ranking", trigger, repeats),
            start_snapshots(messages, root, f"{cp}/snapshots", province, trigger)]
