"""Stream jobs run to completion over a topic dump, returning the table they keep.

Each call streams the whole topic table (``availableNow``) into a fresh
folder under the session's checkpoint root, waits for the stream to drain
and reads back the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.operators import decode as D
from epiledger.operators.latest import latest_per_key
from epiledger.operators.supplies import LEDGER
from epiledger.plans.ingest import publish_archive
from epiledger.plans.supplies import AUDIT_GROUP, LATEST_COMMITS_SQL, SUPPLY_PARSE_SQL
from epiledger.schemas import COUNTERS, MESSAGE_ORDER, TABLE_SCHEMAS
from epiledger.session import new_run_folder
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sources.tables import read_table, table_path
from epiledger.sources.topics import file_table_source, file_topic_source
from epiledger.streaming import case_job, crawl_job, supply_job

DRAIN = {"availableNow": True}


def _run(queries) -> None:
    for query in queries:
        query.awaitTermination()


def _case_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_topic_source(spark, table_path(base_dir, "case_messages"))


def _supply_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_topic_source(spark, table_path(base_dir, "supply_messages"))


def case_analytics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicating case job; returns the national totals it maintains."""
    run = new_run_folder(spark, "case-analytics")
    _run([case_job.start_case_analytics(_case_stream(spark, base_dir), f"{run}/tables",
                                        f"{run}/checkpoint", trigger=DRAIN)])
    return case_job.CaseTables(f"{run}/tables").read_national_summary(spark)


def stream_case_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw streaming totals; returns the raw national trend they maintain."""
    run = new_run_folder(spark, "case-totals")
    _run([case_job.start_raw_totals(_case_stream(spark, base_dir), f"{run}/tables", f"{run}/checkpoint", trigger=DRAIN)])
    return case_job.RawTables(f"{run}/tables").read_trend(spark)


def stream_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawl continuously from two streams, pages and fetched histories; returns the province records it keeps."""
    run = new_run_folder(spark, "crawl-stream")
    source = lambda name: file_table_source(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])
    _run([crawl_job.start_crawl(source("feed_pages"), source("history_fetches"), f"{run}/tables", f"{run}/checkpoint", trigger=DRAIN)])
    return crawl_job.CrawlTables(f"{run}/tables").read_provinces(spark).select(
        "page_id", "pos", "datetime", "locationId", "confirmedCount", "history_ms",
        F.coalesce(F.json_array_length("statisticsData"), F.lit(0)).cast("bigint").alias("points"))


def archive_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the case tables from saved pages and fetched histories alone; returns the national trend.

    The archive is published to a topic of its own, which the deduplicating case
    job then consumes.
    """
    run = new_run_folder(spark, "archive-replay")
    publish_archive(spark, base_dir, f"{run}/messages")
    _run([case_job.start_case_analytics(file_topic_source(spark, f"{run}/messages"), f"{run}/tables",
                                        f"{run}/checkpoint", trigger=DRAIN)])
    return case_job.CaseTables(f"{run}/tables").read_national_trend(spark)


def stream_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stateless snapshot stream; returns the province snapshot table."""
    run = new_run_folder(spark, "snapshots")
    _run([case_job.start_snapshots(_case_stream(spark, base_dir), f"{run}/tables",
                                   f"{run}/checkpoint", trigger=DRAIN)])
    return case_job.CaseTables(f"{run}/tables").read_province_snapshot(spark)


def stream_imported_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw imported totals, ranked anew with every micro-batch."""
    run = new_run_folder(spark, "imported-ranking")
    _run([case_job.start_imported_ranking(_case_stream(spark, base_dir), f"{run}/tables",
                                          f"{run}/checkpoint", trigger=DRAIN)])
    return case_job.RawTables(f"{run}/tables").read_ranking(spark)


def _supply_ledger(spark: SparkSession, base_dir: str) -> supply_job.SupplyTables:
    """The tables of the supply ledger after the whole topic was streamed."""
    run = new_run_folder(spark, "supply-ledger")
    _run([supply_job.start_supply_ledger(_supply_stream(spark, base_dir), f"{run}/tables", f"{run}/checkpoint",
                                         trigger=DRAIN)])
    return supply_job.SupplyTables(f"{run}/tables")


def stream_supply_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-item balances that every micro-batch adds to."""
    return _supply_ledger(spark, base_dir).read_balance(spark)


def supply_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The supply ledger (balances, then consumed offsets); returns the balance table."""
    return _supply_ledger(spark, base_dir).read_balance(spark)


def stream_offset_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The supply ledger's own record of consumed offsets, stored after each batch's balances."""
    return _supply_ledger(spark, base_dir).read_ledger(spark)


def supply_recovery(spark: SparkSession, base_dir: str, groupid: str = AUDIT_GROUP) -> DataFrame:
    """Restart the supply ledger without its checkpoint, from the offsets a group has stored.

    The totals of the messages before these offsets are restored in one batch
    job; the rest of the topic follows as a stream.  Returns each item's
    balance, with its stock in the restored state.
    """
    run = new_run_folder(spark, "supply-recovery")
    root = f"{run}/tables"
    supply_job.restore_supply_ledger(read_table(spark, base_dir, "supply_messages"),
                                     read_table(spark, base_dir, "offset_commits"), root, groupid)
    _run([supply_job.start_supply_ledger(_supply_stream(spark, base_dir), root, f"{run}/checkpoint", groupid, trigger=DRAIN)])
    tables = supply_job.SupplyTables(root)
    restored = tables.read_restored_balance(spark).select("name", F.col("kc").alias("restored_kc"))
    return (tables.read_balance(spark).join(restored, "name", "left")
            .select("name", F.coalesce("restored_kc", F.lit(0).cast("bigint")).alias("restored_kc"), *LEDGER))


def stream_case_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicating case job's table of messages that could not be decoded."""
    run = new_run_folder(spark, "case-rejects")
    _run([case_job.start_case_analytics(_case_stream(spark, base_dir), f"{run}/tables", f"{run}/checkpoint",
                                        trigger=DRAIN)])
    return case_job.CaseTables(f"{run}/tables").read_rejects(spark)


def snapshot_upsert(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Write province snapshots batch by batch into a keyed table and read it back.

    The topic is cut into ``batches`` slices by offset within each partition
    (slice k holds the k-th share of every partition's offset range) and the
    slices are written in order; each write replaces the rows of its keys,
    an older record never replacing a newer one.
    """
    run = new_run_folder(spark, "snapshot-upsert")
    table = KeyedTable(f"{run}/province_snapshot", ["datetime", "locationId"], version=MESSAGE_ORDER,
                       partition_by="datetime")
    messages = read_table(spark, base_dir, "case_messages")
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    cols = MESSAGE_ORDER + ["provinceShortName"] + COUNTERS
    provinces = (D.province_records(D.case_records(messages))
                 .join(ends, ["topic", "partition"])
                 .withColumn("_slice", F.floor(F.col("offset") * batches / F.col("_end")).cast("int"))
                 .select("_slice", "datetime", "locationId", *cols)
                 .persist())
    try:
        for k in range(batches):
            part = provinces.where(F.col("_slice") == k)
            table.write(latest_per_key(part, ["datetime", "locationId"], MESSAGE_ORDER, cols), k)
    finally:
        provinces.unpersist()
    ddl = "datetime string, locationId bigint, provinceShortName string, " + ", ".join(f"{c} bigint" for c in COUNTERS)
    return table.read(spark, empty=ddl).select("datetime", "locationId", "provinceShortName", *COUNTERS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the job that equals no batch job.

SUPPLY_RECOVERY_SQL = (
    f"WITH {SUPPLY_PARSE_SQL}, {LATEST_COMMITS_SQL}, restored AS (SELECT s.name, sum(s.kc) AS kc FROM signed_kc s "
    "JOIN commits c ON s.topic = c.topic AND s.\"partition\" = c.\"partition\" "
    "WHERE c.groupid = 'relief-audit' AND s.\"offset\" < c.\"offset\" GROUP BY s.name) "
    "SELECT b.name, CAST(coalesce(r.kc, 0) AS BIGINT) AS restored_kc, cg, xb, jz, xh, xq, b.kc "
    "FROM balance b LEFT JOIN restored r ON b.name = r.name")
