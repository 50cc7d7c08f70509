"""Stream jobs equal the batch jobs for any batching, across a restart, and under replay."""

import os

import pytest
from pyspark.sql import functions as F

from epiledger.operators import cases as C
from epiledger.operators import decode as D
from epiledger.operators import offsets as O
from epiledger.operators import supplies as S
from epiledger.operators import views as V
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sinks.topic import console_sink
from epiledger.sources.tables import read_table
from epiledger.sources.topics import file_topic_source
from epiledger.streaming import case_job, supply_job
from helpers import T0, messages
from oracle import spark_rows

DRAIN = {"availableNow": True}


def _split(df, folder, slices):
    """Write the topic as ``slices`` files, in offset order within each partition."""
    ends = df.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    cut = df.join(ends, "partition").withColumn("_s", F.floor(F.col("offset") * slices / F.col("_end")))
    for k in range(slices):
        cut.where(F.col("_s") == k).drop("_end", "_s").coalesce(1).write.parquet(f"{folder}/slice-{k:03d}")
    return [f"{folder}/slice-{k:03d}" for k in range(slices)]


def _stage(paths, inbox):
    """Move slice files into the streamed folder (a new file per slice)."""
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(inbox, os.path.basename(p) + "-" + name))


def _run(queries):
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()


@pytest.fixture(scope="module")
def case_input(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "odd"), "case_messages").cache()
    yield df
    df.unpersist()


def test_case_job_batches_and_restart(spark, case_input, scratch):
    slices = _split(case_input, f"{scratch}/slices", 4)
    inbox, root, cp = f"{scratch}/inbox", f"{scratch}/tables", f"{scratch}/cp"
    _stage(slices[:2], inbox)
    _run(case_job.start_case_analytics(file_topic_source(spark, inbox, files_per_batch=1), root, cp,
                                       trigger=DRAIN, compact_every=3))
    _stage(slices[2:], inbox)
    _run(case_job.start_case_analytics(file_topic_source(spark, inbox, files_per_batch=1), root, cp,
                                       trigger=DRAIN, compact_every=3))
    tables = case_job.CaseTables(root)
    records = D.case_records(case_input)
    provinces, cities = D.province_records(records), D.city_records(records)
    assert spark_rows(tables.read_national_summary(spark)) == spark_rows(C.national_summary(provinces))
    assert spark_rows(tables.read_national_trend(spark)) == spark_rows(C.national_trend(C.explode_history(provinces)))
    assert spark_rows(tables.read_province_snapshot(spark)) == spark_rows(C.province_snapshot(provinces))
    assert spark_rows(tables.read_city_snapshot(spark)) == spark_rows(C.city_snapshot(cities, "澜川"))
    assert spark_rows(tables.read_imported_by_province(spark)) == spark_rows(
        C.imported_by_province(C.imported_records(cities)))
    assert spark_rows(tables.read_rejects(spark)) == spark_rows(D.case_message_rejects(case_input))


def test_case_batch_replay_is_idempotent(spark, case_input, scratch):
    tables = case_job.CaseTables(f"{scratch}/tables")
    half = case_input.where(F.col("offset") % 2 == 0)
    rest = case_input.where(F.col("offset") % 2 == 1)
    case_job.process_case_batch(half, 0, tables)
    case_job.process_case_batch(rest, 1, tables)
    before = spark_rows(tables.read_national_summary(spark))
    case_job.process_case_batch(rest, 1, tables)
    assert spark_rows(tables.read_national_summary(spark)) == before
    provinces = D.province_records(D.case_records(case_input))
    assert before == spark_rows(C.national_summary(provinces))


def test_late_older_record_does_not_replace_newer(spark, case_input, scratch):
    tables = case_job.CaseTables(f"{scratch}/tables")
    newest_first = case_input.where(F.col("offset") >= 300)
    oldest_last = case_input.where(F.col("offset") < 300)
    case_job.process_case_batch(newest_first, 0, tables)
    case_job.process_case_batch(oldest_last, 1, tables)
    provinces = D.province_records(D.case_records(case_input))
    assert spark_rows(tables.read_province_snapshot(spark)) == spark_rows(C.province_snapshot(provinces))


def test_totals_follow_records_that_change_their_province(spark, scratch):
    # Made-up imported cases: one record moves to another province name, and back in an older copy that comes late.
    case = '{"cityName":"境外输入","pid":1,"provinceShortName":"%s","confirmedCount":%d,"datetime":"2021-02-01"}'
    msgs = messages(spark, [case % ("甲", 3), case % ("乙", 4), case % ("甲", 9)], times=[T0, T0.replace(hour=9), T0.replace(hour=2)])
    tables = case_job.CaseTables(f"{scratch}/tables")
    for batch, expected in enumerate([{("甲", 3)}, {("乙", 4)}, {("乙", 4)}]):
        for _ in range(2):
            case_job.process_case_batch(msgs.where(F.col("offset") == batch), batch, tables)
            rows = tables.read_imported_by_province(spark).collect()
            assert {(r["provinceShortName"], r["confirmedCount"]) for r in rows} == expected


def test_raw_totals_and_ranking_streams(spark, case_input, scratch):
    slices = _split(case_input, f"{scratch}/slices", 3)
    inbox = f"{scratch}/inbox"
    _stage(slices, inbox)
    # A verbatim repeat of the first slice arrives later and must not count again.
    _stage(slices[:1], f"{scratch}/inbox-again")
    for name in os.listdir(f"{scratch}/inbox-again"):
        os.link(f"{scratch}/inbox-again/{name}", f"{inbox}/zz-{name}")
    root, cp = f"{scratch}/tables", f"{scratch}/cp"
    _run(case_job.start_raw_totals(file_topic_source(spark, inbox, files_per_batch=1), root, cp, trigger=DRAIN))
    _run(case_job.start_imported_ranking(file_topic_source(spark, inbox, files_per_batch=1), root,
                                         f"{cp}/ranking", trigger=DRAIN))
    provinces = D.province_records(D.case_records(case_input))
    tables, distinct = case_job.RawTables(root), D.distinct_messages(provinces)
    assert spark_rows(tables.read_trend(spark)) == spark_rows(C.national_trend_raw(C.explode_history(distinct)))
    assert spark_rows(tables.read_summary(spark)) == spark_rows(C.national_summary_raw(provinces))
    want = V.imported_ranking(C.imported_by_province_raw(C.imported_records(D.city_records(D.case_records(case_input)))))
    assert spark_rows(tables.read_ranking(spark)) == spark_rows(want)


def test_supply_ledger_restart_keeps_totals(spark, data_root, scratch):
    supply = read_table(spark, os.path.join(data_root, "odd"), "supply_messages")
    slices = _split(supply, f"{scratch}/slices", 4)
    inbox, root, cp = f"{scratch}/inbox", f"{scratch}/tables", f"{scratch}/cp"
    _stage(slices[:3], inbox)
    _run(supply_job.start_supply_ledger(file_topic_source(spark, inbox, files_per_batch=1), root, cp, trigger=DRAIN))
    _stage(slices[3:], inbox)
    _run(supply_job.start_supply_ledger(file_topic_source(spark, inbox, files_per_batch=1), root, cp, trigger=DRAIN))
    tables = supply_job.SupplyTables(root)
    want = S.supply_balance(S.signed_movements(D.decode_supply_messages(supply)))
    assert spark_rows(tables.read_balance(spark)) == spark_rows(want)
    assert spark_rows(tables.read_ledger(spark)) == spark_rows(O.offset_ledger(supply, "relief-balance"))
    assert spark_rows(tables.read_rejects(spark)) == spark_rows(D.supply_message_rejects(supply))


def test_sums_without_repeats_keep_only_totals(spark, data_root, scratch):
    supply = read_table(spark, os.path.join(data_root, "odd"), "supply_messages").dropDuplicates(D.MESSAGE_KEY)
    _stage(_split(supply.cache(), f"{scratch}/slices", 2), f"{scratch}/inbox")
    stream = file_topic_source(spark, f"{scratch}/inbox", files_per_batch=1)
    _run(supply_job.start_supply_ledger(stream, f"{scratch}/tables", f"{scratch}/cp", trigger=DRAIN, repeats=False))
    assert not os.path.exists(f"{scratch}/tables/consumed")
    want = S.supply_balance(S.signed_movements(D.decode_supply_messages(supply)))
    assert spark_rows(supply_job.SupplyTables(f"{scratch}/tables").read_balance(spark)) == spark_rows(want)
    supply.unpersist()


def test_case_pipeline_raw_mode(spark, case_input, scratch):
    slices = _split(case_input, f"{scratch}/slices", 2)
    inbox = f"{scratch}/inbox"
    _stage(slices, inbox)
    root = f"{scratch}/tables"
    _run(case_job.start_case_pipeline(file_topic_source(spark, inbox, files_per_batch=1), root,
                                      f"{scratch}/cp", dedupe=False, trigger=DRAIN))
    provinces = D.province_records(D.case_records(case_input))
    assert spark_rows(case_job.RawTables(root).read_summary(spark)) == spark_rows(C.national_summary_raw(provinces))
    snapshots = case_job.CaseTables(root).read_province_snapshot(spark)
    assert spark_rows(snapshots) == spark_rows(C.province_snapshot(provinces))


def test_batches_without_provinces_or_rows(spark, scratch):
    tables = case_job.CaseTables(f"{scratch}/tables")
    # A made-up first batch holding only a city record and a reject.
    city = '{"cityName":"甲市","pid":1,"provinceShortName":"澜川","confirmedCount":3,"datetime":"2021-02-01"}'
    case_job.process_case_batch(messages(spark, [city, "ccc"]), 0, tables)
    assert tables.read_national_summary(spark).count() == 0
    assert tables.read_city_snapshot(spark).count() == 1
    assert tables.read_rejects(spark).count() == 1
    empty = supply_job.SupplyTables(f"{scratch}/supply")
    assert empty.read_balance(spark).count() == 0 and empty.read_ledger(spark).count() == 0


def test_a_batch_reads_only_the_months_it_touches(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["day"], partition_by="month")
    rows = lambda data: spark.createDataFrame(data, "day string, month string")
    table.write(rows([(f"2021-{m:02d}-01", f"2021-{m:02d}") for m in range(1, 13)] + [("?", None)]), 0)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for touched, files in (([("", "2021-03")], 1), ([("", "2021-03"), ("", None)], 2), ([], 0)):
            found = table.read(spark, touched=rows(touched).select("month"))
            assert found.count() == files
            plan = found._jdf.queryExecution()
            plan.toRdd().count()
            leaves = plan.executedPlan().collectLeaves()
            read = [leaves.apply(i).metrics().get("numFiles") for i in range(leaves.size())]
            assert sum(m.get().value() for m in read if m.isDefined()) == files
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_stream_can_be_printed(spark, scratch):
    spark.createDataFrame([("x" * 200,)], "value string").write.parquet(f"{scratch}/in")
    query = console_sink(spark.readStream.schema("value string").parquet(f"{scratch}/in"))
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None and query.recentProgress[0].numInputRows == 1
