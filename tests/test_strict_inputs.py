"""Inputs that look like JSON or markup but are not quite, and rows that must not get lost."""

import pytest

from epiledger.operators import cases as C
from epiledger.operators import decode as D
from epiledger.operators import ingest as I
from epiledger.plans import ingest as IP
from epiledger.sinks.topic import publish_files
from epiledger.sources.pages import html_file_source
from helpers import fetches, messages, page, wrap_script


def _reasons(rejects):
    return {r["offset"]: r["reason"] for r in rejects.collect()}


def test_a_case_value_is_one_whole_object(spark):
    values = ['{"confirmedCount":1} trailing', '{"confirmedCount":1}{"confirmedCount":2}', "{'confirmedCount':1}",
              ' {"confirmedCount":1} ', "{}", '{"confirmedCount":1},5] junk', '{"confirmedCount":1}]', "[1]", '{"confirmedCount":NaN}']
    assert _reasons(D.case_message_rejects(messages(spark, values))) == dict.fromkeys([0, 1, 2, 5, 6, 7, 8], "not_json")


def test_a_supply_count_is_an_integer(spark):
    body = '{"name":"a","from":"采购","count":%s}'
    values = [body % "12.0", body % "100.00", body % "12", body % '"12"', body % "1" + " x", body % "1,\"count\":2",
              body % "1" + ",5] junk", body % "1" + "]"]
    msgs = messages(spark, values)
    assert _reasons(D.supply_message_rejects(msgs)) == {0: "bad_count", 1: "bad_count", 4: "not_json", 6: "not_json", 7: "not_json"}
    assert {r["offset"]: r["quantity"] for r in D.decode_supply_messages(msgs).collect()} == {2: 12, 3: 12, 5: 2}


def test_arrays_with_text_behind_them_give_no_rows(spark):
    for array, count in (('[{"locationId":1}],5]', 0), ('[{"locationId":1}]]', 0), ('[{"locationId":1},3,null,{}]', 2), ("[]", 0)):
        assert I.explode_provinces(page(spark, wrap_script(array))).count() == count
    cities = spark.createDataFrame([(1, 9, 0, "d", "n", 2, '[{"cityName":"a"}],5]'), (1, 9, 1, "d", "n", 2, '[{"cityName":"a"}]')],
                                   "page_id long, fetched_ms long, pos int, datetime string, provinceShortName string, locationId long, cities string")
    assert [r["ppos"] for r in I.explode_cities(cities).collect()] == [1]
    assert I.explode_provinces(page(spark, wrap_script('[{"locationId":1}]}catch(e){x[0]'))).count() == 0
    record = '{"locationId":1,"datetime":"2021-02-01","statisticsData":"[{\\"dateId\\":20210131}] junk"}'
    assert C.explode_history(D.province_records(D.decode_case_messages(messages(spark, [record])))).count() == 0


def test_history_payload_reads_whole_bodies(spark):
    rows = [("u", 200, '{"data":[1]} junk', 0), ("v", 200, '{"code":1,"code":2,"data":[1]}', 0),
            ("w", 200, '{"data":[1]},5] junk', 0)]
    assert {r["url"]: r["payload"] for r in I.history_payloads(fetches(spark, rows)).collect()} == {"u": None, "v": "[1]", "w": None}


@pytest.mark.parametrize("tag, found", [
    ('<script title="a id=getAreaStat b">', False), ('<script id="x" id="getAreaStat">', False),
    ("<SCRIPT defer ID = 'getAreaStat'>", True), ("<script id=getAreaStat>", True), ('<script id="getareastat">', False),
    ('<script id="getAreaStat" title="' + "y" * 200_000 + '">', True), ("<script a'b id=getAreaStat>", True),
    ("<script " + "z " * 50_000 + "id=getAreaStat>", True)])
def test_script_is_found_by_its_first_id(spark, tag, found):
    rows = I.script_blocks(page(spark, f"<html>{tag}var a = [1]</script><p>x")).collect()
    assert [r["script"] for r in rows] == (["var a = [1]"] if found else [])


def test_saved_files_are_pages(spark, scratch):
    with open(f"{scratch}/a.html", "w") as f:
        f.write(wrap_script("[]"))
    assert "[]" in I.script_blocks(html_file_source(spark, scratch)).first()["script"]


def test_publishing_keeps_every_row_and_goes_on(spark, scratch):
    rows = "key binary, value binary, partition int"
    first = spark.createDataFrame([(b"k", b"1", 1), (None, b"2", None), (b"k", b"3", 1)], rows)
    publish_files(first, f"{scratch}/t", "t")
    publish_files(first, f"{scratch}/t", "t")
    kept = spark.read.parquet(f"{scratch}/t")
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_crawl_messages_decode_back(spark, data_root):
    base = f"{data_root}/sf0.001"
    sent, records = IP.crawl_messages(spark, base), IP.crawl_records(spark, base)
    assert sent.count() == records.count()
    numbered = messages(spark, [bytes(r["value"]) for r in sent.collect()])
    assert D.case_message_rejects(numbered).count() == 0
