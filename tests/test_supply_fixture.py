"""Supply ledger fixture: logged movements, edge amounts, rejects and offsets.

The movements are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from epiledger.operators import decode as D
from epiledger.operators import offsets as O
from epiledger.operators import supplies as S
from epiledger.schemas import OFFSET_COMMIT_SCHEMA
from helpers import as_json, messages

LOGGED = [("棉被/床", "采购", 120), ("帐篷/顶", "需求", 45), ("棉被/床", "下拨", 30), ("矿泉水/箱", "捐赠", 600),
          ("棉被/床", "需求", 200), ("帐篷/顶", "消耗", 12), ("矿泉水/箱", "消耗", 150), ("发电机/台", "需求", 9)]
EXPECTED = {
    "棉被/床": (120, 30, 0, 0, -200, -50),
    "帐篷/顶": (0, 0, 0, -12, -45, -57),
    "矿泉水/箱": (0, 0, 600, -150, 0, 450),
    "发电机/台": (0, 0, 0, 0, -9, -9),
}


def _values(items):
    return [as_json({"name": n, "from": k, "count": c}) for n, k, c in items]


def _balance(df):
    return {r["name"]: tuple(r[c] for c in S.LEDGER) for r in df.collect()}


def test_logged_movements_balance(spark):
    msgs = messages(spark, _values(LOGGED))
    balance = S.supply_balance(S.signed_movements(D.decode_supply_messages(msgs)))
    assert _balance(balance) == EXPECTED


def test_donation_zero_and_large_counts(spark):
    items = [("x", "捐赠", 5), ("x", "采购", 0), ("y", "采购", 2_000_000_000), ("y", "采购", 2_000_000_000)]
    msgs = messages(spark, _values(items))
    balance = _balance(S.supply_balance(S.signed_movements(D.decode_supply_messages(msgs))))
    assert balance["x"] == (0, 0, 5, 0, 0, 5)
    assert balance["y"] == (4_000_000_000, 0, 0, 0, 0, 4_000_000_000)


def test_supply_rejects_in_order(spark):
    values = ['{"name":"a","from":"退回","count":1}', '{"name":"a","from":"采购","count":null}',
              '{"name":null,"from":"采购","count":1}', "9", None, "",
              '{"name":"a","from":"采购 ","count":1}', '{"name":5,"from":"采购","count":1}',
              '{"name":"a","from":"采购","count":"12"}', '{"name":"a","from":"采购","count":1.5}']
    msgs = messages(spark, values)
    reasons = {r["offset"]: r["reason"] for r in D.supply_message_rejects(msgs).collect()}
    assert reasons == {0: "bad_kind", 1: "bad_count", 2: "no_name", 3: "not_json", 4: "null", 5: "null",
                       6: "bad_kind", 7: "no_name", 9: "bad_count"}
    accepted = D.decode_supply_messages(msgs).collect()
    assert [(r["offset"], r["quantity"]) for r in accepted] == [(8, 12)]


def test_names_are_exact_items(spark):
    items = [("口罩", "采购", 1), (" 口罩", "采购", 1), ("口罩　", "采购", 1)]
    balance = S.supply_balance(S.signed_movements(D.decode_supply_messages(messages(spark, _values(items)))))
    assert balance.count() == 3


def test_offsets_ledger_and_resume(spark):
    parts = [messages(spark, _values([("a", "采购", 1)]), topic="s", partition=p, start=o)
             for p, o in ((0, 29), (1, 18), (2, 21))]
    msgs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ledger = O.offset_ledger(msgs, "g")
    got = sorted((r["partition"], r["offset"], r["groupid"]) for r in ledger.collect())
    assert got == [(0, 30, "g"), (1, 19, "g"), (2, 22, "g")]
    at = dt.datetime(2021, 2, 1)
    commits = spark.createDataFrame([(r["topic"], r["partition"], r["groupid"], r["offset"], at)
                                     for r in ledger.collect()], OFFSET_COMMIT_SCHEMA)
    assert O.resume_from_offsets(msgs, commits, "g").count() == 0
    assert O.resume_from_offsets(msgs, commits, "other").count() == 3


def test_latest_commit_honours_resets_and_lag(spark):
    t = dt.datetime(2021, 2, 1)
    rows = [("s", 0, "g", 10, t), ("s", 0, "g", 40, t + dt.timedelta(1)), ("s", 0, "g", 5, t + dt.timedelta(2)),
            ("s", 1, "g", 99, t)]
    commits = spark.createDataFrame(rows, OFFSET_COMMIT_SCHEMA)
    latest = {r["partition"]: r["offset"] for r in O.latest_committed_offsets(commits).collect()}
    assert latest == {0: 5, 1: 99}
    msgs = messages(spark, _values([("a", "采购", 1)] * 20), topic="s", partition=0)
    msgs = msgs.unionByName(msgs)  # verbatim repeats
    for width in (1 << 20, 3, 1):
        lag = {r["partition"]: (r["end_offset"], r["lag"], r["pending"])
               for r in O.consumer_lag(msgs, commits, width).collect()}
        assert lag == {0: (20, 15, 15), 1: (None, None, 0)}


def test_interval_balances_are_running_totals(spark):
    base = dt.datetime(2021, 2, 1, 0, 0, 0)
    times = [base + dt.timedelta(seconds=s) for s in (1, 3, 12, 25, 86_400 + 2)]
    items = [("a", "采购", 5), ("a", "需求", 2), ("a", "采购", 1), ("b", "下拨", 4), ("a", "消耗", 10)]
    msgs = messages(spark, _values(items), times=times)
    rows = S.supply_balance_by_interval(S.signed_movements(D.decode_supply_messages(msgs))) \
        .orderBy("name", "interval_start").collect()
    got = [(r["name"], r["interval_start"].second + 60 * r["interval_start"].minute, r["kc"]) for r in rows]
    assert got == [("a", 0, 3), ("a", 10, 4), ("a", 0, -6), ("b", 20, 4)]
    assert rows[2]["interval_start"].day == 2


def test_daily_movements_use_local_day(spark):
    times = [dt.datetime(2021, 2, 1, 15, 59, 59), dt.datetime(2021, 2, 1, 16, 0, 0)]
    msgs = messages(spark, _values([("a", "采购", 1), ("a", "采购", 2)]), times=times)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = sorted((r["day"], r["quantity"]) for r in S.supply_daily_movements(D.decode_supply_messages(msgs)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == [("2021-02-01", 1), ("2021-02-02", 2)]


def test_deficit_ranking(spark):
    msgs = messages(spark, _values(LOGGED))
    deficits = S.supply_deficit_items(S.supply_balance(S.signed_movements(D.decode_supply_messages(msgs))))
    got = [(r["rank"], r["name"], r["shortfall"]) for r in deficits.orderBy("rank").collect()]
    assert got == [(1, "帐篷/顶", 57), (2, "棉被/床", 50), (3, "发电机/台", 9)]
    assert deficits.where(F.col("kc") >= 0).count() == 0
