"""The supply ledger: positions counted once, a stop between its writes, and restoring it without a checkpoint."""

import datetime as dt
import os
import random

import pytest

from epiledger.operators import decode as D
from epiledger.operators import offsets as O
from epiledger.operators import supplies as S
from epiledger.operators.waits import supply_demand_waits
from epiledger.plans import streams, supplies
from epiledger.schemas import OFFSET_COMMIT_SCHEMA
from epiledger.sinks.positions import BLOCK, ConsumedPositions
from epiledger.sources.topics import file_topic_source
from epiledger.streaming import supply_job
from helpers import T0, messages
from oracle import assert_same, duckdb_over

DRAIN = {"availableNow": True}


def movement(name, count, kind="采购"):
    return '{"name":"%s","from":"%s","count":%d}' % (name, kind, count)


def start(spark, inbox, root, checkpoint, **options):
    stream = file_topic_source(spark, inbox, files_per_batch=1)
    supply_job.start_supply_ledger(stream, root, checkpoint, trigger=DRAIN, **options).awaitTermination()


def test_positions_count_once_in_any_order(spark, scratch):
    draw, seen, consumed = random.Random(2), set(), ConsumedPositions(f"{scratch}/p", compact_every=3)
    near = [0, 1, 7, 8, BLOCK - 1, BLOCK, BLOCK + 1, 40 * BLOCK, 2000 * BLOCK + 9]
    for batch in range(5):
        rows = [("t", draw.randint(0, 1), draw.choice(near) + draw.randint(0, 3), "x") for _ in range(30)]
        frame = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
        keys = {r[:3] for r in rows}
        for _ in range(2):  # every batch runs twice
            found = consumed.new_messages(frame, batch).collect()
            assert sorted(tuple(r)[:3] for r in found) == sorted(keys - seen)
            consumed.add(frame, batch)
        seen |= keys


def test_a_stop_between_balances_and_offsets(spark, scratch, monkeypatch):
    inbox, root, checkpoint = f"{scratch}/inbox", f"{scratch}/tables", f"{scratch}/cp"
    msgs = messages(spark, [movement("a", 5), movement("b", 2), movement("a", 1, "消耗"), "junk"])
    msgs.where("offset < 2").coalesce(1).write.parquet(inbox)
    start(spark, inbox, root, checkpoint)
    msgs.where("offset > 0").coalesce(1).write.mode("append").parquet(inbox)

    write = supply_job.KeyedTable.write

    def stop_at_ledger(table, df, batch_id, *more):
        if table.path.endswith("offset_ledger"):
            raise RuntimeError("stopped")
        write(table, df, batch_id, *more)

    monkeypatch.setattr(supply_job.KeyedTable, "write", stop_at_ledger)
    with pytest.raises(Exception, match="stopped"):
        start(spark, inbox, root, checkpoint)
    tables = supply_job.SupplyTables(root)
    assert [r["offset"] for r in tables.read_ledger(spark).collect()] == [2]  # never ahead of the balances
    monkeypatch.undo()
    start(spark, inbox, root, checkpoint)
    assert {r["name"]: r["kc"] for r in tables.read_balance(spark).collect()} == {"a": 4, "b": 2}
    assert [r["offset"] for r in tables.read_ledger(spark).collect()] == [4]


def test_recovery_goes_on_from_stored_offsets(spark, scratch):
    topic = [movement("a", n + 1) for n in range(6)]
    msgs = messages(spark, topic, partition=0).union(messages(spark, topic, partition=1)).union(
        messages(spark, [movement("c", 7)], partition=2))
    # Partition 0 was read up to offset 3, partition 1 past its end, partition 2 never.
    commits = spark.createDataFrame([("t", 0, "g", 3, T0), ("t", 1, "g", 99, T0), ("t", 2, "other", 1, T0)], OFFSET_COMMIT_SCHEMA)
    inbox, root, checkpoint = f"{scratch}/inbox", f"{scratch}/tables", f"{scratch}/cp"
    supply_job.restore_supply_ledger(msgs.union(msgs), commits, root, "g")
    restored = {"a": 6 + 21}
    tables = supply_job.SupplyTables(root)
    assert {r["name"]: r["kc"] for r in tables.read_balance(spark).collect()} == restored
    for part in ("offset < 4", "offset >= 2", "partition = 2"):  # batches that overlap, each followed by a stop
        msgs.where(part).coalesce(1).write.mode("append").parquet(inbox)
        start(spark, inbox, root, checkpoint, groupid="g", compact_every=2)
        supply_job.restore_supply_ledger(msgs, commits, root, "g")  # a second restore changes nothing
    last = msgs.where("partition = 2")
    supply_job.process_supply_batch(last, 2, tables, "g")  # a replayed batch
    assert {r["name"]: r["kc"] for r in tables.read_balance(spark).collect()} == {"a": 42, "c": 7}
    assert {r["name"]: r["kc"] for r in tables.read_restored_balance(spark).collect()} == restored
    assert {r["partition"]: r["offset"] for r in tables.read_ledger(spark).collect()} == {0: 6, 1: 99, 2: 1}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_recovery_equals_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(streams.supply_recovery(spark, base), duckdb_over(base), streams.SUPPLY_RECOVERY_SQL)


def test_what_was_counted_twice_equals_a_plain_count(spark):
    draw = random.Random(8)
    items = [(draw.choice("ab"), draw.randint(-3, 9), draw.choice(["采购", "消耗"])) for _ in range(60)]
    msgs = messages(spark, [movement(*i) for i in items])
    moves = {g: [draw.randint(0, 70) for _ in range(n)] for g, n in (("g", 8), ("h", 3), ("once", 1))}
    moves["back"] = [50, 10, 10, 60]
    rows = [("t", 0, g, o, T0 + dt.timedelta(seconds=i)) for g, own in moves.items() for i, o in enumerate(own)]
    commits = spark.createDataFrame(rows + rows[:3], OFFSET_COMMIT_SCHEMA)
    signed = S.signed_movements(D.decode_supply_messages(msgs.union(msgs)))
    found = S.supply_replay_corrections(O.in_ranges(signed, O.repeated_ranges(commits), block=16)).collect()
    expected = {}
    for g, own in moves.items():
        times, at = [0] * 60, 0
        for o in own:
            for i in range(at, min(o, 60)):
                times[i] += 1
            at = o
        for (name, count, kind), n in zip(items, times):
            if n > 1:
                repeats, kc = expected.get((g, name), (0, 0))
                expected[g, name] = (repeats + n - 1, kc + (n - 1) * count * (1 if kind == "采购" else -1))
    assert {(r["groupid"], r["name"]): (r["repeats"], r["kc"]) for r in found} == expected


@pytest.mark.parametrize("stretches", [1, 7, 40])
def test_waits_equal_a_plain_queue(spark, stretches):
    draw = random.Random(stretches)
    kinds = ["采购", "捐赠", "消耗", "需求", "需求"]
    moves = [(draw.choice("aaaab"), draw.randint(-4, 30), draw.choice(kinds)) for _ in range(400)]
    times = [T0 + dt.timedelta(milliseconds=300 * draw.randint(0, 500)) for _ in moves]
    msgs = messages(spark, [movement(*m) for m in moves], times=times)
    spark.conf.set("spark.sql.shuffle.partitions", str(stretches))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["offset"]: (r["covered_at"], r["wait_seconds"]) for r in supply_demand_waits(D.decode_supply_messages(msgs.union(msgs))).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {}
    for item in "ab":
        own = sorted((times[i], i) for i, m in enumerate(moves) if m[0] == item)
        flows, inflow, outflow = [], 0, 0
        for _, i in own:
            _, count, kind = moves[i]
            inflow, outflow = inflow + count * (kind in "采购捐赠"), outflow + count * (kind in "消耗需求")
            flows.append((inflow, outflow))
        for k, (asked, i) in enumerate(own):
            if moves[i][2] == "需求" and moves[i][1] > 0:
                at = next((t for (t, _), (reached, _) in zip(own[k:], flows[k:]) if reached >= flows[k][1]), None)
                expected[i] = (at, at and (at - asked) // dt.timedelta(seconds=1))
    assert found == expected and any(at is None for at, _ in expected.values()) and any(w for _, w in expected.values())


def test_waits_equal_reference_sql(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert_same(supplies.supply_demand_waits(spark, base), duckdb_over(base), supplies.SUPPLY_DEMAND_WAITS_SQL)
