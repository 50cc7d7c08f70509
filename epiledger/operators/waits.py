"""How long requests for relief items waited for stock, first come, first served."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.operators.reuse import shared
from epiledger.schemas import MOVEMENT_KINDS

REQUEST = "需求"
ORDER = ["name", "timestamp", "partition", "offset", "topic"]

# What a stretch of an item's movements yields: its requests, and each new highest inflow.
_FOUND = ("name string, stretch long, is_request boolean, amount long, topic string, partition int, offset long, "
          "quantity long, requested_us long, covered_us long")


def _search_stretches(rows: DataFrame) -> DataFrame:
    """Cover requests by later inflow of their own stretch.

    ``amount`` is the inflow a request needs, or the inflow reached.  Highest
    inflows are only given where earlier stretches may hold requests for them.
    """
    schema = pa.schema([("name", pa.string()), ("stretch", pa.int64()), ("is_request", pa.bool_()), ("amount", pa.int64()),
                        ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("quantity", pa.int64()),
                        ("requested_us", pa.int64()), ("covered_us", pa.int64())])

    def sweep(batches):
        name, waiting, inflow, outflow, highest, out = None, [], 0, 0, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["name"] != name:
                    out += [w[2] for w in waiting]
                    name, waiting, highest = row["name"], [], None
                    inflow, outflow = row["inflow_before"] or 0, row["outflow_before"] or 0
                inflow, outflow = inflow + row["inflow"], outflow + row["outflow"]
                if row["kind"] == REQUEST and row["quantity"] > 0:
                    found = {k: row[k] for k in ("name", "stretch", "topic", "partition", "offset", "quantity")}
                    found |= {"is_request": True, "amount": outflow, "requested_us": row["us"], "covered_us": None}
                    heappush(waiting, (outflow, (row["us"], row["partition"], row["offset"], row["topic"]), found))
                while waiting and waiting[0][0] <= inflow:
                    out.append(heappop(waiting)[2] | {"covered_us": row["us"]})
                if row["inflow_before"] is not None and (highest is None or inflow > highest):
                    highest = inflow
                    out.append({"name": name, "stretch": row["stretch"], "is_request": False, "amount": inflow, "covered_us": row["us"]})
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
        yield pa.RecordBatch.from_pylist(out + [w[2] for w in waiting], schema)

    return rows.mapInArrow(sweep, _FOUND)


def _later_stretch(requests: DataFrame, peaks: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``requests`` with ``target``, the first later stretch whose highest inflow covers them."""
    sent = requests.sparkSession.sparkContext.broadcast(peaks)

    def look_up(batches):
        rising = {}
        for batch in batches:
            target = []
            for name, stretch, amount in zip(*(batch.column(c).to_pylist() for c in ("name", "stretch", "amount"))):
                if (name, stretch) not in rising:
                    stretches, highest = sent.value.get(name, (np.empty(0, int),) * 2)
                    later = stretches > stretch
                    rising[name, stretch] = stretches[later], np.maximum.accumulate(highest[later])
                stretches, highest = rising[name, stretch]
                at = int(np.searchsorted(highest, amount))
                target.append(int(stretches[at]) if at < len(stretches) else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(target, pa.int64())], [*batch.schema.names, "target"])

    return requests.mapInArrow(look_up, _FOUND + ", target long")


def supply_demand_waits(moves: DataFrame) -> DataFrame:
    """Per request (quantity above 0), when its item's inflow first reached all that had been asked for up to then.

    Each item's movements, in order of time and position, are cut into stretches
    of even size, so a busy item spreads over many tasks.  A request is covered
    inside its stretch, or else by the first later stretch that brings enough;
    only the highest inflows of stretches, as many as there are tasks, are sent to
    all tasks.  ``wait_seconds`` is null while a request waits.
    """
    incoming = [kind for kind, _, sign in MOVEMENT_KINDS if sign > 0]
    amount = lambda inside: F.when(inside, F.col("quantity")).otherwise(F.lit(0)).cast("bigint")
    rows = shared(moves.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select(
        *ORDER, "kind", "quantity", F.unix_micros("timestamp").alias("us"),
        F.shiftright(F.monotonically_increasing_id(), 33).alias("stretch"),
        amount(F.col("kind").isin(incoming)).alias("inflow"), amount(~F.col("kind").isin(incoming)).alias("outflow")).drop("timestamp"))
    before = Window.partitionBy("name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    openings = (rows.groupBy("name", "stretch").agg(F.sum("inflow").alias("i"), F.sum("outflow").alias("o"))
                .select("name", "stretch", F.sum("i").over(before).alias("inflow_before"), F.sum("o").over(before).alias("outflow_before"))
                .where(F.col("inflow_before").isNotNull()))
    # An item goes on in a new stretch at most once per stretch, so there are fewer openings than tasks.
    found = shared(_search_stretches(rows.join(F.broadcast(openings), ["name", "stretch"], "left")))

    levels = found.where(~F.col("is_request"))
    peaks = {}
    for name, stretch, highest in levels.groupBy("name", "stretch").agg(F.max("amount")).orderBy("name", "stretch").collect():
        peaks.setdefault(name, []).append((stretch, highest))
    open_requests = _later_stretch(found.where("is_request and covered_us is null"), {k: tuple(np.array(v).T) for k, v in peaks.items()})
    open_requests = shared(open_requests)
    late = open_requests.where("target is not null")
    # Requests of one stretch meet the inflows of another: from the largest amount down, the last inflow before a request covers it.
    met = levels.withColumnRenamed("stretch", "target").join(late.select("name", "target", "stretch").distinct(), ["name", "target"])
    down = Window.partitionBy("name", "target", "stretch").orderBy(F.desc("amount"), "is_request").rowsBetween(Window.unboundedPreceding, 0)
    covered = (late.unionByName(met.select(*late.columns))
               .withColumn("covered_us", F.last("covered_us", ignorenulls=True).over(down)).where("is_request"))
    every = found.where("is_request and covered_us is not null").unionByName(
        covered.drop("target")).unionByName(open_requests.where("target is null").drop("target"))
    return every.select("topic", "partition", "offset", "name", "quantity", F.timestamp_micros("requested_us").alias("requested_at"),
                        F.timestamp_micros("covered_us").alias("covered_at"),
                        F.floor((F.col("covered_us") - F.col("requested_us")) / 1_000_000).alias("wait_seconds"))
