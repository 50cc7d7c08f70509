"""Dashboard reads over the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.operators.ranking import rank_rows
from epiledger.schemas import COUNTERS


def headline_view(summary: DataFrame, day: str) -> DataFrame:
    """One day's national totals; no rows (not an error) when the day is absent."""
    return summary.where(F.col("datetime") == day).select("datetime", *COUNTERS)


def map_view(snapshot: DataFrame, day: str) -> DataFrame:
    """Cumulative confirmed cases per province for one day, as (name, value)."""
    return snapshot.where(F.col("datetime") == day).select(
        F.col("provinceShortName").alias("name"), F.col("confirmedCount").alias("value"))


def trend_view(trend: DataFrame) -> DataFrame:
    """The national trend with the dashboard's series labels, by date.

    Labels: 新增确诊 new confirmed, 累计确诊 cumulative confirmed, 疑似病例
    suspected, 累计治愈 cumulative cured, 累计死亡 cumulative deaths.
    """
    return trend.select(
        "dateId",
        F.col("confirmedIncr").alias("新增确诊"), F.col("confirmedCount").alias("累计确诊"),
        F.col("suspectedCount").alias("疑似病例"), F.col("curedCount").alias("累计治愈"),
        F.col("deadCount").alias("累计死亡")).orderBy("dateId")


def supply_view(balance: DataFrame) -> DataFrame:
    """Item balances with the dashboard's labels.

    Labels: 采购 purchased, 下拨 allocated, 捐赠 donated, 消耗 consumed,
    需求 demanded, 库存 stock.
    """
    return balance.select(
        "name", F.col("cg").alias("采购"), F.col("xb").alias("下拨"), F.col("jz").alias("捐赠"),
        F.col("xh").alias("消耗"), F.col("xq").alias("需求"), F.col("kc").alias("库存"))


def imported_ranking(imported: DataFrame) -> DataFrame:
    """Every (date, province) imported total ranked 1..n, largest first."""
    ranked = rank_rows(imported, [F.col("confirmedCount").desc(), F.col("datetime").asc(),
                                  F.col("provinceShortName").asc(), F.col("pid").asc()])
    return ranked.select(F.col("rank").cast("int"), "datetime", "provinceShortName", "pid", "confirmedCount")


def top_imported(imported: DataFrame, day: str, k: int = 10) -> DataFrame:
    """One day's top ``k`` provinces by imported cases, as (rank, name, value).

    The limit is the feature: Spark plans it as a top-k per task followed by
    a merge of at most ``k`` rows per task, so no task sorts the whole day.
    """
    order = [F.col("confirmedCount").desc(), F.col("provinceShortName").asc(), F.col("pid").asc()]
    top = imported.where(F.col("datetime") == day).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", F.col("provinceShortName").alias("name"),
                         F.col("confirmedCount").alias("value"))
