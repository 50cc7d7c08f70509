"""Builders of small inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from epiledger.schemas import FEED_PAGE_SCHEMA, HISTORY_FETCH_SCHEMA, MESSAGE_SCHEMA

T0 = dt.datetime(2021, 2, 1, 1, 0, 0)


def messages(spark, values, topic="t", partition=0, start=0, keys=None, times=None):
    """A topic dump holding ``values`` (str, bytes or None) at consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        key = (keys[i] if keys else 0).to_bytes(4, "big", signed=True)
        ts = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((topic, partition, start + i, ts, key, raw))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def page(spark, html, page_id=1, url="https://feed.example/p", fetched_ms=1612144800000):
    return spark.createDataFrame([(page_id, url, fetched_ms, html)], FEED_PAGE_SCHEMA)


def fetches(spark, rows):
    return spark.createDataFrame(rows, HISTORY_FETCH_SCHEMA)


def wrap_script(array_json: str, decoy: bool = True) -> str:
    decoy_html = '<script id="other">var a=[0]</script>' if decoy else ""
    return ("<!DOCTYPE html><html><head><title>feed</title>" + decoy_html
            + '<script id="getAreaStat">try { window.getAreaStat = ' + array_json
            + " }catch(e){}</script></head><body><p>x</body></html>")


def as_json(obj) -> str:
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
