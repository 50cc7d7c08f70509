"""Page ingest checked against a direct per-page computation in plain Python."""

import json
import os
import re

import pytest

from epiledger.operators import ingest as I
from epiledger.sources.tables import read_table

DIRS = ["sf0.01", "odd"]


def _first_script(html):
    """The body of the first script with id getAreaStat, skipping comments (plain scan)."""
    pos = 0
    while True:
        m = re.compile(r"<!--|<script\b([^>]*)>", re.I).search(html, pos)
        if not m:
            return None
        if m.group(0) == "<!--":
            end = html.find("-->", m.end())
            if end < 0:
                return None
            pos = end + 3
            continue
        close = re.compile(r"</script", re.I).search(html, m.end())
        body_end = close.start() if close else len(html)
        if re.search(r"""(?:^|\s)id\s*=\s*["']?getAreaStat["']?(?:\s|$)""", m.group(1)):
            return html[m.end():body_end]
        pos = body_end


def _array(script):
    for line in re.split("\n|\r|\u0085|\u2028|\u2029", script):
        m = re.search(r"\[.*\]", line)
        if m:
            return m.group(0)
    return ""


@pytest.mark.parametrize("name", DIRS)
def test_scripts_arrays_and_provinces(spark, data_root, name):
    pages = read_table(spark, os.path.join(data_root, name), "feed_pages")
    want_scripts, want_arrays, want_provinces = {}, {}, set()
    for r in pages.collect():
        script = _first_script(r["html"])
        if script is None:
            continue
        want_scripts[r["page_id"]] = script
        want_arrays[r["page_id"]] = _array(script)
        try:
            items = json.loads(want_arrays[r["page_id"]])
        except ValueError:
            continue
        for pos, item in enumerate(items if isinstance(items, list) else []):
            if isinstance(item, dict):
                want_provinces.add((r["page_id"], pos, item.get("locationId"), item.get("confirmedCount")))
    got_scripts = {r["page_id"]: r["script"] for r in I.script_blocks(pages).collect()}
    assert got_scripts == want_scripts
    got_arrays = {r["page_id"]: r["json"] for r in I.extract_embedded_json(I.script_blocks(pages)).collect()}
    assert got_arrays == want_arrays
    got = {(r["page_id"], r["pos"], r["locationId"], r["confirmedCount"])
           for r in I.explode_provinces(pages).collect()}
    assert got == want_provinces


def test_cities_follow_their_province(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.01"), "feed_pages")
    provinces = I.explode_provinces(pages)
    want = set()
    for r in provinces.collect():
        for cpos, city in enumerate(json.loads(r["cities"]) if r["cities"] else []):
            if isinstance(city, dict):
                want.add((r["page_id"], r["pos"], cpos, r["locationId"], city.get("cityName")))
    got = {(r["page_id"], r["ppos"], r["cpos"], r["pid"], r["cityName"])
           for r in I.explode_cities(provinces).collect()}
    assert got == want and len(got) > 0
