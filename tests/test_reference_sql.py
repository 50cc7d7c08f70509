"""Each job equals its DuckDB reference statement on the sf0.01 tables and on the dirty copy."""

import os

import pytest

from epiledger.plans import cases, dashboard, ingest, supplies
from oracle import assert_same, duckdb_over

HELPERS = {"CASE_PARSE_SQL", "HISTORY_POINTS_SQL", "SUPPLY_PARSE_SQL", "PAGE_ARRAYS_SQL"}
PAIRS = [(module, name[:-4].lower())
         for module in (cases, supplies, dashboard, ingest)
         for name in dir(module)
         if name.endswith("_SQL") and not name.startswith("_") and name not in HELPERS
         and hasattr(module, name[:-4].lower())]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, module, name):
    base = os.path.join(data_root, folder)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, base), duckdb_over(base), sql)
