"""Every job with reference SQL returns the same rows as DuckDB, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ordertide.operators.sql import reference_queries
from ordertide.plans import analysis, enrichment, messages, orders, quality, training, upkeep
from tests.conftest import assert_same_rows

JOB_MODULES = [orders, analysis, enrichment, quality, upkeep, messages, training]

# Jobs whose rows come back in a defined order.
ORDERED = {"region_day_revenue", "revenue_trend", "daily_revenue_listing", "label_distribution"}


def _job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(n for n in reference_queries() if _job(n) is not None)


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    return _duck(tables_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, tables_dir, duck, name):
    result = _job(name)(spark, tables_dir)
    want = duck.sql(reference_queries()[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in want.columns]
    assert_same_rows(result.collect(), want.fetchall(), ordered=name in ORDERED)
