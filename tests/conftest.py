"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from ordertide.operators.silver import build_silver
from ordertide.schemas import ORDER_SCHEMA
from ordertide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("ordertide-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ordertide-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


# The hand-worked orders: t1 is earlier than t2; order times are midnight of the event date.
T1 = datetime(2024, 2, 1, 8, 0, 0)
T2 = datetime(2024, 2, 2, 8, 0, 0)


def _order(oid, cid, pid, name, qty, unit, total, region, day, ingested):
    d = date.fromisoformat(day)
    return (oid, cid, pid, name, qty, unit, total, region, datetime(d.year, d.month, d.day), d, ingested)


@pytest.fixture(scope="session")
def bronze(spark):
    rows = [
        _order("o1", "c1", "p1", "Widget", 2, 10.0, 20.0, "Europe", "2024-01-01", T1),
        _order("o1", "c1", "p1", "Widget", 3, 10.0, 30.0, "Europe", "2024-01-01", T2),
        _order("o2", "c1", "p2", None, 1, 30.0, 99.0, "Europe", "2024-01-01", T1),
        _order("o3", "c1", "p1", "Widget", None, 10.0, 50.0, "Europe", "2024-01-31", T1),
        _order(None, "c2", "p1", "Widget", 1, 10.0, 10.0, None, "2024-01-01", T1),
        _order(None, "c3", "p3", "Gadget", 4, 5.0, 20.0, None, "2024-01-01", T2),
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


@pytest.fixture(scope="session")
def silver(bronze):
    return build_silver(bronze).cache()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 2)))
        elif v is None:
            out.append((0, ""))
        elif isinstance(v, (date, datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, want: list, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), doubles compared with a tolerance."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert same_value(g, w), f"row {i}: {g} != {w}"
