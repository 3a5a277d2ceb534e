"""Hand-worked cases of retention, common buyers, revenue changes, restatements, forecasts and region names."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from ordertide.operators import buying
from ordertide.operators.buying import bought_together, customer_retention
from ordertide.operators.changes import revenue_change_drivers, revenue_restatements
from ordertide.operators.forecast import order_forecast
from ordertide.operators.regions import correct_regions, region_corrections
from ordertide.schemas import ORDER_SCHEMA


@pytest.fixture(scope="module")
def orders(spark):
    def build(*rows):
        """Rows of (order, customer, product, total, region, event date, landed)."""
        return spark.createDataFrame(
            [(o, c, p, p, 1, float(total), float(total), region, None, day, landed)
             for o, c, p, total, region, day, landed in rows], ORDER_SCHEMA)
    return build


def test_retention_lists_months_without_buyers(orders):
    silver = orders(("1", "a", "p", 10, "Europe", date(2024, 1, 5), None), ("2", "a", "p", 5, "Europe", date(2024, 3, 5), None),
                    ("3", "b", "p", 7, "Europe", date(2024, 1, 9), None), ("4", "c", "p", 1, "Europe", None, None))
    rows = customer_retention(silver).orderBy("month_number").collect()
    assert [tuple(r) for r in rows] == [(date(2024, 1, 1), 0, 2, 2, 100.0, 17.0), (date(2024, 1, 1), 1, 2, 0, 0.0, 0.0),
                                        (date(2024, 1, 1), 2, 2, 1, 50.0, 5.0)]


def test_slices_of_a_large_basket_change_no_pair(orders, monkeypatch):
    rows = [(f"{c}{p}", f"c{c}", f"p{p:02d}", 1, "Europe", None, None) for c in range(6) for p in range(12) if c < 2 or p % (c + 1) == 0]
    silver = orders(*rows, *rows, ("u", "UNKNOWN", "p01", 1, "Europe", None, None))
    want = sorted(bought_together(silver, min_shared=2).collect())
    monkeypatch.setattr(buying, "BASKET_SLICE", 2)
    assert sorted(bought_together(silver, min_shared=2).collect()) == want
    buyers = {}
    for _, c, p, *_ in rows:
        buyers.setdefault(p, set()).add(c)
    for r in want:
        a, b = buyers[r["product_id"]], buyers[r["partner_id"]]
        assert (r["shared_customers"], r["similarity"]) == (len(a & b), len(a & b) / len(a | b))


def test_pairs_of_large_baskets_are_counted_in_full(orders, monkeypatch):
    monkeypatch.setattr(buying, "BASKET_SLICE", 4)
    bought = {f"c{c:02d}": {f"p{p}" for p in range(12) if (c < 4 and (p + c) % 4) or (c >= 4 and p % 9 == c % 9) or (c >= 4 and p == (c * 5) % 12)}
              for c in range(40)}
    silver = orders(*[(f"{c}{p}", c, p, 1, "Europe", None, None) for c, basket in bought.items() for p in basket])
    buyers = {p: {c for c in bought if p in bought[c]} for p in {p for basket in bought.values() for p in basket}}
    for least in (3,):
        want = {(a, b, len(buyers[a] & buyers[b])) for a in buyers for b in buyers if a != b and len(buyers[a] & buyers[b]) >= least}
        got = bought_together(silver, n=20, min_shared=least).collect()
        assert {(r["product_id"], r["partner_id"], r["shared_customers"]) for r in got} == want and len(got) == len(want)


def test_one_large_basket_is_not_paired_as_a_whole(orders, monkeypatch):
    monkeypatch.setattr(buying, "BASKET_SLICE", 4)
    made, pairs = [], buying._pairs
    monkeypatch.setattr(buying, "_pairs", lambda baskets: made.append(pairs(baskets).count()) or pairs(baskets))
    rows = [(f"{c}{p}", c, f"p{p}", 1, "Europe", None, None) for p in range(20) for c in ("reseller", f"c{p // 2}", f"d{p // 2}")]
    got = bought_together(orders(*rows), min_shared=3).collect()
    assert {(r["product_id"], r["partner_id"]) for r in got} == {(f"p{p}", f"p{p ^ 1}") for p in range(20)}
    assert sum(made) == 20


def test_drivers_need_the_month_before(orders):
    silver = orders(("1", "a", "p", 10, "Europe", date(2024, 1, 5), None), ("2", "a", "q", 4, "Europe", date(2024, 2, 5), None),
                    ("3", "a", "r", 4, "Europe", date(2024, 1, 5), None), ("4", "a", "r", 4, "Europe", date(2024, 2, 5), None),
                    ("5", "a", "p", 9, "Europe", date(2024, 4, 5), None))
    rows = revenue_change_drivers(silver).orderBy("driver_rank").collect()
    assert [tuple(r) for r in rows] == [("Europe", date(2024, 2, 1), 1, "p", 0.0, 10.0, -10.0, -6.0),
                                        ("Europe", date(2024, 2, 1), 2, "q", 4.0, 0.0, 4.0, -6.0)]


def test_late_correction_restates_both_regions(orders):
    day = date(2024, 5, 1)
    bronze = orders(("1", "a", "p", 10, "Europe", day, datetime(2024, 5, 1, 9)), ("1", "a", "p", 10, "Africa", day, datetime(2024, 5, 3, 9)),
                    ("2", "a", "p", 5, "Europe", day, datetime(2024, 5, 1, 23)), ("2", "a", "p", 5, "Europe", day, datetime(2024, 5, 1, 23)),
                    ("3", "a", "p", 2, "Europe", day, datetime(2024, 5, 2, 0)))
    rows = {r["region"]: tuple(r)[2:] for r in revenue_restatements(bronze).collect()}
    assert rows == {"Europe": (15.0, 2, 7.0, 2, 100 * 15 / 7, True), "Africa": (0.0, 0, 10.0, 1, 0.0, True)}


def test_forecast_ignores_later_orders(orders):
    start = date(2024, 6, 3)
    past = [(str(i), "a", "p", 1, "Europe", start - timedelta(days=i % 84 + 1), None) for i in range(840)]
    later = [(f"x{i}", "a", "p", 1, "Europe", start + timedelta(days=i), None) for i in range(50)]
    forecast = order_forecast(orders(*past), start).collect()
    assert len(forecast) == 28 and all(r["forecast_orders"] == pytest.approx(10) for r in forecast)
    assert sorted(order_forecast(orders(*past, *later), start).collect()) == sorted(forecast)


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    from ordertide.plans.analysis import order_forecast as forecast_job
    from ordertide.plans.orders import silver_orders
    counts = {(r["region"], r["event_date"]): r["count"]
              for r in silver_orders(spark, sf001).groupBy("region", "event_date").count().collect()}
    model = repeat = 0.0
    for r in forecast_job(spark, sf001).collect():
        actual = counts.get((r["region"], r["event_date"]), 0)
        back = (r["event_date"] - date(2024, 11, 1)).days // 7 + 1
        model += abs(r["forecast_orders"] - actual)
        repeat += abs(counts.get((r["region"], r["event_date"] - timedelta(weeks=back)), 0) - actual)
    assert model <= 0.9 * repeat


def test_region_names(orders):
    given = {"Europe": "Europe", " EUROPE ": "Europe", "Eurpoe": "Europe", "Asia-Pacific": "Asia Pacific", "asia \t pacific": "Asia Pacific",
             "N. America": "North America", "N America": "Unknown Region", "latam": "Latin America", "latan": "Unknown Region",
             "Afrca": "Africa", "Afrcaa": "Unknown Region", "": "Unknown Region", "Unknown Region": "Unknown Region"}
    silver = orders(*[(str(i), "a", "p", 1, region, None, None) for i, region in enumerate(given)])
    fixed = correct_regions(silver)
    assert {r["given_region"]: r["region"] for r in fixed.collect()} == given
    again = correct_regions(fixed.drop("given_region"))
    assert again.where("region <> given_region").count() == 0
    assert region_corrections(fixed).count() == sum(a != b for a, b in given.items())
