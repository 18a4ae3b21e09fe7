"""Forecasts, stock ledgers, baskets and exports on hand-worked rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import as_bag
from tests.envelopes import event, frame, image
from tidemark.operators import baskets, gold, net_changes, silver, stock
from tidemark.plans import jobs
from tidemark.sources.tables import read_envelopes
from tidemark.spec import SHOP

DAILY = "product_id int, day date, units bigint"
START = dt.date(2026, 3, 22)


def days(product, units):
    """Sales of one product on successive days that end the day before START."""
    return [(product, START - dt.timedelta(days=len(units) - i), n) for i, n in enumerate(units) if n]


def test_forecast_follows_a_weekly_rhythm(spark):
    daily = spark.createDataFrame(days(1, [0, 0, 0, 0, 0, 7, 14] * 3) + days(2, [3, 3, 3, 3, 3, 3, 3] * 3), DAILY)
    got = {(r["product_id"], r["day"].day): r["forecast"] for r in stock.forecast_week(daily, START).collect()}
    assert [round(got[1, d], 6) for d in range(22, 29)] == [0, 0, 0, 0, 0, 7, 14]
    assert all(got[2, d] == pytest.approx(3) for d in range(22, 29))


def test_forecast_of_a_new_shop_is_the_mean(spark):
    daily = spark.createDataFrame(days(1, [2, 4]), DAILY)
    assert {r["forecast"] for r in stock.forecast_week(daily, START).collect()} == {3.0}
    assert stock.forecast_week(daily.where("false"), START).collect() == []


def test_forecast_beats_simple_ones_or_comes_near(spark, sf001):
    daily = stock.daily_units(gold.sales_obt(read_envelopes(spark, sf001)))
    sales = {(r["product_id"], r["day"]): r["units"] for r in daily.collect()}
    rows = jobs.forecast_demand(spark, sf001).collect()
    start = min(r["day"] for r in rows)
    first = min(day for _, day in sales)
    assert max(day for _, day in sales) - start == dt.timedelta(days=7)
    before = {}
    for (product, day), units in sales.items():
        if day < start:
            before[product] = before.get(product, 0) + units
    assert len(rows) == 7 * len([p for p in before if p is not None])

    def error(guess):
        return sum((guess(r) - sales.get((r["product_id"], r["day"]), 0)) ** 2 for r in rows)
    mean = error(lambda r: before[r["product_id"]] / (start - first).days)
    week_ago = error(lambda r: sales.get((r["product_id"], r["day"] - dt.timedelta(days=7)), 0))
    assert error(lambda r: r["forecast"]) <= 1.25 * min(mean, week_ago)


def test_ledger_counts_resent_and_deleted_items_once(spark):
    def product(stock_quantity):
        return image("products", 7, "lamp", "home", "acme", "5.00", stock_quantity)
    item = image("order_items", 1, 1, 7, 4, "5.00")
    events = frame(spark, [
        event(1, 10, "products", "UPDATE", product(20), product(16)),
        event(2, 11, "order_items", "INSERT", None, item),
        event(3, 12, "order_items", "INSERT", None, item),
        event(4, 13, "order_items", "DELETE", item, None),
        event(5, 14, "products", "UPDATE", product(11), product(10)),
    ])
    assert [tuple(r) for r in stock.stock_ledger(events).select(
        "opening_stock", "units_sold", "closing_stock", "unexplained").collect()] == [(20, 4, 10, 6)]


def test_pairs_of_products_and_their_lift(spark):
    items = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (2, 6), (2, 5), (3, 6), (4, 8), (0, 5), (5, None)],
                                  "order_id int, product_id int")
    assert [tuple(r) for r in baskets.bought_together(items).collect()] == [(5, 6, 2, 2, 3, 2 * 4 / 6)]


def test_loading_net_changes_gives_the_later_state_also_twice(spark, odd):
    events = read_envelopes(spark, odd).checkpoint()
    old_ms, new_ms = jobs.EXPORT_FROM_MS, jobs.DEFAULT_AS_OF_MS
    changes = net_changes.net_changes(events, old_ms, new_ms).checkpoint()
    for s in SHOP:
        old, new = (silver.current_state(events.where(f"timestamp <= {ms}"), s).select("id", *s.current)
                    for ms in (old_ms, new_ms))
        once = net_changes.load_changes(old, changes, s.table)
        assert as_bag(once.collect()) == as_bag(new.collect())
        assert as_bag(net_changes.load_changes(once, changes, s.table).collect()) == as_bag(new.collect())
    assert net_changes.net_changes(events, new_ms, new_ms).isEmpty()
