"""Table rules on small made-up tables: defaults, unique values, lookups, totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidemark.operators import gold, rules


def test_defaults_fill_only_omitted_columns(spark):
    orders = spark.createDataFrame([(1, 5, D("1.00"), None)],
                                   "id int, user_id int, total_amount decimal(10,2), status string")
    now = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    got = rules.apply_defaults(orders, "orders", now).first()
    assert got["status"] is None                                  # an explicit NULL stays NULL
    assert got["created_at"] == dt.datetime(2026, 1, 1)
    products = spark.createDataFrame([(1, "n", D("2.00"))], "id int, name string, price decimal(10,2)")
    row = rules.apply_defaults(products, "products", now).first()
    assert row["stock_quantity"] == 0 and row["updated_at"] == dt.datetime(2026, 1, 1)


def test_unique_check_skips_nulls(spark):
    users = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")],
                                  "id int, email string")
    assert [tuple(r) for r in rules.check_unique(users, ["email"]).collect()] == [("a", 2)]


def test_lookup_broadcast_and_join_agree(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 99)], "fid int, key int")
    state = spark.createDataFrame([(10, "x"), (20, "y")], "id int, name string")
    small = sorted(tuple(r) for r in gold.lookup(facts, state, "key", {"name": "name"}).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = sorted(tuple(r) for r in gold.lookup(facts, state, "key", {"name": "name"}).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert small == large == [(1, 10, "x"), (2, 20, "y"), (3, None, None), (4, 99, None)]


def test_order_totals_count_lines_not_units(spark):
    items = spark.createDataFrame([(1, 7, 3, D("1.10")), (2, 7, 1, D("0.05")), (3, None, 1, D("1.00"))],
                                  "id long, order_id long, quantity int, unit_price decimal(10,2)")
    assert [tuple(r) for r in rules.order_totals(items).collect()] == [(7, D("3.35"), 2)]
