"""A hand-worked change log through every layer, in both modes.

The log covers ties on capture time, deletes, a key whose first change is an UPDATE,
items whose order and product never arrive and a change of an unknown table.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tests.envelopes import event, frame, image
from tidemark.operators import gold


def golden_log():
    u1, u2 = image("users", 1, "a@x.test", "Ana"), image("users", 2, "b@x.test", None)
    p1 = image("products", 1, "Lamp", "Furniture", "Acme", "10.00", 5)
    p2 = image("products", 2, "Cable", "Accessories", "Bolt", "2.50", 9)
    p1b = image("products", 1, "Desk Lamp", "Furniture", "Acme", "12.00", 3)
    o1 = image("orders", 1, 1, "22.50", "PENDING")
    o1b = image("orders", 1, 1, "22.50", "PROCESSING")
    o1c = image("orders", 1, 1, "22.50", "SHIPPED")
    o2 = image("orders", 2, 2, "12.00", "PENDING")
    i1, i2 = image("order_items", 1, 1, 1, 2, "10.00"), image("order_items", 2, 1, 2, 1, "2.50")
    i3, i4 = image("order_items", 3, 9, 7, 1, "4.00"), image("order_items", 4, 2, 1, 1, "12.00")
    return [
        event(1, 1000, "users", "INSERT", after=u1),
        event(2, 1000, "users", "INSERT", after=u2),
        event(3, 1000, "products", "INSERT", after=p1),
        event(4, 2000, "products", "UPDATE", before=p2, after=p2),
        event(5, 2000, "orders", "INSERT", after=o1),
        event(6, 2000, "order_items", "INSERT", after=i1),
        event(7, 2000, "order_items", "INSERT", after=i2),
        event(8, 3000, "orders", "UPDATE", before=o1, after=o1b),
        event(9, 3000, "orders", "UPDATE", before=o1b, after=o1c),
        event(10, 3000, "products", "UPDATE", before=p1, after=p1b),
        event(11, 4000, "order_items", "INSERT", after=i3),
        event(12, 5000, "orders", "INSERT", after=o2),
        event(13, 5000, "order_items", "INSERT", after=i4),
        event(14, 6000, "order_items", "DELETE", before=i4),
        event(15, 6000, "orders", "DELETE", before=o2),
        event(16, 7000, "coupons", "INSERT"),
    ]


@pytest.fixture(scope="module")
def log(spark):
    return frame(spark, golden_log())


def test_clean_gold(log):
    rows = sorted(tuple(r) for r in gold.sales_obt(log).collect())
    assert rows == [
        (1, 1, 1, "Ana", 1, "Desk Lamp", "Furniture", "Acme", 2, D("10.00"), D("22.50"), "SHIPPED", 2000),
        (2, 1, 1, "Ana", 2, "Cable", "Accessories", "Bolt", 1, D("2.50"), D("22.50"), "SHIPPED", 2000),
        (3, 9, None, None, 7, None, None, None, 1, D("4.00"), None, None, 4000),
    ]


def test_compat_gold(log):
    rows = sorted(tuple(r) for r in gold.sales_obt_compat(log).collect())
    assert rows == [
        (0, 0, 0, "", 0, "", "", "", 0, "", "", "", 6000),
        (1, 1, 1, "Ana", 1, "Desk Lamp", "Furniture", "Acme", 2, "10.00", "22.50", "SHIPPED", 2000),
        (2, 1, 1, "Ana", 2, "Cable", "Accessories", "Bolt", 1, "2.50", "22.50", "SHIPPED", 2000),
        (3, 9, 0, "", 7, "", "", "", 1, "4.00", "", "", 4000),
        (4, 2, 2, "", 1, "Desk Lamp", "Furniture", "Acme", 1, "12.00", "12.00", "PENDING", 5000),
    ]


def test_shuffled_and_repeated_input_gives_the_same_state(spark):
    events = golden_log()
    mixed = frame(spark, list(reversed(events)) + events[:9])
    assert sorted(gold.sales_obt(mixed).collect()) == sorted(gold.sales_obt(frame(spark, events)).collect())


def test_delete_then_insert_keeps_the_row(spark):
    i = image("order_items", 5, 1, 1, 1, "1.00")
    log = frame(spark, [event(1, 1000, "order_items", "INSERT", after=i),
                        event(2, 2000, "order_items", "DELETE", before=i),
                        event(3, 3000, "order_items", "INSERT", after=i)])
    assert [r["order_item_id"] for r in gold.sales_obt(log).collect()] == [5]
    assert 5 in [r["order_item_id"] for r in gold.sales_obt_compat(log).collect()]


def test_key_change_retires_the_old_key_in_clean_mode_only(spark):
    old, new = image("users", 7, "x@y.test", "Old"), image("users", 8, "x@y.test", "New")
    log = frame(spark, [event(1, 1000, "users", "INSERT", after=old),
                        event(2, 2000, "users", "UPDATE", before=old, after=new)])
    from tidemark.operators import silver
    from tidemark.operators.bronze import COMPAT
    from tidemark.spec import BY_TABLE
    assert [r["id"] for r in silver.current_users(log).collect()] == [8]
    compat = silver.current_state(log, BY_TABLE["users"], COMPAT).collect()
    assert sorted(r["id"] for r in compat) == [7, 8]
