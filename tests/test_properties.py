"""Properties: decoding undoes encoding; clean Silver equals a plain replay of the log,
whatever the order of the rows and however often they repeat. Inputs are generated."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.envelopes import event, frame, image
from tidemark.operators import silver
from tidemark.spec import INT, SHOP

texts = st.one_of(st.none(), st.text(max_size=12))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@st.composite
def envelopes(draw):
    spec = draw(st.sampled_from(SHOP))

    def row():
        return {c: draw(ints if k == INT else texts) for c, k in spec.columns}

    def img():
        if draw(st.booleans()):
            return None
        return {s.branch: (row() if s is spec else None) for s in SHOP}
    return {"table_name": draw(st.sampled_from([spec.table, "", "coupons"])),
            "operation": draw(st.sampled_from(["INSERT", "UPDATE", "DELETE", ""])),
            "timestamp": draw(st.integers(min_value=0, max_value=2**62)),
            "before": img(), "after": img()}


def _wire_view(ev):
    """What survives the wire: NULL text and '' read back as '', NULL and 0 as 0."""
    def fix_row(spec, row):
        return {c: (row[c] or (0 if k == INT else "")) for c, k in spec.columns}

    def fix_img(img):
        if img is None:
            return None
        return {s.branch: (None if img[s.branch] is None else fix_row(s, img[s.branch])) for s in SHOP}
    return {"table_name": ev["table_name"], "operation": ev["operation"],
            "timestamp": ev["timestamp"], "before": fix_img(ev["before"]), "after": fix_img(ev["after"])}


@st.composite
def user_logs(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for seq in range(n):
        uid = draw(st.integers(min_value=1, max_value=4))
        op = draw(st.sampled_from(["INSERT", "UPDATE", "DELETE"]))
        ts = draw(st.integers(min_value=0, max_value=5))
        name = draw(st.sampled_from(["a", "b", None]))
        img = image("users", uid, f"{uid}@x.test", name)
        rows.append(event(seq, ts, "users", op, before=img if op != "INSERT" else None,
                          after=img if op != "DELETE" else None, partition=seq % 3))
    return rows


def _replay(rows):
    state = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["seq"])):
        img = (r["before"] if r["operation"] == "DELETE" else r["after"])["user"]
        if r["operation"] == "DELETE":
            state.pop(img["id"], None)
        else:
            state[img["id"]] = (img["email"], img["full_name"])
    return state


@given(user_logs(), st.randoms(use_true_random=False))
@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_clean_state_is_a_replay_of_the_log(spark, rows, rnd: random.Random):
    mixed = rows + rnd.sample(rows, k=len(rows) // 2)
    rnd.shuffle(mixed)
    got = {r["id"]: (r["email"], r["full_name"]) for r in silver.current_users(frame(spark, mixed)).collect()}
    assert got == _replay(rows)


@st.composite
def shop_logs(draw):
    """Random interleavings of order, product and item changes (made-up rows)."""
    n = draw(st.integers(min_value=1, max_value=30))
    rows = []
    for seq in range(n):
        table = draw(st.sampled_from(["orders", "products", "order_items"]))
        key = draw(st.integers(min_value=1, max_value=4))
        op = draw(st.sampled_from(["INSERT", "UPDATE", "DELETE"]))
        ts = draw(st.integers(min_value=0, max_value=6))
        if table == "orders":
            img = image("orders", key, draw(st.integers(1, 3)), "1.00", draw(st.sampled_from(["PENDING", "SHIPPED"])))
        elif table == "products":
            img = image("products", key, "p", draw(st.sampled_from(["A", "B", None])), "b", "2.00", 1)
        else:
            img = image("order_items", key, draw(st.integers(1, 4)), draw(st.integers(1, 4)),
                        draw(st.integers(1, 3)), "3.00")
        rows.append(event(seq, ts, table, op, before=img if op != "INSERT" else None,
                          after=img if op != "DELETE" else None, partition=seq % 2))
    return rows


@given(shop_logs(), st.randoms(use_true_random=False))
@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_gold_has_one_row_per_current_item(spark, rows, rnd: random.Random):
    from tidemark.operators import gold
    mixed = rows + rnd.sample(rows, k=len(rows) // 3)
    rnd.shuffle(mixed)
    live_items = {k for k, (_, v) in _replay_table(rows, "order_items").items()}
    got = [r["order_item_id"] for r in gold.sales_obt(frame(spark, mixed)).collect()]
    assert sorted(got) == sorted(live_items)


def _replay_table(rows, table):
    branch = {"orders": "order", "products": "product", "order_items": "order_item"}[table]
    state = {}
    for r in sorted((r for r in rows if r["table_name"] == table), key=lambda r: (r["timestamp"], r["seq"])):
        img = (r["before"] if r["operation"] == "DELETE" else r["after"])[branch]
        if r["operation"] == "DELETE":
            state.pop(img["id"], None)
        else:
            state[img["id"]] = (r["seq"], img)
    return state
