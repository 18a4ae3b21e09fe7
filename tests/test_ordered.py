"""Skew-safe ordered scans, as-of lookups, key-change chains and serial ids, each checked
against a brute-force computation in plain Python."""

from __future__ import annotations

import random

import pytest
from tests.envelopes import event, frame, image
from tidemark.operators import rules, timeline
from tidemark.operators.asof import as_of
from tidemark.operators.ordered import last_known, previous_in_key


def _made_up_timeline(n=3000, keys=5, seed=7):
    """Rows with one hot key (0), NULL keys and NULL values (made-up data)."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = 0 if rnd.random() < 0.5 else rnd.choice([1, 2, 3, 4, None])
        value = rnd.choice([None, 1, 2, 3])
        rows.append((key, rnd.randrange(0, 50_000), seq, value))
    return rows


@pytest.mark.parametrize("max_rows", [10, 2_000_000])
def test_previous_in_key_matches_brute_force(spark, max_rows):
    rows = _made_up_timeline()
    df = spark.createDataFrame(rows, "k int, ts long, seq long, v int")
    got = previous_in_key(df, ["k"], ["ts", "seq"], "v", "ts", width_ms=1000, max_rows=max_rows)
    got = {(r["seq"]): (r["prev"], r["has_prev"]) for r in got.collect()}
    expected = {}
    by_key = {}
    for k, ts, seq, v in sorted(rows, key=lambda r: (r[1], r[2])):
        prev = by_key.get(k, "none")
        expected[seq] = (None, False) if prev == "none" else (prev, True)
        by_key[k] = v
    assert got == expected


@pytest.mark.parametrize("max_rows", [7, 2_000_000])
def test_last_known_matches_brute_force(spark, max_rows):
    rows = _made_up_timeline(seed=11)
    df = spark.createDataFrame(rows, "k int, ts long, seq long, v int")
    got = {r["seq"]: r["known"] for r in
           last_known(df, ["k"], ["ts", "seq"], "v", "ts", width_ms=700, max_rows=max_rows).collect()}
    expected, last = {}, {}
    for k, ts, seq, v in sorted(rows, key=lambda r: (r[1], r[2])):
        if v is not None:
            last[k] = v
        expected[seq] = last.get(k)
    assert got == expected


def test_as_of_takes_the_version_current_at_the_time(spark):
    dims = spark.createDataFrame(
        [(1, "a", "INSERT", 100, 1), (1, "b", "UPDATE", 200, 2), (1, "c", "UPDATE", 200, 3),
         (1, None, "DELETE", 300, 4), (2, "x", "INSERT", 150, 5)],
        "id int, name string, operation string, timestamp long, seq long")
    probes = spark.createDataFrame(
        [(10, 1, 50), (11, 1, 100), (12, 1, 199), (13, 1, 200), (14, 1, 350), (15, 2, 10_000_000),
         (16, None, 200), (17, 3, 200)], "pid int, key int, t long")
    got = {r["pid"]: r["name"] for r in as_of(probes, "key", "t", dims, {"name": "name"}).collect()}
    assert got == {10: None, 11: "a", 12: "a", 13: "c", 14: None, 15: "x", 16: None, 17: None}


def test_key_change_chains(spark):
    def u(i):
        return image("users", i, f"{i}@x.test", "n")
    log = frame(spark, [
        event(1, 10, "users", "UPDATE", u(1), u(2)), event(2, 20, "users", "UPDATE", u(2), u(3)),
        event(3, 30, "users", "UPDATE", u(5), u(6)), event(4, 40, "users", "UPDATE", u(6), u(5)),
        event(5, 50, "users", "UPDATE", u(7), u(8)), event(6, 60, "users", "UPDATE", u(7), u(9)),
        event(7, 70, "orders", "UPDATE", image("orders", 1), image("orders", 4)),
        event(8, 80, "users", "UPDATE", u(10), u(10)),
    ])
    got = {(r["table_name"], r["old_id"]): (r["final_id"], r["hops"])
           for r in timeline.resolve_id_changes(spark, log).collect()}
    assert got == {("users", 1): (3, 2), ("users", 2): (3, 1), ("users", 5): (None, 1),
                   ("users", 6): (None, 1), ("users", 7): (9, 1), ("orders", 1): (4, 1)}


def test_assign_ids_are_consecutive_in_order(spark):
    rnd = random.Random(3)
    ids = rnd.sample(range(10**9), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "line_id long")
    got = {r["line_id"]: r["new_id"] for r in rules.assign_ids(df, "line_id", 100).collect()}
    assert got == {line: 101 + rank for rank, line in enumerate(sorted(ids))}


def test_price_change_log_skips_stock_only_changes(spark):
    def p(price, stock):
        return image("products", 3, "w", "c", "b", price, stock)
    log = frame(spark, [event(1, 10, "products", "INSERT", after=p("1.00", 5)),
                        event(2, 20, "products", "UPDATE", p("1.00", 5), p("1.00", 4)),
                        event(3, 30, "products", "UPDATE", p("1.00", 4), p("", 4)),
                        event(4, 40, "products", "UPDATE", p("", 4), p("2.00", 4))])
    from tidemark.operators.bronze import products_history
    rows = [(r["seq"], r["old_price"], r["new_price"])
            for r in timeline.price_change_log(products_history(log)).orderBy("seq").collect()]
    from decimal import Decimal as D
    assert rows == [(3, D("1.00"), None), (4, None, D("2.00"))]


def _walk(edges):
    """Brute force: follow each old key's edges; stop at a key without an edge or before
    revisiting a key."""
    out = {}
    for start in edges:
        seen, cur, hops = {start}, edges[start], 1
        while True:
            nxt = edges.get(cur)
            if nxt is None:
                out[start] = (cur, hops)
                break
            if nxt in seen or nxt == cur:
                out[start] = (None, hops)
                break
            seen.add(cur)
            cur, hops = nxt, hops + 1
    return out


def test_key_change_chains_on_random_graphs(spark):
    rnd = random.Random(21)
    edges = {}
    for old in rnd.sample(range(1, 120), 90):
        new = rnd.randrange(1, 160)
        if new != old:
            edges[old] = new
    log = frame(spark, [event(i, 10 * i, "orders", "UPDATE", image("orders", a), image("orders", b))
                        for i, (a, b) in enumerate(edges.items())])
    got = {r["old_id"]: (r["final_id"], r["hops"]) for r in timeline.resolve_id_changes(spark, log).collect()}
    assert got == _walk(edges)
