"""Change capture on hand-made replication messages (all rows are made up)."""

from __future__ import annotations

import pytest

from tidemark.operators import capture, rules
from tidemark.sources.tables import SCHEMAS

USERS = ["id", "email", "full_name", "created_at", "updated_at"]


def feed(spark, rows):
    full = [dict(seq=r[0], captured_at=1000 + r[0], kind=r[1], relation_id=r[2],
                 table_name=r[3] if len(r) > 3 else None, columns=r[4] if len(r) > 4 else None,
                 old=r[5] if len(r) > 5 else None, new=r[6] if len(r) > 6 else None) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["change_feed"])


@pytest.fixture(scope="module")
def messages(spark):
    return feed(spark, [
        (1, "INSERT", 10, None, None, None, ["1", "a@x.test", "Ana", "", ""]),        # no metadata yet
        (2, "RELATION", 10, "users", USERS),
        (3, "BEGIN", None),
        (4, "INSERT", 10, None, None, None, ["2", "b@x.test", None, "", ""]),
        (5, "UPDATE", 10, None, None, ["2", "b@x.test", None, "", ""], ["abc", "b@x.test", "Bo", "", ""]),
        (6, "RELATION", 10, "users", ["email", "id", "full_name", "created_at", "updated_at", "nick"]),
        (7, "INSERT", 10, None, None, None, ["c@x.test", "3", "Cy", "", "", "cc"]),
        (8, "INSERT", 10, None, None, None, ["c@x.test", "3"]),                       # one value short
        (9, "RELATION", 11, "coupons", ["id", "code"]),
        (10, "INSERT", 11, None, None, None, ["1", "X"]),
        (11, "RELATION", 12, "odd", ["id", "id"]),
        (12, "DELETE", 12, None, None, ["1", "1"], None),
        (13, "TRUNCATE", None),
        (14, "DELETE", 10, None, None, ["c@x.test", "3", "Cy", "", "", "cc"], None),
        (15, "COMMIT", None),
    ])


def test_rejects_give_the_first_reason(messages):
    got = {r["seq"]: r["reason"] for r in capture.capture_rejects(messages).collect()}
    assert got == {1: "no_metadata", 8: "length_mismatch", 12: "duplicate_columns"}


def test_tuples_map_by_the_names_in_force(messages):
    env = {r["seq"]: r for r in capture.capture_changes(messages).collect()}
    assert sorted(env) == [4, 5, 7, 10, 14]
    assert env[4]["after"]["user"]["full_name"] == ""          # NULL text is sent as ''
    assert env[5]["after"]["user"]["id"] == 0                  # 'abc' is not an integer
    assert env[5]["before"]["user"]["id"] == 2
    assert env[7]["after"]["user"]["id"] == 3 and env[7]["after"]["user"]["email"] == "c@x.test"
    assert env[10]["after"] is None and env[10]["key"] == "unknown:0"
    assert env[14]["operation"] == "DELETE" and env[14]["after"] is None
    assert env[14]["key"] == "users:3"


def test_metadata_versions_and_schema_changes(messages):
    versions = {(r["relation_id"], r["valid_from_seq"]): r["valid_to_seq"]
                for r in capture.relation_versions(messages).collect()}
    assert versions == {(10, 2): 6, (10, 6): None, (11, 9): None, (12, 11): None}
    change = capture.schema_changes(messages).collect()
    assert [(r["seq"], r["added"], r["removed"], r["order_changed"]) for r in change] == \
        [(6, ["nick"], [], True)]


def test_slot_backlog_groups_unknown_relations(messages):
    got = {r["table_name"]: r["changes"] for r in capture.slot_backlog(messages).collect()}
    assert got == {None: 1, "users": 5, "coupons": 1, "odd": 1}


def test_trigger_stamps_updates_only(messages, spark):
    from pyspark.sql import functions as F
    env = capture.capture_changes(messages)
    got = capture.touch_updated_at(env, F.lit("2026-03-29 00:00:00").cast("timestamp_ntz")).collect()
    assert [(r["seq"], r["id"]) for r in got] == [(5, 0)]


def test_stock_has_no_floor(spark):
    products = spark.createDataFrame([(1, 1), (2, None), (3, 5)], "id long, stock_quantity int")
    lines = spark.createDataFrame([(1, 1), (1, 1), (2, 4)], "product_id long, quantity int")
    got = {r["id"]: r["stock_quantity"] for r in rules.decrement_stock(products, lines).collect()}
    assert got == {1: -1, 2: None, 3: 5}


def test_empty_input_gives_empty_tables_with_schemas(spark):
    empty = spark.createDataFrame([], SCHEMAS["change_feed"])
    assert capture.capture_changes(empty).count() == 0
    assert "after" in capture.capture_changes(empty).columns


def test_metadata_lookup_without_broadcast_gives_the_same_envelopes(messages, monkeypatch):
    expected = sorted(capture.capture_changes(messages).collect())
    monkeypatch.setattr(capture, "MAX_BROADCAST_VERSIONS", 0)
    assert sorted(capture.capture_changes(messages).collect()) == expected
    assert {r["seq"] for r in capture.capture_rejects(messages).collect()} == {1, 8, 12}


def test_trigger_stamps_the_envelope_of_updates_only(messages):
    from pyspark.sql import functions as F
    env = capture.capture_changes(messages)
    stamped = capture.stamp_updated_at(env, F.lit("2026-03-29 00:00:00").cast("timestamp_ntz"))
    got = {r["seq"]: r["after"]["user"]["updated_at"] for r in stamped.where("after.user IS NOT NULL").collect()}
    assert got[5] == "2026-03-29 00:00:00.000"
    assert got[4] == "" and got[7] == ""
