"""State in buckets: what a batch rewrites, what a crash leaves, which version wins. All changes are made up."""

import random

import pytest

from tidemark.sources import state_store

ROWS = "id bigint, name string, operation string, timestamp bigint, seq bigint"


def merge(spark, path, rows, version, **more):
    return {r.id: r.name for r in state_store.merge_changes(
        spark, path, spark.createDataFrame(rows, ROWS), version, **more).collect()}


def test_a_batch_with_one_key_rewrites_one_bucket(spark, tmp_path):
    path = f"{tmp_path}/state"
    merge(spark, path, [(i, "a", "INSERT", 1, i) for i in range(200)] + [(None, "n", "INSERT", 1, 0)], 0, buckets=8)
    assert len(list((tmp_path / "state/data/v=0").glob("bucket=*"))) == 8
    state = merge(spark, path, [(7, "b", "UPDATE", 2, 1)], 1)
    assert len(list((tmp_path / "state/data/v=1").glob("bucket=*"))) == 1
    assert state == {i: "a" for i in range(200)} | {7: "b", None: "n"}


def test_a_crash_before_the_manifest_changes_nothing(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/state"
    before = merge(spark, path, [(i, "a", "INSERT", 1, i) for i in range(20)], 0)
    changes = [(3, "b", "UPDATE", 2, 1), (50, "c", "INSERT", 2, 2)]
    with monkeypatch.context() as patch:
        def stop(*args):
            raise RuntimeError("stopped here")
        patch.setattr(state_store, "_publish", stop)
        with pytest.raises(RuntimeError):
            merge(spark, path, changes, 1)
    assert (tmp_path / "state/data/v=1").exists()
    assert {r.id: r.name for r in state_store.read_state(spark, path).collect()} == before
    assert merge(spark, path, changes, 1) == before | {3: "b", 50: "c"}
    assert merge(spark, path, changes, 1) == before | {3: "b", 50: "c"}  # the batch is repeated


def test_order_of_batches_does_not_matter(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.randrange(30), f"v{i}", "UPDATE", rng.randrange(50), i) for i in range(300)]
    newest = {r[0]: r[1] for r in sorted(rows, key=lambda r: (r[3], r[4]))}
    for name, order in (("a", rows), ("b", rows[::-1])):
        for version in range(4):
            state = merge(spark, f"{tmp_path}/{name}", order[version * 75:version * 75 + 75], version * 3, buckets=4)
        assert state == newest
    assert merge(spark, f"{tmp_path}/a", [], 99) == newest
    assert state_store.read_state(spark, f"{tmp_path}/none") is None
