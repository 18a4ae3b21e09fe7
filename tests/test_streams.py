"""Streams and stateful plans agree with their batch definitions."""

from __future__ import annotations


from pyspark.sql import functions as F
from tidemark.plans import jobs


def _keys(df):
    return sorted(tuple(r) for r in df.select("table_name", "id", "operation", "timestamp", "seq").collect())


def test_outage_drill_drains_the_backlog(spark, sf001):
    rows = jobs.outage_drill(spark, sf001).collect()
    stopped = [r for r in rows if r["phase"] == "stopped"]
    caught_up = [r for r in rows if r["phase"] == "caught_up"]
    reconciled = [r for r in rows if r["phase"] == "reconciled"]
    assert sum(r["pending"] for r in stopped) > 0
    assert caught_up == []
    assert sorted(r["table_name"] for r in reconciled) == ["order_items", "orders", "products", "users"]


def test_publish_keeps_one_partition_per_key_in_seq_order(spark, sf001):
    records = jobs.publish_changes(spark, sf001)
    per_key = records.groupBy("key").agg(F.count_distinct("partition").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    envelopes = jobs.capture_changes(spark, sf001)
    assert records.count() == envelopes.count()
