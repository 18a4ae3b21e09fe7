"""Enrichment on arrival: each order item change joined with its dimensions as they stood
at the item's capture time, appended once and never rewritten.

Topic partitions are consumed unevenly, so an item can arrive before the order, user or
product version that was current at its time. Micro-batches therefore only land in Bronze.
Once the stream has caught up, the items that landed since the last time are enriched together,
each of them once; no micro-batch has to read stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import enrich_items
from tidemark.operators.bronze import history
from tidemark.session import run_together
from tidemark.sources.history_store import last_marker, read_history, write_history, write_marker
from tidemark.spec import SHOP
from tidemark.streaming.runner import run_available


def enriched_items(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched row of the completed runs, with its topic partition."""
    return (spark.read.parquet(f"{root}/enriched")
            .where(F.col("since") <= last_marker(spark, root, "enriched")).drop("since"))


def enrich_waiting(spark: SparkSession, root: str) -> None:
    """Enriches the item INSERTs and UPDATEs that landed since the last completed run.

    The rows go to a folder named after the first batch they may come from, and the marker is
    written last: a run that was cut short is repeated under the same name. Records that were
    delivered again after they had been enriched are skipped.
    """
    newest, done = last_marker(spark, root, "bronze"), last_marker(spark, root, "enriched")
    if newest == done:
        return
    items = (read_history(spark, f"{root}/bronze", "order_items", after=done, with_partition=True)
             .where(F.col("operation").isin("INSERT", "UPDATE")))
    if done is not None:
        stored = enriched_items(spark, root).select("partition", "seq", F.col("order_item_id").alias("id"))
        items = items.join(stored, ["partition", "seq", "id"], "left_anti")
    # a repeated dimension version is a copy and changes no lookup
    orders, users, products = (read_history(spark, f"{root}/bronze", t, dedup=False)
                               for t in ("orders", "users", "products"))
    since = 0 if done is None else done + 1
    enrich_items(items, orders, users, products).write.mode("overwrite").parquet(f"{root}/enriched/since={since}")
    write_marker(spark, root, "enriched", newest)


def stream_enrich(spark: SparkSession, events: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Appends all available changes to Bronze, then enriches the new items. Returns all enriched
    rows, those of earlier runs as they were written."""
    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            run_together(spark, [
                lambda s=s: write_history(history(batch, s, with_partition=True), f"{root}/bronze", s.table, batch_id)
                for s in SHOP])
            write_marker(spark, root, "bronze", batch_id)
        finally:
            batch.unpersist()

    run_available(events.writeStream.foreachBatch(land), checkpoint)
    enrich_waiting(spark, root)
    return enriched_items(spark, root).drop("partition")
