"""Streaming metrics: change throughput per minute and live per-category sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_ms_to_ntz
from tidemark.operators import gold, metrics
from tidemark.operators.audit import stored_offset_ranges
from tidemark.operators.bronze import drop_repeated_deliveries, history
from tidemark.operators.ordered import last_known
from tidemark.session import run_together
from tidemark.sources.history_store import last_marker, write_history, write_marker
from tidemark.sources.state_store import merge_changes
from tidemark.spec import SHOP, TABLES
from tidemark.streaming.runner import run_available


def minute_of(ms):
    return epoch_ms_to_ntz(F.floor(ms / F.lit(60_000)) * F.lit(60_000))


def unseen(records: DataFrame, ranges: DataFrame | None, width: int = 1 << 20) -> DataFrame:
    """The records (``partition``, ``seq``, each once) whose offset lies in none of the ``ranges``."""
    records = drop_repeated_deliveries(records)
    if ranges is None:
        return records
    begins = ranges.select("partition", F.col("first_offset").alias("seq"), F.col("last_offset").alias("until"))
    both = records.unionByName(begins, allowMissingColumns=True).withColumn("is_record", F.col("until").isNull())
    # a range comes before the record at its first offset, and ranges do not overlap
    found = last_known(both, ["partition"], ["seq", "is_record"], "until", "seq", width, out="seen_until")
    return (found.where("is_record and (seen_until is null or seen_until < seq)")
            .drop("until", "is_record", "seen_until"))


def offset_ranges(records: DataFrame, block: int = 4096) -> DataFrame:
    """``partition, first_offset, last_offset``: runs of successive offsets of distinct records,
    cut at multiples of ``block``, so that no task gathers more than that many of them."""
    held = records.groupBy("partition", F.floor(F.col("seq") / block)).agg(F.sort_array(F.collect_list("seq")).alias("at"))
    at = F.col("at")
    firsts = F.filter(at, lambda x, i: (i == 0) | (x != F.get(at, i - 1) + 1))
    lasts = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (x != F.get(at, i + 1) - 1))
    return held.select("partition", F.explode(F.arrays_zip(firsts.alias("first_offset"), lasts.alias("last_offset"))).alias("r")) \
               .select("partition", "r.first_offset", "r.last_offset")


def change_rate_per_minute(spark: SparkSession, events: DataFrame, root: str,
                           checkpoint: str) -> DataFrame:
    """Records per table and minute of capture time, counted as records stream in.

    Offsets that were counted are remembered as ranges per partition, so what is kept grows
    with the gaps between offsets and not with the records, and a record delivered again at any
    later time counts once. Each micro-batch writes the counts it adds and the ranges after
    it, from those before it, so a retried batch writes the same; late records add to old minutes.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        before = last_marker(spark, root, "ranges", batch_id)
        ranges = None if before is None else spark.read.parquet(f"{root}/ranges/v={before}")
        new = unseen(batch.select("partition", "seq", "timestamp", "table_name"), ranges).persist()
        try:
            (new.groupBy(minute_of(F.col("timestamp")).alias("minute"), "table_name").agg(F.count(F.lit(1)).alias("changes"))
             .write.mode("overwrite").parquet(f"{root}/added/batch={batch_id}"))
            held = offset_ranges(new)
            if ranges is not None:
                held = held.unionByName(ranges)
            stored_offset_ranges(held).where("times_stored > 0").drop("times_stored") \
                .write.mode("overwrite").parquet(f"{root}/ranges/v={batch_id}")
            write_marker(spark, root, "ranges", batch_id)
        finally:
            new.unpersist()

    run_available(events.writeStream.foreachBatch(count), checkpoint)
    return (spark.read.parquet(f"{root}/added").groupBy("minute", "table_name")
            .agg(F.sum("changes").cast("bigint").alias("changes")))


SILVER_COLUMNS = gold.GOLD_COLUMNS


def fold_batch(spark: SparkSession, events: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Appends one micro-batch to Bronze, folds it into stored Silver state (deleted rows
    kept) and returns the per-category metrics over the new state.

    Each table's state rewrites only the buckets that the batch touches, and version N is
    built from the newest version before N, so a retried batch rebuilds the same version. The
    four tables are independent until the wide table joins them, so their history and state
    writes run as concurrent jobs.
    """
    events = events.persist()

    def fold(spec) -> DataFrame:
        hist = history(events, spec, with_partition=True)
        write_history(hist, f"{root}/bronze", spec.table, batch_id)
        rows = hist.select(F.col("id").cast("bigint").alias("id"), *SILVER_COLUMNS[spec.table], "operation", "timestamp", "seq")
        return merge_changes(spark, f"{root}/silver/{spec.table}", rows, batch_id)

    try:
        states = dict(zip(TABLES, run_together(spark, [lambda s=s: fold(s) for s in SHOP])))
        write_marker(spark, root, "silver", batch_id)
        return metrics.sales_by_category(gold.sales_obt_from_states(states))
    finally:
        events.unpersist()


def stream_sales_by_category(spark: SparkSession, events: DataFrame, root: str,
                             checkpoint: str) -> DataFrame:
    """Keeps per-category sales current: after each micro-batch the metrics are
    recomputed from the folded state and stored; returns the newest metrics."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, batch, root, batch_id).withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("overwrite").parquet(f"{root}/metrics/batch={batch_id}")

    run_available(events.writeStream.foreachBatch(refresh), checkpoint)
    stored = spark.read.parquet(f"{root}/metrics")
    newest = last_marker(spark, root, "silver")  # its metrics may be empty
    return stored.where(F.col("batch") == newest).drop("batch_id", "batch")

