"""Stock alerts: told once each time a product's stock falls below a threshold.

A change is an alert by comparison with the one before it, so for most products a micro-batch needs
only their latest stored version. A product with a late record gets its place in the order back:
its stored versions are read again, and alerts that no longer hold are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import previous_in_key
from tidemark.operators.silver import stock_versions
from tidemark.sources.state_store import merge_changes, read_state
from tidemark.streaming.runner import run_available

_ALERT = ["id", "seq", "timestamp", "stock_quantity", "previous_stock"]
_RECORD = ["partition", "seq", "id"]


def known_stock(events: DataFrame) -> DataFrame:
    """The product versions that say how much stock there is, or that the product is gone; each once."""
    return (stock_versions(events).where("operation = 'DELETE' or stock_quantity is not null")
            .drop("stock_before").dropDuplicates(_RECORD))


def find_alerts(versions: DataFrame, threshold: int) -> DataFrame:
    """The versions with stock below ``threshold`` that follow enough stock, a DELETE or nothing."""
    stock = F.when(F.col("operation") != "DELETE", F.col("stock_quantity"))
    rows = previous_in_key(versions.withColumn("_stock", stock), ["id"], ["timestamp", "seq"], "_stock", "timestamp",
                           out="previous_stock")
    enough_before = F.col("previous_stock").isNull() | (F.col("previous_stock") >= F.lit(threshold))
    return rows.where((F.col("_stock") < F.lit(threshold)) & enough_before).withColumn("id", F.col("id").cast("bigint"))


def standing_alerts(reports: DataFrame) -> DataFrame:
    """The alerts that hold after all ``reports``: the latest report on an alert counts."""
    last = F.max_by(F.struct("timestamp", "stock_quantity", "previous_stock", "raised"), "batch")
    return reports.groupBy("id", "seq").agg(last.alias("r")).where("r.raised").select("id", "seq", "r.*").select(*_ALERT)


def _of_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, rows["id"].eqNullSafe(ids["_id"]), "left_semi")


def stream_stock_alerts(spark: SparkSession, events: DataFrame, root: str, checkpoint: str, threshold: int = 0) -> DataFrame:
    """Follows the stock of all products and returns the alerts of the whole stream.

    Micro-batch n reports to ``reports/batch=n`` which alerts it raised (``raised``) or withdrew. It
    reads only what earlier batches stored and replaces only its own folders, so a repeated
    batch reports the same. The result does not depend on how the input is split.
    """
    def follow(batch: DataFrame, batch_id: int) -> None:
        new = known_stock(batch).persist()
        try:
            new.write.mode("overwrite").parquet(f"{root}/versions/batch={batch_id}")
            report = _report(new, batch_id)
            report.write.mode("overwrite").parquet(f"{root}/reports/batch={batch_id}")
            merge_changes(spark, f"{root}/latest", new.drop("partition"), batch_id)
        finally:
            new.unpersist()

    def _report(new: DataFrame, batch_id: int) -> DataFrame:
        latest = read_state(spark, f"{root}/latest", below=batch_id)
        rows = new.withColumn("in_question", F.lit(True))
        if latest is None:
            return find_alerts(rows, threshold).select(*_ALERT, F.lit(True).alias("raised"))
        begins = new.groupBy(F.col("id").alias("_id")).agg(F.min(F.struct("timestamp", "seq")).alias("begin"))
        touched = (latest.join(begins, latest["id"].eqNullSafe(begins["_id"]))
                   .withColumn("late", F.col("begin") <= F.struct("timestamp", "seq")).drop("begin").checkpoint())
        late = touched.where("late").select("_id")
        before = touched.where("not late").drop("late", "_id").withColumn("in_question", F.lit(False))
        stored = spark.read.parquet(f"{root}/versions").where(F.col("batch") < batch_id).drop("batch")
        again = _of_ids(stored, late).withColumn("in_question", F.lit(True))
        rows = rows.unionByName(again).dropDuplicates(_RECORD).unionByName(before, allowMissingColumns=True)
        found = find_alerts(rows, threshold).where("in_question").select(*_ALERT).checkpoint()
        told = standing_alerts(_of_ids(spark.read.parquet(f"{root}/reports").where(F.col("batch") < batch_id), late))
        same = told["id"].eqNullSafe(found["id"]) & (told["seq"] == found["seq"])
        return (found.subtract(told).withColumn("raised", F.lit(True))
                .unionByName(told.join(found, same, "left_anti").withColumn("raised", F.lit(False))))

    run_available(events.writeStream.foreachBatch(follow), checkpoint)
    return standing_alerts(spark.read.parquet(f"{root}/reports"))
