"""Distinct counts over any range of days, from stored daily summaries.

Distinct orders of single days can't be added up, but sets can be merged. Each day and category
keeps its order and customer ids as bitmaps, one per block of 32,768 ids, beside its sums. The
union of the bitmaps of some days is exact, and no sold item is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_ms_to_date, line_amount

GROUP = "product_category"


def daily_sums(obt: DataFrame) -> DataFrame:
    """``day, product_category, units, revenue`` of the wide sales table."""
    return obt.groupBy(epoch_ms_to_date(F.col("timestamp")).alias("day"), GROUP).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast("decimal(38,2)").alias("revenue"))


def daily_sets(obt: DataFrame) -> DataFrame:
    """``day, product_category, what, block, ids``: the order ids and customer ids of each day as
    bitmaps. NULL is no id, and 0 is no customer, as capture turns a missing one into 0."""
    ids = F.array(F.struct(F.lit("orders").alias("what"), F.col("order_id").cast("bigint").alias("id")),
                  F.struct(F.lit("customers").alias("what"), F.when(F.col("user_id") != 0, F.col("user_id")).cast("bigint").alias("id")))
    rows = obt.select(epoch_ms_to_date(F.col("timestamp")).alias("day"), GROUP, F.explode(ids).alias("x")).where("x.id is not null")
    return rows.groupBy("day", GROUP, "x.what", F.bitmap_bucket_number("x.id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("x.id")).alias("ids"))


def rolling_sales(sums: DataFrame, sets: DataFrame, periods: Sequence[int] = (7, 28)) -> DataFrame:
    """Sales per category over the ``periods`` (numbers of days) up to each day, from the first day
    with sales to the last: ``day, days, product_category, orders, customers, units, revenue``."""
    last = sums.agg(F.max("day")).scalar()

    def spread(daily: DataFrame) -> DataFrame:
        """Each daily row under every period it belongs to."""
        rows = daily.withColumn("days", F.explode(F.array(*map(F.lit, periods))))
        until = F.least(F.date_add("day", F.col("days") - 1), last)
        return rows.withColumn("day", F.explode(F.sequence("day", until)))

    totals = spread(sums).groupBy("day", "days", GROUP).agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    counts = (spread(sets).groupBy("day", "days", GROUP, "what", "block").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("n"))
              .groupBy("day", "days", GROUP).agg(*[F.sum(F.when(F.col("what") == w, F.col("n"))).alias(w) for w in ("orders", "customers")]))
    same = [totals[c].eqNullSafe(counts[c]) for c in ("day", "days", GROUP)]
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return totals.join(counts, same, "left").select(totals["day"], totals["days"], totals[GROUP], zero("orders"),
                                                    zero("customers"), "units", "revenue")
