"""Left joins in which no key can fill a task: heavy keys apart from the rest.

An equi-join sends all rows of a key to one task, and a flash-sale product or the orders of
guests can hold a tenth of all rows. Here keys above a share of the rows are counted first, a
count that combines before the shuffle. There are at most ``1 / share`` of them, so their
rows of the other side are few and are broadcast. The rows of heavy keys meet those
where they are and are then spread evenly through the ordinary join, in which they have no
partner left to find; so do rows without a key. The input is read once for the count and once
for the join, and the result is that of a plain left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is heavy.
HEAVY_SHARE = 0.001
# Estimated bytes of the looked-up side from which plans isolate heavy keys. A smaller side is
# broadcast, or its join is over before skew matters.
LARGE_SIDE = 4 << 30


def is_large(side: DataFrame, limit: int = LARGE_SIDE) -> bool:
    """Whether Spark's estimate for ``side``, made from file sizes without running a job, passes ``limit``."""
    return int(str(side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) > limit


def heavy_keys(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> DataFrame:
    """``key``: the non-NULL keys that hold more than ``share`` of the rows, fewer than ``1 / share``."""
    counts = rows.groupBy(F.col(key).cast("bigint").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("key").isNotNull() & (F.col("n") > total * F.lit(share))).select("key")


def left_join(rows: DataFrame, side: DataFrame, key: str, columns: dict[str, str], heavy: DataFrame | None = None,
              spread_by: Column | None = None) -> DataFrame:
    """``rows`` with ``columns`` (column of ``side`` -> new name) of the ``side`` row whose ``id``
    equals ``rows[key]``, NULL where there is none.

    ``heavy`` holds the keys to isolate (see ``heavy_keys``); without it this is a plain join.
    ``spread_by`` tells rows of one key apart, by default all their columns.
    """
    found = side.select(F.col("id").alias("_id"), *[F.col(c).alias(o) for c, o in columns.items()])
    if heavy is None:
        return rows.join(found, rows[key] == found["_id"], "left").drop("_id")
    keys = F.broadcast(heavy.withColumnRenamed("key", "_heavy"))
    few = found.join(keys, found["_id"] == keys["_heavy"]).select("_id", F.struct(*columns.values()).alias("_found"))
    known = F.broadcast(heavy.join(F.broadcast(few), heavy["key"] == few["_id"], "left")
                        .select(F.col("key").alias("_heavy"), "_found"))
    met = rows.join(known, rows[key] == known["_heavy"], "left")
    # rows that are settled, and those without a key, get a number that no row of the side has
    apart = 1 + F.pmod(F.xxhash64(*([spread_by] if spread_by is not None else rows.columns)), F.lit(1 << 30))
    settled = F.col("_heavy").isNotNull() | F.col(key).isNull()
    met = met.withColumn("_at", F.when(settled, apart).otherwise(F.lit(0)).cast("bigint"))
    # always 0, but no literal: Spark would take that out of the join keys and not partition by it
    zero = F.pmod("_id", F.lit(1)).cast("bigint")
    rest = found.select("_id", zero.alias("_zero"), F.struct(*columns.values()).alias("_rest"))
    both = F.coalesce("_found", "_rest")
    return (met.join(rest, (met[key] == rest["_id"]) & (met["_at"] == rest["_zero"]), "left")
            .select(*rows.columns, *[both[o].alias(o) for o in columns.values()]))
