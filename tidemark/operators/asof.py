"""As-of lookups: attach the version of a dimension row that was current at a time.

``as_of`` unions the probing rows with the dimension's history rows and carries the last
dimension version forward along each key's timeline with ``last_known`` (time-bucketed,
so a hot key such as the flash-sale product spreads over many tasks). At equal times a
dimension version counts as already current; among versions of one time, the larger
``seq`` is the later one. A DELETE as the version in force means the row did not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import last_known
from tidemark.session import work_root


def as_of(rows: DataFrame, key: str, time_col: str, dim_history: DataFrame,
          columns: dict[str, str]) -> DataFrame:
    """Adds ``columns`` (dimension column -> output name) from the version of the
    dimension row whose id equals ``rows[key]`` that was current at ``rows[time_col]``.
    NULL when there was none or it was deleted. ``dim_history`` has ``id, <columns>,
    operation, timestamp, seq``."""
    value = F.struct(*[F.col(c).alias(c) for c in columns], F.col("operation").alias("operation"))
    # only versions of keys the probing rows ask for take part (a semi-join on the keys)
    wanted = rows.select(F.col(key).cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    dim_history = dim_history.withColumn("id", F.col("id").cast("bigint")).join(wanted, "id", "left_semi")
    dims = (dim_history.where(F.col("id").isNotNull())
            .select(F.col("id").cast("bigint").alias("_k"), F.col("timestamp").alias("_t"),
                    F.lit(0).alias("_side"), F.col("seq").alias("_s"), value.alias("_v")))
    probes = rows.select("*", F.col(key).cast("bigint").alias("_k"), F.col(time_col).alias("_t"),
                         F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_s"),
                         F.lit(None).cast(dims.schema["_v"].dataType).alias("_v"))
    both = probes.unionByName(dims, allowMissingColumns=True)
    looked = last_known(both, ["_k"], ["_t", "_side", "_s"], "_v", "_t", out="_known")
    live = F.col("_known.operation") != "DELETE"
    out = looked.where(F.col("_side") == 1)
    return out.select(*rows.columns, *[F.when(live, F.col("_known")[c]).alias(name)
                                       for c, name in columns.items()])


def enrich_items(items: DataFrame, orders: DataFrame, users: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Item versions enriched with the order, its user and the product as they stood at
    the item's capture time (the wide-table columns, frozen at that time). A ``partition``
    column is passed on.

    Each lookup reads its input several times (counts, summaries, the join back), so the
    result of each lookup is checkpointed before the next one reads it; otherwise the
    chained plans would multiply."""
    work_root(items.sparkSession)
    source = [c for c in items.columns if c == "partition"]
    rows = items.select(F.col("id").alias("order_item_id"), "order_id", "product_id", "quantity",
                        "unit_price", "timestamp", "seq", *source).checkpoint()
    rows = as_of(rows, "order_id", "timestamp", orders,
                 {"user_id": "user_id", "total_amount": "order_total_amount",
                  "status": "order_status"}).checkpoint()
    rows = as_of(rows, "user_id", "timestamp", users, {"full_name": "user_full_name"}).checkpoint()
    rows = as_of(rows, "product_id", "timestamp", products,
                 {"name": "product_name", "category": "product_category", "brand": "product_brand"})
    return rows.select("order_item_id", "order_id", "user_id", "user_full_name", "product_id",
                       "product_name", "product_category", "product_brand", "quantity",
                       "unit_price", "order_total_amount", "order_status", "timestamp", "seq", *source)
