"""What customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that some order holds both of, with how far that exceeds chance.

    ``lift`` above 1 means that two products attract each other. An order that names a product
    several times holds it once. Only products of one order meet, so the work grows with the pairs
    found in orders, and an order with very many products is split by Spark's skew join.
    """
    work_root(items.sparkSession)  # a place for the checkpoint
    held = (items.where("order_id <> 0 and product_id <> 0").select("order_id", "product_id").distinct()
            .checkpoint())  # used four times below
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (held.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    for side in "ab":
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    every = held.agg(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b",
                        (F.col("orders").cast("double") * every / chance).alias("lift"))
