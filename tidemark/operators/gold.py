"""Gold: the wide sales table, one row per current order item.

The item joins its current order (N:1 on ``order_id``), the order's user (on the order's
``user_id``) and the product. All three are left equi-joins in fact-first order. The
order side comes out of an aggregate hash-partitioned on its id, so only the item side
shuffles for the first join. Users and products are dimensions: Spark broadcasts them
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE measures
at run time) and sort-merges otherwise. A dimension too large for that is joined with its
heavy keys apart, so the flash-sale product's items do not end in one task
(``tidemark.operators.heavy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import heavy
from tidemark.operators.bronze import COMPAT, history
from tidemark.operators.silver import current_state, state_from_history
from tidemark.spec import BY_TABLE

GOLD_COLUMNS = {"order_items": ("order_id", "product_id", "quantity", "unit_price"),
                "orders": ("user_id", "total_amount", "status"),
                "users": ("full_name",),
                "products": ("name", "category", "brand")}


OBT_COLUMNS = ("order_item_id", "order_id", "user_id", "user_full_name", "product_id",
               "product_name", "product_category", "product_brand", "quantity", "unit_price",
               "order_total_amount", "order_status", "timestamp")


def join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Adds the order's user, total and status (left join on order_id)."""
    o = orders.select(F.col("id").alias("_o_id"), "user_id",
                      F.col("total_amount").alias("order_total_amount"),
                      F.col("status").alias("order_status"))
    return items.join(o, items["order_id"] == o["_o_id"], "left").drop("_o_id")


def join_users(rows: DataFrame, users: DataFrame, busiest: DataFrame | None = None) -> DataFrame:
    """Adds the user's full name (left join on the order's user_id). ``busiest`` names users
    whose rows are to be spread over tasks."""
    return heavy.left_join(rows, users, "user_id", {"full_name": "user_full_name"}, busiest)


def join_products(rows: DataFrame, products: DataFrame, busiest: DataFrame | None = None) -> DataFrame:
    """Adds the product's current name, category and brand (left join on product_id). ``busiest``
    names products whose rows are to be spread over tasks."""
    return heavy.left_join(rows, products, "product_id", {"name": "product_name", "category": "product_category",
                                                          "brand": "product_brand"}, busiest)


def build_obt(items: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame,
              busiest: dict[str, DataFrame] | None = None) -> DataFrame:
    """The wide table from four current-state frames (clean types). ``busiest`` may hold the
    heavy keys of ``users`` and ``products``."""
    busiest = busiest or {}
    rows = items.select(F.col("id").cast("int").alias("order_item_id"), "order_id", "product_id",
                        "quantity", "unit_price", F.col("event_timestamp").alias("timestamp"))
    rows = join_users(join_orders(rows, orders), users, busiest.get("users"))
    return join_products(rows, products, busiest.get("products")).select(*OBT_COLUMNS)


def busiest_references(events: DataFrame, share: float = heavy.HEAVY_SHARE) -> dict[str, DataFrame]:
    """The users and products that more than ``share`` of all versions of orders and items refer
    to. Versions stand for current rows: they are there without building any state."""
    rows = {"users": history(events, BY_TABLE["orders"], dedup=False, columns=("user_id",)).select("user_id"),
            "products": history(events, BY_TABLE["order_items"], dedup=False, columns=("product_id",)).select("product_id")}
    return {table: heavy.heavy_keys(df, df.columns[0], share) for table, df in rows.items()}


def sales_obt(events: DataFrame, isolate: bool | None = None) -> DataFrame:
    """The wide sales table over consumed envelopes (clean mode).

    Each current-state frame is built with only the columns Gold needs, so the history
    scans read only those leaves of the nested images. ``isolate`` joins users and products
    with their heavy keys apart; by default it is decided by the estimated size of the envelopes.
    """
    st = {t: current_state(events, BY_TABLE[t], columns=cols)
          for t, cols in GOLD_COLUMNS.items()}
    items = st["order_items"].withColumnRenamed("timestamp", "event_timestamp")
    apart = heavy.is_large(events) if isolate is None else isolate
    return build_obt(items, st["orders"], st["users"], st["products"], busiest_references(events) if apart else None)


def sales_obt_from_histories(histories: dict[str, DataFrame]) -> DataFrame:
    """The wide table from stored history tables (clean), keyed by table name."""
    st = {t: state_from_history(histories[t].select("id", *cols, "operation", "timestamp", "seq"),
                                BY_TABLE[t], columns=cols)
          for t, cols in GOLD_COLUMNS.items()}
    items = st["order_items"].withColumnRenamed("timestamp", "event_timestamp")
    return build_obt(items, st["orders"], st["users"], st["products"])


def sales_obt_from_states(states: dict[str, DataFrame]) -> DataFrame:
    """The wide table from stored latest-version tables (one row per id, tombstones
    included), keyed by table name; no aggregation is needed."""
    live = {t: df.where(F.col("operation") != "DELETE") for t, df in states.items()}
    items = live["order_items"].withColumnRenamed("timestamp", "event_timestamp")
    return build_obt(items, live["orders"], live["users"], live["products"])


def sales_obt_compat(events: DataFrame) -> DataFrame:
    """The compatible wide table: phantom id 0, surviving deletes and type defaults.

    State rows come from ``after`` only and keep whatever operation was latest. After each
    join, unmatched columns become 0 or '' before the next join reads them, so an item
    whose order is missing looks up user 0.
    """
    items = current_state(events, BY_TABLE["order_items"], COMPAT,
                          columns=("order_id", "product_id", "quantity", "unit_price"))
    orders = current_state(events, BY_TABLE["orders"], COMPAT,
                           columns=("user_id", "total_amount", "status"))
    users = current_state(events, BY_TABLE["users"], COMPAT, columns=("full_name",))
    products = current_state(events, BY_TABLE["products"], COMPAT,
                             columns=("name", "category", "brand"))
    rows = items.select(F.col("id").alias("order_item_id"), "order_id", "product_id",
                        "quantity", "unit_price", "timestamp")
    rows = join_orders(rows, orders).fillna(0, ["user_id"]).fillna(
        "", ["order_total_amount", "order_status"])
    rows = join_users(rows, users).fillna("", ["user_full_name"])
    rows = join_products(rows, products).fillna(
        "", ["product_name", "product_category", "product_brand"])
    return rows.select(*OBT_COLUMNS)


def lookup(df: DataFrame, state: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Dictionary-style lookup: ``columns`` (state column -> output name) of the state
    row whose id equals ``df[key]``; NULL when there is none. Spark broadcasts the state
    if its measured size allows."""
    side = state.select(F.col("id").alias("_lk_id"), *[F.col(c).alias(o) for c, o in columns.items()])
    return df.join(side, df[key] == side["_lk_id"], "left").drop("_lk_id")


def complete_items(rows: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Enriched items whose order, user or product was unknown on arrival, completed from
    current state. Values present on arrival stay; ``completed`` tells whether any was added."""
    rows = rows.withColumn("completed", F.lit(False))
    for state, key, columns in (
            (orders, "order_id", {"user_id": "user_id", "total_amount": "order_total_amount", "status": "order_status"}),
            (users, "user_id", {"full_name": "user_full_name"}),
            (products, "product_id", {"name": "product_name", "category": "product_category",
                                      "brand": "product_brand"})):
        kept = rows.columns
        unknown = F.coalesce(*[F.col(o).cast("string") for o in columns.values()]).isNull()
        found = F.coalesce(*[F.col(f"_{o}").cast("string") for o in columns.values()]).isNotNull()
        rows = lookup(rows, state, key, {c: f"_{o}" for c, o in columns.items()}).withColumns(
            {o: F.when(unknown, F.col(f"_{o}")).otherwise(F.col(o)) for o in columns.values()}
            | {"completed": F.col("completed") | (unknown & found)}).select(*kept)
    return rows
