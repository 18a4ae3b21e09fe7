"""Silver: the current state of each table, collapsed from its history.

``latest_by_key`` is one aggregate: per key, ``max_by`` of the whole version as a struct,
ordered by ``(timestamp, seq)``. A single struct means a tie can never mix columns of two
versions, and the aggregate is decomposable, so Spark combines map-side before the
shuffle: a key holding a third of all rows still shuffles one partial row per task.
Repeated deliveries are copies and cannot change an arg-max, so current state needs no
separate de-duplication shuffle. Deletes are applied after picking the latest version
(the other order would revive deleted rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import row_field
from tidemark.operators.bronze import CLEAN, COMPAT, history
from tidemark.spec import BY_TABLE, TableSpec


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str],
                  values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_by`` tuple."""
    picked = F.max_by(F.struct(*[F.col(c) for c in values]),
                      F.struct(*[F.col(c) for c in order_by]))
    return (df.groupBy(*keys).agg(picked.alias("_latest"))
              .select(*keys, *[F.col("_latest")[c].alias(c) for c in values]))


def current_state(events: DataFrame, spec: TableSpec, mode: str = CLEAN,
                  columns: tuple[str, ...] | None = None,
                  keep_deleted: bool = False) -> DataFrame:
    """Latest version of every row of one table.

    clean: id as BIGINT, deleted ids removed (or flagged with ``deleted`` when
    ``keep_deleted``). compat: every id's latest row whatever its operation, ids as INT,
    money as text, as the compatible layout keeps it.
    """
    cols = tuple(columns if columns is not None else spec.current)
    hist = history(events, spec, mode, dedup=False, columns=("id",) + cols)
    return state_from_history(hist, spec, mode, cols, keep_deleted)


def state_from_history(hist: DataFrame, spec: TableSpec, mode: str = CLEAN,
                       columns: tuple[str, ...] | None = None,
                       keep_deleted: bool = False) -> DataFrame:
    """``current_state`` from history rows (a stored history table or a derived one).

    In clean mode the id is widened to BIGINT before grouping, so the state comes out
    hash-partitioned on the very column that joins and reconciliation compare; they
    reuse that partitioning instead of shuffling the state again."""
    cols = tuple(columns if columns is not None else spec.current)
    values = list(cols) + ["operation", "timestamp", "seq"]
    if mode != COMPAT:
        hist = hist.withColumn("id", F.col("id").cast("bigint"))
    state = latest_by_key(hist, ["id"], ["timestamp", "seq"], values)
    if mode == COMPAT:
        return state
    if keep_deleted:
        return state.withColumn("deleted", F.col("operation") == "DELETE")
    return state.where(F.col("operation") != "DELETE")


def current_users(events: DataFrame) -> DataFrame:
    return current_state(events, BY_TABLE["users"]).select("id", "email", "full_name")


def current_products(events: DataFrame) -> DataFrame:
    return current_state(events, BY_TABLE["products"]).select(
        "id", "name", "category", "brand", "price")


def current_orders(events: DataFrame) -> DataFrame:
    return current_state(events, BY_TABLE["orders"]).select(
        "id", "user_id", "total_amount", "status")


def current_order_items(events: DataFrame) -> DataFrame:
    return (current_state(events, BY_TABLE["order_items"])
            .select("id", "order_id", "product_id", "quantity", "unit_price",
                    F.col("timestamp").alias("event_timestamp")))


def stock_versions(events: DataFrame) -> DataFrame:
    """``id, stock_quantity, stock_before, operation, timestamp, seq, partition`` of every version of every
    product, repeats included. ``stock_before`` is the stock ahead of the change; a new product opens with its own."""
    spec = BY_TABLE["products"]
    rows = events.where(F.col("table_name") == spec.table)
    b, a = F.col("before")[spec.branch], F.col("after")[spec.branch]
    moved = (F.col("operation") == "UPDATE") & (b["id"] != a["id"])
    ahead = F.when(F.col("operation") == "INSERT", a["stock_quantity"]).otherwise(b["stock_quantity"]).alias("stock_before")
    versions = F.array(
        F.struct(row_field(spec, "id").alias("id"),
                 row_field(spec, "stock_quantity").alias("stock_quantity"), ahead,
                 F.col("operation").alias("operation")),
        F.when(moved, F.struct(b["id"].alias("id"), b["stock_quantity"].alias("stock_quantity"), ahead,
                               F.lit("DELETE").alias("operation"))))
    return (rows.select("partition", "seq", "timestamp", F.explode(versions).alias("v"))
                .where(F.col("v").isNotNull())
                .select("v.*", "timestamp", "seq", "partition"))


def stock_levels(events: DataFrame) -> DataFrame:
    """Current stock per product from product history, with the number of its versions.

    The version count must not count a record consumed twice, so it counts distinct
    ``(partition, seq)``; Spark plans that as two partial aggregations, which keeps the
    flash-sale product's many versions from landing in one task.
    """
    agg = stock_versions(events).groupBy("id").agg(
        F.max_by(F.struct("stock_quantity", "operation", "timestamp"),
                 F.struct("timestamp", "seq")).alias("_l"),
        F.count_distinct("partition", "seq").alias("changes"))
    return (agg.where(F.col("_l.operation") != "DELETE")
               .select(F.col("id").cast("bigint").alias("id"), F.col("_l.stock_quantity").alias("stock_quantity"),
                       F.col("_l.timestamp").alias("last_change"), "changes"))
