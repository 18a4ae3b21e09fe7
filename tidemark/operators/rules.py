"""Source table rules and order arithmetic, applied to whole tables.

The source database enforces these one row at a time; here they run as joins and
aggregates over tables, and checks return the violating rows instead of rejecting a
transaction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import line_amount
from tidemark.operators import heavy
from tidemark.session import work_root
from tidemark.spec import BY_TABLE, MONEY_TYPE, SHOP

# ------------------------------------------------------------------ baskets and orders


def valid_basket_lines(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Basket lines with a quantity and an existing product; exact repeats count once.

    The product check is a semi-join on the catalogue; Spark broadcasts the catalogue's
    ids when their measured size is small and shuffles otherwise.
    """
    lines = baskets.where(F.col("quantity").isNotNull()).dropDuplicates(["line_id"])
    return lines.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def rejected_basket_lines(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Invalid basket lines with the reason (no quantity, or unknown product)."""
    lines = baskets.dropDuplicates(["line_id"])
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    return (lines.join(known, "product_id", "left")
            .withColumn("reason", F.when(F.col("quantity").isNull(), F.lit("missing_quantity"))
                        .when(F.col("_known").isNull(), F.lit("unknown_product")))
            .where(F.col("reason").isNotNull()).drop("_known"))


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Copies the product's current price onto each line and computes the line total."""
    prices = products.select(F.col("id").alias("product_id"), F.col("price").alias("unit_price"))
    return (lines.join(prices, "product_id", "inner")
            .select("line_id", "order_id", "product_id", "quantity", "unit_price",
                    line_amount(F.col("quantity"), F.col("unit_price")).cast("decimal(38,2)")
                    .alias("line_total")))


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: exact sum of its line totals and its number of lines (not units)."""
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(line_amount(F.col("quantity"), F.col("unit_price")))
                 .cast("decimal(38,2)").alias("total_amount"),
                 F.count(F.lit(1)).alias("items_count")))


def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stated total differs from the sum of their lines, or without lines."""
    totals = order_totals(items).select(F.col("order_id").alias("id"),
                                        F.col("total_amount").alias("items_total"), "items_count")
    joined = orders.select("id", "total_amount").join(totals, "id", "left")
    differs = F.col("items_total").isNull() | (F.col("items_total") != F.col("total_amount"))
    return joined.where(differs).select("id", "total_amount", "items_total",
                                        F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"))


def decrement_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """New stock per product after selling the lines' units, with no floor.

    Units are summed per product before the join (map-side combine), so a flash-sale
    product contributes one partial row per task to the shuffle.
    """
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    return (products.select("id", "stock_quantity")
            .join(sold, products["id"] == sold["product_id"], "left")
            .select("id", (F.col("stock_quantity") - F.coalesce(F.col("_sold"), F.lit(0)))
                    .cast("int").alias("stock_quantity")))


def assign_ids(rows: DataFrame, order_col: str, start_after: int, out: str = "new_id") -> DataFrame:
    """Serial ids: ``start_after`` + the row's rank by ``order_col`` (unique values).

    No global window: rows are range-partitioned on the order column and sorted within
    each partition, each row takes its position inside its partition, and a per-partition
    row count (one row per partition, so its size is bounded by the partition count)
    gives every partition its offset through a broadcast join.
    """
    work_root(rows.sparkSession)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    # freeze the positions: a recomputed partition must not renumber its rows
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.lit(start_after).cast("long") + F.col("_before") + F.col("_pos") + 1)
            .drop("_part", "_pos", "_before"))


def new_orders(priced: DataFrame, lines: DataFrame) -> DataFrame:
    """One PENDING order per basket order with valid lines."""
    per_line = priced.join(lines.select("line_id", "user_id", "requested_at"), "line_id")
    return (per_line.groupBy("order_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.sum("line_total").cast("decimal(38,2)").alias("total_amount"),
                 F.count(F.lit(1)).cast("int").alias("items_count"),
                 F.max("requested_at").cast("timestamp_ntz").alias("created_at"))
            .select("order_id", "user_id", "total_amount", "items_count",
                    F.lit("PENDING").alias("status"), "created_at"))


# Source column defaults applied when an insert omits the column.
COLUMN_DEFAULTS = {"products": {"stock_quantity": 0}, "orders": {"status": "PENDING"}}
ROW_TIME_COLUMNS = ("created_at", "updated_at")


def apply_defaults(df: DataFrame, table: str, now) -> DataFrame:
    """Adds the columns an insert may omit: stock 0, status 'PENDING', row times ``now``.
    Columns present in ``df`` are kept as they are (an explicit NULL stays NULL)."""
    spec = BY_TABLE[table]
    added = {}
    for c, _ in spec.columns:
        if c in df.columns:
            continue
        if c in COLUMN_DEFAULTS.get(table, {}):
            added[c] = F.lit(COLUMN_DEFAULTS[table][c]).cast(spec.typed(c))
        elif c in ROW_TIME_COLUMNS:
            added[c] = now.cast("timestamp_ntz")
    return df.withColumns(added) if added else df


def check_catalogue(price_list: DataFrame) -> DataFrame:
    """Lines of a supplier's price list as products, prices rounded to cents, with the source
    rule that a line breaks in ``reason`` (NULL for a valid line)."""
    limits = BY_TABLE["products"].max_length
    lines = price_list.select(
        F.col("p_partkey").alias("part_key"), F.col("p_name").alias("name"), F.col("p_type").alias("category"),
        F.col("p_brand").alias("brand"), F.col("p_retailprice").try_cast(MONEY_TYPE).alias("price"))
    return lines.withColumn("reason", F.coalesce(
        F.when(F.col("name").isNull(), F.lit("name_required")),
        *[F.when(F.char_length(c) > n, F.lit(f"{c}_too_long")) for c, n in limits.items()],
        F.when(F.col("price").isNull(), F.lit("price_invalid"))))


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` held by more than one row, with the row count; rows with a
    NULL in them are not compared, as a unique constraint does."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    return present.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


# ------------------------------------------------------------------ checks on current state


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Emails held by two or more current users ('' and NULL skipped), with their ids."""
    return (users.where(F.col("email").isNotNull() & (F.col("email") != ""))
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("users") > 1))


def column_violations(states: dict[str, DataFrame], specs=SHOP) -> DataFrame:
    """One row per current row and broken column rule: '<col>_required', '<col>_too_long'."""
    out = []
    for s in specs:
        df = states[s.table]
        checks = []
        for c in s.required:
            missing = F.col(c).isNull()
            if df.schema[c].dataType.simpleString() == "string":
                missing = missing | (F.col(c) == "")
            checks.append(F.when(missing, F.lit(f"{c}_required")))
        for c, limit in s.max_length.items():
            checks.append(F.when(F.char_length(F.col(c)) > limit, F.lit(f"{c}_too_long")))
        out.append(df.select(F.lit(s.table).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                             F.explode(F.array(*checks)).alias("rule")).where(F.col("rule").isNotNull()))
    return reduce(DataFrame.unionByName, out)


def orphan_references(states: dict[str, DataFrame], specs=SHOP, isolate: bool | None = None) -> DataFrame:
    """Current rows whose foreign key names no current parent (NULL and 0 mean none).

    ``isolate`` checks the heaviest keys apart, so that the rows of a very common parent are not
    joined in one task; by default it is decided by the estimated size of the children.
    """
    out = []
    for s in specs:
        for col, parent in s.references:
            child = states[s.table].where(F.col(col).isNotNull() & (F.col(col) != 0)).select("id", col)
            apart = heavy.is_large(child) if isolate is None else isolate
            if apart:
                known = states[parent].select("id", F.lit(True).alias("there"))
                missing = heavy.left_join(child, known, col, {"there": "_there"}, heavy.heavy_keys(child, col)).where("_there is null")
            else:
                missing = child.join(states[parent].select(F.col("id").alias("_pid")), F.col(col) == F.col("_pid"), "left_anti")
            out.append(missing.select(F.lit(s.table).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                                      F.lit(col).alias("column"), F.col(col).cast("bigint").alias("missing_id")))
    return reduce(DataFrame.unionByName, out)


def cascade_deletes(order_state: DataFrame, items: DataFrame) -> DataFrame:
    """DELETE events for current items whose order's latest version is a DELETE.

    ``order_state`` is the orders' latest versions with tombstones kept.
    """
    deleted = order_state.where(F.col("deleted")).select(
        F.col("id").alias("_oid"), F.col("timestamp").alias("_ts"))
    return (items.join(deleted, items["order_id"] == deleted["_oid"], "inner")
            .select(F.col("id").cast("int").alias("order_item_id"), "order_id", "product_id",
                    "quantity", "unit_price", F.lit("DELETE").alias("operation"),
                    F.col("_ts").alias("timestamp")))


def sample_rows(df: DataFrame, n: int = 100, seed: str = "cdc", key: str = "id") -> DataFrame:
    """A reproducible sample without replacement: the n rows with the smallest
    MD5(seed || ':' || key), ties by key; a row without a key has no digest and comes
    last. Planned as a per-task top-n, not a sort."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(digest.asc_nulls_last(), F.col(key).asc_nulls_last()).limit(n)

