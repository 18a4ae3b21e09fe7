"""Per-key timelines from history: price changes, status transitions, key-change chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.bronze import drop_repeated_deliveries
from tidemark.operators.ordered import previous_in_key
from tidemark.operators.silver import latest_by_key
from tidemark.session import work_root
from tidemark.spec import SHOP


def price_change_log(products_hist: DataFrame) -> DataFrame:
    """Every change of a product's list price (old and new), stock-only changes skipped.

    The previous price comes from ``previous_in_key``, which splits the flash-sale
    product's long timeline across tasks.
    """
    rows = previous_in_key(products_hist.select("id", "price", "timestamp", "seq"),
                           ["id"], ["timestamp", "seq"], "price", "timestamp", out="old_price")
    changed = F.col("has_prev") & ~F.col("price").eqNullSafe(F.col("old_price"))
    return rows.where(changed).select(F.col("id").cast("bigint").alias("id"), "seq", "timestamp",
                                      "old_price", F.col("price").alias("new_price"))


def product_versions(products_hist: DataFrame) -> DataFrame:
    """The product dimension with validity periods: one row for each time a product kept its
    name, category, brand and price. ``valid_to`` is NULL for the version in force.

    Only the rows that start a version or delete the product reach the per-product window;
    the many stock changes of a hot product are gone by then.
    """
    shown = ["name", "category", "brand", "price"]
    live = F.col("operation") != "DELETE"
    here = F.when(live, F.struct(*shown))  # NULL while the product does not exist
    rows = previous_in_key(products_hist.select("id", *shown, "operation", "timestamp", "seq", here.alias("_here")),
                           ["id"], ["timestamp", "seq"], "_here", "timestamp", out="_before")
    timeline = Window.partitionBy("id").orderBy("timestamp", "seq")
    return (rows.where(~F.col("_here").eqNullSafe(F.col("_before")))
            .withColumns({"version": F.count("_here").over(timeline).cast("int"),
                          "valid_to": F.lead("timestamp").over(timeline)})
            .where(live)
            .select(F.col("id").cast("bigint").alias("id"), "version", *shown,
                    F.col("timestamp").alias("valid_from"), "valid_to"))


def order_status_transitions(orders_hist: DataFrame) -> DataFrame:
    """Counts and mean dwell time (hours) of each status change between consecutive
    versions of an order; deletes take part like other versions."""
    pair = F.struct(F.col("status").alias("status"), F.col("timestamp").alias("ts"))
    rows = previous_in_key(orders_hist.select("id", "status", "timestamp", "seq",
                                              pair.alias("_here")),
                           ["id"], ["timestamp", "seq"], "_here", "timestamp", out="_prev")
    moved = F.col("has_prev") & ~F.col("status").eqNullSafe(F.col("_prev.status"))
    return (rows.where(moved)
            .groupBy(F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.avg((F.col("timestamp") - F.col("_prev.ts")) / F.lit(3_600_000.0)).alias("mean_hours")))


def key_change_edges(events: DataFrame, specs=SHOP) -> DataFrame:
    """Primary-key changes (table, old id -> new id); an old id keeps its latest edge."""
    rows = drop_repeated_deliveries(events.where(F.col("operation") == "UPDATE"))
    edges = None
    for s in specs:
        b, a = F.col("before")[s.branch]["id"], F.col("after")[s.branch]["id"]
        e = (rows.where((F.col("table_name") == s.table) & b.isNotNull() & a.isNotNull() & (b != a))
                 .select(F.lit(s.table).alias("table_name"), b.alias("old_id"), a.alias("new_id"),
                         "timestamp", "seq"))
        edges = e if edges is None else edges.unionByName(e)
    return latest_by_key(edges, ["table_name", "old_id"], ["timestamp", "seq"], ["new_id"])


def _jump(state: DataFrame) -> DataFrame:
    """One pointer-doubling round: every unfinished node jumps to where its target's
    jump ends, adding the target's steps and the minimum id seen on the way."""
    look = state.select(F.col("table_name").alias("_t"), F.col("x").alias("_y"),
                        F.col("j").alias("_j2"), F.col("steps").alias("_s2"),
                        F.col("done").alias("_d2"), F.col("m").alias("_m2"))
    joined = state.join(look, (state["table_name"] == look["_t"]) & (state["j"] == look["_y"]), "left")
    live = ~F.col("done")
    return joined.select(
        "table_name", "x",
        F.when(live, F.col("_j2")).otherwise(F.col("j")).alias("j"),
        F.when(live, F.col("steps") + F.col("_s2")).otherwise(F.col("steps")).alias("steps"),
        F.when(live, F.col("_d2")).otherwise(F.col("done")).alias("done"),
        F.when(live, F.least("m", "_m2")).otherwise(F.col("m")).alias("m"))


def _double_until(state: DataFrame, finished, max_rounds: int = 64) -> DataFrame:
    for _ in range(max_rounds):
        state = _jump(state).checkpoint()
        if state.where(~finished).isEmpty():
            break
    return state


def resolve_id_changes(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Follow chains of key changes to the key each old key finally carries.

    Each key has at most one outgoing edge, so the edges form a functional graph and
    pointer doubling resolves every chain in log2(longest chain) rounds of one self-join
    each, lineage cut by ``checkpoint()`` per round:

    1. every node jumps 1, 2, 4, ... steps until it reaches a key without an edge (final
       key and hops found) or has taken at least as many steps as there are keys, which
       only a path that runs into a cycle can do; such a node then sits on its cycle;
    2. the cycle nodes are exactly the nodes those paths stop on; a cycle's label is the
       smallest id on it (the minimum carried along the jumps) and its length the number
       of its nodes;
    3. a second doubling counts the steps from each node to its cycle. A path that returns
       to a visited key has no final key and hops = steps to the cycle + cycle length - 1,
       the edges followed before the repeat.
    """
    work_root(spark)
    edges = key_change_edges(events).select(
        "table_name", F.col("old_id").alias("x"), F.col("new_id").alias("nxt")).checkpoint()
    sources = edges.select("table_name", "x")
    ends = (edges.select("table_name", F.col("nxt").alias("x")).distinct()
            .join(sources, ["table_name", "x"], "left_anti"))
    edge_state = (edges.join(ends.withColumn("_end", F.lit(True)).withColumnRenamed("x", "nxt"),
                             ["table_name", "nxt"], "left")
                  .select("table_name", "x", F.col("nxt").alias("j"), F.lit(1).cast("long").alias("steps"),
                          F.coalesce("_end", F.lit(False)).alias("done"), F.col("x").alias("m")))
    end_state = ends.select("table_name", "x", F.col("x").alias("j"), F.lit(0).cast("long").alias("steps"),
                            F.lit(True).alias("done"), F.col("x").alias("m"))
    nodes = edge_state.unionByName(end_state).checkpoint()
    n_nodes = nodes.count()
    state = _double_until(nodes, F.col("done") | (F.col("steps") >= F.lit(n_nodes)))

    resolved = state.where(F.col("done")).join(sources, ["table_name", "x"], "left_semi").select(
        "table_name", F.col("x").alias("old_id"), F.col("j").alias("final_id"), "steps")
    looping = state.where(~F.col("done"))
    cycle = looping.select("table_name", F.col("j").alias("x")).distinct()
    labels = cycle.join(state.select("table_name", "x", F.col("m").alias("label")), ["table_name", "x"])
    lengths = labels.groupBy("table_name", "label").agg(F.count(F.lit(1)).alias("cycle_len"))
    on_cycle = labels.select("table_name", "x", F.lit(True).alias("_c"))
    to_cycle = (edges.join(looping.select("table_name", "x"), ["table_name", "x"], "left_semi")
                .join(on_cycle, ["table_name", "x"], "left")
                .join(on_cycle.withColumnRenamed("x", "nxt").withColumnRenamed("_c", "_nc"),
                      ["table_name", "nxt"], "left")
                .select("table_name", "x",
                        F.when(F.col("_c"), F.col("x")).otherwise(F.col("nxt")).alias("j"),
                        F.when(F.col("_c"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("steps"),
                        (F.col("_c").isNotNull() | F.col("_nc").isNotNull()).alias("done"),
                        F.col("x").alias("m"))).checkpoint()
    tails = _double_until(to_cycle, F.col("done"))
    entry = looping.select("table_name", "x", F.col("j").alias("_on"))
    cyclic = (tails.select("table_name", "x", F.col("steps").alias("tail"))
              .join(entry, ["table_name", "x"])
              .join(labels.select("table_name", F.col("x").alias("_on"), "label"), ["table_name", "_on"])
              .join(lengths, ["table_name", "label"])
              .select("table_name", F.col("x").alias("old_id"), F.lit(None).cast("int").alias("final_id"),
                      (F.col("tail") + F.col("cycle_len") - 1).alias("steps")))
    return resolved.unionByName(cyclic).select(
        "table_name", "old_id", "final_id", F.col("steps").cast("int").alias("hops"))
