"""Change capture: replication messages to keyed change envelopes.

RELATION messages name the columns of a relation id; every later row change of that id
maps its positional tuples by those names until the next RELATION message replaces them.
Changes are matched to their metadata version with an as-of lookup on ``seq``. Relation
metadata is bounded by the number of schema versions, not by the data, so it is
broadcast after a size check; past the limit the lookup runs as a skew-safe ordered scan
(``last_known``) instead, because a plain shuffle on relation id would put each table's
changes in one task.

Values are mapped as the capture process sends them: NULL text as '', and integers that
are NULL or do not parse as 0 (the wire format cannot tell these apart).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import last_known
from tidemark.spec import INT, SHOP, entity_struct

CHANGE_KINDS = ("INSERT", "UPDATE", "DELETE")
# Largest number of relation versions broadcast to every task.
MAX_BROADCAST_VERSIONS = 100_000


def keep_row_changes(feed: DataFrame) -> DataFrame:
    """Row changes only: transaction markers and truncates carry no row and are dropped;
    relation messages are metadata (see ``relation_versions``)."""
    return feed.where(F.col("kind").isin(*CHANGE_KINDS))


def relation_versions(feed: DataFrame) -> DataFrame:
    """Each RELATION message with the seq range in which its column names apply."""
    rel = feed.where(F.col("kind") == "RELATION").select("seq", "relation_id", "table_name", "columns")
    nxt = F.lead("seq").over(Window.partitionBy("relation_id").orderBy("seq"))
    return rel.select("relation_id", "table_name", "columns",
                      F.col("seq").alias("valid_from_seq"), nxt.alias("valid_to_seq"))


def changes_with_metadata(feed: DataFrame) -> DataFrame:
    """Row changes with the metadata version in force (``table_name``, ``columns``);
    both NULL when the relation was never described before the change."""
    changes = keep_row_changes(feed).drop("table_name", "columns")
    versions = relation_versions(feed)
    # one version per RELATION message: count those rows, a filtered scan of one column
    if feed.where(F.col("kind") == "RELATION").count() <= MAX_BROADCAST_VERSIONS:
        v = versions.select(F.col("relation_id").alias("_rid"), "table_name", "columns",
                            "valid_from_seq", "valid_to_seq")
        cond = ((changes["relation_id"] == v["_rid"]) & (changes["seq"] > v["valid_from_seq"])
                & (v["valid_to_seq"].isNull() | (changes["seq"] < v["valid_to_seq"])))
        return changes.join(F.broadcast(v), cond, "left").drop("_rid", "valid_from_seq", "valid_to_seq")
    meta = feed.where(F.col("kind") == "RELATION").select(
        "seq", "relation_id", F.struct("table_name", "columns").alias("_meta"))
    both = changes.withColumn("_meta", F.lit(None).cast(meta.schema["_meta"].dataType)) \
                  .unionByName(meta, allowMissingColumns=True)
    looked = last_known(both, ["relation_id"], ["seq"], "_meta", "seq",
                        width_ms=1_000_000, out="_known")
    return (looked.where(F.col("kind").isin(*CHANGE_KINDS))
            .select(*changes.columns, F.col("_known.table_name").alias("table_name"),
                    F.col("_known.columns").alias("columns")))


def _reason() -> Column:
    n = F.size("columns")
    bad_len = ((F.col("old").isNotNull() & (F.size("old") != n))
               | (F.col("new").isNotNull() & (F.size("new") != n)))
    return (F.when(F.col("columns").isNull(), F.lit("no_metadata"))
             .when(F.size(F.array_distinct("columns")) != n, F.lit("duplicate_columns"))
             .when(bad_len, F.lit("length_mismatch")))


def capture_rejects(feed: DataFrame) -> DataFrame:
    """Changes that cannot become envelopes, with the first reason that applies."""
    return (changes_with_metadata(feed).withColumn("reason", _reason())
            .where(F.col("reason").isNotNull()).select("seq", "relation_id", "kind", "reason"))


def _value(tuple_col: str, name: str, kind: str) -> Column:
    pos = F.array_position(F.col("columns"), F.lit(name))
    raw = F.when(pos > 0, F.element_at(F.col(tuple_col), pos.cast("int")))
    if kind == INT:
        return F.coalesce(raw.try_cast("int"), F.lit(0))
    return F.coalesce(raw, F.lit(""))


def map_tuple(spec, tuple_col: str) -> Column:
    """One table's row struct from a positional tuple, matched to the column names in
    force by name: reordered columns work, extra columns are ignored, missing ones
    read as '' or 0."""
    return F.struct(*[_value(tuple_col, c, k).alias(c) for c, k in spec.columns])


def _image(tuple_col: str) -> Column:
    """Entity union from a positional tuple: only the branch of the change's table."""
    branches = []
    for s in SHOP:
        row = map_tuple(s, tuple_col)
        branches.append(F.when((F.col("table_name") == s.table) & F.col(tuple_col).isNotNull(), row)
                        .alias(s.branch))
    known = F.col("table_name").isin([s.table for s in SHOP]) & F.col(tuple_col).isNotNull()
    return F.when(known, F.struct(*branches)).cast(entity_struct())


def routing_key(specs=SHOP) -> Column:
    """``<table>:<id>`` of the row (after, or before for a DELETE); ``unknown:0`` otherwise."""
    key = F.lit(None).cast("string")
    for s in specs:
        img = F.when(F.col("operation") == "DELETE", F.col("before")[s.branch]) \
               .otherwise(F.col("after")[s.branch])
        key = F.when((F.col("table_name") == s.table) & img.isNotNull(),
                     F.concat(F.lit(f"{s.table}:"), img["id"].cast("string"))).otherwise(key)
    return F.coalesce(key, F.lit("unknown:0"))


def capture_changes(feed: DataFrame) -> DataFrame:
    """Envelopes of all row changes that map cleanly: seq, table_name, operation,
    timestamp (capture time), before, after and the routing key. BEGIN, COMMIT and
    TRUNCATE messages carry no row and are not published."""
    ok = changes_with_metadata(feed).where(_reason().isNull())
    op = F.col("kind")
    env = ok.select(
        "seq", "table_name", op.alias("operation"), F.col("captured_at").alias("timestamp"),
        F.when(op.isin("UPDATE", "DELETE"), _image("old")).alias("before"),
        F.when(op.isin("INSERT", "UPDATE"), _image("new")).alias("after"))
    return env.withColumn("key", routing_key())


def unmapped_values(feed: DataFrame) -> DataFrame:
    """Values that envelopes have no field for: those of new columns, and all of unknown tables.

    One row per change and such column, with its text before and after the change.
    """
    rows = changes_with_metadata(feed).where(_reason().isNull())

    def known(column: Column) -> Column:
        hits = [(F.col("table_name") == s.table) & column.isin([c for c, _ in s.columns]) for s in SHOP]
        return F.coalesce(reduce(Column.__or__, hits), F.lit(False))

    values = F.transform("columns", lambda c, i: F.struct(
        c.alias("column_name"), F.get("old", i).alias("old_value"), F.get("new", i).alias("new_value")))
    at = F.array_position("columns", F.lit("id")).cast("int") - 1
    row_id = F.when(F.col("kind") == "DELETE", F.get("old", at)).otherwise(F.get("new", at))
    return (rows.select("seq", "table_name", F.col("kind").alias("operation"), row_id.alias("row_id"),
                        F.explode(F.filter(values, lambda v: ~known(v["column_name"]))).alias("v"))
            .select("seq", "table_name", "operation", "row_id", "v.*"))


def schema_changes(feed: DataFrame) -> DataFrame:
    """Columns added or removed (and reordering) between consecutive relation versions."""
    rel = feed.where(F.col("kind") == "RELATION").select("seq", "relation_id", "table_name", "columns")
    prev = F.lag("columns").over(Window.partitionBy("relation_id").orderBy("seq"))
    rows = rel.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    added = F.filter("columns", lambda x: ~F.array_contains(F.col("_prev"), x))
    removed = F.filter("_prev", lambda x: ~F.array_contains(F.col("columns"), x))
    common_new = F.filter("columns", lambda x: F.array_contains(F.col("_prev"), x))
    common_old = F.filter("_prev", lambda x: F.array_contains(F.col("columns"), x))
    return rows.select("relation_id", "table_name", "seq", added.alias("added"),
                       removed.alias("removed"), (common_new != common_old).alias("order_changed"))


def _tuple_bytes(c: str) -> Column:
    return F.aggregate(F.coalesce(F.col(c), F.array().cast("array<string>")), F.lit(0).cast("long"),
                       lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)).cast("long"))


def slot_backlog(feed: DataFrame) -> DataFrame:
    """Unpublished row changes waiting in the replication slot, per table."""
    rows = changes_with_metadata(feed)
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(_tuple_bytes("old") + _tuple_bytes("new")).cast("bigint").alias("bytes"),
        F.min("captured_at").alias("oldest_captured_at"),
        F.max("captured_at").alias("newest_captured_at"))


TRIGGERED_TABLES = ("users", "products", "orders")


def touch_updated_at(envelopes: DataFrame, now: Column) -> DataFrame:
    """The source's update trigger: UPDATEs of users, products and orders get
    ``updated_at = now``; items have no such column and are never stamped."""
    rows = envelopes.where((F.col("operation") == "UPDATE")
                           & F.col("table_name").isin(*TRIGGERED_TABLES))
    after_id = F.lit(None).cast("int")
    for s in SHOP:
        if s.table in TRIGGERED_TABLES:
            after_id = F.when(F.col("table_name") == s.table, F.col("after")[s.branch]["id"]).otherwise(after_id)
    return rows.select("seq", "table_name", after_id.alias("id"), now.cast("timestamp_ntz").alias("updated_at"))


def stamp_updated_at(envelopes: DataFrame, now: Column) -> DataFrame:
    """Envelopes with the trigger applied to ``after.<branch>.updated_at`` (one projection
    with one case per stamped table, so the image expression is not nested per table)."""
    stamp = F.date_format(now, "yyyy-MM-dd HH:mm:ss.SSS")
    after = F.col("after")
    stamped = None
    for s in SHOP:
        if s.table not in TRIGGERED_TABLES:
            continue
        hit = (F.col("operation") == "UPDATE") & (F.col("table_name") == s.table) \
            & after[s.branch].isNotNull()
        value = after.withField(f"{s.branch}.updated_at", stamp)
        stamped = F.when(hit, value) if stamped is None else stamped.when(hit, value)
    return envelopes.withColumn("after", stamped.otherwise(after))
