"""Bronze: append-only history tables flattened from change envelopes.

Each history table keeps every version of every row with its operation, capture time
and log position (``seq``). Two modes:

* ``clean`` (default) keeps what the source said: a DELETE is described by its
  ``before`` image, a primary-key change also retires the old id with a DELETE row,
  a record consumed twice (same topic partition and offset) counts once, money and row
  times are typed and NULL stays NULL.
* ``compat`` builds the compatible after-only layout exactly: values come from ``after``
  only, NULL becomes 0 or '', deletes land as a phantom id 0 and repeats are kept.

All of it is narrow work (filter, project, one ``explode``) except the optional removal
of repeated deliveries, which shuffles on ``(partition, seq)``: a near-unique key, so the
shuffle is balanced however skewed the row keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import compat_default, image, row_field, typed
from tidemark.spec import BY_TABLE, SHOP, TableSpec

CLEAN, COMPAT = "clean", "compat"


def drop_repeated_deliveries(events: DataFrame) -> DataFrame:
    """Keep one row per consumed record: copies share topic partition and offset."""
    return events.dropDuplicates(["partition", "seq"])


def history(events: DataFrame, spec: TableSpec, mode: str = CLEAN,
            dedup: bool = True, columns: tuple[str, ...] | None = None,
            with_partition: bool = False) -> DataFrame:
    """History rows of one table from consumed envelopes.

    ``columns`` narrows the payload (for callers that need only a few columns, so the
    scan reads only those leaves of the nested images). ``with_partition`` keeps the topic
    partition, which together with ``seq`` identifies a record in storage. Repeated
    deliveries are dropped after the row versions are cut out of the images, so the shuffle
    carries only the columns asked for.
    """
    cols = tuple(columns or spec.history)
    if "id" not in cols:
        cols = ("id",) + cols
    rows = events.where(F.col("table_name") == spec.table)
    if mode == COMPAT:
        after = image(spec, "after")
        return rows.select(
            *[compat_default(after[c], spec.kinds[c]).alias(c) for c in cols],
            "operation", "timestamp", "seq")
    kinds = spec.kinds
    before = image(spec, "before")
    after = image(spec, "after")
    current = F.struct(*[typed(row_field(spec, c), kinds[c]).alias(c) for c in cols],
                       F.col("operation").alias("operation"))
    retired = F.struct(*[typed(before[c], kinds[c]).alias(c) for c in cols],
                       F.lit("DELETE").alias("operation"))
    # An UPDATE that changes the primary key also retires the old key.
    key_moved = (F.col("operation") == "UPDATE") & (before["id"] != after["id"])
    versions = F.array(current, F.when(key_moved, retired))
    source = ["partition"] if "partition" in events.columns else []
    rows = rows.select(versions.alias("versions"), "timestamp", "seq", *source)
    if dedup and source:
        rows = drop_repeated_deliveries(rows)
    return (rows.select(F.explode("versions").alias("v"), "timestamp", "seq", *source)
                .where(F.col("v").isNotNull())
                .select(*[F.col("v")[c].alias(c) for c in cols],
                        F.col("v")["operation"].alias("operation"), "timestamp", "seq",
                        *(source if with_partition else [])))


def users_history(events: DataFrame, mode: str = CLEAN) -> DataFrame:
    return history(events, BY_TABLE["users"], mode)


def products_history(events: DataFrame, mode: str = CLEAN) -> DataFrame:
    return history(events, BY_TABLE["products"], mode)


def orders_history(events: DataFrame, mode: str = CLEAN) -> DataFrame:
    return history(events, BY_TABLE["orders"], mode)


def order_items_history(events: DataFrame, mode: str = CLEAN) -> DataFrame:
    return history(events, BY_TABLE["order_items"], mode)




def history_keys(events: DataFrame, specs=SHOP) -> DataFrame:
    """``table_name, id, operation, timestamp, seq`` of all four histories in one pass.

    One scan and one projection: every record yields its row (and the DELETE of a
    retired key), whatever its table, so the histories need not be unioned.
    """
    known = F.col("table_name").isin([s.table for s in specs])
    rows = events.where(known)
    cur_id = F.lit(None).cast("int")
    before_id = F.lit(None).cast("int")
    after_id = F.lit(None).cast("int")
    for s in specs:
        is_t = F.col("table_name") == s.table
        cur_id = F.when(is_t, row_field(s, "id")).otherwise(cur_id)
        before_id = F.when(is_t, image(s, "before")["id"]).otherwise(before_id)
        after_id = F.when(is_t, image(s, "after")["id"]).otherwise(after_id)
    key_moved = (F.col("operation") == "UPDATE") & (before_id != after_id)
    versions = F.array(F.struct(cur_id.alias("id"), F.col("operation").alias("operation")),
                       F.when(key_moved, F.struct(before_id.alias("id"),
                                                  F.lit("DELETE").alias("operation"))))
    source = ["partition"] if "partition" in events.columns else []
    rows = rows.select("table_name", versions.alias("versions"), "timestamp", "seq", *source)
    if source:
        rows = drop_repeated_deliveries(rows)
    return (rows.select("table_name", F.explode("versions").alias("v"), "timestamp", "seq")
                .where(F.col("v").isNotNull())
                .select("table_name", F.col("v")["id"].alias("id"),
                        F.col("v")["operation"].alias("operation"), "timestamp", "seq"))
