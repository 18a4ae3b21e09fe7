"""The net difference of the warehouse between two instants, for loading a downstream copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.bronze import history
from tidemark.spec import SHOP

# every table's columns once, in table order
VALUES = {c: s.typed(c) for s in SHOP for c in s.current}


def net_changes(events: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """One row per table and id whose current state differs between the two instants (epoch ms,
    inclusive): INSERT and UPDATE with the values at ``to_ms``, DELETE without values.

    Both states come from one aggregate over one scan. What was undone in between gives no row.
    """
    seen = events.where(F.col("timestamp") <= F.lit(max(from_ms, to_ms)))
    found = []
    for s in SHOP:
        version = F.struct(*s.current, "operation")

        def state(ms: int) -> Column:
            return F.max_by(version, F.when(F.col("timestamp") <= F.lit(ms), F.struct("timestamp", "seq")))

        def row(side: str) -> Column:  # NULL where the row does not exist
            return F.when(F.col(side)["operation"] != "DELETE", F.struct(*[F.col(side)[c].alias(c) for c in s.current]))

        both = (history(seen, s, dedup=False, columns=s.current).groupBy(F.col("id").cast("bigint").alias("id"))
                .agg(state(from_ms).alias("old"), state(to_ms).alias("new"))
                .select("id", row("old").alias("old"), row("new").alias("new")))
        kind = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
        found.append(both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.lit(s.table).alias("table_name"), "id", kind.alias("operation"),
            *[(F.col("new")[c] if c in s.current else F.lit(None)).cast(t).alias(c) for c, t in VALUES.items()]))
    return reduce(DataFrame.unionByName, found)


def load_changes(copy: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """A downstream copy of one table brought up to date. Loading the same changes again alters nothing."""
    mine = changes.where(F.col("table_name") == table)
    ids = mine.select(F.col("id").alias("_id"))
    return (copy.join(ids, copy["id"].eqNullSafe(ids["_id"]), "left_anti")
            .unionByName(mine.where(F.col("operation") != "DELETE").select(*copy.columns)))
