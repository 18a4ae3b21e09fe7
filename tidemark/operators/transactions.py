"""Transactions in the replication log: changes between a BEGIN and its COMMIT belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import last_known, previous_in_key, running_total
from tidemark.spec import OPERATIONS

# Log positions that one task orders together.
LOG_RANGE = 1 << 20


def assign_transactions(changes: DataFrame, width: int = LOG_RANGE) -> DataFrame:
    """Every INSERT, UPDATE and DELETE of the log with the transaction it belongs to: ``seq, kind,
    begin_seq, commit_seq, position, changes``.

    A transaction is committed if the first BEGIN or COMMIT after its BEGIN is a COMMIT. Changes
    of an unfinished one have no ``commit_seq``, and those outside any no ``begin_seq`` either.
    Positions come from one running count over the log, so a transaction of any size, a bulk
    load for example, is never gathered in one task.
    """
    log = (changes.where(F.col("kind").isin("BEGIN", "COMMIT", *OPERATIONS))
           .select(F.lit(0).alias("log"), "seq", "kind", F.col("kind").isin(*OPERATIONS).cast("bigint").alias("one")))
    log = running_total(log, ["log"], ["seq"], "one", "seq", width, out="n")
    mark = F.struct("seq", "kind", "n")
    log = log.withColumn("mark", F.when(F.col("one") == 0, mark)).checkpoint()
    ends = (previous_in_key(log.where("one = 0"), ["log"], ["seq"], "mark", "seq", width, out="begin")
            .where("kind = 'COMMIT' and begin.kind = 'BEGIN'")
            .select(F.col("begin.seq").alias("_begin"), F.col("seq").alias("commit_seq"), (F.col("n") - F.col("begin.n")).alias("_all")))
    rows = last_known(log, ["log"], ["seq"], "mark", "seq", width, out="last").where("one = 1")
    begin = F.when(F.col("last.kind") == "BEGIN", F.col("last.seq"))
    rows = rows.select("seq", "kind", begin.alias("begin_seq"), (F.col("n") - F.col("last.n")).alias("_nth"))
    held = F.col("commit_seq").isNull()
    return rows.join(ends, rows["begin_seq"] == ends["_begin"], "left").select(
        "seq", "kind", "begin_seq", "commit_seq", F.when(~held, F.col("_nth")).alias("position"),
        F.when(~held, F.col("_all")).alias("changes"))
