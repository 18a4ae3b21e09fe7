"""Skew-safe ordered scans over per-key histories.

A window ``partitionBy(key).orderBy(time)`` sends all versions of a key to one task; the
flash-sale product alone is a tenth of all change rows, and any hot key can be far more.
These operators split each key's timeline into time buckets instead:

1. rows shuffle once on ``(key, bucket)``; the windows run per (key, bucket), so a hot key
   spreads over as many tasks as it has buckets;
2. the first row of each (key, bucket) also carries the bucket's summary (its last value),
   so the summary comes from the already partitioned rows, without another scan;
3. a window over the summaries, per key ordered by bucket, carries values across bucket
   boundaries. A key has at most (time span / bucket width) summaries, however many
   versions it has;
4. the carried values join back on ``(key, bucket)``. The big side is already
   partitioned on exactly these columns, so only the small summary moves.

Buckets adapt to density: rows are first counted per (key, hour), an aggregate that
combines map-side, and only hours holding more than ``max_rows`` rows of one key (a flash
sale) are cut into finer time slices, a power of two per hour, down to one millisecond.
The bucket is the pair (hour, slice), ordered lexicographically.

Keys are compared null-safely (rows without a key form one group, as in SQL) through a
non-null surrogate (value or default, plus an is-null flag); using the surrogate in every
step keeps the partitioning of step 1 valid for the join of step 4.
Results are exact: the bucket is a monotone function of the ordering's leading column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One hour per coarse bucket; busier hours of one key are sliced further.
DEFAULT_BUCKET_MS = 3_600_000
# Rows of one key and bucket that one task should sort at most.
DEFAULT_MAX_ROWS = 2_000_000
_B, _F = "_bucket", "_slice"


def time_bucket(ts: Column, width_ms: int = DEFAULT_BUCKET_MS) -> Column:
    return F.floor(ts / F.lit(width_ms)).cast("long")


def _with_surrogates(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), default)) \
               .withColumn(f"_kn{i}", F.col(k).isNull())
        cols += [f"_kv{i}", f"_kn{i}"]
    return df, cols


def _bucketed(df: DataFrame, keys: list[str], time_col: str, width_ms: int,
              max_rows: int) -> tuple[DataFrame, list[str]]:
    """Adds surrogate keys, the hour bucket and, for heavy (key, hour) groups, a finer
    time slice; returns the frame and the surrogate key columns."""
    rows, sk = _with_surrogates(df.withColumn(_B, time_bucket(F.col(time_col), width_ms)), keys)
    heavy = (rows.groupBy(*sk, _B).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > max_rows)
             .select(*sk, _B, F.least(F.lit(width_ms), F.pow(F.lit(2), F.ceil(
                 F.log2(F.col("_n") / F.lit(max_rows))))).cast("long").alias("_parts")))
    # Every heavy group holds more than max_rows rows, so the table has at most
    # (rows / max_rows) entries: about 500,000 for 10^12 rows at the default. That bound
    # makes it safe to broadcast, and the big side keeps its partitioning.
    heavy = F.broadcast(heavy)
    offset = F.col(time_col) - F.col(_B) * F.lit(width_ms)
    rows = rows.join(heavy, [*sk, _B], "left").withColumn(
        _F, F.coalesce(F.floor(offset * F.col("_parts") / F.lit(width_ms)), F.lit(0)).cast("long"))
    return rows.drop("_parts"), sk


def _carry_back(rows: DataFrame, sk: list[str], carry: Column) -> DataFrame:
    """Joins each row with the value carried into its (key, bucket) from earlier buckets."""
    summary = rows.where(F.col("_rn") == 1).select(*sk, _B, _F, "_blast")
    order = Window.partitionBy(*sk).orderBy(_B, _F)
    carried = summary.select(*sk, _B, _F, carry.over(order).alias("_carry"))
    return rows.join(carried, [*sk, _B, _F], "left")


def previous_in_key(df: DataFrame, keys: list[str], order: list[str], value: str,
                    time_col: str, width_ms: int = DEFAULT_BUCKET_MS,
                    out: str = "prev", max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Adds ``out`` = ``value`` of the previous row of the same key in ``order`` and
    ``has_prev`` (False on a key's first row). ``order`` must start with ``time_col``."""
    rows, sk = _bucketed(df, keys, time_col, width_ms, max_rows)
    in_bucket = Window.partitionBy(*sk, _B, _F).orderBy(*order)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    boxed = F.struct(F.col(value).alias("v"))
    rows = (rows.withColumn("_rn", F.row_number().over(in_bucket))
                .withColumn("_lag", F.lag(boxed).over(in_bucket))
                .withColumn("_blast", F.last(boxed).over(whole)))
    joined = _carry_back(rows, sk, F.lag("_blast"))
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return (joined.withColumn(out, prev["v"]).withColumn("has_prev", prev.isNotNull())
                  .drop("_rn", "_lag", "_blast", "_carry", _B, _F, *sk))


def last_known(df: DataFrame, keys: list[str], order: list[str], value: str,
               time_col: str, width_ms: int = DEFAULT_BUCKET_MS, out: str = "known",
               max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Adds ``out`` = the last non-NULL ``value`` among rows of the same key up to and
    including this one in ``order``. With ``value`` set only on the rows of a looked-up
    side, this is an as-of join. ``order`` must start with ``time_col``."""
    rows, sk = _bucketed(df, keys, time_col, width_ms, max_rows)
    in_bucket = Window.partitionBy(*sk, _B, _F).orderBy(*order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumn("_rn", F.row_number().over(in_bucket))
                .withColumn("_in", F.last(F.col(value), ignorenulls=True).over(upto))
                .withColumn("_blast", F.last(F.col(value), ignorenulls=True).over(whole)))
    carry = F.last("_blast", ignorenulls=True)
    summary = rows.where(F.col("_rn") == 1).select(*sk, _B, _F, "_blast")
    before = Window.partitionBy(*sk).orderBy(_B, _F).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*sk, _B, _F, carry.over(before).alias("_carry"))
    joined = rows.join(carried, [*sk, _B, _F], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
                  .drop("_rn", "_in", "_blast", "_carry", _B, _F, *sk))


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, time_col: str,
                  width_ms: int = DEFAULT_BUCKET_MS, out: str = "total", max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Adds ``out`` = the sum of ``value`` over the rows of the same key up to and including this
    one in ``order``. ``order`` must be total and start with ``time_col``."""
    rows, sk = _bucketed(df, keys, time_col, width_ms, max_rows)
    in_bucket = Window.partitionBy(*sk, _B, _F).orderBy(*order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumn("_rn", F.row_number().over(in_bucket))
                .withColumn("_in", F.sum(value).over(upto)).withColumn("_blast", F.sum(value).over(whole)))
    before = Window.partitionBy(*sk).orderBy(_B, _F).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.where(F.col("_rn") == 1).select(*sk, _B, _F, F.sum("_blast").over(before).alias("_carry"))
    return (rows.join(carried, [*sk, _B, _F], "left")
            .withColumn(out, F.col("_in") + F.coalesce("_carry", F.lit(0)))
            .drop("_rn", "_in", "_blast", "_carry", _B, _F, *sk))
