"""Current state as a stored table that is updated bucket by bucket.

Rows are dealt into a fixed number of buckets by a hash of their id. A batch of changes reads and
rewrites only the buckets that its ids fall into, under the number of the batch, and then
publishes a manifest: one row that names the version of every bucket. Readers take the newest
manifest, so they see all of a batch or none of it, and a run that is cut short changes nothing.
Older versions stay until a later clean-up outside this library.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.silver import latest_by_key

BUCKETS = 16  # for small tables; a large one should start with as many as keep a bucket within a task
_MANIFEST = "version bigint, buckets int, places map<int, bigint>, columns string"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, path: str, below: int | None = None) -> Row | None:
    """The newest manifest, or the newest one before version ``below``."""
    try:
        found = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    except AnalysisException:
        return None
    if below is not None:
        found = found.where(F.col("version") < below)
    return found.orderBy(F.desc("version")).first()


def _rows(spark: SparkSession, path: str, manifest: Row, only: set[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(manifest["columns"]))
    files = [f"{path}/data/v={version}/bucket={bucket}" for bucket, version in sorted(manifest["places"].items())
             if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def _publish(spark: SparkSession, path: str, manifest: tuple) -> None:
    """Swaps the state to a new version: the one file of the manifest appears as a whole."""
    spark.createDataFrame([manifest], _MANIFEST).coalesce(1).write.mode("overwrite").parquet(f"{path}/manifest/v={manifest[0]}")


def read_state(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The stored rows, deleted ones included, as of the newest version (before ``below`` when
    given); None if there is no such version."""
    manifest = _manifest(spark, path, below)
    return None if manifest is None else _rows(spark, path, manifest)


def merge_changes(spark: SparkSession, path: str, changes: DataFrame, version: int, buckets: int = BUCKETS) -> DataFrame:
    """Folds ``changes`` (``id``, values, ``operation``, ``timestamp``, ``seq``) into the state and
    returns the new state.

    Version n is built from the newest version before it, so a repeated batch writes the same
    version again. The newest ``(timestamp, seq)`` of an id wins, whichever batch brought it. The
    first version fixes the number of buckets; each should fit a task.
    """
    before = _manifest(spark, path, version)
    buckets = before["buckets"] if before else buckets
    values = [c for c in changes.columns if c != "id"]
    changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = {r["b"] for r in changes.select(_bucket(buckets).alias("b")).distinct().collect()}
        places = dict(before["places"]) if before else {}
        if touched:
            rows = changes
            if before:
                rows = rows.unionByName(_rows(spark, path, before, touched))
            latest = latest_by_key(rows, ["id"], ["timestamp", "seq"], values).withColumn("bucket", _bucket(buckets))
            (latest.repartition(min(len(touched), buckets), "bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{path}/data/v={version}"))
            places |= dict.fromkeys(touched, version)
        _publish(spark, path, (version, buckets, places, changes.schema.json()))
    finally:
        changes.unpersist()
    return read_state(spark, path, version + 1)
