"""Small helpers shared by the text operators: reading corpus tables and numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import work_root

# Words are runs of anything but the six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``<data_dir>/<name>.parquet``, a file or a folder of part files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the cluster's shared checkpoint folder and cuts its lineage."""
    root = work_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its store, that of the cluster's default store if it names none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return "file:///" + full.removeprefix("file:").lstrip("/") if full.startswith("file:") else full


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as make it no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_list(text: Column) -> Column:
    """The words of a text, in order; none for a NULL, empty or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only, so that the result depends on no locale or Unicode version."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def numbered(df: DataFrame, *order: Column | str, out: str = "position") -> DataFrame:
    """Adds each row's position (from 0, without gaps) in the given total order.

    Rows are range-partitioned and sorted, so no task holds more than its range. The row
    count of each partition, one row per partition, gives every partition its offset.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.monotonically_increasing_id()
    ranged = saved(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("_part", F.shiftright(at, 33))
                   .withColumn(out, at.bitwiseAND(F.lit((1 << 33) - 1))))
    before = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before")))
    return (ranged.join(F.broadcast(before), "_part")
            .withColumn(out, F.col(out) + F.col("_before")).drop("_part", "_before"))
