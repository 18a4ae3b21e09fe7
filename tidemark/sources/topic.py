"""The keyed change topic: publishing and reading records.

On a cluster with the Kafka connector the topic is Kafka (``write_kafka`` /
``stream_kafka``). The same records can live in a folder of Parquet segments, one
sub-folder per topic partition, which is what local runs and tests use: records of a key
always land in one topic partition and, inside it, in seq order across segment files
(segments are range-partitioned on ``(partition, seq)``, so a hot key spreads over many
segments instead of one writer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.codec import encode_envelopes
from tidemark.session import work_root

TOPIC = "cdc-events"
TOPIC_PARTITIONS = 3

RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()), T.StructField("partition", T.IntegerType())])


def partition_for(key, partitions: int = TOPIC_PARTITIONS):
    """Topic partition of a key: a stable hash, so every record of a key shares it."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def to_records(encoded: DataFrame, partitions: int = TOPIC_PARTITIONS) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): ``seq, key, value, partition`` of encoded envelopes, and failures."""
    records = (encoded.where(F.col("error").isNull())
               .select("seq", F.col("key").cast("binary").alias("key"), "value",
                       partition_for(F.col("key"), partitions).alias("partition")))
    rejects = encoded.where(F.col("error").isNotNull()).select("seq", "key", "error")
    return records, rejects


def partition_by_key(records: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Assigns each record its key's topic partition and orders each partition by seq,
    so all changes of a row travel through one partition in log order."""
    return (records.withColumn("partition", partition_for(F.col("key"), partitions))
            .repartitionByRange("partition", "seq").sortWithinPartitions("partition", "seq"))


def write_topic(records: DataFrame, path: str) -> None:
    """Appends ``seq, key, value, partition`` records to a topic folder."""
    write_segments(records, path)


def write_segments(records: DataFrame, path: str, order_col: str = "seq",
                   segments: int | None = None) -> None:
    """Writes records as ordered segment files under ``path/partition=N``."""
    n = segments or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (records.repartitionByRange(n, "partition", order_col)
            .sortWithinPartitions("partition", order_col)
            .write.mode("append").partitionBy("partition").parquet(path))


def publish(envelopes: DataFrame, topic_path: str, rejects_path: str,
            partitions: int = TOPIC_PARTITIONS) -> None:
    """Encodes envelopes and appends them to the topic folder; failures to rejects."""
    work_root(envelopes.sparkSession)
    # encoded once, for the topic and for the rejects
    records, rejects = to_records(encode_envelopes(envelopes).checkpoint(), partitions)
    write_segments(records, topic_path)
    rejects.write.mode("append").parquet(rejects_path)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def write_kafka(records: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publishes ``key, value`` records to Kafka (needs the spark-sql-kafka package)."""
    (records.select("key", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def stream_kafka(spark: SparkSession, servers: str, topic: str = TOPIC) -> DataFrame:
    """The topic as a stream of ``offset, partition, key, value, topic, timestamp``."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
            .select("offset", "partition", "key", "value", "topic", "timestamp"))
