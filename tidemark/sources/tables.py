"""Readers for the pipeline's inputs with explicit schemas.

Nothing is inferred: each input has a fixed ``StructType`` so scans prune columns and push
filters into Parquet, and a batch read and a streaming read of the same folder agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.spec import MONEY_TYPE, envelope_schema

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _ARR = T.TimestampNTZType(), T.ArrayType(T.StringType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # consumed change envelopes, with topic partition and offset (seq)
    "cdc_events": envelope_schema(),
    # raw topic records as a Kafka source returns them
    "topic_records": _schema(("offset", _L), ("partition", _I), ("key", T.BinaryType()),
                             ("value", T.BinaryType()), ("topic", _S), ("timestamp", _TS)),
    # which offsets the warehouse has stored, and when
    "ingest_batches": _schema(("batch_id", _L), ("partition", _I), ("first_offset", _L),
                              ("last_offset", _L), ("stored_at", _TS)),
    # decoded logical replication messages
    "change_feed": _schema(("seq", _L), ("captured_at", _L), ("kind", _S), ("relation_id", _L),
                           ("table_name", _S), ("columns", _ARR), ("old", _ARR), ("new", _ARR)),
    # source tables as exported from the shop database
    "shop_users": _schema(("id", _L), ("email", _S), ("full_name", _S),
                          ("created_at", _TS), ("updated_at", _TS)),
    "shop_products": _schema(("id", _L), ("name", _S), ("category", _S), ("brand", _S),
                             ("price", MONEY_TYPE), ("stock_quantity", _I),
                             ("created_at", _TS), ("updated_at", _TS)),
    "shop_orders": _schema(("id", _L), ("user_id", _L), ("total_amount", MONEY_TYPE),
                           ("status", _S), ("created_at", _TS), ("updated_at", _TS)),
    "shop_order_items": _schema(("id", _L), ("order_id", _L), ("product_id", _L),
                                ("quantity", _I), ("unit_price", MONEY_TYPE), ("created_at", _TS)),
    # order requests waiting to be priced
    "baskets": _schema(("line_id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L),
                       ("quantity", _I), ("requested_at", _TS)),
    # a supplier's price list
    "part": _schema(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S),
                    ("p_retailprice", T.DoubleType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table (``<data_dir>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Streaming read of one input table, a single file or a folder of part files.

    A file stream takes folders only, so the path is written as a pattern that matches the
    table alone. Part files that arrive later are new input of the same query. A micro-batch
    reads at most ``max_files_per_trigger`` files.
    """
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def read_changes(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """The ordered feed of replication messages (batch or stream)."""
    return stream_table(spark, data_dir, "change_feed") if streaming \
        else read_table(spark, data_dir, "change_feed")


def read_envelopes(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Consumed change envelopes (batch or stream)."""
    return stream_table(spark, data_dir, "cdc_events") if streaming \
        else read_table(spark, data_dir, "cdc_events")


def read_topic(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Retained topic records as a Kafka source returns them (batch or stream)."""
    return stream_table(spark, data_dir, "topic_records") if streaming \
        else read_table(spark, data_dir, "topic_records")
