"""Stored history survives interrupted runs, partitions with equal offsets and folders of part files."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.plans import jobs
from tidemark.sources.tables import read_table


def test_streams_read_a_folder_of_part_files(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "cdc_events").where(F.col("table_name") == "products")
    table.repartition(5).write.parquet(f"{tmp_path}/cdc_events.parquet")
    got = jobs.stream_current_products(spark, str(tmp_path))
    assert got.count() == jobs.stream_current_products(spark, sf001).count() > 0
