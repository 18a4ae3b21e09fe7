"""Runs that are stopped or fail while they write (rows are made up for the tests)."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F
from tidemark.session import run_together


def slow(x):
    time.sleep(60)
    return x


def test_stopping_a_stream_cancels_the_writes_of_its_batch(spark, tmp_path):
    """A stream stopped during its concurrent writes leaves none of them running, and a restart stores every row."""
    spark.range(40).coalesce(1).write.parquet(f"{tmp_path}/in")
    begun, ended = threading.Event(), threading.Event()

    def start(delay):
        def land(batch, batch_id):
            def write(name):
                rows = batch.select(F.udf(slow, "bigint")("id").alias("id")) if delay else batch
                rows.write.mode("overwrite").parquet(f"{tmp_path}/out/{name}/batch={batch_id}")
            begun.set()
            try:
                run_together(spark, [lambda: write("a"), lambda: write("b")])
            finally:
                ended.set()
        return (spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in").writeStream.foreachBatch(land)
                .option("checkpointLocation", f"{tmp_path}/cp").trigger(availableNow=True).start())

    query = start(delay=True)
    assert begun.wait(60)
    time.sleep(3)  # both writes are running now
    query.stop()
    assert ended.wait(20)
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()
    start(delay=False).awaitTermination()
    for name in "ab":
        assert spark.read.parquet(f"{tmp_path}/out/{name}").count() == 40


def test_a_failed_step_is_raised_after_the_others_have_ended(spark):
    done = []

    def fail():
        raise ValueError("made up")

    def finish():
        time.sleep(1)
        done.append(spark.range(3).count())

    with pytest.raises(ValueError, match="made up"):
        run_together(spark, [fail, finish])
    assert done == [3]
