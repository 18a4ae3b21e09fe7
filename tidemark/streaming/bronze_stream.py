"""Streaming Bronze: the topic, decoded once per micro-batch, into four history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.warehouse import bronze_keys, ingest_records
from tidemark.streaming.runner import run_available, run_some_batches


def bronze_writer(records: DataFrame, root: str, max_broken: int | None = None):
    """A stream writer whose micro-batches land in the history tables under ``root``.

    Each micro-batch is decoded once (persisted), its undecodable records go to rejects,
    and every history table gets the batch's rows in its own ``batch=<id>`` folder.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        ingest_records(batch, root, batch_id, max_broken)
    return records.writeStream.foreachBatch(land)


def stream_bronze(spark: SparkSession, records: DataFrame, root: str, checkpoint: str,
                  max_broken: int | None = None) -> DataFrame:
    """Runs the Bronze stream over everything available; returns the history keys."""
    run_available(bronze_writer(records, root, max_broken), checkpoint)
    return bronze_keys(spark, root)


def resume_bronze_stream(spark: SparkSession, records_stream, root: str, checkpoint: str,
                         first_run_batches: int = 1) -> DataFrame:
    """Stops the stream after some micro-batches, restarts it from the same checkpoint
    and lets it catch up; returns the history keys written by both runs together.

    ``records_stream`` is a function returning a fresh streaming DataFrame (each run
    builds its own query on the same source).
    """
    run_some_batches(bronze_writer(records_stream(), root), checkpoint, first_run_batches)
    run_available(bronze_writer(records_stream(), root), checkpoint)
    return bronze_keys(spark, root)
