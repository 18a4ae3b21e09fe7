"""The outage drill: stop ingestion, let the backlog grow, restart from the checkpoint and
confirm the backlog drains and the warehouse matches the source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reconcile, silver
from tidemark.plans.warehouse import consumed_offsets, event_histories, read_histories
from tidemark.spec import BY_TABLE, TABLES
from tidemark.streaming.bronze_stream import bronze_writer
from tidemark.streaming.runner import run_available, run_some_batches


def _lag(spark: SparkSession, records: DataFrame, root: str, phase: str) -> DataFrame:
    lag = reconcile.replication_lag(records, consumed_offsets(spark, root))
    return lag.select(F.lit(phase).alias("phase"), "table_name", "pending", "bytes", "age_ms")


def outage_drill(spark: SparkSession, records: DataFrame, records_stream, events: DataFrame,
                 sources: dict[str, DataFrame], root: str, checkpoint: str) -> DataFrame:
    """Runs the drill and reports, per phase and table, the pending backlog and, once
    caught up, the reconciliation of the warehouse (consumed envelopes plus everything
    streamed from the topic) against the source export.

    ``records_stream`` returns a fresh streaming read of the topic segments.
    """
    run_some_batches(bronze_writer(records_stream(), root), checkpoint, 1)
    stopped = _lag(spark, records, root, "stopped").checkpoint()
    run_available(bronze_writer(records_stream(), root), checkpoint)
    caught_up = _lag(spark, records, root, "caught_up").checkpoint()

    streamed = read_histories(spark, root)
    hist = event_histories(events)
    hist = {t: hist[t].unionByName(streamed[t].select(*hist[t].columns)) for t in TABLES}
    states = {t: silver.state_from_history(hist[t], BY_TABLE[t]) for t in TABLES}
    counts = reconcile.difference_counts(reconcile.reconcile(sources, states))
    matched = counts.select(F.lit("reconciled").alias("phase"), "table_name",
                            "source_rows", "warehouse_rows", "missing", "extra", "changed")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [stopped, caught_up, matched])
