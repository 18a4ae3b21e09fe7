"""Builders for small hand-made change envelopes (all values are made up for tests)."""

from __future__ import annotations

from tidemark.spec import BY_TABLE, SHOP, envelope_schema


def image(table: str, *values):
    """Entity union with only ``table``'s branch set, from values in column order
    (missing trailing columns are NULL)."""
    spec = BY_TABLE[table]
    row = {c: (values[i] if i < len(values) else None) for i, (c, _) in enumerate(spec.columns)}
    return {s.branch: (row if s.table == table else None) for s in SHOP}


def event(seq, ts, table, operation, before=None, after=None, partition=0):
    return {"seq": seq, "partition": partition, "table_name": table, "operation": operation,
            "timestamp": ts, "before": before, "after": after}


def frame(spark, events):
    return spark.createDataFrame(events, envelope_schema())
