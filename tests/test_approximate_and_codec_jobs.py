"""Jobs without reference SQL: approximate metrics against exact ones within their
stated error, and codec jobs against a record-by-record decode or a decode-back."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from tidemark.functions.columns import ntz_to_epoch_ms, parse_time
from tidemark.operators import bronze, gold
from tidemark.plans import jobs
from tidemark.sources.tables import read_table
from tidemark.spec import SHOP


def test_approx_distinct_orders_within_five_percent(spark, sf001):
    got = {r["product_category"]: r["approx_orders"]
           for r in jobs.approx_distinct_orders_by_category(spark, sf001).collect()}
    exact = {r["product_category"]: r["n"] for r in gold.sales_obt(read_table(spark, sf001, "cdc_events"))
             .groupBy("product_category").agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_freshness_quantiles_within_rank_tolerance(spark, sf001):
    events = bronze.drop_repeated_deliveries(read_table(spark, sf001, "cdc_events"))
    rows = []
    for s in SHOP:
        col = "created_at" if s.table == "order_items" else "updated_at"
        part = (events.where((F.col("table_name") == s.table) & F.col("operation").isin("INSERT", "UPDATE"))
                .select(F.lit(s.table).alias("t"),
                        (F.col("timestamp") - ntz_to_epoch_ms(parse_time(F.col("after")[s.branch][col])))
                        .alias("d")).where(F.col("d").isNotNull()))
        rows += [(r["t"], r["d"]) for r in part.collect()]
    got = {r["table_name"]: r for r in jobs.freshness_quantiles(spark, sf001).collect()}
    for table in {t for t, _ in rows}:
        delays = sorted(d for t, d in rows if t == table)
        assert got[table]["rows"] == len(delays)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = delays[max(0, math.floor((q - 0.01) * len(delays)) - 1)]
            hi = delays[min(len(delays) - 1, math.ceil((q + 0.01) * len(delays)))]
            assert lo <= got[table][name] <= hi
