"""Streams fed in several micro-batches give the batch result: late records, records
repeated in a later batch, and any split of the input."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tests.envelopes import event, frame, image
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming import enrich, metrics_stream, stock_alerts


@pytest.fixture(scope="module")
def split_log(spark, sf001):
    """The sf0.01 change log cut into four files by a hash of capture time (so every
    file mixes old and new changes), plus a fifth file repeating 5% of the records."""
    events = read_table(spark, sf001, "cdc_events")
    folder = tempfile.mkdtemp(prefix="tidemark-split-")
    part = F.pmod(F.xxhash64("timestamp", "table_name"), F.lit(4))
    for i in range(4):
        events.where(part == i).coalesce(1).write.parquet(f"{folder}/f{i}")
    events.sample(fraction=0.05, seed=5).coalesce(1).write.parquet(f"{folder}/f4")
    return folder, events


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMAS["cdc_events"]).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_change_rate_over_many_batches(spark, split_log):
    folder, events = split_log
    out = tempfile.mkdtemp(prefix="tidemark-rate-")
    got = metrics_stream.change_rate_per_minute(spark, _stream(spark, folder), out, f"{out}/cp")
    expected = (events.dropDuplicates(["partition", "seq"])
                .groupBy(metrics_stream.minute_of(F.col("timestamp")).alias("minute"), "table_name")
                .agg(F.count(F.lit(1)).alias("changes")))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_enriched_rows_stay_as_written(spark, tmp_path):
    """A later run adds only new items, even if old ones and older product versions arrive again."""
    def product(seq, ts, name):
        return event(seq, ts, "products", "UPDATE", image("products", 3, "old"), image("products", 3, name))

    def item(seq, ts, row_id):
        return event(seq, ts, "order_items", "INSERT", None, image("order_items", row_id, 1, 3, 2, "5.00"))

    runs = [([product(1, 10, "Lamp"), item(2, 20, 7), item(2, 20, 7)], [(7, "Lamp")]),
            ([item(2, 20, 7), product(3, 15, "Late lamp"), item(4, 30, 8)], [(7, "Lamp"), (8, "Late lamp")]),
            ([], [(7, "Lamp"), (8, "Late lamp")])]
    for number, (events, expected) in enumerate(runs):
        if events:
            frame(spark, events).coalesce(1).write.parquet(f"{tmp_path}/in/f{number}")
        got = enrich.stream_enrich(spark, _stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/cp")
        assert sorted((r.order_item_id, r.product_name) for r in got.collect()) == expected


def test_counted_offsets_are_kept_as_ranges(spark, tmp_path):
    # made-up offsets: no gap but one, delivered in two overlapping parts and out of order
    rows = lambda offsets: frame(spark, [event(o, 60_000 * (o % 3), "products", "INSERT", None, image("products", o, "a"))
                                         for o in offsets])
    rows([*range(400, 150, -1), *range(900, 950)]).coalesce(1).write.parquet(f"{tmp_path}/in/a")
    rows(range(300)).coalesce(1).write.parquet(f"{tmp_path}/in/b")
    got = metrics_stream.change_rate_per_minute(spark, _stream(spark, f"{tmp_path}/in"), str(tmp_path), f"{tmp_path}/cp")
    assert sum(r.changes for r in got.collect()) == 401 + 50
    kept = spark.read.parquet(f"{tmp_path}/ranges/v=1").select("first_offset", "last_offset").collect()
    assert sorted(map(tuple, kept)) == [(0, 400), (900, 949)]


def test_stock_alerts_over_many_batches(spark, split_log):
    folder, events = split_log
    out = tempfile.mkdtemp(prefix="tidemark-alerts-")
    got = stock_alerts.stream_stock_alerts(spark, _stream(spark, folder), out, f"{out}/cp", threshold=40)
    stock = {}
    for r in stock_alerts.known_stock(events).orderBy("timestamp", "seq").collect():
        stock.setdefault(r["id"], []).append((None if r["operation"] == "DELETE" else r["stock_quantity"], r["timestamp"], r["seq"]))
    expected = [(product, seq, ts, now, before) for product, rows in stock.items()
                for (before, _, _), (now, ts, seq) in zip([(None, 0, 0), *rows], rows)
                if now is not None and now < 40 and (before is None or before >= 40)]
    assert len(expected) > 10
    assert as_bag(got.collect()) == as_bag(expected)
    withdrawn = spark.read.parquet(f"{out}/reports").where("not raised")
    assert not withdrawn.isEmpty()


def test_late_stock_change_withdraws_and_raises_alerts(spark, tmp_path):
    def sold_to(seq, ts, left):
        return event(seq, ts, "products", "UPDATE", image("products", 3, "lamp"),
                     image("products", 3, "lamp", "home", "acme", "5.00", left))

    # (new changes, standing alerts as seq and previous stock)
    runs = [([sold_to(1, 10, 2), sold_to(5, 50, -1)], [(5, 2)]),
            ([sold_to(6, 60, -2)], [(5, 2)]),                   # still below: no further alert
            ([sold_to(3, 30, -4)], [(3, 2)]),                   # it fell earlier than thought
            ([sold_to(4, 40, 9), sold_to(6, 60, -2)], [(3, 2), (5, 9)])]  # and had recovered in between
    for number, (changes, expected) in enumerate(runs):
        frame(spark, changes).coalesce(1).write.parquet(f"{tmp_path}/in/f{number}")
        got = stock_alerts.stream_stock_alerts(spark, _stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/cp")
        assert sorted((r.seq, r.previous_stock) for r in got.collect()) == expected
