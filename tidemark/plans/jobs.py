"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads what it needs with explicit schemas, applies the operators and returns a
lazy DataFrame (nothing is collected). Jobs that must write (sinks, streams, stateful
merges) write under a fresh folder of the session's shared work root and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import (audit, baskets, bronze, capture, codec, gold, metrics, net_changes, reconcile, rolling,
                                rules, silver, stock, timeline, transactions)
from tidemark.operators.bronze import COMPAT
from tidemark.plans import as_of, warehouse
from tidemark.session import new_run_dir
from tidemark.sources import topic
from tidemark.sources.history_store import compact, table_dir, write_history
from tidemark.sources.tables import SCHEMAS, read_envelopes, read_table, stream_table
from tidemark.streaming import bronze_stream, drill, enrich, metrics_stream, state_stream, stock_alerts
from tidemark.spec import BY_TABLE, SHOP

# Default instant for the point-in-time report: 2026-03-15 00:00 UTC.
DEFAULT_AS_OF_MS = 1_773_532_800_000
# The week before it, from which changes are exported by default.
EXPORT_FROM_MS = 1_772_928_000_000
# Start of the forecast of a shop that has sold nothing.
DEFAULT_FORECAST_DAY = dt.date(2026, 3, 15)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_envelopes(spark, data_dir)


# ---------------------------------------------------------------- Bronze

def users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every user, flattened from the consumed envelopes."""
    return bronze.users_history(_events(spark, data_dir))


def products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every product; the only layer that keeps stock levels."""
    return bronze.products_history(_events(spark, data_dir))


def orders_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order."""
    return bronze.orders_history(_events(spark, data_dir))


def order_items_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order item."""
    return bronze.order_items_history(_events(spark, data_dir))


def order_items_history_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item history in the compatible after-only layout, deletes and repeats included."""
    return bronze.order_items_history(_events(spark, data_dir), COMPAT)


# ---------------------------------------------------------------- Silver

def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every user; deleted users removed."""
    return silver.current_users(_events(spark, data_dir))


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue; deleted products removed."""
    return silver.current_products(_events(spark, data_dir))


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest user, total and status of every order; deleted orders removed."""
    return silver.current_orders(_events(spark, data_dir))


def current_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order items with the time of their newest change."""
    return silver.current_order_items(_events(spark, data_dir))


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock per product, last change time and number of versions."""
    return silver.stock_levels(_events(spark, data_dir))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's stock explained by its sales; a remainder points to lost changes."""
    return stock.stock_ledger(_events(spark, data_dir)).select(
        "id", "opening_stock", "closing_stock", "units_sold", "unexplained")


def oversold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose current stock is below zero (stock has no floor in the source)."""
    events = _events(spark, data_dir)
    stock = silver.stock_levels(events).where(F.col("stock_quantity") < 0)
    names = silver.current_products(events).select("id", "name")
    return stock.join(names, "id", "left").select("id", "name", "stock_quantity")


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current orders per exact status text."""
    return (silver.current_orders(_events(spark, data_dir))
            .groupBy("status").agg(F.count(F.lit(1)).alias("orders")))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with no current item (absent from the wide sales table)."""
    events = _events(spark, data_dir)
    orders = silver.current_orders(events)
    items = silver.current_order_items(events).select(F.col("order_id").cast("bigint").alias("id"))
    return orders.join(items, "id", "left_anti")


# ---------------------------------------------------------------- Gold and metrics

def sales_obt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sales table: current items with their order, user and product."""
    return gold.sales_obt(_events(spark, data_dir))


def sales_obt_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table in the compatible layout, phantom row and type defaults included."""
    return gold.sales_obt_compat(_events(spark, data_dir))


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline revenue, distinct orders, units and lines."""
    return metrics.sales_totals(gold.sales_obt(_events(spark, data_dir)))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and units per product category."""
    return metrics.sales_by_category(gold.sales_obt(_events(spark, data_dir)))


def sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and units per product brand."""
    return metrics.sales_by_brand(gold.sales_obt(_events(spark, data_dir)))


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and units per current order status."""
    return metrics.sales_by_status(gold.sales_obt(_events(spark, data_dir)))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend of the sales metrics (UTC day of each item's latest change)."""
    return metrics.daily_sales(gold.sales_obt(_events(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the highest revenue."""
    return metrics.top_products(gold.sales_obt(_events(spark, data_dir)))


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct orders and customers, units and revenue per category over the 7 and 28 days
    up to each day, from daily summaries that are stored first."""
    out = new_run_dir(spark, "rolling_sales")
    obt = gold.sales_obt(_events(spark, data_dir)).select(
        "order_id", "user_id", "product_category", "quantity", "unit_price", "timestamp").checkpoint()
    rolling.daily_sums(obt).write.parquet(f"{out}/sums")
    rolling.daily_sets(obt).write.parquet(f"{out}/sets")
    return rolling.rolling_sales(spark.read.parquet(f"{out}/sums"), spark.read.parquet(f"{out}/sets"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy together, and how far that exceeds chance."""
    return baskets.bought_together(silver.current_order_items(_events(spark, data_dir)))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units per product and day. Stores the forecast for the seven days from the last
    day with sales on, and returns that of the seven days before it beside what was sold."""
    out = new_run_dir(spark, "forecast_demand")
    daily = stock.daily_units(gold.sales_obt(_events(spark, data_dir))).checkpoint()
    last = daily.agg(F.max("day")).first()[0] or DEFAULT_FORECAST_DAY
    stock.forecast_week(daily, last).write.parquet(f"{out}/next_week")
    return stock.check_forecast(daily, last - stock.WEEK)


def approx_distinct_orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct order count per category for very large histories."""
    return metrics.approx_distinct_orders_by_category(gold.sales_obt(_events(spark, data_dir)))


def sales_by_category_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category metrics over the compatible wide table (money as text, float revenue)."""
    return metrics.sales_by_category_compat(gold.sales_obt_compat(_events(spark, data_dir)))


def sales_by_category_as_of(spark: SparkSession, data_dir: str,
                            as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Per-category sales as the warehouse stood at ``as_of_ms``.

    The cut is a filter on the capture time, a top-level column, so it reaches the
    Parquet scan; the rest is the usual state, wide table and metrics.
    """
    events = _events(spark, data_dir).where(F.col("timestamp") <= F.lit(as_of_ms))
    return metrics.sales_by_category(gold.sales_obt(events))


# ---------------------------------------------------------------- audits of the change log

def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records the warehouse consumed more than once."""
    return audit.duplicate_deliveries(_events(spark, data_dir))


def busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 row keys with the most changes (the hot keys of history and state work)."""
    return audit.busiest_keys(_events(spark, data_dir))


def resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes the producer sent again after a crash (same change, new offset)."""
    return audit.resent_changes(_events(spark, data_dir))


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope rule failures, written with the failing records to a quarantine table;
    valid records pass on (``audit.split_envelopes``) without being copied."""
    out = new_run_dir(spark, "validate_envelopes")
    events = _events(spark, data_dir)
    audit.envelope_violations(events).write.parquet(f"{out}/violations")
    written = spark.read.parquet(f"{out}/violations")
    _, quarantined = audit.split_envelopes(events, written)
    quarantined.write.parquet(f"{out}/quarantine")
    return written


def freshness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50 / p95 / p99 of the delay between a source change and its capture, per table."""
    return audit.freshness(_events(spark, data_dir))


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list-price change of every product, with old and new price."""
    return timeline.price_change_log(bronze.products_history(_events(spark, data_dir)))


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension with validity periods, for joining facts as of their time."""
    return timeline.product_versions(bronze.products_history(_events(spark, data_dir)))


def lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose chain of changes has a gap: the capture lost events of theirs."""
    return audit.lost_changes(_events(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses and how long they stay before each move."""
    return timeline.order_status_transitions(bronze.orders_history(_events(spark, data_dir)))


def resolve_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every changed primary key mapped to the key it finally carries."""
    return timeline.resolve_id_changes(spark, _events(spark, data_dir))


# ---------------------------------------------------------------- checks on current state

def _states(events: DataFrame) -> dict[str, DataFrame]:
    return {"users": silver.current_users(events), "products": silver.current_products(events),
            "orders": silver.current_orders(events), "order_items": silver.current_order_items(events)}


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails carried by more than one current user."""
    return rules.duplicate_emails(silver.current_users(_events(spark, data_dir)))


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows breaking the source's required-value and text-length rules."""
    return rules.column_violations(_states(_events(spark, data_dir)))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows whose foreign key names no current parent."""
    return rules.orphan_references(_states(_events(spark, data_dir)))


def cascade_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """DELETE events for current items of deleted orders (the source's cascade)."""
    events = _events(spark, data_dir)
    orders = silver.current_state(events, BY_TABLE["orders"], columns=(), keep_deleted=True)
    return rules.cascade_deletes(orders, silver.current_order_items(events))


def sample_users(spark: SparkSession, data_dir: str, n: int = 100, seed: str = "cdc") -> DataFrame:
    """A reproducible seeded-hash sample of current users."""
    return rules.sample_rows(silver.current_users(_events(spark, data_dir)), n, seed)


# ---------------------------------------------------------------- reconciliation and lag

def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, f"shop_{t}")
            for t in ("users", "products", "orders", "order_items")}


def reconcile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and changed rows between the source export and the warehouse."""
    compared = reconcile.reconcile(_sources(spark, data_dir), _states(_events(spark, data_dir)))
    return reconcile.differences(compared)


def reconcile_by_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The differences between source and warehouse, found by comparing checksums of ranges of
    ids first: the daily check of a warehouse that is nearly always right."""
    sources, states = _sources(spark, data_dir), _states(_events(spark, data_dir))
    return reduce(DataFrame.unionByName, [
        reconcile.differences_by_checksum(t, sources[t], states[t]) for t in reconcile.COMPARED])


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table counts of the source-to-warehouse reconciliation."""
    compared = reconcile.reconcile(_sources(spark, data_dir), _states(_events(spark, data_dir)))
    return reconcile.difference_counts(compared)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the histories, appends the changes that bring them back in line with the source
    after lost events, and reports those changes, the columns of other tables being NULL."""
    out = new_run_dir(spark, "repair_warehouse")
    events = _events(spark, data_dir)
    for s in SHOP:
        write_history(bronze.history(events, s, with_partition=True), out, s.table, 0)
    found = warehouse.repair(spark, _sources(spark, data_dir), out, 1)
    wide = {c: "bigint" if c.endswith("_id") else BY_TABLE[t].typed(c) for t, cols in reconcile.COMPARED.items() for c in cols}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), "id", "operation", *[
            (F.col(c) if c in reconcile.COMPARED[t] else F.lit(None)).cast(kind).alias(c) for c, kind in wide.items()])
        for t, df in found.items()])


def archive_history(spark: SparkSession, data_dir: str, cutoff_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Moves row versions superseded before the cutoff to an archive; lists what stays live."""
    out = new_run_dir(spark, "archive_history")
    events = _events(spark, data_dir)
    warehouse.archive({s.table: bronze.history(events, s, with_partition=True) for s in SHOP}, out, cutoff_ms)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(table_dir(out, s.table)).where(F.col("place") == "live")
             .select(F.lit(s.table).alias("table_name"), "id", "operation", "timestamp", "seq") for s in SHOP])


def compact_history(spark: SparkSession, data_dir: str, batch_ms: int = 86_400_000) -> DataFrame:
    """Stores the histories as one batch per day, merges those into few files ordered by id and
    time, and lists what the merged tables hold."""
    out = new_run_dir(spark, "compact_history")
    events = _events(spark, data_dir)
    for s in SHOP:
        rows = bronze.history(events, s, with_partition=True)
        (rows.withColumn("batch", F.floor(F.col("timestamp") / batch_ms).cast("int"))
         .write.partitionBy("batch").parquet(table_dir(out, s.table)))
        write_history(rows.where("false"), out, s.table, 0)  # gives a table without changes its columns
        compact(spark, out, s.table)
    return warehouse.bronze_keys(spark, out)


def export_net_changes(spark: SparkSession, data_dir: str, from_ms: int = EXPORT_FROM_MS,
                       to_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Writes the net difference of the warehouse between two instants, one row per changed id,
    and returns it. ``net_changes.load_changes`` brings a copy up to date with it, also twice."""
    out = new_run_dir(spark, "export_net_changes")
    net_changes.net_changes(_events(spark, data_dir), from_ms, to_ms).write.parquet(f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


def audit_stored_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topic offsets were stored never, once or repeatedly, as ranges per partition."""
    return audit.stored_offset_ranges(read_table(spark, data_dir, "ingest_batches"))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records published to the topic but not yet in the warehouse, per table."""
    return reconcile.replication_lag(read_table(spark, data_dir, "topic_records"),
                                     _events(spark, data_dir))


def lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog per table at the end of each minute: how an outage grows and drains."""
    return reconcile.lag_by_minute(read_table(spark, data_dir, "topic_records"),
                                   read_table(spark, data_dir, "ingest_batches"))


# ---------------------------------------------------------------- topic codec

def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained topic records decoded into envelopes (seq = offset)."""
    return codec.decode_topic(read_table(spark, data_dir, "topic_records"))


def broken_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose value is not a valid CDCEvent. The tolerance for them is enforced
    where records are stored (``warehouse.ingest_records``)."""
    return codec.broken_messages(read_table(spark, data_dir, "topic_records"))


# ---------------------------------------------------------------- capture

def relation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of relation metadata and the log range in which it applies."""
    return capture.relation_versions(read_table(spark, data_dir, "change_feed"))


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication changes turned into keyed envelopes."""
    return capture.capture_changes(read_table(spark, data_dir, "change_feed"))


def capture_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication changes that cannot become envelopes, with the reason."""
    return capture.capture_rejects(read_table(spark, data_dir, "change_feed"))


def capture_unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the source values that envelopes drop, of new columns and new tables, so that they
    can be loaded once the warehouse knows them."""
    out = new_run_dir(spark, "capture_unmapped_values")
    capture.unmapped_values(read_table(spark, data_dir, "change_feed")).write.mode("append").parquet(f"{out}/unmapped_values")
    return spark.read.parquet(f"{out}/unmapped_values")


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added or removed between consecutive versions of relation metadata."""
    return capture.schema_changes(read_table(spark, data_dir, "change_feed"))


def slot_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog of unpublished changes in the replication slot, per table."""
    return capture.slot_backlog(read_table(spark, data_dir, "change_feed"))


DEFAULT_TRIGGER_TIME = "2026-03-29 00:00:00"


def touch_updated_at(spark: SparkSession, data_dir: str, now: str = DEFAULT_TRIGGER_TIME) -> DataFrame:
    """The source's update trigger applied to captured updates."""
    envelopes = capture.capture_changes(read_table(spark, data_dir, "change_feed"))
    return capture.touch_updated_at(envelopes, F.lit(now).cast("timestamp_ntz"))


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode captured envelopes as CDCEvent records and write them to the topic folder,
    one topic partition per key and seq order within it; failures go to rejects."""
    out = new_run_dir(spark, "publish_changes")
    envelopes = capture.capture_changes(read_table(spark, data_dir, "change_feed"))
    topic.publish(envelopes, f"{out}/topic", f"{out}/rejects")
    return topic.read_topic_folder(spark, f"{out}/topic").select("seq", "key", "value", "partition")


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases captured changes as whole transactions. Changes of unfinished transactions and
    those outside any are kept apart, with the BEGIN they follow. Each table is one write, so
    readers see a transaction whole or not at all."""
    out = new_run_dir(spark, "publish_transactions")
    rows = transactions.assign_transactions(read_table(spark, data_dir, "change_feed")).checkpoint()
    rows.where("commit_seq is null").select("seq", "kind", "begin_seq").write.parquet(f"{out}/held_back")
    rows.where("commit_seq is not null").write.parquet(f"{out}/published")
    return spark.read.parquet(f"{out}/published")


# ---------------------------------------------------------------- baskets and orders

def _basket_inputs(spark: SparkSession, data_dir: str):
    products = read_table(spark, data_dir, "shop_products")
    lines = rules.valid_basket_lines(read_table(spark, data_dir, "baskets"), products)
    return lines, products


def price_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines priced at the product's current price, with line totals."""
    lines, products = _basket_inputs(spark, data_dir)
    return rules.price_lines(lines, products)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the exact sum of its line totals and its number of lines."""
    return rules.order_totals(read_table(spark, data_dir, "shop_order_items"))


def order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stated total differs from the sum of their lines, or without lines."""
    return rules.order_total_mismatch(read_table(spark, data_dir, "shop_orders"),
                                      read_table(spark, data_dir, "shop_order_items"))


def decrement_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock per product after selling all waiting baskets, with no floor."""
    lines, products = _basket_inputs(spark, data_dir)
    return rules.decrement_stock(products, lines)


def _max_item_id(spark: SparkSession, data_dir: str) -> int:
    top = read_table(spark, data_dir, "shop_order_items").agg(F.max("id")).first()[0]
    return int(top or 0)


def assign_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New item ids above every existing id, consecutive in line_id order."""
    lines, _ = _basket_inputs(spark, data_dir)
    return rules.assign_ids(lines.select("line_id"), "line_id", _max_item_id(spark, data_dir),
                            out="item_id")


def create_orders_from_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn baskets into priced PENDING orders with new item ids and reduced stock.

    Orders, items, stock changes and rejected lines are written as one unit: readers see all of
    a run or none of it.
    """
    out = new_run_dir(spark, "create_orders_from_baskets")
    requests = read_table(spark, data_dir, "baskets")
    lines, products = _basket_inputs(spark, data_dir)
    priced = rules.price_lines(lines, products).checkpoint()
    orders = rules.new_orders(priced, lines)
    items = rules.assign_ids(priced, "line_id", _max_item_id(spark, data_dir), out="id")
    warehouse.write_new_orders(spark, {
        "orders": orders,
        "order_items": items.select("id", "order_id", "product_id", "quantity", "unit_price", "line_id"),
        "stock": rules.decrement_stock(products, lines),
        "rejects": rules.rejected_basket_lines(requests, products)}, out)
    return warehouse.read_new_orders(spark, out)


def import_catalogue(spark: SparkSession, data_dir: str, now: str = DEFAULT_TRIGGER_TIME) -> DataFrame:
    """Load a supplier's price list as new products: ids above every existing one, omitted
    columns defaulted; lines that break a source rule are written to rejects."""
    out = new_run_dir(spark, "import_catalogue")
    lines = rules.check_catalogue(read_table(spark, data_dir, "part"))
    lines.where(F.col("reason").isNotNull()).write.parquet(f"{out}/rejects")
    top = read_table(spark, data_dir, "shop_products").agg(F.max("id")).first()[0]
    new = rules.assign_ids(lines.where(F.col("reason").isNull()).drop("reason"), "part_key", int(top or 0), out="id")
    rules.apply_defaults(new, "products", F.lit(now)).select(
        "id", "part_key", "name", "category", "brand", "price", "stock_quantity", "created_at",
        "updated_at").write.parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/products")


# ---------------------------------------------------------------- warehouse plans and streams

def _topic_segments(spark: SparkSession, data_dir: str, out: str, records_each: int = 100_000) -> str:
    """Lays the retained topic out as ordered segment files (one folder per topic
    partition), the file form of the topic that streams read segment by segment."""
    path = f"{out}/topic"
    records = read_table(spark, data_dir, "topic_records")
    topic.write_segments(records, path, "offset", max(4, records.count() // records_each))
    return path


def _segment_stream(spark: SparkSession, path: str):
    def open_stream():
        return (spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", "2")
                .parquet(path))
    return open_stream


def stream_bronze(spark: SparkSession, data_dir: str, max_broken: int | None = None) -> DataFrame:
    """Streams the topic into the four history tables, decoding each micro-batch once. A batch
    with more than ``max_broken`` undecodable records fails; None stores them as rejects only."""
    out = new_run_dir(spark, "stream_bronze")
    records = stream_table(spark, data_dir, "topic_records")
    return bronze_stream.stream_bronze(spark, records, f"{out}/warehouse", f"{out}/checkpoint", max_broken)


def resume_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops the Bronze stream after its first micro-batch, restarts it from the
    checkpoint and catches up; nothing is lost or written twice."""
    out = new_run_dir(spark, "resume_bronze_stream")
    segments = _topic_segments(spark, data_dir, out)
    return bronze_stream.resume_bronze_stream(spark, _segment_stream(spark, segments),
                                              f"{out}/warehouse", f"{out}/checkpoint")


def rebuild_layers(spark: SparkSession, data_dir: str, max_broken: int | None = None) -> DataFrame:
    """Refills a fresh warehouse from the retained topic in one batch, which fails above
    ``max_broken`` undecodable records; reports per table the rows, keys and time range written."""
    out = new_run_dir(spark, "rebuild_layers")
    return warehouse.rebuild_layers(spark, read_table(spark, data_dir, "topic_records"),
                                    f"{out}/warehouse", max_broken)


def register_warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers vw_current_* and analytics_sales_obt for SQL; returns their row counts."""
    return warehouse.register_views(spark, warehouse.event_histories(_events(spark, data_dir), dedup=False))


AS_OF_INSTANTS = (1_772_928_000_000, 1_773_532_800_000, 1_774_137_600_000, 1_774_742_400_000)


def register_as_of_views(spark: SparkSession, data_dir: str, instants: tuple[int, ...] = AS_OF_INSTANTS) -> DataFrame:
    """Registers table functions that return current state and the wide table as of an instant;
    lists their row counts at ``instants`` (by default four Sundays of March 2026)."""
    names = as_of.register_as_of(spark, warehouse.event_histories(_events(spark, data_dir), dedup=False))
    return as_of.count_rows_as_of(spark, names, instants)


def refresh_sales_dashboard(spark: SparkSession, data_dir: str, max_broken: int | None = None) -> DataFrame:
    """Catches the warehouse up with the topic, registers the views and returns the
    per-category dashboard metrics. A second run with nothing new writes nothing."""
    root = warehouse.warehouse_root_for(spark, data_dir)
    return warehouse.refresh_sales_dashboard(spark, _events(spark, data_dir),
                                             read_table(spark, data_dir, "topic_records"), root, max_broken)


MERGE_CUT_MS = 1_773_532_800_000


def merge_silver_increment(spark: SparkSession, data_dir: str, cut_ms: int = MERGE_CUT_MS) -> DataFrame:
    """Upserts order history into a stored state table in two increments (before and
    from ``cut_ms``), then merges the second increment again, which changes nothing."""
    out = new_run_dir(spark, "merge_silver_increment")
    events = _events(spark, data_dir)
    first = bronze.orders_history(events.where(F.col("timestamp") < F.lit(cut_ms)))
    rest = bronze.orders_history(events.where(F.col("timestamp") >= F.lit(cut_ms)))
    return warehouse.merge_increments(spark, [first, rest, rest], out)


def stream_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps the latest state of every product as changes stream in (tombstones kept)."""
    out = new_run_dir(spark, "stream_current_products")
    return state_stream.stream_current_products(
        spark, stream_table(spark, data_dir, "cdc_events"), out, f"{out}/checkpoint")


def stream_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category sales refreshed after each micro-batch of changes."""
    out = new_run_dir(spark, "stream_sales_by_category")
    return metrics_stream.stream_sales_by_category(
        spark, stream_table(spark, data_dir, "cdc_events"), out, f"{out}/checkpoint")


def change_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records captured per table and minute, counted as the change stream arrives."""
    out = new_run_dir(spark, "change_rate_per_minute")
    return metrics_stream.change_rate_per_minute(
        spark, stream_table(spark, data_dir, "cdc_events"), out, f"{out}/checkpoint")


def enrich_items_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item change enriched with its order, user and product as of its time."""
    out = new_run_dir(spark, "enrich_items_on_arrival")
    return enrich.stream_enrich(spark, stream_table(spark, data_dir, "cdc_events"), out,
                                f"{out}/checkpoint")


def complete_late_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched items whose order, user or product was unknown at their time, completed from
    current state. The rows stored on arrival stay as they are."""
    events = _events(spark, data_dir)
    return gold.complete_items(enrich_items_on_arrival(spark, data_dir), silver.current_orders(events),
                               silver.current_users(events), silver.current_products(events))


def stream_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per status, refreshed after each micro-batch of changes."""
    out = new_run_dir(spark, "stream_order_status_counts")
    return state_stream.stream_order_status_counts(
        spark, stream_table(spark, data_dir, "cdc_events"), out, f"{out}/checkpoint")


def stream_stock_alerts(spark: SparkSession, data_dir: str, threshold: int = 0) -> DataFrame:
    """One alert each time a product's stock falls below ``threshold``, as stock changes stream
    in. The default reports products sold beyond their stock."""
    out = new_run_dir(spark, "stream_stock_alerts")
    return stock_alerts.stream_stock_alerts(
        spark, stream_table(spark, data_dir, "cdc_events"), out, f"{out}/checkpoint", threshold)


def outage_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion, let the backlog build, resume from the checkpoint, then confirm
    the backlog is gone and reconcile the warehouse with the source."""
    out = new_run_dir(spark, "outage_drill")
    segments = _topic_segments(spark, data_dir, out)
    return drill.outage_drill(spark, read_table(spark, data_dir, "topic_records"),
                              _segment_stream(spark, segments), _events(spark, data_dir),
                              _sources(spark, data_dir), f"{out}/warehouse", f"{out}/checkpoint")
