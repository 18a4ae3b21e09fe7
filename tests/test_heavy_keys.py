"""Heavy keys are joined apart: the result is a plain left join's, and no task is filled by one key."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import gold, heavy, rules, silver
from tidemark.sources.tables import read_table
from tests.conftest import as_bag


@pytest.fixture()
def plain_shuffles(spark):
    """No broadcast unless asked for, and as many partitions as are set."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
              "spark.sql.shuffle.partitions": "20"}
    old = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def largest_share(df):
    sizes = [r[0] for r in df.groupBy(F.spark_partition_id()).count().select("count").collect()]
    return max(sizes) / sum(sizes)


def test_a_third_of_the_rows_in_one_key_is_spread(spark, plain_shuffles):
    # made-up references: a third to key 7, a third to key 9 that has no row, some without key
    key = F.expr("case when id % 3 = 0 then 7 when id % 3 = 1 then 9 when id % 30 = 2 then null else id end")
    rows = spark.range(30_000).select("id", key.alias("ref"))
    side = spark.range(0, 40_000, 5).select((F.col("id") + 2).alias("id"), F.col("id").cast("string").alias("name"))
    plain = heavy.left_join(rows, side, "ref", {"name": "found"})
    apart = heavy.left_join(rows, side, "ref", {"name": "found"}, heavy.heavy_keys(rows, "ref", 0.01))
    assert {r.key for r in heavy.heavy_keys(rows, "ref", 0.01).collect()} == {7, 9}
    assert as_bag(apart.collect()) == as_bag(plain.collect())
    assert largest_share(plain) > 0.3 and largest_share(apart) < 0.1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wide_table_and_orphans_do_not_change(spark, request, plain_shuffles, folder):
    events = read_table(spark, request.getfixturevalue(folder), "cdc_events")
    apart = gold.sales_obt(events, isolate=True)
    assert as_bag(apart.collect()) == as_bag(gold.sales_obt(events, isolate=False).collect())
    assert largest_share(apart) < 0.1
    states = {"users": silver.current_users(events), "products": silver.current_products(events),
              "orders": silver.current_orders(events), "order_items": silver.current_order_items(events)}
    assert as_bag(rules.orphan_references(states, isolate=True).collect()) == as_bag(
        rules.orphan_references(states, isolate=False).collect())
