"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tidemark.operators import gold
from tidemark.plans import jobs
from tidemark.sources.tables import read_table


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffle_keys(text: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_no_python_outside_the_codec(spark, sf001):
    for job in (jobs.sales_by_category, jobs.price_change_log, jobs.reconcile_counts,
                jobs.capture_changes, jobs.stock_levels):
        text = plan(job(spark, sf001))
        assert "ArrowEvalPython" not in text and "MapInArrow" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_leaves_and_push_filters(spark, sf001):
    text = plan(jobs.current_users(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<.*)", text)
    assert schemas and all("created_at" not in s and "product" not in s for s in schemas)
    assert "EqualTo(table_name,users)" in text
    as_of = plan(jobs.sales_by_category_as_of(spark, sf001))
    assert "LessThanOrEqual(timestamp,1773532800000)" in as_of


def test_unused_lookups_are_removed(spark, sf001):
    events = read_table(spark, sf001, "cdc_events")
    text = plan(gold.sales_obt(events).select("order_item_id", "quantity"))
    assert "Join" not in text


def test_state_joins_shuffle_each_state_once(spark, sf001, no_broadcast):
    text = plan(jobs.sales_obt(spark, sf001))
    # four state aggregations plus the item rows re-keyed for each of three lookups
    assert len(shuffle_keys(text)) == 7


def test_ordered_scan_shuffles_the_history_once_for_the_join(spark, sf001, no_broadcast):
    text = plan(jobs.price_change_log(spark, sf001))
    keyed = [s for s in shuffle_keys(text) if "_kv0" in s]
    # Rows move once by (key, hour, slice) and meet the carried values without another
    # shuffle; the plan text repeats that exchange in the summary branch (reused when run),
    # whose per-key window and join side are the only other keyed shuffles.
    assert sum("_slice" in s for s in keyed) == 3
    assert sum("_bucket" not in s for s in keyed) == 1
