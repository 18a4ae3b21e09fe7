"""Stock and sales side by side: what a product's stock should be, and what it will need to be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_ms_to_date
from tidemark.operators.bronze import history
from tidemark.operators.silver import stock_versions
from tidemark.spec import BY_TABLE

WEEK = dt.timedelta(days=7)


def stock_ledger(events: DataFrame) -> DataFrame:
    """Per product: opening stock, units sold, closing stock and what they leave unexplained.

    Changes of stock that no sale explains point to changes that were lost or not consumed yet.
    An item counts as sold from its first INSERT, so changes that were sent again count once, and
    items deleted later still count, as deleting an order returns no stock.
    """
    order = F.struct("timestamp", "seq")
    stock = stock_versions(events).groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.min_by("stock_before", order).alias("opening_stock"), F.max_by("stock_quantity", order).alias("closing_stock"))
    items = history(events, BY_TABLE["order_items"], dedup=False, columns=("id", "product_id", "quantity"))
    sold = (items.where(F.col("operation") == "INSERT")
            .groupBy("id").agg(F.min_by(F.struct("product_id", "quantity"), order).alias("first"))
            .groupBy(F.col("first.product_id").cast("bigint").alias("id")).agg(F.sum("first.quantity").alias("units_sold")))
    return (stock.join(sold, "id", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0).cast("bigint")))
            .withColumn("unexplained", F.col("opening_stock") - F.col("units_sold") - F.col("closing_stock")))


def daily_units(obt: DataFrame) -> DataFrame:
    """``product_id, day, units`` sold, for UTC days on which a product has rows in the wide table."""
    return (obt.groupBy("product_id", epoch_ms_to_date(F.col("timestamp")).alias("day"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))


def _estimates(daily: DataFrame, start: dt.date) -> DataFrame:
    """For each known product and each of the seven days from ``start``: its mean daily units
    before ``start`` and its units a week earlier."""
    past = daily.where(F.col("day") < F.lit(start))
    n_days = F.datediff(F.lit(start), past.agg(F.min("day")).scalar())
    week = F.sequence(F.lit(start), F.lit(start + WEEK - dt.timedelta(days=1)))
    grid = (past.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("units").alias("total"))
            .select("product_id", (F.col("total") / n_days).alias("mean"), F.explode(week).alias("day")))
    earlier = past.select("product_id", F.date_add("day", 7).alias("day"), F.col("units").alias("week_ago"))
    return grid.join(earlier, ["product_id", "day"], "left").fillna(0, ["week_ago"])


def _with_units(estimates: DataFrame, daily: DataFrame) -> DataFrame:
    return estimates.join(daily, ["product_id", "day"], "left").fillna(0, ["units"])


def forecast_week(daily: DataFrame, start: dt.date) -> DataFrame:
    """``product_id, day, forecast`` for the seven days from ``start``, made only from earlier days.

    A forecast lies between the product's mean and its sales a week earlier. Where between is the
    least-squares choice over the week before ``start``, forecast in the same way from the days
    before that; without such a week it is the mean.
    """
    rows = _with_units(_estimates(daily, start - WEEK), daily.where(F.col("day") < F.lit(start)))
    gap = F.col("mean") - F.col("week_ago")
    fit = rows.agg(F.sum(gap * (F.col("units") - F.col("week_ago"))).alias("with_units"), F.sum(gap * gap).alias("squares")).first()
    weight = min(1.0, max(0.0, fit["with_units"] / fit["squares"])) if fit["squares"] else 1.0
    return _estimates(daily, start).select(
        "product_id", "day", F.greatest(F.lit(0.0), F.col("mean") * weight + F.col("week_ago") * (1 - weight)).alias("forecast"))


def check_forecast(daily: DataFrame, start: dt.date) -> DataFrame:
    """``product_id, day, units, forecast`` of a week that is already known."""
    return _with_units(forecast_week(daily, start), daily).select("product_id", "day", "units", "forecast")
