"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import INT, MONEY, TIME, TableSpec

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_money(c: Column) -> Column:
    """Money text as DECIMAL(10,2); NULL when empty or not a number (never raises)."""
    return c.try_cast("decimal(10,2)")


def parse_time(c: Column) -> Column:
    """Row-time text such as ``2026-03-05 14:02:11.250`` as TIMESTAMP_NTZ; NULL if unreadable."""
    return c.try_cast("timestamp_ntz")


def typed(c: Column, kind: str) -> Column:
    """Wire value of a given kind to its downstream type (clean mode)."""
    if kind == MONEY:
        return parse_money(c)
    if kind == TIME:
        return parse_time(c)
    return c


def compat_default(c: Column, kind: str) -> Column:
    """Type default that the compatible layout puts in place of NULL (0 or '')."""
    return F.coalesce(c, F.lit(0) if kind == INT else F.lit(""))


def image(spec: TableSpec, side: str) -> Column:
    """The table's branch of one image (``before`` or ``after``)."""
    return F.col(side)[spec.branch]




def row_field(spec: TableSpec, column: str) -> Column:
    """One column of the row image, chosen leaf by leaf so that nested-column pruning
    reads only this leaf of each image from Parquet."""
    return F.when(F.col("operation") == "DELETE", image(spec, "before")[column]) \
            .otherwise(image(spec, "after")[column])


def epoch_ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a UTC TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))


def ntz_to_epoch_ms(ts: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC, in epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), ts)


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def line_amount(quantity: Column, price: Column) -> Column:
    """Exact quantity times price; NULL unless both are present."""
    return quantity.cast("decimal(10,0)") * price
