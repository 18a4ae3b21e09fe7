"""The warehouse as it stood at any past instant, as table functions for SQL.

``SELECT * FROM analytics_sales_obt_as_of(1773532800000)`` works in any query of the session. The
instant is a filter on the capture time, so it reaches the scan of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import TABLES

# Columns of the current-state views; the latest version is called v.
STATES = {
    "users": "id, v.email, v.full_name",
    "products": "id, v.name, v.category, v.brand, v.price",
    "orders": "id, v.user_id, v.total_amount, v.status",
    "order_items": "id, v.order_id, v.product_id, v.quantity, v.unit_price, v.timestamp AS event_timestamp",
}


def _state(table: str) -> str:
    return f"""SELECT {STATES[table]} FROM (
        SELECT CAST(id AS BIGINT) AS id, max_by(struct(h.*), struct(timestamp, seq)) AS v
        FROM {table}_history_rows h WHERE timestamp <= as_of GROUP BY CAST(id AS BIGINT))
        WHERE v.operation != 'DELETE'"""


def _wide() -> str:
    i, o, u, p = (f"({_state(t)})" for t in ("order_items", "orders", "users", "products"))
    return f"""SELECT CAST(i.id AS INT) AS order_item_id, i.order_id, o.user_id, u.full_name AS user_full_name, i.product_id,
        p.name AS product_name, p.category AS product_category, p.brand AS product_brand, i.quantity, i.unit_price,
        o.total_amount AS order_total_amount, o.status AS order_status, i.event_timestamp AS timestamp
        FROM {i} i LEFT JOIN {o} o ON i.order_id = o.id LEFT JOIN {u} u ON o.user_id = u.id LEFT JOIN {p} p ON i.product_id = p.id"""


def register_as_of(spark: SparkSession, histories: dict[str, DataFrame]) -> list[str]:
    """Registers the functions over the given histories and returns their names. An earlier
    registration is replaced. Each function takes an instant in epoch milliseconds."""
    for table in TABLES:
        histories[table].createOrReplaceTempView(f"{table}_history_rows")
    bodies = {f"vw_current_{t}_as_of": _state(t) for t in TABLES} | {"analytics_sales_obt_as_of": _wide()}
    for name, body in bodies.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                            for f in spark.sql(body.replace("<= as_of", "<= 0L")).schema)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(as_of BIGINT) RETURNS TABLE ({columns}) RETURN {body}")
    return list(bodies)


def count_rows_as_of(spark: SparkSession, names: Sequence[str], instants: Sequence[int]) -> DataFrame:
    """``view_name, as_of, row_count`` of every function at every instant."""
    return reduce(DataFrame.unionByName, [
        spark.sql(f"SELECT count(*) AS row_count FROM {name}({int(at)}L)").select(
            F.lit(name).alias("view_name"), F.lit(int(at)).cast("bigint").alias("as_of"), "row_count")
        for name in names for at in instants])
