"""tidemark: change-data-capture analytics on Spark.

Row changes from a shop database (users, products, orders, order items) become keyed
before/after envelopes, land in append-only history tables (Bronze), collapse into the
current state per key (Silver) and join into one wide sales table (Gold) with revenue,
order and unit metrics. Checks, lag and reconciliation jobs sit beside the layers.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming so that
Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
