"""Declarative table specifications.

One ``TableSpec`` per captured table states its columns in source (wire) order, how each
column is typed downstream, what each layer keeps and which source rules apply. Every
schema in the library is generated from these specs, so the operators work for any table
described this way; the four shop tables are the preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column kinds. On the wire every value is text or an integer; downstream the kind
# decides the typed column: money becomes DECIMAL(10,2), row times TIMESTAMP_NTZ.
INT, TEXT, MONEY, TIME = "int", "text", "money", "time"

MONEY_TYPE = T.DecimalType(10, 2)
SUM_TYPE = T.DecimalType(38, 2)


@dataclass(frozen=True)
class TableSpec:
    table: str                      # table_name in envelopes and history
    branch: str                     # field of the entity union carrying this table
    columns: tuple[tuple[str, str], ...]   # (name, kind) in wire order; field n is position n
    history: tuple[str, ...]        # payload columns kept in the history table
    current: tuple[str, ...]        # payload columns kept in the current-state view
    required: tuple[str, ...] = ()  # columns the source declares NOT NULL
    max_length: dict = field(default_factory=dict)   # text column -> character limit
    references: tuple[tuple[str, str], ...] = ()     # (column, parent table)
    keeps_event_time: bool = False  # current state also exposes the deciding event time

    @property
    def kinds(self) -> dict[str, str]:
        return dict(self.columns)

    def field_number(self, column: str) -> int:
        return [c for c, _ in self.columns].index(column) + 1

    def wire_struct(self) -> T.StructType:
        """The entity branch as consumed envelopes carry it: ints stay ints, the rest text."""
        return T.StructType([
            T.StructField(c, T.IntegerType() if k == INT else T.StringType())
            for c, k in self.columns])

    def typed(self, column: str) -> T.DataType:
        kind = self.kinds[column]
        return {INT: T.IntegerType(), TEXT: T.StringType(), MONEY: MONEY_TYPE,
                TIME: T.TimestampNTZType()}[kind]


USERS = TableSpec(
    table="users", branch="user",
    columns=(("id", INT), ("email", TEXT), ("full_name", TEXT),
             ("created_at", TIME), ("updated_at", TIME)),
    history=("id", "email", "full_name", "created_at"),
    current=("email", "full_name"),
    required=("email",),
    max_length={"email": 255, "full_name": 255},
)

PRODUCTS = TableSpec(
    table="products", branch="product",
    columns=(("id", INT), ("name", TEXT), ("category", TEXT), ("brand", TEXT),
             ("price", MONEY), ("stock_quantity", INT), ("created_at", TIME), ("updated_at", TIME)),
    history=("id", "name", "category", "brand", "price", "stock_quantity"),
    current=("name", "category", "brand", "price"),
    required=("name", "price"),
    max_length={"name": 255, "category": 100, "brand": 100},
)

ORDERS = TableSpec(
    table="orders", branch="order",
    columns=(("id", INT), ("user_id", INT), ("total_amount", MONEY), ("status", TEXT),
             ("created_at", TIME), ("updated_at", TIME)),
    history=("id", "user_id", "total_amount", "status"),
    current=("user_id", "total_amount", "status"),
    required=("total_amount",),
    max_length={"status": 50},
    references=(("user_id", "users"),),
)

ORDER_ITEMS = TableSpec(
    table="order_items", branch="order_item",
    columns=(("id", INT), ("order_id", INT), ("product_id", INT), ("quantity", INT),
             ("unit_price", MONEY), ("created_at", TIME)),
    history=("id", "order_id", "product_id", "quantity", "unit_price"),
    current=("order_id", "product_id", "quantity", "unit_price"),
    required=("quantity", "unit_price"),
    references=(("order_id", "orders"), ("product_id", "products")),
    keeps_event_time=True,
)

SHOP = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS)
BY_TABLE = {s.table: s for s in SHOP}
BY_BRANCH = {s.branch: s for s in SHOP}
TABLES = tuple(s.table for s in SHOP)
OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# Source rules that are not per-column: the unique email of users.
UNIQUE_COLUMNS = {"users": ("email",)}


def entity_struct(specs=SHOP) -> T.StructType:
    """The entity union: one nullable struct per table, at most one set."""
    return T.StructType([T.StructField(s.branch, s.wire_struct()) for s in specs])


def envelope_schema(specs=SHOP, with_partition: bool = True) -> T.StructType:
    """Consumed change envelopes (the warehouse's view of the topic)."""
    fields = [T.StructField("seq", T.LongType(), False)]
    if with_partition:
        fields.append(T.StructField("partition", T.IntegerType(), False))
    fields += [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("timestamp", T.LongType(), False),
        T.StructField("before", entity_struct(specs)),
        T.StructField("after", entity_struct(specs)),
    ]
    return T.StructType(fields)
