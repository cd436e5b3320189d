"""Declared schemas of the shop's tables and of the marts built from them.

Keys are widened to ``bigint`` so that no table outgrows its key type.
String limits (the ``VARCHAR(n)`` of the source database) live in the
field metadata under ``max_length``; ``nullable=False`` marks the columns
the source database declares ``NOT NULL``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)
AVG_MONEY = T.DecimalType(14, 6)


def _text(name: str, limit: int | None = None, nullable: bool = True) -> T.StructField:
    metadata = {"max_length": limit} if limit is not None else {}
    return T.StructField(name, T.StringType(), nullable, metadata)


USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        _text("first_name", 50),
        _text("last_name", 50),
        _text("email", 60),
        _text("phone", 14),
        T.StructField("registration_date", T.TimestampNTZType(), True),
        _text("loyalty_status", 10),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType(), False),
        _text("name", 120, nullable=False),
        T.StructField("parent_category_id", T.LongType(), True),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        _text("name", 100, nullable=False),
        _text("description", None, nullable=False),
        T.StructField("category_id", T.LongType(), False),
        T.StructField("price", MONEY, False),
        T.StructField("stock_quantity", T.IntegerType(), False),
        T.StructField("creation_date", T.TimestampNTZType(), False),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("order_date", T.TimestampNTZType(), False),
        T.StructField("total_amount", MONEY, False),
        _text("status", 20, nullable=False),
        T.StructField("delivery_date", T.TimestampNTZType(), False),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_detail_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("price_per_unit", MONEY, False),
        T.StructField("total_price", MONEY, False),
    ]
)

# Changes of an order's status after payment, as they were booked.
ORDER_STATUS_LOG = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("changed_at", T.TimestampNTZType(), False),
    ]
)

# The five source tables in load order (parents before children).
SOURCE_TABLES = ("shop_users", "categories", "products", "shop_orders", "order_details")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shop_users": USERS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_details": ORDER_DETAILS,
    # The target store's copy of the orders has the same shape.
    "replica_orders": ORDERS,
    "order_status_log": ORDER_STATUS_LOG,
}

PRIMARY_KEYS: dict[str, str] = {
    "shop_users": "user_id",
    "categories": "category_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_details": "order_detail_id",
    "replica_orders": "order_id",
}

# (child table, child column, parent table, parent column).  The category
# tree's parent link carries no constraint and is therefore not listed.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "categories", "category_id"),
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("order_details", "order_id", "shop_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
)

USER_STATS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total", SUM_MONEY),
        T.StructField("avg_check", AVG_MONEY),
    ]
)

PRODUCT_STATS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("count_quantity_sold", T.LongType()),
        T.StructField("sum_price_sold", SUM_MONEY),
    ]
)

CATEGORY_STATS = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("count_quantity_sold", T.LongType()),
        T.StructField("sum_price_sold", SUM_MONEY),
    ]
)

ORDER_STATS = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_sum", SUM_MONEY),
    ]
)


def max_length(field: T.StructField) -> int | None:
    """The declared character limit of a string column, if any."""
    return field.metadata.get("max_length")


def as_nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every column nullable, for reading stored data
    that may break its declared NOT NULL constraints."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
