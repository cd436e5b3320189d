"""Reproducible synthetic shops of any size.

Every table is a Spark job over ``spark.range``: no row is built on the
driver.  Each value is a keyed draw on (seed, column, row key), so the same
parameters give the same rows on any cluster and with any partitioning, and
another seed gives other values.  Timestamps are midnights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions.dates import plus_days
from shopmarts.functions.draws import pick, uniform_int
from shopmarts.operators.lines import price_lines, settle_orders
from shopmarts.operators.orders import delivery_date_rule
from shopmarts.schemas import CATEGORIES, MONEY, ORDER_DETAILS, ORDERS, PRODUCTS, USERS

# The ten root departments of the category tree, in id order 1..10.
ROOT_CATEGORIES = [
    "Kitchen and Cooking",
    "Clothes and Shoes",
    "Phones and Computers",
    "Furniture",
    "Bicycles and Camping",
    "Music and Film",
    "Stationery",
    "Pets",
    "Tools and Paint",
    "Food and Drink",
]

# Our own small vocabularies for names and catalogue text.
FIRST_NAMES = [
    "Anna", "Boris", "Clara", "Daniel", "Elena", "Felix", "Greta", "Hugo", "Irina", "Jonas",
    "Karin", "Leon", "Maria", "Nikolai", "Olga", "Pavel", "Quinn", "Rosa", "Sergei", "Tamara",
    "Ulrich", "Vera", "Walter", "Xenia", "Yusuf", "Zoe", "Amir", "Bianca", "Chen", "Dmitri",
]
LAST_NAMES = [
    "Adams", "Baker", "Costa", "Dietrich", "Evans", "Fischer", "Garcia", "Hansen", "Ivanov", "Jensen",
    "Klein", "Lopez", "Meyer", "Novak", "Olsen", "Petrov", "Quintero", "Rossi", "Schmidt", "Turner",
    "Ulyanov", "Vargas", "Weber", "Xu", "Young", "Zimmer", "Smirnov", "Kowalski", "Moreau", "Sato",
]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example"]
WORDS = [
    "lamp", "kettle", "jacket", "serum", "racket", "tablet", "novel", "puzzle", "wiper", "shovel",
    "vitamin", "blender", "scarf", "lotion", "helmet", "speaker", "atlas", "robot", "mirror", "hose",
    "compass", "toaster", "sandal", "brush", "glove", "charger", "journal", "kite", "cable", "planter",
    "blanket", "mixer", "boots", "perfume", "bottle", "camera", "comic", "drone", "polish", "seeds",
]
STATUSES = ["Paid", "Delivery", "Completed"]
TIERS = ["Diamond", "Gold", "Silver", "Bronze"]


def _ids(spark: SparkSession, first: int, last: int, name: str, partitions: int | None) -> DataFrame:
    return spark.range(first, last + 1, numPartitions=partitions).select(F.col("id").alias(name))


def _day_in(seed: int, stream: str, key: str, start: date, days: int) -> Column:
    """A midnight uniform in [start, start + days)."""
    return plus_days(F.lit(start).cast("timestamp_ntz"), uniform_int(seed, stream, key, 0, days - 1))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def generate_users(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Users 1..n: names, email, 10-digit phone, a 2022 registration date and a tier."""
    ids = _ids(spark, 1, n, "user_id", partitions)
    first = pick(seed, "users.first_name", "user_id", FIRST_NAMES)
    last = pick(seed, "users.last_name", "user_id", LAST_NAMES)
    email = F.concat(
        F.lower(first), F.lit("."), F.lower(last), uniform_int(seed, "users.email", "user_id", 1, 9999).cast("string"),
        F.lit("@"), pick(seed, "users.email_domain", "user_id", EMAIL_DOMAINS),
    )
    phone = F.lpad(uniform_int(seed, "users.phone", "user_id", 0, 9_999_999_999).cast("string"), 10, "0")
    df = ids.select(
        "user_id",
        first.alias("first_name"),
        last.alias("last_name"),
        email.alias("email"),
        phone.alias("phone"),
        _day_in(seed, "users.registration_date", "user_id", date(2022, 1, 1), 365).alias("registration_date"),
        pick(seed, "users.loyalty_status", "user_id", TIERS).alias("loyalty_status"),
    )
    return _conform(df, USERS)


def generate_categories(spark: SparkSession, n_children: int, seed: int) -> DataFrame:
    """The ten fixed roots (ids 1..10) plus children 11..10+n_children, each
    a one-word name under a root."""
    roots = spark.createDataFrame(
        [(i + 1, name, None) for i, name in enumerate(ROOT_CATEGORIES)], "category_id bigint, name string, parent_category_id bigint"
    )
    base = len(ROOT_CATEGORIES)
    children = _ids(spark, base + 1, base + n_children, "category_id", None).select(
        "category_id",
        F.initcap(pick(seed, "categories.name", "category_id", WORDS)).alias("name"),
        uniform_int(seed, "categories.parent", "category_id", 1, base).alias("parent_category_id"),
    )
    return _conform(roots.unionByName(children), CATEGORIES)


def generate_products(spark: SparkSession, n: int, n_categories: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Products 1..n in any category 1..n_categories, with a price of
    10.00-10000.00, stock of 1-10000 and a 2023 creation date."""
    ids = _ids(spark, 1, n, "product_id", partitions)
    n_words = uniform_int(seed, "products.description_words", "product_id", 0, 30).cast("int")
    vocab = F.array(*[F.lit(w) for w in WORDS])
    description = F.concat_ws(
        " ",
        F.transform(
            F.sequence(F.lit(1), F.greatest(n_words, F.lit(1))),
            lambda i: F.element_at(
                vocab,
                (F.pmod(F.xxhash64(F.lit(seed), F.lit("products.description"), F.col("product_id"), i), F.lit(len(WORDS))) + 1).cast("int"),
            ),
        ),
    )
    df = ids.select(
        "product_id",
        pick(seed, "products.name", "product_id", WORDS).alias("name"),
        F.when(n_words == 0, F.lit("")).otherwise(description).alias("description"),
        uniform_int(seed, "products.category_id", "product_id", 1, n_categories).alias("category_id"),
        (uniform_int(seed, "products.price", "product_id", 1_000, 1_000_000).cast("decimal(12,0)") / 100).cast(MONEY).alias("price"),
        uniform_int(seed, "products.stock", "product_id", 1, 10_000).cast("int").alias("stock_quantity"),
        _day_in(seed, "products.creation_date", "product_id", date(2023, 1, 1), 160).alias("creation_date"),
    )
    return _conform(df, PRODUCTS)


def generate_orders(
    spark: SparkSession, n: int, n_users: int, as_of, seed: int, partitions: int | None = None
) -> DataFrame:
    """Orders 1..n of users 1..n_users, dated in [2023-07-01, 2025-01-01),
    with total 0.00, an equally likely status and the promised delivery date."""
    ids = _ids(spark, 1, n, "order_id", partitions)
    df = ids.select(
        "order_id",
        uniform_int(seed, "orders.user_id", "order_id", 1, n_users).alias("user_id"),
        _day_in(seed, "orders.order_date", "order_id", date(2023, 7, 1), 550).alias("order_date"),
        F.lit(0).cast(MONEY).alias("total_amount"),
        pick(seed, "orders.status", "order_id", STATUSES).alias("status"),
    )
    df = df.withColumn("delivery_date", delivery_date_rule(as_of=as_of, seed=seed))
    return _conform(df, ORDERS)


def generate_order_details(
    spark: SparkSession, n: int, n_orders: int, products: DataFrame, seed: int, n_products: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Lines 1..n that pick an order (1..n_orders) and a product independently
    and with replacement, with quantity 1-5, priced from ``products``.

    ``products`` must hold ids 1..n_products (as generate_products makes).
    """
    if n_products is None:
        n_products = products.count()
    ids = _ids(spark, 1, n, "order_detail_id", partitions)
    lines = ids.select(
        "order_detail_id",
        uniform_int(seed, "order_details.order_id", "order_detail_id", 1, n_orders).alias("order_id"),
        uniform_int(seed, "order_details.product_id", "order_detail_id", 1, n_products).alias("product_id"),
        uniform_int(seed, "order_details.quantity", "order_detail_id", 1, 5).cast("int").alias("quantity"),
        F.lit(None).cast(MONEY).alias("price_per_unit"),
        F.lit(None).cast(MONEY).alias("total_price"),
    )
    return _conform(price_lines(lines, products, dedupe=False), ORDER_DETAILS)


def generate_shop(
    spark: SparkSession,
    n_users: int,
    n_child_categories: int,
    n_products: int,
    n_orders: int,
    n_lines: int,
    as_of,
    seed: int,
    materialize=None,
) -> dict[str, DataFrame]:
    """Five consistent tables: every reference resolves, each order's total
    is the sum of its lines and orders without lines are deleted.

    ``materialize``, if given, is applied to the priced lines (for example a
    checkpoint) so that the orders and the lines written from them do not
    both recompute the generation and pricing.
    """
    users = generate_users(spark, n_users, seed)
    categories = generate_categories(spark, n_child_categories, seed)
    n_categories = len(ROOT_CATEGORIES) + n_child_categories
    products = generate_products(spark, n_products, n_categories, seed)
    orders = generate_orders(spark, n_orders, n_users, as_of, seed)
    lines = generate_order_details(spark, n_lines, n_orders, products, seed, n_products=n_products)
    if materialize is not None:
        lines = materialize(lines)
    orders, lines = settle_orders(orders, lines, dedupe=False)
    return {
        "shop_users": users,
        "categories": categories,
        "products": products,
        "shop_orders": orders,
        "order_details": lines,
    }


__all__ = [
    "ROOT_CATEGORIES",
    "generate_users",
    "generate_categories",
    "generate_products",
    "generate_orders",
    "generate_order_details",
    "generate_shop",
]
