"""The wide fact table of order lines with their order, customer, product
and category attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.lines import dedupe_lines


def order_month() -> Column:
    """The month of ``order_date``, as in 2024-05."""
    return F.date_format("order_date", "yyyy-MM")


def order_line_facts(
    order_details: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """One row per distinct line of a known order, with lookups of its
    customer's tier, its product and its category (NULL when missing).

    Orders are joined to their customers and products to their categories
    first (the smaller sides), so the lines are joined to each twice-wide
    dimension once.
    """
    order_dim = orders.select("order_id", "order_date", "status", "user_id").join(
        users.select("user_id", "loyalty_status"), "user_id", "left"
    )
    product_dim = products.select("product_id", F.col("name").alias("product_name"), "category_id").join(
        categories.select("category_id", F.col("name").alias("category_name")), "category_id", "left"
    )
    lines = dedupe_lines(order_details)
    return (
        lines.join(order_dim, "order_id", "inner")
        .join(product_dim, "product_id", "left")
        .select(
            "order_detail_id",
            "order_id",
            "order_date",
            order_month().alias("order_month"),
            "status",
            "user_id",
            "loyalty_status",
            "product_id",
            "product_name",
            "category_id",
            "category_name",
            "quantity",
            "price_per_unit",
            "total_price",
        )
    )
