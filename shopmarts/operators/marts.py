"""The four reporting marts.

* ``dm_user_stats``: per customer and order status, orders, spend and
  average order value.
* ``dm_product_stats``: per sold product, lines, units and revenue beside
  the stored stock.
* ``dm_category_stats``: the same measures per product category (no
  roll-up into parent categories).
* ``dm_order_stats``: orders and their value per status, over all orders.

Plan shape: facts are aggregated to their join key *before* the join with
the (unique-keyed) dimension.  The partial (map-side) aggregation collapses
hot keys (a wholesale account, a best-selling product) before any shuffle,
so no task ever sees more rows of one key than there are map partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.schemas import AVG_MONEY, SUM_MONEY
from shopmarts.operators.lines import dedupe_lines


def order_status_totals(orders: DataFrame) -> DataFrame:
    """Orders and their summed value per (user_id, status): the shared
    pre-aggregate behind the user and order marts."""
    return orders.groupBy("user_id", "status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(SUM_MONEY).alias("total"),
    )


def user_stats_from_totals(totals: DataFrame, users: DataFrame, include_total: bool = True) -> DataFrame:
    joined = totals.join(users.select("user_id", "first_name", "last_name"), "user_id", "inner")
    cols = [
        "user_id",
        "first_name",
        "last_name",
        "status",
        "order_count",
    ]
    if include_total:
        cols.append("total")
    avg_check = (F.col("total") / F.col("order_count")).cast(AVG_MONEY).alias("avg_check")
    return joined.select(*[F.col(c) for c in cols], avg_check)


def user_stats(orders: DataFrame, users: DataFrame, include_total: bool = True) -> DataFrame:
    """dm_user_stats: per user and stored status, order_count, total and avg_check.

    Orders of unknown users and users without orders are absent (inner
    join).  Status keeps its stored case and blanks; NULL is its own group.
    ``include_total=False`` gives the shape without the ``total`` column.
    """
    return user_stats_from_totals(order_status_totals(orders), users, include_total)


def order_stats_from_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("status").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("total").cast(SUM_MONEY).alias("total_sum"),
    )


def order_stats(orders: DataFrame) -> DataFrame:
    """dm_order_stats: per stored status over all orders, order_count and total_sum."""
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast(SUM_MONEY).alias("total_sum"),
    )


def product_line_totals(order_details: DataFrame) -> DataFrame:
    """Per product: distinct lines, units and revenue (repeated lines once)."""
    lines = dedupe_lines(order_details.select("order_detail_id", "product_id", "quantity", "total_price"))
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast("bigint").alias("count_quantity_sold"),
        F.sum("total_price").cast(SUM_MONEY).alias("sum_price_sold"),
    )


def product_stats_from_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    return totals.join(products.select("product_id", "name", "stock_quantity"), "product_id", "inner").select(
        "product_id", "name", "stock_quantity", "order_count", "count_quantity_sold", "sum_price_sold"
    )


def product_stats(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """dm_product_stats: per sold product, order_count (lines, not orders),
    count_quantity_sold and sum_price_sold, beside its stored stock."""
    return product_stats_from_totals(product_line_totals(order_details), products)


def category_stats_from_totals(totals: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    per_category = (
        totals.join(products.select("product_id", "category_id"), "product_id", "inner")
        .groupBy("category_id")
        .agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("count_quantity_sold").cast("bigint").alias("count_quantity_sold"),
            F.sum("sum_price_sold").cast(SUM_MONEY).alias("sum_price_sold"),
        )
    )
    return keep_known_categories(per_category, categories)


def keep_known_categories(stats: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep rows whose category_id exists in categories (an existence test)."""
    return stats.join(categories.select("category_id"), "category_id", "left_semi").select(
        "category_id", "order_count", "count_quantity_sold", "sum_price_sold"
    )


def category_stats(order_details: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """dm_category_stats: per known product category, lines, units and revenue.

    A child's lines count for the child only; products of unknown
    categories drop out.
    """
    return category_stats_from_totals(product_line_totals(order_details), products, categories)


def orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each order with its customer; unmatched rows on either side drop."""
    return orders.join(users, "user_id", "inner")


def lines_with_products(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its product; unmatched rows on either side drop."""
    return order_details.join(products, "product_id", "inner")
