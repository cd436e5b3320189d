"""Consistency findings between the shop's tables.

Each function lists the rows that break one business rule: stale order
totals, lines priced off the catalogue, delivery dates off the promise, and
the catalogue and customers that the marts leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.dates import as_date, days_between
from shopmarts.operators.lines import dedupe_lines, order_totals


def order_total_mismatches(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders with lines whose stored total differs from the sum of their lines."""
    sums = order_totals(order_details).select("order_id", F.col("order_total").alias("line_total"))
    return (
        orders.select("order_id", "total_amount")
        .join(sums, "order_id", "inner")
        .filter(~F.col("total_amount").eqNullSafe(F.col("line_total")))
        .select(
            "order_id",
            "total_amount",
            "line_total",
            (F.col("total_amount") - F.col("line_total")).cast("decimal(21,2)").alias("difference"),
        )
    )


def line_price_mismatches(order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Lines priced differently from the catalogue, or with a wrong total."""
    lines = dedupe_lines(order_details.select("order_detail_id", "product_id", "quantity", "price_per_unit", "total_price"))
    joined = lines.join(products.select("product_id", F.col("price").alias("current_price")), "product_id", "inner")
    price_changed = F.coalesce(
        F.col("current_price").isNotNull() & ~F.col("current_price").eqNullSafe(F.col("price_per_unit")), F.lit(False)
    )
    total_wrong = ~F.col("total_price").eqNullSafe(F.col("price_per_unit") * F.col("quantity"))
    return joined.select(
        "order_detail_id",
        "product_id",
        "quantity",
        "price_per_unit",
        "current_price",
        "total_price",
        price_changed.alias("price_changed"),
        total_wrong.alias("total_wrong"),
    ).filter(F.col("price_changed") | F.col("total_wrong"))


def delivery_date_violations(orders: DataFrame, as_of) -> DataFrame:
    """Orders whose delivery day breaks the promise for their status.

    Status exactly 'Completed': 3 to 6 days after the order day; any other
    status, NULL included: 6 to 8 days after the run date.
    """
    run_day = F.lit(as_date(as_of))
    days_after = days_between(F.col("delivery_date"), F.col("order_date"))
    after_run = F.datediff(F.col("delivery_date").cast("date"), run_day)
    completed = F.col("status").eqNullSafe(F.lit("Completed"))
    ok = F.when(completed, days_after.between(3, 6)).otherwise(after_run.between(6, 8))
    return orders.select(
        "order_id", "status", "order_date", "delivery_date", days_after.cast("int").alias("days_after")
    ).filter(~F.coalesce(ok, F.lit(False)))


def unsold_products(products: DataFrame, order_details: DataFrame) -> DataFrame:
    """Catalogue products that no order line mentions.

    The lines are reduced to distinct products before the shuffle, so that a
    best seller is one row in the join.
    """
    return products.join(order_details.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", "name", "category_id", "stock_quantity"
    )


def inactive_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered customers who never placed an order (one row per ordering
    customer enters the join, however many orders they have)."""
    return users.join(orders.select("user_id").distinct(), "user_id", "left_anti").select(
        "user_id", "first_name", "last_name", "registration_date"
    )


def product_sell_through(products: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per catalogue product: units sold against the stock on hand."""
    sold = (
        dedupe_lines(order_details.select("order_detail_id", "product_id", "quantity"))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    joined = products.select("product_id", "stock_quantity").join(sold, "product_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint"))
    denom = units + F.coalesce(F.col("stock_quantity"), F.lit(0))
    return joined.select(
        "product_id",
        "stock_quantity",
        units.alias("units_sold"),
        F.when(denom == 0, F.lit(None)).otherwise(units.cast("double") / denom.cast("double")).alias("sell_through"),
    )
