"""Analytical questions over orders and lines.

All are built-in aggregates, joins and windows.  Facts are reduced to the
grain of the answer before joining dimensions, so hot keys (one wholesale
account, one best-selling product) are collapsed by the map-side partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.dates import as_date, days_between
from shopmarts.functions.text import clean_tier
from shopmarts.operators.lines import dedupe_lines
from shopmarts.operators.sequence import with_previous
from shopmarts.schemas import SUM_MONEY


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per calendar day of ordering: orders, distinct buyers and order value."""
    return orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.countDistinct("user_id").alias("buyer_count"),
        F.sum("total_amount").cast(SUM_MONEY).alias("revenue"),
    )


def monthly_category_revenue(order_details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per month of ordering and stored product category: lines, units, revenue."""
    lines = dedupe_lines(order_details.select("order_detail_id", "order_id", "product_id", "quantity", "total_price"))
    per_order = (
        lines.join(products.select("product_id", "category_id"), "product_id", "inner")
        .groupBy("order_id", "category_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )
    months = orders.select("order_id", F.trunc(F.col("order_date").cast("date"), "month").alias("month"))
    return (
        per_order.join(months, "order_id", "inner")
        .groupBy("month", "category_id")
        .agg(
            F.sum("line_count").cast("bigint").alias("line_count"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        )
    )


def customer_rfm(orders: DataFrame, as_of) -> DataFrame:
    """Per ordering customer: recency (days), frequency and monetary value."""
    per_user = orders.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(SUM_MONEY).alias("monetary"),
    )
    return per_user.select(
        "user_id",
        "last_order_date",
        F.datediff(F.lit(as_date(as_of)), F.col("last_order_date").cast("date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def registration_cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per registration-month cohort and months since registration: active
    customers and their share of the cohort."""
    registered = users.filter(F.col("registration_date").isNotNull()).select(
        "user_id",
        F.trunc(F.col("registration_date").cast("date"), "month").alias("cohort_month"),
    )
    sizes = registered.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = orders.select("user_id", F.trunc(F.col("order_date").cast("date"), "month").alias("order_month")).distinct()
    months_since = (
        (F.year("order_month") * 12 + F.month("order_month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    ).cast("int")
    active = (
        active_months.join(registered, "user_id", "inner")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.countDistinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def product_revenue(order_details: DataFrame) -> DataFrame:
    lines = dedupe_lines(order_details.select("order_detail_id", "product_id", "total_price"))
    return lines.groupBy("product_id").agg(F.sum("total_price").cast(SUM_MONEY).alias("revenue"))


def top_products_per_category(order_details: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per stored category, the ``k`` sold products with the highest revenue.

    Ties go to the smaller product_id.  The rank filter lets Spark cut each
    category to ``k`` rows per map partition before the shuffle.
    """
    ranked = product_revenue(order_details).join(products.select("product_id", "category_id"), "product_id", "inner")
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category_id", F.col("rank").cast("int").alias("rank"), "product_id", "revenue")
    )


def frequently_bought_together(order_details: DataFrame, min_support: int) -> DataFrame:
    """Pairs of different products bought together in at least ``min_support`` orders.

    A pair can only be that frequent if both products are, so baskets are
    first cut to products in at least ``min_support`` orders (a-priori
    pruning); only then are pairs formed, per order, with product_a < product_b.
    """
    baskets = order_details.select("order_id", "product_id").filter(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_support)
    pruned = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = pruned.select("order_id", F.col("product_id").alias("product_a"))
    b = pruned.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .filter(F.col("support") >= min_support)
    )


def reorder_intervals(orders: DataFrame) -> DataFrame:
    """For each repeat order: the customer's previous order and the days since it."""
    seq = with_previous(
        orders.select("order_id", "user_id", "order_date").filter(F.col("user_id").isNotNull()),
        "user_id",
        ["order_date", "order_id"],
        ["order_id", "order_date"],
    )
    return seq.filter(F.col("prev_order_id").isNotNull()).select(
        "order_id",
        "user_id",
        F.col("prev_order_id").alias("previous_order_id"),
        days_between(F.col("order_date"), F.col("prev_order_date")).cast("int").alias("days_since_previous"),
    )


def order_size_histogram(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """How many orders of each stored status have a given number of lines."""
    sizes = (
        dedupe_lines(order_details.select("order_detail_id", "order_id"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        orders.select("order_id", "status")
        .join(sizes, "order_id", "left")
        .groupBy("status", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def price_percentiles_by_category(products: DataFrame) -> DataFrame:
    """Per stored category: priced products, exact median and 90th percentile
    of price (linear interpolation between the sorted prices)."""
    priced = products.filter(F.col("price").isNotNull())
    return priced.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.percentile(F.col("price").cast("double"), F.lit(0.5)).alias("median_price"),
        F.percentile(F.col("price").cast("double"), F.lit(0.9)).alias("p90_price"),
    )


def loyalty_tier_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cleaned loyalty tier: customers, buying customers, orders and value."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue")
    )
    tiers = users.select("user_id", clean_tier("loyalty_status").alias("tier"))
    return (
        tiers.join(per_user, "user_id", "left")
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.count("_orders").alias("buyer_count"),
            F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(F.sum("_revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        )
    )


def repeat_purchase_rate(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: customers who bought it, those who bought it in two or
    more different orders, and the share of repeat buyers.

    Lines are joined to known orders to find the buyer; (order, product)
    pairs are reduced first, so repeated lines and several lines of one
    product in an order count once.
    """
    pairs = order_details.select("order_id", "product_id").distinct()
    per_buyer = (
        pairs.join(orders.select("order_id", "user_id"), "order_id", "inner")
        .groupBy("product_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
    ).select("product_id", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_rate"))


def delivery_lead_time_stats(orders: DataFrame) -> DataFrame:
    """Per stored status and order month: orders with both dates, and the
    fewest, average and most calendar days from order to delivery."""
    days = F.datediff(F.col("delivery_date").cast("date"), F.col("order_date").cast("date"))
    dated = orders.filter(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
    return dated.groupBy("status", F.trunc(F.col("order_date").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(days).cast("int").alias("min_days"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )
