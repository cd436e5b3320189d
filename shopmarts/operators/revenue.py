"""Revenue seen from several sides: every subtotal, restated months, prices over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.text import clean_tier
from shopmarts.operators.keys import spread_by_key
from shopmarts.operators.lines import dedupe_lines
from shopmarts.operators.sequence import running_before, with_previous
from shopmarts.schemas import SUM_MONEY


def revenue_cube(lines: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, units and revenue for every combination of order month, loyalty
    tier and product category, and for all their subtotals.

    A dimension that a subtotal leaves out is NULL.  Lines are reduced to one
    row per combination before the subtotals are formed.  An order with several
    categories must count once where categories are left out, so one row of
    each order is marked, and those subtotals add up the marks.
    """
    # One shuffle by order serves the removal of repeats, the join, the sums and the marks.
    lines, orders = spread_by_key(
        "order_id", lines.select("order_detail_id", "order_id", "product_id", "quantity", "total_price"), orders.select("order_id", "order_date", "user_id")
    )
    sold = lines.dropDuplicates(["order_id", "order_detail_id"]).join(products.select("product_id", "category_id"), "product_id")
    per_order = (
        sold.join(orders, "order_id")
        .groupBy("order_id", "order_date", "user_id", "category_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
        .withColumn("first", F.row_number().over(Window.partitionBy("order_id").orderBy("category_id")) == 1)
    )
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("order_month")
    base = (
        per_order.join(users.select("user_id", "loyalty_status"), "user_id", "left")
        .groupBy(month, clean_tier("loyalty_status").alias("tier"), "category_id")
        .agg(F.count(F.lit(1)).alias("parts"), F.count_if("first").alias("firsts"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    orders_counted = F.when(F.grouping("category_id") == 1, F.sum("firsts")).otherwise(F.sum("parts"))
    return base.cube("order_month", "tier", "category_id").agg(
        orders_counted.cast("bigint").alias("orders"), F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(SUM_MONEY).alias("revenue")
    )


def revenue_restatement(orders: DataFrame, before: DataFrame) -> DataFrame:
    """What new, changed and deleted orders did to each month's revenue since ``before``.

    One grouping by order puts both states side by side (repeats in
    ``before`` are one order); each order then adds to the one or two months
    that it concerns.
    """

    def state(rows: DataFrame, side: str) -> DataFrame:
        month = F.trunc(F.col("order_date").cast("date"), "month")
        value = F.struct(month.alias("month"), F.col("total_amount").cast(SUM_MONEY).alias("amount"))
        none = F.lit(None).cast("struct<month:date,amount:decimal(20,2)>")
        return rows.select("order_id", (value if side == "now" else none).alias("now"), (value if side == "then" else none).alias("then"))

    both = state(orders, "now").unionByName(state(before, "then")).groupBy("order_id").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    zero = F.lit(0).cast(SUM_MONEY)
    moved = F.col("now.month") != F.col("then.month")

    def entry(month: str, was, is_) -> Column:
        return F.struct(F.col(month).alias("order_month"), was.alias("was"), is_.alias("is"))

    then, now = F.coalesce("then.amount", zero), F.coalesce("now.amount", zero)
    entries = (
        F.when(F.col("then").isNull(), F.array(entry("now.month", zero, now)))
        .when(F.col("now").isNull(), F.array(entry("then.month", then, zero)))
        .when(moved, F.array(entry("then.month", then, zero), entry("now.month", zero, now)))
        .otherwise(F.array(entry("now.month", then, now)))
    )
    kind = F.when(F.col("then").isNull(), "new").when(F.col("now").isNull(), "deleted").when(moved | (then != now), "changed").otherwise("same")
    parts = both.select(kind.alias("kind"), F.explode(entries).alias("e")).select("kind", "e.*")

    def counted(name: str) -> list[Column]:
        this = F.col("kind") == name
        value = F.sum(F.when(this, F.col("is") - F.col("was")).otherwise(zero)).cast(SUM_MONEY)
        return [F.count_if(this).alias(f"{name}_orders"), value.alias(f"{name}_revenue")]

    return parts.groupBy("order_month").agg(
        F.sum("was").cast(SUM_MONEY).alias("revenue_before"),
        *counted("new"),
        *counted("changed"),
        *counted("deleted"),
        F.sum("is").cast(SUM_MONEY).alias("revenue_now"),
    )


def price_history(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The spans of constant price of every product, from the prices it was sold at.

    A product's lines are read in the order of their sale.  They are range
    partitioned, so that the lines of a best seller go to several tasks; a
    span begins where the price differs from the line before, and the number
    of beginnings so far is the span's number.
    """
    order = ["order_date", "order_id", "order_detail_id"]
    sold = (
        dedupe_lines(lines)
        .select("order_detail_id", "order_id", "product_id", "price_per_unit", "quantity")
        .join(orders.select("order_id", "order_date"), "order_id")
    )
    lined_up = with_previous(sold, "product_id", order, ["order_detail_id", "price_per_unit"])
    begins = F.col("prev_order_detail_id").isNull() | ~F.col("price_per_unit").eqNullSafe(F.col("prev_price_per_unit"))
    marked = lined_up.select("product_id", *order, "price_per_unit", "quantity", begins.cast("int").alias("begins"))
    spans = (
        running_before(marked, "product_id", order, "begins", "earlier")
        .groupBy("product_id", (F.col("earlier") + F.col("begins")).cast("int").alias("span_number"))
        .agg(
            F.first("price_per_unit").alias("price_per_unit"),
            F.min("order_date").alias("valid_from"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )
    following = spans.select("product_id", (F.col("span_number") - 1).alias("span_number"), F.col("valid_from").alias("valid_to"))
    return spans.join(following, ["product_id", "span_number"], "left").select(
        "product_id", "span_number", "price_per_unit", "valid_from", "valid_to", "line_count", "units"
    )
