"""Handing out the stock on hand to open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.lines import dedupe_lines
from shopmarts.operators.sequence import running_before


def allocate_stock(orders: DataFrame, order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Per line of a paid, unshipped order: the units it gets and misses.

    Older orders come first.  A line can have what the lines before it have
    left of its product's stock.
    """
    open_orders = orders.filter(F.lower(F.trim("status")) == "paid").select("order_id", "order_date")
    lines = dedupe_lines(order_details.select("order_detail_id", "order_id", "product_id", "quantity")).join(open_orders, "order_id")
    asked = lines.withColumn("_asked", F.greatest("quantity", F.lit(0)).cast("bigint"))
    queue = running_before(asked, "product_id", ["order_date", "order_id", "order_detail_id"], "_asked", "_before")
    stock = products.select("product_id", F.greatest("stock_quantity", F.lit(0)).alias("_stock"))
    left = F.greatest(F.coalesce("_stock", F.lit(0)) - F.col("_before"), F.lit(0))
    given = F.least("_asked", left)
    return queue.join(stock, "product_id", "left").select(
        "order_detail_id", "order_id", "product_id", "quantity", given.cast("int").alias("allocated_quantity"), (F.col("_asked") - given).cast("int").alias("missing_quantity")
    )
