"""Order lines and order totals: deduplicate, price, sum, reconcile, prune.

The seeding job of the shop prices every line from its product, sets each
order's total to the sum of its lines and deletes orders left at zero.
These are the set-based versions of those steps: one join or aggregate
each, never a per-order update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.casts import checked_cast
from shopmarts.schemas import MONEY, SUM_MONEY
from shopmarts.sources.workspace import cut_lineage

ORDER_COLUMNS = ("order_id", "user_id", "order_date", "total_amount", "status", "delivery_date")


def dedupe_lines(order_details: DataFrame) -> DataFrame:
    """One row per order_detail_id.

    Repeats of a line are identical copies, so the kept row equals each of
    them.  The aggregate is partial on the map side, so even a line repeated
    millions of times reaches the shuffle once per map partition.
    """
    return order_details.dropDuplicates(["order_detail_id"])


def order_totals(order_details: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per order that has lines: line_count and order_total (sum of total_price).

    ``dedupe=False`` skips collapsing repeated lines, for lines known to be
    unique (e.g. freshly generated ones).
    """
    lines = order_details.select("order_detail_id", "order_id", "total_price")
    lines = dedupe_lines(lines) if dedupe else lines
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_price").cast(SUM_MONEY).alias("order_total"),
    )


def price_lines(order_details: DataFrame, products: DataFrame, dedupe: bool = True) -> DataFrame:
    """Price each line from its product's current price.

    price_per_unit becomes the product's price and total_price that price
    times quantity, exact, as decimal(10,2).  A line whose product is
    unknown or has no price fails the job; so does a total that does not
    fit decimal(10,2).
    """
    lines = dedupe_lines(order_details) if dedupe else order_details
    priced = lines.join(
        products.select("product_id", F.col("price").alias("_price"), F.lit(True).alias("_known")),
        "product_id",
        "left",
    )
    price = F.when(
        F.col("_known").isNotNull() & F.col("_price").isNotNull(), F.col("_price")
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("order line "),
                F.col("order_detail_id").cast("string"),
                F.lit(" has no priced product "),
                F.coalesce(F.col("product_id").cast("string"), F.lit("NULL")),
            )
        ).cast(MONEY)
    )
    return priced.select(
        "order_detail_id",
        "order_id",
        "product_id",
        "quantity",
        price.cast(MONEY).alias("price_per_unit"),
        checked_cast(price * F.col("quantity"), MONEY, "line total").alias("total_price"),
    )


def reconcile_order_totals(orders: DataFrame, order_details: DataFrame, dedupe: bool = True) -> DataFrame:
    """Set each order's total_amount to the sum of its lines' total_price.

    Orders without lines keep their stored total; lines of unknown orders
    are ignored.  A sum that does not fit decimal(10,2) fails the job.
    Applying it twice changes nothing.
    """
    sums = order_totals(order_details, dedupe).select("order_id", "order_total")
    joined = orders.join(sums, "order_id", "left")
    total = F.when(
        F.col("order_total").isNotNull(), checked_cast(F.col("order_total"), MONEY, "order total")
    ).otherwise(F.col("total_amount"))
    return joined.select(*[total.alias(c) if c == "total_amount" else F.col(c) for c in ORDER_COLUMNS])


def zero_total(column: str = "total_amount") -> Column:
    """Matches a stored total of exactly 0.00; NULL totals do not match."""
    return F.col(column).eqNullSafe(F.lit(0).cast(MONEY))


def drop_empty_orders(orders: DataFrame, order_details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete orders whose stored total is 0.00, together with their lines.

    The test is the stored total, not whether lines exist.  Returns the
    kept orders and the kept lines; lines of unknown orders and repeated
    lines stay as stored.
    """
    kept = orders.filter(~zero_total())
    deleted = orders.filter(zero_total()).select("order_id")
    kept_lines = order_details.join(deleted, "order_id", "left_anti").select(*order_details.columns)
    return kept, kept_lines


def settle_orders(orders: DataFrame, order_details: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Reconcile totals with their lines, then delete orders left at zero.

    The reconciled orders feed both results, so they are computed once.
    """
    reconciled = cut_lineage(reconcile_order_totals(orders, order_details, dedupe))
    return drop_empty_orders(reconciled, order_details)
