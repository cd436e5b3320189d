"""Cascading deletes along the shop's foreign keys.

user -> orders -> lines and category -> products -> lines.  Child
categories of a deleted category stay (the parent link has no constraint)
and order totals are not recomputed, as in the source database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _keys(spark: SparkSession, keys, name: str) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast("bigint").alias(name)).distinct()
    return spark.createDataFrame([(int(k),) for k in keys], f"{name} bigint")


def cascade_delete(tables: dict[str, DataFrame], user_ids, category_ids) -> dict[str, DataFrame]:
    """The five tables after deleting ``user_ids`` and ``category_ids`` with
    everything that depends on them.  Keys may be given as a list or as a
    one-column DataFrame (for deletes of any size)."""
    spark = tables["shop_users"].sparkSession
    users_gone = _keys(spark, user_ids, "user_id")
    cats_gone = _keys(spark, category_ids, "category_id")

    users = tables["shop_users"].join(users_gone, "user_id", "left_anti")
    categories = tables["categories"].join(cats_gone, "category_id", "left_anti")
    orders_gone = tables["shop_orders"].join(users_gone, "user_id", "left_semi").select("order_id")
    orders = tables["shop_orders"].join(users_gone, "user_id", "left_anti")
    products_gone = tables["products"].join(cats_gone, "category_id", "left_semi").select("product_id")
    products = tables["products"].join(cats_gone, "category_id", "left_anti")
    lines = (
        tables["order_details"]
        .join(orders_gone, "order_id", "left_anti")
        .join(products_gone, "product_id", "left_anti")
    )
    ordered = {
        "shop_users": users,
        "categories": categories,
        "products": products,
        "shop_orders": orders,
        "order_details": lines,
    }
    return {t: df.select(*tables[t].columns) for t, df in ordered.items()}
