"""A small hand-made shop with namesakes, NULL names, a product bought twice
in one order, an unsold product, a child category and an empty order.
All names and values are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from shopmarts.schemas import CATEGORIES, ORDER_DETAILS, ORDERS, PRODUCTS, USERS, as_nullable

T0 = datetime(2024, 5, 1)


def users(spark, extra=()):
    rows = [
        (1, "Ann", "Lee", "ann@example.com", "5550001", T0, "Gold"),
        (2, None, None, None, None, None, None),
        (3, "Ann", "Lee", "ann2@example.com", "5550003", T0, "Silver"),
        (4, "Sam", "O'Neil", "sam@example.com", "5550004", T0, "Bronze"),
        *extra,
    ]
    return spark.createDataFrame(rows, as_nullable(USERS))


def categories(spark, extra=()):
    rows = [(1, "Reading", None), (2, "Outdoor", None), (3, "poetry", 1), *extra]
    return spark.createDataFrame(rows, as_nullable(CATEGORIES))


def products(spark, extra=()):
    rows = [
        (10, "atlas", "maps", 1, D("10.00"), 5, T0),
        (11, "verse", "poems", 3, D("19.99"), 7, T0),
        (12, "atlas", "big maps", 1, D("25.50"), 1, T0),
        (13, "kite", "a kite", 2, D("40.00"), 9, T0),
        *extra,
    ]
    return spark.createDataFrame(rows, as_nullable(PRODUCTS))


def orders(spark, extra=()):
    rows = [
        (100, 1, T0, D("0.00"), "Paid", T0),
        (101, 1, T0, D("0.00"), "Paid", T0),
        (102, 1, T0, D("0.00"), "Paid", T0),
        (103, 1, T0, D("0.00"), "Completed", T0),
        (104, 2, T0, D("0.00"), "Delivery", T0),
        (105, 3, T0, D("0.00"), "Paid", T0),
        (106, 4, T0, D("0.00"), "Paid", T0),
        *extra,
    ]
    return spark.createDataFrame(rows, as_nullable(ORDERS))


def lines(spark, extra=()):
    rows = [
        (1, 100, 10, 2, D("0.00"), D("0.00")),
        (2, 100, 10, 1, D("0.00"), D("0.00")),
        (3, 101, 11, 1, D("0.00"), D("0.00")),
        (4, 102, 12, 2, D("0.00"), D("0.00")),
        (5, 103, 11, 3, D("0.00"), D("0.00")),
        (6, 104, 10, 5, D("0.00"), D("0.00")),
        (7, 105, 12, 1, D("0.00"), D("0.00")),
        *extra,
    ]
    return spark.createDataFrame(rows, as_nullable(ORDER_DETAILS))


def tables(spark):
    return {
        "shop_users": users(spark),
        "categories": categories(spark),
        "products": products(spark),
        "shop_orders": orders(spark),
        "order_details": lines(spark),
    }
