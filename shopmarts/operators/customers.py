"""Customer accounts: merging those of one person, masking, and expected orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.dates import as_date
from shopmarts.functions.text import email_key
from shopmarts.sources.workspace import cut_lineage

PERSONAL = ("first_name", "last_name", "email", "phone")
FILLED = ("first_name", "last_name", "phone", "registration_date", "loyalty_status")


def surviving_accounts(users: DataFrame) -> DataFrame:
    """(user_id, survivor): the smallest account with the same email, blanks and case ignored."""
    keyed = users.select("user_id", email_key("email").alias("_key"))
    first = keyed.filter("_key is not null").groupBy("_key").agg(F.min("user_id").alias("_first"))
    return keyed.join(first, "_key", "left").select("user_id", F.coalesce("_first", "user_id").alias("survivor"))


def merge_accounts(users: DataFrame, orders: DataFrame, survivors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per customer with the first known value of each attribute, and
    all orders under the surviving ids (those of unknown users unchanged)."""
    moved = orders.join(survivors, "user_id", "left")
    moved = moved.select(*[F.coalesce("survivor", "user_id").alias(c) if c == "user_id" else F.col(c) for c in orders.columns])
    known = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_id"))).alias(c)
    merged = (
        users.withColumnRenamed("user_id", "_id")
        .join(survivors.withColumnRenamed("user_id", "_id"), "_id")
        .groupBy(F.col("survivor").alias("user_id"))
        .agg(*[known(c) for c in FILLED], F.min_by("email", "_id").alias("email"), F.count(F.lit(1)).alias("accounts"))
    )
    counts = moved.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))
    customers = merged.join(counts, "user_id", "left").fillna(0, ["order_count"])
    return customers.select("user_id", "first_name", "last_name", "email", "phone", "registration_date", "loyalty_status", "accounts", "order_count"), moved


def masked(value: Column, secret: str) -> Column:
    """A token that is the same for values that differ only in case or outer spaces."""
    return F.substring(F.sha2(F.concat(F.lit(secret), F.lower(F.trim(value))), 256), 1, 14)


def mask_users(users: DataFrame, secret: str) -> DataFrame:
    return users.select(*[masked(F.col(c), secret).alias(c) if c in PERSONAL else F.col(c) for c in users.columns])


def _activity(orders: DataFrame, day) -> DataFrame:
    """Per customer with an order before ``day``: orders in recent windows, and their overall pace."""
    ago = F.datediff(F.lit(day), F.col("order_date").cast("date"))
    recent = [F.count_if(ago <= n).cast("double").alias(f"last_{n}") for n in (30, 90, 180)]
    pace = (F.count(F.lit(1)) * 90 / F.greatest(F.max(ago), F.lit(90))).alias("pace")
    return orders.filter(F.col("order_date") < F.lit(day).cast("timestamp_ntz")).groupBy("user_id").agg(*recent, pace)


def predict_orders(orders: DataFrame, as_of, days: int = 90) -> DataFrame:
    """(user_id, expected_orders) in the ``days`` from ``as_of`` on.

    A linear model learns from the last ``days`` before ``as_of`` how a
    customer's earlier activity translates into orders, and is then applied
    to the activity up to ``as_of``.  Later orders are never read.  Without
    enough history to learn from, the customer's pace is the prediction.
    """
    day = as_date(as_of)
    start = day - timedelta(days=days)
    past = orders.select("user_id", "order_date").filter(F.col("order_date") < F.lit(day).cast("timestamp_ntz"))
    target = past.filter(F.col("order_date") >= F.lit(start).cast("timestamp_ntz")).groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("label"))
    features = VectorAssembler(inputCols=["last_30", "last_90", "last_180", "pace"], outputCol="features")
    training = cut_lineage(_activity(past, start).join(target, "user_id", "left").fillna(0.0, ["label"]))
    now = features.transform(_activity(past, day))
    if training.limit(10).count() < 10:
        return now.select("user_id", F.col("pace").alias("expected_orders"))
    model = LinearRegression(regParam=0.01, featuresCol="features", labelCol="label").fit(features.transform(training))
    return model.transform(now).select("user_id", F.greatest("prediction", F.lit(0.0)).alias("expected_orders"))
