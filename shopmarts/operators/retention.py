"""How long things take: second orders, open orders, customers who stay away."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.dates import as_date, days_between
from shopmarts.functions.text import clean_tier
from shopmarts.operators.keys import spread_by_key
from shopmarts.sources.workspace import cut_lineage

#: Statuses after which nothing happens to an order any more.
FINAL = ("completed", "cancelled", "refunded")


def reorder_survival(orders: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Kaplan-Meier estimate of the time to a customer's second order, per loyalty tier.

    Customers without a second order before ``as_of`` count as waiting until
    then.  Only each customer's two earliest orders are shuffled, so an
    account with very many orders costs no more than others.
    """
    end = F.lit(as_date(as_of))
    known = orders.filter(F.col("order_date") < end.cast("timestamp_ntz")).select("user_id", "order_id", "order_date")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("order_date", "order_id"))
    firsts = known.withColumn("place", place).filter("place <= 2")
    day = F.col("order_date").cast("date")
    waits = firsts.groupBy("user_id").agg(F.min(day).alias("start"), F.max(F.when(F.col("place") == 2, day)).alias("again"))
    tier = clean_tier("loyalty_status").alias("tier")
    lengths = (
        waits.join(users.select("user_id", "loyalty_status"), "user_id", "left")
        .groupBy(tier, F.datediff(F.coalesce("again", end), "start").alias("days"))
        .agg(F.count("again").alias("reordered"), F.count(F.lit(1)).alias("ended"))
    )
    # One row per tier and day is left.
    longer = Window.partitionBy("tier").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("ended").over(longer)).filter("reordered > 0")
    shorter = Window.partitionBy("tier").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still = F.product(1 - F.col("reordered") / F.col("at_risk")).over(shorter)
    return at_risk.select("tier", "days", "at_risk", "reordered", still.alias("still_waiting"))


def open_orders(orders: DataFrame, log: DataFrame, moment) -> DataFrame:
    """(order_id, shipped, waited) of the orders open at the start of the day
    ``moment``: whether they are in delivery, and for how many days they have
    been in that state."""
    now = F.lit(as_date(moment)).cast("timestamp_ntz")
    status = F.lower(F.trim("status"))
    past = (
        log.filter(F.col("changed_at") < now)
        .groupBy("order_id")
        .agg(F.bool_or(status.isin(*FINAL)).alias("over"), F.max(F.when(status == "delivery", F.col("changed_at"))).alias("shipped_at"))
    )
    return (
        orders.filter(F.col("order_date") < now)
        .select("order_id", "order_date")
        .join(past, "order_id", "left")
        .filter(~F.coalesce("over", F.lit(False)))
        .select("order_id", F.col("shipped_at").isNotNull().alias("shipped"), days_between(now, F.coalesce("shipped_at", "order_date")).alias("waited"))
    )


def completed_between(log: DataFrame, start, end) -> DataFrame:
    """The orders that a change to Completed from ``start`` to before ``end`` concerns."""
    moment = lambda day: F.lit(as_date(day)).cast("timestamp_ntz")
    done = (F.lower(F.trim("status")) == "completed") & (F.col("changed_at") >= moment(start)) & (F.col("changed_at") < moment(end))
    return log.filter(done).select("order_id").distinct()


def open_order_outcomes(orders: DataFrame, log: DataFrame, as_of, horizon: int = 30, periods: int = 4, longest_wait: int = 60) -> DataFrame:
    """The chance that each order open at ``as_of`` is completed within ``horizon`` days.

    An order is a chain of states: paid or in delivery, for so many days
    (``longest_wait`` and more are one state).  How often a state led to
    completion within the horizon is counted over the last ``periods``
    horizons, all of which end by ``as_of``, so nothing later is used.  States
    seldom seen lean on the rate of all open orders.
    """
    today = as_date(as_of)
    orders, log = spread_by_key("order_id", orders.select("order_id", "order_date"), log.select("order_id", "status", "changed_at"))
    wait = F.least("waited", F.lit(longest_wait)).alias("waited")

    def outcomes(back: int) -> DataFrame:
        start = today - timedelta(days=back * horizon)
        done = completed_between(log, start, start + timedelta(days=horizon)).withColumn("done", F.lit(1))
        return open_orders(orders, log, start).join(done, "order_id", "left").select("shipped", wait, F.coalesce("done", F.lit(0)).alias("done"))

    seen = reduce(DataFrame.unionByName, [outcomes(back) for back in range(1, periods + 1)])
    # At most two rows per day of waiting.
    states = cut_lineage(seen.groupBy("shipped", "waited").agg(F.sum("done").alias("done"), F.count(F.lit(1)).alias("n")))
    usual = states.agg(F.sum("done") / F.sum("n")).first()[0] or 0.0
    rates = states.select("shipped", "waited", ((F.col("done") + usual) / (F.col("n") + 1)).alias("chance"))
    open_now = open_orders(orders, log, today).select("order_id", "shipped", wait)
    chances = open_now.join(F.broadcast(rates), ["shipped", "waited"], "left")
    return chances.select("order_id", F.coalesce("chance", F.lit(float(usual))).alias("completion_chance"))


def expired_customers(users: DataFrame, orders: DataFrame, cutoff) -> DataFrame:
    """``users`` without names, email and phone where nothing happened from ``cutoff`` on.

    Registering, ordering and receiving an order count; NULL dates do not.
    """
    since = F.lit(as_date(cutoff)).cast("timestamp_ntz")
    recent = orders.filter((F.col("order_date") >= since) | (F.col("delivery_date") >= since)).select("user_id").distinct()
    joined = users.join(recent.withColumn("_recent", F.lit(True)), "user_id", "left")
    active = F.coalesce("_recent", F.lit(False)) | F.coalesce(F.col("registration_date") >= since, F.lit(False))
    personal = ("first_name", "last_name", "email", "phone")
    return joined.select([F.when(active, F.col(c)).alias(c) if c in personal else F.col(c) for c in users.columns])
