"""Orders that stay in delivery too long, from the changes of their status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_changes(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each order's distinct changes in the order they happened (an order has a few)."""
    change = F.struct("changed_at", "change_id", F.lower(F.trim("status")).alias("status"))
    return changes.groupBy("order_id", *keep).agg(F.collect_set(change).alias("changes"))


def delivery_states(orders: DataFrame, max_days: int) -> DataFrame:
    """Add what an order's ``changes`` say about its delivery.

    delivery_since and resolved_at: the first delivery that took more than
    ``max_days`` until the next change.  waiting_since: the last change, if it
    sent the order out.  last_change: when it was.
    """
    limit = F.expr(f"interval {int(max_days) * 24} hours")
    steps = F.array_sort("changes")
    spans = F.transform(
        steps, lambda c, i: F.struct(c["status"].alias("status"), c["changed_at"].alias("since"), F.get(steps, i + 1)["changed_at"].alias("until"))
    )
    late = F.filter(spans, lambda s: (s["status"] == "delivery") & (s["until"] > s["since"] + limit))
    last = F.element_at(steps, -1)
    return orders.withColumns(
        {
            "delivery_since": F.get(late, F.lit(0))["since"],
            "resolved_at": F.get(late, F.lit(0))["until"],
            "waiting_since": F.when(last["status"] == "delivery", last["changed_at"]),
            "last_change": last["changed_at"],
        }
    )


def overdue_alerts(states: DataFrame, clock, max_days: int) -> DataFrame:
    """One alert per order whose delivery took too long, or is taking too long at the time ``clock``."""
    limit = F.expr(f"interval {int(max_days) * 24} hours")
    now = F.lit(None if clock is None else str(clock)).cast("timestamp_ntz")
    since = F.coalesce("delivery_since", "waiting_since")
    alerts = states.filter(F.col("delivery_since").isNotNull() | (F.col("waiting_since") < now - limit))
    return alerts.select("order_id", since.alias("delivery_since"), (since + limit).alias("overdue_at"), "resolved_at")
