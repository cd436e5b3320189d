"""Reports that look behind the marts: drill-downs, histories, habits and outlooks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmarts.operators import baskets, marts, retention, revenue, typos
from shopmarts.plans.marts import target_store
from shopmarts.schemas import USERS
from shopmarts.sources.store import overwrite_table, read_table, same_table
from shopmarts.sources.tables import as_store, load


def run_revenue_cube(spark: SparkSession, source) -> DataFrame:
    """Revenue with every subtotal over order month, loyalty tier and category."""
    return revenue.revenue_cube(*[load(spark, source, t) for t in ("order_details", "shop_orders", "products", "shop_users")])


def run_revenue_restatement(spark: SparkSession, source) -> DataFrame:
    """Why each month's revenue differs from the last run's copy of the orders."""
    return revenue.revenue_restatement(load(spark, source, "shop_orders"), load(spark, source, "replica_orders"))


def run_price_history(spark: SparkSession, source) -> DataFrame:
    """The prices at which each product was sold, as spans of time."""
    return revenue.price_history(load(spark, source, "order_details"), load(spark, source, "shop_orders"))


def run_reorder_survival(spark: SparkSession, source, as_of: str | date = "2025-01-02") -> DataFrame:
    """How long customers of each tier take to order again."""
    return retention.reorder_survival(load(spark, source, "shop_orders"), load(spark, source, "shop_users"), as_of)


def run_open_order_outcomes(spark: SparkSession, source, as_of: str | date = "2024-10-01") -> DataFrame:
    """The chance that each open order is completed within 30 days."""
    return retention.open_order_outcomes(load(spark, source, "shop_orders"), load(spark, source, "order_status_log"), as_of)


def run_expire_customer_data(spark: SparkSession, source, target=None, cutoff: str | date = "2024-07-01") -> DataFrame:
    """Write the customers without the personal data of those long inactive, and
    the customer mart without their names; the customers read back."""
    dst = target_store(spark, target, "expired")
    if same_table(as_store(source), dst, "shop_users"):
        raise ValueError("refusing to overwrite shop_users: the job reads from it")
    orders = load(spark, source, "shop_orders")
    overwrite_table(retention.expired_customers(load(spark, source, "shop_users"), orders, cutoff), dst, "shop_users")
    users = read_table(spark, dst, "shop_users", USERS)
    overwrite_table(marts.user_stats(orders, users), dst, "dm_user_stats")
    return users


def run_misspelled_accounts(spark: SparkSession, source) -> DataFrame:
    """Customers who probably registered twice because of a typing error."""
    return typos.misspelled_accounts(load(spark, source, "shop_users"))


def run_product_association_rules(spark: SparkSession, source, min_support: int = 3, min_confidence: float = 0.25) -> DataFrame:
    """Which products are bought by those who buy certain others."""
    return baskets.association_rules(load(spark, source, "order_details"), min_support, min_confidence)


# Reference SQL (DuckDB) for the jobs above, over the source tables as views.

REVENUE_CUBE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
f AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
             CASE lower(trim(u.loyalty_status)) WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver' WHEN 'gold' THEN 'Gold'
                  WHEN 'diamond' THEN 'Diamond' ELSE 'Unknown' END AS tier,
             p.category_id, l.order_id, l.quantity, l.total_price
      FROM l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id) LEFT JOIN shop_users u ON o.user_id = u.user_id)
SELECT order_month, tier, category_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(total_price) AS revenue
FROM f GROUP BY CUBE (order_month, tier, category_id)
"""

REVENUE_RESTATEMENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM replica_orders),
j AS (SELECT CAST(date_trunc('month', r.order_date) AS DATE) AS m0, CAST(date_trunc('month', s.order_date) AS DATE) AS m1,
             r.total_amount AS a0, s.total_amount AS a1, r.order_id IS NOT NULL AS was, s.order_id IS NOT NULL AS now
      FROM r FULL JOIN shop_orders s ON r.order_id = s.order_id),
e AS (SELECT m0 AS order_month, a0 AS before, 0 AS after, was, now, m0 IS DISTINCT FROM m1 OR a0 <> a1 AS changed, 1 AS n FROM j WHERE was
      UNION ALL SELECT m1, 0, a1, was, now, m0 IS DISTINCT FROM m1 OR a0 <> a1, CASE WHEN was AND m0 = m1 THEN 0 ELSE 1 END FROM j WHERE now)
SELECT order_month, sum(before) AS revenue_before,
       count(*) FILTER (NOT was) AS new_orders, coalesce(sum(after) FILTER (NOT was), 0) AS new_revenue,
       coalesce(sum(n) FILTER (was AND now AND changed), 0) AS changed_orders,
       coalesce(sum(after - before) FILTER (was AND now AND changed), 0) AS changed_revenue,
       count(*) FILTER (NOT now) AS deleted_orders, coalesce(-sum(before) FILTER (NOT now), 0) AS deleted_revenue,
       sum(after) AS revenue_now
FROM e GROUP BY order_month
"""

PRICE_HISTORY_SQL = """
WITH l AS (SELECT d.*, o.order_date FROM (SELECT DISTINCT * FROM order_details) d JOIN shop_orders o USING (order_id)),
b AS (SELECT *, price_per_unit IS DISTINCT FROM lag(price_per_unit) OVER w OR row_number() OVER w = 1 AS begins
      FROM l WINDOW w AS (PARTITION BY product_id ORDER BY order_date, order_id, order_detail_id)),
s AS (SELECT *, CAST(sum(CAST(begins AS INT)) OVER (PARTITION BY product_id ORDER BY order_date, order_id, order_detail_id) AS INT) AS span_number FROM b),
g AS (SELECT product_id, span_number, any_value(price_per_unit) AS price_per_unit, min(order_date) AS valid_from, count(*) AS line_count, sum(quantity) AS units
      FROM s GROUP BY ALL)
SELECT product_id, span_number, price_per_unit, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY span_number) AS valid_to, line_count, units
FROM g
"""

REORDER_SURVIVAL_SQL = """
WITH o AS (SELECT user_id, order_date, row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS n
           FROM shop_orders WHERE order_date < DATE '2025-01-02'),
w AS (SELECT user_id, CAST(min(order_date) AS DATE) AS start, CAST(max(order_date) FILTER (n = 2) AS DATE) AS again FROM o WHERE n <= 2 GROUP BY user_id),
t AS (SELECT CASE lower(trim(u.loyalty_status)) WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver' WHEN 'gold' THEN 'Gold'
                  WHEN 'diamond' THEN 'Diamond' ELSE 'Unknown' END AS tier,
             CAST(coalesce(again, DATE '2025-01-02') - start AS INT) AS days, again
      FROM w LEFT JOIN shop_users u USING (user_id)),
d AS (SELECT a.tier, a.days, (SELECT count(*) FROM t WHERE t.tier = a.tier AND t.days >= a.days) AS at_risk, count(again) AS reordered
      FROM t a GROUP BY a.tier, a.days HAVING count(again) > 0)
SELECT tier, days, at_risk, reordered,
       product(1 - reordered / at_risk) OVER (PARTITION BY tier ORDER BY days) AS still_waiting
FROM d
"""

EXPIRE_CUSTOMER_DATA_SQL = """
WITH a AS (SELECT user_id FROM shop_users WHERE registration_date >= DATE '2024-07-01'
           UNION SELECT user_id FROM shop_orders WHERE order_date >= DATE '2024-07-01' OR delivery_date >= DATE '2024-07-01')
SELECT u.user_id, CASE WHEN a.user_id IS NOT NULL THEN first_name END AS first_name, CASE WHEN a.user_id IS NOT NULL THEN last_name END AS last_name,
       CASE WHEN a.user_id IS NOT NULL THEN email END AS email, CASE WHEN a.user_id IS NOT NULL THEN phone END AS phone, registration_date, loyalty_status
FROM shop_users u LEFT JOIN a ON u.user_id = a.user_id
"""
