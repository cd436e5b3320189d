"""Analytical jobs over the source tables (results are returned, not stored)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.operators import analytics as A
from shopmarts.operators import approx
from shopmarts.plans.marts import DEFAULT_AS_OF
from shopmarts.sources.tables import load


def run_daily_revenue(spark: SparkSession, source) -> DataFrame:
    return A.daily_revenue(load(spark, source, "shop_orders"))


def run_monthly_category_revenue(spark: SparkSession, source) -> DataFrame:
    return A.monthly_category_revenue(
        load(spark, source, "order_details"), load(spark, source, "shop_orders"), load(spark, source, "products")
    )


def run_customer_rfm(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.customer_rfm(load(spark, source, "shop_orders"), as_of)


def run_registration_cohort_retention(spark: SparkSession, source) -> DataFrame:
    return A.registration_cohort_retention(load(spark, source, "shop_users"), load(spark, source, "shop_orders"))


def run_top_products_per_category(spark: SparkSession, source, k: int = 5) -> DataFrame:
    return A.top_products_per_category(load(spark, source, "order_details"), load(spark, source, "products"), k)


def run_frequently_bought_together(spark: SparkSession, source, min_support: int = 3) -> DataFrame:
    return A.frequently_bought_together(load(spark, source, "order_details"), min_support)


def run_reorder_intervals(spark: SparkSession, source) -> DataFrame:
    return A.reorder_intervals(load(spark, source, "shop_orders"))


def run_order_size_histogram(spark: SparkSession, source) -> DataFrame:
    return A.order_size_histogram(load(spark, source, "shop_orders"), load(spark, source, "order_details"))


def run_price_percentiles_by_category(spark: SparkSession, source) -> DataFrame:
    return A.price_percentiles_by_category(load(spark, source, "products"))


def run_loyalty_tier_revenue(spark: SparkSession, source) -> DataFrame:
    return A.loyalty_tier_revenue(load(spark, source, "shop_users"), load(spark, source, "shop_orders"))


def run_approx_distinct_buyers_per_product(spark: SparkSession, source) -> DataFrame:
    return approx.approx_distinct_buyers_per_product(load(spark, source, "order_details"), load(spark, source, "shop_orders"))


def run_approx_order_value_quantiles(spark: SparkSession, source) -> DataFrame:
    return approx.approx_order_value_quantiles(load(spark, source, "shop_orders"))


def run_approx_top_products(spark: SparkSession, source) -> DataFrame:
    return approx.approx_top_products(load(spark, source, "order_details"))


def run_sample_orders_by_status(spark: SparkSession, source, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_by_key(load(spark, source, "shop_orders"), "order_id", fraction, seed)


def run_repeat_purchase_rate(spark: SparkSession, source) -> DataFrame:
    return A.repeat_purchase_rate(load(spark, source, "order_details"), load(spark, source, "shop_orders"))


def run_delivery_lead_time_stats(spark: SparkSession, source) -> DataFrame:
    return A.delivery_lead_time_stats(load(spark, source, "shop_orders"))


# Reference SQL (DuckDB) for the exact jobs above, over the source tables as views.

DAILY_REVENUE_SQL = """
SELECT CAST(order_date AS DATE) AS day, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM shop_orders GROUP BY 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category_id,
       count(*) AS line_count, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.total_price) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_details) l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""

CUSTOMER_RFM_SQL = """
SELECT user_id, max(order_date) AS last_order_date,
       CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-01-02') AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(20,2)) AS monetary
FROM shop_orders GROUP BY user_id
"""

REGISTRATION_COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
           FROM shop_users WHERE registration_date IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
a AS (SELECT u.cohort_month,
             CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(u.cohort_month) * 12 + month(u.cohort_month)) AS INTEGER) AS months_since,
             count(DISTINCT o.user_id) AS active_users
      FROM shop_orders o JOIN u ON o.user_id = u.user_id GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_users,
       CAST(a.active_users AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH r AS (SELECT l.product_id, p.category_id, CAST(sum(l.total_price) AS DECIMAL(20,2)) AS revenue
           FROM (SELECT DISTINCT * FROM order_details) l JOIN products p ON l.product_id = p.product_id
           GROUP BY 1, 2),
k AS (SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
             product_id, revenue FROM r)
SELECT * FROM k WHERE rank <= 5
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

REORDER_INTERVALS_SQL = """
SELECT * FROM (
  SELECT order_id, user_id,
         lag(order_id) OVER w AS previous_order_id,
         CAST(date_diff('day', CAST(lag(order_date) OVER w AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS days_since_previous
  FROM shop_orders
  WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)
) WHERE previous_order_id IS NOT NULL
"""

ORDER_SIZE_HISTOGRAM_SQL = """
WITH n AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT order_detail_id, order_id FROM order_details) GROUP BY 1)
SELECT o.status, coalesce(n.n, 0) AS line_count, count(*) AS orders
FROM shop_orders o LEFT JOIN n ON o.order_id = n.order_id GROUP BY 1, 2
"""

PRICE_PERCENTILES_BY_CATEGORY_SQL = """
SELECT category_id, count(*) AS product_count,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
       quantile_cont(CAST(price AS DOUBLE), 0.9) AS p90_price
FROM products WHERE price IS NOT NULL GROUP BY category_id
"""

LOYALTY_TIER_REVENUE_SQL = """
WITH t AS (SELECT user_id, CASE lower(trim(loyalty_status)) WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
                 WHEN 'gold' THEN 'Gold' WHEN 'diamond' THEN 'Diamond' ELSE 'Unknown' END AS tier FROM shop_users),
o AS (SELECT user_id, count(*) AS n, sum(total_amount) AS s FROM shop_orders GROUP BY 1)
SELECT tier, count(*) AS user_count, count(o.n) AS buyer_count, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(o.s), 0) AS DECIMAL(20,2)) AS revenue
FROM t LEFT JOIN o ON t.user_id = o.user_id GROUP BY tier
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH b AS (SELECT p.product_id, o.user_id, count(*) AS n
           FROM (SELECT DISTINCT order_id, product_id FROM order_details) p JOIN shop_orders o ON p.order_id = o.order_id
           GROUP BY 1, 2)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM b GROUP BY product_id
"""

DELIVERY_LEAD_TIME_STATS_SQL = """
SELECT status, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(min(date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE))) AS INTEGER) AS min_days,
       avg(date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE))) AS avg_days,
       CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE))) AS INTEGER) AS max_days
FROM shop_orders WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL
GROUP BY 1, 2
"""
