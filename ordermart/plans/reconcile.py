"""Jobs that reconcile item revenue with what orders were charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import reconcile
from ordermart.operators.versions import current_orders, dedupe_items
from ordermart.plans.checks import CURRENT_ORDERS_CTE_SQL
from ordermart.plans.marts import MART_CTES_SQL, enriched_items
from ordermart.sources import read_raw


def item_net_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each item brought in after discounts, adding up to the orders' amounts."""
    items = dedupe_items(read_raw(spark, raw_dir, "raw_items"))
    return reconcile.item_net_sales(items, current_orders(read_raw(spark, raw_dir, "raw_orders")), read_raw(spark, raw_dir, "raw_products"))


def daily_revenue_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Why the product leaderboard's revenue differs from the sales charged on orders, day by day."""
    items = dedupe_items(read_raw(spark, raw_dir, "raw_items"))
    current = current_orders(read_raw(spark, raw_dir, "raw_orders"))
    return reconcile.daily_revenue_bridge(enriched_items(spark, raw_dir), items, current, read_raw(spark, raw_dir, "raw_products"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

ITEM_NET_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
sold AS (
    SELECT i.id, i.order_id, i.sku, coalesce(price, 0) AS price, CAST(subtotal AS HUGEINT) AS subtotal, CAST(tax_paid AS HUGEINT) AS tax
    FROM (SELECT DISTINCT id, order_id, sku FROM raw_items) i JOIN current_orders o ON i.order_id = o.id
    LEFT JOIN (SELECT sku, min(price) AS price FROM raw_products WHERE price >= 0 GROUP BY sku) p ON i.sku = p.sku
),
weighed AS (SELECT *, CASE WHEN sum(price) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE price END AS weight FROM sold),
whole AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS whole FROM weighed),
cut AS (SELECT *, ((subtotal * weight) % whole + whole) % whole AS cut_s, ((tax * weight) % whole + whole) % whole AS cut_t FROM whole),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cut_s DESC, id) * whole <= sum(cut_s) OVER (PARTITION BY order_id) AS more_s,
           row_number() OVER (PARTITION BY order_id ORDER BY cut_t DESC, id) * whole <= sum(cut_t) OVER (PARTITION BY order_id) AS more_t
    FROM cut
)
SELECT id AS order_item_id, order_id, sku AS product_id, CAST(CAST(price AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS list_price,
       CAST(CAST((subtotal * weight - cut_s) // whole + CAST(more_s AS INT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS net_sales,
       CAST(CAST((tax * weight - cut_t) // whole + CAST(more_t AS INT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS tax_paid
FROM ranked
"""

REVENUE_BRIDGE_SQL = f"""
WITH {MART_CTES_SQL}, {CURRENT_ORDERS_CTE_SQL},
valued AS (
    SELECT i.order_id, o.id IS NOT NULL AS matched, CAST(o.ordered_at AS DATE) AS order_date, CAST(coalesce(price, 0) AS DECIMAL(24,0)) AS cents
    FROM (SELECT DISTINCT id, order_id, sku FROM raw_items) i LEFT JOIN current_orders o ON i.order_id = o.id
    LEFT JOIN (SELECT sku, min(price) AS price FROM raw_products GROUP BY sku) p ON i.sku = p.sku
),
charged AS (
    SELECT CAST(ordered_at AS DATE) AS order_date, CAST(coalesce(subtotal, 0) AS DECIMAL(24,0)) AS cents,
           EXISTS (SELECT 1 FROM raw_items i WHERE i.order_id = o.id) AS filled
    FROM current_orders o
),
steps AS (
    SELECT order_date, coalesce(daily_revenue, 0) * 100 AS board, 0 AS valued, 0 AS unmatched, 0 AS itemless, 0 AS difference, 0 AS sales FROM mart_daily_sales
    UNION ALL SELECT order_date, 0, cents, CASE WHEN matched THEN 0 ELSE cents END, 0, CASE WHEN matched THEN -cents ELSE 0 END, 0 FROM valued
    UNION ALL SELECT order_date, 0, 0, 0, CASE WHEN filled THEN 0 ELSE cents END, CASE WHEN filled THEN cents ELSE 0 END, cents FROM charged
)
SELECT order_date, CAST(sum(board) / 100 AS DECIMAL(26,2)) AS leaderboard_revenue, CAST((sum(board) - sum(valued)) / 100 AS DECIMAL(28,2)) AS repeated_revenue,
       CAST(sum(unmatched) / 100 AS DECIMAL(26,2)) AS unmatched_revenue, CAST(sum(itemless) / 100 AS DECIMAL(26,2)) AS itemless_sales,
       CAST(sum(difference) / 100 AS DECIMAL(28,2)) AS charge_difference, CAST(sum(sales) / 100 AS DECIMAL(26,2)) AS order_sales
FROM steps GROUP BY order_date
"""
