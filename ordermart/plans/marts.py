"""Mart jobs: build each mart from the raw exports and store it as a table.

The chain stays lazy up to the store, so Catalyst plans staging, joins and
aggregates as one query and prunes what a mart does not read (the customers
mart, for instance, never touches the items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import marts as mt
from ordermart.plans.staging import STAGED_CTES_SQL, staged
from ordermart.sinks import publish_table
from ordermart.sources import read_raw


def mart_inputs(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Staged models plus the lazy enriched items, keyed by model name."""
    s = staged(spark, raw_dir)
    s["order_items"] = mt.order_items(s["stg_order_items"], s["stg_orders"], s["stg_products"], s["stg_supplies"])
    return s


def enriched_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The enriched order items, lazily (the input of the item-level reports)."""
    return mart_inputs(spark, raw_dir)["order_items"]


def mart_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the enriched order items as the table ``order_items``."""
    return publish_table(enriched_items(spark, raw_dir), "order_items")


def mart_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store order economics and recency numbers as the table ``orders``."""
    s = mart_inputs(spark, raw_dir)
    return publish_table(mt.orders(s["stg_orders"], s["order_items"]), "orders")


def mart_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store customer lifetime value as the table ``customers``.

    The summary reads only staged order columns, so it is fed the staged
    orders directly and the item chain is never computed.
    """
    s = staged(spark, raw_dir)
    return publish_table(mt.customers(s["stg_customers"], s["stg_orders"]), "customers")


def customers_with_order_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the table ``customers`` with order times where it had dates, and without its test column."""
    stored = mart_customers(spark, raw_dir)
    return publish_table(mt.with_order_times(stored, read_raw(spark, raw_dir, "raw_orders")), "customers")


def mart_daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the daily product leaderboard as ``daily_sales``; read back sorted."""
    stored = publish_table(mt.daily_sales(enriched_items(spark, raw_dir)), "daily_sales")
    return mt.sorted_leaderboard(stored)


def mart_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the location dimension as ``locations``."""
    return publish_table(mt.locations(staged(spark, raw_dir)["stg_locations"]), "locations")


def mart_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the product dimension as ``products``."""
    return publish_table(mt.products(staged(spark, raw_dir)["stg_products"]), "products")


def mart_supplies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the supply dimension as ``supplies``."""
    return publish_table(mt.supplies(staged(spark, raw_dir)["stg_supplies"]), "supplies")


def supply_cost_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total supply cost per product over every supply row."""
    return mt.supply_cost_by_product(staged(spark, raw_dir)["stg_supplies"])


def order_item_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order id: supply cost, list-price subtotal and item counts."""
    return mt.order_item_summary(enriched_items(spark, raw_dir)).select(
        "order_id", "order_cost", "order_items_subtotal", "count_order_items", "count_food_items", "count_drink_items"
    )


def customer_order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer id: distinct orders, repeat flag, dates and lifetime sums."""
    return mt.customer_order_summary(staged(spark, raw_dir)["stg_orders"])


def daily_product_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and units per order date, product id and product name."""
    return mt.daily_product_rollup(enriched_items(spark, raw_dir))


def daily_top_products(spark: SparkSession, raw_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each day by revenue.

    The rank filter lets Spark cut each day's window to ``k`` rows before the
    shuffle (a window group limit).
    """
    ranked = mt.rank_daily_products(mt.daily_product_rollup(enriched_items(spark, raw_dir)))
    return ranked.where(F.col("daily_rank") <= k).select(
        "order_date", "daily_rank", "product_id", "product_name", "daily_revenue", "items_sold"
    )


def customer_order_recency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order row's recency number within its customer (1 is the newest), with its sort keys."""
    s = mart_inputs(spark, raw_dir)
    return mt.orders(s["stg_orders"], s["order_items"]).select(
        "order_id", "customer_id", "order_date", "customer_order_number"
    )


# ---------------------------------------------------------------------------
# The marts in plain SQL over the raw tables.

_ORDER_RANK_SQL = ", ".join(
    ["order_date DESC NULLS LAST", "order_id ASC NULLS LAST"]
    + [
        f"{c} ASC NULLS LAST"
        for c in mt.ORDER_COLUMNS
        if c not in ("customer_id", "order_date", "order_id", "customer_order_number")
    ]
)

MART_CTES_SQL = (
    STAGED_CTES_SQL
    + """,
supply_cost_by_product AS (
    SELECT product_id, CAST(sum(supply_cost) AS DECIMAL(26,2)) AS supply_cost
    FROM stg_supplies GROUP BY product_id
),
mart_order_items AS (
    SELECT i.order_item_id, i.order_id, i.product_id, o.order_date,
           p.product_name, p.product_price, p.is_food_item, p.is_drink_item, p.product_type,
           c.supply_cost
    FROM stg_order_items i
    LEFT JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN supply_cost_by_product c ON i.product_id = c.product_id
),
order_item_summary AS (
    SELECT order_id,
           CAST(sum(supply_cost) AS DECIMAL(36,2)) AS order_cost,
           CAST(sum(product_price) AS DECIMAL(26,2)) AS order_items_subtotal,
           count(order_item_id) AS count_order_items,
           count(*) FILTER (WHERE is_food_item) AS count_food_items,
           count(*) FILTER (WHERE is_drink_item) AS count_drink_items
    FROM mart_order_items GROUP BY order_id
),
orders_flagged AS (
    SELECT o.*, s.order_cost, s.order_items_subtotal, s.count_food_items, s.count_drink_items,
           s.count_order_items,
           s.count_food_items > 0 AS is_food_order, s.count_drink_items > 0 AS is_drink_order
    FROM stg_orders o LEFT JOIN order_item_summary s ON o.order_id = s.order_id
),
mart_orders AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY """
    + _ORDER_RANK_SQL
    + """) AS customer_order_number
    FROM orders_flagged
),
customer_order_summary AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS count_lifetime_orders,
           count(DISTINCT order_id) > 1 AS is_repeat_buyer,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           CAST(sum(subtotal) AS DECIMAL(26,2)) AS lifetime_spend_pretax,
           CAST(sum(tax_paid) AS DECIMAL(26,2)) AS lifetime_tax_paid,
           CAST(sum(order_total) AS DECIMAL(26,2)) AS lifetime_spend
    FROM stg_orders GROUP BY customer_id
),
mart_customers AS (
    SELECT c.customer_id, c.customer_name, s.count_lifetime_orders, s.first_order_date,
           s.last_order_date, s.lifetime_spend_pretax, s.lifetime_tax_paid, s.lifetime_spend,
           'testing' AS test_column,
           CASE WHEN s.is_repeat_buyer THEN 'returning' ELSE 'new' END AS customer_type
    FROM stg_customers c LEFT JOIN customer_order_summary s ON c.customer_id = s.customer_id
),
daily_product_rollup AS (
    SELECT order_date, product_id, product_name,
           CAST(sum(product_price) AS DECIMAL(26,2)) AS daily_revenue,
           count(order_item_id) AS items_sold
    FROM mart_order_items GROUP BY order_date, product_id, product_name
),
mart_daily_sales AS (
    SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY daily_revenue DESC NULLS LAST,
                                 product_id ASC NULLS LAST, product_name ASC NULLS LAST) AS daily_rank
    FROM daily_product_rollup
)"""
)

ENRICHED_ORDER_ITEMS_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM mart_order_items"
ORDER_ECONOMICS_SQL = (
    f"WITH {MART_CTES_SQL} SELECT " + ", ".join(mt.ORDER_COLUMNS) + " FROM mart_orders"
)
CUSTOMER_LIFETIME_VALUE_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM mart_customers"
CUSTOMERS_WITH_ORDER_TIMES_SQL = f"""
WITH {MART_CTES_SQL},
times AS (SELECT customer, min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at FROM raw_orders GROUP BY customer)
SELECT customer_id, customer_name, count_lifetime_orders, first_ordered_at, last_ordered_at,
       lifetime_spend_pretax, lifetime_tax_paid, lifetime_spend, customer_type
FROM mart_customers LEFT JOIN times ON customer_id = customer
"""
DAILY_LEADERBOARD_SQL = (
    f"WITH {MART_CTES_SQL} SELECT * FROM mart_daily_sales ORDER BY order_date NULLS LAST, daily_rank"
)
LOCATION_DIMENSION_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM stg_locations"
PRODUCT_DIMENSION_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM stg_products"
SUPPLY_DIMENSION_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM stg_supplies"
SUPPLY_COST_BY_PRODUCT_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM supply_cost_by_product"
ORDER_ITEM_SUMMARY_SQL = (
    f"WITH {MART_CTES_SQL} SELECT order_id, order_cost, order_items_subtotal, count_order_items, "
    "count_food_items, count_drink_items FROM order_item_summary"
)
CUSTOMER_ORDER_SUMMARY_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM customer_order_summary"
DAILY_PRODUCT_ROLLUP_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM daily_product_rollup"
DAILY_TOP_PRODUCTS_SQL = (
    f"WITH {MART_CTES_SQL} SELECT order_date, daily_rank, product_id, product_name, daily_revenue, "
    "items_sold FROM mart_daily_sales WHERE daily_rank <= 3"
)
CUSTOMER_ORDER_RECENCY_SQL = (
    f"WITH {MART_CTES_SQL} SELECT order_id, customer_id, order_date, customer_order_number FROM mart_orders"
)
