"""Staging jobs: publish each staged raw table as a view that stores no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import staging as st
from ordermart.sinks import publish_view
from ordermart.sources import read_raw


def staged(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The six staging models over the raw exports in ``raw_dir``, lazily."""
    return {
        "stg_customers": st.stage_customers(read_raw(spark, raw_dir, "raw_customers")),
        "stg_locations": st.stage_locations(read_raw(spark, raw_dir, "raw_stores")),
        "stg_order_items": st.stage_order_items(read_raw(spark, raw_dir, "raw_items")),
        "stg_orders": st.stage_orders(read_raw(spark, raw_dir, "raw_orders")),
        "stg_products": st.stage_products(read_raw(spark, raw_dir, "raw_products")),
        "stg_supplies": st.stage_supplies(read_raw(spark, raw_dir, "raw_supplies")),
    }


def _publish(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return publish_view(staged(spark, raw_dir)[name], name)


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customers renamed, every row kept as it is."""
    return _publish(spark, raw_dir, "stg_customers")


def stg_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw stores as locations, opening time cut to its date."""
    return _publish(spark, raw_dir, "stg_locations")


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw items with id and sku renamed, every row kept."""
    return _publish(spark, raw_dir, "stg_order_items")


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw orders renamed, amounts in cents and exact dollars, order time cut to a date."""
    return _publish(spark, raw_dir, "stg_orders")


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw products renamed, price in dollars, exact food and drink flags."""
    return _publish(spark, raw_dir, "stg_products")


def stg_supplies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw supplies with a hashed key over supply id and sku, cost in dollars."""
    return _publish(spark, raw_dir, "stg_supplies")


def order_amounts_in_dollars(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw order's three amounts in cents beside their exact dollar values."""
    from ordermart.functions import cents_to_dollars

    raw = read_raw(spark, raw_dir, "raw_orders")
    return raw.select(
        "id",
        *[c for name in ("subtotal", "tax_paid", "order_total")
          for c in (raw[name].alias(f"{name}_cents"), cents_to_dollars(name).alias(name))],
    )


def supply_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The hashed key of every raw supply row over its supply id and sku."""
    from ordermart.functions import surrogate_key

    raw = read_raw(spark, raw_dir, "raw_supplies")
    return raw.select("id", "sku", surrogate_key("id", "sku").alias("supply_uuid"))


# ---------------------------------------------------------------------------
# The staging models in plain SQL over the raw tables, as common table
# expressions that the other SQL statements build on.

#: The staged columns of raw orders, without the table they come from.
STAGED_ORDERS_SELECT_SQL = """SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
       subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
       CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS subtotal,
       CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS tax_paid,
       CAST(CAST(order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS order_total,
       CAST(ordered_at AS DATE) AS order_date"""

STAGED_CTES_SQL = f"""
stg_customers AS (
    SELECT id AS customer_id, name AS customer_name FROM raw_customers
),
stg_locations AS (
    SELECT id AS location_id, name AS location_name, tax_rate,
           CAST(opened_at AS DATE) AS opened_date
    FROM raw_stores
),
stg_order_items AS (
    SELECT id AS order_item_id, order_id, sku AS product_id FROM raw_items
),
stg_orders AS (
    {STAGED_ORDERS_SELECT_SQL} FROM raw_orders
),
stg_products AS (
    SELECT sku AS product_id, name AS product_name, type AS product_type,
           description AS product_description,
           CAST(CAST(price AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS product_price,
           COALESCE(type = 'jaffle', FALSE) AS is_food_item,
           COALESCE(type = 'beverage', FALSE) AS is_drink_item
    FROM raw_products
),
stg_supplies AS (
    SELECT md5(concat_ws('-', COALESCE(CAST(id AS VARCHAR), '_surrogate_key_null_'),
                              COALESCE(CAST(sku AS VARCHAR), '_surrogate_key_null_'))) AS supply_uuid,
           id AS supply_id, sku AS product_id, name AS supply_name,
           CAST(CAST(cost AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS supply_cost,
           perishable AS is_perishable_supply
    FROM raw_supplies
)"""

STAGED_CUSTOMERS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_customers"
STAGED_LOCATIONS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_locations"
STAGED_ORDER_ITEMS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_order_items"
STAGED_ORDERS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_orders"
STAGED_PRODUCTS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_products"
STAGED_SUPPLIES_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_supplies"

ORDER_AMOUNTS_IN_DOLLARS_SQL = """
SELECT id,
       subtotal AS subtotal_cents, CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS subtotal,
       tax_paid AS tax_paid_cents, CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS tax_paid,
       order_total AS order_total_cents, CAST(CAST(order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS order_total
FROM raw_orders
"""

SUPPLY_KEYS_SQL = """
SELECT id, sku, md5(concat_ws('-', COALESCE(CAST(id AS VARCHAR), '_surrogate_key_null_'),
                               COALESCE(CAST(sku AS VARCHAR), '_surrogate_key_null_'))) AS supply_uuid
FROM raw_supplies
"""
