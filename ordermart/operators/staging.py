"""Staging: one ``select`` per raw table.

Staging renames columns, converts cents to exact dollars, cuts timestamps to
dates and derives flags.  It never filters, de-duplicates, trims or re-cases
a row, so every raw row reaches the marts and the checks see the data as it
arrived.  Each function is a single projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import cents_to_dollars, surrogate_key, to_day

#: Product type values that mark food and drink items; compared exactly,
#: case- and space-sensitive.
FOOD_TYPE = "jaffle"
DRINK_TYPE = "beverage"


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
    )


def stage_locations(raw_stores: DataFrame) -> DataFrame:
    return raw_stores.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.col("tax_rate").cast("decimal(6,4)").alias("tax_rate"),
        to_day("opened_at").alias("opened_date"),
    )


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    return raw_items.select(
        F.col("id").alias("order_item_id"),
        F.col("order_id"),
        F.col("sku").alias("product_id"),
    )


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        F.col("subtotal").alias("subtotal_cents"),
        F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
        cents_to_dollars("subtotal").alias("subtotal"),
        cents_to_dollars("tax_paid").alias("tax_paid"),
        cents_to_dollars("order_total").alias("order_total"),
        to_day("ordered_at").alias("order_date"),
    )


def stage_products(
    raw_products: DataFrame, food_type: str = FOOD_TYPE, drink_type: str = DRINK_TYPE
) -> DataFrame:
    return raw_products.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        F.col("type").eqNullSafe(F.lit(food_type)).alias("is_food_item"),
        F.col("type").eqNullSafe(F.lit(drink_type)).alias("is_drink_item"),
    )


def stage_supplies(raw_supplies: DataFrame) -> DataFrame:
    return raw_supplies.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


#: Staging function of each raw table, and the name of the view it publishes.
STAGING = {
    "raw_customers": ("stg_customers", stage_customers),
    "raw_stores": ("stg_locations", stage_locations),
    "raw_items": ("stg_order_items", stage_order_items),
    "raw_orders": ("stg_orders", stage_orders),
    "raw_products": ("stg_products", stage_products),
    "raw_supplies": ("stg_supplies", stage_supplies),
}
