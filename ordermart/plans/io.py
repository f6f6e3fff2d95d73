"""Source, seed and publishing jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import marts as mt
from ordermart.operators.versions import current_orders, dedupe_customers, dedupe_items
from ordermart.plans.staging import STAGED_ORDERS_SELECT_SQL, staged
from ordermart.sinks import publish_file_view, publish_table
from ordermart.sources import load_seed, raw_schema, read_raw, read_source, register_sources, write_seed_csv
from ordermart.sources.raw import RAW_SCHEMA_NAME, raw_path
from ordermart.workspace import workspace


def seed_csv_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write raw products as a seed-style CSV, then load it back with the declared schema.

    The round trip keeps spaces, quotes, line breaks and Unicode byte for
    byte; NULL is kept (an empty string may come back as NULL).
    """
    path = workspace(spark, "seeds", f"raw_products-{uuid.uuid4().hex[:12]}")
    write_seed_csv(read_raw(spark, raw_dir, "raw_products"), path)
    return load_seed(spark, path, raw_schema("raw_products"))


def source_table_scan(spark: SparkSession, raw_dir: str, table: str = "raw_orders") -> DataFrame:
    """Read a raw table by name from the raw schema of the catalog.

    The raw exports are registered as external tables over their files (no
    copy), then read by name with their declared columns and types.
    """
    register_sources(spark, raw_dir, RAW_SCHEMA_NAME)
    return read_source(spark, table, RAW_SCHEMA_NAME)


def publish_view_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the staged orders as the view ``stg_orders`` and query it by name.

    Files that later loads add to the raw orders show in the view at once.
    """
    publish_file_view(spark, STAGED_ORDERS_SELECT_SQL, raw_path(raw_dir, "raw_orders"), "stg_orders")
    return spark.table("stg_orders")


def publish_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the customers mart as the table ``customers`` and read it back by name."""
    s = staged(spark, raw_dir)
    return publish_table(mt.customers(s["stg_customers"], s["stg_orders"]), "customers")


def orders_latest_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The current version of each raw order: re-deliveries dropped, corrections applied."""
    return current_orders(read_raw(spark, raw_dir, "raw_orders"))


def items_dedupe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order item id."""
    return dedupe_items(read_raw(spark, raw_dir, "raw_items"))


def customers_dedupe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per customer id, a non-NULL name preferred."""
    return dedupe_customers(read_raw(spark, raw_dir, "raw_customers"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

SEEDED_PRODUCTS_SQL = "SELECT sku, name, NULLIF(type, '') AS type, price, NULLIF(description, '') AS description FROM raw_products"
RAW_ORDERS_SCAN_SQL = "SELECT * FROM raw_orders"
LATEST_ORDER_VERSIONS_SQL = (
    "SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, loaded_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_orders) WHERE rn = 1"
)
DISTINCT_ITEMS_SQL = (
    "SELECT id, order_id, sku, loaded_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_items) WHERE rn = 1"
)
