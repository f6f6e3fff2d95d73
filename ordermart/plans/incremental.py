"""Incremental maintenance: merge new raw loads instead of rebuilding.

A run takes every load day whose number of rows has changed since the last run, so
late files count like new ones, and merges their rows into stored tables (per key,
the row with the latest ``loaded_at`` wins; merging a row twice changes nothing).
What the tables hold is recorded with their newest version, so a run that fails
is simply repeated.  A backlog of hundreds of days costs one merge, not hundreds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import empty
from ordermart.operators import marts as mt
from ordermart.operators import staging as st
from ordermart.operators.joins import BROADCAST_MAX_ROWS, fits_rows
from ordermart.plans.history import merge_latest, unseen_loads
from ordermart.plans.marts import MART_CTES_SQL
from ordermart.sinks import StoredTable
from ordermart.sources import read_raw
from ordermart.workspace import materialize, source_tag, workspace


def orders_upsert_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge raw order loads into a stored orders table, newest load winning."""
    raw = read_raw(spark, raw_dir, "raw_orders")
    table = StoredTable(spark, workspace(spark, "incremental", source_tag(raw_dir), "orders"), keep=2)
    load, counts = unseen_loads(raw, table.progress)
    if load is not None:
        merge_latest(table, load, progress=counts)
    return table.read() if table.versions else empty(spark, raw.schema)


def catalogue_signatures(products: DataFrame, supplies: DataFrame) -> DataFrame:
    """``sku`` and a ``signature`` that changes with any product or supply row of it."""
    rows = [df.select("sku", F.xxhash64(*df.columns).cast("decimal(38,0)").alias("hash")) for df in (products, supplies)]
    return rows[0].unionByName(rows[1]).groupBy("sku").agg(F.sum("hash").alias("signature"))


def incremental_order_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep the orders mart current by merging new order and item loads.

    The mart is computed over current orders and distinct items, one row per
    order id.  A run finds the orders touched by new loads or by changes of the
    catalogue, and the customers of those orders (before and after the change);
    only those customers' orders are recomputed (their recency numbers may
    shift) and stored.
    """
    raw = {table: read_raw(spark, raw_dir, table) for table in ("raw_orders", "raw_items", "raw_products", "raw_supplies")}
    root = workspace(spark, "incremental", source_tag(raw_dir), "order_marts")
    orders, items, catalogue, mart = (StoredTable(spark, f"{root}/{name}", keep=2) for name in ("orders", "items", "catalogue", "mart"))

    new_orders, order_counts = unseen_loads(raw["raw_orders"], mart.progress.get("orders", {}))
    new_items, item_counts = unseen_loads(raw["raw_items"], mart.progress.get("items", {}))
    signatures = materialize(catalogue_signatures(raw["raw_products"], raw["raw_supplies"]), "catalogue")
    changed = signatures.exceptAll(catalogue.read()).select("sku") if catalogue.versions else signatures.select("sku")
    if catalogue.versions:
        changed = changed.unionByName(catalogue.read().exceptAll(signatures).select("sku")).distinct()
    if new_orders is None and new_items is None and (not mart.versions or changed.isEmpty()):
        return mart.read().select(*mt.ORDER_COLUMNS) if mart.versions else empty(spark, mt.ORDER_SCHEMA)

    for table, load, name in ((orders, new_orders, "raw_orders"), (items, new_items, "raw_items")):
        if load is not None or not table.versions:
            merge_latest(table, empty(spark, raw[name].schema) if load is None else load)
    orders_now, items_now = orders.read(), items.read()
    products, supplies = st.stage_products(raw["raw_products"]), st.stage_supplies(raw["raw_supplies"])

    def mart_of(orders_rows: DataFrame, items_rows: DataFrame) -> DataFrame:
        staged_orders = st.stage_orders(orders_rows)
        enriched = mt.order_items(st.stage_order_items(items_rows), staged_orders, products, supplies)
        return mt.orders(staged_orders, enriched)

    progress = {"orders": order_counts, "items": item_counts}
    if not mart.versions:
        # Nothing stored yet: every customer is touched.
        mart.replace(mart_of(orders_now, items_now), progress=progress)
    else:
        ids = items_now.join(changed, "sku", "left_semi").select(F.col("order_id").alias("__oid"))
        if new_items is not None:
            ids = ids.unionByName(new_items.select(F.col("order_id").alias("__oid")))
        ids = ids.where(F.col("__oid").isNotNull())
        if new_orders is not None:
            ids = ids.unionByName(new_orders.select(F.col("id").alias("__oid")))
        touched = materialize(ids.distinct(), "touched")
        now = orders_now.join(touched, F.col("id") == F.col("__oid")).select(F.col("customer").alias("__cust"))
        before = mart.read().join(touched, F.col("order_id") == F.col("__oid")).select(F.col("customer_id").alias("__cust"))
        affected = materialize(now.unionByName(before).distinct(), "affected")
        affected = F.broadcast(affected) if fits_rows(affected, BROADCAST_MAX_ROWS) else affected
        redo = orders_now.join(affected, F.col("customer").eqNullSafe(F.col("__cust")), "left_semi")
        redo_items = items_now.join(redo.select(F.col("id").alias("__rid")), F.col("order_id") == F.col("__rid"), "left_semi")
        mart.upsert(mart_of(redo, redo_items), "order_id", progress=progress)
    # Last, so that a run which fails before finds the same changes of the catalogue again.
    catalogue.replace(signatures)
    return mart.read().select(*mt.ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# The end state of both jobs in plain SQL over the raw tables.

CURRENT_ORDER_MART_SQL = (
    "WITH current_raw_orders AS (SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, "
    "loaded_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_orders) "
    "WHERE rn = 1), "
    "distinct_raw_items AS (SELECT id, order_id, sku, loaded_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_items) WHERE rn = 1), "
    + MART_CTES_SQL.replace("FROM raw_orders", "FROM current_raw_orders").replace("FROM raw_items", "FROM distinct_raw_items")
    + " SELECT " + ", ".join(mt.ORDER_COLUMNS) + " FROM mart_orders"
)
