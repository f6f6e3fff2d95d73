"""Streaming enrichment of order items with their order and the catalogue.

Items and orders arrive as two file streams, read as one tagged stream so a
single micro-batch sees both.  An item takes the order date of the latest version
of its order that was loaded at most 40 days before or after the item.

* Versions of orders are added to a stored table.
* New items are enriched and written to a stored table at once, with what is known.
* A new version of an order enriches the written items of that order again, however
  late it is delivered and whatever came before.  Only items loaded within 40 days of
  it can change, so only those are looked at; no item is kept waiting elsewhere.

An item that is delivered again replaces its copy, so no list of seen ids is needed.
Each table records the micro-batch it holds: a replayed one changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import empty
from ordermart.functions import to_day
from ordermart.operators import marts as mt
from ordermart.operators import staging as st
from ordermart.operators.joins import left_join
from ordermart.sinks import StoredTable
from ordermart.sources import read_raw
from ordermart.streaming.common import StreamStore, raw_stream, run_available
from ordermart.workspace import materialize

WAIT_DAYS = 40

ENRICHED_SCHEMA = (
    "order_item_id string, order_id string, product_id string, order_date date, product_name string, "
    "product_price decimal(16,2), is_food_item boolean, is_drink_item boolean, product_type string, "
    "supply_cost decimal(26,2)"
)

_ITEM = ["order_item_id", "order_id", "product_id", "loaded_at"]


def _tagged(spark: SparkSession, raw_dir: str) -> DataFrame:
    items = raw_stream(spark, raw_dir, "raw_items").select(
        F.lit("item").alias("kind"), "id", "order_id", "sku",
        F.lit(None).cast("timestamp_ntz").alias("ordered_at"), "loaded_at",
    )
    orders = raw_stream(spark, raw_dir, "raw_orders").select(
        F.lit("order").alias("kind"), "id",
        F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("string").alias("sku"),
        "ordered_at", "loaded_at",
    )
    return items.unionByName(orders)


def _near(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The ``rows`` loaded within 40 days of the loads of ``others``, as a plain range that scans can use."""
    first, last = others.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return rows.limit(0)
    wait = timedelta(days=WAIT_DAYS)
    return rows.where(F.col("loaded_at").between(F.lit(first - wait), F.lit(last + wait)))


def _order_dates(items: DataFrame, versions: DataFrame) -> DataFrame:
    """``items`` with ``order_date``; those without an order id have none."""
    window = F.expr(f"INTERVAL {WAIT_DAYS} DAYS")
    orders = versions.select(F.col("id").alias("__order"), "ordered_at", F.col("loaded_at").alias("__loaded"))
    within = F.col("__loaded").between(F.col("loaded_at") - window, F.col("loaded_at") + window)
    latest = F.max(F.struct("__loaded", "ordered_at"))["ordered_at"]
    ordered = items.where(F.col("order_id").isNotNull()).join(orders, (F.col("order_id") == F.col("__order")) & within, "left")
    dated = ordered.groupBy(*_ITEM).agg(to_day(latest).alias("order_date"))
    return dated.unionByName(items.where(F.col("order_id").isNull()).withColumn("order_date", F.lit(None).cast("date")))


def stream_items_enrich(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Enrich streamed items with order date and catalogue, taking orders and corrections loaded within 40 days."""
    store = StreamStore(spark, raw_dir, "items_enrich")
    orders, enriched = (StoredTable(spark, f"{store.root}/{name}", keep=2) for name in ("orders", "enriched"))
    products = st.stage_products(read_raw(spark, raw_dir, "raw_products")).drop("product_description")
    costs = mt.supply_cost_by_product(st.stage_supplies(read_raw(spark, raw_dir, "raw_supplies")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= enriched.progress.get("batch", -1):
            return
        batch = batch.persist()
        versions = batch.where(F.col("kind") == "order").select("id", "ordered_at", "loaded_at").distinct()
        if batch_id > orders.progress.get("batch", -1):
            orders.append(versions, progress={"batch": batch_id})

        items = batch.where(F.col("kind") == "item")
        items = items.select(F.col("id").alias("order_item_id"), "order_id", F.col("sku").alias("product_id"), "loaded_at")
        if enriched.versions:
            known = _near(enriched.read(), versions).join(versions.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            items = items.unionByName(known.select(*_ITEM))
        items = materialize(items.dropDuplicates(["order_item_id"]), "items")

        dated = _order_dates(items, _near(orders.read(), items))
        full = left_join(left_join(dated, products, "product_id"), costs, "product_id")
        enriched.upsert(full.select(*mt.ORDER_ITEM_COLUMNS, "loaded_at"), "order_item_id", progress={"batch": batch_id})
        batch.unpersist()

    run_available(_tagged(spark, raw_dir), store, handle, store.job)
    return enriched.read().select(*mt.ORDER_ITEM_COLUMNS) if enriched.versions else empty(spark, ENRICHED_SCHEMA)


# ---------------------------------------------------------------------------
# The end state of the stream in plain SQL over the raw tables.

STREAMED_ITEMS_SQL = """
WITH items AS (
    SELECT id, order_id, sku, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_items) WHERE rn = 1
),
dates AS (
    SELECT i.id, arg_max_null(CAST(o.ordered_at AS DATE), o.loaded_at) AS order_date
    FROM items i JOIN raw_orders o ON i.order_id = o.id
        AND abs(epoch_us(o.loaded_at) - epoch_us(i.loaded_at)) <= 40 * 86400000000
    GROUP BY i.id
),
products AS (
    SELECT sku AS product_id, name AS product_name,
           CAST(CAST(price AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS product_price,
           COALESCE(type = 'jaffle', FALSE) AS is_food_item, COALESCE(type = 'beverage', FALSE) AS is_drink_item,
           type AS product_type
    FROM raw_products
),
costs AS (
    SELECT sku AS product_id, CAST(sum(CAST(CAST(cost AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2))) AS DECIMAL(26,2))
           AS supply_cost
    FROM raw_supplies GROUP BY sku
)
SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id,
       d.order_date,
       p.product_name, p.product_price, p.is_food_item, p.is_drink_item, p.product_type, c.supply_cost
FROM items i
LEFT JOIN dates d ON i.id = d.id
LEFT JOIN products p ON i.sku = p.product_id
LEFT JOIN costs c ON i.sku = c.product_id
"""
