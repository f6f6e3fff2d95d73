"""Market basket: how often two products are bought in the same order.

Items are grouped once by order into the set of its products, so repeated
units and re-delivered rows count once before the shuffle.  The sets are
bounded by the catalogue, not by the number of item rows.  They are written
once; basket counts, product counts and pairs all read that copy, and pairs
are combined map-side before the only other shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import BROADCAST_MAX_ROWS, fits_rows
from ordermart.workspace import materialize


def baskets(raw_items: DataFrame) -> DataFrame:
    """One row per order with the set of its products, stored once."""
    known = raw_items.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    return materialize(known.groupBy("order_id").agg(F.collect_set("sku").alias("skus")).select("skus"), "baskets")


def _pairs(basket_rows: DataFrame, n_baskets: int) -> DataFrame:
    first = basket_rows.select("skus", F.explode("skus").alias("product_a"))
    pairs = first.select("product_a", F.explode(F.filter("skus", lambda sku: sku > F.col("product_a"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).withColumn(
        "support", F.col("orders_together") / F.lit(max(n_baskets, 1))
    )


def basket_product_pairs(raw_items: DataFrame) -> DataFrame:
    """Pairs of products bought in the same order, with order counts and support."""
    rows = baskets(raw_items)
    return _pairs(rows, rows.count())


def basket_pair_lift(raw_items: DataFrame) -> DataFrame:
    """Basket pairs with each product's basket count, confidence both ways and lift.

    ``lift`` is the pair's support over the product of the two products'
    supports: above 1 the products are bought together more often than
    chance would give.  Product counts have one row per product and are
    broadcast once their size is proven.
    """
    rows = baskets(raw_items)
    n_baskets = max(rows.count(), 1)
    per_product = rows.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("__n"))
    side = F.broadcast(per_product) if fits_rows(per_product, BROADCAST_MAX_ROWS) else per_product
    pairs = _pairs(rows, n_baskets)
    a = side.select(F.col("sku").alias("__a"), F.col("__n").alias("baskets_a"))
    b = side.select(F.col("sku").alias("__b"), F.col("__n").alias("baskets_b"))
    out = pairs.join(a, pairs["product_a"] == a["__a"]).join(b, pairs["product_b"] == b["__b"])
    return out.select(
        "product_a",
        "product_b",
        "orders_together",
        "baskets_a",
        "baskets_b",
        (F.col("orders_together") / F.col("baskets_a")).alias("confidence_a_to_b"),
        (F.col("orders_together") / F.col("baskets_b")).alias("confidence_b_to_a"),
        (F.col("orders_together") * F.lit(n_baskets) / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"),
    )
