"""Cleaning of the raw exports before a build: one row per key, and orders that do not add up set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import left_join
from ordermart.operators.versions import current_orders, dedupe_customers, dedupe_items
from ordermart.workspace import materialize


def _best(df: DataFrame, keys: list[str], order: list[Column], pick) -> DataFrame:
    """One row per key: the first (``pick`` is ``F.min``) or last by ``order``, then by all columns."""
    row = pick(F.struct(*[c.alias(f"__{i}") for i, c in enumerate(order)], *[F.col(c) for c in df.columns if c not in keys]))
    found = df.groupBy(*keys).agg(row.alias("__row"))
    return found.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables with one row per key.

    The latest load of an order, the lowest price of a product and the highest cost
    of a supply for a product count; a missing price or cost only if there is no other.
    """
    return {
        **raw,
        "raw_customers": dedupe_customers(raw["raw_customers"]).toDF("id", "name"),
        "raw_items": dedupe_items(raw["raw_items"]),
        "raw_orders": current_orders(raw["raw_orders"]),
        "raw_products": _best(raw["raw_products"], ["sku"], [F.col("price").isNull(), F.col("price")], F.min),
        "raw_supplies": _best(raw["raw_supplies"], ["id", "sku"], [F.col("cost")], F.max),
    }


def _reasons(**found: Column) -> Column:
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in found.items()]))


def screen_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """Clean orders with ``reasons`` to set them aside, none for a good order.

    ``missing_amount``, ``total_mismatch`` (total less tax is not the subtotal),
    ``unknown_customer`` and ``items_mismatch`` (the list prices of its items do not
    add up to the subtotal; an order without any priced item passes).
    """
    orders = tables["raw_orders"]
    prices = tables["raw_products"].where(F.col("price").isNotNull()).select(F.col("sku").alias("__sku"), "price")
    priced = left_join(tables["raw_items"].where(F.col("order_id").isNotNull()).select("order_id", "sku"), prices, "sku", "__sku")
    sums = priced.groupBy(F.col("order_id").alias("__order")).agg(F.sum("price").alias("__items"))
    known = tables["raw_customers"].where(F.col("id").isNotNull()).select(F.col("id").alias("__customer"), F.lit(True).alias("__known"))
    # Stored, so that a join with plain rows on both sides can split the orders of a shared account.
    joined = left_join(orders, materialize(known, "known_customers"), "customer", "__customer", broadcast_max_rows=None)
    joined = left_join(joined, sums, "id", "__order", broadcast_max_rows=None)
    amounts = [F.col(c) for c in ("subtotal", "tax_paid", "order_total")]
    reasons = _reasons(
        missing_amount=amounts[0].isNull() | amounts[1].isNull() | amounts[2].isNull(),
        total_mismatch=amounts[2] - amounts[1] != amounts[0],
        unknown_customer=F.col("customer").isNotNull() & F.col("__known").isNull(),
        items_mismatch=F.col("__items") != amounts[0],
    )
    return joined.select(*orders.columns, reasons.alias("reasons"))


def screen_items(items: DataFrame, accepted: DataFrame) -> DataFrame:
    """Clean items with ``reasons``: ``missing_order_id``, or ``no_accepted_order`` where the order is unknown or set aside."""
    orders = accepted.select(F.col("id").alias("__order"), F.lit(True).alias("__accepted"))
    joined = left_join(items, orders, "order_id", "__order", broadcast_max_rows=None)
    missing = F.col("order_id").isNull()
    return joined.select(
        *items.columns, _reasons(missing_order_id=missing, no_accepted_order=~missing & F.col("__accepted").isNull()).alias("reasons")
    )
