"""What orders were charged, compared with and split over the items they hold.

An item's list price and what its order was charged differ by discounts, repeated
catalogue rows, and items or orders that lack the other side.  ``item_net_sales``
settles the difference on each item; ``daily_revenue_bridge`` explains it by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import cents_to_dollars, to_day
from ordermart.operators.joins import left_join


def priced_items(items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Items with ``price``: the lowest price of their sku in cents, 0 without one."""
    lowest = raw_products.where(F.col("price").isNotNull()).groupBy("sku").agg(F.min("price").alias("__price"))
    priced = left_join(items.select("id", "order_id", "sku"), lowest, "sku", size_bound=raw_products)
    return priced.select("id", "order_id", "sku", F.coalesce("__price", F.lit(0)).alias("price"))


def item_net_sales(items: DataFrame, current: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Each item's part of what its order was charged, in proportion to list prices, to the cent.

    Parts are rounded down.  The cents left over go one each to the items with the
    largest fractions cut off, so an order's parts add up to its amounts.  Items of
    an order without list prices get equal parts; a NULL amount gives NULL parts.
    Items without a current order are left out.

    Items meet their order in one shuffle, and all steps after it use the same
    partitioning.  An order is one purchase, so its items fit in one task.
    """
    priced = priced_items(items, raw_products.where(F.col("price") >= 0)).withColumnRenamed("id", "order_item_id")
    orders = current.select(F.col("id").alias("__order"), "subtotal", F.col("tax_paid").alias("tax"))
    sold = priced.join(orders, F.col("order_id") == F.col("__order")).drop("__order")
    basket = Window.partitionBy("order_id")
    # Whole cents as decimals: the product of two bigints can pass 64 bits.
    weight = F.when(F.sum(F.col("price").cast("decimal(19,0)")).over(basket) == 0, 1).otherwise(F.col("price")).cast("decimal(19,0)")
    sold = sold.withColumn("weight", weight).withColumn("whole", F.sum("weight").over(basket))

    def part(amount: str) -> tuple[Column, Column]:
        """The item's share rounded down, and what was cut off, in parts of ``whole``."""
        exact = F.col(amount).cast("decimal(19,0)") * F.col("weight")
        cut = F.pmod(exact, F.col("whole"))
        return F.call_function("div", exact - cut, F.col("whole")), cut

    for amount in ("subtotal", "tax"):
        share, cut = part(amount)
        sold = sold.withColumn("share", share).withColumn("cut", cut)
        rank = F.row_number().over(basket.orderBy(F.col("cut").desc(), "order_item_id"))
        gets_one = rank * F.col("whole") <= F.sum("cut").over(basket)
        sold = sold.withColumn(amount, F.col("share") + F.when(gets_one, 1).otherwise(0))
    return sold.select(
        "order_item_id",
        "order_id",
        F.col("sku").alias("product_id"),
        cents_to_dollars("price").alias("list_price"),
        cents_to_dollars("subtotal").alias("net_sales"),
        cents_to_dollars("tax").alias("tax_paid"),
    )


def daily_revenue_bridge(leaderboard_items: DataFrame, items: DataFrame, current: DataFrame, raw_products: DataFrame) -> DataFrame:
    """For each day, the steps from the product leaderboard's revenue to the sales charged on orders.

    ``leaderboard_items`` are the enriched items that the leaderboard sums up, where
    a repeated item, order or product counts again.  Items without a current order
    are under the day NULL.
    """
    per_order = priced_items(items, raw_products).groupBy("order_id").agg(F.sum(cents_to_dollars("price")).alias("value"))
    orders = current.select(
        F.col("id").alias("__order"),
        to_day("ordered_at").alias("order_date"),
        F.coalesce(cents_to_dollars("subtotal"), F.lit(0)).alias("charged"),
    ).withColumn("ordered", F.lit(True))
    # Both sides have one row for each order, so no popular key is left in this join.
    both = orders.join(per_order, F.col("__order") == F.col("order_id"), "full")
    known, filled = F.col("ordered").isNotNull(), F.col("value").isNotNull()
    names = ["leaderboard", "value", "unmatched", "itemless", "difference", "charged"]
    steps = both.select(
        "order_date",
        F.lit(0).alias("leaderboard"),
        "value",
        F.when(~known, F.col("value")).alias("unmatched"),
        F.when(known & ~filled, F.col("charged")).alias("itemless"),
        F.when(known & filled, F.col("charged") - F.col("value")).alias("difference"),
        "charged",
    )
    shown = leaderboard_items.groupBy("order_date").agg(F.sum("product_price").alias("leaderboard"))
    days = steps.unionByName(shown, allowMissingColumns=True).groupBy("order_date").agg(
        *[F.coalesce(F.sum(F.col(name).cast("decimal(28,2)")), F.lit(0)).alias(name) for name in names]
    )
    return days.select(
        "order_date",
        F.col("leaderboard").cast("decimal(26,2)").alias("leaderboard_revenue"),
        (F.col("leaderboard") - F.col("value")).cast("decimal(28,2)").alias("repeated_revenue"),
        F.col("unmatched").cast("decimal(26,2)").alias("unmatched_revenue"),
        F.col("itemless").cast("decimal(26,2)").alias("itemless_sales"),
        F.col("difference").cast("decimal(28,2)").alias("charge_difference"),
        F.col("charged").cast("decimal(26,2)").alias("order_sales"),
    )
