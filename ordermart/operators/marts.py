"""Marts: enriched order items, order economics, customer lifetime value,
the daily product leaderboard and the three dimensions.

Every measure is aggregated *before* it is joined (supply costs per product,
item measures per order, order measures per customer), which keeps joins from
multiplying rows and lets each aggregate combine map-side before its
shuffle.  Unmatched left joins stay NULL: nothing is filled with 0 or false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.joins import left_join
from ordermart.operators.ranking import row_number_within

ORDER_ITEM_COLUMNS = [
    "order_item_id",
    "order_id",
    "product_id",
    "order_date",
    "product_name",
    "product_price",
    "is_food_item",
    "is_drink_item",
    "product_type",
    "supply_cost",
]

STG_ORDER_COLUMNS = [
    "order_id",
    "location_id",
    "customer_id",
    "subtotal_cents",
    "tax_paid_cents",
    "order_total_cents",
    "subtotal",
    "tax_paid",
    "order_total",
    "order_date",
]

ORDER_COLUMNS = STG_ORDER_COLUMNS + [
    "order_cost",
    "order_items_subtotal",
    "count_food_items",
    "count_drink_items",
    "count_order_items",
    "is_food_order",
    "is_drink_order",
    "customer_order_number",
]

#: Schema of the orders mart, in column order.
ORDER_SCHEMA = (
    "order_id string, location_id string, customer_id string, subtotal_cents bigint, tax_paid_cents bigint, "
    "order_total_cents bigint, subtotal decimal(16,2), tax_paid decimal(16,2), order_total decimal(16,2), "
    "order_date date, order_cost decimal(36,2), order_items_subtotal decimal(26,2), count_food_items bigint, "
    "count_drink_items bigint, count_order_items bigint, is_food_order boolean, is_drink_order boolean, "
    "customer_order_number bigint"
)

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "count_lifetime_orders",
    "first_order_date",
    "last_order_date",
    "lifetime_spend_pretax",
    "lifetime_tax_paid",
    "lifetime_spend",
    "test_column",
    "customer_type",
]


def supply_cost_by_product(stg_supplies: DataFrame) -> DataFrame:
    """Total supply cost per product id; cost-change rows add on top."""
    return stg_supplies.groupBy("product_id").agg(F.sum("supply_cost").alias("supply_cost"))


def order_items(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_products: DataFrame,
    stg_supplies: DataFrame,
) -> DataFrame:
    """Each item with its order date, product attributes and product supply cost.

    The order side is as large as the items and is joined first with a shuffle on
    ``order_id``, while the items are narrow.  The product and cost sides are
    dimension-sized and broadcast when proven small, so the hot product never
    meets a shuffle.
    A repeated order or product key yields one row per match.
    """
    products = stg_products.select(
        "product_id", "product_name", "product_price", "is_food_item", "is_drink_item", "product_type"
    )
    costs = supply_cost_by_product(stg_supplies)
    orders = stg_orders.select("order_id", "order_date")
    enriched = left_join(stg_order_items.select("order_item_id", "order_id", "product_id"), orders, "order_id", broadcast_max_rows=None)
    enriched = left_join(enriched, products, "product_id")
    # The per-product costs have at most as many rows as the supplies.
    enriched = left_join(enriched, costs, "product_id", size_bound=stg_supplies)
    return enriched.select(*ORDER_ITEM_COLUMNS)


def order_item_summary(order_items_df: DataFrame) -> DataFrame:
    """Per order id: supply cost, list-price subtotal, item, food and drink counts."""
    return order_items_df.groupBy("order_id").agg(
        F.sum("supply_cost").alias("order_cost"),
        F.sum("product_price").alias("order_items_subtotal"),
        F.count("order_item_id").alias("count_order_items"),
        F.count_if(F.col("is_food_item")).alias("count_food_items"),
        F.count_if(F.col("is_drink_item")).alias("count_drink_items"),
    )


def number_customer_orders(orders_df: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Number each customer's order rows 1, 2, ... newest first.

    Order: order date descending, then order id, then every other column
    ascending, NULLs last each time; identical rows are interchangeable.
    NULL customers form one group.
    """
    rest = [c for c in orders_df.columns if c not in ("customer_id", "order_date", "order_id")]
    order = [F.col("order_date").desc_nulls_last(), F.col("order_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    return row_number_within(orders_df, ["customer_id"], order, "customer_order_number", **kwargs)


def order_measures(stg_orders: DataFrame, order_items_df: DataFrame) -> DataFrame:
    """Each order row with its item measures and food/drink flags (no recency number)."""
    summary = order_item_summary(order_items_df)
    joined = left_join(stg_orders.select(*STG_ORDER_COLUMNS), summary, "order_id", broadcast_max_rows=None)
    flagged = joined.select(
        *STG_ORDER_COLUMNS,
        "order_cost",
        "order_items_subtotal",
        "count_food_items",
        "count_drink_items",
        "count_order_items",
        (F.col("count_food_items") > 0).alias("is_food_order"),
        (F.col("count_drink_items") > 0).alias("is_drink_order"),
    )
    return flagged


def orders(stg_orders: DataFrame, order_items_df: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Each order row with its item measures, food/drink flags and recency number."""
    flagged = order_measures(stg_orders, order_items_df)
    return number_customer_orders(flagged, hot_rows).select(*ORDER_COLUMNS)


def customer_order_summary(orders_df: DataFrame) -> DataFrame:
    """Per customer id: distinct orders, repeat flag, first/last date, money sums.

    Reads only staged order columns, so it accepts ``stg_orders`` or the
    orders mart alike.  The distinct count is computed once and the repeat
    flag derived from it.
    """
    return (
        orders_df.groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("count_lifetime_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("subtotal").alias("lifetime_spend_pretax"),
            F.sum("tax_paid").alias("lifetime_tax_paid"),
            F.sum("order_total").alias("lifetime_spend"),
        )
        .select(
            "customer_id",
            "count_lifetime_orders",
            (F.col("count_lifetime_orders") > 1).alias("is_repeat_buyer"),
            "first_order_date",
            "last_order_date",
            "lifetime_spend_pretax",
            "lifetime_tax_paid",
            "lifetime_spend",
        )
    )


def customers(stg_customers: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Customer lifetime value, one row per staged customer row."""
    summary = customer_order_summary(orders_df)
    joined = left_join(stg_customers, summary, "customer_id", broadcast_max_rows=None)
    return joined.select(
        "customer_id",
        "customer_name",
        "count_lifetime_orders",
        "first_order_date",
        "last_order_date",
        "lifetime_spend_pretax",
        "lifetime_tax_paid",
        "lifetime_spend",
        F.lit("testing").alias("test_column"),
        F.when(F.col("is_repeat_buyer"), F.lit("returning")).otherwise(F.lit("new")).alias("customer_type"),
    )


def with_order_times(customers_df: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Customer lifetime value with the times of the first and last order, in place of their dates."""
    times = raw_orders.groupBy("customer").agg(F.min("ordered_at").alias("first_ordered_at"), F.max("ordered_at").alias("last_ordered_at"))
    joined = left_join(customers_df, times, "customer_id", "customer", broadcast_max_rows=None)
    return joined.select(
        "customer_id",
        "customer_name",
        "count_lifetime_orders",
        "first_ordered_at",
        "last_ordered_at",
        "lifetime_spend_pretax",
        "lifetime_tax_paid",
        "lifetime_spend",
        "customer_type",
    )


def daily_product_rollup(order_items_df: DataFrame) -> DataFrame:
    """Revenue and units per order date, product id and product name."""
    return order_items_df.groupBy(
        F.col("order_date").cast("date").alias("order_date"), "product_id", "product_name"
    ).agg(
        F.sum("product_price").alias("daily_revenue"),
        F.count("order_item_id").alias("items_sold"),
    )


DAILY_SALES_COLUMNS = ["order_date", "product_id", "product_name", "daily_revenue", "items_sold", "daily_rank"]


def rank_daily_products(rollup: DataFrame) -> DataFrame:
    """Number each day's products by revenue, highest first; ties get distinct ranks.

    A day's partition holds at most one row per product, so the window is
    bounded by the catalogue, not by the number of items.
    """
    w = Window.partitionBy("order_date").orderBy(
        F.col("daily_revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    )
    return rollup.withColumn("daily_rank", F.row_number().over(w).cast("long"))


def daily_sales(order_items_df: DataFrame) -> DataFrame:
    """Daily product leaderboard with every rank (unordered; see ``sorted_leaderboard``)."""
    return rank_daily_products(daily_product_rollup(order_items_df)).select(*DAILY_SALES_COLUMNS)


def sorted_leaderboard(leaderboard: DataFrame) -> DataFrame:
    """The leaderboard sorted by day (NULL last), then rank.

    A stored table keeps no row order, so the sort is applied when the
    leaderboard is read, not before it is stored.
    """
    return leaderboard.orderBy(F.col("order_date").asc_nulls_last(), F.col("daily_rank").asc())


def locations(stg_locations: DataFrame) -> DataFrame:
    return stg_locations.select("location_id", "location_name", "tax_rate", "opened_date")


def products(stg_products: DataFrame) -> DataFrame:
    return stg_products.select(
        "product_id",
        "product_name",
        "product_type",
        "product_description",
        "product_price",
        "is_food_item",
        "is_drink_item",
    )


def supplies(stg_supplies: DataFrame) -> DataFrame:
    return stg_supplies.select(
        "supply_uuid", "supply_id", "product_id", "supply_name", "supply_cost", "is_perishable_supply"
    )
