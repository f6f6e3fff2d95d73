"""Order analytics over current orders and enriched items.

Grouped reports aggregate with partial (map-side) combination, so a hot
store, account or product never concentrates rows in one task.  Windows are
only ever partitioned by keys whose groups are bounded after aggregation: a
store's or customer's *days* (at most one row per calendar day), a product's
days or weeks.  Global rankings use distributed positions, never a window
without a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import cents_to_dollars, month_start, to_day, week_start
from ordermart.operators import marts as mt
from ordermart.operators import staging as st
from ordermart.operators.joins import BROADCAST_MAX_ROWS, fits_rows, left_join
from ordermart.operators.ranking import global_positions, ntile_from_position
from ordermart.workspace import materialize


def _small(df: DataFrame) -> DataFrame:
    """Broadcast-hint a dimension once its size is proven below the bound."""
    return F.broadcast(df) if fits_rows(df, BROADCAST_MAX_ROWS) else df


def _money_sum(col: str) -> Column:
    return F.sum(cents_to_dollars(col))


def location_daily_sales(current: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Orders, pre-tax sales, tax and totals per store and day."""
    daily = current.groupBy("store_id", to_day("ordered_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        _money_sum("subtotal").alias("subtotal"),
        _money_sum("tax_paid").alias("tax_paid"),
        _money_sum("order_total").alias("order_total"),
    )
    names = _small(raw_stores.select(F.col("id").alias("__sid"), F.col("name").alias("location_name")))
    return daily.join(names, daily["store_id"] == names["__sid"], "left").select(
        "store_id", "location_name", "order_date", "order_count", "subtotal", "tax_paid", "order_total"
    )


def location_running_revenue(current: DataFrame) -> DataFrame:
    """Daily order total per store and its running total over the store's days."""
    daily = (
        current.where(F.col("ordered_at").isNotNull())
        .groupBy("store_id", to_day("ordered_at").alias("order_date"))
        .agg(_money_sum("order_total").alias("order_total"))
    )
    w = Window.partitionBy("store_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_order_total", F.sum("order_total").over(w).cast("decimal(26,2)"))


def repeat_purchase_gaps(current: DataFrame) -> DataFrame:
    """Each customer's order days with the previous order day and the gap in days."""
    days = (
        current.where(F.col("customer").isNotNull() & F.col("ordered_at").isNotNull())
        .select(F.col("customer").alias("customer_id"), to_day("ordered_at").alias("order_date"))
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    prev = F.lag("order_date").over(w)
    return days.select(
        "customer_id",
        "order_date",
        prev.alias("previous_order_date"),
        F.datediff(F.col("order_date"), prev).cast("int").alias("gap_days"),
    )


def customer_cohort_retention(current: DataFrame) -> DataFrame:
    """Monthly cohorts: active customers n calendar months after the first order month."""
    months = (
        current.where(F.col("customer").isNotNull() & F.col("ordered_at").isNotNull())
        .select("customer", month_start("ordered_at").alias("month"))
        .distinct()
    )
    # A customer has at most one row per calendar month here, so the window
    # partition of even the busiest account stays small.
    cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = cohort.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers")


def new_vs_returning_daily(current: DataFrame) -> DataFrame:
    """Per day: orders on a customer's first order day versus later days.

    Orders are first counted per customer and day, so a customer contributes
    at most one row per calendar day; the first day then comes from a window
    over those few rows, with no join back to the orders.
    """
    per_day = (
        current.where(F.col("customer").isNotNull() & F.col("ordered_at").isNotNull())
        .groupBy("customer", to_day("ordered_at").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    first = F.min("order_date").over(Window.partitionBy("customer"))
    flagged = per_day.withColumn("__first", F.col("order_date") == first)
    return flagged.groupBy("order_date").agg(
        F.sum(F.when(F.col("__first"), F.col("__n")).otherwise(0)).cast("long").alias("new_orders"),
        F.sum(F.when(~F.col("__first"), F.col("__n")).otherwise(0)).cast("long").alias("returning_orders"),
        F.count(F.lit(1)).alias("customers"),
    )


def hourly_order_profile(current: DataFrame) -> DataFrame:
    """Order count and mean ticket per store, ISO weekday and hour of day."""
    return (
        current.where(F.col("ordered_at").isNotNull())
        .groupBy(
            "store_id",
            (F.weekday("ordered_at") + 1).cast("int").alias("weekday"),
            F.hour("ordered_at").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            (F.sum("order_total").cast("double") / F.count("order_total") / 100).alias("avg_order_total"),
        )
    )


def store_weekday_staffing(current: DataFrame, raw_stores: DataFrame, first_monday: str, weeks: int) -> DataFrame:
    """Mean orders a week for every store, ISO weekday and hour, 0 where there were none.

    Orders are counted over the ``weeks`` whole weeks from ``first_monday``.
    """
    start = F.lit(first_monday).cast("date")
    day = to_day("ordered_at")
    placed = (
        current.where((day >= start) & (day < F.date_add(start, 7 * weeks)))
        .groupBy(
            "store_id",
            (F.weekday("ordered_at") + 1).cast("int").alias("weekday"),
            F.hour("ordered_at").cast("int").alias("hour"),
        )
        .agg((F.count(F.lit(1)) / F.lit(weeks)).alias("__expected"))
    )
    slots = raw_stores.select(
        F.col("id").alias("store_id"), F.col("name").alias("location_name"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return slots.join(placed, ["store_id", "weekday", "hour"], "left").select(
        "store_id", "location_name", "weekday", "hour", F.coalesce("__expected", F.lit(0.0)).alias("expected_orders")
    )


def store_opening_first_30_days(raw_stores: DataFrame, current: DataFrame) -> DataFrame:
    """Orders and revenue of each store in its first thirty days after opening."""
    stores = raw_stores.select(F.col("id").alias("store_id"), to_day("opened_at").alias("opened_date"))
    orders = current.select(
        F.col("store_id").alias("__sid"), to_day("ordered_at").alias("__day"), "order_total"
    )
    in_window = orders.join(
        _small(stores),
        (orders["__sid"] == stores["store_id"])
        & (orders["__day"] >= stores["opened_date"])
        & (orders["__day"] <= F.date_add(stores["opened_date"], 29)),
    )
    agg = in_window.groupBy(F.col("store_id").alias("__store")).agg(
        F.count(F.lit(1)).alias("__n"), _money_sum("order_total").alias("order_total")
    )
    out = stores.join(agg, stores["store_id"] == agg["__store"], "left")
    return out.select(
        "store_id", "opened_date", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("order_count"), "order_total"
    )


def store_tax_monthly(current: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Tax, pre-tax sales and effective tax rate per store and month."""
    monthly = (
        current.where(F.col("ordered_at").isNotNull())
        .groupBy("store_id", month_start("ordered_at").alias("month"))
        .agg(_money_sum("subtotal").alias("subtotal"), _money_sum("tax_paid").alias("tax_paid"))
    )
    rates = _small(raw_stores.select(F.col("id").alias("__sid"), "tax_rate"))
    rate = F.when(F.col("subtotal") != 0, F.col("tax_paid").cast("double") / F.col("subtotal").cast("double"))
    return monthly.join(rates, monthly["store_id"] == rates["__sid"], "left").select(
        "store_id", "month", "subtotal", "tax_paid", rate.alias("effective_rate"), "tax_rate"
    )


def store_repeat_customers(current: DataFrame) -> DataFrame:
    """Per store: distinct customers and how many ordered there twice or more."""
    per = (
        current.where(F.col("customer").isNotNull())
        .groupBy("store_id", "customer")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return per.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("__n") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_share", F.col("repeat_customers") / F.col("customers"))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Per customer: order count, first and last order day, exact lifetime spend."""
    return orders.groupBy(F.col("customer").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min(to_day("ordered_at")).alias("first_order_date"),
        F.max(to_day("ordered_at")).alias("last_order_date"),
        _money_sum("order_total").alias("lifetime_spend"),
    )


def customer_rfm_segments(current: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5.

    Scores split the customers as ``NTILE(5)`` does over a total order (ties
    broken by customer id).  The orders are global, so each score is taken
    from distributed positions rather than an unpartitioned window.
    """
    per = (
        current.where(F.col("customer").isNotNull())
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(
            F.max(to_day("ordered_at")).alias("__last"),
            F.count(F.lit(1)).alias("frequency"),
            _money_sum("order_total").alias("monetary"),
        )
        .select(
            "customer_id",
            F.datediff(F.lit(as_of).cast("date"), F.col("__last")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    per = materialize(per, "rfm")
    total = F.lit(per.count())
    cid = F.col("customer_id").asc()

    def score(df: DataFrame, order: list[Column], name: str) -> DataFrame:
        pos = global_positions(df, order + [cid])
        return pos.withColumn(name, ntile_from_position(F.col("__gpos"), total, 5)).drop("__gpos")

    scored = score(per, [F.col("recency_days").desc_nulls_first()], "r_score")
    scored = score(scored, [F.col("frequency").asc()], "f_score")
    scored = score(scored, [F.col("monetary").asc_nulls_first()], "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


# ---------------------------------------------------------------------------
# Item-level reports over the enriched order items.


def product_monthly_margin(items: DataFrame) -> DataFrame:
    """Monthly revenue, supply cost and gross margin per product."""
    return (
        items.groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(
            F.count("order_item_id").alias("items_sold"),
            F.sum("product_price").alias("revenue"),
            F.sum("supply_cost").alias("supply_cost"),
        )
        .withColumn("gross_margin", F.col("revenue") - F.col("supply_cost"))
    )


def revenue_rollup_type_month(items: DataFrame) -> DataFrame:
    """Revenue and units by month and product type, with month subtotals and a total."""
    rolled = items.rollup(month_start("order_date").alias("month"), F.col("product_type")).agg(
        F.count("order_item_id").alias("items_sold"),
        F.sum("product_price").alias("revenue"),
        F.grouping_id().alias("__g"),
    )
    level = F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "month").otherwise("total")
    return rolled.select(level.alias("level"), "month", "product_type", "items_sold", "revenue")


def product_revenue_ranking(items: DataFrame) -> DataFrame:
    """Lifetime revenue and units per product, dense-ranked by revenue (NULL last).

    The dense rank of a revenue is the position of that value among the
    distinct revenues, taken from distributed positions.
    """
    totals = items.groupBy("product_id").agg(
        F.count("order_item_id").alias("items_sold"), F.sum("product_price").alias("revenue")
    )
    # Stored once: ranks and result both read the totals.
    per = materialize(totals, "product_revenue")
    values = per.select(F.col("revenue").alias("__rev")).distinct()
    ranks = global_positions(values, [F.col("__rev").desc_nulls_last()]).select(
        "__rev", (F.col("__gpos") + 1).alias("revenue_rank")
    )
    return per.join(F.broadcast(ranks) if fits_rows(ranks, BROADCAST_MAX_ROWS) else ranks,
                    per["revenue"].eqNullSafe(ranks["__rev"])).select(
        "product_id", "items_sold", "revenue", F.col("revenue_rank").cast("long")
    )


def _daily_product_revenue(items: DataFrame) -> DataFrame:
    return (
        items.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(26,2)").alias("revenue"))
    )


def product_rolling_7d_revenue(items: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day revenue per product for each day it sold."""
    daily = _daily_product_revenue(items)
    w = Window.partitionBy("product_id").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    r7 = F.sum("revenue").over(w).cast("decimal(26,2)")
    return daily.select("product_id", "order_date", "revenue", r7.alias("revenue_7d")).withColumn(
        "avg_daily_7d", F.col("revenue_7d").cast("double") / 7
    )


def weekly_product_trend(items: DataFrame) -> DataFrame:
    """Week-over-week revenue change per product (weeks start on Monday)."""
    weekly = (
        items.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", week_start("order_date").alias("week"))
        .agg(F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(26,2)").alias("revenue"))
    )
    w = Window.partitionBy("product_id").orderBy("week")
    prev_week, prev_rev = F.lag("week").over(w), F.lag("revenue").over(w)
    previous = F.when(prev_week == F.date_sub(F.col("week"), 7), prev_rev).otherwise(F.lit(0)).cast("decimal(26,2)")
    out = weekly.select("product_id", "week", "revenue", previous.alias("previous_revenue"))
    growth = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")).cast("double") / F.col("previous_revenue").cast("double"),
    )
    return out.withColumn("growth", growth)


def food_drink_mix_daily(orders_mart: DataFrame) -> DataFrame:
    """Per day: orders with food only, drink only, both, or neither."""
    food, drink = F.col("is_food_order"), F.col("is_drink_order")
    return (
        orders_mart.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(food & ~drink).alias("food_only"),
            F.count_if(drink & ~food).alias("drink_only"),
            F.count_if(food & drink).alias("food_and_drink"),
        )
        .withColumn(
            "other_orders", F.col("orders") - F.col("food_only") - F.col("drink_only") - F.col("food_and_drink")
        )
    )


def perishable_supply_exposure(raw_supplies: DataFrame) -> DataFrame:
    """Per product: total supply cost, its perishable part and the share."""
    cost = cents_to_dollars("cost")
    agg = raw_supplies.groupBy(F.col("sku").alias("product_id")).agg(
        F.sum(cost).alias("total_cost"),
        F.coalesce(F.sum(F.when(F.col("perishable"), cost)), F.lit(0)).cast("decimal(26,2)").alias("perishable_cost"),
    )
    share = F.when(F.col("total_cost") != 0, F.col("perishable_cost").cast("double") / F.col("total_cost").cast("double"))
    return agg.withColumn("perishable_share", share)


def supply_cost_changes(raw_supplies: DataFrame) -> DataFrame:
    """Supply and product pairs recorded more than once, with their costs."""
    return (
        raw_supplies.where(F.col("id").isNotNull() & F.col("sku").isNotNull())
        .groupBy(F.col("id").alias("supply_id"), F.col("sku").alias("product_id"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("cost")).alias("costs"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
        )
        .where(F.col("n_rows") >= 2)
    )


def late_order_monitor(raw_orders: DataFrame) -> DataFrame:
    """Per load day: rows loaded, rows loaded over a day late, and the largest lag."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("loaded_at"))
    return raw_orders.groupBy(to_day("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(lag_us > 86_400_000_000).alias("late_rows"),
        F.max(F.timestamp_diff("SECOND", F.col("ordered_at"), F.col("loaded_at"))).alias("max_lag_seconds"),
    )


def audit_sample_per_store(current: DataFrame, n: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``n`` current orders per store, chosen by a seeded hash of the id.

    The choice depends only on ids and the seed.  The rank filter lets Spark
    keep at most ``n`` rows per store in every task before the shuffle, so
    the busiest store never gathers all its orders in one place.
    """
    w = Window.partitionBy("store_id").orderBy(F.xxhash64(F.col("id"), F.lit(seed)), F.col("id"))
    return current.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).drop("__r")


def current_order_items(current: DataFrame, distinct_items: DataFrame, stg_products: DataFrame,
                        stg_supplies: DataFrame) -> DataFrame:
    """Enriched items over current orders and distinct item rows (one row per item and product match)."""
    return mt.order_items(
        st.stage_order_items(distinct_items), st.stage_orders(current), stg_products, stg_supplies
    )


def store_daily_margin(current: DataFrame, items: DataFrame) -> DataFrame:
    """Per store and order day: list-price item revenue, supply cost and their difference.

    ``items`` are the enriched items of current orders; they are reduced per
    order before the join, so the join is one row per order on each side.
    """
    per_order = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("product_price").alias("__rev"), F.sum("supply_cost").alias("__cost"),
        F.count("order_item_id").alias("__n"),
    )
    orders = current.select(F.col("id").alias("order_id"), "store_id", to_day("ordered_at").alias("order_date"))
    joined = orders.join(per_order, "order_id", "left")
    return (
        joined.groupBy("store_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("items_sold"),
            F.sum("__rev").cast("decimal(26,2)").alias("item_revenue"),
            F.sum("__cost").cast("decimal(36,2)").alias("supply_cost"),
        )
        .withColumn("gross_margin", (F.col("item_revenue") - F.col("supply_cost")).cast("decimal(37,2)"))
    )


def order_discount_report(current: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose charged subtotal differs from the list-price sum of their items.

    ``discount_cents`` is the list-price sum minus the subtotal (positive for
    a discount).  Orders without items, or whose items have no known price,
    are not reported.
    """
    per_order = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("product_price").alias("__list"), F.count("order_item_id").alias("items")
    )
    orders = current.select(
        F.col("id").alias("order_id"), F.col("customer").alias("customer_id"), "store_id",
        to_day("ordered_at").alias("order_date"), F.col("subtotal").alias("subtotal_cents"),
    )
    joined = orders.join(per_order, "order_id")
    list_cents = (F.col("__list") * 100).cast("long")
    return (
        joined.where(F.col("__list").isNotNull() & F.col("subtotal_cents").isNotNull())
        .select(
            "order_id", "customer_id", "store_id", "order_date", "items", "subtotal_cents",
            list_cents.alias("list_price_cents"),
            (list_cents - F.col("subtotal_cents")).alias("discount_cents"),
        )
        .where(F.col("discount_cents") != 0)
    )


def customer_churn_flags(current: DataFrame, as_of: str = "2026-01-01", factor: float = 3.0) -> DataFrame:
    """Customers whose time since their last order day exceeds ``factor`` times their usual gap.

    The usual gap is the median number of days between consecutive order days.
    It comes from one row per customer and order day, so even a shared
    account holds at most one row per calendar day.  Customers with a single
    order day have no usual gap, and ``at_risk`` is NULL for them.
    """
    gaps = repeat_purchase_gaps(current)
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.max("order_date").alias("last_order_date"),
        F.median("gap_days").cast("double").alias("typical_gap_days"),
    )
    since = F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).cast("int")
    return per.withColumn("days_since_last", since).withColumn(
        "at_risk", F.col("days_since_last") > F.col("typical_gap_days") * factor
    )


def monthly_revenue_restatement(raw_orders: DataFrame) -> DataFrame:
    """Revenue of each month as known at its close, now, and what late orders and corrections changed.

    A version of an order only matters at the close of its own month, so one pass
    over the versions finds all closes: the version was the valid one if it had come
    by then and its successor had not.
    """
    versions = raw_orders.groupBy("id", "loaded_at").agg(F.max(F.struct("ordered_at", "order_total")).alias("row"))
    by_load = Window.partitionBy("id").orderBy("loaded_at")
    versions = versions.select(
        month_start("row.ordered_at").alias("month"),
        F.coalesce(cents_to_dollars("row.order_total"), F.lit(0)).alias("total"),
        "loaded_at",
        F.lead("loaded_at").over(by_load).alias("replaced_at"),
        F.first("loaded_at").over(by_load).alias("first_loaded_at"),
    )
    close = F.add_months("month", 1).cast("timestamp_ntz")
    current = F.col("replaced_at").isNull()
    marked = versions.where(F.col("month").isNotNull()).select(
        "month",
        "total",
        ((F.col("loaded_at") < close) & (current | (F.col("replaced_at") >= close))).alias("reported"),
        current.alias("current"),
        (current & (F.col("first_loaded_at") >= close)).alias("late"),
    )

    def total(flag: str, digits: int = 26) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("total"))), F.lit(0)).cast(f"decimal({digits},2)")

    sums = marked.where("reported OR current").groupBy("month").agg(
        total("reported").alias("reported_total"),
        F.count_if("late").alias("late_orders"),
        total("late").alias("late_total"),
        total("current").alias("current_total"),
    )
    correction = (F.col("current_total") - F.col("reported_total") - F.col("late_total")).cast("decimal(28,2)")
    return sums.select("month", "reported_total", "late_orders", "late_total", correction.alias("correction_total"), "current_total")


def store_supply_usage(items: DataFrame, current: DataFrame, raw_supplies: DataFrame) -> DataFrame:
    """Units of each supply that every store used each month.

    Items are first counted for each store, month and product, as every product
    then takes several supplies.
    """
    orders = current.select(F.col("id").alias("__order"), "store_id", month_start("ordered_at").alias("month"))
    sold = left_join(items.select("order_id", "sku"), orders, "order_id", "__order", broadcast_max_rows=None)
    sold = sold.groupBy("store_id", "month", "sku").agg(F.count(F.lit(1)).alias("units"))
    uses = raw_supplies.select(F.col("sku").alias("__sku"), F.col("id").alias("supply_id")).distinct()
    uses = F.broadcast(uses) if fits_rows(uses, BROADCAST_MAX_ROWS) else uses
    used = sold.join(uses, F.col("sku") == F.col("__sku"))
    return used.groupBy("store_id", "month", "supply_id").agg(F.sum("units").alias("units_used"))
