"""Analytics jobs over current orders, enriched items and the supply table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import analytics as an
from ordermart.operators import marts as mt
from ordermart.operators import staging as st
from ordermart.operators.versions import current_orders, dedupe_items, known_as_of
from ordermart.plans.checks import CURRENT_ORDERS_CTE_SQL
from ordermart.plans.marts import MART_CTES_SQL, enriched_items, mart_inputs
from ordermart.sources import read_raw


def _current(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_orders(read_raw(spark, raw_dir, "raw_orders"))


def location_daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and money per store and day over current orders."""
    return an.location_daily_sales(_current(spark, raw_dir), read_raw(spark, raw_dir, "raw_stores"))


def location_running_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running order revenue per store over its order days."""
    return an.location_running_revenue(_current(spark, raw_dir))


def repeat_purchase_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer order day: the previous order day and the gap."""
    return an.repeat_purchase_gaps(_current(spark, raw_dir))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohort retention of customers by first order month."""
    return an.customer_cohort_retention(_current(spark, raw_dir))


def new_vs_returning_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day: orders from first-day customers versus returning customers."""
    return an.new_vs_returning_daily(_current(spark, raw_dir))


def hourly_order_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order volume and mean ticket by store, weekday and hour."""
    return an.hourly_order_profile(_current(spark, raw_dir))


def store_weekday_staffing(spark: SparkSession, raw_dir: str, first_monday: str = "2025-11-03", weeks: int = 8) -> DataFrame:
    """Expected orders per store, weekday and hour, from ``weeks`` whole weeks."""
    return an.store_weekday_staffing(_current(spark, raw_dir), read_raw(spark, raw_dir, "raw_stores"), first_monday, weeks)


def store_opening_first_30_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue in each store's first thirty days."""
    return an.store_opening_first_30_days(read_raw(spark, raw_dir, "raw_stores"), _current(spark, raw_dir))


def store_tax_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tax collected, pre-tax sales and effective rate per store and month."""
    return an.store_tax_monthly(_current(spark, raw_dir), read_raw(spark, raw_dir, "raw_stores"))


def store_repeat_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per store: distinct customers and repeat customers."""
    return an.store_repeat_customers(_current(spark, raw_dir))


def customer_spend_as_of(spark: SparkSession, raw_dir: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """Customer order counts and spend as known before ``as_of``."""
    known = known_as_of(read_raw(spark, raw_dir, "raw_orders"), as_of).where(
        F.col("customer").isNotNull()
        & F.col("ordered_at").isNotNull()
        & (F.col("ordered_at") < F.lit(as_of).cast("timestamp_ntz"))
    )
    return an.customer_spend(known).select("customer_id", "order_count", "last_order_date", "lifetime_spend")


def customer_rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per ordering customer."""
    return an.customer_rfm_segments(_current(spark, raw_dir))


def late_order_monitor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per load day: rows loaded and rows loaded over a day after the order."""
    return an.late_order_monitor(read_raw(spark, raw_dir, "raw_orders"))


def audit_sample_per_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A fixed-size, seeded sample of current orders from every store."""
    return an.audit_sample_per_store(_current(spark, raw_dir))


def product_monthly_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue, supply cost and margin per product."""
    return an.product_monthly_margin(enriched_items(spark, raw_dir))


def revenue_rollup_type_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue by month and product type with subtotals and a grand total."""
    return an.revenue_rollup_type_month(enriched_items(spark, raw_dir))


def product_revenue_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime revenue per product with a dense revenue rank."""
    return an.product_revenue_ranking(enriched_items(spark, raw_dir))


def product_rolling_7d_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing seven-day revenue per product and day."""
    return an.product_rolling_7d_revenue(enriched_items(spark, raw_dir))


def weekly_product_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Week-over-week revenue change per product."""
    return an.weekly_product_trend(enriched_items(spark, raw_dir))


def food_drink_mix_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day: orders with food only, drink only, both or neither."""
    s = mart_inputs(spark, raw_dir)
    return an.food_drink_mix_daily(mt.order_measures(s["stg_orders"], s["order_items"]))


def perishable_supply_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: the perishable part of its supply cost."""
    return an.perishable_supply_exposure(read_raw(spark, raw_dir, "raw_supplies"))


def supply_cost_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Supply and product pairs with more than one recorded cost."""
    return an.supply_cost_changes(read_raw(spark, raw_dir, "raw_supplies"))


def _current_items(spark: SparkSession, raw_dir: str, current: DataFrame) -> DataFrame:
    return an.current_order_items(
        current,
        dedupe_items(read_raw(spark, raw_dir, "raw_items")),
        st.stage_products(read_raw(spark, raw_dir, "raw_products")),
        st.stage_supplies(read_raw(spark, raw_dir, "raw_supplies")),
    )


def store_daily_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per store and day: item revenue at list price, supply cost and gross margin."""
    current = _current(spark, raw_dir)
    return an.store_daily_margin(current, _current_items(spark, raw_dir, current))


def order_discount_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders charged a subtotal other than their items' list-price sum."""
    current = _current(spark, raw_dir)
    return an.order_discount_report(current, _current_items(spark, raw_dir, current))


def customer_churn_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers overdue by three times their usual gap between order days."""
    return an.customer_churn_flags(_current(spark, raw_dir))


def monthly_revenue_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How the revenue of each closed month changed afterwards, by late orders and by corrections."""
    return an.monthly_revenue_restatement(read_raw(spark, raw_dir, "raw_orders"))


def store_supply_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units of each supply that every store used each month, for reordering."""
    items = dedupe_items(read_raw(spark, raw_dir, "raw_items"))
    return an.store_supply_usage(items, _current(spark, raw_dir), read_raw(spark, raw_dir, "raw_supplies"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

_D = "CAST(CAST({c} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2))"


def _dollars(c: str) -> str:
    return _D.format(c=c)


STORE_DAILY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
daily AS (
    SELECT store_id, CAST(ordered_at AS DATE) AS order_date, count(*) AS order_count,
           CAST(sum({_dollars('subtotal')}) AS DECIMAL(26,2)) AS subtotal,
           CAST(sum({_dollars('tax_paid')}) AS DECIMAL(26,2)) AS tax_paid,
           CAST(sum({_dollars('order_total')}) AS DECIMAL(26,2)) AS order_total
    FROM current_orders GROUP BY ALL
)
SELECT d.store_id, s.name AS location_name, d.order_date, d.order_count, d.subtotal, d.tax_paid, d.order_total
FROM daily d LEFT JOIN raw_stores s ON d.store_id = s.id
"""

STORE_RUNNING_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
daily AS (
    SELECT store_id, CAST(ordered_at AS DATE) AS order_date,
           CAST(sum({_dollars('order_total')}) AS DECIMAL(26,2)) AS order_total
    FROM current_orders WHERE ordered_at IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(order_total) OVER (PARTITION BY store_id ORDER BY order_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2))
       AS cumulative_order_total
FROM daily
"""

PURCHASE_GAPS_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
days AS (
    SELECT DISTINCT customer AS customer_id, CAST(ordered_at AS DATE) AS order_date
    FROM current_orders WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT customer_id, order_date,
       lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous_order_date,
       CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS gap_days
FROM days
"""

COHORT_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
months AS (
    SELECT DISTINCT customer, CAST(date_trunc('month', ordered_at) AS DATE) AS month
    FROM current_orders WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort_month FROM months),
active AS (
    SELECT cohort_month,
           CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM cohorts GROUP BY ALL
)
SELECT cohort_month, months_since,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers
FROM active
"""

NEW_VS_RETURNING_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
o AS (
    SELECT customer, CAST(ordered_at AS DATE) AS order_date FROM current_orders
    WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
),
f AS (SELECT customer, min(order_date) AS first_day FROM o GROUP BY customer)
SELECT o.order_date,
       count(*) FILTER (WHERE o.order_date = f.first_day) AS new_orders,
       count(*) FILTER (WHERE o.order_date <> f.first_day) AS returning_orders,
       count(DISTINCT o.customer) AS customers
FROM o JOIN f USING (customer) GROUP BY o.order_date
"""

WEEKDAY_STAFFING_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
placed AS (
    SELECT store_id, isodow(ordered_at) AS weekday, hour(ordered_at) AS hour, count(*) AS n
    FROM current_orders
    WHERE ordered_at >= TIMESTAMP '2025-11-03' AND ordered_at < TIMESTAMP '2025-12-29'
    GROUP BY ALL
)
SELECT s.id AS store_id, s.name AS location_name, CAST(w.weekday AS INTEGER) AS weekday,
       CAST(h.hour AS INTEGER) AS hour, COALESCE(p.n, 0) / 8 AS expected_orders
FROM raw_stores s CROSS JOIN range(1, 8) w(weekday) CROSS JOIN range(24) h(hour)
LEFT JOIN placed p ON p.store_id = s.id AND p.weekday = w.weekday AND p.hour = h.hour
"""

HOURLY_PROFILE_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}
SELECT store_id, CAST(isodow(ordered_at) AS INTEGER) AS weekday, CAST(hour(ordered_at) AS INTEGER) AS hour,
       count(*) AS order_count, CAST(avg({_dollars('order_total')}) AS DOUBLE) AS avg_order_total
FROM current_orders WHERE ordered_at IS NOT NULL GROUP BY ALL
"""

STORE_FIRST_30_DAYS_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
s AS (SELECT id AS store_id, CAST(opened_at AS DATE) AS opened_date FROM raw_stores),
w AS (
    SELECT s.store_id, count(*) AS n, CAST(sum({_dollars('o.order_total')}) AS DECIMAL(26,2)) AS order_total
    FROM s JOIN current_orders o ON o.store_id = s.store_id
     AND CAST(o.ordered_at AS DATE) BETWEEN s.opened_date AND s.opened_date + 29
    GROUP BY s.store_id
)
SELECT s.store_id, s.opened_date, CAST(COALESCE(w.n, 0) AS BIGINT) AS order_count, w.order_total
FROM s LEFT JOIN w ON s.store_id = w.store_id
"""

STORE_TAX_MONTHLY_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
m AS (
    SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month,
           CAST(sum({_dollars('subtotal')}) AS DECIMAL(26,2)) AS subtotal,
           CAST(sum({_dollars('tax_paid')}) AS DECIMAL(26,2)) AS tax_paid
    FROM current_orders WHERE ordered_at IS NOT NULL GROUP BY ALL
)
SELECT m.store_id, m.month, m.subtotal, m.tax_paid,
       CASE WHEN m.subtotal <> 0 THEN CAST(m.tax_paid AS DOUBLE) / CAST(m.subtotal AS DOUBLE) END AS effective_rate,
       s.tax_rate
FROM m LEFT JOIN raw_stores s ON m.store_id = s.id
"""

STORE_REPEAT_CUSTOMERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
p AS (SELECT store_id, customer, count(*) AS n FROM current_orders WHERE customer IS NOT NULL GROUP BY ALL)
SELECT store_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM p GROUP BY store_id
"""

CUSTOMER_SPEND_AS_OF_SQL = f"""
WITH known AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
        FROM raw_orders WHERE loaded_at < TIMESTAMP '2025-07-01 00:00:00'
    ) WHERE rn = 1
)
SELECT customer AS customer_id, count(*) AS order_count, max(CAST(ordered_at AS DATE)) AS last_order_date,
       CAST(sum({_dollars('order_total')}) AS DECIMAL(26,2)) AS lifetime_spend
FROM known
WHERE customer IS NOT NULL AND ordered_at IS NOT NULL AND ordered_at < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY customer
"""

RFM_SCORES_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
per AS (
    SELECT customer AS customer_id,
           CAST(DATE '2026-01-01' - max(CAST(ordered_at AS DATE)) AS INTEGER) AS recency_days,
           count(*) AS frequency,
           CAST(sum({_dollars('order_total')}) AS DECIMAL(26,2)) AS monetary
    FROM current_orders WHERE customer IS NOT NULL GROUP BY customer
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
FROM per
"""

LOAD_LATENESS_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows_loaded,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ordered_at) > 86400000000) AS late_rows,
       CAST(max(trunc((epoch_us(loaded_at) - epoch_us(ordered_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM raw_orders GROUP BY ALL
"""

PRODUCT_MONTHLY_MARGIN_SQL = f"""
WITH {MART_CTES_SQL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id,
       count(order_item_id) AS items_sold,
       CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue,
       CAST(sum(supply_cost) AS DECIMAL(36,2)) AS supply_cost,
       CAST(CAST(sum(product_price) AS DECIMAL(26,2)) - CAST(sum(supply_cost) AS DECIMAL(36,2)) AS DECIMAL(37,2))
       AS gross_margin
FROM mart_order_items GROUP BY ALL
"""

TYPE_MONTH_ROLLUP_SQL = f"""
WITH {MART_CTES_SQL},
i AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_type, order_item_id, product_price
      FROM mart_order_items)
SELECT 'detail' AS level, month, product_type, count(order_item_id) AS items_sold,
       CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue FROM i GROUP BY month, product_type
UNION ALL
SELECT 'month', month, NULL, count(order_item_id), CAST(sum(product_price) AS DECIMAL(26,2)) FROM i GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, count(order_item_id), CAST(sum(product_price) AS DECIMAL(26,2)) FROM i
"""

PRODUCT_REVENUE_RANK_SQL = f"""
WITH {MART_CTES_SQL},
p AS (SELECT product_id, count(order_item_id) AS items_sold, CAST(sum(product_price) AS DECIMAL(26,2)) AS revenue
      FROM mart_order_items GROUP BY product_id)
SELECT *, dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank FROM p
"""

ROLLING_7D_REVENUE_SQL = f"""
WITH {MART_CTES_SQL},
d AS (SELECT product_id, order_date, CAST(COALESCE(sum(product_price), 0) AS DECIMAL(26,2)) AS revenue
      FROM mart_order_items WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY product_id ORDER BY order_date
                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS revenue_7d FROM d)
SELECT *, CAST(revenue_7d AS DOUBLE) / 7 AS avg_daily_7d FROM r
"""

WEEKLY_TREND_SQL = f"""
WITH {MART_CTES_SQL},
w AS (SELECT product_id, CAST(date_trunc('week', order_date) AS DATE) AS week,
             CAST(COALESCE(sum(product_price), 0) AS DECIMAL(26,2)) AS revenue
      FROM mart_order_items WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
p AS (SELECT a.product_id, a.week, a.revenue, CAST(COALESCE(b.revenue, 0) AS DECIMAL(26,2)) AS previous_revenue
      FROM w a LEFT JOIN w b ON a.product_id = b.product_id AND b.week = a.week - 7)
SELECT *, CASE WHEN previous_revenue <> 0
               THEN CAST(revenue - previous_revenue AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END AS growth
FROM p
"""

FOOD_DRINK_MIX_SQL = f"""
WITH {MART_CTES_SQL}
SELECT order_date, count(*) AS orders,
       count(*) FILTER (WHERE is_food_order AND NOT is_drink_order) AS food_only,
       count(*) FILTER (WHERE is_drink_order AND NOT is_food_order) AS drink_only,
       count(*) FILTER (WHERE is_food_order AND is_drink_order) AS food_and_drink,
       count(*) - count(*) FILTER (WHERE is_food_order AND NOT is_drink_order)
                - count(*) FILTER (WHERE is_drink_order AND NOT is_food_order)
                - count(*) FILTER (WHERE is_food_order AND is_drink_order) AS other_orders
FROM mart_orders GROUP BY order_date
"""

PERISHABLE_EXPOSURE_SQL = f"""
WITH s AS (SELECT sku AS product_id, {_dollars('cost')} AS cost, perishable FROM raw_supplies),
a AS (SELECT product_id, CAST(sum(cost) AS DECIMAL(26,2)) AS total_cost,
             CAST(COALESCE(sum(cost) FILTER (WHERE perishable), 0) AS DECIMAL(26,2)) AS perishable_cost
      FROM s GROUP BY product_id)
SELECT *, CASE WHEN total_cost <> 0 THEN CAST(perishable_cost AS DOUBLE) / CAST(total_cost AS DOUBLE) END
       AS perishable_share
FROM a
"""

SUPPLY_COST_CHANGES_SQL = """
SELECT id AS supply_id, sku AS product_id, count(*) AS n_rows,
       COALESCE(list_sort(list(cost) FILTER (WHERE cost IS NOT NULL)), []) AS costs,
       min(cost) AS min_cost, max(cost) AS max_cost
FROM raw_supplies WHERE id IS NOT NULL AND sku IS NOT NULL
GROUP BY id, sku HAVING count(*) >= 2
"""


_CURRENT_ITEMS_CTES_SQL = (
    "current_raw_orders AS (SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, "
    "loaded_at FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_orders) "
    "WHERE rn = 1), "
    "distinct_raw_items AS (SELECT id, order_id, sku, loaded_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_items) WHERE rn = 1), "
    + MART_CTES_SQL.replace("FROM raw_orders", "FROM current_raw_orders").replace("FROM raw_items", "FROM distinct_raw_items")
)

STORE_DAILY_MARGIN_SQL = f"""
WITH {_CURRENT_ITEMS_CTES_SQL},
per_order AS (
    SELECT order_id, sum(product_price) AS rev, sum(supply_cost) AS cost, count(order_item_id) AS n
    FROM mart_order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
m AS (
    SELECT o.store_id, CAST(o.ordered_at AS DATE) AS order_date, count(*) AS order_count,
           CAST(COALESCE(sum(p.n), 0) AS BIGINT) AS items_sold,
           CAST(sum(p.rev) AS DECIMAL(26,2)) AS item_revenue, CAST(sum(p.cost) AS DECIMAL(36,2)) AS supply_cost
    FROM current_raw_orders o LEFT JOIN per_order p ON o.id = p.order_id GROUP BY ALL
)
SELECT *, CAST(item_revenue - supply_cost AS DECIMAL(37,2)) AS gross_margin FROM m
"""

ORDER_DISCOUNTS_SQL = f"""
WITH {_CURRENT_ITEMS_CTES_SQL},
per_order AS (
    SELECT order_id, sum(product_price) AS list_price, count(order_item_id) AS items
    FROM mart_order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
d AS (
    SELECT o.id AS order_id, o.customer AS customer_id, o.store_id, CAST(o.ordered_at AS DATE) AS order_date,
           p.items, o.subtotal AS subtotal_cents, CAST(p.list_price * 100 AS BIGINT) AS list_price_cents
    FROM current_raw_orders o JOIN per_order p ON o.id = p.order_id
    WHERE p.list_price IS NOT NULL AND o.subtotal IS NOT NULL
)
SELECT *, list_price_cents - subtotal_cents AS discount_cents FROM d WHERE list_price_cents <> subtotal_cents
"""

CHURN_FLAGS_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
days AS (
    SELECT DISTINCT customer AS customer_id, CAST(ordered_at AS DATE) AS order_date
    FROM current_orders WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
),
gaps AS (
    SELECT customer_id, order_date,
           CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS gap_days
    FROM days
),
per AS (
    SELECT customer_id, count(*) AS order_days, max(order_date) AS last_order_date,
           CAST(median(gap_days) AS DOUBLE) AS typical_gap_days
    FROM gaps GROUP BY customer_id
)
SELECT *, CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS days_since_last,
       CAST(DATE '2026-01-01' - last_order_date AS INTEGER) > typical_gap_days * 3.0 AS at_risk
FROM per
"""

REVENUE_RESTATEMENT_SQL = """
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', ordered_at) AS DATE) AS month, date_trunc('month', ordered_at) + INTERVAL 1 MONTH AS close
    FROM raw_orders WHERE ordered_at IS NOT NULL
),
known AS (
    SELECT month, id, ordered_at, order_total, row_number() OVER (PARTITION BY month, id ORDER BY loaded_at DESC) AS rn
    FROM months JOIN raw_orders ON loaded_at < close
),
reported AS (
    SELECT month, sum(CAST(coalesce(order_total, 0) AS DECIMAL(24,0))) AS cents FROM known
    WHERE rn = 1 AND date_trunc('month', ordered_at) = month GROUP BY month
),
now AS (
    SELECT id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, CAST(coalesce(order_total, 0) AS DECIMAL(24,0)) AS cents
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_orders) WHERE rn = 1
),
current_months AS (
    SELECT month, sum(cents) AS cents, count(*) FILTER (WHERE k.id IS NULL) AS late_orders,
           coalesce(sum(cents) FILTER (WHERE k.id IS NULL), 0) AS late_cents
    FROM now LEFT JOIN (SELECT month, id FROM known WHERE rn = 1) k USING (month, id) WHERE month IS NOT NULL GROUP BY month
)
SELECT month, CAST(coalesce(r.cents, 0) / 100 AS DECIMAL(26,2)) AS reported_total, coalesce(late_orders, 0) AS late_orders,
       CAST(coalesce(late_cents, 0) / 100 AS DECIMAL(26,2)) AS late_total,
       CAST((coalesce(c.cents, 0) - coalesce(r.cents, 0) - coalesce(late_cents, 0)) / 100 AS DECIMAL(28,2)) AS correction_total,
       CAST(coalesce(c.cents, 0) / 100 AS DECIMAL(26,2)) AS current_total
FROM reported r FULL JOIN current_months c USING (month)
"""

STORE_SUPPLY_USAGE_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}
SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, supply_id, count(*) AS units_used
FROM (SELECT DISTINCT id, order_id, sku FROM raw_items) i
JOIN (SELECT DISTINCT sku, id AS supply_id FROM raw_supplies) USING (sku)
LEFT JOIN current_orders o ON i.order_id = o.id
GROUP BY ALL
"""
