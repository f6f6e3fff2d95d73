"""Data-quality jobs: single checks, the 27-check suite, freshness,
reconciliation, duplicate keys, tax audit and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import marts as mt
from ordermart.operators import quality as dq
from ordermart.operators import staging as st
from ordermart.operators.joins import BROADCAST_MAX_ROWS, fits_rows, left_join
from ordermart.operators.profile import profile
from ordermart.operators.versions import current_orders
from ordermart.plans.marts import MART_CTES_SQL, mart_inputs
from ordermart.plans.staging import STAGED_CTES_SQL, staged
from ordermart.sinks import publish_table
from ordermart.sources import RAW_SCHEMAS, read_raw, read_raw_tables
from ordermart.workspace import materialize

RAW_ORDER_COLUMNS = ["id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total", "loaded_at"]


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged order items whose order id is NULL."""
    return dq.not_null(staged(spark, raw_dir)["stg_order_items"], "order_id")


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order ids found on two or more staged order rows, with their row counts."""
    return dq.unique(staged(spark, raw_dir)["stg_orders"], "order_id")


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged order items whose non-NULL order id is not among staged orders."""
    s = staged(spark, raw_dir)
    return dq.relationships(s["stg_order_items"], "order_id", s["stg_orders"], "order_id")


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product types other than the food and drink types, with row counts."""
    return dq.accepted_values(
        staged(spark, raw_dir)["stg_products"], "product_type", [st.FOOD_TYPE, st.DRINK_TYPE]
    )


def check_expression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged orders whose total minus tax is not the subtotal."""
    return dq.expression_is_true(staged(spark, raw_dir)["stg_orders"], "order_total - tax_paid = subtotal")


#: Columns of each mart that its checks, or the marts built on it, read.
CHECKED_COLUMNS = {
    "order_items": [
        "order_item_id", "order_id", "supply_cost", "product_price", "is_food_item", "is_drink_item",
    ],
    "orders": ["order_id", "customer_id", "order_date", "subtotal", "tax_paid", "order_total", "order_items_subtotal"],
    "customers": ["customer_id", "customer_type", "lifetime_spend_pretax", "lifetime_tax_paid", "lifetime_spend"],
}


def check_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Staged views plus the three checked marts, each computed once.

    The suite reads each mart several times, so each is written once to the
    shared folder, holding only the columns the checks and the marts built on
    it read.  No check reads the customer recency number, so its window is
    not computed here.
    """
    t = mart_inputs(spark, raw_dir)
    t["order_items"] = materialize(t["order_items"].select(*CHECKED_COLUMNS["order_items"]), "order_items")
    orders = mt.order_measures(t["stg_orders"], t["order_items"])
    t["orders"] = materialize(orders.select(*CHECKED_COLUMNS["orders"]), "orders")
    customers = mt.customers(t["stg_customers"], t["orders"])
    t["customers"] = materialize(customers.select(*CHECKED_COLUMNS["customers"]), "customers")
    return t


def check_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The project's 27 checks; one row per check with its failure count and status."""
    return dq.run_checks(check_tables(spark, raw_dir))


def source_freshness(
    spark: SparkSession,
    raw_dir: str,
    as_of: str = "2026-01-01 00:00:00",
    error_after_seconds: int = 86400,
) -> DataFrame:
    """Newest load time of the order and store sources and their age at ``as_of``."""
    orders = dq.source_freshness(
        read_raw(spark, raw_dir, "raw_orders"), "ordered_at", as_of, "raw_orders",
        error_after_seconds=error_after_seconds,
    )
    stores = dq.source_freshness(
        read_raw(spark, raw_dir, "raw_stores"), "opened_at", as_of, "raw_stores",
        error_after_seconds=error_after_seconds,
    )
    return orders.unionByName(stores)


def table_diff(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged orders from all raw rows against staged orders from current versions."""
    raw = read_raw(spark, raw_dir, "raw_orders")
    return dq.diff_tables(st.stage_orders(raw), st.stage_orders(current_orders(raw)))


#: Natural key of each raw table (raw_supplies: id and sku joined by '/').
NATURAL_KEYS = {
    "raw_stores": "id",
    "raw_products": "sku",
    "raw_customers": "id",
    "raw_orders": "id",
    "raw_items": "id",
    "raw_supplies": "concat(id, '/', sku)",
}


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-NULL natural keys of one table found on two or more rows.

    ``n_distinct_rows`` counts distinct full rows among them (NULL equal to NULL).
    """
    full = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.select(F.expr(key).alias("key_value"), full.alias("__row"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("__row").alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "n_rows", "n_distinct_rows")
    )


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every natural key that occurs on more than one row, across the six raw tables."""
    parts = [duplicate_keys(read_raw(spark, raw_dir, t), t, k) for t, k in NATURAL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tax_rate_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders whose charged tax differs from the store's rate times the subtotal.

    Expected tax is rounded to whole cents, halves away from zero.  The store
    table is a fixed-size dimension, broadcast once its size is proven.
    """
    orders = current_orders(read_raw(spark, raw_dir, "raw_orders")).where(F.col("subtotal").isNotNull())
    stores = (
        read_raw(spark, raw_dir, "raw_stores")
        .where(F.col("tax_rate").isNotNull())
        .select(F.col("id").alias("store_id"), "tax_rate")
    )
    side = F.broadcast(stores) if fits_rows(stores, BROADCAST_MAX_ROWS) else stores
    expected = F.round(F.col("subtotal").cast("decimal(20,0)") * F.col("tax_rate"), 0).cast("long")
    return (
        orders.join(side, "store_id")
        .select(
            F.col("id").alias("order_id"),
            "store_id",
            F.col("subtotal").alias("subtotal_cents"),
            F.col("tax_paid").alias("tax_paid_cents"),
            expected.alias("expected_tax_cents"),
        )
        .withColumn("diff_cents", F.col("tax_paid_cents") - F.col("expected_tax_cents"))
        .where(F.col("tax_paid_cents").isNull() | (F.col("diff_cents") != 0))
    )


def raw_table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, missing values, distinct values and range of every column of the six raw tables."""
    return profile(read_raw_tables(spark, raw_dir))


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders for which no item row exists at all."""
    orders = current_orders(read_raw(spark, raw_dir, "raw_orders"))
    items = read_raw(spark, raw_dir, "raw_items").where(F.col("order_id").isNotNull()).select("order_id")
    return orders.join(items, orders["id"] == items["order_id"], "left_anti").select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        F.col("ordered_at").cast("date").alias("order_date"),
        F.col("subtotal").alias("subtotal_cents"),
    )


# ---------------------------------------------------------------------------
# Quarantines: assess each raw row alone, keep the valid ones, set the rest
# aside with their reasons.  Valid plus quarantined rows equal the input.


def _reasons(*pairs) -> "F.Column":
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def assess_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Raw orders with ``reasons``: missing_id, total_mismatch, unknown_customer, in that order."""
    known = raw_customers.select(F.col("id").alias("__customer")).distinct().withColumn("__known", F.lit(True))
    # Stored, so that the join reads plain rows on both sides and a shared account's partition can be split.
    known = materialize(known, "known_customers")
    joined = left_join(raw_orders, known, "customer", "__customer", broadcast_max_rows=None)
    reasons = _reasons(
        ("missing_id", F.col("id").isNull()),
        ("total_mismatch", F.coalesce(F.col("order_total") - F.col("tax_paid") != F.col("subtotal"), F.lit(False))),
        ("unknown_customer", F.col("customer").isNotNull() & F.col("__known").isNull()),
    )
    return joined.select(*RAW_ORDER_COLUMNS, reasons.alias("reasons"))


def assess_items(raw_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Raw items with ``reasons``: missing_order_id, unknown_order, unknown_product."""
    orders = raw_orders.select(F.col("id").alias("__order")).distinct().withColumn("__order_known", F.lit(True))
    products = raw_products.select(F.col("sku").alias("__sku")).distinct().withColumn("__sku_known", F.lit(True))
    joined = left_join(raw_items, products, "sku", "__sku")
    joined = left_join(joined, orders, "order_id", "__order", broadcast_max_rows=None)
    reasons = _reasons(
        ("missing_order_id", F.col("order_id").isNull()),
        ("unknown_order", F.col("order_id").isNotNull() & F.col("__order_known").isNull()),
        ("unknown_product", F.col("__sku_known").isNull()),
    )
    return joined.select("id", "order_id", "sku", "loaded_at", reasons.alias("reasons"))


def _split(assessed: DataFrame, staged_fn, accepted_name: str, quarantine_name: str) -> DataFrame:
    assessed = materialize(assessed, "assessed")
    ok = assessed.where(F.size("reasons") == 0).drop("reasons")
    publish_table(staged_fn(ok), accepted_name)
    return publish_table(assessed.where(F.size("reasons") > 0), quarantine_name)


def raw_orders_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage valid raw orders; store failing rows with their reasons; return those."""
    assessed = assess_orders(read_raw(spark, raw_dir, "raw_orders"), read_raw(spark, raw_dir, "raw_customers"))
    return _split(assessed, st.stage_orders, "stg_orders_accepted", "raw_orders_quarantine")


def raw_items_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage valid raw items; store failing rows with their reasons; return those."""
    assessed = assess_items(
        read_raw(spark, raw_dir, "raw_items"),
        read_raw(spark, raw_dir, "raw_orders"),
        read_raw(spark, raw_dir, "raw_products"),
    )
    return _split(assessed, st.stage_order_items, "stg_order_items_accepted", "raw_items_quarantine")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

NULL_ORDER_ID_ITEMS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_order_items WHERE order_id IS NULL"
REPEATED_ORDER_IDS_SQL = (
    f"WITH {STAGED_CTES_SQL} SELECT order_id, count(*) AS n_records FROM stg_orders "
    "WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"
)
DANGLING_ORDER_ITEMS_SQL = (
    f"WITH {STAGED_CTES_SQL} SELECT i.* FROM stg_order_items i WHERE i.order_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)"
)
UNEXPECTED_PRODUCT_TYPES_SQL = (
    f"WITH {STAGED_CTES_SQL} SELECT product_type AS value, count(*) AS n_records FROM stg_products "
    "WHERE product_type NOT IN ('jaffle', 'beverage') GROUP BY product_type"
)
UNRECONCILED_ORDERS_SQL = (
    f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_orders WHERE NOT (order_total - tax_paid = subtotal)"
)


def _check_sql(ch: dq.Check, rename: dict[str, str]) -> str:
    head = f"SELECT '{ch.model}' AS model, '{ch.name}' AS \"check\", "
    ch = dq.Check(
        rename.get(ch.model, ch.model), ch.kind, ch.column, ch.expression,
        rename.get(ch.to, ch.to), ch.field, ch.values, ch.needs,
    )
    if ch.kind == "not_null":
        return head + f"count(*) FILTER (WHERE {ch.column} IS NULL) AS failures FROM {ch.model}"
    if ch.kind == "expression":
        return head + f"count(*) FILTER (WHERE NOT ({ch.expression})) AS failures FROM {ch.model}"
    if ch.kind == "unique":
        return head + (
            f"(SELECT count(*) FROM (SELECT {ch.column} FROM {ch.model} WHERE {ch.column} IS NOT NULL "
            f"GROUP BY {ch.column} HAVING count(*) > 1)) AS failures"
        )
    if ch.kind == "accepted_values":
        vals = ", ".join(f"'{v}'" for v in ch.values)
        return head + (
            f"(SELECT count(DISTINCT {ch.column}) FROM {ch.model} WHERE {ch.column} NOT IN ({vals})) AS failures"
        )
    if ch.kind == "relationships":
        return head + (
            f"(SELECT count(*) FROM {ch.model} c WHERE c.{ch.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ch.to} p WHERE p.{ch.field} = c.{ch.column})) AS failures"
        )
    raise ValueError(ch.kind)


CHECK_SUITE_SQL = (
    f"WITH {MART_CTES_SQL}, order_items AS (SELECT * FROM mart_order_items), "
    "orders_mart AS (SELECT * FROM mart_orders), customers AS (SELECT * FROM mart_customers), "
    "results AS ("
    + " UNION ALL ".join(_check_sql(c, {"orders": "orders_mart"}) for c in dq.DEFAULT_CHECKS)
    + ") SELECT model, \"check\", CAST(failures AS BIGINT) AS failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM results"
)

SOURCE_FRESHNESS_SQL = """
WITH f AS (
    SELECT 'raw_orders' AS source, max(ordered_at) AS max_loaded_at FROM raw_orders
    UNION ALL
    SELECT 'raw_stores', max(opened_at) FROM raw_stores
)
SELECT source, max_loaded_at,
       CAST(floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max_loaded_at) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max_loaded_at) / 1000000) > 86400
            THEN 'error' ELSE 'pass' END AS status
FROM f
"""

CURRENT_ORDERS_CTE_SQL = """
current_orders AS (
    SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS __rn FROM raw_orders
    ) WHERE __rn = 1
)"""

_STG_ORDER_SELECT = """
    SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
           subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
           CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS subtotal,
           CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS tax_paid,
           CAST(CAST(order_total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS order_total,
           CAST(ordered_at AS DATE) AS order_date"""

_STG_COLS = ", ".join(mt.STG_ORDER_COLUMNS)

STAGED_ORDERS_DIFF_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
actual AS ({_STG_ORDER_SELECT} FROM raw_orders),
expected AS ({_STG_ORDER_SELECT} FROM current_orders),
tagged AS (SELECT *, 1 AS d FROM actual UNION ALL SELECT *, -1 AS d FROM expected),
counted AS (SELECT {_STG_COLS}, sum(d) AS n FROM tagged GROUP BY ALL)
SELECT CASE WHEN n < 0 THEN 'missing' ELSE 'unexpected' END AS side, CAST(abs(n) AS BIGINT) AS n_rows,
       {_STG_COLS}
FROM counted WHERE n <> 0
"""


def _dup_sql(table: str, key: str, cols: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_rows, "
        f"count(DISTINCT ({cols})) AS n_distinct_rows FROM {table} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1"
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    [
        _dup_sql("raw_stores", "id", "id, name, opened_at, tax_rate"),
        _dup_sql("raw_products", "sku", "sku, name, type, price, description"),
        _dup_sql("raw_customers", "id", "id, name"),
        _dup_sql("raw_orders", "id", ", ".join(RAW_ORDER_COLUMNS)),
        _dup_sql("raw_items", "id", "id, order_id, sku, loaded_at"),
        _dup_sql("raw_supplies", "(id || '/' || sku)", "id, name, cost, perishable, sku"),
    ]
)

TAX_RATE_AUDIT_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
audited AS (
    SELECT o.id AS order_id, o.store_id, o.subtotal AS subtotal_cents, o.tax_paid AS tax_paid_cents,
           CAST(round(CAST(o.subtotal AS DECIMAL(20,0)) * s.tax_rate, 0) AS BIGINT) AS expected_tax_cents
    FROM current_orders o JOIN raw_stores s ON o.store_id = s.id
    WHERE s.tax_rate IS NOT NULL AND o.subtotal IS NOT NULL
)
SELECT *, tax_paid_cents - expected_tax_cents AS diff_cents FROM audited
WHERE tax_paid_cents IS NULL OR tax_paid_cents <> expected_tax_cents
"""

ORDERS_WITHOUT_ITEMS_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL}
SELECT id AS order_id, customer AS customer_id, CAST(ordered_at AS DATE) AS order_date, subtotal AS subtotal_cents
FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_items i WHERE i.order_id = o.id)
"""

QUARANTINED_ORDERS_SQL = """
SELECT * FROM (SELECT o.*, list_filter([
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN order_total - tax_paid <> subtotal THEN 'total_mismatch' END,
        CASE WHEN customer IS NOT NULL AND customer NOT IN (SELECT id FROM raw_customers WHERE id IS NOT NULL)
             THEN 'unknown_customer' END], lambda x: x IS NOT NULL) AS reasons
FROM raw_orders o) WHERE len(reasons) > 0
"""

QUARANTINED_ITEMS_SQL = """
SELECT * FROM (SELECT i.*, list_filter([
        CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
        CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders WHERE id IS NOT NULL)
             THEN 'unknown_order' END,
        CASE WHEN sku IS NULL OR sku NOT IN (SELECT sku FROM raw_products WHERE sku IS NOT NULL)
             THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
FROM raw_items i) WHERE len(reasons) > 0
"""


RAW_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, count(*) - count({f.name}) AS n_null, "
    f"count(DISTINCT {f.name}) AS n_distinct, CAST(min({f.name}) AS VARCHAR) AS min_value, CAST(max({f.name}) AS VARCHAR) AS max_value "
    f"FROM {table}"
    for table, schema in RAW_SCHEMAS.items()
    for f in schema.fields
)
