"""Builds: refresh models from the raw exports in dependency order.

Each model is published (staging models as views, marts as tables), then its
checks run before anything downstream of it is built.  A failed check skips
every model downstream.  Marts are stored atomically, so a failed or stopped
build leaves the previously published tables whole, and each mart reads the
stored tables of its inputs, as a warehouse build does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import literal_rows
from ordermart.operators import marts as mt
from ordermart.operators import quality as dq
from ordermart.operators import staging as st
from ordermart.operators.cleaning import clean_tables, screen_items, screen_orders
from ordermart.plans.marts import MART_CTES_SQL
from ordermart.sinks import clean_workspace, publish_table, publish_view
from ordermart.sinks.publish import MART_SCHEMA
from ordermart.sources import read_raw_tables
from ordermart.streaming.orders import stream_orders_ingest
from ordermart.workspace import materialize, written_folders


@dataclass(frozen=True)
class Model:
    name: str
    materialization: str
    deps: tuple
    make: Callable[[dict], DataFrame]


def _raw(table, stage):
    return lambda t: stage(t[table])


#: The thirteen models in dependency order.
MODELS: tuple[Model, ...] = (
    Model("stg_customers", "view", (), _raw("raw_customers", st.stage_customers)),
    Model("stg_locations", "view", (), _raw("raw_stores", st.stage_locations)),
    Model("stg_order_items", "view", (), _raw("raw_items", st.stage_order_items)),
    Model("stg_orders", "view", (), _raw("raw_orders", st.stage_orders)),
    Model("stg_products", "view", (), _raw("raw_products", st.stage_products)),
    Model("stg_supplies", "view", (), _raw("raw_supplies", st.stage_supplies)),
    Model(
        "order_items",
        "table",
        ("stg_order_items", "stg_orders", "stg_products", "stg_supplies"),
        lambda t: mt.order_items(t["stg_order_items"], t["stg_orders"], t["stg_products"], t["stg_supplies"]),
    ),
    Model("orders", "table", ("stg_orders", "order_items"), lambda t: mt.orders(t["stg_orders"], t["order_items"])),
    Model("customers", "table", ("stg_customers", "orders"), lambda t: mt.customers(t["stg_customers"], t["orders"])),
    Model("daily_sales", "table", ("order_items",), lambda t: mt.daily_sales(t["order_items"])),
    Model("locations", "table", ("stg_locations",), lambda t: mt.locations(t["stg_locations"])),
    Model("products", "table", ("stg_products",), lambda t: mt.products(t["stg_products"])),
    Model("supplies", "table", ("stg_supplies",), lambda t: mt.supplies(t["stg_supplies"])),
)

RESULT_SCHEMA = "model string, materialization string, status string, rows_written bigint, checks_failed bigint"


def upstream(model: str, models=MODELS) -> list[str]:
    """``model`` and every model it depends on, in dependency order."""
    by_name = {m.name: m for m in models}
    wanted: set[str] = set()
    stack = [model]
    while stack:
        name = stack.pop()
        if name in wanted:
            continue
        wanted.add(name)
        stack.extend(by_name[name].deps)
    return [m.name for m in models if m.name in wanted]


def _failed_count(checks: list[dq.Check], tables: dict[str, DataFrame]) -> int:
    if not checks:
        return 0
    res = dq.run_checks(tables, checks)
    return res.agg(F.count_if(F.col("failures") > 0)).collect()[0][0]


def build(
    spark: SparkSession,
    raw_dir: str,
    select: list[str] | None = None,
    checks=dq.DEFAULT_CHECKS,
    database: str = MART_SCHEMA,
    models=MODELS,
    raw_tables: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Build the selected models (all by default); one result row per model.

    ``raw_tables`` takes the place of the exports in ``raw_dir``.

    ``status`` is success, fail (built, a check failed) or skipped;
    ``rows_written`` and ``checks_failed`` are NULL when skipped.  A check
    that needs a model built later (items against orders) is run once that
    model exists; it counts for its own model but skips nothing.  Checks that
    need an unselected model are not run.
    """
    selected = [m for m in models if select is None or m.name in select]
    names = {m.name for m in selected}
    tables = dict(raw_tables or read_raw_tables(spark, raw_dir))
    checks = [c for c in checks if c.model in names and all(n in names for n in c.needs)]
    blocked: set[str] = set()
    result: dict[str, list] = {}
    deferred: dict[str, list[dq.Check]] = {}

    for m in selected:
        if any(d in blocked for d in m.deps):
            blocked.add(m.name)
            result[m.name] = [m.name, m.materialization, "skipped", None, None]
            continue
        df = m.make(tables)
        published = publish_view(df, m.name) if m.materialization == "view" else publish_table(df, m.name, database)
        tables[m.name] = published
        rows = published.count()

        now = [c for c in checks if c.model == m.name and all(n in tables for n in c.needs)]
        later = [c for c in checks if c.model == m.name and c not in now]
        for c in later:
            for n in c.needs:
                deferred.setdefault(n, []).append(c)
        failed = _failed_count(now, tables)
        if failed:
            blocked.add(m.name)
        result[m.name] = [m.name, m.materialization, "fail" if failed else "success", rows, failed]

        for c in deferred.pop(m.name, []):
            if all(n in tables for n in c.needs):
                f = _failed_count([c], tables)
                owner = result[c.model]
                owner[4] += f
                if f:
                    owner[2] = "fail"

    return literal_rows(spark, RESULT_SCHEMA, [tuple(result[m.name]) for m in selected])


def build_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh all thirteen models in dependency order, checking each before its dependents."""
    return build(spark, raw_dir)


def build_model_with_upstream(spark: SparkSession, raw_dir: str, model: str = "customers") -> DataFrame:
    """Build ``model`` and every model it depends on, and nothing else."""
    return build(spark, raw_dir, select=upstream(model))


def clean_and_build_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw exports, set bad orders and their items aside, and build all models from the rest.

    The rows set aside are stored with their reasons as the tables
    ``set_aside_orders`` and ``set_aside_items``, before the build begins.
    """
    tables = clean_tables(read_raw_tables(spark, raw_dir))
    tables["raw_items"] = materialize(tables["raw_items"], "clean_items")
    orders = materialize(screen_orders(tables), "screened_orders")
    tables["raw_orders"] = orders.where(F.size("reasons") == 0).drop("reasons")
    items = materialize(screen_items(tables["raw_items"], tables["raw_orders"]), "screened_items")
    tables["raw_items"] = items.where(F.size("reasons") == 0).drop("reasons")
    publish_table(orders.where(F.size("reasons") > 0), "set_aside_orders")
    publish_table(items.where(F.size("reasons") > 0), "set_aside_items")
    return build(spark, raw_dir, raw_tables=tables)


def refresh_and_clean(spark: SparkSession, raw_dir: str) -> list[str]:
    """Store the seven marts and the streamed orders anew, then remove what that leaves behind.

    Marts are stored whatever their checks say.  The stream takes in only rows it
    has not read.  Returns the folders removed.
    """
    since = len(written_folders())
    tables = dict(read_raw_tables(spark, raw_dir))
    for m in MODELS:
        # Each mart reads the stored tables of its inputs, so the items are enriched once.
        made = m.make(tables)
        tables[m.name] = publish_table(made, m.name) if m.materialization == "table" else made
    publish_table(stream_orders_ingest(spark, raw_dir), "streamed_orders")
    return clean_workspace(spark, since=since)


def stored_row_counts(spark: SparkSession, database: str = MART_SCHEMA) -> DataFrame:
    """Rows of each mart and of the streamed orders, read by name."""
    names = [m.name for m in MODELS if m.materialization == "table"] + ["streamed_orders"]
    counts = [spark.table(f"{database}.{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows")) for name in names]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------------------
# Rows of every model after cleaning, in plain SQL over the raw tables.

_CLEANED_SQL = """
clean_customers AS (SELECT id, max(name) AS name FROM raw_customers GROUP BY id),
clean_products AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY price NULLS LAST) AS rn FROM raw_products) WHERE rn = 1),
clean_supplies AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY id, sku ORDER BY cost DESC NULLS LAST) AS rn FROM raw_supplies) WHERE rn = 1),
latest_orders AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_orders) WHERE rn = 1),
distinct_items AS (SELECT DISTINCT * FROM raw_items),
priced AS (SELECT order_id, sum(price) AS cents FROM distinct_items JOIN clean_products USING (sku) WHERE price IS NOT NULL GROUP BY order_id),
accepted_orders AS (
    SELECT * FROM latest_orders o WHERE order_total - tax_paid = subtotal
    AND (customer IS NULL OR customer IN (SELECT id FROM clean_customers))
    AND NOT EXISTS (SELECT 1 FROM priced p WHERE p.order_id = o.id AND p.cents <> o.subtotal)
),
accepted_items AS (SELECT * FROM distinct_items WHERE order_id IN (SELECT id FROM accepted_orders))
"""

_MODEL_TABLES_SQL = {
    "stg_customers": "stg_customers", "stg_locations": "stg_locations", "stg_order_items": "stg_order_items", "stg_orders": "stg_orders",
    "stg_products": "stg_products", "stg_supplies": "stg_supplies", "order_items": "mart_order_items", "orders": "mart_orders",
    "customers": "mart_customers", "daily_sales": "mart_daily_sales", "locations": "stg_locations", "products": "stg_products",
    "supplies": "stg_supplies",
}

CLEAN_BUILD_SQL = (
    f"WITH {_CLEANED_SQL}, "
    + MART_CTES_SQL.replace("FROM raw_orders", "FROM accepted_orders").replace("FROM raw_items", "FROM accepted_items")
    .replace("FROM raw_customers", "FROM clean_customers").replace("FROM raw_products", "FROM clean_products")
    .replace("FROM raw_supplies", "FROM clean_supplies")
    + " "
    + " UNION ALL ".join(
        f"SELECT '{m.name}' AS model, '{m.materialization}' AS materialization, 'success' AS status, "
        f"(SELECT count(*) FROM {_MODEL_TABLES_SQL[m.name]}) AS rows_written, 0 AS checks_failed"
        for m in MODELS
    )
)
