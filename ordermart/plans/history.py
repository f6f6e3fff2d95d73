"""Stored tables of orders that change with every load: their history, their clean-up and a backfill.

Loads can come late and in any order.  ``unseen_loads`` finds them by the number of
rows of each load day, so a file that arrives weeks after its day is taken in as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import empty
from ordermart.functions import cents_to_dollars, month_start, to_day
from ordermart.operators.versions import current_orders, first_by_key, version_periods
from ordermart.sinks import StoredTable
from ordermart.sources import raw_schema, read_raw
from ordermart.workspace import source_tag, workspace

HISTORY_COLUMNS = [f.name for f in raw_schema("raw_orders").fields if f.name != "loaded_at"]


def unseen_loads(raw: DataFrame, seen: dict[str, int]) -> tuple[DataFrame | None, dict[str, int]]:
    """Rows of all load days with another number of rows than ``seen`` says, and the numbers now.

    The raw table is append-only, so an equal number means that nothing has come.
    Rows without a load time count as a day of their own.
    """
    day = F.coalesce(to_day("loaded_at").cast("string"), F.lit(""))
    counts = {row["day"]: row["n"] for row in raw.groupBy(day.alias("day")).agg(F.count("*").alias("n")).collect()}
    changed = sorted(d for d, n in counts.items() if seen.get(d) != n)
    if not changed or len(changed) == len(counts):
        return (raw if changed else None), counts
    rows = raw.where(day.isin(changed))
    if changed[0]:
        # Stated on the plain column too, so that the scan can skip files and row groups of earlier loads.
        rows = rows.where(F.col("loaded_at") >= F.lit(changed[0]).cast("timestamp_ntz"))
    return rows, counts


def merge_latest(table: StoredTable, load: DataFrame, label: str = "", progress: dict | None = None) -> None:
    """Merge raw rows into a stored table with one row for each id; the newest load of an id wins."""
    table.upsert(load, "id", label, progress, newest="loaded_at")


def record_changes(table: StoredTable, load: DataFrame, progress: dict | None = None) -> None:
    """Take raw order rows into a stored history: close the periods they end, and add their own.

    The history keeps versions that changed nothing too (not ``opened``): a late load
    can come to lie before one, which then does change something.
    """
    if table.versions:
        known = table.read().join(load.select(F.col("id").alias("__id")), F.col("id").eqNullSafe(F.col("__id")), "left_semi")
        load = load.unionByName(known.select(*load.columns))
    table.upsert(version_periods(load), "id", progress=progress)


def orders_change_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of every order with the period in which it was the valid one.

    Loads since the last run are taken into the stored history; others are not read again.
    """
    raw = read_raw(spark, raw_dir, "raw_orders")
    table = StoredTable(spark, workspace(spark, "history", source_tag(raw_dir), "orders"), keep=2)
    load, counts = unseen_loads(raw, table.progress)
    if load is not None:
        record_changes(table, load, counts)
    if not table.versions:
        return empty(spark, ORDER_HISTORY_SCHEMA)
    periods = table.read().where("opened")
    return periods.select(*HISTORY_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


ORDER_HISTORY_SCHEMA = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in raw_schema("raw_orders").fields if f.name != "loaded_at")
    + ", valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def stored_orders_cleanup(spark: SparkSession, raw_dir: str, keep: int = 2) -> DataFrame:
    """Merge orders month by month into a stored table, remove its old versions, and total those that stay."""
    raw = read_raw(spark, raw_dir, "raw_orders")
    table = StoredTable(spark, workspace(spark, "scratch", f"orders-{uuid.uuid4().hex}"))
    months = [row["month"] for row in raw.select(month_start("loaded_at").alias("month")).distinct().orderBy("month").collect()]
    for month in months:
        start = F.lit(month).cast("timestamp_ntz")
        inside = F.col("loaded_at").isNull() if month is None else (F.col("loaded_at") >= start) & (F.col("loaded_at") < F.add_months(start, 1))
        merge_latest(table, raw.where(inside), str(month))
    table.clean_up(keep)
    totals = [
        table.read(i).agg(
            F.lit(version["label"]).try_cast("date").alias("load_month"),
            F.count("*").alias("n_orders"),
            F.sum(cents_to_dollars("order_total")).cast("decimal(26,2)").alias("order_total"),
        )
        for i, version in enumerate(table.versions)
    ]
    if not totals:
        return empty(spark, "load_month date, n_orders bigint, order_total decimal(26,2)")
    return totals[0] if len(totals) == 1 else totals[0].unionByName(totals[1])


def store_day_totals(orders: DataFrame) -> DataFrame:
    """Number of orders and their total for each store and day; NULL is a store and a day."""
    return orders.groupBy("store_id", to_day("ordered_at").alias("order_date")).agg(
        F.count("*").alias("order_count"), F.sum(cents_to_dollars("order_total")).cast("decimal(26,2)").alias("order_total")
    )


def location_sales_backfill(spark: SparkSession, raw_dir: str, first: str = "2025-01-01", last: str = "2025-12-31") -> DataFrame:
    """Daily store sales as first delivered, with the days from ``first`` to ``last`` replaced by corrected figures."""
    raw = read_raw(spark, raw_dir, "raw_orders")
    table = StoredTable(spark, workspace(spark, "scratch", f"store-days-{uuid.uuid4().hex}"))
    table.replace(store_day_totals(first_by_key(raw, "id", "loaded_at")), "first deliveries")
    corrected = current_orders(raw).where(to_day("ordered_at").between(first, last))
    table.replace_days(store_day_totals(corrected), "order_date", first, last, "backfill")
    return table.read()


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

ORDER_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM raw_orders),
compared AS (
    SELECT *, row_number() OVER w = 1 OR (customer, ordered_at, store_id, subtotal, tax_paid, order_total) IS DISTINCT FROM
           (lag(customer) OVER w, lag(ordered_at) OVER w, lag(store_id) OVER w, lag(subtotal) OVER w, lag(tax_paid) OVER w, lag(order_total) OVER w) AS opened
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
),
periods AS (SELECT *, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to FROM compared WHERE opened)
SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, loaded_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
"""

KEPT_ORDER_VERSIONS_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month FROM raw_orders ORDER BY 1 DESC LIMIT 2),
ranked AS (
    SELECT load_month, order_total, row_number() OVER (PARTITION BY load_month, id ORDER BY loaded_at DESC) AS rn
    FROM months JOIN raw_orders ON date_trunc('month', loaded_at) <= load_month
)
SELECT load_month, count(*) AS n_orders, CAST(sum(CAST(order_total AS DECIMAL(24,0))) / 100 AS DECIMAL(26,2)) AS order_total
FROM ranked WHERE rn = 1 GROUP BY load_month
"""

BACKFILLED_STORE_DAYS_SQL = """
WITH ranked AS (
    SELECT *, CAST(ordered_at AS DATE) AS order_date, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS first_rank,
           row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS last_rank
    FROM raw_orders
),
counted AS (
    SELECT * FROM ranked WHERE first_rank = 1 AND (order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') IS NOT TRUE
    UNION ALL SELECT * FROM ranked WHERE last_rank = 1 AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT store_id, order_date, count(*) AS order_count, CAST(sum(CAST(order_total AS DECIMAL(24,0))) / 100 AS DECIMAL(26,2)) AS order_total
FROM counted GROUP BY store_id, order_date
"""
