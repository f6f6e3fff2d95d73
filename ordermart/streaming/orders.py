"""Streaming jobs over the raw order feed.

Every job keeps the current version of each order (the row with the latest
``loaded_at``) in a stored table.  A micro-batch writes only the orders it carries.
Each change of version becomes two delta rows, the old version with sign -1 and the
new one with sign +1 (an unchanged order cancels out), and results are kept from those:

* daily figures add the signed counts and sums per day, keeping counts of
  non-NULL amounts so that an all-NULL sum stays NULL;
* customer figures keep one row per customer and day (so even a shared
  account holds at most one row per calendar day), from which order count,
  first and last day and spend are recomputed for the touched customers.

Corrections and late rows thus update exactly the day or customer they belong to.
Every table records the micro-batch it holds.  If a run fails between two tables, the
replayed batch finds the first one done and takes the deltas from its last two versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import empty
from ordermart.functions import cents_to_dollars, to_day
from ordermart.operators import staging as st
from ordermart.plans.checks import assess_orders
from ordermart.plans.history import merge_latest
from ordermart.sinks import StoredTable
from ordermart.sources import raw_schema, read_raw
from ordermart.streaming.common import StreamStore, raw_stream, run_available

ORDERS = raw_schema("raw_orders")


def _tables(store: StreamStore, *names: str) -> list[StoredTable]:
    return [StoredTable(store.spark, f"{store.root}/{name}", keep=2) for name in names]


def _holds(table: StoredTable, batch_id: int) -> bool:
    return table.progress.get("batch", -1) >= batch_id


def apply_versions(orders: StoredTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch into the current versions.

    Returns the signed deltas: ``__sign`` -1 for a replaced version, +1 for its replacement.
    """
    if not _holds(orders, batch_id):
        merge_latest(orders, batch.select(*ORDERS.fieldNames()), progress={"batch": batch_id})
    ids = batch.select(F.col("id").alias("__id"))
    signs = {-1: -2, 1: -1} if len(orders.versions) > 1 else {1: -1}
    parts = [
        orders.read(version).join(ids, F.col("id").eqNullSafe(F.col("__id")), "left_semi").withColumn("__sign", F.lit(sign))
        for sign, version in signs.items()
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _run(store: StreamStore, raw_dir: str, handle, tables: list[StoredTable]) -> None:
    """Process all new rows, then remove what this run has stored in between."""
    run_available(raw_stream(store.spark, raw_dir, "raw_orders"), store, handle, store.job)
    for table in tables:
        table.clean_up(keep=2)


def _merged(table: StoredTable, change: DataFrame, keys: list[str]) -> DataFrame:
    """``change`` added to the stored figures of the same keys."""
    if table.versions:
        touched = change.select(*[F.col(c).alias(f"__{c}") for c in keys])
        change = change.unionByName(table.read().join(touched, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys], "left_semi"))
    return change.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in change.schema.fields if f.name not in keys])


def stream_orders_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upsert the order stream into a staged table holding each order's current version."""
    store = StreamStore(spark, raw_dir, "orders_ingest")
    (orders,) = _tables(store, "current_orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _holds(orders, batch_id):
            merge_latest(orders, batch, progress={"batch": batch_id})

    _run(store, raw_dir, handle, [orders])
    current = orders.read() if orders.versions else empty(spark, ORDERS)
    # Staged beside its load time, row by row.
    staged = st.stage_orders(current.withColumn("id", F.struct("id", "loaded_at")))
    return staged.withColumn("loaded_at", F.col("order_id.loaded_at")).withColumn("order_id", F.col("order_id.id"))


_AMOUNTS = ("subtotal", "tax_paid", "order_total")

DAILY_STATE = "order_date date, order_count bigint, " + ", ".join(
    f"{a} decimal(38,2), {a}_n bigint" for a in _AMOUNTS
)


def _signed(amount: str):
    sign = F.col("__sign")
    return [
        F.sum(cents_to_dollars(amount) * sign).cast("decimal(38,2)").alias(amount),
        F.sum(F.col(amount).isNotNull().cast("long") * sign).alias(f"{amount}_n"),
    ]


def _present(amount: str):
    return F.when(F.col(f"{amount}_n") > 0, F.col(amount)).cast("decimal(26,2)").alias(amount)


def stream_daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Maintain daily order counts and revenue; late rows and corrections update their day."""
    store = StreamStore(spark, raw_dir, "daily_revenue")
    orders, daily = _tables(store, "current_orders", "daily")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _holds(daily, batch_id):
            return
        change = apply_versions(orders, batch, batch_id).groupBy(to_day("ordered_at").alias("order_date"))
        change = change.agg(F.sum("__sign").alias("order_count"), *[c for a in _AMOUNTS for c in _signed(a)])
        daily.upsert(_merged(daily, change, ["order_date"]), "order_date", progress={"batch": batch_id})

    _run(store, raw_dir, handle, [orders, daily])
    days = daily.read() if daily.versions else empty(spark, DAILY_STATE)
    return days.where("order_count != 0").select("order_date", "order_count", *[_present(a) for a in _AMOUNTS])


SPEND_SCHEMA = (
    "customer_id string, order_count bigint, first_order_date date, last_order_date date, "
    "lifetime_spend decimal(26,2)"
)


def customer_spend(days: DataFrame) -> DataFrame:
    """Order count, first and last day and spend of each customer from its days."""
    return days.groupBy(F.col("customer").alias("customer_id")).agg(
        F.sum("n").alias("order_count"),
        F.min(F.when(F.col("n") != 0, F.col("day"))).alias("first_order_date"),
        F.max(F.when(F.col("n") != 0, F.col("day"))).alias("last_order_date"),
        F.when(F.sum("order_total_n") > 0, F.sum("order_total")).cast("decimal(26,2)").alias("lifetime_spend"),
    )


def stream_customer_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep each customer's order count and spend current from the order stream."""
    store = StreamStore(spark, raw_dir, "customer_spend")
    orders, days, spend = _tables(store, "current_orders", "customer_days", "spend")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _holds(spend, batch_id):
            return
        deltas = apply_versions(orders, batch, batch_id).where(F.col("customer").isNotNull())
        if not _holds(days, batch_id):
            change = deltas.groupBy("customer", to_day("ordered_at").alias("day")).agg(F.sum("__sign").alias("n"), *_signed("order_total"))
            days.upsert(_merged(days, change, ["customer", "day"]), ["customer", "day"], progress={"batch": batch_id})
        touched = days.read().join(deltas.select("customer"), "customer", "left_semi")
        spend.upsert(customer_spend(touched), "customer_id", progress={"batch": batch_id})

    _run(store, raw_dir, handle, [orders, days, spend])
    return spend.read().where("order_count != 0") if spend.versions else empty(spark, SPEND_SCHEMA)


QUARANTINE_SCHEMA = (
    "id string, customer string, ordered_at timestamp_ntz, store_id string, subtotal bigint, tax_paid bigint, "
    "order_total bigint, loaded_at timestamp_ntz, reasons array<string>"
)


def stream_orders_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Assess the order stream row by row; pass good rows on, divert failing rows with reasons.

    Each micro-batch writes its passing and failing rows into fresh folders
    and names them in its commit record; a replay writes new folders that
    are never read, so both outputs receive every row exactly once.
    """
    store = StreamStore(spark, raw_dir, "orders_quarantine")
    customers = read_raw(spark, raw_dir, "raw_customers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        done, _ = store.last()
        if batch_id <= done:
            return
        assessed = assess_orders(batch, customers).persist()
        good = st.stage_orders(assessed.where(F.size("reasons") == 0).drop("reasons"))
        outputs = {
            "accepted": store.write_output(good, "accepted", batch_id),
            "quarantine": store.write_output(assessed.where(F.size("reasons") > 0), "quarantine", batch_id),
        }
        store.commit(batch_id, {}, outputs)
        assessed.unpersist()

    run_available(raw_stream(spark, raw_dir, "raw_orders"), store, handle, store.job)
    return store.read_output("quarantine", QUARANTINE_SCHEMA)
# ---------------------------------------------------------------------------
# The end state of each stream in plain SQL over the raw tables.

_CURRENT = (
    "current_orders AS (SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, loaded_at "
    "FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_orders) WHERE rn = 1)"
)


def _d(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2))"


STREAMED_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
       subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
       {_d('subtotal')} AS subtotal, {_d('tax_paid')} AS tax_paid, {_d('order_total')} AS order_total,
       CAST(ordered_at AS DATE) AS order_date, loaded_at
FROM current_orders
"""

STREAMED_DAILY_REVENUE_SQL = f"""
WITH {_CURRENT}
SELECT CAST(ordered_at AS DATE) AS order_date, count(*) AS order_count,
       CAST(sum({_d('subtotal')}) AS DECIMAL(26,2)) AS subtotal,
       CAST(sum({_d('tax_paid')}) AS DECIMAL(26,2)) AS tax_paid,
       CAST(sum({_d('order_total')}) AS DECIMAL(26,2)) AS order_total
FROM current_orders GROUP BY ALL
"""

STREAMED_CUSTOMER_SPEND_SQL = f"""
WITH {_CURRENT}
SELECT customer AS customer_id, count(*) AS order_count,
       min(CAST(ordered_at AS DATE)) AS first_order_date, max(CAST(ordered_at AS DATE)) AS last_order_date,
       CAST(sum({_d('order_total')}) AS DECIMAL(26,2)) AS lifetime_spend
FROM current_orders WHERE customer IS NOT NULL GROUP BY customer
"""
