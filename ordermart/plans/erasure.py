"""Erase customers from stored tables for data protection, and keep their orders as anonymous sales."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.joins import left_join
from ordermart.operators.versions import current_orders
from ordermart.plans.checks import CURRENT_ORDERS_CTE_SQL
from ordermart.sinks import StoredTable
from ordermart.sources import read_raw
from ordermart.workspace import workspace


def _person(customer: str) -> Column:
    """A customer id without regard to the case of A to Z."""
    return F.translate(customer, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rewrite(table: StoredTable, rows: DataFrame) -> None:
    """Make ``rows`` the whole table, and remove every file of its earlier versions."""
    table.replace(rows, "erasure")
    _, left = table.clean_up(keep=1)
    if left:
        raise RuntimeError(f"another run wrote {left} under {table.root}/data; the erasure is complete once these folders are removed")


def erase_customers(customers: StoredTable, orders: StoredTable, keep: DataFrame) -> None:
    """Erase all customers whose id is not in column ``customer`` of ``keep``.

    Their rows leave ``customers``; in ``orders`` their id becomes NULL and all else
    stays.  Ids are compared without regard to the case of A to Z.  Both tables are
    written anew and lose their earlier versions, which still hold the erased ids.

    A run that was interrupted can be run again, as can a complete one: what is to be
    kept does not depend on the two tables.  Files that an interrupted run of another
    process left behind are not removed but named in an error.
    """
    kept = keep.where(F.col("customer").isNotNull()).select(_person("customer").alias("__kept")).distinct().withColumn("__stays", F.lit(True))

    def marked(rows: DataFrame, column: str) -> DataFrame:
        return left_join(rows.withColumn("__person", _person(column)), kept, "__person", "__kept")

    anonymous = marked(orders.read(), "customer").withColumn("customer", F.when(F.col("__stays"), F.col("customer")))
    _rewrite(orders, anonymous.drop("__person", "__stays"))
    _rewrite(customers, marked(customers.read(), "id").where("__stays").drop("__person", "__stays"))


def customer_data_erasure(spark: SparkSession, raw_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Store customers and current orders, and erase who has not ordered since ``cutoff``; returns the orders.

    A superseded version of an order still shows that its customer was active.
    """
    raw = read_raw(spark, raw_dir, "raw_orders")
    folder = f"erasure-{uuid.uuid4().hex}"
    customers, orders = (StoredTable(spark, workspace(spark, "scratch", folder, name)) for name in ("customers", "orders"))
    customers.replace(read_raw(spark, raw_dir, "raw_customers"), "export")
    orders.replace(current_orders(raw), "export")
    erase_customers(customers, orders, raw.where(F.col("ordered_at") >= F.lit(cutoff).cast("timestamp_ntz")))
    return orders.read()


ANONYMOUS_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE_SQL},
active AS (
    SELECT DISTINCT translate(customer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS person
    FROM raw_orders WHERE ordered_at >= TIMESTAMP '2025-01-01 00:00:00'
)
SELECT id, CASE WHEN person IS NOT NULL THEN customer END AS customer, ordered_at, store_id, subtotal, tax_paid, order_total, loaded_at
FROM current_orders LEFT JOIN active ON translate(customer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = person
"""
