"""The order marts over a wholesale export, whose ids are integers and sometimes missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import to_day
from ordermart.operators.joins import left_join
from ordermart.operators.marts import number_customer_orders


def wholesale_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order with its items, customer and recency number.

    An order without items has NULL counts; one without a known customer has no name
    and type.  Missing ids match nothing, but number their orders as one group.
    """
    customer, orders, items, parts = (spark.read.parquet(f"{raw_dir}/{name}.parquet") for name in ("customer", "orders", "lineitem", "part"))
    orders = orders.select(F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer_id"), to_day("o_orderdate").alias("order_date"))

    listed = parts.select("p_partkey", F.lit(True).alias("listed"))
    counts = left_join(items.select("l_orderkey", "l_partkey"), listed, "l_partkey", "p_partkey").groupBy("l_orderkey").agg(
        F.count("*").alias("count_order_items"), F.count_if(F.col("listed").isNull()).alias("count_unlisted_items")
    )
    bought = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
    people = left_join(customer.select("c_custkey", F.col("c_name").alias("customer_name")), bought, "c_custkey", "customer_id", broadcast_max_rows=None)
    people = people.select("c_custkey", "customer_name", F.when(F.col("n") > 1, "returning").otherwise("new").alias("customer_type"))

    numbered = number_customer_orders(orders)
    joined = left_join(numbered, counts, "order_id", "l_orderkey", broadcast_max_rows=None)
    return left_join(joined, people, "customer_id", "c_custkey", size_bound=customer).select(
        "order_id",
        "customer_id",
        "order_date",
        "count_order_items",
        "count_unlisted_items",
        "customer_name",
        "customer_type",
        "customer_order_number",
    )


WHOLESALE_ORDERS_SQL = """
WITH items AS (
    SELECT l_orderkey, count(*) AS count_order_items, count(*) FILTER (WHERE p_partkey IS NULL) AS count_unlisted_items
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey
)
SELECT o_orderkey AS order_id, o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS order_date, count_order_items, count_unlisted_items,
       c_name AS customer_name, CASE WHEN c_custkey IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY o_custkey) > 1 THEN 'returning' ELSE 'new' END AS customer_type,
       row_number() OVER (PARTITION BY o_custkey ORDER BY CAST(o_orderdate AS DATE) DESC NULLS LAST, o_orderkey) AS customer_order_number
FROM orders LEFT JOIN items ON o_orderkey = l_orderkey LEFT JOIN customer ON o_custkey = c_custkey
"""
