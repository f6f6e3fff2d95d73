"""Skew paths give the same answers as the plain plans."""

import re

import pytest
from pyspark.sql import functions as F

from ordermart.operators import marts as ops
from ordermart.operators.joins import left_join
from ordermart.operators.profile import profile
from ordermart.plans import marts as mt

from tests.compare import assert_same_bag, bag, spark_rows


def test_hot_customer_numbering_matches_sql(spark, sf_odd):
    s = mt.mart_inputs(spark, sf_odd)
    out = ops.orders(s["stg_orders"], s["order_items"], hot_rows=20)
    assert_same_bag(out, sf_odd, mt.ORDER_ECONOMICS_SQL)


def test_null_order_keys_are_spread_but_never_match(spark):
    items = spark.createDataFrame(
        [(f"i{i}", None if i % 3 == 0 else f"o{i % 5}") for i in range(60)], "order_item_id string, order_id string"
    )
    orders = spark.createDataFrame([("o1", 1), ("o2", 2)], "order_id string, n int")
    from ordermart.operators.joins import left_join

    joined = left_join(items, orders, "order_id", broadcast_max_rows=None)
    assert joined.count() == 60
    assert joined.where(F.col("order_id").isNull() & F.col("n").isNotNull()).count() == 0
    assert joined.where(F.col("n").isNotNull()).count() == sum(1 for i in range(60) if i % 3 and i % 5 in (1, 2))


@pytest.mark.parametrize("job", [mt.daily_product_rollup, mt.daily_top_products, mt.order_item_summary])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf_small, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = bag(spark_rows(job(spark, sf_small))[1])
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = bag(spark_rows(job(spark, sf_small))[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


def test_leaderboard_is_sorted_by_day_then_rank(spark, sf_small):
    rows = mt.mart_daily_sales(spark, sf_small).collect()
    keys = [(r.order_date is None, r.order_date, r.daily_rank) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))


def test_left_join_shuffles_a_text_key_once(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3), ("\u0000null:7", 4)], "ref string, n long")
    right = spark.createDataFrame([("a", 10), ("\u0000null:7", 40), (None, 50)], "code string, found long")
    joined = left_join(left, right, "ref", "code", broadcast_max_rows=None)
    assert joined.columns == ["ref", "n", "found"]
    assert {tuple(r) for r in joined.collect()} == {("a", 1, 10), (None, 2, None), ("b", 3, None), ("\u0000null:7", 4, 40)}
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    (spread,) = [line for line in plan.splitlines() if "AS __left_key" in line]
    assert not re.search(r"[\[ ]ref#\d+[,\]]", spread)


def test_a_profile_counts_each_column_on_its_own(spark):
    table = spark.createDataFrame([("a", 1), ("a", 2), (None, 2), ("B", 3)], "name string, n long")
    found = profile({"t": table})
    assert {(r.column_name, r.n_rows, r.n_null, r.n_distinct, r.min_value, r.max_value) for r in found.collect()} == {
        ("name", 4, 1, 2, "B", "a"), ("n", 4, 0, 3, "1", "3"),
    }
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if re.search(r"Aggregate \[[^\]]*value#", line)]
    assert len(grouped) == 2 and not any("column_name#" in line for line in grouped)
