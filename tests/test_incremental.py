"""Incremental merges: loads applied in two runs equal one run; reruns change nothing."""

import os

from pyspark.sql import functions as F

from ordermart.plans import incremental as inc

from tests.compare import bag, spark_rows

STATIC = ("raw_customers", "raw_stores", "raw_products", "raw_supplies")


def _stage(spark, src, dst, before=None):
    for t in STATIC + ("raw_orders", "raw_items"):
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if before is not None and t in ("raw_orders", "raw_items"):
            df = df.where(F.col("loaded_at") < F.lit(before).cast("timestamp_ntz"))
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{t}.parquet"))


def test_two_runs_equal_one_run(spark, sf_odd, tmp_path):
    staged = str(tmp_path / "raw")
    _stage(spark, sf_odd, staged, before="2025-02-15")
    first = inc.incremental_order_marts(spark, staged).count()
    orders_first = inc.orders_upsert_merge(spark, staged).count()
    _stage(spark, sf_odd, staged)
    spark.catalog.clearCache()
    mart = inc.incremental_order_marts(spark, staged)
    orders = inc.orders_upsert_merge(spark, staged)
    assert 0 < first < mart.count() and 0 < orders_first < orders.count()
    assert bag(spark_rows(mart)[1]) == bag(spark_rows(inc.incremental_order_marts(spark, sf_odd))[1])
    assert bag(spark_rows(orders)[1]) == bag(spark_rows(inc.orders_upsert_merge(spark, sf_odd))[1])
    assert mart.select("order_id").distinct().count() == mart.count()


def test_rerun_changes_nothing(spark, sf_small):
    a = bag(spark_rows(inc.orders_upsert_merge(spark, sf_small))[1])
    b = bag(spark_rows(inc.orders_upsert_merge(spark, sf_small))[1])
    assert a == b


def _write_feeds(spark, src, dst, orders, items):
    """Static tables from ``src``, and made-up order and item rows."""
    for t in STATIC:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).write.mode("overwrite").parquet(f"{dst}/{t}.parquet")
    order = "id string, customer string, ordered_at string, store_id string, subtotal long, tax_paid long, order_total long, loaded_at string"
    item = "id string, order_id string, sku string, loaded_at string"
    for name, rows, schema in (("raw_orders", orders, order), ("raw_items", items, item)):
        df = spark.createDataFrame(rows, schema)
        times = {c: F.col(c).cast("timestamp_ntz") for c in ("ordered_at", "loaded_at") if c in df.columns}
        df.withColumns(times).write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def test_rest_of_a_day_and_a_slower_feed_are_merged(spark, sf_small, tmp_path):
    # Made-up rows: a second order of the same day, then an item that lags its order by days.
    staged = str(tmp_path / "raw")
    one = ("o1", "c1", "2025-03-01 09:00", "s1", 100, 6, 106, "2025-03-01 10:00")
    two = ("o2", "c1", "2025-03-01 15:00", "s1", 200, 12, 212, "2025-03-01 16:00")
    later = ("o3", "c2", "2025-03-09 09:00", "s1", 300, 18, 318, "2025-03-09 10:00")
    item = ("i1", "o1", "DRK-0003", "2025-03-01 10:00")
    _write_feeds(spark, sf_small, staged, [one], [item])
    assert inc.orders_upsert_merge(spark, staged).count() == 1
    assert inc.incremental_order_marts(spark, staged).count() == 1

    _write_feeds(spark, sf_small, staged, [one, two, later], [item])
    assert {r.id for r in inc.orders_upsert_merge(spark, staged).collect()} == {"o1", "o2", "o3"}
    assert inc.incremental_order_marts(spark, staged).count() == 3

    _write_feeds(spark, sf_small, staged, [one, two, later], [item, ("i2", "o1", "DRK-0003", "2025-03-04 10:00")])
    counts = {r.order_id: r.count_order_items for r in inc.incremental_order_marts(spark, staged).collect()}
    assert counts["o1"] == 2


def test_files_for_earlier_days_and_a_new_price_are_merged(spark, sf_small, tmp_path):
    # Made-up rows: files arrive out of load order, and a product gets another price afterwards.
    staged = str(tmp_path / "raw")
    late = ("o1", "c1", "2025-03-01 09:00", "s1", 100, 6, 106, "2025-03-01 10:00")
    first = ("o2", "c1", "2025-03-08 15:00", "s1", 200, 12, 212, "2025-03-08 16:00")
    old = ("o2", "c1", "2025-03-01 15:00", "s1", 200, 12, 999, "2025-03-02 16:00")
    items = [("i1", "o1", "DRK-0003", "2025-03-01 10:00"), ("i2", "o2", "DRK-0003", "2025-03-08 10:00")]
    _write_feeds(spark, sf_small, staged, [first], items[1:])
    assert inc.orders_upsert_merge(spark, staged).count() == inc.incremental_order_marts(spark, staged).count() == 1

    _write_feeds(spark, sf_small, staged, [first, late, old], items)
    assert {(r.id, r.order_total) for r in inc.orders_upsert_merge(spark, staged).collect()} == {("o1", 106), ("o2", 212)}
    mart = {r.order_id: r for r in inc.incremental_order_marts(spark, staged).collect()}
    assert [mart[o].customer_order_number for o in ("o2", "o1")] == [1, 2] and mart["o1"].count_order_items == 1

    products = spark.read.parquet(f"{sf_small}/raw_products.parquet").withColumn("price", F.col("price") + 100)
    products.write.mode("overwrite").parquet(f"{staged}/raw_products.parquet")
    spark.catalog.clearCache()
    dearer = {r.order_id: r for r in inc.incremental_order_marts(spark, staged).collect()}
    assert {o: dearer[o].order_items_subtotal - mart[o].order_items_subtotal for o in mart} == {"o1": 1, "o2": 1}
