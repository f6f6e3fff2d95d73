"""Streams fed in several files and two runs end where a batch job over all rows ends."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart.plans import checks as ck
from ordermart.streaming import items as si
from ordermart.streaming import orders as so

from tests.compare import assert_same_bag

STATIC = ("raw_customers", "raw_stores", "raw_products", "raw_supplies")
CUTS = ("2024-07-01", "2025-01-01", "2025-07-01")


def _chunks(df):
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col("loaded_at") >= F.lit(lo).cast("timestamp_ntz"))
        if hi:
            cond = cond & (F.col("loaded_at") < F.lit(hi).cast("timestamp_ntz"))
        yield df.where(cond)


@pytest.fixture()
def feed(spark, sf_odd, tmp_path):
    """A raw folder whose order and item exports arrive as several files, in two deliveries."""
    root = str(tmp_path / "raw")
    for t in STATIC:
        spark.read.parquet(os.path.join(sf_odd, f"{t}.parquet")).write.parquet(os.path.join(root, f"{t}.parquet"))
    parts = {
        t: list(_chunks(spark.read.parquet(os.path.join(sf_odd, f"{t}.parquet"))))
        for t in ("raw_orders", "raw_items")
    }

    def deliver(which):
        for t, chunks in parts.items():
            for i in which:
                chunks[i].coalesce(1).write.mode("append").parquet(os.path.join(root, f"{t}.parquet"))

    deliver([0, 1])
    return root, lambda: deliver([2, 3])


@pytest.mark.parametrize(
    "job,sql",
    [
        (so.stream_orders_ingest, so.STREAMED_ORDERS_SQL),
        (so.stream_daily_revenue, so.STREAMED_DAILY_REVENUE_SQL),
        (so.stream_customer_spend, so.STREAMED_CUSTOMER_SPEND_SQL),
        (so.stream_orders_quarantine, ck.QUARANTINED_ORDERS_SQL),
        (si.stream_items_enrich, si.STREAMED_ITEMS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_survives_restart_and_matches_batch(spark, feed, sf_odd, job, sql):
    root, deliver_rest = feed
    partial = job(spark, root).count()
    deliver_rest()
    final = job(spark, root)
    assert final.count() >= partial
    assert_same_bag(final, sf_odd, sql)
    again = job(spark, root)
    assert_same_bag(again, sf_odd, sql)


#: Files of each delivery.  First the orders lag one delivery behind their items; then the newest files come first.
LAGGING = [[("raw_items", 0)], [("raw_orders", 0), ("raw_items", 1)], [("raw_orders", 1), ("raw_items", 2)],
           [("raw_orders", 2), ("raw_items", 3)], [("raw_orders", 3)]]
BACKWARDS = [[("raw_orders", 3), ("raw_items", 2)], [("raw_items", 3), ("raw_items", 0)], [("raw_orders", 1)],
             [("raw_orders", 2), ("raw_items", 1)], [("raw_orders", 0)]]


@pytest.mark.parametrize("schedule", [LAGGING, BACKWARDS], ids=["lagging", "backwards"])
def test_item_stream_does_not_depend_on_the_order_of_files(spark, sf_odd, tmp_path, schedule):
    root = str(tmp_path / "raw4")
    for t in STATIC:
        spark.read.parquet(os.path.join(sf_odd, f"{t}.parquet")).write.parquet(os.path.join(root, f"{t}.parquet"))
    parts = {
        t: list(_chunks(spark.read.parquet(os.path.join(sf_odd, f"{t}.parquet"))))
        for t in ("raw_orders", "raw_items")
    }
    for run in schedule:
        for t, i in run:
            parts[t][i].coalesce(1).write.mode("append").parquet(os.path.join(root, f"{t}.parquet"))
        si.stream_items_enrich(spark, root).count()
    assert_same_bag(si.stream_items_enrich(spark, root), sf_odd, si.STREAMED_ITEMS_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (so.stream_daily_revenue, so.STREAMED_DAILY_REVENUE_SQL),
        (so.stream_customer_spend, so.STREAMED_CUSTOMER_SPEND_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_order_stream_in_four_runs_matches_batch(spark, sf_odd, tmp_path, job, sql):
    root = str(tmp_path / "raw")
    for t in STATIC:
        spark.read.parquet(os.path.join(sf_odd, f"{t}.parquet")).write.parquet(os.path.join(root, f"{t}.parquet"))
    for chunk in _chunks(spark.read.parquet(os.path.join(sf_odd, "raw_orders.parquet"))):
        chunk.coalesce(1).write.mode("append").parquet(os.path.join(root, "raw_orders.parquet"))
        job(spark, root).count()
    assert_same_bag(job(spark, root), sf_odd, sql)
