"""Net sales of items, the daily revenue bridge, erased customers and wholesale orders."""

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermart.operators import reconcile as ops
from ordermart.plans import erasure, reconcile, wholesale
from ordermart.sinks import StoredTable
from ordermart.sources import raw_schema

from tests.compare import assert_same_bag

JOBS = [
    (reconcile.item_net_sales, reconcile.ITEM_NET_SALES_SQL),
    (reconcile.daily_revenue_bridge, reconcile.REVENUE_BRIDGE_SQL),
    (erasure.customer_data_erasure, erasure.ANONYMOUS_ORDERS_SQL),
    (wholesale.wholesale_orders, wholesale.WHOLESALE_ORDERS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_jobs_match_sql(spark, sf_odd, job, sql):
    assert_same_bag(job(spark, sf_odd), sf_odd, sql)


DAY = dt.datetime(2025, 3, 1, 12)


def raw(spark, table, *rows):
    return spark.createDataFrame(rows, raw_schema(table))


def order(key, customer, subtotal, tax, day=DAY, loaded=DAY):
    return (key, customer, day, "s", subtotal, tax, None, loaded)


def test_parts_add_up_and_left_over_cents_go_to_the_largest_fractions(spark):
    # Made up: thirds of a dollar, a refund, free items, no amount, and amounts whose products pass 64 bits.
    big = 10**15
    orders = raw(spark, "raw_orders", order("a", "c", 100, 2), order("b", "c", -5, None), order("c", "c", 3, 0), order("d", "c", big, 1))
    products = raw(spark, "raw_products", ("x", "", "", 300, ""), ("x", "", "", -1, ""), ("y", "", "", 100, ""), ("big", "", "", big, ""))
    items = [("a3", "a", "x"), ("a1", "a", "x"), ("a2", "a", "x"), ("b1", "b", "x"), ("b2", "b", "y"), ("c1", "c", "free"), ("c2", "c", None)]
    items += [("d1", "d", "big"), ("d2", "d", "big"), ("e1", None, "x"), ("e2", "gone", "x")]
    found = ops.item_net_sales(raw(spark, "raw_items", *[(*item, DAY) for item in items]), orders, products)
    cents = {r.order_item_id: tuple(None if v is None else int(v * 100) for v in (r.net_sales, r.tax_paid)) for r in found.collect()}
    assert cents == {
        "a1": (34, 1), "a2": (33, 1), "a3": (33, 0),
        # -3.75 and -1.25 are rounded down to -4 and -2; the cent left over goes to the fraction of 0.75.
        "b1": (-4, None), "b2": (-1, None),
        "c1": (2, 0), "c2": (1, 0),
        "d1": (big // 2, 1), "d2": (big // 2, 0),
    }


def test_every_step_of_the_bridge(spark, tmp_path):
    # Made up: a matched order, one without items, one without a day, an item of no order, and a repeated product row.
    tables = {
        "raw_customers": [],
        "raw_stores": [],
        "raw_orders": [order("a", "c", 250, 0), order("b", "c", 40, 0), order("n", "c", None, 0, day=None)],
        "raw_items": [("i1", "a", "x", DAY), ("i2", "a", "y", DAY), ("i3", "gone", "y", DAY), ("i4", "n", "y", DAY)],
        "raw_products": [("x", "X", "", 100, ""), ("x", "X", "", 120, ""), ("y", "Y", "", 200, "")],
        "raw_supplies": [],
    }
    for table, rows in tables.items():
        raw(spark, table, *rows).write.parquet(f"{tmp_path}/{table}.parquet")
    found = {tuple(r) for r in reconcile.daily_revenue_bridge(spark, str(tmp_path)).collect()}
    assert found == {
        (DAY.date(), D("4.20"), D("1.20"), D("0.00"), D("0.40"), D("-0.50"), D("2.90")),
        (None, D("4.00"), D("0.00"), D("2.00"), D("0.00"), D("-2.00"), D("0.00")),
    }


def stored_text(table):
    """Everything that the data files of a stored table hold, as text."""
    return " ".join(str(pq.ParquetFile(file).read().to_pylist()) for file in Path(table.root).glob("data/*/*.parquet"))


def test_no_stored_file_keeps_an_erased_customer(spark, tmp_path):
    customers, orders = StoredTable(spark, f"{tmp_path}/customers"), StoredTable(spark, f"{tmp_path}/orders")
    customers.replace(raw(spark, "raw_customers", ("stays-1", "Kim"), ("gone-1", "Lou"), (None, "Nobody")))
    orders.replace(raw(spark, "raw_orders", order("a", "STAYS-1", 1, 0), order("b", "gone-1", 2, 0), order("c", None, 3, 0)))
    orders.upsert(raw(spark, "raw_orders", order("b", "Gone-1", 5, 0)), "id")
    keep = raw(spark, "raw_orders", order("x", "Stays-1", 1, 0), order("y", None, 1, 0))
    for _ in range(2):
        erasure.erase_customers(customers, orders, keep)
        assert {(r.id, r.customer, r.subtotal) for r in orders.read().collect()} == {("a", "STAYS-1", 1), ("b", None, 5), ("c", None, 3)}
        assert [tuple(r) for r in customers.read().collect()] == [("stays-1", "Kim")]
        text = stored_text(customers) + stored_text(orders)
        assert "Kim" in text and "STAYS-1" in text and "gone" not in text.lower() and "Lou" not in text and "Nobody" not in text


def test_files_of_another_run_are_named_not_removed(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/customers")
    rows = raw(spark, "raw_customers", ("gone-1", "Lou"))
    # As left behind by a run that was interrupted.
    rows.write.parquet(f"{tmp_path}/customers/data/interrupted")
    table.replace(rows)
    orders = StoredTable(spark, f"{tmp_path}/orders")
    orders.replace(raw(spark, "raw_orders", order("a", "gone-1", 1, 0)))
    with pytest.raises(RuntimeError, match="interrupted"):
        erasure.erase_customers(table, orders, raw(spark, "raw_orders"))
    assert table.read().count() == 0 and orders.read().where(F.col("customer").isNotNull()).count() == 0
