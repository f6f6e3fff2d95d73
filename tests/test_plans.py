"""Plan shape: built-in operators only, no Cartesian product, pruned scans."""

import pytest

from ordermart.plans import marts as mt


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("make", [
    lambda s, d: mt.enriched_items(s, d),
    lambda s, d: mt.daily_product_rollup(s, d),
    lambda s, d: mt.order_item_summary(s, d),
])
def test_no_python_or_cartesian_operators(spark, sf_small, make):
    plan = _plan(make(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_customer_lifetime_value_reads_only_needed_order_columns(spark, sf_small):
    from ordermart.operators import marts as ops
    from ordermart.plans.staging import staged

    s = staged(spark, sf_small)
    plan = _plan(ops.customers(s["stg_customers"], s["stg_orders"]))
    order_scans = [line for line in plan.splitlines() if "raw_orders.parquet" in line]
    assert order_scans
    for line in order_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "loaded_at" not in schema and "store_id" not in schema


def test_mart_windows_are_partitioned(spark, sf_small):
    from ordermart.operators import marts as ops

    s = mt.mart_inputs(spark, sf_small)
    for df in (ops.orders(s["stg_orders"], s["order_items"]), ops.daily_sales(s["order_items"])):
        plan = _plan(df)
        assert "Window" in plan
        assert "SinglePartition" not in plan


def test_dimension_sides_are_broadcast_and_scans_pushed(spark, sf_small):
    plan = _plan(mt.enriched_items(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 2
    items_scan = [line for line in plan.splitlines() if "raw_items.parquet" in line][0]
    assert "loaded_at" not in items_scan.split("ReadSchema: ")[1]


def test_customer_lifetime_value_never_reads_items(spark, sf_small):
    from ordermart.operators import marts as ops
    from ordermart.plans.staging import staged

    s = staged(spark, sf_small)
    assert "raw_items.parquet" not in _plan(ops.customers(s["stg_customers"], s["stg_orders"]))
