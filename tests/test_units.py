"""Small hand-built cases for semantics that are easy to get wrong.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.functions import cents_to_dollars, surrogate_key
from ordermart.operators import marts as mt
from ordermart.operators import quality as dq
from ordermart.operators import staging as st

D = Decimal


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def staged_orders(spark, data):
    """Staged orders from (id, customer, ordered_at, store, subtotal, tax, total) tuples."""
    raw = spark.createDataFrame(
        [(i, c, t, s, a, b, tot, t) for (i, c, t, s, a, b, tot) in data],
        "id string, customer string, ordered_at timestamp_ntz, store_id string, subtotal bigint, "
        "tax_paid bigint, order_total bigint, loaded_at timestamp_ntz",
    )
    return st.stage_orders(raw)


def test_opening_time_is_cut_to_its_day(spark):
    raw = spark.createDataFrame(
        [
            (7, "Harbour Row", D("0.055"), dt.datetime(2021, 3, 14, 0, 0, 1)),
            (8, "Mill Lane", None, dt.datetime(2031, 12, 31, 23, 59, 59, 999999)),
            (9, "Not open yet", D("0"), None),
        ],
        "id int, name string, tax_rate decimal(6,4), opened_at timestamp_ntz",
    )
    assert {r.location_id: r.opened_date for r in st.stage_locations(raw).collect()} == {
        7: dt.date(2021, 3, 14),
        8: dt.date(2031, 12, 31),
        9: None,
    }


@pytest.mark.parametrize("key", ["int", "string"])
def test_item_costs_add_up_supplies_whatever_the_key_type(spark, key):
    def keyed(data, schema):
        return spark.createDataFrame(data, schema.replace("key", "int")).select(
            [F.col(c).cast(key).alias(c) if c.endswith("_id") else F.col(c) for c in [p.split()[0] for p in schema.split(", ")]]
        )

    supplies = keyed([(31, D("0.40")), (31, D("1.15")), (31, D("2.00")), (32, D("0.75"))], "product_id key, supply_cost decimal(16,2)")
    products = keyed([(31, None), (32, None), (33, None)], "product_id key, product_name string").withColumns(
        {
            "product_type": F.lit("merch"),
            "product_price": F.lit(None).cast("decimal(16,2)"),
            "is_food_item": F.lit(False),
            "is_drink_item": F.lit(False),
        }
    )
    items = keyed(
        [(501, 90, 31), (502, 90, 31), (503, 91, 32), (504, None, 33), (505, 92, None)], "order_item_id key, order_id key, product_id key"
    )
    orders = keyed([(90, None), (91, None)], "order_id key, order_date date")
    out = mt.order_items(items, orders, products, supplies)
    assert {int(r.order_item_id): r.supply_cost for r in out.collect()} == {
        501: D("3.55"), 502: D("3.55"), 503: D("0.75"), 504: None, 505: None,
    }


@pytest.mark.parametrize("key", ["int", "string"])
def test_orders_count_food_and_drink_whatever_the_key_type(spark, key):
    items = spark.createDataFrame(
        [(70, 1, True, False), (70, 2, True, False), (70, 3, False, False), (71, 4, False, True), (None, 5, True, False)],
        "order_id int, order_item_id int, is_food_item boolean, is_drink_item boolean",
    ).select(
        F.col("order_item_id").cast(key), F.col("order_id").cast(key), "is_food_item", "is_drink_item",
        F.lit(None).cast("decimal(26,2)").alias("supply_cost"),
        F.lit(None).cast("decimal(16,2)").alias("product_price"),
    )
    staged = staged_orders(spark, [(i, "c", None, None, None, None, None) for i in ("70", "71", None)])
    out = mt.orders(staged.withColumn("order_id", F.col("order_id").cast(key)), items)
    found = {r.order_id and int(r.order_id): tuple(r)[1:] for r in out.select(
        "order_id", "count_food_items", "count_drink_items", "is_food_order", "is_drink_order").collect()}
    assert found == {70: (2, 0, True, False), 71: (0, 1, False, True), None: (None,) * 4}


def test_newest_order_is_number_one_and_ties_break_by_id(spark):
    orders = staged_orders(
        spark,
        [
            ("a", "c1", dt.datetime(2024, 1, 1, 9), None, 1, 0, 1),
            ("c", "c1", dt.datetime(2024, 1, 2, 8), None, 1, 0, 1),
            ("b", "c1", dt.datetime(2024, 1, 2, 20), None, 1, 0, 1),
        ],
    )
    empty_items = spark.createDataFrame(
        [], "order_item_id string, order_id string, is_food_item boolean, is_drink_item boolean, "
        "supply_cost decimal(26,2), product_price decimal(16,2)",
    )
    out = mt.orders(orders, empty_items)
    assert rows(out, "order_id", "customer_order_number") == [("a", 3), ("b", 1), ("c", 2)]


def test_daily_ranks_break_revenue_ties_and_put_null_last(spark):
    items = spark.createDataFrame(
        [
            ("i1", dt.date(2024, 1, 1), "p2", "x", D("5.00")),
            ("i2", dt.date(2024, 1, 1), "p1", "x", D("5.00")),
            ("i3", dt.date(2024, 1, 1), "p3", "x", None),
        ],
        "order_item_id string, order_date date, product_id string, product_name string, product_price decimal(16,2)",
    )
    out = mt.sorted_leaderboard(mt.daily_sales(items))
    assert [(r.product_id, r.daily_rank) for r in out.collect()] == [("p1", 1), ("p2", 2), ("p3", 3)]


def test_order_without_items_keeps_nulls_and_passes_subtotal_check(spark):
    orders = staged_orders(spark, [("o", "c", dt.datetime(2024, 1, 1), "s", 100, 5, 105)])
    items = spark.createDataFrame(
        [], "order_item_id string, order_id string, is_food_item boolean, is_drink_item boolean, "
        "supply_cost decimal(26,2), product_price decimal(16,2)",
    )
    out = mt.orders(orders, items)
    r = out.collect()[0]
    assert [r.order_cost, r.order_items_subtotal, r.count_food_items, r.count_drink_items,
            r.count_order_items, r.is_food_order, r.is_drink_order] == [None] * 7
    assert dq.expression_is_true(out, "order_items_subtotal = subtotal").count() == 0


def test_customers_with_zero_one_and_two_orders(spark):
    customers = spark.createDataFrame([("c0", "A"), ("c1", "B"), ("c2", "C")], "customer_id string, customer_name string")
    orders = staged_orders(
        spark,
        [
            ("o1", "c1", dt.datetime(2024, 1, 1), None, 100, 5, 105),
            ("o2", "c2", dt.datetime(2024, 1, 1), None, 100, 5, 105),
            ("o3", "c2", dt.datetime(2024, 1, 2), None, 100, 5, 105),
        ],
    )
    out = mt.customers(customers, orders)
    assert rows(out, "customer_id", "count_lifetime_orders", "customer_type", "test_column") == [
        ("c0", None, "new", "testing"),
        ("c1", 1, "new", "testing"),
        ("c2", 2, "returning", "testing"),
    ]
    assert out.columns == mt.CUSTOMER_COLUMNS


def test_cents_to_dollars_is_exact(spark):
    df = spark.createDataFrame([(1199,), (7,), (-5,), (None,), (9007199254740993,)], "c bigint")
    got = [r[0] for r in df.select(cents_to_dollars("c")).collect()]
    assert got == [D("11.99"), D("0.07"), D("-0.05"), None, D("90071992547409.93")]


def test_surrogate_key_matches_known_hash_and_keeps_null_position(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == "8ca2ed590cf2ea2404f2e67641bcdf50"
    assert keys[1] != keys[2]


def test_cost_change_rows_share_a_key_and_add_up(spark):
    raw = spark.createDataFrame(
        [("s", "n", 10, True, "p"), ("s", "n", 12, True, "p")],
        "id string, name string, cost bigint, perishable boolean, sku string",
    )
    staged = st.stage_supplies(raw)
    assert staged.select("supply_uuid").distinct().count() == 1
    assert dq.unique(staged, "supply_uuid").count() == 1
    assert mt.supply_cost_by_product(staged).collect()[0].supply_cost == D("0.22")


def test_two_units_of_one_product_count_twice(spark):
    items = spark.createDataFrame(
        [("i1", dt.date(2024, 1, 1), "p", "x", D("6.00")), ("i2", dt.date(2024, 1, 1), "p", "x", D("6.00"))],
        "order_item_id string, order_date date, product_id string, product_name string, product_price decimal(16,2)",
    )
    r = mt.daily_product_rollup(items).collect()[0]
    assert (r.daily_revenue, r.items_sold) == (D("12.00"), 2)


def test_unknown_product_item_counts_but_is_neither_food_nor_drink(spark):
    products = st.stage_products(
        spark.createDataFrame([("known", "n", "jaffle", 100, None)], "sku string, name string, type string, price bigint, description string")
    )
    supplies = st.stage_supplies(spark.createDataFrame([], "id string, name string, cost bigint, perishable boolean, sku string"))
    items = spark.createDataFrame([("i", "o", "ghost")], "order_item_id string, order_id string, product_id string")
    orders = staged_orders(spark, [("o", "c", dt.datetime(2024, 1, 1), None, 1, 0, 1)])
    enriched = mt.order_items(items, orders, products, supplies)
    r = mt.orders(orders, enriched).collect()[0]
    assert (r.count_order_items, r.count_food_items, r.count_drink_items) == (1, 0, 0)
    assert (r.is_food_order, r.is_drink_order, r.order_items_subtotal) == (False, False, None)


def test_repeated_product_key_multiplies_items(spark):
    products = st.stage_products(
        spark.createDataFrame(
            [("p", "n", "jaffle", 100, None), ("p", "n", "jaffle", 120, None)],
            "sku string, name string, type string, price bigint, description string",
        )
    )
    supplies = st.stage_supplies(spark.createDataFrame([], "id string, name string, cost bigint, perishable boolean, sku string"))
    items = spark.createDataFrame([("i", "o", "p")], "order_item_id string, order_id string, product_id string")
    orders = staged_orders(spark, [("o", "c", dt.datetime(2024, 1, 1), None, 1, 0, 1)])
    assert mt.order_items(items, orders, products, supplies).count() == 2
    assert dq.unique(products, "product_id").collect()[0].n_records == 2


def test_product_flags_are_exact_and_never_null(spark):
    raw = spark.createDataFrame(
        [("a", "jaffle"), ("b", "Jaffle"), ("c", "beverage "), ("d", "beverage"), ("e", None)], "sku string, type string"
    ).select("sku", F.lit("n").alias("name"), "type", F.lit(1).cast("bigint").alias("price"), F.lit(None).cast("string").alias("description"))
    got = rows(st.stage_products(raw), "product_id", "is_food_item", "is_drink_item")
    assert got == [("a", True, False), ("b", False, False), ("c", False, False), ("d", False, True), ("e", False, False)]


def test_empty_inputs_give_empty_marts_and_passing_checks(spark):
    from ordermart.sources import RAW_SCHEMAS

    raw = {t: spark.createDataFrame([], s) for t, s in RAW_SCHEMAS.items()}
    t = {
        "stg_customers": st.stage_customers(raw["raw_customers"]),
        "stg_locations": st.stage_locations(raw["raw_stores"]),
        "stg_order_items": st.stage_order_items(raw["raw_items"]),
        "stg_orders": st.stage_orders(raw["raw_orders"]),
        "stg_products": st.stage_products(raw["raw_products"]),
        "stg_supplies": st.stage_supplies(raw["raw_supplies"]),
    }
    t["order_items"] = mt.order_items(t["stg_order_items"], t["stg_orders"], t["stg_products"], t["stg_supplies"])
    t["orders"] = mt.orders(t["stg_orders"], t["order_items"])
    t["customers"] = mt.customers(t["stg_customers"], t["orders"])
    assert t["orders"].columns == mt.ORDER_COLUMNS
    res = dq.run_checks(t).collect()
    assert len(res) == 27
    assert all(r.status == "pass" for r in res)


def test_checks_find_planted_faults(spark):
    orders = staged_orders(
        spark,
        [
            ("o1", "c", dt.datetime(2024, 1, 1), None, 100, 5, 106),
            ("o1", "c", dt.datetime(2024, 1, 1), None, 100, 5, 106),
            (None, "c", dt.datetime(2024, 1, 1), None, None, 5, 105),
        ],
    )
    items = spark.createDataFrame([("i1", None, "p"), ("i2", "gone", "p")], "order_item_id string, order_id string, product_id string")
    assert dq.not_null(orders, "order_id").count() == 1
    assert rows(dq.unique(orders, "order_id")) == [("o1", 2)]
    assert dq.expression_is_true(orders, "order_total - tax_paid = subtotal").count() == 2
    assert rows(dq.relationships(items, "order_id", orders, "order_id"), "order_item_id") == [("i2",)]
    types = spark.createDataFrame([("jaffle",), ("merch",), ("merch",), (None,)], "t string")
    assert rows(dq.accepted_values(types, "t", ["jaffle", "beverage"])) == [("merch", 2)]


def test_diff_counts_copies_both_ways(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", None)], "k string, v int")
    b = spark.createDataFrame([("x", 1), ("z", 2), ("y", None)], "k string, v int")
    assert rows(dq.diff_tables(a, b)) == [("missing", 1, "z", 2), ("unexpected", 1, "x", 1)]
