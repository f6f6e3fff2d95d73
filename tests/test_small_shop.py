"""Jobs over one small made-up shop, with every expected row written out."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ordermart.operators import marts as mart_operators
from ordermart.plans import analytics, build, checks, marts, staging
from ordermart.sources import RAW_SCHEMAS, register_sources
from ordermart.sources.raw import read_source


def t(month, day, hour=12):
    return dt.datetime(2025, month, day, hour)


def d(month, day=1):
    return dt.date(2025, month, day)


#: Two stores; a melt takes bread (two costs) and cheese, tea only leaves; nobody has supplies for gum.
SHOP = {
    "raw_customers": [("c1", " Ann"), ("c2", None), ("c1", "Ann"), ("C1", "ANN")],
    "raw_stores": [("s1", "North ", dt.datetime(2020, 1, 1, 23, 59, 59), D("0.0625")), ("s2", "South", t(3, 1), None)],
    "raw_products": [
        ("melt", "Melt", "jaffle", 800, "hot\n\"good\""), ("tea", "Tea", "beverage", 300, ""), ("gum", "Gum", "Jaffle", None, None),
        ("tea", "Tea", "beverage", 250, None),
    ],
    "raw_supplies": [
        ("m1", "bread", 50, True, "melt"), ("m1", "bread", 60, True, "melt"), ("m2", "cheese", None, None, "melt"), ("m3", "leaves", 7, False, "tea"),
    ],
    "raw_orders": [
        # Right at once; corrected in the next month; sent in late; moved to the month after; without a customer; unknown customer.
        ("o1", "c1", t(1, 5), "s1", 800, 50, 850, t(1, 5, 13)),
        ("o2", "c1", t(1, 31, 23), "s1", 250, 10, 260, t(1, 31, 23)), ("o2", "c1", t(1, 31, 23), "s1", 250, 15, 265, t(2, 1, 0)),
        ("o3", "c2", t(1, 9), "s2", 1050, 0, 1050, t(2, 3)), ("o3", "c2", t(1, 9), "s2", 1050, 0, 1050, t(2, 3)),
        ("o4", "c2", t(2, 1, 0), "s2", 0, 0, 0, t(2, 1, 1)), ("o4", "c2", t(3, 1, 0), "s2", 0, 0, 500, t(3, 2)),
        ("o5", None, None, None, 250, 0, 250, t(2, 2)),
        ("o6", "c9", t(2, 2), "s1", 100, None, None, t(2, 2)),
    ],
    "raw_items": [
        ("i1", "o1", "melt", t(1, 5)), ("i1", "o1", "melt", t(1, 5)), ("i2", "o2", "tea", t(1, 5)), ("i3", "o3", "melt", t(1, 5)),
        ("i4", "o3", "tea", t(1, 5)), ("i5", "o5", "gum", t(1, 5)), ("i6", None, "tea", t(1, 5)), ("i7", "gone", "tea", t(1, 5)),
        ("i8", "o6", "nothing", t(1, 5)),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(SHOP[table], schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def expect(df, *expected):
    assert rows(df) == sorted(expected, key=str)


def test_staging_keeps_every_row_as_it_is(spark, shop):
    expect(staging.stg_customers(spark, shop), *SHOP["raw_customers"])
    expect(staging.stg_order_items(spark, shop), *[row[:3] for row in SHOP["raw_items"]])
    register_sources(spark, shop, "small_shop")
    expect(read_source(spark, "raw_items", "small_shop"), *SHOP["raw_items"])


def test_dimensions(spark, shop):
    expect(marts.mart_locations(spark, shop), ("s1", "North ", D("0.0625"), dt.date(2020, 1, 1)), ("s2", "South", None, d(3)))
    expect(
        marts.mart_products(spark, shop),
        ("melt", "Melt", "jaffle", "hot\n\"good\"", D("8.00"), True, False), ("gum", "Gum", "Jaffle", None, None, False, False),
        ("tea", "Tea", "beverage", "", D("3.00"), False, True), ("tea", "Tea", "beverage", None, D("2.50"), False, True),
    )
    expect(
        marts.mart_supplies(spark, shop).drop("supply_uuid"),
        ("m1", "melt", "bread", D("0.50"), True), ("m1", "melt", "bread", D("0.60"), True), ("m2", "melt", "cheese", None, None),
        ("m3", "tea", "leaves", D("0.07"), False),
    )


def test_customers_with_dates_and_then_times(spark, shop):
    # Repeated and corrected rows count in the sums, but only once as an order.
    ann = (2, d(1, 5), d(1, 31), D("13.00"), D("0.75"), D("13.75"), "testing", "returning")
    expect(
        marts.mart_customers(spark, shop),
        ("c1", " Ann", *ann), ("c1", "Ann", *ann), ("C1", "ANN", *[None] * 6, "testing", "new"),
        ("c2", None, 2, d(1, 9), d(3), D("21.00"), D("0.00"), D("26.00"), "testing", "returning"),
    )
    changed = marts.customers_with_order_times(spark, shop)
    assert changed.columns == spark.table("shop_marts.customers").columns and "test_column" not in changed.columns
    assert {(r.customer_id, r.first_ordered_at, r.last_ordered_at) for r in changed.collect()} == {
        ("c1", t(1, 5), t(1, 31, 23)), ("C1", None, None), ("c2", t(1, 9), t(3, 1, 0))
    }


def test_freshness(spark, shop):
    found = {r.source: (r.max_loaded_at, r.age_seconds) for r in checks.source_freshness(spark, shop, "2025-03-02 00:00:00").collect()}
    assert found == {"raw_orders": (t(3, 1, 0), 86400), "raw_stores": (t(3, 1), 43200)}


def test_restated_months(spark, shop):
    expect(
        analytics.monthly_revenue_restatement(spark, shop),
        # January: o1 and o2 were known at its close, o2 with 2.60; o3 came late.
        (d(1), D("11.10"), 1, D("10.50"), D("0.05"), D("21.65")),
        # February: o4 was known then, and has moved to March since; o6 has no total.
        (d(2), D("0.00"), 0, D("0.00"), D("0.00"), D("0.00")),
        (d(3), D("5.00"), 0, D("0.00"), D("0.00"), D("5.00")),
    )


def test_supply_usage(spark, shop):
    expect(
        analytics.store_supply_usage(spark, shop),
        ("s1", d(1), "m1", 1), ("s1", d(1), "m2", 1), ("s1", d(1), "m3", 1), ("s2", d(1), "m1", 1), ("s2", d(1), "m2", 1), ("s2", d(1), "m3", 1),
        (None, None, "m3", 2),
    )


def test_profile(spark, shop):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in checks.raw_table_profile(spark, shop).collect()}
    assert len(found) == sum(len(schema.fields) for schema in RAW_SCHEMAS.values())
    assert found["raw_customers", "id"] == (4, 0, 3, "C1", "c2") and found["raw_customers", "name"] == (4, 1, 3, " Ann", "Ann")
    assert found["raw_products", "price"] == (4, 1, 3, "250", "800") and found["raw_products", "description"] == (4, 2, 2, "", "hot\n\"good\"")
    assert found["raw_supplies", "cost"] == (4, 1, 3, "7", "60") and found["raw_supplies", "perishable"] == (4, 1, 2, "false", "true")
    assert found["raw_stores", "tax_rate"] == (2, 1, 1, "0.0625", "0.0625")


def test_build_from_cleaned_tables(spark, shop):
    found = {r.model: (r.status, r.rows_written, r.checks_failed) for r in build.clean_and_build_all(spark, shop).collect()}
    assert {(status, failed) for status, _, failed in found.values()} == {("success", 0)}
    # Kept are o1, o2, o3 at the lower price of tea, and o5, which has no priced item.
    assert (found["stg_orders"][1], found["order_items"][1], found["products"][1], found["supplies"][1]) == (4, 5, 3, 3)
    expect(
        spark.table("shop_marts.set_aside_orders").select("id", "reasons"),
        ("o4", ["total_mismatch"]), ("o6", ["missing_amount", "unknown_customer"]),
    )
    expect(
        spark.table("shop_marts.set_aside_items").select("id", "reasons"),
        ("i6", ["missing_order_id"]), ("i7", ["no_accepted_order"]), ("i8", ["no_accepted_order"]),
    )
    assert {r.order_id for r in spark.table("shop_marts.orders").collect()} == {"o1", "o2", "o3", "o5"}


def test_a_refresh_enriches_items_once(spark, shop, monkeypatch):
    enrich, calls = mart_operators.order_items, []
    monkeypatch.setattr(mart_operators, "order_items", lambda *tables: calls.append(tables) or enrich(*tables))
    build.refresh_and_clean(spark, shop)
    assert len(calls) == 1
    matches = lambda table, key: max(1, sum(row[0] == key for row in SHOP[table]))
    assert spark.table("shop_marts.order_items").count() == sum(matches("raw_orders", i[1]) * matches("raw_products", i[2]) for i in SHOP["raw_items"])
