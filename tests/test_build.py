"""Build order, check gating and seed loading on small raw tables made in the test."""

import datetime as dt
import os

import pytest

from ordermart.plans import build
from ordermart.sources import RAW_SCHEMAS, load_seed, raw_schema, write_seed_csv


def _write_raw(spark, root, rows):
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(table, []), schema).write.mode("overwrite").parquet(
            os.path.join(root, f"{table}.parquet")
        )


T0 = dt.datetime(2025, 1, 2, 10, 0)
CLEAN = {
    "raw_customers": [("c1", "Ann"), ("c2", "Bo")],
    "raw_stores": [("s1", "North", dt.datetime(2020, 1, 1), None)],
    "raw_products": [("p1", "melt", "jaffle", 800, None), ("p2", "tea", "beverage", 300, None)],
    "raw_supplies": [("m1", "bread", 50, True, "p1"), ("m2", "leaves", 10, False, "p2")],
    "raw_orders": [
        ("o1", "c1", T0, "s1", 1100, 100, 1200, T0),
        ("o2", "c1", T0 + dt.timedelta(days=1), "s1", 800, 80, 880, T0),
        ("o3", "c2", T0, "s1", 300, 30, 330, T0),
    ],
    "raw_items": [
        ("i1", "o1", "p1", T0), ("i2", "o1", "p2", T0), ("i3", "o2", "p1", T0), ("i4", "o3", "p2", T0),
    ],
}


def _status(df):
    return {r.model: (r.status, r.rows_written, r.checks_failed) for r in df.collect()}


def test_clean_inputs_build_every_model(spark, tmp_path):
    root = str(tmp_path / "raw")
    _write_raw(spark, root, CLEAN)
    got = _status(build.build_all(spark, root))
    assert [m.name for m in build.MODELS] == list(got)
    assert all(s == "success" and f == 0 for s, _, f in got.values())
    assert got["orders"][1] == 3 and got["order_items"][1] == 4 and got["customers"][1] == 2
    assert spark.table("shop_marts.customers").count() == 2


def test_failed_check_skips_downstream_and_keeps_old_tables(spark, tmp_path):
    root = str(tmp_path / "raw")
    _write_raw(spark, root, CLEAN)
    build.build_all(spark, root)
    before = sorted(map(tuple, spark.table("shop_marts.orders").collect()))
    dirty = dict(CLEAN)
    dirty["raw_orders"] = CLEAN["raw_orders"] + [("o3", "c2", T0, "s1", 300, 30, 331, T0)]
    _write_raw(spark, root, dirty)
    got = _status(build.build_all(spark, root))
    assert got["stg_orders"][0] == "fail" and got["stg_orders"][2] == 2
    for model in ("order_items", "orders", "customers", "daily_sales"):
        assert got[model] == ("skipped", None, None)
    assert got["locations"][0] == "success" and got["products"][0] == "success"
    assert sorted(map(tuple, spark.table("shop_marts.orders").collect())) == before


def test_items_to_orders_check_counts_for_items_but_skips_nothing(spark, tmp_path):
    root = str(tmp_path / "raw")
    rows = dict(CLEAN)
    # An item of an order that was never exported; the staged-items check of the same
    # reference is left out so that only the items-to-orders check can see it.
    rows["raw_items"] = CLEAN["raw_items"] + [("i5", "o9", "p1", T0)]
    _write_raw(spark, root, rows)
    checks = [c for c in build.dq.DEFAULT_CHECKS if not (c.model == "stg_order_items" and c.kind == "relationships")]
    got = _status(build.build(spark, root, checks=checks))
    assert got["order_items"] == ("fail", 5, 1)
    assert got["orders"][0] == "success" and got["daily_sales"][0] == "success"


def test_build_with_upstream_selects_only_ancestors(spark, tmp_path):
    root = str(tmp_path / "raw")
    _write_raw(spark, root, CLEAN)
    got = _status(build.build_model_with_upstream(spark, root))
    assert list(got) == [
        "stg_customers", "stg_order_items", "stg_orders", "stg_products", "stg_supplies",
        "order_items", "orders", "customers",
    ]


def test_seed_round_trip_keeps_text_byte_for_byte(spark, tmp_path):
    # made-up catalogue rows for the test
    rows = [
        ("a1", " melt, \"double\" ", "jaffle", 1199, "line one\nline two "),
        ("a2", "Crème brûlée", None, None, "  lead"),
    ]
    df = spark.createDataFrame(rows, raw_schema("raw_products"))
    path = str(tmp_path / "seed")
    write_seed_csv(df, path)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], "rb").read()
    assert text.startswith(b"SKU,NAME,TYPE,PRICE,DESCRIPTION\r\n")
    assert sorted(map(tuple, load_seed(spark, path, raw_schema("raw_products")).collect()), key=str) == sorted(rows, key=str)


def test_seed_load_fails_on_bad_header_or_row(spark, tmp_path):
    bad_header = tmp_path / "h"
    bad_header.mkdir()
    (bad_header / "x.csv").write_bytes(b"SKU,TITLE,TYPE,PRICE,DESCRIPTION\r\na,b,c,1,d\r\n")
    with pytest.raises(Exception):
        load_seed(spark, str(bad_header), raw_schema("raw_products")).collect()
    bad_row = tmp_path / "r"
    bad_row.mkdir()
    (bad_row / "x.csv").write_bytes(b"SKU,NAME,TYPE,PRICE,DESCRIPTION\r\na,b,c,not-a-number,d\r\n")
    with pytest.raises(Exception):
        load_seed(spark, str(bad_row), raw_schema("raw_products")).collect()
