"""Recommendations beat the most popular products where tastes differ, and keep their form everywhere."""

import datetime as dt

import numpy as np

from ordermart.operators.recommend import recommend_products


def test_tastes_are_learned(spark):
    # Made-up purchases: two groups of customers, each buying its own half of the products.
    rng, purchases = np.random.default_rng(1), []
    for customer in range(600):
        half = customer % 3 == 0
        for day in range(0, 300, 20):
            sku = rng.integers(0, 20) + 20 * half
            purchases.append((f"c{customer}", f"p{sku:02d}", dt.datetime(2025, 1, 1) + dt.timedelta(days=day)))
    frame = spark.createDataFrame(purchases, "customer_id string, sku string, ordered_at timestamp_ntz")
    products = spark.createDataFrame([(f"p{i:02d}",) for i in range(41)], "sku string")
    found, comparison = recommend_products(frame, products)
    hits = {r.weight: r.found / r.new_products for r in comparison.collect()}
    chosen = [r.weight for r in comparison.where("chosen").collect()]
    assert chosen[0] > 0 and hits[chosen[0]] > 1.2 * hits[0.0]
    own = [(int(r.customer_id[1:]) % 3 == 0) == (r.product_id >= "p20") for r in found.collect() if r["rank"] == 1]
    assert np.mean(own) > 0.95


def test_no_purchases(spark):
    none = spark.createDataFrame([], "customer_id string, sku string, ordered_at timestamp_ntz")
    for products in ([], [("p",)]):
        found, _ = recommend_products(none, spark.createDataFrame(products, "sku string"))
        assert found.collect() == []
