"""Joins on keys of any type, and groups linked by long chains."""

from ordermart.operators.graph import connected_components
from ordermart.operators.joins import left_join


def test_left_join_on_integer_keys_with_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k int, w string")
    got = left_join(left, right, "k", broadcast_max_rows=None).collect()
    assert sorted((r.v, r.w) for r in got) == [("a", "x"), ("b", None), ("c", None)]


def test_a_chain_of_over_a_hundred_products_is_one_group(spark):
    links = [(f"p{i + step:03d}", f"m{i:03d}") for i in range(130) for step in (0, 1)]
    found = connected_components(spark.createDataFrame(links, "sku string, id string"), "sku", "id").collect()
    assert len(found) == 131 and {r.component for r in found} == {"p000"}
