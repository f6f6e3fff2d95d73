"""Column functions against plain Python, on generated values."""

import hashlib
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.functions import SURROGATE_NULL, cents_to_dollars, surrogate_key
from ordermart.operators.ranking import ntile_from_position

from pyspark.sql import functions as F

CENTS = st.lists(st.one_of(st.none(), st.integers(-(10**15), 10**15)), min_size=1, max_size=40)
TEXT = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=15, deadline=None)
@given(CENTS)
def test_cents_to_dollars_equals_decimal_division(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    got = [r[0] for r in df.select(cents_to_dollars("c")).collect()]
    assert got == [None if v is None else Decimal(v).scaleb(-2) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_surrogate_key_equals_md5_of_joined_parts(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    want = [
        hashlib.md5("-".join(SURROGATE_NULL if x is None else x for x in p).encode()).hexdigest() for p in pairs
    ]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.integers(0, 300), st.integers(1, 9))
def test_ntile_sizes_differ_by_at_most_one_larger_first(spark, total, buckets):
    df = spark.range(total).select(ntile_from_position(F.col("id"), F.lit(total), buckets).alias("b"))
    sizes = [r[1] for r in sorted(df.groupBy("b").count().collect())]
    assert sum(sizes) == total
    assert sizes == sorted(sizes, reverse=True)
    assert not sizes or max(sizes) - min(sizes) <= 1
    assert len(sizes) == min(total, buckets)
