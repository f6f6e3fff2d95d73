"""Distributed numbering agrees with the plain window, hot keys included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.ranking import global_positions, ntile_from_position, row_number_within


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = rnd.choice(["hot"] * 6 + [None] * 2 + [f"k{j}" for j in range(40)])
        rows.append((key, rnd.randint(0, 50), f"id{i:05d}"))
    return spark.createDataFrame(rows, "k string, v int, id string")


def test_hot_keys_are_numbered_like_the_window(spark):
    df = _data(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = row_number_within(df, ["k"], order, "rn", hot_rows=100)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_positions_are_a_permutation_in_sort_order(spark):
    df = _data(spark)
    pos = global_positions(df, [F.col("v").asc(), F.col("id").asc()], partitions=5).collect()
    by_pos = sorted(pos, key=lambda r: r["__gpos"])
    assert [r["__gpos"] for r in by_pos] == list(range(len(pos)))
    assert [(r.v, r.id) for r in by_pos] == sorted((r.v, r.id) for r in pos)


def test_ntile_matches_sql_definition(spark):
    for total in (0, 1, 4, 5, 6, 13, 101):
        df = spark.range(total).select(F.col("id").alias("pos"))
        got = [r[0] for r in df.orderBy("pos").select(ntile_from_position(F.col("pos"), F.lit(total), 5)).collect()]
        want = []
        q, r = divmod(total, 5)
        for b in range(5):
            want += [b + 1] * (q + (1 if b < r else 0))
        assert got == want
