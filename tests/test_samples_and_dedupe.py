"""Sampling and de-duplication jobs checked row by row against the raw data."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from ordermart.plans import analytics as an
from ordermart.plans import io


def _rows(raw_dir, table):
    return pq.read_table(os.path.join(raw_dir, f"{table}.parquet")).to_pylist()


def _current(raw_dir):
    best = {}
    for r in _rows(raw_dir, "raw_orders"):
        if r["id"] not in best or r["loaded_at"] > best[r["id"]]["loaded_at"]:
            best[r["id"]] = r
    return best


def test_audit_sample_takes_up_to_n_current_orders_per_store(spark, sf_odd):
    current = _current(sf_odd)
    per_store = defaultdict(int)
    for r in current.values():
        per_store[r["store_id"]] += 1
    got = an.audit_sample_per_store(spark, sf_odd).collect()
    counts = defaultdict(int)
    for r in got:
        counts[r.store_id] += 1
        assert r.asDict() == current[r.id]
    assert len({r.id for r in got}) == len(got)
    assert dict(counts) == {s: min(n, 100) for s, n in per_store.items()}


def test_audit_sample_does_not_depend_on_partitioning(spark, sf_odd):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(r.id for r in an.audit_sample_per_store(spark, sf_odd).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(r.id for r in an.audit_sample_per_store(spark, sf_odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


def test_customers_dedupe_keeps_one_known_name_per_id(spark, sf_odd):
    names = defaultdict(set)
    for r in _rows(sf_odd, "raw_customers"):
        names[r["id"]].add(r["name"])
    got = io.customers_dedupe(spark, sf_odd).collect()
    assert sorted(r.customer_id for r in got) == sorted(names)
    for r in got:
        assert r.customer_name in names[r.customer_id]
        if r.customer_name is None:
            assert names[r.customer_id] == {None}
