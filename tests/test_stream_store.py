"""A replayed micro-batch leaves only its committed attempt visible."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart.sinks import StoredTable
from ordermart.streaming import orders
from ordermart.streaming.common import StreamStore


def test_only_committed_attempts_are_read(spark, tmp_path):
    store = StreamStore(spark, str(tmp_path / "feed"), "replay_probe")
    rows = spark.range(5).select(F.col("id").cast("string").alias("k"))
    lost = store.write_output(rows, "out", 0)
    kept = store.write_output(rows, "out", 0)
    assert lost != kept
    store.commit(0, {}, {"out": kept})
    assert sorted(r.k for r in store.read_output("out", "k string").collect()) == ["0", "1", "2", "3", "4"]
    assert store.last()[0] == 0


@pytest.mark.parametrize("job", [orders.stream_daily_revenue, orders.stream_customer_spend], ids=lambda job: job.__name__)
def test_a_run_that_fails_between_two_tables_is_made_up_for(spark, tmp_path, monkeypatch, job):
    # Made-up orders: the correction of one, moved to another day and customer, and a new one.
    def deliver(*rows):
        frame = spark.createDataFrame(rows, "id string, customer string, day string, total long, load string")
        times = {name: F.col(c).cast("timestamp_ntz") for name, c in (("ordered_at", "day"), ("loaded_at", "load"))}
        amounts = {name: F.col("total") for name in ("subtotal", "tax_paid", "order_total")}
        full = frame.withColumns({**times, **amounts, "store_id": F.lit("s")}).select(*orders.ORDERS.fieldNames())
        full.write.mode("append").parquet(f"{tmp_path}/raw_orders.parquet")

    deliver(("a", "c1", "2025-01-01", 100, "2025-01-01"), ("b", "c1", "2025-01-01", 200, "2025-01-01"))
    assert job(spark, str(tmp_path)).count() == 1
    deliver(("a", "c2", "2025-01-02", 500, "2025-01-03"), ("c", "c1", "2025-01-01", 300, "2025-01-02"))
    change, fails = StoredTable.upsert, iter([False, True])

    def broken(self, *args, **options):
        if next(fails, False):
            raise RuntimeError("executor lost")
        change(self, *args, **options)

    monkeypatch.setattr(StoredTable, "upsert", broken)
    with pytest.raises(Exception):
        job(spark, str(tmp_path))
    monkeypatch.undo()
    for _ in range(2):
        found = {(str(r[0]), r.order_count, float(r[-1])) for r in job(spark, str(tmp_path)).collect()}
        names = ("2025-01-01", "2025-01-02") if job is orders.stream_daily_revenue else ("c1", "c2")
        assert found == {(names[0], 2, 5.0), (names[1], 1, 5.0)}


def test_an_unreadable_log_is_not_a_fresh_start(spark, tmp_path):
    store = StreamStore(spark, str(tmp_path / "feed"), "broken_probe")
    assert store.last() == (-1, {})
    store.commit(0, {}, {})
    store.log = f"{tmp_path}/log"
    # Made up: a log folder whose only file is no Parquet file.
    os.makedirs(store.log)
    with open(f"{store.log}/part-0.parquet", "w", encoding="utf-8") as file:
        file.write("damaged")
    with pytest.raises(Exception):
        store.last()
