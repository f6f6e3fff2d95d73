"""Change history, clean-up and backfill of stored orders, on small orders with known results."""

import datetime as dt
import random

import pytest

from ordermart.plans import history
from ordermart.sinks import StoredTable
from ordermart.sources import raw_schema
from tests.compare import assert_same_bag


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def order(key, total, loaded, customer="c"):
    return (key, customer, at(1), "s", total, 0, total, loaded)


#: Made-up loads: a correction, a repeat that changes nothing, a change back, NULLs, and a copy.
LOADS = [
    order("a", 1, at(2)), order("a", 1, at(3)), order("a", 2, at(4)), order("a", 1, at(6)), order("a", 1, at(7)), order("a", 1, at(7)),
    order("b", None, at(2)), order("b", None, at(3)), order("b", 5, at(5), None),
]
PERIODS = {
    ("a", 1, at(2), at(4), False), ("a", 2, at(4), at(6), False), ("a", 1, at(6), None, True),
    ("b", None, at(2), at(5), False), ("b", 5, at(5), None, True),
}


@pytest.mark.parametrize("seed", range(4))
def test_history_does_not_depend_on_how_loads_come(spark, tmp_path, seed):
    loads = LOADS[:]
    random.Random(seed).shuffle(loads)
    table = StoredTable(spark, str(tmp_path / "t"))
    cuts = sorted(random.Random(seed).sample(range(1, len(loads)), 3))
    parts = [loads[i:j] for i, j in zip([0, *cuts], [*cuts, len(loads)])]
    for part in [*parts, parts[0]]:
        history.record_changes(table, spark.createDataFrame(part, raw_schema("raw_orders")))
    found = [(r.id, r.order_total, r.valid_from, r.valid_to, r.valid_to is None) for r in table.read().where("opened").collect()]
    assert len(found) == len(PERIODS) and set(found) == PERIODS


def write(spark, folder, rows):
    spark.createDataFrame(rows, raw_schema("raw_orders")).write.mode("append").parquet(f"{folder}/raw_orders.parquet")


def test_a_file_for_an_earlier_day_is_taken_in(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, folder, [order("a", 1, at(9)), order("b", 1, at(2))])
    assert history.orders_change_history(spark, folder).count() == 2
    write(spark, folder, [order("a", 3, at(5)), order("c", 1, at(5)), order("b", 2, at(2, 5))])
    found = {(r.id, r.order_total, r.valid_from, r.valid_to) for r in history.orders_change_history(spark, folder).collect()}
    assert found == {("a", 3, at(5), at(9)), ("a", 1, at(9), None), ("b", 1, at(2), at(2, 5)), ("b", 2, at(2, 5), None), ("c", 1, at(5), None)}


JOBS = [
    (history.orders_change_history, history.ORDER_HISTORY_SQL),
    (history.stored_orders_cleanup, history.KEPT_ORDER_VERSIONS_SQL),
    (history.location_sales_backfill, history.BACKFILLED_STORE_DAYS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_jobs_match_sql(spark, sf_odd, job, sql):
    assert_same_bag(job(spark, sf_odd), sf_odd, sql)


@pytest.mark.parametrize("job", [job for job, _ in JOBS], ids=lambda job: job.__name__)
def test_no_orders_give_no_rows(spark, tmp_path, job):
    write(spark, str(tmp_path), [])
    assert job(spark, str(tmp_path)).collect() == []


def test_backfill_moves_orders_across_the_edge_of_the_range(spark, tmp_path):
    def moved(key, first, second):
        base = order(key, 100, at(2))
        return [(*base[:2], first, *base[3:]), (*base[:2], second, *base[3:6], 200, at(3))]

    inside, outside = dt.datetime(2025, 5, 1), dt.datetime(2024, 5, 1)
    write(spark, str(tmp_path), [*moved("in", outside, inside), *moved("out", inside, outside), *moved("none", None, None)])
    found = {(r.order_date, r.order_count, float(r.order_total)) for r in history.location_sales_backfill(spark, str(tmp_path)).collect()}
    # The first counts on both days, the second on neither, and the one without a date keeps its first figure.
    assert found == {(outside.date(), 1, 1.0), (inside.date(), 1, 2.0), (None, 1, 1.0)}
