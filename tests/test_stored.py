"""Stored tables: versions, changes by key and by days, and clean-up."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart import workspace
from ordermart.sinks import StoredTable, clean_workspace, publish_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def frame(spark, *values):
    return spark.createDataFrame(list(values), "id string, day string, n long").withColumn("day", F.col("day").cast("date"))


def plain(table, version=-1):
    return sorted((r.id, str(r.day), r.n) for r in table.read(version).collect())


def test_changes_by_key_write_their_own_rows_only(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.replace(frame(spark, *[(f"k{i}", "2025-01-01", i) for i in range(1000)]), "first", {"loads": 1})
    expected = {f"k{i}": i for i in range(1000)}
    for step in range(10):
        before = set(os.listdir(tmp_path / "t/data"))
        change = {f"k{step}": -step, f"new{step}": step}
        table.upsert(frame(spark, *[(k, None, n) for k, n in change.items()]), "id", str(step))
        expected |= change
        assert {r.id: r.n for r in table.read().collect()} == expected
        added = [f for f in os.listdir(tmp_path / "t/data") if f not in before]
        # Every fourth change merges the last ones; the thousand first rows stay where they are.
        assert len(added) == (2 if step % 4 == 3 else 1) and len(table.versions[-1]["parts"]) <= 6
        assert table.versions[-1]["parts"][0] == table.versions[0]["parts"][0]
    again = StoredTable(spark, str(tmp_path / "t"))
    assert {r.id: r.n for r in again.read().collect()} == expected and again.progress == {"loads": 1}
    assert again.read(0).count() == 1000


def test_appended_rows_add_up(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    for n in range(22):
        table.append(frame(spark, ("a", None, n)))
    assert plain(table) == [("a", "None", n) for n in range(22)] and [p["level"] for p in table.versions[-1]["parts"]] == [9, 2, 1, 0]


def test_days_outside_the_range_stay_as_stored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.replace(frame(spark, ("a", "2024-12-31", 1), ("a", "2025-01-01", 1), ("b", "2025-01-31", 1), ("a", "2025-02-01", 1), ("a", None, 1)))
    untouched = {f: os.path.getmtime(tmp_path / "t/data" / f) for f in os.listdir(tmp_path / "t/data")}
    change = frame(spark, ("c", "2025-01-15", 2))
    for _ in range(2):
        table.replace_days(change, "day", "2025-01-01", "2025-01-31")
        assert plain(table) == [("a", "2024-12-31", 1), ("a", "2025-02-01", 1), ("a", "None", 1), ("c", "2025-01-15", 2)]
    with pytest.raises(Exception, match="outside"):
        table.replace_days(frame(spark, ("c", "2025-03-15", 2)), "day", "2025-01-01", "2025-01-31")
    assert len(plain(table)) == 4 and all(os.path.getmtime(tmp_path / "t/data" / f) == t for f, t in untouched.items())


def test_clean_up_keeps_what_kept_versions_need(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.replace(frame(spark, ("a", None, 1)))
    table.replace(frame(spark, ("a", None, 2), ("b", None, 2)))
    table.upsert(frame(spark, ("b", None, 3)), "id")
    with pytest.raises(Exception):
        table.replace(frame(spark, ("a", None, 1)).withColumn("n", F.raise_error(F.lit("broken load")).cast("long")))
    table.upsert(frame(spark, ("c", None, 4)), "id")
    kept = [plain(table, v) for v in (-2, -1)]
    removed, left = table.clean_up(keep=2)
    # The first version and the broken write are gone; the second version's folder is still part of the last two.
    assert len(removed) == 2 and not left and len(os.listdir(tmp_path / "t/data")) == 3
    assert [plain(table, v) for v in range(len(table.versions))] == kept
    assert table.clean_up(keep=2) == ([], []) and len(StoredTable(spark, str(tmp_path / "t")).versions) == 2


def test_folders_of_other_runs_are_reported_and_stay(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path / "t"))
    for n in range(2):
        table.replace(frame(spark, ("a", None, n)))
    monkeypatch.setattr(workspace, "_WRITTEN", [])
    removed, left = table.clean_up(keep=1)
    assert not removed and len(left) == 1 and len(os.listdir(tmp_path / "t/data")) == 2


def test_workspace_keeps_published_tables_only(spark):
    since = len(workspace.written_folders())
    before = publish_table(spark.range(2), "kept_from_before", "clean_db")
    mark = len(workspace.written_folders())
    for n in range(3):
        publish_table(spark.range(n), "cleaned", "clean_db")
    scratch = workspace.materialize(spark.range(4), "probe")
    with pytest.raises(Exception):
        publish_table(spark.range(4).select(F.raise_error(F.lit("broken load")).cast("long").alias("id")), "cleaned", "clean_db")
    removed = clean_workspace(spark, "clean_db", since=mark)
    # Two old versions, one scratch copy and one broken write.
    assert len(removed) == 4 and not any(map(os.path.exists, removed))
    assert spark.table("clean_db.cleaned").count() == 2 and before.count() == 2
    assert clean_workspace(spark, "clean_db", since=since) == []
    with pytest.raises(Exception):
        scratch.count()


def test_newest_rows_win_without_reading_the_table(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path / "t"))
    read = []
    monkeypatch.setattr(table, "read", lambda version=-1: read.append(version) or StoredTable.read(table, version))
    expected = {}
    # Every step brings a new key, a newer row of the last one, and a row of "old" that comes too late.
    for step in range(10):
        change = [(f"k{step}", "2025-01-01", step), (f"k{step - 1}", "2025-01-02", -step), ("old", f"2024-12-{20 - step}", step), (None, f"2025-01-{10 + step}", step)]
        table.upsert(frame(spark, *change, change[0]), "id", str(step), newest="day")
        expected |= {f"k{step}": step, f"k{step - 1}": -step, "old": 0, None: step}
        assert not read and len(table.versions[-1]["parts"]) <= 6
        found = StoredTable.read(table).collect()
        assert len(found) == len(expected) and {r.id: r.n for r in found} == expected
    table.upsert(frame(spark, ("old", "2020-01-01", 5)), "id")
    table.upsert(frame(spark, ("old", "2019-01-01", 6), ("k9", "2026-01-01", 7)), "id", newest="day")
    assert {r.id: r.n for r in StoredTable.read(table).collect()} == expected | {"old": 5, "k9": 7}
