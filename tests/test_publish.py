"""Views store no rows; tables are replaced atomically."""

import pytest
from pyspark.sql import functions as F

from ordermart.sinks import publish_file_view, publish_table, publish_view


def test_file_view_shows_later_changes_without_publishing_again(spark, tmp_path):
    path = str(tmp_path / "src")
    spark.range(3).write.parquet(path)
    publish_file_view(spark, "SELECT id + 1 AS n", path, "numbers_view")
    assert spark.table("numbers_view").count() == 3
    spark.range(3, 5).write.mode("append").parquet(path)
    assert sorted(r.n for r in spark.table("numbers_view").collect()) == [1, 2, 3, 4, 5]
    spark.range(7, 8).write.mode("overwrite").parquet(path)
    assert [r.n for r in spark.table("numbers_view").collect()] == [8]


def test_view_is_replaced_by_publishing_again(spark):
    publish_view(spark.range(3), "replaced_view")
    publish_view(spark.range(5), "replaced_view")
    assert spark.table("replaced_view").count() == 5


def test_table_is_replaced_whole_and_kept_on_failure(spark):
    first = publish_table(spark.range(10).select(F.col("id").alias("n")), "replace_probe", "probe_db")
    assert first.count() == 10
    second = publish_table(spark.range(4).select(F.col("id").alias("n")), "replace_probe", "probe_db")
    assert sorted(r.n for r in second.collect()) == [0, 1, 2, 3]

    failing = spark.range(100).select(
        F.when(F.col("id") == 77, F.raise_error(F.lit("broken load"))).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(Exception):
        publish_table(failing, "replace_probe", "probe_db")
    assert sorted(r.n for r in spark.table("probe_db.replace_probe").collect()) == [0, 1, 2, 3]


def test_table_changes_its_columns_with_its_rows(spark):
    old = publish_table(spark.range(3).select(F.col("id").alias("n"), F.lit(1).alias("gone")), "columns_probe", "probe_db")
    broken = spark.range(2).select(F.raise_error(F.lit("broken load")).cast("string").alias("name"))
    with pytest.raises(Exception):
        publish_table(broken, "columns_probe", "probe_db")
    assert spark.table("probe_db.columns_probe").columns == ["n", "gone"]
    for i in range(3):
        new = publish_table(spark.range(2).select(F.lit(f"x{i}").alias("name"), F.col("id").alias("n")), "columns_probe", "probe_db")
        assert new.columns == ["name", "n"] and {tuple(r) for r in new.collect()} == {(f"x{i}", 0), (f"x{i}", 1)}
    # Who began to read the old table goes on reading it whole.
    assert old.count() == 3
    assert len(spark.catalog.listTables("probe_db_versions", "columns_probe_v*")) == 2


def test_tables_of_others_are_not_replaced(spark):
    publish_table(spark.range(1), "mine", "probe_db")
    spark.sql("CREATE TABLE probe_db.theirs USING parquet AS SELECT 1 AS n")
    with pytest.raises(ValueError, match="rename it"):
        publish_table(spark.range(1), "theirs", "probe_db")
