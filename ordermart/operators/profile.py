"""Column profiles of whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ranges(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, smallest and largest value of every column, in one pass without a shuffle of rows."""
    found = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[
            F.struct(F.count(c).alias("filled"), F.min(c).cast("string").alias("low"), F.max(c).cast("string").alias("high")).alias(f"c{i}")
            for i, c in enumerate(df[c] for c in df.columns)
        ],
    )

    def column(i: int, label: str) -> Column:
        at = F.col(f"c{i}")
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(label).alias("column_name"), F.col("n_rows"),
            (F.col("n_rows") - at["filled"]).alias("n_null"), at["low"].alias("min_value"), at["high"].alias("max_value"),
        )

    return found.select(F.inline(F.array(*[column(i, label) for i, label in enumerate(df.columns)])))


def _distinct(name: str, df: DataFrame, label: str) -> DataFrame:
    """Number of distinct filled values of one column."""
    values = df.select(df[label].alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.agg(F.lit(name).alias("table_name"), F.lit(label).alias("column_name"), F.count(F.lit(1)).alias("n_distinct"))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``: rows, NULLs, exact number of distinct values, and range as text.

    Each column is counted on its own, so a task holds values of one column only,
    without its name.  Tasks first drop repeated values, so a column with few values,
    or one very frequent value, hardly costs a shuffle.
    """
    ranges = reduce(DataFrame.unionByName, [_ranges(name, df) for name, df in tables.items()])
    distinct = reduce(DataFrame.unionByName, [_distinct(name, df, label) for name, df in tables.items() for label in df.columns])
    joined = ranges.join(distinct, ["table_name", "column_name"], "left")
    return joined.select(
        "table_name", "column_name", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "min_value", "max_value"
    )
