"""Current versions and de-duplication of re-delivered exports.

Orders may arrive several times: exact re-deliveries, and corrections with a
later ``loaded_at``.  The current version of an order is its row with the
greatest ``loaded_at``.  All reductions here are single ``groupBy``
aggregations over a struct, which combine map-side before the shuffle and
pick the same row however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be copies; ties among them are broken
    by the remaining columns, so the answer never depends on row order.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias("__v"), *[F.col(c) for c in rest])).alias("__best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"__best.{c}").alias(c) for c in rest], F.col("__best.__v").alias(version)).select(
        *df.columns
    )


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders reduced to the current version of each order id."""
    return latest_by_key(raw_orders, "id", "loaded_at")


def dedupe_items(raw_items: DataFrame) -> DataFrame:
    """One row per item id; rows sharing an id are identical copies."""
    return latest_by_key(raw_items, "id", "loaded_at")


def dedupe_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer id, preferring a non-NULL name (the greatest one)."""
    return raw_customers.groupBy(F.col("id").alias("customer_id")).agg(F.max("name").alias("customer_name"))


def known_as_of(raw_orders: DataFrame, as_of) -> DataFrame:
    """Current versions as the warehouse knew them before ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return current_orders(raw_orders.where(F.col("loaded_at") < cutoff))


def first_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``version``, as ``latest_by_key`` has the greatest."""
    rest = [c for c in df.columns if c not in (key, version)]
    out = df.groupBy(key).agg(F.min(F.struct(F.col(version).alias("__v"), *[F.col(c) for c in rest])).alias("__first"))
    return out.select(*[F.col(c) if c == key else F.col("__first.__v" if c == version else f"__first.{c}").alias(c) for c in df.columns])


def version_periods(df: DataFrame, key: str = "id", version: str = "loaded_at") -> DataFrame:
    """One row per ``key`` and ``version``, with ``opened``, ``valid_from`` and ``valid_to``.

    A version that only repeats the one before it has not ``opened`` a period of its
    own; ``valid_to`` is the start of the key's next period, NULL for the last.  Rows
    equal in key and version count once.  A key's versions are few, so each key is
    sorted in one task.
    """
    rest = [c for c in df.columns if c not in (key, version, "opened", "valid_from", "valid_to")]
    once = df.groupBy(key, version).agg(F.max(F.struct(*rest)).alias("__row"))
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    before = F.lead("__row").over(newest_first)
    is_first = F.lead(F.lit(1)).over(newest_first).isNull()
    marked = once.withColumn("opened", is_first | ~before.eqNullSafe(F.col("__row")))
    later = F.last(F.when(F.col("opened"), F.col(version)), ignorenulls=True)
    valid_to = later.over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    return marked.select(
        key, *[F.col(f"__row.{c}").alias(c) for c in rest], version, "opened", F.col(version).alias("valid_from"), valid_to.alias("valid_to")
    )
