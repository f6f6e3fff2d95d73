"""Row numbering that survives hot keys.

``row_number() OVER (PARTITION BY k ORDER BY s)`` puts every row of one key
into one task, and adaptive execution cannot split a window partition.  A
shared account or a NULL customer can hold a large share of all orders, so
keys above ``hot_rows`` rows are numbered by a distributed method instead:

1. the hot rows are range-partitioned and sorted on ``(k, s)``, so the global
   order is (partition, position in partition);
2. a position id is attached and the result is written once to the shared
   folder, so every later use sees the same ids even after a lost executor;
3. the per-partition row counts (one row per partition) give each partition's
   offset, hence every row's global position;
4. a key's numbers are its global positions minus the first one, plus one.

Normal keys use the plain window.  The set of hot keys is bounded by
``total rows / hot_rows`` and is broadcast only below a proven size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.workspace import materialize

#: Keys with more rows than this are numbered by the distributed method.
HOT_KEY_ROWS = 2_000_000
#: At most this many hot keys are broadcast; more use a shuffle join.
HOT_KEYS_BROADCAST = 100_000

_POS_BITS = 33


def _renamed_keys(df: DataFrame, keys: list[str], *extra: str) -> DataFrame:
    """``df`` with its key columns renamed, so a self-join needs no qualifiers."""
    return df.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], *extra)


def _null_safe_on(keys: list[str]) -> Column:
    cond = None
    for i, k in enumerate(keys):
        e = F.col(k).eqNullSafe(F.col(f"__key{i}"))
        cond = e if cond is None else cond & e
    return cond


def _drop_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.drop(*[f"__key{i}" for i in range(len(keys))])


def global_positions(df: DataFrame, sort_exprs: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``__gpos``, the 0-based position of each row in the total order.

    Distributed: no step moves all rows into one task.  The order must be
    total (or equal rows interchangeable).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = "__mid"
    ided = materialize(
        df.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(mid, F.monotonically_increasing_id()),
        "positions",
    )
    ided = ided.withColumn("__pid", F.shiftright(F.col(mid), _POS_BITS)).withColumn(
        "__pos", F.col(mid).bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    sizes = ided.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    return (
        ided.join(F.broadcast(offsets), "__pid")
        .withColumn("__gpos", F.col("__off") + F.col("__pos"))
        .drop(mid, "__pid", "__pos", "__off")
    )


def _distributed_row_number(
    df: DataFrame, keys: list[str], order: list[Column], out: str, broadcast_starts: bool = True
) -> DataFrame:
    key_sort = [F.col(k).asc_nulls_first() for k in keys]
    pos = global_positions(df, key_sort + order)
    if not keys:
        return pos.withColumn(out, F.col("__gpos") + 1).drop("__gpos")
    starts = _renamed_keys(pos.groupBy(*keys).agg(F.min("__gpos").alias("__start")), keys, "__start")
    # One row per hot key: broadcast only when the caller proved few keys.
    starts = F.broadcast(starts) if broadcast_starts else starts
    joined = _drop_keys(pos.join(starts, _null_safe_on(keys), "inner"), keys)
    return joined.select(*df.columns, (F.col("__gpos") - F.col("__start") + 1).alias(out))


def row_number_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    out: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``out``: ``row_number() OVER (PARTITION BY keys ORDER BY order)`` as bigint.

    NULL keys form one group.  Keys holding more than ``hot_rows`` rows are
    numbered without putting them into a single task.
    """
    if not keys:
        return _distributed_row_number(df, [], order, out)
    window = Window.partitionBy(*keys).orderBy(*order)

    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot = _renamed_keys(counts.where(F.col("__n") > hot_rows), keys, F.lit(True).alias("__hot"))
    n_hot = hot.count()
    if n_hot == 0:
        return df.withColumn(out, F.row_number().over(window).cast("long"))

    few = n_hot <= HOT_KEYS_BROADCAST
    hot_side = F.broadcast(hot) if few else hot
    # Both branches read the split rows; writing them once keeps the input
    # plan from being computed twice.
    marked = materialize(_drop_keys(df.join(hot_side, _null_safe_on(keys), "left"), keys), "hot_split")
    normal = marked.where(F.col("__hot").isNull()).drop("__hot")
    heavy = marked.where(F.col("__hot")).drop("__hot")
    numbered_normal = normal.withColumn(out, F.row_number().over(window).cast("long"))
    numbered_heavy = _distributed_row_number(heavy, keys, order, out, broadcast_starts=few)
    return numbered_normal.unionByName(numbered_heavy)


def ntile_from_position(pos: Column, total: Column, buckets: int) -> Column:
    """SQL ``NTILE(buckets)`` of the row at 0-based ``pos`` among ``total`` rows.

    Buckets differ in size by at most one, the larger ones first.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (
        F.when(pos < big, F.floor(pos / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
