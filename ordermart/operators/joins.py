"""Join helpers that stay fast when keys are skewed or NULL.

* ``fits_rows`` proves a bound on a side before it is broadcast.
* ``left_join`` keeps every left row.  When the right side is not broadcast,
  left rows with a NULL key (which can never match) are spread over many
  shuffle partitions by a deterministic hash instead of all landing in the
  partition of NULL; at scale that partition would otherwise hold every
  NULL-keyed row of the table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimension sides up to this many rows are broadcast (a few MB at most).
BROADCAST_MAX_ROWS = 1_000_000


def fits_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def spread_key(df: DataFrame, key: str, buckets: int = 256) -> "F.Column":
    """The join key as a string, with NULLs replaced by one of ``buckets`` salt values.

    The salt is a hash of the whole row, so a recomputed task sends every row
    to the same partition again.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    return F.when(F.col(key).isNull(), F.concat(F.lit("\u0000null:"), salt.cast("string"))).otherwise(
        F.col(key).cast("string")
    )


def left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_key: str | None = None,
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
    size_bound: DataFrame | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left.key = right.right_key``; NULL keys never match.

    The right key column is dropped from the result; other right columns must
    not clash with left ones.  ``broadcast_max_rows`` broadcasts the right side
    when it is proven to have at most that many rows; ``None`` never does.
    ``size_bound`` is a cheaper DataFrame with at least as many rows as
    ``right`` (such as the input of an aggregate), counted instead of it.
    """
    right_key = right_key or key
    rk = "__right_key"
    r = right.withColumnRenamed(right_key, rk)
    proof = right if size_bound is None else size_bound
    if broadcast_max_rows is not None and fits_rows(proof, broadcast_max_rows):
        joined = left.join(F.broadcast(r), F.col(key) == F.col(rk), "left")
    else:
        lk, filled = "__left_key", "__filled"
        l = left.withColumns({lk: spread_key(left, key), filled: F.col(key).isNotNull()})
        is_text = dict(left.dtypes)[key] == "string"
        if is_text:
            # The spread key holds the text already; a second copy would only make the shuffle larger.
            l = l.drop(key)
        joined = l.join(r, (F.col(lk) == F.col(rk).cast("string")) & F.col(filled), "left")
        if is_text:
            joined = joined.withColumn(key, F.when(F.col(filled), F.col(lk)))
        joined = joined.select(*left.columns, *[c for c in r.columns if c != rk])
    return joined.drop(rk)
