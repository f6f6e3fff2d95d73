"""Shards along a Hilbert curve, so that filters on any of several columns skip files.

Each metadata dimension is cut into equally filled ranges, which makes every
row a cell of a small cube.  The Hilbert curve visits neighbouring cells one
after another; rows sorted along it and cut into runs of equal length give
shards with narrow ranges in all dimensions at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordermart.operators.ranking import global_positions
from ordermart.workspace import materialize

SHARDS = 8
#: Each dimension is cut into 2 to the power of this many ranges.
BITS = 4
DIMENSIONS = ("lang", "source", "n_chars")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell with integer coordinates below ``2 ** bits``.

    Turns the coordinates level by level, from the coarsest bit to the finest,
    then reads their Gray code.
    """
    n = len(cells)

    def turn(axes: Column, step: Column) -> Column:
        i = (step % n).cast("int")
        bit = F.call_function("shiftleft", F.lit(1), F.lit(bits - 1) - F.floor(step / n).cast("int"))
        first, own = F.get(axes, F.lit(0)), F.get(axes, i)
        swapped = first.bitwiseXOR(own).bitwiseAND(bit - 1)
        turned = own.bitwiseAND(bit) != 0
        return F.transform(
            axes,
            lambda axis, at: F.when((at == 0) & turned, axis.bitwiseXOR(bit - 1))
            .when(~turned & ((at == 0) | (at == i)) & (i != 0), axis.bitwiseXOR(swapped))
            .otherwise(axis),
        )

    def gray(axes: Column) -> Column:
        # Each axis takes in all before it; the last one then decides which low bits flip everywhere.
        running = F.transform(
            axes, lambda axis, at: F.aggregate(F.slice(axes, 1, at + 1), F.lit(0), lambda total, x: total.bitwiseXOR(x))
        )
        return _with(running, flip)

    def flip(axes: Column) -> Column:
        def add(total: Column, b: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1), b)
            return F.when(F.element_at(axes, -1).bitwiseAND(bit) != 0, total.bitwiseXOR(bit - 1)).otherwise(total)

        levels = F.sequence(F.lit(1), F.lit(bits - 1)) if bits > 1 else F.array().cast("array<int>")
        return _with(F.aggregate(levels, F.lit(0), add), lambda flips: F.transform(axes, lambda axis: axis.bitwiseXOR(flips)))

    def interleave(axes: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(n * bits - 1)),
            F.lit(0).cast("long"),
            lambda index, k: index * 2
            + F.call_function("shiftright", F.get(axes, (k % n).cast("int")), F.lit(bits - 1) - F.floor(k / n).cast("int")).bitwiseAND(1),
        )

    start = F.array(*[cell.cast("int") for cell in cells])
    turned = F.aggregate(F.sequence(F.lit(0), F.lit((bits - 1) * n - 1)), start, turn) if bits > 1 else start
    return _with(_with(turned, gray), interleave)


def quantise(rows: DataFrame, column: str, out: str, bits: int = BITS) -> DataFrame:
    """``rows`` with ``out``, the range from 0 to ``2 ** bits - 1`` that ``column`` falls in.

    Numbers are cut so that ranges hold about as many rows; other values so that
    ranges hold about as many distinct values, in their order.  NULL is in range 0.
    """
    ranges = 1 << bits
    if isinstance(rows.schema[column].dataType, NumericType):
        cuts = rows.agg(F.percentile_approx(column, [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
        above = sum((F.when(F.col(column) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
        return rows.withColumn(out, above)
    values = materialize(rows.where(F.col(column).isNotNull()).select(F.col(column).alias("__value")).distinct(), "values")
    count = values.count()
    placed = global_positions(values, [F.col("__value")])
    placed = placed.select("__value", F.floor(F.col("__gpos") * ranges / max(count, 1)).cast("int").alias(out))
    joined = rows.join(materialize(placed, "ranges"), F.col(column) == F.col("__value"), "left")
    return joined.drop("__value").withColumn(out, F.coalesce(out, F.lit(0)))


def shard(rows: DataFrame, dimensions: tuple[str, ...], ties: list[Column], shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``hilbert``, ``shard`` and ``slot``.

    Shards hold equally many rows, give or take one; ``slot`` counts from 0
    within a shard, in curve order.  ``ties`` orders rows of one cell.
    ``rows`` is read several times: pass a stored table.
    """
    total = rows.count()
    cells = [f"__cell{i}" for i in range(len(dimensions))]
    for dimension, cell in zip(dimensions, cells):
        rows = quantise(rows, dimension, cell)
    curved = rows.withColumn("hilbert", hilbert_index([F.col(cell) for cell in cells])).drop(*cells)
    placed = global_positions(curved, [F.col("hilbert"), *ties])
    number = F.floor(F.col("__gpos") * shards / max(total, 1)).cast("int")
    first = F.ceil(number.cast("long") * total / shards)
    return placed.withColumn("shard", number).withColumn("slot", F.col("__gpos") - first).drop("__gpos")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows that have ``shard`` and ``slot`` to new folders ``shard=0``, ``shard=1`` and so on.

    Rows stay in curve order, so every file and row group holds narrow ranges of all
    dimensions, and a reader's filters on any of them skip most of the data.  ``shard``
    has placed neighbours on the curve in the same partition already; nothing is shuffled.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shard and slot of every document, by language, source and length.

    A NULL text has size 1, and NULL metadata comes first.  Rows in the same cell are in
    order of id, checksum and size; those that share all three can swap slots.
    """
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    narrow = docs.select(
        "doc_id",
        *DIMENSIONS,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shard(materialize(narrow, "shard_rows"), DIMENSIONS, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "hilbert"
    )


def shard_corpus(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """The documents with ``shard`` and ``slot``, in place of columns of these names."""
    kept = [name for name in docs.columns if name not in ("shard", "slot")]
    own = "__own_hilbert"
    placed = shard(docs.select(*kept).withColumnRenamed("hilbert", own), DIMENSIONS, [F.col("doc_id")])
    return placed.select(*[F.col(own).alias(name) if name == "hilbert" else F.col(name) for name in kept], "shard", "slot")
