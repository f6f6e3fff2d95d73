"""Line deduplication: a line found in several documents stays only in the first one.

The lines seen so far are kept as runs: tables of line hashes, sorted and dealt into the
same buckets, each with the document that keeps the line.

* A new batch of documents is reduced to its distinct lines and merge-joined with the runs.
  Lines that no run has are new and become a run of their own.
* Runs form levels.  As soon as a level holds ``FANOUT`` runs, they are merged into one run
  of the next level, so a line is rewritten a few times only, and a batch meets few runs.
* As all runs share their buckets, a batch is shuffled but the runs never are.

Lines compare without white space around them and with A-Z in lower case, by two 64-bit
hashes.  Only lines of ``LEAST_CHARS`` characters or more are looked at.  The first document
is the one of the earliest batch, and in a batch the one with the smallest id.  Documents
that share an id, or have none, count as one; within a batch, one without an id comes last.
A NULL text is like an empty one: one line without characters.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import literal_rows
from ordermart.sinks.publish import ensure_database
from ordermart.workspace import path_exists, workspace

LEAST_CHARS = 10
#: Batches that a whole table is cut into, by document id.
BATCHES = 8
#: Runs of a level that are merged into one of the next.
FANOUT = 4
#: Distinct lines that one bucket of a run should hold.
BUCKET_LINES = 4_000_000
#: At most so many lines are frequent enough to be joined without a shuffle.
FREQUENT_LINES = 100_000

DATABASE = "line_runs"
KEY = ["high", "low"]
_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line as it is compared: no white space around it, A-Z in lower case."""
    bare = F.trim(line, F.lit(_SPACE))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def text_lines(docs: DataFrame, key: str, text: str, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc``, ``text_hash``, ``at`` (from 0) and the two hashes of every line that can be dropped."""
    lines = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.select("doc", "text_hash", "at", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= least_chars)
    return lines.select("doc", "text_hash", "at", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low"))


class LineRuns:
    """The lines of all batches so far, in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root
        self.batch, self.buckets, self.columns, self.runs = 0, buckets, "", []
        if path_exists(spark, f"{root}/_batches"):
            last = spark.read.parquet(f"{root}/_batches").orderBy(F.col("batch").desc()).first()
            self.batch, self.buckets, self.columns = last["batch"], last["buckets"], last["columns"]
            self.runs = [tuple(run.split(":")) for run in last["runs"].split()]

    def _write(self, lines: DataFrame) -> str:
        name = f"run_{uuid.uuid4().hex}"
        ensure_database(self.spark, DATABASE)
        writer = lines.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
        writer.option("path", f"{self.root}/{name}").saveAsTable(f"{DATABASE}.{name}", format="parquet")
        return name

    def _open(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(f"{DATABASE}.{name}"):
            # Written by an earlier session: the files are there, the name is not.
            ensure_database(self.spark, DATABASE)
            by = ", ".join(KEY)
            self.spark.sql(
                f"CREATE TABLE {DATABASE}.{name} ({self.columns}) USING parquet "
                f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {self.buckets} BUCKETS LOCATION '{self.root}/{name}'"
            )
        return self.spark.table(f"{DATABASE}.{name}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch; its distinct lines with ``keeper``, ``repeated`` and their number ``n`` in the batch.

        Adding a batch again gives the same keepers and no new line.
        """
        found = lines.groupBy(*KEY).agg(
            F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("doc").alias("with_id"), F.count("*").alias("n")
        )
        several = (F.col("first") != F.col("last")) | ((F.col("with_id") > 0) & (F.col("with_id") < F.col("n")))
        known, keeper = F.lit(False), F.col("first")
        for i, (_, name) in enumerate(self.runs):
            run = self._open(name).where(~F.col("known")).select(*KEY, F.col("keeper").alias(f"keeper{i}"), F.lit(True).alias(f"in{i}"))
            found = found.join(run.hint("merge"), KEY, "left")
            here = F.col(f"in{i}").isNotNull()
            known, keeper = known | here, F.when(here, F.col(f"keeper{i}")).otherwise(keeper)
        repeated = F.coalesce(several, F.lit(False)) | known
        found = found.select(*KEY, keeper.alias("keeper"), repeated.alias("repeated"), "n", known.alias("known"))
        self.columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields)
        name = self._write(found)
        self.runs.append(("0", name))
        self._compact()
        self.batch += 1
        record = (self.batch, self.buckets, self.columns, " ".join(map(":".join, self.runs)))
        row = literal_rows(self.spark, "batch long, buckets int, columns string, runs string", [record])
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_batches")
        return self._open(name)

    def _compact(self) -> None:
        level = 0
        while len(full := [run for run in self.runs if run[0] == str(level)]) >= FANOUT:
            tables = [self._open(name).where(~F.col("known")) for _, name in full]
            merged = tables[0]
            for table in tables[1:]:
                merged = merged.unionByName(table)
            level += 1
            self.runs = [run for run in self.runs if run not in full] + [(str(level), self._write(merged))]


def dropped_lines(lines: DataFrame, keepers: DataFrame, on: list[str], total: int) -> DataFrame:
    """``doc``, ``text_hash`` and the places ``dropped`` of all lines that another document keeps.

    Lines that are so frequent that there can only be ``FREQUENT_LINES`` of them are
    looked up in every task; the rest meets its keepers by a shuffle.
    """
    keepers = keepers.where("repeated").select(*on, "keeper", "n")
    often = F.col("n") > max(1000, total // FREQUENT_LINES)
    frequent = F.broadcast(keepers.where(often).drop("n"))
    found = lines.join(frequent, on).unionByName(lines.join(frequent, on, "left_anti").join(keepers.where(~often).drop("n"), on))
    gone = found.where(~F.col("keeper").eqNullSafe(F.col("doc")))
    return gone.groupBy("doc", "text_hash").agg(F.collect_set("at").alias("dropped"))


def without_lines(docs: DataFrame, key: str, text: str, dropped: DataFrame) -> DataFrame:
    """``docs`` with ``__lines`` and ``__dropped`` (their numbers) and ``__kept``, the text without its dropped lines."""
    same = F.col(key).eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__hash"))
    gone = dropped.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__gone"))
    joined = docs.join(gone, same, "left")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    cut = F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n")
    return joined.select(
        *[docs[c] for c in docs.columns],
        F.size(lines).cast("long").alias("__lines"),
        F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("__dropped"),
        F.when(F.col("__gone").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(cut).alias("__kept"),
    )


def _line_schema(docs: DataFrame, key: str) -> str:
    return f"doc {docs.schema[key].dataType.simpleString()}, text_hash long, at int, high long, low long"


def _batch_starts(ids: DataFrame, batches: int) -> list:
    """Ids at which the second and later batches begin, so that all hold about as many rows."""
    ranges = ids.where(F.col("doc").isNotNull()).repartitionByRange(4 * batches, "doc").groupBy(F.spark_partition_id().alias("p"))
    starts = sorted(row["start"] for row in ranges.agg(F.min("doc").alias("start")).collect())[1:]
    return [starts[len(starts) * i // batches] for i in range(1, batches)] if len(starts) >= batches else starts


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents without the lines that a document with a smaller id has; columns as in ``without_lines``."""
    spark = docs.sparkSession
    starts = _batch_starts(docs.select(F.col(key).alias("doc")), BATCHES)
    batch = sum((F.when(F.col("doc") < F.lit(start), 0).otherwise(1) for start in starts), F.lit(0))
    folder = workspace(spark, "scratch", f"line-runs-{uuid.uuid4().hex}")
    text_lines(docs, key, text).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(f"{_line_schema(docs, key)}, batch int").parquet(f"{folder}/lines")

    total = lines.count()
    runs = LineRuns(spark, f"{folder}/runs", max(8, -(-total // BUCKET_LINES)))
    keepers = None
    for number in range(len(starts) + 1):
        own = runs.add(lines.where(F.col("batch") == number).drop("batch")).withColumn("batch", F.lit(number))
        keepers = own if keepers is None else keepers.unionByName(own)
    return without_lines(docs, key, text, dropped_lines(lines, keepers, ["batch", *KEY], total))


def document_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of lines, of dropped lines, and a digest of what stays, for every document."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", F.col("__lines").alias("n_lines"), F.col("__dropped").alias("n_dropped"), F.sha2("__kept", 256).alias("kept_sha256")
    )
