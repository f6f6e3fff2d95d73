"""Shared pieces of the streaming jobs.

Sources are file streams with a declared schema (never inferred).  Sinks
that hold merged state are maintained in ``foreachBatch``: each micro-batch
writes new version folders of its tables, then records the batch id and the
versions in a commit log.  A micro-batch replayed after a failure finds its
id already committed and is skipped, so a restart neither loses nor
double-counts a row; the stream checkpoint records source progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import empty, literal_rows, schema_of
from ordermart.operators.joins import BROADCAST_MAX_ROWS, fits_rows
from ordermart.sources import raw_schema
from ordermart.sources.raw import raw_path
from ordermart.workspace import path_exists, source_tag, workspace

_COMMIT_SCHEMA = "batch_id long, versions map<string,string>, outputs map<string,string>"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def raw_stream(spark: SparkSession, raw_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw export as an append-only file stream with its declared schema.

    ``<raw_dir>/<table>.parquet`` may be a folder of part files or one file;
    new files landing there are picked up by later micro-batches.  By default
    a trigger takes every new file, so the per-batch merge cost is paid once
    per trigger; ``files_per_batch`` caps it.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = raw_path(raw_dir, table)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(raw_dir.rstrip("/"))


class StreamStore:
    """Stored tables of one streaming job, with an exactly-once commit log."""

    def __init__(self, spark: SparkSession, raw_dir: str, job: str):
        self.spark = spark
        self.job = job
        self.root = workspace(spark, "streams", source_tag(raw_dir), job)
        self.checkpoint = f"{self.root}/checkpoint"
        self.log = f"{self.root}/_commits"

    def last(self) -> tuple[int, dict]:
        """The last committed batch and its versions; (-1, {}) only if nothing was ever committed."""
        if not path_exists(self.spark, self.log):
            return -1, {}
        row = (
            self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.log)
            .orderBy(F.col("batch_id").desc()).limit(1).collect()
        )
        return (row[0].batch_id, dict(row[0].versions)) if row else (-1, {})

    def commit(self, batch_id: int, versions: dict, outputs: dict | None = None) -> None:
        """Record a finished batch: its state versions and the output attempts it wrote."""
        literal_rows(self.spark, _COMMIT_SCHEMA, [(batch_id, versions, outputs or {})]).coalesce(1).write.mode(
            "append"
        ).parquet(self.log)

    def write_output(self, df: DataFrame, name: str, batch_id: int) -> str:
        """Write one attempt of a batch's output rows into a fresh folder; return the attempt.

        Nothing is overwritten: a replayed batch writes a new attempt, and
        only the attempt named in the batch's commit record is ever read.
        """
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch={batch_id}/attempt={attempt}")
        return attempt

    def read_output(self, name: str, schema: str) -> DataFrame:
        """The committed attempt of every batch of output ``name``."""
        if not path_exists(self.spark, self.log) or not path_exists(self.spark, f"{self.root}/{name}"):
            return empty(self.spark, schema)
        log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.log)
        chosen = log.select(
            F.col("batch_id").alias("__batch"), F.col("outputs")[name].alias("__attempt")
        ).where(F.col("__attempt").isNotNull())
        files = self.spark.read.schema(f"{schema}, batch long, attempt string").parquet(f"{self.root}/{name}")
        side = F.broadcast(chosen) if fits_rows(chosen, BROADCAST_MAX_ROWS) else chosen
        kept = files.join(side, (files["batch"] == side["__batch"]) & (files["attempt"] == side["__attempt"]))
        return kept.select(*schema_of(schema).fieldNames())


def run_available(stream: DataFrame, store: StreamStore, handler, name: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", store.checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
