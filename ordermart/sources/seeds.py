"""Seed CSV files: small, hand-maintained raw tables shipped as CSV.

Seeds come with CRLF line ends, an upper-case header, double-quoted fields
where a value holds a comma, quote or line break (inner quotes doubled), NULL
as an empty unquoted field, and spaces kept as typed.  They are loaded with a
declared schema, never an inferred one; a malformed row or a header that does
not match the schema fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV = {"quote": '"', "escape": '"', "header": True}


def write_seed_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one seed-style CSV file into the folder ``path``.

    A seed is a single file by nature, so the rows are gathered into one
    writer; use this for catalogue-sized tables only.
    """
    (
        df.toDF(*[c.upper() for c in df.columns])
        .coalesce(1)
        .write.mode("errorifexists")
        .options(**_CSV)
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(path)
    )
    return path


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a seed CSV with a declared schema; fail on a bad row or header.

    Header names are matched to the schema case-insensitively.  Quoted fields
    may span lines, so each file is parsed whole by one task.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
