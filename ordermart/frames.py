"""Small DataFrames of literal rows, built on the JVM side.

``createDataFrame`` over a Python list scans a Python-backed RDD, so using
the frame starts Python workers.  Control rows (commit records, check
names, build results) are instead built from literals, which Spark keeps
in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_of(schema: "str | T.StructType") -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _literal(value, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.MapType):
        if value is None:
            return F.lit(None).cast(data_type)
        pairs = [c for k, v in value.items() for c in (F.lit(k), F.lit(v))]
        return (F.create_map(*pairs) if pairs else F.create_map()).cast(data_type)
    return F.lit(value).cast(data_type)


def empty(spark: SparkSession, schema: "str | T.StructType") -> DataFrame:
    """A DataFrame with no rows and the given schema."""
    fields = schema_of(schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def literal_rows(spark: SparkSession, schema: "str | T.StructType", rows: list[tuple]) -> DataFrame:
    """A DataFrame of the given rows (a handful: control records, not data)."""
    fields = schema_of(schema).fields
    if not rows:
        return empty(spark, schema)
    structs = [
        F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
