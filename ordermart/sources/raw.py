"""Readers for the raw exports.

Raw tables live as Parquet under one folder (``<dir>/<table>.parquet``), or as
tables of a raw schema in the session catalog.  Both paths apply the declared
schema, so column pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.schemas import RAW_SCHEMAS, raw_schema

RAW_TABLES = tuple(RAW_SCHEMAS)

#: Default name of the catalog schema that holds the raw tables.
RAW_SCHEMA_NAME = "shop_raw"


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw table from ``<raw_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(raw_schema(table)).parquet(raw_path(raw_dir, table))


def read_raw_tables(spark: SparkSession, raw_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """Several raw tables by name."""
    return {t: read_raw(spark, raw_dir, t) for t in tables}


def register_sources(
    spark: SparkSession, raw_dir: str, schema: str = RAW_SCHEMA_NAME, tables=RAW_TABLES
) -> list[str]:
    """Register the raw Parquet exports as external tables of a catalog schema.

    The tables point at the existing files; no row is copied.  Registering
    again re-points them, so a moved export only needs a second call.
    Returns the qualified table names.
    """
    from ordermart.sinks.publish import ensure_database

    ensure_database(spark, schema)
    names = []
    for t in tables:
        name = f"`{schema}`.`{t}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            f"{schema}.{t}", path=raw_path(raw_dir, t), source="parquet", schema=raw_schema(t)
        )
        names.append(f"{schema}.{t}")
    return names


def read_source(spark: SparkSession, table: str, schema: str = RAW_SCHEMA_NAME) -> DataFrame:
    """A raw table by name from the raw schema of the catalog, columns as declared."""
    declared = raw_schema(table)
    df = spark.table(f"`{schema}`.`{table}`")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
