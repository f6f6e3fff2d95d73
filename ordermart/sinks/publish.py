"""Views and atomically replaced tables.

A view is a name for a plan: it stores no rows, and later changes of its
input show through.  A table is stored: the new contents are written
completely into a fresh folder first, and only then does the name lead to
that folder.  Readers see the old complete table or the new complete table,
even if the columns change; a failure during the write leaves the old table
untouched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.workspace import COMPRESSION, note_written, remove_folder, workspace, written_folders

#: Default catalog schema of the marts.
MART_SCHEMA = "shop_marts"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view named ``name`` and return the view.

    Re-publishing replaces the definition.  Temporary views are used because a
    permanent view may not refer to temporary inputs.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_file_view(spark: SparkSession, select: str, path: str, name: str) -> DataFrame:
    """Register ``select`` over the Parquet files of ``path`` as a session view, and return the view.

    The view keeps the text of the query, so every use by name lists the files
    again: files added or replaced later show through without publishing again.
    """
    files = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {select} FROM parquet.`{files}`")
    return spark.table(name)


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a catalog schema whose folder lies under the shared root."""
    if not spark.catalog.databaseExists(database):
        location = workspace(spark, "catalog", f"{database}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def publish_table(
    df: DataFrame,
    name: str,
    database: str = MART_SCHEMA,
) -> DataFrame:
    """Store ``df`` as ``database.name``, fully replacing its previous contents and columns.

    Every publication is a stored table of its own in a schema beside the given
    one; the name is a view of the newest.  Switching the view is one catalogue
    step, so readers find the old columns with the old rows or the new with the
    new.  Returns the table read back by name.
    """
    spark = df.sparkSession
    versions = f"{database}_versions"
    ensure_database(spark, database)
    ensure_database(spark, versions)
    version = f"{name}_v{int(time.time() * 1000):013d}_{uuid.uuid4().hex[:8]}"
    location = note_written(workspace(spark, "tables", database, name, version))

    df.write.mode("errorifexists").parquet(location, compression=COMPRESSION)
    spark.catalog.createTable(f"{versions}.{version}", path=location, source="parquet", schema=df.schema)

    qualified = f"`{database}`.`{name}`"
    verb = "CREATE"
    if spark.catalog.tableExists(f"{database}.{name}"):
        if spark.catalog.getTable(f"{database}.{name}").tableType != "VIEW":
            raise ValueError(f"{database}.{name} was not published by this library; rename it first")
        verb = "ALTER"
    spark.sql(f"{verb} VIEW {qualified} AS SELECT * FROM `{versions}`.`{version}`")
    # A reader may just have looked up the version before this one, so its name stays until the next publication.
    stored = spark.sql(f"SHOW TABLES IN `{versions}` LIKE '{name}_v*'").collect()
    earlier = sorted(t["tableName"] for t in stored if len(t["tableName"]) == len(version))
    for old in earlier[:-2]:
        spark.sql(f"DROP TABLE IF EXISTS `{versions}`.`{old}`")
    return spark.table(qualified)


def clean_workspace(spark: SparkSession, database: str = MART_SCHEMA, since: int = 0) -> list[str]:
    """Remove what earlier jobs of this process left behind, and return the folders removed.

    Scratch copies go, and every version of a table of ``database`` but the one that
    its name leads to, failed writes included.  Run it between jobs: a DataFrame
    returned before may still read a scratch copy.  ``since`` (a number of
    ``written_folders``) spares what was written before.  Stored tables that keep
    versions clean up after themselves.
    """
    scratch, tables = workspace(spark, "scratch"), workspace(spark, "tables", database)
    needed, versions = set(), f"{database}_versions"
    if spark.catalog.databaseExists(versions):
        newest: dict[str, str] = {}
        for stored in sorted(t["tableName"] for t in spark.sql(f"SHOW TABLES IN `{versions}`").collect()):
            name = stored.rsplit("_v", 1)[0]
            if name in newest and f"{tables}/{name}/{newest[name]}" in written_folders(since):
                spark.sql(f"DROP TABLE `{versions}`.`{newest[name]}`")
            newest[name] = stored
        needed = {f"{tables}/{name}/{stored}" for name, stored in newest.items()}
    old = [path for path in written_folders(since) if path.startswith((f"{scratch}/", f"{tables}/")) and path not in needed]
    return [path for path in old if remove_folder(spark, path)]
