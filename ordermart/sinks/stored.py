"""Stored tables that change a little at a time and keep their versions.

A table is a log of versions and a set of immutable folders.  Each version lists
its folders, oldest first, and what every folder replaces of those before it:
nothing, the rows with the same keys, older rows with the same key, or the rows of a range of days.  A small change
so writes its own rows only, and data outside it is never rewritten.  As soon as
``FANOUT`` changes of about the same size follow each other, they are merged into one,
so a version has few folders, and a changed row is rewritten a few times only.

A version counts from the moment it is in the log.  A write that fails before leaves
a folder that no version names.  One writer at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.frames import literal_rows
from ordermart.operators.versions import latest_by_key
from ordermart.workspace import COMPRESSION, note_written, path_exists, remove_folder

FANOUT = 4
#: Merges after which a change counts as large as the whole table was at first.
WHOLE = 9


class StoredTable:
    """The table in the folder ``root``; ``versions`` are those that can be read, newest last.

    ``progress`` is what the writer wants to remember with the newest version, such as
    the loads that it holds.  With ``keep``, each change forgets all but that many versions.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep
        self.step, self.versions, self.progress = 0, [], {}
        if path_exists(spark, f"{self.root}/_log"):
            last = spark.read.parquet(f"{self.root}/_log").orderBy(F.col("step").desc()).first()
            self.step, self.versions, self.progress = last["step"], json.loads(last["versions"]), json.loads(last["progress"])

    def read(self, version: int = -1) -> DataFrame:
        """The rows of one of ``versions``, the newest by default."""
        return self._rows(self.versions[version]["parts"])

    def replace(self, rows: DataFrame, label: str = "", progress: dict | None = None) -> None:
        """Make ``rows`` the whole table."""
        self._commit([self._write(rows, level=WHOLE)], label, progress)

    def append(self, rows: DataFrame, label: str = "", progress: dict | None = None) -> None:
        """Add ``rows`` to the table."""
        self._change(rows, {}, label, progress)

    def upsert(
        self, rows: DataFrame, key: str | list[str], label: str = "", progress: dict | None = None, newest: str | None = None
    ) -> None:
        """Put ``rows`` in the place of all rows that share a ``key`` (one or more columns) with them.

        With ``newest``, a column, the row with its greatest value stays for each key (a
        single column), be it stored or in ``rows``.  Stored rows are not read for it, as
        readers compare them: the cost is that of ``rows``, however large the table is.
        """
        if newest:
            self._change(latest_by_key(rows, key, newest), {"key": [key], "newest": newest}, label, progress)
        else:
            self._change(rows, {"key": [key] if isinstance(key, str) else key}, label, progress)

    def replace_days(self, rows: DataFrame, column: str, first: str, last: str, label: str = "", progress: dict | None = None) -> None:
        """Put ``rows`` in the place of all rows with a ``column`` from day ``first`` to ``last``; other days stay as stored."""
        inside = F.coalesce(F.col(column).between(first, last), F.lit(False))
        checked = rows.withColumn(column, F.when(inside, F.col(column)).otherwise(F.raise_error(F.lit("a row is outside the days to replace"))))
        self._commit([*self._parts(), {**self._write(checked, level=0), "days": column, "first": first, "last": last}], label, progress)

    def clean_up(self, keep: int = 2) -> tuple[list[str], list[str]]:
        """Forget all but the last ``keep`` versions, and remove the folders that none of them needs.

        Returns the folders removed and those left.  Only folders that this process
        wrote are removed; the others are for the retention job of the storage.
        """
        if len(self.versions) > keep:
            self.versions = self.versions[-keep:]
            self._record()
        needed = {part["folder"] for version in self.versions for part in version["parts"]}
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/data")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [status.getPath() for status in files.listStatus(path)] if files.exists(path) else []
        removed, left = [], []
        for folder in sorted(found, key=lambda p: p.getName()):
            name = folder.getName()
            if name in needed:
                continue
            (removed if remove_folder(self.spark, f"{self.root}/data/{name}") else left).append(name)
        return removed, left

    def _parts(self) -> list[dict]:
        return self.versions[-1]["parts"] if self.versions else []

    def _rows(self, parts: list[dict]) -> DataFrame:
        rows, merged = None, None
        for part in parts:
            new = self.spark.read.schema(StructType.fromJson(part["schema"])).parquet(f"{self.root}/data/{part['folder']}")
            law = (part["key"][0], part["newest"]) if "newest" in part else None
            if merged and merged != law:
                rows, merged = latest_by_key(rows, *merged), None
            if rows is not None and law:
                # Compared once, after the last folder of this kind.
                merged = law
            elif rows is not None and "key" in part:
                keys = new.select(*[F.col(c).alias(f"__{c}") for c in part["key"]])
                rows = rows.join(keys, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in part["key"]], "left_anti")
            elif rows is not None and "days" in part:
                day = F.col(part["days"])
                rows = rows.where(day.isNull() | ~day.between(part["first"], part["last"]))
            rows = new if rows is None else rows.unionByName(new)
        return latest_by_key(rows, *merged) if merged else rows

    def _change(self, rows: DataFrame, how: dict, label: str, progress: dict | None) -> None:
        parts = [*self._parts(), {**self._write(rows, level=0 if self._parts() else WHOLE), **how}]
        level, law = 0, (how.get("key"), how.get("newest"))
        while len(parts) > FANOUT and all(p["level"] == level and (p.get("key"), p.get("newest")) == law and "days" not in p for p in parts[-FANOUT:]):
            level += 1
            parts = [*parts[:-FANOUT], {**self._write(self._rows(parts[-FANOUT:]), level=level), **how}]
        self._commit(parts, label, progress)

    def _write(self, rows: DataFrame, level: int) -> dict:
        folder = uuid.uuid4().hex
        rows.write.parquet(note_written(f"{self.root}/data/{folder}"), compression=COMPRESSION)
        return {"folder": folder, "schema": rows.schema.jsonValue(), "level": level}

    def _commit(self, parts: list[dict], label: str, progress: dict | None) -> None:
        self.versions = [*self.versions, {"label": label, "parts": parts}][-(self.keep or 0) :]
        self.progress = self.progress if progress is None else progress
        self._record()

    def _record(self) -> None:
        self.step += 1
        row = (self.step, json.dumps(self.versions), json.dumps(self.progress))
        literal_rows(self.spark, "step long, versions string, progress string", [row]).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
