"""Shared storage for stored tables, checkpoints and stream state.

Everything this library writes goes under one root: the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session.  Only a local session (tests, a laptop) that leaves it unset gets a
fresh folder of its own; a cluster session without it is refused, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}

#: Version of the layout of stored state.  Stored tables, merge logs and
#: stream state of another layout live in another folder and are never read.
STATE_LAYOUT = "5"

#: Compression of stored rows.  Ids are random hexadecimal text, which zstd halves and snappy does not.
COMPRESSION = "zstd"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        return spark.conf.get(key, None) or None
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (for example on HDFS or an "
            "object store) for stored tables and checkpoints"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="ordermart-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for this library's tables and state."""
    return "/".join(
        [shared_root(spark), "ordermart", f"layout-{STATE_LAYOUT}", *[p.strip("/") for p in parts if p]]
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble with the path raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


#: Folders that this process wrote, in order.  Clean-ups remove no others.
_WRITTEN: list[str] = []


def note_written(path: str) -> str:
    """Remember ``path`` as a folder that this process is about to write, and return it."""
    _WRITTEN.append(path)
    return path


def written_folders(since: int = 0) -> list[str]:
    """Folders noted so far and not removed, from number ``since`` on (``len`` of an earlier answer)."""
    return _WRITTEN[since:]


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process wrote it; False, and nothing done, for any other."""
    if path not in _WRITTEN:
        return False
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    # The place stays taken, so that numbers given out before still hold.
    _WRITTEN[_WRITTEN.index(path)] = ""
    return True


def source_tag(raw_dir: str) -> str:
    """Short stable tag of an input folder, so state of different inputs never mixes."""
    return hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]


def materialize(df, label: str = "step"):
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once, and the result carries real file sizes for the optimizer.
    The folder is scratch space of this run; it is never read again by
    another run, and ``sinks.clean_workspace`` removes it.
    """
    spark = df.sparkSession
    path = note_written(workspace(spark, "scratch", f"{label}-{uuid.uuid4().hex}"))
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)
