"""Session plumbing: shipping the package to Python workers, the shared work
folder, and small helpers for size-checked joins."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))

# Bytes of the largest key set that is broadcast to filter a big table before
# its shuffle, and what a row costs besides its values.
BROADCAST_KEY_BYTES = 64 << 20
ROW_OVERHEAD = 32


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers once per context.

    The extraction passes run package code inside tasks, so executors need
    it on their path; a zip added with ``addPyFile`` reaches every executor
    through Spark's own file distribution."""
    sc = spark.sparkContext
    if getattr(sc, "_vitrina_shipped", False):
        return
    folder = tempfile.mkdtemp(prefix="vitrina-pyfiles-")
    archive = os.path.join(folder, "vitrina.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(_PACKAGE_DIR):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._vitrina_shipped = True


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their tables and cut lineage there. Where it is unset, a session
    on the local machine gets a temporary folder; on a cluster that is an error,
    since executors could not read each other's files."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: vitrina writes its tables into the "
            "cluster's shared checkpoint folder; set it when building the session"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_folder(spark)}/vitrina/{name}-{uuid.uuid4().hex[:12]}"


def is_small(keys: DataFrame, limit: int = BROADCAST_KEY_BYTES) -> bool:
    """Whether a key set is small enough to broadcast: its measured bytes, with
    ``ROW_OVERHEAD`` for each row."""
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in keys.columns]
    held = keys.agg(F.sum(sum(widths, F.lit(ROW_OVERHEAD).cast("long")))).first()[0]
    return (held or 0) <= limit


def semi_join(big: DataFrame, keys: DataFrame, on: list[str], null_safe: bool = False,
              broadcast: bool = False) -> DataFrame:
    """Keep rows of ``big`` whose key is in ``keys`` (nulls match nulls when
    ``null_safe``). With ``broadcast`` the key set is shipped to every task so
    ``big`` is filtered where it is read; otherwise both sides shuffle on the
    key."""
    right = F.broadcast(keys) if broadcast else keys
    if not null_safe:
        return big.join(right, on, "left_semi")
    return big.join(right, null_safe_condition(big, right, on), "left_semi")


def filter_then_reduce(big: DataFrame, keys: DataFrame, on: list[str], reduce, null_safe: bool = False,
                       limit: int = BROADCAST_KEY_BYTES) -> DataFrame:
    """``reduce`` (a per-key aggregation) of the rows of ``big`` whose key is in ``keys``.

    A small key set is broadcast and filters ``big`` before the aggregation's
    shuffle. A large one is applied after the aggregation: its map-side
    partial step first collapses each hot key inside the map tasks, and the
    semi-join then reuses the aggregation's partitioning on the key."""
    if is_small(keys, limit):
        return reduce(semi_join(big, keys, on, null_safe, broadcast=True))
    return semi_join(reduce(big), keys, on, null_safe)


def null_safe_condition(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (callers
    pass only paths they created)."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def append_lines(spark: SparkSession, path: str, lines: Iterable[str], at_once: int = 10_000) -> None:
    """Write lines to a new file in order. They are stored ``at_once`` at a time; after
    a stop the file holds the lines up to some point, the last one possibly in part."""
    # A file system of its own, so that no other writer loses its checksums: a file cut
    # short would not match its own.
    shared, jpath = hadoop_fs(spark, path)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.newInstance(shared.getUri(), shared.getConf())
    fs.setWriteChecksum(False)
    try:
        out = fs.create(jpath, False)
        for block in batched(lines, at_once):
            out.write(("\n".join(block) + "\n").encode())
            out.hflush()
        out.close()
    finally:
        fs.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))
