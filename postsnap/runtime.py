"""Session-level helpers: shared work folders, file markers, balanced writes.

Every folder this library writes on its own account (staging folders, sink
table locations, streaming checkpoints) lives under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session that has no such
setting gets a fresh temporary folder, so tests stay self-contained.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for this library's own output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new temporary folder is made and registered
    as the checkpoint folder; on a cluster an unset value is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="postsnap-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of everything directly in a folder."""
    fs, p = _fs_path(spark, path)
    return sorted(entry.getPath().toString() for entry in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file at ``path``."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file, or None if it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_by(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cluster rows by ``columns`` for a partitioned write, in tasks of even size.

    Adaptive execution splits a large value (a busy day, the hot author's
    table) over as many tasks as its size needs, and merges small ones.
    """
    return df.hint("rebalance", *columns)
