"""Small file-system helpers on the Hadoop FileSystem of the session.

They work for any path scheme the cluster is configured for (local, HDFS,
object stores), so manifests and markers live beside the data they describe.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a directory; empty when absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a hidden sibling, then rename."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a directory tree.  Callers pass only paths they created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh local folder is made
    and set as the checkpoint folder.  On a cluster the setting is required,
    since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidekeep-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder, for one job's outputs."""
    root = shared_work_dir(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path


def move_file(spark: SparkSession, source: str, target: str, modified: float) -> None:
    """Moves a file within its file system and sets its modification time (seconds since 1970)."""
    fs, p = _fs(spark, source)
    goal = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(p, goal):
        raise OSError(f"could not move {source} to {target}")
    fs.setTimes(goal, int(modified * 1000), -1)


def plain_path(uri: str) -> str:
    """The path to read a file by, from a URI that Spark reports with encoded characters."""
    return unquote(uri)


def file_sizes(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Byte size of each file."""
    out = {}
    for path in paths:
        fs_, p = _fs(spark, path)
        out[path] = int(fs_.getFileStatus(p).getLen())
    return out
