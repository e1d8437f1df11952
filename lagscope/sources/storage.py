"""Where jobs keep checkpoints, intermediate tables and stream outputs.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder, because a machine-local folder is invisible to the
executors of a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(for example on HDFS or an object store)"
        )
    root = tempfile.mkdtemp(prefix="lagscope-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the working folder, unique to one run of a job."""
    return f"{work_root(spark)}/lagscope/{purpose}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system its path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, with those above it, unless it exists."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside a folder, in order; none if it does not exist."""
    if not exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())
