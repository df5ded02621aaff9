"""Where jobs write: a shared folder taken from the session's ``spark.checkpoint.dir``.

On a cluster that folder must be on storage every executor can reach.  Only when it is not set
and Spark runs in local mode does this module create a temporary one (and set it on the
session), which is what tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a path usable by Spark and local Python."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tally-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, configured)
        spark.sparkContext.setCheckpointDir(configured)
    if configured.startswith("file:"):
        configured = configured[len("file:") :]
        while configured.startswith("//"):
            configured = configured[1:]
    return configured


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under :func:`shared_dir` for one run's outputs."""
    return os.path.join(shared_dir(spark), "tally", f"{label}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system Spark resolves it to."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark resolves it to."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty if it does not exist)."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


COMMITTED = "_COMMITTED"


def new_version(spark: SparkSession, base: str) -> str:
    """A new folder under ``base`` for the next version of a set of tables, unseen until published."""
    numbers = [int(name.split("-")[1]) for name in list_names(spark, base) if name.startswith("version-")]
    return os.path.join(base, f"version-{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, version: str) -> None:
    """Make all tables in the folder ``version`` current at once: one marker file decides."""
    fs, marker = _fs(spark, os.path.join(version, COMMITTED))
    fs.create(marker, False).close()


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest published version under ``base``, if any."""
    versions = sorted((os.path.join(base, n) for n in list_names(spark, base) if n.startswith("version-")), reverse=True)
    return next((v for v in versions if path_exists(spark, os.path.join(v, COMMITTED))), None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and return it (eager).

    For small derived tables that several later steps reuse, such as per-file lists.
    """
    shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under :func:`shared_dir` and read back.

    For large intermediate tables that several later steps read: they are computed once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
