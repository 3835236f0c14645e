"""Work folders for intermediate tables.

Intermediate results (materialized resolved inputs, connected-component
rounds, stream checkpoints) go to the shared folder that the cluster names
in ``spark.checkpoint.dir``, never to a machine-local temporary folder, so
that they survive the loss of an executor.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for intermediate tables"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder when not yet set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgergraph/{name}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def empty_files(spark: SparkSession, path: str) -> list[tuple[str, datetime]]:
    """Path and time of each file without content directly below ``path``; hidden ones don't count."""
    fs, jpath = _fs_path(spark, path)
    empty = [s for s in fs.listStatus(jpath) if s.isFile() and not s.getLen()]
    return [
        (s.getPath().toString(), datetime.fromtimestamp(s.getModificationTime() / 1000))
        for s in empty
        if s.getPath().getName()[0] not in "._"
    ]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, jpath = _fs_path(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "".join(r.value for r in spark.read.text(path).collect())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)
