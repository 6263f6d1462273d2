"""Session-level helpers: the shared work folder, lineage cuts and small file operations.

Every job that writes side outputs (caches, submissions, metrics, model tables) writes under
the folder that ``spark.checkpoint.dir`` names, so that all executors of a cluster see it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a fresh temporary folder (as in tests);
    a cluster session raises, because a machine-local folder is invisible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            path = current
    if not path:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="reviewlab-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/reviewlab/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used where a plan must not be recomputed (range-partition boundaries, iterative fits):
    a reliable checkpoint survives lost executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---- small Hadoop FileSystem operations (work on local, HDFS and object stores) ----

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def source_version(spark: SparkSession, path: str) -> str:
    """A short text that changes when the files under ``path`` do: size and time of the last change."""
    fs, hpath = _fs_and_path(spark, path)
    status = [fs.getFileStatus(hpath), *(fs.listStatus(hpath) if fs.getFileStatus(hpath).isDirectory() else [])]
    return f"{sum(s.getLen() for s in status)}-{max(s.getModificationTime() for s in status)}"


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small write-once text file: readers see either nothing or the whole content.

    The text goes to a unique temporary name first and is then renamed into place. Returns
    False, leaving the existing file alone, when ``path`` was already published.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""
