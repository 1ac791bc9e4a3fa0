"""Where jobs keep their output tables and streaming checkpoints.

Jobs write under the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir`` (or the folder given to
``SparkContext.setCheckpointDir``).  The folder must be on storage every
executor and the driver can reach, so that a lost executor or a restarted
stream finds the same files.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster session must name one; when it does not, this raises.  A
    single-machine session (master ``local[...]``) without one gets a new
    private folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to storage that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="partlog-"))
        path = sc.getCheckpointDir()
    return str(path)


def _tag(*parts: str) -> str:
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


def stable_dir(spark: SparkSession, job: str, *identity: str) -> str:
    """A folder that is the same on every run of ``job`` over the same inputs (for stream checkpoints)."""
    return os.path.join(shared_dir(spark), "partlog", job, _tag(*identity))


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run's output tables."""
    return os.path.join(shared_dir(spark), "partlog", job, "run-" + uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def newest_folder(spark: SparkSession, path: str, column: str) -> int | None:
    """The largest ``n`` of the folders ``column=n`` in ``path``, or None where there is none."""
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return max((int(name.split("=")[1]) for name in names if name.startswith(column + "=")), default=None)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and full folder, the same text from wherever a job is started."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def make_folder(spark: SparkSession, path: str) -> str:
    """Creates ``path`` unless it is there, so that a stream can wait for files in it."""
    fs, hpath = _file_system(spark, path)
    fs.mkdirs(hpath)
    return path


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Gives a finished folder its name in one step; readers see all of its files or none."""
    fs, hsource = _file_system(spark, source)
    htarget = _file_system(spark, target)[1]
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"cannot move {source} to {target}")
