"""Shared working folders for checkpoints, incremental tables and streams.

Lineage cuts (``DataFrame.checkpoint``), streaming checkpoints and the tables
that incremental jobs keep all need a folder every executor can reach.  The
cluster names it in ``spark.checkpoint.dir``; it is read from the session and
only set here when the session has none and runs in local mode, where a
folder on this machine is shared by construction.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure lineage cuts can use it.

    Raises when the session has no ``spark.checkpoint.dir`` on a cluster:
    a folder local to the driver machine would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tallyline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return posixpath.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the same run got from ``fresh_folder`` and has no more use for."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
