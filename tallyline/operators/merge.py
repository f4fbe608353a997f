"""Fold newly landed files into persistent summary tables, batch by batch.

A merged table lives in a folder of numbered versions::

    <table_dir>/v=00000001/<summary>/   one parquet dataset per summary
    <table_dir>/v=00000001/files/       the file names merged in this version

A version counts only once its ``files`` dataset is fully written (Spark
leaves a ``_SUCCESS`` marker after a job commits), and it is written last.
A merge that stops half way therefore leaves an incomplete version that
readers ignore and the next merge overwrites.  Rows from files already in
the ledger are skipped, so merging a file twice changes nothing.

A version holds the summaries of its batch only, so a merge costs one aggregate
over the batch.  Every ``WHOLE_EVERY``-th version also takes in all earlier ones.
Readers add up the last whole version and the few after it, so reading does not
get slower as merges go on.  Old versions are kept (they are the table's
history); removing them is left to the table's owner.  A table has one writer at a time: two merges running at once would both write
the same next version.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.landed import arrival_ranges
from tallyline.sources.workspace import checkpoint_root

FILES = "files"
WHOLE_EVERY = 8


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _version_dir(table_dir: str, version: int) -> str:
    return posixpath.join(table_dir, f"v={version:08d}")


def committed_version(spark: SparkSession, table_dir: str) -> int:
    """Latest fully written version of the table, or 0 when there is none."""
    fs, root = _hadoop_path(spark, table_dir)
    if not fs.exists(root):
        return 0
    names = (status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())
    for version in sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True):
        _, marker = _hadoop_path(spark, posixpath.join(_version_dir(table_dir, version), FILES, "_SUCCESS"))
        if fs.exists(marker):
            return version
    return 0


def _parts(spark: SparkSession, table_dir: str, summary: str, version: int) -> DataFrame | None:
    """The rows of ``summary`` up to ``version``; a key may have one row for each version read."""
    if version == 0:
        return None
    first = max(1, version - version % WHOLE_EVERY)
    return spark.read.parquet(*[posixpath.join(_version_dir(table_dir, v), summary) for v in range(first, version + 1)])


def _added_up(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in parts.columns if m not in keys])


def read_summary(spark: SparkSession, table_dir: str, summary: str, keys: list[str]) -> DataFrame | None:
    """The committed rows of ``summary``, one for each of its ``keys``, or None before the first merge."""
    parts = _parts(spark, table_dir, summary, committed_version(spark, table_dir))
    return None if parts is None else _added_up(parts, keys)


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """``file_name`` of every file merged into the table so far."""
    files = _parts(spark, table_dir, FILES, committed_version(spark, table_dir))
    if files is None:
        return spark.createDataFrame([], "file_name string")
    return files


def merge_batch(
    table_dir: str,
    batch: DataFrame,
    summarize: Callable[[DataFrame], dict[str, DataFrame]],
    keys: dict[str, list[str]],
) -> int:
    """Add the not-yet-merged files of ``batch`` into the table.

    ``batch`` holds landed rows (with ``file_name``) of whole files.
    ``summarize`` turns rows into named summaries, one row per key, whose other
    columns are sums; ``keys`` names each summary's key columns.  Returns the table's
    version after the merge (unchanged when every file was merged before).
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    version = committed_version(spark, table_dir)
    done = merged_files(spark, table_dir)
    # One row per file.  Joins between file lists are left to adaptive
    # execution, which broadcasts a side only after measuring it.
    batch_files = batch.select("file_name").distinct()
    new_files = batch_files.join(done, "file_name", "left_anti").cache()
    found = new_files.count()
    if found == 0:
        new_files.unpersist()
        return version

    target = _version_dir(table_dir, version + 1)
    whole = (version + 1) % WHOLE_EVERY == 0
    # Usually the whole batch is new, and its rows need no join.
    fresh = batch if found == batch_files.count() else batch.join(new_files, "file_name", "left_semi")
    for name, delta in summarize(fresh).items():
        if whole and (previous := _parts(spark, table_dir, name, version)) is not None:
            delta = _added_up(previous.select(*delta.columns).unionByName(delta), keys[name])
        delta.write.mode("overwrite").parquet(posixpath.join(target, name))

    ledger = done.unionByName(new_files) if whole else new_files
    ledger.write.mode("overwrite").parquet(posixpath.join(target, FILES))
    new_files.unpersist()
    return version + 1


def merge_in_batches(
    table_dir: str,
    lines: DataFrame,
    summarize: Callable[[DataFrame], dict[str, DataFrame]],
    keys: dict[str, list[str]],
    batches: int = 3,
) -> int:
    """Merge all files of ``lines`` in at most ``batches`` arrival-ordered batches.

    A batch is a range of file names, so a parquet scan skips the other
    batches' row groups.  The first batch is merged a second time at the end;
    the ledger makes that a no-op, which keeps reruns after a failure safe.
    """
    version = committed_version(lines.sparkSession, table_dir)
    ranges = arrival_ranges(lines, batches)
    for low, high in ranges + ranges[:1]:
        version = merge_batch(table_dir, lines.where(F.col("file_name").between(low, high)), summarize, keys)
    return version
