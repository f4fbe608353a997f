"""Text sinks: tab-separated lines, one folder per bucket, overwrite guard.

Output is plain text with one record per line, fields joined by TAB, no
header, quoting or escaping, and ``null`` for a missing value.  Ordered
outputs are written from a global sort, so the part files of a folder, read
in file-name order, list the records in order.  A job replaces an existing
output folder but refuses one that shares files with the ``sources`` it is
given: the tables and folders that the rows come from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import tsv_line

ColumnOrName = Column | str

_SPREAD = "__tl_spread"


def _sorted(df: DataFrame, order_by: list[ColumnOrName]) -> DataFrame:
    """``df`` range-sorted on ``order_by``, with equal keys split across tasks.

    A per-row id is appended to the sort keys: rows equal on ``order_by`` may
    come in any order, and the extra key lets the range partitioner split a
    key held by a large share of rows over many tasks and files.
    """
    return df.withColumn(_SPREAD, F.monotonically_increasing_id()).orderBy(*order_by, F.col(_SPREAD))


def _parts(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The file system and the decoded folder names of ``path``."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    full = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    names = [n for n in full.getPath().split("/") if n]
    return (f"{full.getScheme()}://{full.getAuthority() or ''}", *names)


def check_output_folder(spark: SparkSession, out_dir: str, sources: Sequence[str]) -> None:
    """Raise ``ValueError`` when ``out_dir`` is, holds or lies in one of ``sources``.

    Only paths are compared, so the check costs nothing however many files the
    sources have, and it holds for rows that were checkpointed since.
    """
    out = _parts(spark, out_dir)
    for source in sources:
        held = _parts(spark, source)
        shared = min(len(out), len(held))
        if out[:shared] == held[:shared]:
            raise ValueError(f"refusing to overwrite {out_dir}: it shares files with the input {source}")


def write_tsv(
    df: DataFrame,
    out_dir: str,
    columns: list[ColumnOrName],
    order_by: list[ColumnOrName] | None = None,
    sources: Sequence[str] = (),
) -> None:
    """Write ``columns`` as TAB-joined lines, replacing ``out_dir``.

    With ``order_by`` the rows are globally sorted first (a parallel range
    sort), so part files in name order hold the lines in that order; rows
    equal on ``order_by`` come in no particular order.
    """
    check_output_folder(df.sparkSession, out_dir, sources)
    ordered = _sorted(df, order_by) if order_by else df
    ordered.select(tsv_line(*columns).alias("value")).write.mode("overwrite").text(out_dir)


def write_lines(df: DataFrame, out_dir: str, line: ColumnOrName = "line",
                order_by: list[ColumnOrName] | None = None, sources: Sequence[str] = ()) -> None:
    """Write one ready-made text column as lines, replacing ``out_dir``."""
    check_output_folder(df.sparkSession, out_dir, sources)
    ordered = _sorted(df, order_by) if order_by else df
    col = F.col(line) if isinstance(line, str) else line
    ordered.select(col.alias("value")).write.mode("overwrite").text(out_dir)


def write_bucketed_tsv(
    df: DataFrame,
    out_dir: str,
    bucket: str,
    columns: list[ColumnOrName],
    order_by: list[ColumnOrName],
    sources: Sequence[str] = (),
) -> None:
    """Write one sub-folder ``<bucket>=<k>`` per non-empty bucket.

    Rows are range-sorted on ``(bucket, *order_by)`` across all tasks, so the
    files of each bucket, in file-name order, hold its lines in order.  The
    bucket count does not limit parallelism: a large bucket spans many files.
    """
    check_output_folder(df.sparkSession, out_dir, sources)
    (
        _sorted(df, [F.col(bucket), *order_by])
        .select(F.col(bucket), tsv_line(*columns).alias("value"))
        .write.mode("overwrite")
        .partitionBy(bucket)
        .text(out_dir)
    )


def write_table(df: DataFrame, out_dir: str, partition_by: list[str] | None = None,
                sources: Sequence[str] = ()) -> None:
    """Write ``df`` as a parquet table, replacing ``out_dir``.

    Used for typed logs and quarantines, which keep their column types.
    ``partition_by`` names columns that become ``name=value`` sub-folders.
    """
    check_output_folder(df.sparkSession, out_dir, sources)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_dir)


def read_lines_in_file_order(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a written text folder with a sortable position for every line.

    Returns the folder's partition columns (such as ``bucket``), ``value`` and
    ``file_order``, a struct ordering lines by file name, then by the byte
    offset of the file split, then by line within that split.  Sorting on it
    reproduces the order of reading the files one after another.
    """
    raw = spark.read.text(out_dir, lineSep="\n")
    return raw.select(
        "*",
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("file_order"),
    )
