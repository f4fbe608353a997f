"""Readers for landed text lines.

A landed table holds one row per line of a landed text file:
``file_name string, line_no bigint, line string``.  ``(file_name, line_no)``
identifies a line; the same line may be landed more than once, so rows can
repeat.  Jobs never rely on row order; where "the last line wins" matters the
order is ``(file_name, line_no)``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.text_files import follow_text_files, read_text_files

LANDED_SCHEMA = "file_name string, line_no bigint, line string"

# Names of the landed tables this library's jobs read.
LANDED_TABLES = (
    "text_lines",
    "pv_log",
    "traffic_log",
    "people_lines",
    "salary_lines",
    "emp_lines",
    "dept_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_landed(spark: SparkSession, tables_dir: str, name: str, numbered: bool = True) -> DataFrame:
    """Read landed table ``name`` from ``tables_dir`` with its fixed schema.

    Where there is no ``<name>.parquet``, a folder ``<name>`` of raw text files
    is read instead, so every job also runs on the files as they landed.  Jobs
    that have no use for line numbers save the pass that counts lines with
    ``numbered=False``; raw files then have null ones.
    """
    if has_raw_text(spark, tables_dir, name):
        raw = posixpath.join(tables_dir.rstrip("/"), name)
        lines = read_text_files(spark, [raw], numbered, folder=raw)
        return lines if numbered else lines.select("file_name", F.lit(None).cast("bigint").alias("line_no"), "line")
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(tables_dir, name))


def has_raw_text(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether table ``name`` is there as a folder of raw text files only."""
    return not path_exists(spark, table_path(tables_dir, name)) and path_exists(spark, posixpath.join(tables_dir.rstrip("/"), name))


def base_name(file_name: Column | str) -> Column:
    """Part of a path after its last ``/``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)\z", 1)


def tag_by_file_name(file_name: Column | str, marker: str, if_found: str, otherwise: str) -> Column:
    """``if_found`` when the base name contains ``marker`` (case-sensitive)."""
    return F.when(base_name(file_name).contains(marker), F.lit(if_found)).otherwise(F.lit(otherwise))


def arrival_hour(file_name: Column | str) -> Column:
    """The UTC hour that a file is named for, from ``dt=<date>/hr=<hour>`` in its path, or null."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    found = F.regexp_extract(c, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2}/hr=[0-9]{2})(?:/|\z)", 1)
    return F.try_to_timestamp(F.concat(F.nullif(found, F.lit("")), F.lit("+00")), F.lit("yyyy-MM-dd/'hr='HHx"))


def arrival_ranges(lines: DataFrame, count: int) -> list[tuple[str, str]]:
    """At most ``count`` ranges of file names that together hold all files, in order.

    Landed files sort by name in arrival order.  The names are split by a
    parallel range partitioning; only each range's ends come to the driver.
    """
    files = lines.select("file_name").distinct().repartitionByRange(count, "file_name")
    ends = files.groupBy(F.spark_partition_id().alias("part")).agg(F.min("file_name").alias("low"), F.max("file_name").alias("high"))
    return sorted((r.low, r.high) for r in ends.collect())


def read_landed_stream(spark: SparkSession, tables_dir: str, name: str,
                       max_files_per_trigger: int | None = None, landing_dir: str | None = None) -> DataFrame:
    """Read landed table ``name`` as a stream of its parquet files.

    The table may be one parquet file or a folder of them.  A file-stream
    source needs a folder, so a single file is read through its parent
    folder with a file-name filter.  New files that appear later are picked
    up by later micro-batches.

    Where there is only a folder ``<name>`` of raw text files, those landed
    since the last call are first numbered and kept in ``landing_dir``, which
    the stream then follows; each call needs the same ``landing_dir``.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if has_raw_text(spark, tables_dir, name):
        if landing_dir is None:
            raise ValueError(f"{name} holds raw text files; a stream over them needs a landing_dir for their numbered lines")
        table = posixpath.join(landing_dir, "lines")
        raw = posixpath.join(tables_dir.rstrip("/"), name)
        follow_text_files(spark, raw, table, posixpath.join(landing_dir, "checkpoint")).awaitTermination()
        return reader.option("recursiveFileLookup", "true").parquet(table)
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
