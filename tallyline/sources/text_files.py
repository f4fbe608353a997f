"""Raw text files as numbered lines, in batches and as a stream.

Spark reads a large file in several splits, each in its own task.  The lines of
each split are counted first; the counts of a file's earlier splits, added up,
give the number of a split's first line.  The lines themselves are then numbered
as they are read, so the text is neither sorted nor moved.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.sources.workspace import checkpoint_root

#: Splits up to which their line counts are sent to every executor.
SMALL_TABLE = 100_000


def _plain_path(path: Column) -> Column:
    """A file's path without scheme and host, and with its letters unescaped."""
    return F.url_decode(F.replace(F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))


def _with_source(raw: DataFrame, folder: str | None) -> DataFrame:
    """``file_name, block, line`` of text rows; ``block`` is where the row's split begins in the file."""
    name = _plain_path(F.col("_metadata.file_path"))
    if folder is not None:
        path = raw.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(raw.sparkSession.sparkContext._jsc.hadoopConfiguration())
        root = fs.makeQualified(path).toUri().getPath().rstrip("/")
        name = F.substring(name, F.lit(len(root) + 2), F.length(name))
    found = raw.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    return found.where(~F.col("file_name").rlike(r"(^|/)[_.][^/]*\z"))


def _number_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``line_no`` within each split; a split's lines come in order and in one task."""
    now, count = None, 0
    for batch in batches:
        names, blocks = batch.column("file_name"), batch.column("block").to_numpy()
        new = np.ones(batch.num_rows, bool)
        if batch.num_rows > 1:
            new[1:] = (blocks[1:] != blocks[:-1]) | pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        numbers = np.arange(1, batch.num_rows + 1) - np.repeat(starts, np.diff(np.append(starts, batch.num_rows)))
        if batch.num_rows:
            if (names[0].as_py(), blocks[0]) == now:
                numbers[: starts[1] if len(starts) > 1 else None] += count
            now, count = (names[-1].as_py(), blocks[-1]), int(numbers[-1])
        yield batch.append_column("line_no", pa.array(numbers, pa.int64()))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` from rows that carry the ``block`` of their split.

    Fails if the files are split in another way when they are read again, as
    may happen when executors join in between; the job can then be repeated.
    """
    checkpoint_root(lines.sparkSession)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    splits = counts.select("file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).checkpoint()
    numbered = lines.mapInArrow(_number_in_split, "file_name string, block bigint, line string, line_no bigint")
    joined = numbered.join(F.broadcast(splits) if splits.count() <= SMALL_TABLE else splits, ["file_name", "block"], "left")
    changed = F.raise_error(F.concat(F.lit("split differently than before, read it again: "), F.col("file_name")))
    return joined.select("file_name", F.coalesce(F.col("before"), changed.cast("bigint")).alias("before"), "line_no", "line").select(
        "file_name", (F.col("before") + F.col("line_no")).alias("line_no"), "line"
    )


def read_text_files(spark: SparkSession, paths: str | list[str], numbered: bool = False, folder: str | None = None) -> DataFrame:
    """Read plain text files as ``(file_name, line)`` rows.

    ``paths`` may be one path, a comma-separated string of paths, or a list;
    each may be a file, a folder or a glob.  Folders are read with all their
    subfolders.  LF, CR and CRLF end a line and files whose names start with
    ``_`` or ``.`` are skipped, as Hadoop's line reader does.  ``file_name`` is
    the path of the source file, relative to ``folder`` if that is given.

    With ``numbered`` the rows also carry ``line_no``, the exact 1-based line
    number inside the file, so raw files give the same ``file_name, line_no,
    line`` rows as a landed table and every job can run on them.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    lines = _with_source(spark.read.option("recursiveFileLookup", "true").text(paths), folder)
    return number_lines(lines) if numbered else lines.select("file_name", "line")


def follow_text_files(spark: SparkSession, folder: str, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start turning text files that land in ``folder`` into numbered lines, kept as parquet in ``table_dir``.

    A file must appear complete and never change; its lines arrive in one
    micro-batch.  Each micro-batch is written to a folder of its own, which is
    replaced if the micro-batch runs again after a stop, so no line is lost or
    repeated.  By default the query processes all files there now and stops.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        number_lines(lines).write.mode("overwrite").parquet(posixpath.join(table_dir, f"batch={batch_id}"))

    lines = _with_source(spark.readStream.option("recursiveFileLookup", "true").text(folder), folder)
    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
