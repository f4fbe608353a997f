"""An updatable result table for streaming aggregates.

A streaming aggregate in ``update`` mode emits, for each micro-batch, only
the keys whose totals changed, with their new running totals.  Each such
batch is written to ``<table_dir>/batch=<id>/``; the table's current content
is, for every key, the row of its highest batch.  Writing a batch replaces
that batch's folder, so a batch that is re-run after a restart (Spark re-runs
the last uncommitted batch from its checkpoint) writes the same rows again
instead of adding them twice.  After every ``SNAPSHOT_EVERY``-th batch the
current content is written to ``<table_dir>/_snapshots/``, and readers take only
the last finished snapshot and the batches after it.  The aggregate's state lives in the query's
checkpoint folder, so a restarted query continues from its last committed
batch without losing or double counting lines.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch"
SNAPSHOT_EVERY = 10


def write_updates(
    updates: DataFrame,
    keys: list[str],
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start writing a streaming aggregate's updated rows, one per ``keys``, to ``table_dir``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; by default the
    query processes everything available now and then stops.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(posixpath.join(table_dir, f"{BATCH}={batch_id}"))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            current = _latest(_changes(rows.sparkSession, table_dir, before=batch_id), keys)
            current.write.mode("overwrite").parquet(posixpath.join(table_dir, "_snapshots", f"{BATCH}={batch_id}"))

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def write_appends(
    rows: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending a stateless stream's rows to a parquet folder.

    The file sink records committed files in ``out_dir/_spark_metadata``, so
    re-running a batch after a restart does not duplicate rows.
    """
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _numbered(spark: SparkSession, folder: str, marker: str = "") -> dict[int, str]:
    """Paths of the batches in ``folder`` by number; only those that hold ``marker``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    found = {int(n.partition("=")[2]): posixpath.join(folder, n) for n in names if n.startswith(f"{BATCH}=")}
    return {k: p for k, p in found.items() if not marker or _exists(spark, posixpath.join(p, marker))}


def _changes(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The last finished snapshot (of a batch ``before`` the given one) and all batches after it."""
    folder = posixpath.join(table_dir, "_snapshots")
    snapshots = {k: p for k, p in _numbered(spark, folder, "_SUCCESS").items() if before is None or k < before}
    last = max(snapshots, default=-1)
    later = [p for k, p in _numbered(spark, table_dir).items() if k > last]
    parts = [spark.read.option("basePath", table_dir).parquet(*later)] if later else []
    if snapshots:
        parts.append(spark.read.option("basePath", folder).parquet(snapshots[last]))
    return reduce(DataFrame.unionByName, parts)


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    # One aggregate for each number keeps this a hash aggregate, without sorting.
    return changes.groupBy(*keys).agg(*[F.max_by(v, BATCH).alias(v) for v in values])


def latest_rows(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current content of a table written by :func:`write_updates`.

    ``schema`` (a DDL string of keys and values) is used when nothing has
    been written yet.
    """
    if not _exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return _latest(_changes(spark, table_dir), keys)


def appended_rows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows written by :func:`write_appends` (committed files only)."""
    if not _exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir)
