"""Streaming word counts, page views and traffic totals.

Each ``start_*`` function takes a stream of landed lines (see
``tallyline.sources.landed.read_landed_stream``), starts the streaming
queries and returns them; the matching reader returns the current result.
Validation, tokenization and counting are the batch jobs' own functions, so
once every line has been processed the results equal the batch jobs'.

Per-key totals use Spark's stateful streaming aggregation in ``update`` mode
(state in the checkpoint folder) and the changelog table of
``tallyline.streaming.changelog``.  Hourly totals bound their state with an
event-time watermark on the hour itself: an hour's state is dropped once the
newest hour seen is more than the allowed lateness past it, and Spark discards
a row at or below the watermark of the micro-batch before.  A line's hour
starts up to an hour before its own time, so the default keeps every line that
arrives at most 48 hours late.  Lines with no readable time, and lines dated
more than a week after the hour that their file is named for, don't move the
watermark; they are never late and keep their state.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.fields import truncate_to_hour
from tallyline.plans import text, traffic, weblog
from tallyline.sources.landed import arrival_hour, arrival_ranges, read_landed, read_landed_stream
from tallyline.sources.workspace import fresh_folder
from tallyline.streaming.changelog import appended_rows, latest_rows, write_appends, write_updates

# Distance of the watermark that keeps lines up to 48 hours late: one hour more,
# as a line counts from the start of its hour.
KEEP_LATE = "49 hours"

# Distance of the watermark behind which the late-dropping variant discards a line.
DROP_LATE = "1 hour"

# A file holds lines of some days from the hour it is named for.  Later dates are wrong.
LONGEST_FILE = "INTERVAL 7 DAYS"

# Runs in which the late-dropping job takes up the landed files.
ARRIVALS = 6


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# ---- word counts -----------------------------------------------------------


def start_word_count(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Running ``word, n`` over a stream of text lines."""
    return [write_updates(text.word_count(lines), ["word"], table_dir, checkpoint_dir, trigger)]


def word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current running word counts."""
    return latest_rows(spark, table_dir, ["word"], "word string, n bigint").select("word", "n")


# ---- page views --------------------------------------------------------------


def start_page_views(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Running page views per province and reject counts per reason.

    One aggregate keyed by ``(reason, province_id)`` serves both: kept lines
    have no reason, rejected lines no province.
    """
    parsed = weblog.parse_pv_log(lines)
    keyed = parsed.select(
        "reason", F.when(F.col("reason").isNull(), F.col("province_id")).alias("province_id")
    )
    counts = keyed.groupBy("reason", "province_id").agg(F.count(F.lit(1)).alias("n"))
    return [write_updates(counts, ["reason", "province_id"], table_dir, checkpoint_dir, trigger)]


def _page_view_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_rows(spark, table_dir, ["reason", "province_id"],
                       "reason string, province_id string, n bigint")


def page_views(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``province_id, pv``."""
    counts = _page_view_counts(spark, table_dir)
    return counts.filter(F.col("reason").isNull()).select("province_id", F.col("n").alias("pv"))


def page_view_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``reason, n`` reject counters."""
    counts = _page_view_counts(spark, table_dir)
    return counts.filter(F.col("reason").isNotNull()).select("reason", "n")


# ---- traffic totals -----------------------------------------------------------


def start_traffic_totals(lines: DataFrame, table_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running per-phone totals, and rejected lines appended as they arrive."""
    parsed = traffic.parse_traffic_log(lines)
    sums = (
        traffic.kept(parsed)
        .groupBy("phone")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        .select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    )
    rejected = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return [
        write_updates(sums, ["phone"], table_dir, posixpath.join(checkpoint_dir, "totals"), trigger),
        write_appends(rejected, quarantine_dir, posixpath.join(checkpoint_dir, "quarantine"), trigger),
    ]


def traffic_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``phone, up, down, total``."""
    return latest_rows(spark, table_dir, ["phone"],
                       "phone string, up bigint, down bigint, total bigint")


def traffic_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected lines written so far."""
    return appended_rows(spark, quarantine_dir,
                         "file_name string, line_no bigint, line string, reason string")


# ---- hourly totals -------------------------------------------------------------


def start_hourly(
    events: DataFrame,
    keys: list[str],
    hour: Column,
    measures: dict[str, Column],
    table_dir: str,
    checkpoint_dir: str,
    lateness: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Running per-key, per-hour aggregates of ``events`` with bounded state.

    ``hour`` is the start of each row's UTC hour (null when the row has no
    time).  It carries a watermark of ``lateness``: rows older than the
    watermark are dropped and an hour's state is released once the watermark
    passes it.  Rows without an hour, and rows dated long after their file's
    hour, stay outside the watermark (``ahead``).
    """
    aggs = [expr.alias(name) for name, expr in measures.items()]
    ahead = F.coalesce(F.col("hour") > arrival_hour("file_name") + F.expr(LONGEST_FILE), F.lit(False))
    hourly = (
        events.withColumn("hour", hour)
        .withColumn("ahead", ahead)
        .withColumn("__tl_on_time", F.when(~F.col("ahead"), F.col("hour")))
        .withWatermark("__tl_on_time", lateness)
        .groupBy(*keys, "hour", "ahead", "__tl_on_time")
        .agg(*aggs)
        .select(*keys, "hour", "ahead", *measures)
    )
    return [write_updates(hourly, [*keys, "hour", "ahead"], table_dir, checkpoint_dir, trigger)]


def hourly_rows(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current rows of an hourly table written by :func:`start_hourly`."""
    latest = latest_rows(spark, table_dir, [*keys, "hour", "ahead"], f"{schema}, ahead boolean")
    measures = [c for c in latest.columns if c not in (*keys, "hour", "ahead")]
    return latest.groupBy(*keys, "hour").agg(*[F.sum(m).alias(m) for m in measures])


_TRAFFIC_HOURLY = "phone string, hour timestamp, lines bigint, up bigint, down bigint, total bigint"


def start_traffic_hourly(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                         lateness: str = KEEP_LATE, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running traffic per phone and report hour of kept lines."""
    parsed = traffic.kept(traffic.parse_traffic_log(lines))
    measures = {
        "lines": F.count(F.lit(1)),
        "up": F.sum("up"),
        "down": F.sum("down"),
        "total": F.sum(F.col("up") + F.col("down")),
    }
    return start_hourly(parsed, ["phone"], F.col("hour"), measures, table_dir, checkpoint_dir,
                        lateness, trigger)


def traffic_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``phone, hour, lines, up, down, total``."""
    rows = hourly_rows(spark, table_dir, ["phone"], _TRAFFIC_HOURLY)
    return rows.select("phone", "hour", "lines", "up", "down", "total")


def start_page_views_hourly(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                            lateness: str = KEEP_LATE, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running page views per province and track hour of kept lines."""
    parsed = weblog.kept(weblog.parse_pv_log(lines))
    return start_hourly(parsed, ["province_id"], truncate_to_hour("track_time"), {"pv": F.count(F.lit(1))},
                        table_dir, checkpoint_dir, lateness, trigger)


def page_views_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``province_id, hour, pv``."""
    rows = hourly_rows(spark, table_dir, ["province_id"], "province_id string, hour timestamp, pv bigint")
    return rows.select("province_id", "hour", "pv")


# ---- jobs over a folder of landed tables ----------------------------------------


def word_count_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``text_lines`` through the running word count; return the counts."""
    run = fresh_folder(spark, "word-count-stream")
    lines = read_landed_stream(spark, tables_dir, "text_lines")
    _await(start_word_count(lines, f"{run}/table", f"{run}/checkpoint"))
    return word_counts(spark, f"{run}/table")


def page_views_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``pv_log`` through the running page views; return the views."""
    run = fresh_folder(spark, "page-views-stream")
    lines = read_landed_stream(spark, tables_dir, "pv_log")
    _await(start_page_views(lines, f"{run}/table", f"{run}/checkpoint"))
    return page_views(spark, f"{run}/table")


def traffic_totals_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``traffic_log`` through the running totals; return the totals."""
    run = fresh_folder(spark, "traffic-totals-stream")
    lines = read_landed_stream(spark, tables_dir, "traffic_log")
    _await(start_traffic_totals(lines, f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"))
    return traffic_totals(spark, f"{run}/table")


def traffic_hourly_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``traffic_log`` through hourly totals that keep late lines."""
    run = fresh_folder(spark, "traffic-hourly-stream")
    lines = read_landed_stream(spark, tables_dir, "traffic_log")
    _await(start_traffic_hourly(lines, f"{run}/table", f"{run}/checkpoint", KEEP_LATE))
    return traffic_hourly(spark, f"{run}/table")


def traffic_hourly_late_drop_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``traffic_log`` through hourly totals that drop very late lines.

    The landed files are taken up in order of arrival, by one run of the
    stream after another, as a scheduled job would.
    """
    run = fresh_folder(spark, "traffic-hourly-late-drop-stream")
    lines = read_landed(spark, tables_dir, "traffic_log")
    for low, high in arrival_ranges(lines, ARRIVALS):
        lines.where(F.col("file_name").between(low, high)).write.mode("append").parquet(f"{run}/landed/traffic_log.parquet")
        arrived = read_landed_stream(spark, f"{run}/landed", "traffic_log")
        _await(start_traffic_hourly(arrived, f"{run}/table", f"{run}/checkpoint", DROP_LATE))
    return traffic_hourly(spark, f"{run}/table")


def page_views_hourly_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``pv_log`` through hourly page views that keep late lines."""
    run = fresh_folder(spark, "page-views-hourly-stream")
    lines = read_landed_stream(spark, tables_dir, "pv_log")
    _await(start_page_views_hourly(lines, f"{run}/table", f"{run}/checkpoint", KEEP_LATE))
    return page_views_hourly(spark, f"{run}/table")
