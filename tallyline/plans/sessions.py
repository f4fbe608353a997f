"""Visitor sessions of the web log and a daily report about them.

A session is all page views with the same visitor and session id.  Copies of a
landed line count once.  Sessions come from one aggregate with partial results
per task, so late lines and very long sessions need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import field, split_fields, utc_day
from tallyline.plans import weblog
from tallyline.sources.landed import read_landed
from tallyline.sources.sinks import write_table
from tallyline.sources.workspace import fresh_folder

SESSION_FIELD = 10


def web_sessions(parsed: DataFrame) -> DataFrame:
    """One row per visitor and session: views, first and last time, entry and exit page.

    Lines without a readable time count as views only.
    """
    views = weblog.kept(parsed).select(
        "file_name", "line_no", "visitor_id", field(split_fields("line"), SESSION_FIELD).alias("session_id"), "url", "track_time"
    ).dropDuplicates(["file_name", "line_no"])
    timed = F.when(F.col("track_time").isNotNull(), F.struct("track_time", "file_name", "line_no", "url"))
    ends = views.groupBy("visitor_id", "session_id").agg(
        F.count(F.lit(1)).alias("views"), F.min(timed).alias("entry"), F.max(timed).alias("exit")
    )
    return ends.select(
        "visitor_id",
        "session_id",
        "views",
        F.col("entry.track_time").alias("start_time"),
        F.col("exit.track_time").alias("end_time"),
        F.col("entry.url").alias("entry_url"),
        F.col("exit.url").alias("exit_url"),
    )


def daily_visit_report(sessions: DataFrame) -> DataFrame:
    """Sessions, visitors, views, one-page sessions and mean length per UTC day of session start."""
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    # Counted per visitor first, so that distinct visitors need no second pass over a busy day.
    per_visitor = sessions.groupBy(utc_day("start_time").alias("day"), "visitor_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("views").alias("views"),
        F.count_if(F.col("views") == 1).alias("one_page_sessions"),
        F.sum(seconds).alias("seconds"),
    )
    totals = per_visitor.groupBy("day").agg(
        F.sum("sessions").alias("sessions"),
        F.count(F.lit(1)).alias("visitors"),
        F.sum("views").alias("views"),
        F.sum("one_page_sessions").alias("one_page_sessions"),
        F.sum("seconds").alias("seconds"),
    )
    return totals.withColumn("mean_seconds", F.col("seconds") / F.col("sessions")).drop("seconds")


# ---- jobs over a folder of landed tables -----------------------------------


def web_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session table, written to a fresh folder."""
    out_dir = fresh_folder(spark, "web-sessions")
    write_table(web_sessions(weblog.parse_pv_log(read_landed(spark, tables_dir, "pv_log"))), out_dir)
    return spark.read.parquet(out_dir)


def daily_visit_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site's sessions per day."""
    return daily_visit_report(web_sessions_job(spark, tables_dir))
