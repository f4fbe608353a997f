"""Page views from the raw web log, with rejected lines counted by reason.

A web log line normally has 26 tab-separated fields.  The job reads field 1
(url), field 5 (visitor id), field 17 (track time, ``yyyy-MM-dd HH:mm:ss``
UTC) and field 23 (province id).  A line is rejected for the first failing
rule, in this order:

1. ``too_few_fields``  - fewer than 24 fields;
2. ``blank_url``       - the url is empty or only white space;
3. ``bad_province_id`` - the province id is not a signed 32-bit ASCII integer.

Kept lines count toward their province id exactly as written (``7``, ``07``
and ``+5`` are three keys).  Counts are aggregates with a map-side partial
step, so a province holding most views costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import (
    field,
    field_count,
    first_failure,
    is_blank,
    is_integer,
    key_hash_bucket,
    parse_track_time,
    split_fields,
    truncate_to_hour,
    tsv_line,
)
from tallyline.operators.parsing import with_fields
from tallyline.operators.quality import quarantine, reject_counts, with_reject_counts
from tallyline.sources.landed import read_landed
from tallyline.sources.sinks import check_output_folder

MIN_FIELDS = 24
URL_FIELD = 1
VISITOR_FIELD = 5
TRACK_TIME_FIELD = 17
PROVINCE_FIELD = 23

# Output files of the page-view job, chosen by key hash.
SHARDS = 3


def parse_pv_log(lines: DataFrame, also: dict[str, int] | None = None) -> DataFrame:
    """Typed positional fields of every web log row plus its reject reason.

    Columns: ``file_name, line_no, line, n_fields, url, visitor_id,
    province_id, track_time, reason`` (``reason`` is null for kept lines).
    ``also`` names further fields to keep as written, with their positions.
    The line is split once; all fields are read from that one array.
    """
    split = with_fields(lines, ["file_name", "line_no", "line"])
    f = F.col("__tl_f")
    typed = split.select(
        "file_name",
        "line_no",
        "line",
        field_count(f).alias("n_fields"),
        field(f, URL_FIELD).alias("url"),
        field(f, VISITOR_FIELD).alias("visitor_id"),
        field(f, PROVINCE_FIELD).alias("province_id"),
        parse_track_time(field(f, TRACK_TIME_FIELD)).alias("track_time"),
        *[field(f, at).alias(name) for name, at in (also or {}).items()],
    )
    reason = first_failure(
        [
            ("too_few_fields", F.col("n_fields") >= MIN_FIELDS),
            ("blank_url", ~is_blank(F.col("url"))),
            ("bad_province_id", is_integer(F.col("province_id"), "int")),
        ]
    )
    return typed.withColumn("reason", reason)


def kept(parsed: DataFrame) -> DataFrame:
    """Lines that passed every rule."""
    return parsed.filter(F.col("reason").isNull())


def page_views(parsed: DataFrame) -> DataFrame:
    """``province_id, pv``: kept lines per province id as written."""
    return kept(parsed).groupBy("province_id").agg(F.count(F.lit(1)).alias("pv"))


def page_view_rejects(parsed: DataFrame) -> DataFrame:
    """``reason, n``: rejected lines per reason (reasons that fired only)."""
    return reject_counts(parsed)


def page_views_with_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results of ``page_views`` and ``page_view_rejects`` from one pass over the log."""
    return with_reject_counts(parsed, "province_id", pv=F.count(F.lit(1)))


def page_view_shards(views: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``bucket, province_id, pv`` with the output file chosen by key hash."""
    return views.select(key_hash_bucket("province_id", shards).alias("bucket"), "province_id", "pv")


def url_page_views(parsed: DataFrame) -> DataFrame:
    """``url, pv``: kept lines per url exactly as written."""
    return kept(parsed).groupBy("url").agg(F.count(F.lit(1)).alias("pv"))


def province_hourly_page_views(parsed: DataFrame) -> DataFrame:
    """``province_id, hour, pv``: kept lines per province and track hour.

    Late lines count in the hour of their track time; an unreadable time
    gives a null hour.
    """
    return (
        kept(parsed)
        .groupBy("province_id", truncate_to_hour("track_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("pv"))
    )


def field_count_profile(lines: DataFrame) -> DataFrame:
    """``n_fields, lines``: how many rows have each field count."""
    return (
        lines.select(field_count(split_fields(F.col("line"))).alias("n_fields"))
        .groupBy("n_fields")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def visitors_per_province(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``province_id, visitors``: estimated distinct visitor ids per province.

    Uses HyperLogLog++ sketches merged across tasks; the empty visitor id is
    a value like any other.
    """
    return (
        kept(parsed)
        .groupBy("province_id")
        .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors"))
    )


def write_page_view_shards(shards: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``province<TAB>pv`` lines, exactly one file per shard, by province id.

    There is one row per province, so a shard fits one task.
    """
    check_output_folder(shards.sparkSession, out_dir, sources)
    placed = shards.repartitionById(SHARDS, "bucket").sortWithinPartitions("bucket", "province_id")
    lines = placed.select("bucket", tsv_line("province_id", "pv").alias("value"))
    lines.write.mode("overwrite").partitionBy("bucket").text(out_dir)


# ---- jobs over a folder of landed tables -----------------------------------


def _parsed(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame:
    return parse_pv_log(read_landed(spark, tables_dir, "pv_log", numbered))


def parsed_pv_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed web log with reject reasons."""
    return _parsed(spark, tables_dir).drop("line")


def page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid page views per province."""
    return page_views(_parsed(spark, tables_dir, numbered=False))


def page_view_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected web log lines per reason."""
    return page_view_rejects(_parsed(spark, tables_dir, numbered=False))


def page_views_with_rejects_job(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid page views per province and rejected lines per reason, from one scan."""
    return page_views_with_rejects(_parsed(spark, tables_dir, numbered=False))


def page_view_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per province with their output shard."""
    return page_view_shards(page_views_job(spark, tables_dir))


def page_view_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected web log line with its reason."""
    return quarantine(_parsed(spark, tables_dir))


def url_page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid page views per url."""
    return url_page_views(_parsed(spark, tables_dir))


def province_hourly_page_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid page views per province and hour."""
    return province_hourly_page_views(_parsed(spark, tables_dir))


def pv_field_count_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web log rows per field count."""
    return field_count_profile(read_landed(spark, tables_dir, "pv_log", numbered=False))


def page_view_visitors_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per province."""
    return visitors_per_province(_parsed(spark, tables_dir))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------

# Every web log row with its fields and first failing rule.
PV_CHECKED_SQL = r"""
SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS n_fields,
       f[2] AS url, f[6] AS visitor_id, f[24] AS province_id,
       CASE WHEN regexp_full_match(f[18], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[18], '%Y-%m-%d %H:%M:%S') END AS track_time,
       CASE WHEN len(f) < 24 THEN 'too_few_fields'
            WHEN regexp_full_match(f[2],
                 '[\t-\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*')
                 THEN 'blank_url'
            WHEN NOT regexp_full_match(f[24], '[+-]?[0-9]+') OR TRY_CAST(f[24] AS INTEGER) IS NULL
                 THEN 'bad_province_id' END AS reason
FROM (SELECT file_name, line_no, line,
             CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
      FROM pv_log) AS s
"""

PV_LOG_PARSED_SQL = f"""
SELECT file_name, line_no, n_fields, url, visitor_id, province_id, track_time, reason
FROM ({PV_CHECKED_SQL}) AS c
"""

PAGE_VIEWS_SQL = f"""
SELECT province_id, count(*) AS pv FROM ({PV_CHECKED_SQL}) AS c
WHERE reason IS NULL GROUP BY province_id
"""

PAGE_VIEW_REJECTS_SQL = f"""
SELECT reason, count(*) AS n FROM ({PV_CHECKED_SQL}) AS c
WHERE reason IS NOT NULL GROUP BY reason
"""

PAGE_VIEW_SHARDS_SQL = f"""
SELECT CAST(list_reduce(list_prepend(1::BIGINT,
                list_transform(string_split(province_id, ''), lambda ch: ascii(ch)::BIGINT)),
            lambda h, b: (h * 31 + b) % 2147483648) % 3 AS INTEGER) AS bucket,
       province_id, pv
FROM ({PAGE_VIEWS_SQL}) AS v
"""

PAGE_VIEW_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({PV_CHECKED_SQL}) AS c WHERE reason IS NOT NULL
"""

URL_PAGE_VIEWS_SQL = f"""
SELECT url, count(*) AS pv FROM ({PV_CHECKED_SQL}) AS c WHERE reason IS NULL GROUP BY url
"""

PROVINCE_HOURLY_PAGE_VIEWS_SQL = f"""
SELECT province_id, date_trunc('hour', track_time) AS hour, count(*) AS pv
FROM ({PV_CHECKED_SQL}) AS c WHERE reason IS NULL GROUP BY 1, 2
"""

PV_FIELD_COUNT_PROFILE_SQL = f"""
SELECT n_fields, count(*) AS lines FROM ({PV_CHECKED_SQL}) AS c GROUP BY n_fields
"""
