"""Mobile data traffic: per-phone totals, ordering, usage tiers and reports.

A traffic log line normally has 11 tab-separated fields.  The jobs read
field 0 (report time, epoch milliseconds UTC), field 1 (phone), field 4
(host), field 8 (up bytes) and field 9 (down bytes).  A line is rejected for
the first failing rule:

1. ``too_few_fields`` - fewer than 10 fields;
2. ``bad_measure``    - up or down is not a signed 64-bit ASCII integer.

Phones and hosts are text exactly as written.  One phone may hold a tenth of
all lines; sums are aggregates with a map-side partial step, so that phone
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.fields import (
    epoch_millis_hour,
    epoch_millis_to_timestamp,
    field,
    field_count,
    first_failure,
    is_integer,
    parse_integer,
)
from tallyline.operators.ordering import top_rows, with_group_positions, with_positions
from tallyline.operators.parsing import with_fields
from tallyline.operators.quality import quarantine, reject_counts, with_reject_counts
from tallyline.sources.landed import read_landed
from tallyline.sources.sinks import write_bucketed_tsv, write_tsv
from tallyline.sources.workspace import fresh_folder

MIN_FIELDS = 10
TIME_FIELD = 0
PHONE_FIELD = 1
HOST_FIELD = 4
UP_FIELD = 8
DOWN_FIELD = 9

# Usage tiers by total bytes: tier 0 below 1024, tier 1 below 10240, else 2.
TIER_BOUNDS = (1024, 10240)

# Percentiles reported for per-phone totals, and the sketch accuracy used
# (rank error about 1 / accuracy of the phone count).
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def parse_traffic_log(lines: DataFrame, also: dict[str, int] | None = None) -> DataFrame:
    """Typed positional fields of every traffic row plus its reject reason.

    Columns: ``file_name, line_no, line, n_fields, phone, host, report_time,
    hour, up, down, reason``.  ``up``/``down`` are null unless valid;
    ``reason`` is null for kept lines.  ``also`` names further fields to keep as
    written, with their positions.
    """
    split = with_fields(lines, ["file_name", "line_no", "line"])
    f = F.col("__tl_f")
    up_text = field(f, UP_FIELD)
    down_text = field(f, DOWN_FIELD)
    typed = split.select(
        "file_name",
        "line_no",
        "line",
        field_count(f).alias("n_fields"),
        field(f, PHONE_FIELD).alias("phone"),
        field(f, HOST_FIELD).alias("host"),
        epoch_millis_to_timestamp(field(f, TIME_FIELD)).alias("report_time"),
        epoch_millis_hour(field(f, TIME_FIELD)).alias("hour"),
        parse_integer(up_text, "bigint").alias("up"),
        parse_integer(down_text, "bigint").alias("down"),
        (is_integer(up_text, "bigint") & is_integer(down_text, "bigint")).alias("__tl_ok"),
        *[field(f, at).alias(name) for name, at in (also or {}).items()],
    )
    reason = first_failure(
        [
            ("too_few_fields", F.col("n_fields") >= MIN_FIELDS),
            ("bad_measure", F.col("__tl_ok")),
        ]
    )
    return typed.withColumn("reason", reason).drop("__tl_ok")


def kept(parsed: DataFrame) -> DataFrame:
    """Lines that passed every rule."""
    return parsed.filter(F.col("reason").isNull())


def traffic_totals(parsed: DataFrame) -> DataFrame:
    """``phone, up, down, total`` summed over kept lines."""
    sums = kept(parsed).groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def traffic_rejects(parsed: DataFrame) -> DataFrame:
    """``reason, n``: rejected lines per reason (reasons that fired only)."""
    return reject_counts(parsed)


def traffic_totals_with_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results of ``traffic_totals`` and ``traffic_rejects`` from one pass over the log."""
    sums, rejects = with_reject_counts(parsed, "phone", up=F.sum("up"), down=F.sum("down"))
    return sums.withColumn("total", F.col("up") + F.col("down")), rejects


def sorted_by_total(totals: DataFrame) -> DataFrame:
    """``pos, phone, total, up, down`` in ascending total, then phone."""
    placed = with_positions(totals, [F.col("total"), F.col("phone")])
    return placed.select("pos", "phone", "total", "up", "down")


def tier(total: Column | str = "total", bounds: tuple[int, ...] = TIER_BOUNDS) -> Column:
    """Tier number: the count of bounds at or below ``total``."""
    t = F.col(total) if isinstance(total, str) else total
    result = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        result = F.when(t < F.lit(bounds[i]), F.lit(i)).otherwise(result)
    return result.cast("int")


def traffic_tiers(totals: DataFrame, bounds: tuple[int, ...] = TIER_BOUNDS) -> DataFrame:
    """``bucket, pos, phone, total, up, down``; pos counts within the tier."""
    tiered = totals.withColumn("bucket", tier("total", bounds))
    placed = with_group_positions(tiered, ["bucket"], [F.col("total"), F.col("phone")])
    return placed.select("bucket", "pos", "phone", "total", "up", "down")


def tier_crossings(parsed: DataFrame, bounds: tuple[int, ...] = TIER_BOUNDS) -> DataFrame:
    """``phone, bucket, reached_at, total``: when a phone's running total first reached each bound.

    Running totals are built within each hour and then over a phone's hours, so
    a busy phone's lines stay spread over tasks.
    """
    timed = kept(parsed).where("report_time is not null")
    moments = timed.groupBy("phone", "hour", "report_time").agg(F.sum(F.col("up") + F.col("down")).alias("moved"))
    hours = moments.groupBy("phone", "hour").agg(F.sum("moved").alias("moved"))
    before = Window.partitionBy("phone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("phone", "hour", F.coalesce(F.sum("moved").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("phone", "hour").orderBy("report_time")
    running = moments.join(carried, ["phone", "hour"]).select(
        "phone", "report_time", (F.col("carried") + F.sum("moved").over(within)).alias("total")
    )
    reached = F.array(*[F.struct(F.lit(i + 1).alias("bucket"), F.lit(b).cast("bigint").alias("bound")) for i, b in enumerate(bounds)])
    crossed = running.select("*", F.inline(reached)).where("total >= bound")
    first = crossed.groupBy("phone", "bucket").agg(F.min(F.struct("report_time", "total")).alias("first"))
    return first.select("phone", "bucket", F.col("first.report_time").alias("reached_at"), "first.total")


def tier_summary(totals: DataFrame, bounds: tuple[int, ...] = TIER_BOUNDS) -> DataFrame:
    """``bucket, phones, up, down, total`` per non-empty tier."""
    return (
        totals.groupBy(tier("total", bounds).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("phones"),
            F.sum("up").alias("up"),
            F.sum("down").alias("down"),
            F.sum("total").alias("total"),
        )
    )


def host_totals(parsed: DataFrame) -> DataFrame:
    """``host, lines, up, down, total`` over kept lines."""
    sums = (
        kept(parsed)
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    )
    return sums.select("host", "lines", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def hourly_totals(parsed: DataFrame) -> DataFrame:
    """``phone, hour, lines, up, down, total`` over kept lines.

    Late lines count in the hour of their report time.
    """
    sums = (
        kept(parsed)
        .groupBy("phone", "hour")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    )
    return sums.select("phone", "hour", "lines", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def total_quantiles(totals: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``q, total``: approximate percentiles of per-phone totals.

    Each value is a real phone total whose rank is within about
    ``1 / accuracy`` of the phone count from the exact rank.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = totals.agg(F.percentile_approx("total", qs, accuracy).alias("__tl_v"))
    return sketch.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("__tl_v").alias("total"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.total").cast("bigint").alias("total")
    )


def top_phones(totals: DataFrame, k: int = 20) -> DataFrame:
    """``rank, phone, total, up, down`` of the ``k`` largest totals."""
    return top_rows(totals, [F.col("total").desc(), F.col("phone")], k).select(
        "rank", "phone", "total", "up", "down"
    )


# ---- files -----------------------------------------------------------------


def write_traffic_totals(totals: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``phone, up, down, total`` lines ordered by phone."""
    write_tsv(totals, out_dir, ["phone", "up", "down", "total"], order_by=[F.col("phone")], sources=sources)


def read_traffic_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Read lines written by :func:`write_traffic_totals` back as a table.

    Phones may hold tabs, so the three numbers are taken from the end.
    """
    pattern = r"(?s)\A(.*)\t([+-]?[0-9]+)\t([+-]?[0-9]+)\t([+-]?[0-9]+)\z"
    raw = spark.read.text(totals_dir, lineSep="\n")
    return raw.select(
        F.regexp_extract("value", pattern, 1).alias("phone"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("up"),
        F.regexp_extract("value", pattern, 3).cast("bigint").alias("down"),
        F.regexp_extract("value", pattern, 4).cast("bigint").alias("total"),
    )


def write_sorted_by_total(totals: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``phone, total, up, down`` lines in ascending total, then phone."""
    write_tsv(totals, out_dir, ["phone", "total", "up", "down"], order_by=[F.col("total"), F.col("phone")], sources=sources)


def write_tiers(totals: DataFrame, out_dir: str, sources: Sequence[str] = (), bounds: tuple[int, ...] = TIER_BOUNDS) -> None:
    """Write one folder per tier, each in ascending total, then phone."""
    tiered = totals.withColumn("bucket", tier("total", bounds))
    write_bucketed_tsv(tiered, out_dir, "bucket", ["phone", "total", "up", "down"],
                       [F.col("total"), F.col("phone")], sources=sources)


# ---- jobs over a folder of landed tables -----------------------------------


def parsed_traffic_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed traffic log with reject reasons."""
    return parse_traffic_log(read_landed(spark, tables_dir, "traffic_log")).drop("line", "hour")


def _parsed(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame:
    return parse_traffic_log(read_landed(spark, tables_dir, "traffic_log", numbered))


def traffic_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up, down and total bytes per phone."""
    return traffic_totals(_parsed(spark, tables_dir, numbered=False))


def traffic_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected traffic lines per reason."""
    return traffic_rejects(_parsed(spark, tables_dir, numbered=False))


def traffic_totals_with_rejects_job(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bytes per phone and rejected lines per reason, from one scan."""
    return traffic_totals_with_rejects(_parsed(spark, tables_dir, numbered=False))


def _written_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per phone, written to a fresh folder and read back."""
    totals_dir = fresh_folder(spark, "traffic-totals")
    write_traffic_totals(traffic_totals_job(spark, tables_dir), totals_dir)
    return read_traffic_totals(spark, totals_dir)


def traffic_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones in ascending total traffic, from written totals."""
    return sorted_by_total(_written_totals(spark, tables_dir))


def traffic_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones in three usage tiers, each in ascending total, from written totals."""
    return traffic_tiers(_written_totals(spark, tables_dir))


def traffic_tier_crossings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each phone first reached the second and the third usage tier."""
    return tier_crossings(_parsed(spark, tables_dir))


def traffic_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected traffic line with its reason."""
    return quarantine(_parsed(spark, tables_dir))


def host_traffic_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid traffic per host."""
    return host_totals(_parsed(spark, tables_dir))


def traffic_tier_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones and traffic per usage tier."""
    return tier_summary(traffic_totals_job(spark, tables_dir))


def traffic_hourly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid traffic per phone and report hour."""
    return hourly_totals(_parsed(spark, tables_dir))


def traffic_total_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-phone totals."""
    return total_quantiles(traffic_totals_job(spark, tables_dir))


def top_phones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty phones with the most traffic."""
    return top_phones(traffic_totals_job(spark, tables_dir))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------

# Every traffic row with its fields and first failing rule.
TRAFFIC_CHECKED_SQL = r"""
SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS n_fields,
       f[2] AS phone, f[5] AS host,
       CASE WHEN regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) <= 9223372036854775
            THEN make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) END AS report_time,
       CASE WHEN regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) <= 9223372036854775
            THEN make_timestamp((TRY_CAST(f[1] AS BIGINT) // 3600000) * 3600000000) END AS hour,
       CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS up,
       CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS down,
       CASE WHEN len(f) < 10 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[9], '[+-]?[0-9]+') OR TRY_CAST(f[9] AS BIGINT) IS NULL
              OR NOT regexp_full_match(f[10], '[+-]?[0-9]+') OR TRY_CAST(f[10] AS BIGINT) IS NULL
                 THEN 'bad_measure' END AS reason
FROM (SELECT file_name, line_no, line,
             CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
      FROM traffic_log) AS s
"""

TRAFFIC_LOG_PARSED_SQL = f"""
SELECT file_name, line_no, n_fields, phone, host, report_time, up, down, reason
FROM ({TRAFFIC_CHECKED_SQL}) AS c
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM ({TRAFFIC_CHECKED_SQL}) AS c WHERE reason IS NULL GROUP BY phone
"""

TRAFFIC_REJECTS_SQL = f"""
SELECT reason, count(*) AS n FROM ({TRAFFIC_CHECKED_SQL}) AS c
WHERE reason IS NOT NULL GROUP BY reason
"""

TRAFFIC_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY total, phone) AS pos, phone, total, up, down
FROM ({TRAFFIC_TOTALS_SQL}) AS t
"""

TRAFFIC_TIERS_SQL = f"""
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY total, phone) AS pos,
       phone, total, up, down
FROM (SELECT *, CAST(CASE WHEN total < 1024 THEN 0 WHEN total < 10240 THEN 1 ELSE 2 END AS INTEGER)
                  AS bucket
      FROM ({TRAFFIC_TOTALS_SQL}) AS t) AS b
"""

TRAFFIC_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({TRAFFIC_CHECKED_SQL}) AS c WHERE reason IS NOT NULL
"""

HOST_TRAFFIC_TOTALS_SQL = f"""
SELECT host, count(*) AS lines, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down,
       (sum(up) + sum(down))::BIGINT AS total
FROM ({TRAFFIC_CHECKED_SQL}) AS c WHERE reason IS NULL GROUP BY host
"""

TRAFFIC_TIER_SUMMARY_SQL = f"""
SELECT bucket, count(*) AS phones, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down,
       sum(total)::BIGINT AS total
FROM ({TRAFFIC_TIERS_SQL}) AS t GROUP BY bucket
"""

TRAFFIC_HOURLY_TOTALS_SQL = f"""
SELECT phone, hour, count(*) AS lines, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down,
       (sum(up) + sum(down))::BIGINT AS total
FROM ({TRAFFIC_CHECKED_SQL}) AS c WHERE reason IS NULL GROUP BY phone, hour
"""

TOP_PHONES_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, phone) AS rank, phone, total, up, down
FROM ({TRAFFIC_TOTALS_SQL}) AS t
ORDER BY total DESC, phone
LIMIT 20
"""
