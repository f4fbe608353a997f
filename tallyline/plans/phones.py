"""A usage profile of every phone in the traffic log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import utc_day
from tallyline.plans import traffic
from tallyline.sources.landed import read_landed

CATEGORY_FIELD = 5

# What a phone's traffic is summed by.
HOST, CATEGORY, HOUR, DAY = range(4)


def _heaviest(kind: int) -> Column:
    """The value of ``kind`` with the most traffic; of several, the smallest."""
    return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("total")).alias("rest"), F.col("value"))))["value"]


def phone_profiles(parsed: DataFrame) -> DataFrame:
    """One row per phone: lines, traffic, first and last time, active days, peak hour, main host and category.

    Hours and days are UTC.  Lines without a time count in all but the time
    columns.  ``parsed`` needs a column ``category``.  Traffic is first summed
    per phone and host, category, hour of day and day, partly before the
    shuffle, so a phone that holds much of the log costs a row for each of its
    hosts, not for each line.  Only the rows of days also carry the phone's
    lines and times through the shuffles.  Empty hosts and categories can't be
    the main one, so they are left out before.
    """
    hour = F.lpad(F.pmod(F.floor(F.unix_seconds("report_time") / 3600), F.lit(24)).cast("string"), 2, "0")
    values = {HOST: F.col("host"), CATEGORY: F.col("category"), HOUR: hour, DAY: utc_day("report_time").cast("string")}
    views = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    # Every line has exactly one row of a day (null without a time), so days add up to the whole phone.
    of_days = F.col("kind") == DAY
    day_time = F.when(of_days, F.col("report_time"))
    sums = (
        traffic.kept(parsed)
        .select("phone", "report_time", "up", "down", F.inline(views))
        .where(of_days | (F.col("value") != ""))
        .groupBy("phone", "kind", "value")
        .agg(
            F.count_if(of_days).alias("lines"),
            (F.sum("up") + F.sum("down")).alias("total"),
            F.min(day_time).alias("first_seen"),
            F.max(day_time).alias("last_seen"),
        )
    )
    return sums.groupBy("phone").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(of_days, F.col("total"))).alias("total"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_if(of_days & F.col("value").isNotNull()).alias("active_days"),
        _heaviest(HOUR).cast("int").alias("peak_hour"),
        _heaviest(HOST).alias("top_host"),
        _heaviest(CATEGORY).alias("top_category"),
    )


def phone_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage profile of every phone."""
    lines = read_landed(spark, tables_dir, "traffic_log", numbered=False)
    return phone_profiles(traffic.parse_traffic_log(lines, {"category": CATEGORY_FIELD}))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------

PHONE_PROFILES_SQL = f"""
WITH t AS MATERIALIZED (SELECT phone, host, string_split(line, chr(9))[6] AS category, report_time, up + down AS bytes
                        FROM ({traffic.TRAFFIC_CHECKED_SQL}) AS c WHERE reason IS NULL),
     hosts AS (SELECT phone, host FROM t WHERE host <> '' GROUP BY phone, host
               QUALIFY row_number() OVER (PARTITION BY phone ORDER BY sum(bytes) DESC, host) = 1),
     categories AS (SELECT phone, category FROM t WHERE category <> '' GROUP BY phone, category
                    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY sum(bytes) DESC, category) = 1),
     hours AS (SELECT phone, hour(report_time) AS hour FROM t WHERE report_time IS NOT NULL GROUP BY phone, hour(report_time)
               QUALIFY row_number() OVER (PARTITION BY phone ORDER BY sum(bytes) DESC, hour(report_time)) = 1)
SELECT phone, count(*) AS lines, CAST(sum(bytes) AS BIGINT) AS total, min(report_time) AS first_seen,
       max(report_time) AS last_seen, count(DISTINCT CAST(report_time AS DATE)) AS active_days,
       CAST(any_value(hours.hour) AS INTEGER) AS peak_hour, any_value(hosts.host) AS top_host,
       any_value(categories.category) AS top_category
FROM t LEFT JOIN hours USING (phone) LEFT JOIN hosts USING (phone) LEFT JOIN categories USING (phone)
GROUP BY phone
"""
