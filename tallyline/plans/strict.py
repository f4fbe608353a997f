"""Strict mode: which jobs a malformed line would stop, and at which line first."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import hr, people, traffic
from tallyline.sources.landed import read_landed


def _short_traffic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = traffic.parse_traffic_log(read_landed(spark, tables_dir, "traffic_log"))
    return parsed.where(F.col("reason") == "too_few_fields")


# What strict mode refuses for each job, as a query for the malformed rows.
MALFORMED: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "traffic_totals": _short_traffic_lines,
    "people_sorted": people.people_parse_errors_job,
    "salaries_sorted": people.salary_parse_errors_job,
    "lookup_join": hr.hr_parse_errors_job,
    "left_join": hr.hr_parse_errors_job,
}


def strict_run_check(spark: SparkSession, tables_dir: str, jobs: list[str]) -> DataFrame:
    """``job, fails, bad_lines, file_name, line_no``: one row for each of ``jobs``.

    ``file_name`` and ``line_no`` give the first malformed line, or null.
    """

    def report(malformed: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        found = malformed(spark, tables_dir).agg(
            F.count(F.lit(1)).alias("bad_lines"), F.min(F.struct("file_name", "line_no")).alias("first")
        )
        # Jobs that refuse the same lines share one scan.
        alike = [job for job in jobs if MALFORMED[job] is malformed]
        return found.select(F.explode(F.array(*map(F.lit, alike))).alias("job"), (F.col("bad_lines") > 0).alias("fails"), "bad_lines", "first.*")

    return reduce(DataFrame.unionByName, map(report, dict.fromkeys(MALFORMED[job] for job in jobs)))


def strict_run_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict-mode report for every job that has a strict mode."""
    return strict_run_check(spark, tables_dir, list(MALFORMED))


def refuse_malformed(spark: SparkSession, tables_dir: str, job: str) -> None:
    """Raise ``ValueError`` naming the first malformed line that ``job`` would read."""
    found = strict_run_check(spark, tables_dir, [job]).first()
    if found.fails:
        raise ValueError(f"{job}: {found.bad_lines} malformed lines, the first at {found.file_name}:{found.line_no}")
