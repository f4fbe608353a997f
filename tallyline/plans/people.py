"""People and salary records: strict parsing, multi-key sorts, ordered groups.

``people_lines`` holds ``name, age, salary`` (age and salary signed 32-bit
ASCII integers); ``salary_lines`` holds ``name, salary`` where the salary is
a decimal number, optionally with an exponent and surrounded by characters
up to U+0020.  Malformed lines are left out, listed by the parse-error jobs,
or - in strict mode - fail the job.

Ordering uses positions computed by a parallel range sort (see
``tallyline.operators.ordering``); names compare in UTF-8 byte order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import (
    field,
    field_count,
    is_decimal,
    is_integer,
    parse_decimal,
    parse_integer,
    shortest_decimal,
)
from tallyline.operators.ordering import runs_of_equal_neighbours, with_group_positions, with_positions
from tallyline.operators.parsing import with_fields
from tallyline.operators.quality import fail_on
from tallyline.sources.landed import read_landed
from tallyline.sources.sinks import read_lines_in_file_order, write_tsv
from tallyline.sources.workspace import fresh_folder


def parse_people(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line, name, age, salary, ok`` for every row."""
    split = with_fields(lines, ["file_name", "line_no", "line"])
    f = F.col("__tl_f")
    ok = F.coalesce(field_count(f) >= 3, F.lit(False)) & is_integer(field(f, 1), "int") & is_integer(
        field(f, 2), "int"
    )
    return split.select(
        "file_name",
        "line_no",
        "line",
        field(f, 0).alias("name"),
        parse_integer(field(f, 1), "int").alias("age"),
        parse_integer(field(f, 2), "int").alias("salary"),
        ok.alias("ok"),
    )


def parse_salaries(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line, name, salary, ok`` for every row."""
    split = with_fields(lines, ["file_name", "line_no", "line"])
    f = F.col("__tl_f")
    ok = F.coalesce(field_count(f) >= 2, F.lit(False)) & is_decimal(field(f, 1))
    return split.select(
        "file_name",
        "line_no",
        "line",
        field(f, 0).alias("name"),
        parse_decimal(field(f, 1)).alias("salary"),
        ok.alias("ok"),
    )


def well_formed(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Rows that parsed; with ``strict`` any malformed row fails the job."""
    if strict:
        parsed = fail_on(
            parsed,
            ~F.col("ok"),
            F.concat(F.lit("malformed line "), F.col("file_name"), F.lit(":"),
                     F.col("line_no").cast("string")),
        )
        return parsed
    return parsed.filter(F.col("ok"))


def parse_errors(parsed: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of every malformed row."""
    return parsed.filter(~F.col("ok")).select("file_name", "line_no", "line")


def people_sorted(people: DataFrame) -> DataFrame:
    """``pos, name, salary, age`` in ascending salary, age, name."""
    narrow = people.select("name", "salary", "age")
    placed = with_positions(narrow, [F.col("salary"), F.col("age"), F.col("name")])
    return placed.select("pos", "name", "salary", "age")


def people_duplicates(people: DataFrame) -> DataFrame:
    """``name, age, salary, copies`` for records on at least two rows."""
    return (
        people.groupBy("name", "age", "salary")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def salaries_sorted(salaries: DataFrame) -> DataFrame:
    """``pos, name, salary`` in ascending salary, then name."""
    narrow = salaries.select("name", "salary")
    placed = with_positions(narrow, [F.col("salary"), F.col("name")])
    return placed.select("pos", "name", "salary")


def salary_groups(salaries: DataFrame) -> DataFrame:
    """``name, pos, salary``: each name's salaries numbered in ascending order."""
    narrow = salaries.select("name", "salary")
    placed = with_group_positions(narrow, ["name"], [F.col("salary")])
    return placed.select("name", "pos", "salary")


def salary_runs(salaries: DataFrame) -> DataFrame:
    """``run_id, name, n, lo, hi`` for runs of one name in salary, name order.

    Equal records are always neighbours, so they are counted before sorting.
    """
    counted = salaries.groupBy("salary", "name").agg(F.count(F.lit(1)).alias("copies"))
    runs = runs_of_equal_neighbours(counted, [F.col("salary"), F.col("name")], "name", "salary", count="copies")
    return runs.select("run_id", "name", "n", "lo", "hi")


def salary_name_summary(salaries: DataFrame) -> DataFrame:
    """``name, n, total, lo, hi`` per name."""
    return salaries.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("salary").alias("total"),
        F.min("salary").alias("lo"),
        F.max("salary").alias("hi"),
    )


# ---- files -----------------------------------------------------------------


def write_people_sorted(people: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``name, salary, age`` lines in ascending salary, age, name."""
    write_tsv(people, out_dir, ["name", "salary", "age"],
              order_by=[F.col("salary"), F.col("age"), F.col("name")], sources=sources)


def write_salaries_sorted(salaries: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``name, salary`` lines in ascending salary, then name."""
    write_tsv(salaries, out_dir, ["name", shortest_decimal("salary")], order_by=[F.col("salary"), F.col("name")], sources=sources)


# ---- jobs over a folder of landed tables -----------------------------------


def parse_people_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``people_lines`` row parsed, with its ``ok`` flag."""
    return parse_people(read_landed(spark, tables_dir, "people_lines"))


def parse_salaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``salary_lines`` row parsed, with its ``ok`` flag."""
    return parse_salaries(read_landed(spark, tables_dir, "salary_lines"))


_people = parse_people_job
_salaries = parse_salaries_job


def people_sorted_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """People by salary, age and name; ``strict`` fails on any malformed line."""
    return people_sorted(well_formed(_people(spark, tables_dir), strict))


def people_parse_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed people lines."""
    return parse_errors(_people(spark, tables_dir))


def people_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People records occurring more than once."""
    return people_duplicates(well_formed(_people(spark, tables_dir)))


def salaries_sorted_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Salary records by salary and name; ``strict`` fails on any malformed line."""
    return salaries_sorted(well_formed(_salaries(spark, tables_dir), strict))


def salary_parse_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed salary lines."""
    return parse_errors(_salaries(spark, tables_dir))


def salary_sorted_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted salaries written as text and read back: ``pos, line`` in file order."""
    out_dir = fresh_folder(spark, "salaries-sorted")
    write_salaries_sorted(well_formed(_salaries(spark, tables_dir)), out_dir)
    placed = with_positions(read_lines_in_file_order(spark, out_dir), [F.col("file_order")])
    return placed.select("pos", F.col("value").alias("line"))


def salary_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's salaries in ascending order."""
    return salary_groups(well_formed(_salaries(spark, tables_dir)))


def salary_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of one name among salary records in salary order."""
    return salary_runs(well_formed(_salaries(spark, tables_dir)))


def salary_name_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and range of salaries per name."""
    return salary_name_summary(well_formed(_salaries(spark, tables_dir)))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------

PEOPLE_CHECKED_SQL = r"""
SELECT file_name, line_no, line, f[1] AS name,
       TRY_CAST(f[2] AS INTEGER) AS age, TRY_CAST(f[3] AS INTEGER) AS salary,
       coalesce(len(f) >= 3
                AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL,
                false) AS ok
FROM (SELECT file_name, line_no, line,
             CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
      FROM people_lines) AS s
"""

SALARY_CHECKED_SQL = r"""
SELECT file_name, line_no, line, f[1] AS name,
       TRY_CAST(regexp_extract(f[2],
           '^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1)
           AS DOUBLE) AS salary,
       coalesce(len(f) >= 2 AND regexp_full_match(f[2],
           '[\x00-\x20]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*'), false) AS ok
FROM (SELECT file_name, line_no, line,
             CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
      FROM salary_lines) AS s
"""

PEOPLE_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY salary, age, name) AS pos, name, salary, age
FROM ({PEOPLE_CHECKED_SQL}) AS p WHERE ok
"""

PEOPLE_PARSE_ERRORS_SQL = f"""
SELECT file_name, line_no, line FROM ({PEOPLE_CHECKED_SQL}) AS p WHERE NOT ok
"""

PEOPLE_DUPLICATES_SQL = f"""
SELECT name, age, salary, count(*) AS copies FROM ({PEOPLE_CHECKED_SQL}) AS p
WHERE ok GROUP BY name, age, salary HAVING count(*) >= 2
"""

SALARIES_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY salary, name) AS pos, name, salary
FROM ({SALARY_CHECKED_SQL}) AS s WHERE ok
"""

SALARY_PARSE_ERRORS_SQL = f"""
SELECT file_name, line_no, line FROM ({SALARY_CHECKED_SQL}) AS s WHERE NOT ok
"""

SALARY_GROUPS_SQL = f"""
SELECT name, row_number() OVER (PARTITION BY name ORDER BY salary) AS pos, salary
FROM ({SALARY_CHECKED_SQL}) AS s WHERE ok
"""

SALARY_RUNS_SQL = f"""
SELECT row_number() OVER (ORDER BY min(pos)) AS run_id, name, count(*) AS n,
       min(salary) AS lo, max(salary) AS hi
FROM (SELECT *, pos - row_number() OVER (PARTITION BY name ORDER BY pos) AS island
      FROM ({SALARIES_SORTED_SQL}) AS ss) AS t
GROUP BY name, island
"""

SALARY_NAME_SUMMARY_SQL = f"""
SELECT name, count(*) AS n, sum(salary) AS total, min(salary) AS lo, max(salary) AS hi
FROM ({SALARY_CHECKED_SQL}) AS s WHERE ok GROUP BY name
"""
