"""Employees and departments: lookup table, joins, and consistency reports.

``emp_lines`` rows are ``eid, ename, did`` (at least 3 fields) and
``dept_lines`` rows are ``did, dname`` (at least 2 fields); everything is
text as written, so ids match only when equal as text (``01``, ``1`` and
``1 `` differ).  A department id defined on several lines takes the name
from its last line in ``(file_name, line_no)`` order.

The department lookup is reduced to one row per id before any join, so no
join multiplies employees.  It is broadcast only after counting it below a
bound (see ``tallyline.operators.joins``); one department may hold a third
of all employees, which a broadcast join absorbs without a shuffle and a
shuffle join leaves to adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import field, field_count, tsv_line
from tallyline.operators.parsing import with_fields
from tallyline.operators.quality import fail_on
from tallyline.sources.landed import read_landed, tag_by_file_name
from tallyline.sources.sinks import write_tsv
from tallyline.sources.workspace import fresh_folder

EMP_FIELDS = 3
DEPT_FIELDS = 2


def parse_emp(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line, eid, ename, did, ok`` for every row."""
    split = with_fields(lines, ["file_name", "line_no", "line"])
    f = F.col("__tl_f")
    return split.select(
        "file_name", "line_no", "line",
        field(f, 0).alias("eid"), field(f, 1).alias("ename"), field(f, 2).alias("did"),
        F.coalesce(field_count(f) >= EMP_FIELDS, F.lit(False)).alias("ok"),
    )


def parse_dept(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line, did, dname, ok`` for every row."""
    split = with_fields(lines, ["file_name", "line_no", "line"])
    f = F.col("__tl_f")
    return split.select(
        "file_name", "line_no", "line",
        field(f, 0).alias("did"), field(f, 1).alias("dname"),
        F.coalesce(field_count(f) >= DEPT_FIELDS, F.lit(False)).alias("ok"),
    )


def well_formed(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Rows that parsed; with ``strict`` any malformed row fails the job."""
    if strict:
        return fail_on(parsed, ~F.col("ok"),
                       F.concat(F.lit("malformed line "), F.col("file_name"), F.lit(":"),
                                F.col("line_no").cast("string")))
    return parsed.filter(F.col("ok"))


def department_lookup(dept: DataFrame) -> DataFrame:
    """``did, dname``: one row per id, the name from its last line.

    Lines order by ``(file_name, line_no)``; repeated identical rows share
    that position and so cannot change the winner.
    """
    return dept.groupBy("did").agg(
        F.max_by("dname", F.struct("file_name", "line_no")).alias("dname")
    )


def lookup_join(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """``eid, ename, did, dname`` for employees whose department exists."""
    joined = emp.select("eid", "ename", "did").join(lookup, "did")
    return joined.select("eid", "ename", "did", "dname")


def left_join(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """``did, eid, ename, dname`` for every employee; dname null on a miss."""
    joined = emp.select("eid", "ename", "did").join(lookup, "did", "left")
    return joined.select("did", "eid", "ename", "dname")


def department_headcount(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """``did, dname, employees`` for every department id employees name.

    Employees are counted per id first (a partial aggregate), so the join
    sees one row per id instead of one per employee.
    """
    counts = emp.groupBy("did").agg(F.count(F.lit(1)).alias("employees"))
    joined = counts.join(lookup, "did", "left")
    return joined.select("did", "dname", "employees")


def employees_without_department(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """``eid, ename, did`` of employees whose department id is unknown."""
    missing = emp.select("eid", "ename", "did").join(lookup, "did", "left_anti")
    return missing.select("eid", "ename", "did")


def departments_without_employees(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """``did, dname`` of departments no employee names."""
    named = emp.select("did").distinct()
    return lookup.join(named, "did", "left_anti").select("did", "dname")


def department_id_conflicts(dept: DataFrame) -> DataFrame:
    """``did, lines, dname`` for ids defined on two or more distinct lines."""
    lines = dept.dropDuplicates(["file_name", "line_no"])
    return (
        lines.groupBy("did")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max_by("dname", F.struct("file_name", "line_no")).alias("dname"),
        )
        .filter(F.col("lines") >= 2)
    )


def employee_id_conflicts(emp: DataFrame) -> DataFrame:
    """``eid, lines, dids`` for employee ids on two or more distinct lines.

    ``dids`` are the distinct department ids named, in byte order; a set of
    department ids is bounded by the number of departments.
    """
    lines = emp.dropDuplicates(["file_name", "line_no"])
    return (
        lines.groupBy("eid")
        .agg(F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set("did")).alias("dids"))
        .filter(F.col("lines") >= 2)
    )


def tagged_union(lines: DataFrame, marker: str = "emp") -> DataFrame:
    """``did, payload, tag`` from a mixed folder of employee and department files.

    A file whose base name contains ``marker`` holds employees (tag ``e``,
    payload ``eid<TAB>ename``); any other file holds departments (tag ``d``,
    payload ``dname``).  Rows too short for their kind are left out.
    """
    split = with_fields(lines, [tag_by_file_name("file_name", marker, "e", "d").alias("tag")])
    f = F.col("__tl_f")
    is_emp = F.col("tag") == "e"
    return split.filter(
        F.when(is_emp, field_count(f) >= EMP_FIELDS).otherwise(field_count(f) >= DEPT_FIELDS)
    ).select(
        F.when(is_emp, field(f, 2)).otherwise(field(f, 0)).alias("did"),
        F.when(is_emp, F.concat(field(f, 0), F.lit("\t"), field(f, 1))).otherwise(field(f, 1)).alias("payload"),
        "tag",
    )


def hr_parse_errors(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of malformed rows of either table."""
    cols = ["file_name", "line_no", "line"]
    return emp.filter(~F.col("ok")).select(*cols).unionByName(dept.filter(~F.col("ok")).select(*cols))


def left_join_lines(joined: DataFrame) -> DataFrame:
    """``line``: did, eid, ename, dname joined by TAB; a missing name is ``null``."""
    return joined.select(tsv_line("did", "eid", "ename", "dname").alias("line"))


# ---- files -----------------------------------------------------------------


def write_lookup_join(joined: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``eid, ename, did, dname`` lines ordered by eid as text."""
    write_tsv(joined, out_dir, ["eid", "ename", "did", "dname"], order_by=[F.col("eid")], sources=sources)


def write_left_join(joined: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``did, eid, ename, dname`` lines ordered by did; ``null`` for no name."""
    write_tsv(joined, out_dir, ["did", "eid", "ename", "dname"], order_by=[F.col("did")], sources=sources)


# ---- jobs over a folder of landed tables -----------------------------------


def _emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_emp(read_landed(spark, tables_dir, "emp_lines"))


def _dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dept(read_landed(spark, tables_dir, "dept_lines"))


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_lookup(well_formed(_dept(spark, tables_dir)))


def lookup_last_wins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department lookup table."""
    return _lookup(spark, tables_dir)


def lookup_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with an existing department."""
    return lookup_join(well_formed(_emp(spark, tables_dir)), _lookup(spark, tables_dir))


def left_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All employees with their department name, if any."""
    return left_join(well_formed(_emp(spark, tables_dir)), _lookup(spark, tables_dir))


def read_exported_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``line``: the text lines of an exported folder, as written."""
    return spark.read.text(out_dir, lineSep="\n").select(F.col("value").alias("line"))


def left_join_tsv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left join exported to a fresh folder and read back as text lines."""
    out_dir = fresh_folder(spark, "left-join-tsv")
    write_left_join(left_join_job(spark, tables_dir), out_dir)
    return read_exported_lines(spark, out_dir)


def tagged_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee and department lines as one tagged, keyed set."""
    lines = read_landed(spark, tables_dir, "emp_lines").unionByName(
        read_landed(spark, tables_dir, "dept_lines")
    )
    return tagged_union(lines)


def hr_parse_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed employee and department lines."""
    return hr_parse_errors(_emp(spark, tables_dir), _dept(spark, tables_dir))


def department_headcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees per department id."""
    return department_headcount(well_formed(_emp(spark, tables_dir)), _lookup(spark, tables_dir))


def employees_without_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees naming an unknown department."""
    return employees_without_department(well_formed(_emp(spark, tables_dir)), _lookup(spark, tables_dir))


def departments_without_employees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments with no employees."""
    return departments_without_employees(well_formed(_emp(spark, tables_dir)), _lookup(spark, tables_dir))


def department_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department ids defined on several lines."""
    return department_id_conflicts(well_formed(_dept(spark, tables_dir)))


def employee_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids listed on several lines."""
    return employee_id_conflicts(well_formed(_emp(spark, tables_dir)))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------

_SPLIT = """CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, chr(9)), chr(9)) END"""

EMP_CHECKED_SQL = f"""
SELECT file_name, line_no, line, f[1] AS eid, f[2] AS ename, f[3] AS did, len(f) >= 3 AS ok
FROM (SELECT file_name, line_no, line, {_SPLIT} AS f FROM emp_lines) AS s
"""

DEPT_CHECKED_SQL = f"""
SELECT file_name, line_no, line, f[1] AS did, f[2] AS dname, len(f) >= 2 AS ok
FROM (SELECT file_name, line_no, line, {_SPLIT} AS f FROM dept_lines) AS s
"""

LOOKUP_LAST_WINS_SQL = f"""
SELECT did, arg_max(dname, (file_name, line_no)) AS dname
FROM ({DEPT_CHECKED_SQL}) AS d WHERE ok GROUP BY did
"""

LOOKUP_JOIN_SQL = f"""
SELECT e.eid, e.ename, e.did, l.dname
FROM ({EMP_CHECKED_SQL}) AS e JOIN ({LOOKUP_LAST_WINS_SQL}) AS l ON e.did = l.did
WHERE e.ok
"""

LEFT_JOIN_SQL = f"""
SELECT e.did, e.eid, e.ename, l.dname
FROM ({EMP_CHECKED_SQL}) AS e LEFT JOIN ({LOOKUP_LAST_WINS_SQL}) AS l ON e.did = l.did
WHERE e.ok
"""

LEFT_JOIN_TSV_SQL = f"""
SELECT did || chr(9) || eid || chr(9) || ename || chr(9) || coalesce(dname, 'null') AS line
FROM ({LEFT_JOIN_SQL}) AS j
"""

TAGGED_UNION_SQL = f"""
SELECT CASE WHEN tag = 'e' THEN f[3] ELSE f[1] END AS did,
       CASE WHEN tag = 'e' THEN f[1] || chr(9) || f[2] ELSE f[2] END AS payload,
       tag
FROM (SELECT CASE WHEN contains(regexp_extract(file_name, '([^/]*)$', 1), 'emp') THEN 'e' ELSE 'd' END
               AS tag,
             {_SPLIT} AS f
      FROM (SELECT file_name, line FROM emp_lines
            UNION ALL SELECT file_name, line FROM dept_lines) AS u) AS s
WHERE len(f) >= CASE WHEN tag = 'e' THEN 3 ELSE 2 END
"""

HR_PARSE_ERRORS_SQL = f"""
SELECT file_name, line_no, line FROM ({EMP_CHECKED_SQL}) AS e WHERE NOT ok
UNION ALL
SELECT file_name, line_no, line FROM ({DEPT_CHECKED_SQL}) AS d WHERE NOT ok
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT did, any_value(dname) AS dname, count(*) AS employees
FROM ({LEFT_JOIN_SQL}) AS j GROUP BY did
"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = f"""
SELECT eid, ename, did FROM ({LEFT_JOIN_SQL}) AS j WHERE dname IS NULL
"""

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = f"""
SELECT did, dname FROM ({LOOKUP_LAST_WINS_SQL}) AS l
WHERE did NOT IN (SELECT did FROM ({EMP_CHECKED_SQL}) AS e WHERE ok)
"""

DEPARTMENT_ID_CONFLICTS_SQL = f"""
SELECT did, count(DISTINCT (file_name, line_no)) AS lines,
       arg_max(dname, (file_name, line_no)) AS dname
FROM ({DEPT_CHECKED_SQL}) AS d WHERE ok GROUP BY did
HAVING count(DISTINCT (file_name, line_no)) >= 2
"""

EMPLOYEE_ID_CONFLICTS_SQL = f"""
SELECT eid, count(DISTINCT (file_name, line_no)) AS lines, list_sort(list_distinct(list(did))) AS dids
FROM ({EMP_CHECKED_SQL}) AS e WHERE ok GROUP BY eid
HAVING count(DISTINCT (file_name, line_no)) >= 2
"""
