"""Reports on the landing itself: how many landed rows repeat a line.

The same line (same file, line number and text) can be landed more than
once.  Every job counts such repeats as separate rows, so this report shows
how much of each table is repetition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans import traffic, weblog
from tallyline.sources.landed import LANDED_TABLES, read_landed


def relanded_line_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, rows, distinct_lines, repeated_rows`` for each landed table.

    All tables are unioned and counted per ``(table, file_name, line_no)`` in
    one aggregate, then summed per table, so the work is one shuffle of one
    partial row per distinct line and task.
    """
    tagged = [
        df.select(F.lit(name).alias("table"), "file_name", "line_no") for name, df in tables.items()
    ]
    lines = reduce(DataFrame.unionByName, tagged)
    per_line = lines.groupBy("table", "file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    report = per_line.groupBy("table").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    # A table with no rows still gets a report row.
    names = F.array(*[F.lit(n) for n in tables]).alias("table")
    all_tables = report.sparkSession.range(1).select(F.explode(names).alias("table"))
    # ``report`` has at most one row per named table.
    full = all_tables.join(F.broadcast(report), "table", "left")
    return full.select(
        "table",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_lines", F.lit(0))).cast("bigint").alias(
            "repeated_rows"
        ),
    )


def relanded_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat counts for the seven landed tables."""
    return relanded_line_report({name: read_landed(spark, tables_dir, name) for name in LANDED_TABLES})


def rejects_per_file(parsed_logs: dict[str, DataFrame]) -> DataFrame:
    """``log, file_name, reason, lines``: rejected lines per landed file.

    ``parsed_logs`` maps a log's name to its parsed rows (with ``reason``).
    Points at the files that carry the dirt, so they can be re-landed or
    traced to their source.  Only reasons that fired appear.
    """
    per_log = [
        parsed.filter(F.col("reason").isNotNull()).select(F.lit(name).alias("log"), "file_name", "reason")
        for name, parsed in parsed_logs.items()
    ]
    return reduce(DataFrame.unionByName, per_log).groupBy("log", "file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def rejects_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected web log and traffic lines per landed file and reason."""
    return rejects_per_file({
        "pv_log": weblog.parse_pv_log(read_landed(spark, tables_dir, "pv_log")),
        "traffic_log": traffic.parse_traffic_log(read_landed(spark, tables_dir, "traffic_log")),
    })


def file_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, file_name, lines, bytes``: the distinct lines of each landed file and their size.

    Bytes count each line's UTF-8 text and its line end.
    """
    sizes = [
        df.select(F.lit(name).alias("table"), "file_name", "line_no", (F.octet_length("line") + 1).alias("bytes")).dropDuplicates(
            ["file_name", "line_no"]
        )
        for name, df in tables.items()
    ]
    lines = reduce(DataFrame.unionByName, sizes)
    return lines.groupBy("table", "file_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))


def file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has landed, file by file."""
    return file_inventory({name: read_landed(spark, tables_dir, name) for name in LANDED_TABLES})



REJECTS_PER_FILE_SQL = f"""
SELECT 'pv_log' AS log, file_name, reason, count(*) AS lines
FROM ({weblog.PV_CHECKED_SQL}) AS p WHERE reason IS NOT NULL GROUP BY file_name, reason
UNION ALL
SELECT 'traffic_log', file_name, reason, count(*)
FROM ({traffic.TRAFFIC_CHECKED_SQL}) AS t WHERE reason IS NOT NULL GROUP BY file_name, reason
"""

RELANDED_LINE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows, "
    f"count(DISTINCT (file_name, line_no)) AS distinct_lines, "
    f"count(*) - count(DISTINCT (file_name, line_no)) AS repeated_rows FROM {name}"
    for name in LANDED_TABLES
)
