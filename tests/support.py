"""Helpers: build landed rows from text lines, compare results as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.landed import LANDED_SCHEMA, LANDED_TABLES, table_path


def landed(spark: SparkSession, lines: list[str], file_name: str = "in/part-0.log") -> DataFrame:
    """A landed table holding ``lines`` of one file, numbered from 1."""
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_rows(df: DataFrame, expected: list[tuple | list], columns: list[str] | None = None) -> None:
    """``df`` holds exactly ``expected`` (as a multiset), in any order."""
    if columns is not None:
        assert df.columns == columns
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    assert got == want, f"missing {list((want - got).elements())[:5]} extra {list((got - want).elements())[:5]}"


def duckdb_on(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns
    expected = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert_rows(df, expected)


def shuffled_bytes(df: DataFrame) -> int:
    """Runs ``df`` and returns how many bytes its shuffles wrote."""
    df.collect()

    def written(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(plan.plan())
        children = plan.children()
        own = plan.metrics().get("shuffleBytesWritten") if kind == "ShuffleExchangeExec" else None
        return (own.get().value() if own else 0) + sum(written(children.apply(i)) for i in range(children.size()))

    return written(df._jdf.queryExecution().executedPlan())
