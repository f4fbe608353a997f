"""Generated inputs: Spark expressions against plain-Python versions of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions import is_integer, key_hash_bucket, split_fields

# Made-up field text mixing signs, digits of other scripts and odd spaces.
FIELD_CHARS = st.sampled_from(list("ab7 \t+-0\u00a0\u3000\u0663.") + ["\U0001f600"])
LINES = st.lists(st.text(FIELD_CHARS, max_size=12), min_size=1, max_size=40)


def split_like_a_line_splitter(line: str, sep: str) -> list[str]:
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return [""] if line == "" else parts


def fits(text: str, bits: int) -> bool:
    body = text[1:] if text[:1] in "+-" else text
    if not body or any(c not in "0123456789" for c in body):
        return False
    return -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def key_hash(key: str, n: int) -> int:
    h = 1
    for b in key.encode("utf-8"):
        h = (31 * h + b) % 2**31
    return h % n


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(LINES)
def test_split_and_checks_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        split_fields("v").alias("tabs"),
        split_fields("v", " ").alias("spaces"),
        is_integer("v", "int").alias("i32"),
        is_integer("v", "bigint").alias("i64"),
        key_hash_bucket("v", 3).alias("shard"),
    ).collect()
    for value, row in zip(values, got):
        assert row["tabs"] == split_like_a_line_splitter(value, "\t")
        assert row["spaces"] == split_like_a_line_splitter(value, " ")
        assert row["i32"] == fits(value, 32)
        assert row["i64"] == fits(value, 64)
        assert row["shard"] == key_hash(value, 3)
