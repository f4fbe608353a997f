"""Column expressions: splitting, number checks, blanks, hashing, formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.functions import (
    epoch_millis_hour,
    field_count,
    first_failure,
    has_one_digit,
    is_blank,
    is_decimal,
    is_integer,
    key_hash_bucket,
    parse_decimal,
    parse_track_time,
    split_fields,
    tsv_line,
)
from tallyline.functions.fields import shortest_decimal


def _eval(spark, values, expr_fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_split_drops_only_trailing_empty_fields(spark):
    got = _eval(spark, ["a\t\tb\t\t", "", "\t\t", "x", "\ta", "a \t"], lambda c: split_fields(c))
    assert got == [["a", "", "b"], [""], [], ["x"], ["", "a"], ["a "]]


def test_split_on_space_keeps_tabs_and_other_spaces_in_words(spark):
    got = _eval(spark, ["b a  b ", "   ", "x\ty\u00a0z\u3000w"], lambda c: split_fields(c, " "))
    assert got == [["b", "a", "", "b"], [], ["x\ty\u00a0z\u3000w"]]


def test_split_rejects_multi_character_separator():
    with pytest.raises(ValueError):
        split_fields(F.col("v"), "ab")


def test_field_count_of_separator_only_line_is_zero(spark):
    assert _eval(spark, ["\t\t\t", "", "a\t"], lambda c: field_count(split_fields(c))) == [0, 1, 1]


def test_integer_check_is_strict_ascii_and_range_checked(spark):
    values = ["7", "07", "+5", "-1", " 7", "1.0", "n/a", "", "2147483647", "2147483648", "\u0663", "7 ", None]
    got = _eval(spark, values, lambda c: is_integer(c, "int"))
    assert got == [True, True, True, True, False, False, False, False, True, False, False, False, False]


def test_long_check_accepts_signs_and_leading_zeros(spark):
    values = ["+40", "-3", "007", "99999999999999999999", "0x1F", "1,024", "NaN", "9223372036854775807"]
    got = _eval(spark, values, lambda c: is_integer(c, "bigint"))
    assert got == [True, True, True, False, False, False, False, True]


def test_blank_follows_java_white_space(spark):
    values = ["", " ", "\u3000", "\t\n", "\u00a0", "\u2007", "\u202f", " a ", "\u2028", "\u001c", None]
    got = _eval(spark, values, is_blank)
    assert got == [True, True, True, True, False, False, False, False, True, True, True]


def test_decimal_forms(spark):
    values = ["4315.08", "4300", "4315.", ".5", "4.315e+03", " 4315.08 ", "n/a", "12,5", "1.2.3", "$300", "", "1e"]
    ok = _eval(spark, values, is_decimal)
    assert ok == [True, True, True, True, True, True, False, False, False, False, False, False]
    parsed = _eval(spark, values[:6], parse_decimal)
    assert parsed == [4315.08, 4300.0, 4315.0, 0.5, 4315.0, 4315.08]


def test_one_digit_pattern(spark):
    values = ["a1", "7", "\u06631", "a12", "abc", "", "x1y", "\U0001f6001"]
    assert _eval(spark, values, has_one_digit) == [True, True, True, False, False, False, True, True]


def test_key_hash_matches_documented_fold(spark):
    def fold(key: str, n: int) -> int:
        h = 1
        for b in key.encode("utf-8"):
            h = (31 * h + b) % 2**31
        return h % n

    keys = ["7", "07", "-1", "+5", "34", "2147483647", "\u00e9", ""]
    got = _eval(spark, keys, lambda c: key_hash_bucket(c, 3))
    assert got == [fold(k, 3) for k in keys]
    assert got[0] == 2


def test_tsv_line_prints_null_and_java_style_doubles(spark):
    df = spark.createDataFrame([("a", None, 3000.0, 1.0e7, 5)], "a string, b string, c double, d double, e bigint")
    assert df.select(tsv_line("a", "b", "c", "d", "e")).first()[0] == "a\tnull\t3000.0\t1.0E7\t5"


def test_track_time_is_strict_and_zone_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = ["2026-03-01 05:07:09", "2026-02-30 05:07:09", "2026-03-01 5:07:09", "x", None]
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(F.unix_seconds(parse_track_time("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(dt.datetime(2026, 3, 1, 5, 7, 9, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected, None, None, None, None]


def test_epoch_millis_hour(spark):
    got = _eval(spark, ["1772341629123", "x", "", "99999999999999999999"],
                lambda c: F.unix_seconds(epoch_millis_hour(c)))
    assert got == [1772341629123 // 3_600_000 * 3600, None, None, None]


def test_first_failure_charges_first_rule_only(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (1, 0)], "a int, b int")
    reason = first_failure([("a", F.col("a") == 1), ("b", F.col("b") == 1)])
    assert [r[0] for r in df.select(reason).collect()] == [None, "a", "a", "b"]


def test_shortest_decimal_reads_back_with_the_fewest_digits(spark):
    written = {
        3000.0: "3000.0", 4315.08: "4315.08", 0.0: "0.0", -0.5: "-0.5", 1e7: "1.0E7", 1.5e-4: "1.5E-4", 2e23: "2.0E23", 8.41e21: "8.41E21",
        -2e23: "-2.0E23", 0.1 + 0.2: "0.30000000000000004", 1234567.1234567892: "1234567.1234567892", 5e-324: "4.9E-324", 1 / 3: "0.3333333333333333",
        9007199254740993.0: "9.007199254740992E15",
    }
    rows = spark.createDataFrame([(x,) for x in written], "x double").select("x", shortest_decimal("x").alias("t")).collect()
    assert {r.x: r.t for r in rows} == written
