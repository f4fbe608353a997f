"""Small hand-built inputs with known results for every job family.

All lines here are made up for the tests; many are malformed on purpose.
``T(k)`` stands for k tab characters inside a line.
"""

from __future__ import annotations

import os

import pytest

from tallyline.operators.quality import fail_on_rejects, quarantine
from tallyline.plans import hr, people, text, traffic, weblog
from tests.support import assert_rows, landed


def T(k: int) -> str:
    return "\t" * k


# ---- words ---------------------------------------------------------------------


def test_word_count_tokenizes_on_single_spaces(spark):
    lines = landed(spark, ["b a  b ", "", "   ", " A a,", "x\ty"])
    assert_rows(
        text.word_count(lines),
        [("", 3), ("A", 1), ("a", 1), ("a,", 1), ("b", 2), ("x\ty", 1)],
        ["word", "n"],
    )


def test_word_count_counts_repeated_rows(spark):
    lines = landed(spark, ["a b", "a b"]).unionByName(landed(spark, ["a b"]))
    assert_rows(text.word_count(lines), [("a", 3), ("b", 3)])


def test_digit_buckets(spark):
    lines = landed(spark, ["a1 7 a12 abc a1 a1b2"])
    expected = [(0, "7", 1), (0, "a1", 2), (1, "a12", 1), (1, "a1b2", 1), (1, "abc", 1)]
    assert_rows(text.word_count_digit_buckets(lines), expected, ["bucket", "word", "n"])


def test_frequency_buckets_from_written_counts(spark, scratch):
    src = os.path.join(scratch, "counts")
    spark.createDataFrame([(v,) for v in ["b\t2", "a\t1", "a\t1", "z\t0", "\t3", "x\ty\t4"]], "value string") \
        .coalesce(1).write.text(src)
    counts = text.read_word_count(spark, src)
    expected = [(0, "a", 1), (0, "a", 1), (0, "z", 0), (1, "", 3), (1, "b", 2), (1, "x\ty", 4)]
    assert_rows(text.word_frequency_buckets(counts), expected, ["bucket", "word", "n"])


def test_top_words_breaks_ties_by_word(spark):
    lines = landed(spark, ["c b a", "c b a", "d d d", "e"])
    got = text.top_words(text.word_count(lines), k=3)
    assert_rows(got, [(1, "d", 3), (2, "a", 2), (3, "b", 2)], ["rank", "word", "n"])


def test_frequent_words_uses_token_share(spark):
    lines = landed(spark, ["a " * 999 + "b"])
    assert_rows(text.frequent_words(lines, share=0.01), [("a", 999.0)], ["word", "n_est"])


# ---- page views ------------------------------------------------------------------


# Made-up web log lines, several malformed on purpose.
PV_LINES = [
    "i\t/a" + T(22) + "7",
    "i\t/a" + T(22) + "7\textra",
    "i\t/b" + T(22) + "07",
    "i\t/b" + T(22) + "-1",
    "i\t/short",
    "i\t/c" + T(22),
    "i\t " + T(22) + "x",
    "i\t/d" + T(22) + " 7",
    "i\t/d" + T(22) + "2147483648",
    "i\t/d" + T(23) + "extra",
    "i\t\u3000" + T(22) + "5",  # ideographic space: blank
    "i\t\u00a0" + T(22) + "5",  # no-break space: not blank
    "",
]


def test_page_views_and_rejects(spark):
    parsed = weblog.parse_pv_log(landed(spark, PV_LINES))
    assert_rows(weblog.page_views(parsed), [("-1", 1), ("07", 1), ("7", 2), ("5", 1)], ["province_id", "pv"])
    assert_rows(
        weblog.page_view_rejects(parsed),
        [("bad_province_id", 3), ("blank_url", 2), ("too_few_fields", 3)],
        ["reason", "n"],
    )


def test_page_view_shards_use_key_hash(spark):
    parsed = weblog.parse_pv_log(landed(spark, PV_LINES))
    shards = weblog.page_view_shards(weblog.page_views(parsed))
    got = {r["province_id"]: r["bucket"] for r in shards.collect()}
    assert got["7"] == 2


def test_page_view_quarantine_keeps_line_and_reason(spark):
    parsed = weblog.parse_pv_log(landed(spark, PV_LINES))
    reasons = {r["line_no"]: r["reason"] for r in quarantine(parsed).collect()}
    assert reasons == {5: "too_few_fields", 6: "too_few_fields", 7: "blank_url",
                       8: "bad_province_id", 9: "bad_province_id", 10: "bad_province_id",
                       11: "blank_url", 13: "too_few_fields"}


# ---- traffic ----------------------------------------------------------------------


# Made-up traffic lines, several malformed on purpose.
TRAFFIC_LINES = [
    "t\tp1" + T(7) + "10\t20",
    "t\tp1" + T(7) + "+5\t-2\t200",
    "t\tp2" + T(7) + "3000000000\t1",
    "t\tp2" + T(7) + "x\ty",
    "t\tp3" + T(7) + "4\t1.5",
    "t\tp4",
    "t\tp5" + T(7) + "\t7",
    "t\tp6" + T(7) + "7" + T(3),
]


def test_traffic_totals_and_rejects(spark):
    parsed = traffic.parse_traffic_log(landed(spark, TRAFFIC_LINES))
    assert_rows(
        traffic.traffic_totals(parsed),
        [("p1", 15, 18, 33), ("p2", 3000000000, 1, 3000000001)],
        ["phone", "up", "down", "total"],
    )
    assert_rows(traffic.traffic_rejects(parsed), [("bad_measure", 3), ("too_few_fields", 2)])


def test_traffic_sort_and_tiers_from_written_totals(spark, scratch):
    totals = spark.createDataFrame(
        [("p2", 1, 9, 10), ("p1", 4, 6, 10), ("p3", 50, 50, 9)], "phone string, up long, down long, total long"
    )
    out = os.path.join(scratch, "totals")
    traffic.write_traffic_totals(totals, out)
    back = traffic.read_traffic_totals(spark, out)
    assert_rows(traffic.sorted_by_total(back),
                [(1, "p3", 9, 50, 50), (2, "p1", 10, 4, 6), (3, "p2", 10, 1, 9)],
                ["pos", "phone", "total", "up", "down"])

    tiers_in = spark.createDataFrame(
        [("a", 240, 10000, 10240), ("b", 239, 10000, 10239), ("c", 24, 1000, 1024), ("d", 23, 1000, 1023),
         ("e", -5, 0, -5)],
        "phone string, up long, down long, total long",
    )
    assert_rows(
        traffic.traffic_tiers(tiers_in),
        [(0, 1, "e", -5, -5, 0), (0, 2, "d", 1023, 23, 1000), (1, 1, "c", 1024, 24, 1000),
         (1, 2, "b", 10239, 239, 10000), (2, 1, "a", 10240, 240, 10000)],
        ["bucket", "pos", "phone", "total", "up", "down"],
    )
    assert_rows(traffic.tier_summary(tiers_in),
                [(0, 2, 18, 1000, 1018), (1, 2, 263, 11000, 11263), (2, 1, 240, 10000, 10240)])


def test_top_phones_and_quantiles(spark):
    totals = spark.createDataFrame(
        [(f"p{i:03d}", i, 0, i) for i in range(1, 201)], "phone string, up long, down long, total long"
    )
    top = traffic.top_phones(totals, k=3)
    assert_rows(top, [(1, "p200", 200, 200, 0), (2, "p199", 199, 199, 0), (3, "p198", 198, 198, 0)])
    q = {r["q"]: r["total"] for r in traffic.total_quantiles(totals).collect()}
    for frac, value in q.items():
        assert abs(value - frac * 200) <= max(1, 0.01 * 200)


# ---- people and salaries --------------------------------------------------------------


def test_people_sorted_keeps_duplicates(spark):
    lines = landed(spark, ["bo\t30\t900", "al\t30\t900", "cy\t25\t900", "di\t20\t1000", "al\t30\t900",
                           "al\tx\t1", " \t 30\t5", "\t1\t2\textra"])
    kept = people.well_formed(people.parse_people(lines))
    assert_rows(
        people.people_sorted(kept),
        [(1, "", 2, 1), (2, "cy", 900, 25), (3, "al", 900, 30), (4, "al", 900, 30), (5, "bo", 900, 30),
         (6, "di", 1000, 20)],
        ["pos", "name", "salary", "age"],
    )
    assert_rows(people.people_duplicates(kept), [("al", 30, 900, 2)], ["name", "age", "salary", "copies"])
    errors = people.parse_errors(people.parse_people(lines))
    assert sorted(r["line_no"] for r in errors.collect()) == [6, 7]


@pytest.mark.parametrize("bad", ["al\tx\t1", "al\t30", ""])
def test_people_strict_mode_fails(spark, bad):
    lines = landed(spark, ["al\t30\t900", bad])
    with pytest.raises(Exception, match="malformed line"):
        people.well_formed(people.parse_people(lines), strict=True).count()


def test_salaries_sorted_groups_and_runs(spark):
    lines = landed(spark, ["al\t300", "bo\t200", "al\t1e2", "al\t200", "x\tn/a"])
    kept = people.well_formed(people.parse_salaries(lines))
    ordered = people.salaries_sorted(kept)
    assert_rows(ordered, [(1, "al", 100.0), (2, "al", 200.0), (3, "bo", 200.0), (4, "al", 300.0)],
                ["pos", "name", "salary"])
    assert_rows(people.salary_groups(kept),
                [("al", 1, 100.0), ("al", 2, 200.0), ("al", 3, 300.0), ("bo", 1, 200.0)],
                ["name", "pos", "salary"])
    assert_rows(people.salary_runs(kept),
                [(1, "al", 2, 100.0, 200.0), (2, "bo", 1, 200.0, 200.0), (3, "al", 1, 300.0, 300.0)],
                ["run_id", "name", "n", "lo", "hi"])
    assert_rows(people.salary_name_summary(kept),
                [("al", 3, 600.0, 100.0, 300.0), ("bo", 1, 200.0, 200.0, 200.0)])


# ---- employees and departments -------------------------------------------------------


def _hr(spark):
    emp = landed(spark, ["9\tal\t1", "10\tbo\t2", "11\tcy\t7", "12\tdi\t01", "13\tez\t3 ", "14\tfy"],
                 "hr/emp-1.log")
    dept = landed(spark, ["1\told", "2\tsales", "3\tunused", "1\tnew", "1\t"], "hr/dept.log")
    return hr.parse_emp(emp), hr.parse_dept(dept)


def test_lookup_keeps_last_line(spark):
    _, dept = _hr(spark)
    assert_rows(hr.department_lookup(hr.well_formed(dept)),
                [("1", "new"), ("2", "sales"), ("3", "unused")], ["did", "dname"])


def test_inner_and_left_joins(spark):
    emp, dept = _hr(spark)
    e, lookup = hr.well_formed(emp), hr.department_lookup(hr.well_formed(dept))
    assert_rows(hr.lookup_join(e, lookup), [("10", "bo", "2", "sales"), ("9", "al", "1", "new")],
                ["eid", "ename", "did", "dname"])
    assert_rows(hr.left_join(e, lookup),
                [("01", "12", "di", None), ("1", "9", "al", "new"), ("2", "10", "bo", "sales"),
                 ("7", "11", "cy", None), ("3 ", "13", "ez", None)],
                ["did", "eid", "ename", "dname"])
    assert_rows(hr.employees_without_department(e, lookup),
                [("12", "di", "01"), ("11", "cy", "7"), ("13", "ez", "3 ")])
    assert_rows(hr.departments_without_employees(e, lookup), [("3", "unused")])
    assert_rows(hr.department_headcount(e, lookup),
                [("01", None, 1), ("1", "new", 1), ("2", "sales", 1), ("7", None, 1), ("3 ", None, 1)])


def test_conflicts_and_parse_errors(spark):
    emp, dept = _hr(spark)
    assert_rows(hr.department_id_conflicts(hr.well_formed(dept)), [("1", 2, "new")])
    assert_rows(hr.hr_parse_errors(emp, dept), [("hr/emp-1.log", 6, "14\tfy"), ("hr/dept.log", 5, "1\t")])
    dup = landed(spark, ["9\tal\t1", "9\tal\t2", "9\tal\t1"], "hr/emp-2.log")
    dup = dup.unionByName(landed(spark, ["9\tal\t1"], "hr/emp-2.log"))
    assert_rows(hr.employee_id_conflicts(hr.well_formed(hr.parse_emp(dup))), [("9", 3, ["1", "2"])])


def test_dept_strict_mode_fails_on_trailing_empty_name(spark):
    _, dept = _hr(spark)
    with pytest.raises(Exception, match="malformed line"):
        hr.well_formed(dept, strict=True).count()


def test_tagged_union_tags_by_base_name(spark):
    lines = landed(spark, ["9\tal\t1", "short"], "hr/emp-1.log").unionByName(
        landed(spark, ["1\tsales", "x"], "emp_dir/dept.log"))
    assert_rows(hr.tagged_union(lines), [("1", "9\tal", "e"), ("1", "sales", "d")], ["did", "payload", "tag"])


def test_strict_traffic_parse_fails_on_first_reject(spark):
    good = landed(spark, TRAFFIC_LINES[:3])
    assert fail_on_rejects(traffic.parse_traffic_log(good)).count() == 3
    with pytest.raises(Exception, match="rejected line"):
        traffic.traffic_totals(fail_on_rejects(traffic.parse_traffic_log(landed(spark, TRAFFIC_LINES)))).collect()


def test_null_lines_are_rejected_everywhere(spark):
    from tallyline.sources.landed import LANDED_SCHEMA

    rows = spark.createDataFrame([("f", 1, None), ("f", 2, "9\tal\t1")], LANDED_SCHEMA)
    assert sorted(r["line_no"] for r in hr.hr_parse_errors(hr.parse_emp(rows), hr.parse_dept(rows)).collect()) == [1, 1]
    assert [r["line_no"] for r in people.parse_errors(people.parse_people(rows)).collect()] == [1, 2]
    assert [r["reason"] for r in quarantine(traffic.parse_traffic_log(rows)).collect()] == ["too_few_fields"] * 2
    assert [tuple(r) for r in text.word_count(rows).collect()] == [("9\tal\t1", 1)]
