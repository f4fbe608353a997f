"""Sessions, tier crossings, the word index, group positions and merges on small cases."""

from __future__ import annotations

import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from tallyline.operators.ordering import with_group_positions
from tallyline.plans import incremental, phones, sessions, text, traffic, weblog
from tallyline.sources.landed import arrival_hour
from tests.support import assert_rows, landed, rows_of, shuffled_bytes


def _view(visitor: str, session: str, url: str, time: str) -> str:
    fields = [""] * 26
    fields[1], fields[5], fields[10], fields[17], fields[23] = url, visitor, session, time, "7"
    return "\t".join(fields[:25] + ["web"])


def test_sessions_and_daily_report(spark):
    lines = landed(
        spark,
        [
            _view("v1", "s1", "/b", "2026-03-01 23:59:00"),
            _view("v1", "s1", "/c", "2026-03-02 00:01:00"),
            _view("v1", "s1", "/a", "2026-03-01 23:58:00"),
            _view("v1", "s2", "/x", "2026-03-01 10:00:00"),
            _view("", "s1", "/y", "not a time"),
        ],
    )
    table = sessions.web_sessions(weblog.parse_pv_log(lines.unionAll(lines)))
    at = lambda d, h, m: datetime(2026, 3, d, h, m)
    assert_rows(
        table,
        [
            ("v1", "s1", 3, at(1, 23, 58), at(2, 0, 1), "/a", "/c"),
            ("v1", "s2", 1, at(1, 10, 0), at(1, 10, 0), "/x", "/x"),
            ("", "s1", 1, None, None, None, None),
        ],
    )
    report = {r.day and r.day.day: tuple(r)[1:] for r in sessions.daily_visit_report(table).collect()}
    assert report == {1: (2, 1, 4, 1, 90.0), None: (1, 1, 1, 1, None)}


def test_tier_crossings_follow_the_running_total(spark):
    base = 1_772_323_200_000
    moves = [(0, 1000), (5, 30), (5, -20), (3_600_000, 20_000), (7_200_000, -30_000), (9_000_000, 50_000)]
    lines = [f"{base + t}\tp" + "\t" * 7 + f"{n}\t0\t200" for t, n in reversed(moves)]
    got = traffic.tier_crossings(traffic.parse_traffic_log(landed(spark, lines + ["x"])))
    assert_rows(got, [("p", 1, datetime(2026, 3, 1, 1), 21_010), ("p", 2, datetime(2026, 3, 1, 1), 21_010)])


def test_word_index_names_files_counts_and_first_lines(spark):
    lines = landed(spark, ["a b a", "", "b"], "f1").unionAll(landed(spark, ["b"], "f2"))
    assert_rows(text.word_file_index(lines), [("a", "f1", 2, 1), ("b", "f1", 2, 1), ("", "f1", 1, 2), ("b", "f2", 1, 1)])


def test_positions_in_groups_that_span_partitions(spark):
    rng = random.Random(1)
    names = [None] * 30 + ["hot"] * 4000 + [f"n{rng.randrange(40)}" for _ in range(1000)]
    rows = [(name, rng.randrange(500)) for name in names]
    got = with_group_positions(spark.createDataFrame(rows, "name string, v int").repartition(8), ["name"], [F.col("v")])
    assert got.columns == ["name", "v", "pos"]
    groups: dict = {}
    for r in got.collect():
        groups.setdefault(r.name, []).append((r.pos, r.v))
    for name, found in groups.items():
        found.sort()
        assert [p for p, _ in found] == list(range(1, len(found) + 1))
        assert [v for _, v in found] == sorted(v for n, v in rows if n == name)


def test_merge_never_sums_rejected_lines(spark, scratch):
    largest = 2**63 - 1
    short = [f"1772323200000\tp\t\t\t\t\t\t\t{largest}"] * 2
    bad = [f"1772323200000\tp\t\t\t\t\t\t\t{largest}\tx\t200"] * 2
    good = ["1772323200000\tp\t\t\t\t\t\t\t1\t2\t200"]
    incremental.merge_traffic_totals(f"{scratch}/totals", landed(spark, short + bad + good))
    assert_rows(incremental.merged_traffic_totals(spark, f"{scratch}/totals"), [("p", 1, 2, 3)])


def test_page_views_per_url_hour_and_line_width(spark):
    lines = landed(
        spark,
        [
            _view("v", "s", "/a", "2026-03-01 10:59:59"),
            _view("v", "s", "/a ", "2026-03-01 11:00:00"),
            _view("v", "s", "/a", "soon"),
            _view("v", "s", " ", "2026-03-01 11:00:00"),
            "x\ty",
            "",
        ],
    )
    parsed = weblog.parse_pv_log(lines)
    assert_rows(weblog.url_page_views(parsed), [("/a", 2), ("/a ", 1)])
    hours = [("7", datetime(2026, 3, 1, 10), 1), ("7", datetime(2026, 3, 1, 11), 1), ("7", None, 1)]
    assert_rows(weblog.province_hourly_page_views(parsed), hours)
    assert_rows(weblog.field_count_profile(lines), [(26, 4), (2, 1), (1, 1)])


def test_traffic_per_host_and_hour(spark):
    def line(time: str, phone: str, host: str, up: str, down: str) -> str:
        return "\t".join([time, phone, "mac", "ip", host, "", "1", "1", up, down, "200"])

    base = 1_772_323_200_000
    lines = landed(
        spark,
        [
            line(str(base), "p", "h", "1", "2"),
            line(str(base + 3_599_999), "p", "", "+10", "-3"),
            line(str(base + 3_600_000), "p", "h", "100", "0"),
            line("late", "p", "h", "5", "5"),
            line(str(base), "p", "h", "1.5", "2"),
        ],
    )
    parsed = traffic.parse_traffic_log(lines)
    assert {r.host: (r.up, r.down) for r in traffic.host_totals(parsed).collect()} == {"h": (106, 7), "": (10, -3)}
    got = {r.hour and r.hour.hour: (r.up, r.down) for r in traffic.hourly_totals(parsed).collect()}
    assert got == {0: (11, -1), 1: (100, 0), None: (5, 5)}


def test_days_are_utc_days_in_any_session_time_zone(spark, sf001):
    expected = rows_of(sessions.daily_visit_report_job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_rows(sessions.daily_visit_report_job(spark, sf001), expected)
        hour = spark.range(1).select(F.unix_seconds(arrival_hour(F.lit("log/dt=2026-03-02/hr=05/a"))))
        assert hour.first()[0] == 1772427600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_phone_profiles_with_ties_and_missing_values(spark):
    def line(time: int | str, phone: str, host: str, category: str, up: int) -> str:
        return "\t".join([str(time), phone, "mac", "ip", host, category, "1", "1", str(up), "0", "200"])

    base, hour = 1_772_323_200_000, 3_600_000
    lines = [
        line(base + 5 * hour, "p", "b", "", 10),
        line(base + 26 * hour, "p", "a", "", 10),
        line("soon", "p", "", "", 500),
        line("soon", "q", "h", "news", 0),
    ]
    got = phones.phone_profiles(traffic.parse_traffic_log(landed(spark, lines), {"category": phones.CATEGORY_FIELD}))
    first, last = datetime(2026, 3, 1, 5), datetime(2026, 3, 2, 2)
    assert_rows(got, [("p", 3, 520, first, last, 2, 2, "a", None), ("q", 1, 0, None, None, 0, None, "h", "news")])


def test_phone_profiles_count_repeated_lines_and_take_any_phone(spark):
    def line(time: int | str, phone: str, host: str, category: str, up: int, down: int) -> str:
        return "\t".join([str(time), phone, "mac", "ip", host, category, "1", "1", str(up), str(down), "200"])

    base, day = 1_772_323_200_000, 86_400_000
    lines = landed(
        spark,
        [
            line(base, "", "a", "news", 7, -2),
            line(base + day, "", "b", "mail", 3, 1),
            line("soon", "", "b", "mail", 0, 1),
            line(base, "r", "", "", -4, 1),
            "\t".join(["1", "short"]),
            "",
        ],
    )
    parsed = traffic.parse_traffic_log(lines.unionAll(lines), {"category": phones.CATEGORY_FIELD})
    first, last = datetime(2026, 3, 1), datetime(2026, 3, 2)
    expected = [("", 6, 20, first, last, 2, 0, "a", "mail"), ("r", 2, -6, first, first, 1, 0, None, None)]
    assert_rows(phones.phone_profiles(parsed), expected)
    assert_rows(phones.phone_profiles(parsed.limit(0)), [])


def _profile_shuffle(spark, site: str, category: str) -> float:
    """Bytes that profiles of a random log shuffle, over those of its fields moved once."""
    rng = random.Random(3)
    lines = []
    for _ in range(20_000):
        time, phone, host = 1_772_323_200_000 + rng.randrange(7 * 86_400_000), 10**10 + rng.randrange(2000), rng.randrange(1000)
        values = [site.format(host), category.format(host % 9)]
        fields = [time, phone, "mac", "ip", *values, 1, 1, rng.randrange(2000), rng.randrange(20_000), 200]
        lines.append("\t".join(map(str, fields)))
    parsed = traffic.parse_traffic_log(landed(spark, lines), {"category": phones.CATEGORY_FIELD})
    moved_once = parsed.select("phone", "report_time", "host", "category", "up", "down").repartition("phone")
    return shuffled_bytes(phones.phone_profiles(parsed)) / shuffled_bytes(moved_once)


def test_phone_profiles_shuffle_times_once(spark):
    assert _profile_shuffle(spark, "site{}.example", "c{}") < 4.2


def test_phone_profiles_shuffle_no_empty_values(spark):
    assert _profile_shuffle(spark, "", "") < 2.8


def test_keywords_count_files_without_words(spark):
    lines = landed(spark, ["a a b c", "b  b"], "f1").unionAll(landed(spark, ["a"], "f2")).unionAll(landed(spark, ["", " "], "f3"))
    score = lambda n, holders: round(n * math.log(3 / holders), 6)
    expected = [("f1", 1, "b", 3, score(3, 1)), ("f1", 2, "c", 1, score(1, 1)), ("f2", 1, "a", 1, score(1, 2))]
    assert_rows(text.file_keywords(lines, 2), expected)


def test_keywords_count_repeated_lines_and_odd_words(spark):
    lines = landed(spark, [" a  b", "A b\t", "   "], "f1").unionAll(landed(spark, ["b", "b\t b"], "f2"))
    score = lambda n: round(n * math.log(2), 6)
    expected = [("f1", 1, "A", 2, score(2)), ("f1", 2, "a", 2, score(2)), ("f1", 3, "b", 2, 0.0), ("f1", 4, "b\t", 2, 0.0)]
    expected += [("f2", 1, "b", 4, 0.0), ("f2", 2, "b\t", 2, 0.0)]
    assert_rows(text.file_keywords(lines.unionAll(lines)), expected)
    assert_rows(text.file_keywords(lines.limit(0)), [])


def test_keywords_split_the_lines_once(spark):
    keywords = text.file_keywords(landed(spark, ["a b", "b c"]))
    plan = keywords._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1, plan
