"""Visitor reports on small made-up logs, against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from tallyline.operators.ordering import with_last_before
from tallyline.plans import visitors
from tests.support import assert_rows, landed, rows_of


def _view(visitor: str, time: str = "2026-03-01 10:00:00", **fields: str) -> str:
    """A made-up web log line."""
    line = ["x", "/page"] + [""] * 24
    line[5], line[17], line[23], line[25] = visitor, time, "7", "web"
    for name, value in fields.items():
        line[visitors.VISIT_FIELDS[name]] = value
    return "\t".join(line)


def test_orders_go_to_the_last_search_up_to_them(spark):
    at = lambda hour, minute=0: datetime(2026, 3, 1, hour, minute)
    time = lambda hour, minute=0: f"2026-03-01 {hour:02}:{minute:02}:00"
    lines = [
        _view("v", time(9), keyword="early"),
        _view("v", time(10), keyword="first of two"),
        _view("v", time(10), keyword="second of two"),
        _view("v", time(10), order_code="o1"),
        _view("v", time(12), order_code="o1"),
        _view("v", time(11), keyword="late"),
        _view("v", time(13), order_code="o2", keyword="with the order"),
        _view("v", "soon", order_code="o3"),
        _view("", time(8), order_code="o1"),
        _view("", time(9), keyword="after"),
        _view("w", time(23), order_code="o1"),
        _view("w", "soon", keyword="at no time"),
    ]
    expected = [
        ("v", "o1", at(10), "second of two", at(10)),
        ("v", "o2", at(13), "with the order", at(13)),
        ("v", "o3", None, None, None),
        ("", "o1", at(8), None, None),
        ("w", "o1", at(23), None, None),
    ]
    table = landed(spark, lines)
    assert_rows(visitors.order_attribution(visitors.parse_visits(table.unionAll(table))), expected)


def test_last_values_carry_over_partitions_of_a_hot_group(spark):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.7 else rng.choice([None, "a", "b"]), i, i if rng.random() < 0.002 else None) for i in range(6000)]
    got = with_last_before(spark.createDataFrame(rows, "g string, at int, v int").repartition(8), ["g"], ["at"], "v")
    last: dict = {}
    expected = []
    for group, at, value in rows:
        last[group] = value if value is not None else last.get(group)
        expected.append((group, at, last[group]))
    assert_rows(got, expected, ["g", "at", "v"])


def test_visitors_joined_by_cookies_and_user_ids(spark):
    chain = [_view(f"c{i:03}", cookie=f"k{i}") for i in range(60)] + [_view(f"c{i + 1:03}", cookie=f"k{i}") for i in range(59)]
    crowd = [_view(f"m{i}", user_id="shared") for i in range(300)]
    others = [
        _view("p", cookie="same text"), _view("q", user_id="same text"),
        _view("", cookie="same text"), _view("", user_id="k3"),
        _view("lone"), _view("lone2"),
    ]
    got = dict(rows_of(visitors.visitor_identities(visitors.parse_visits(landed(spark, chain + crowd + others + crowd)))))
    assert got == (
        {f"c{i:03}": "c000" for i in range(60)} | {f"m{i}": "m0" for i in range(300)}
        | {name: name for name in ("p", "q", "lone", "lone2")}
    )


def _together(sessions: dict, k: int) -> list[tuple]:
    pairs = Counter((a, b) for found in sessions.values() for a in found for b in found if a != b)
    ranked = defaultdict(list)
    for (a, b), n in pairs.items():
        ranked[a].append((-n, b))
    return [(a, i + 1, b, -n) for a, found in ranked.items() for i, (n, b) in enumerate(sorted(found)[:k])]


def test_products_of_short_and_long_sessions(spark):
    rng = random.Random(3)
    sessions = {}
    for s in range(70):
        size = rng.choice([1, 2, 3, 5, 5, 25, 40]) if s else 90
        sessions[f"v{s % 9}", f"s{s}"] = {f"p{int(rng.triangular(0, 99, 0))}" for _ in range(size)}
    lines = [_view(v, session_id=s, product_id=p) for (v, s), found in sessions.items() for p in found]
    visits = visitors.parse_visits(landed(spark, lines + lines[:50] + [_view("v1", session_id="s1")]))
    for long_session in (6, 30, 1000):
        assert_rows(visitors.products_viewed_together(visits, 4, long_session), _together(sessions, 4))


def test_returning_visitors_in_any_time_zone(spark):
    day = lambda d: datetime(2026, 3, d).date()
    lines = [
        _view("a", "2026-03-03 00:30:00"), _view("a", "2026-03-01 23:59:59"), _view("a", "2026-03-01 00:00:00"),
        _view("b", "2026-03-01 12:00:00"), _view("", "2026-03-02 12:00:00"), _view("c", "soon"),
    ]
    expected = [(day(1), 0, 2, 1.0), (day(1), 2, 1, 0.5), (day(2), 0, 1, 1.0)]
    try:
        for zone in ("America/Los_Angeles", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_rows(visitors.visitor_retention(visitors.parse_visits(landed(spark, lines))), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_log(spark):
    visits = visitors.parse_visits(landed(spark, ["x"])).where(F.lit(False))
    for report in (visitors.order_attribution, visitors.visitor_identities, visitors.products_viewed_together, visitors.visitor_retention):
        assert report(visits).count() == 0
