"""Invariants between jobs, and tolerances of the approximate jobs.

Approximate results are checked against exact counts computed here with
plain Python over the collected sf0.01 rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tallyline.plans import hr, people, text, traffic, weblog
from tallyline.sources.landed import read_landed


def _tokens(spark, tables_dir):
    lines = [r["line"] for r in read_landed(spark, tables_dir, "text_lines").collect()]
    out = []
    for line in lines:
        trimmed = line.rstrip(" ")
        if trimmed == "" and line != "":
            continue
        out.extend(trimmed.split(" "))
    return out


def test_vocabulary_estimate_within_five_percent(spark, sf001):
    exact = len(set(_tokens(spark, sf001)))
    est = text.word_vocabulary_approx_job(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_bounds(spark, sf001):
    counts = Counter(_tokens(spark, sf001))
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in text.frequent_words_approx_job(spark, sf001).collect()}
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert word in got
        if n < 0.0009 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.01 * counts[word]


def test_total_quantiles_rank_tolerance(spark, sf001):
    totals = sorted(r["total"] for r in traffic.traffic_totals_job(spark, sf001).collect())
    n = len(totals)
    for row in traffic.traffic_total_quantiles_approx_job(spark, sf001).collect():
        ranks = [i + 1 for i, t in enumerate(totals) if t == row["total"]]
        assert ranks, "quantile must be a real phone total"
        assert min(abs(r - row["q"] * n) for r in ranks) <= max(1, 0.01 * n)


def test_visitor_estimates_within_five_percent(spark, sf001):
    parsed = weblog.parse_pv_log(read_landed(spark, sf001, "pv_log"))
    exact = {r["province_id"]: r["c"] for r in weblog.kept(parsed).groupBy("province_id")
             .agg(F.countDistinct("visitor_id").alias("c")).collect()}
    est = {r["province_id"]: r["visitors"] for r in weblog.page_view_visitors_approx_job(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(est[key] - value) <= 0.05 * value


def test_reject_counts_plus_kept_equal_rows(spark, sf001):
    rows = read_landed(spark, sf001, "pv_log").count()
    pv = weblog.page_views_job(spark, sf001).agg(F.sum("pv")).first()[0]
    rejected = weblog.page_view_rejects_job(spark, sf001).agg(F.sum("n")).first()[0]
    assert pv + rejected == rows
    t_rows = read_landed(spark, sf001, "traffic_log").count()
    kept = traffic.traffic_hourly_totals_job(spark, sf001).agg(F.sum("lines")).first()[0]
    t_rejected = traffic.traffic_rejects_job(spark, sf001).agg(F.sum("n")).first()[0]
    assert kept + t_rejected == t_rows


def test_join_laws(spark, sf001):
    left = hr.left_join_job(spark, sf001).count()
    inner = hr.lookup_join_job(spark, sf001).count()
    missing = hr.employees_without_department_job(spark, sf001).count()
    assert inner + missing == left


def test_buckets_are_disjoint_and_complete(spark, sf001):
    words = text.word_count_job(spark, sf001)
    digits = text.word_count_digit_buckets_job(spark, sf001)
    freq = text.word_frequency_buckets_job(spark, sf001)
    assert digits.count() == words.count() == freq.count()
    assert freq.filter((F.col("bucket") == 0) & (F.col("n") != 1)).count() == 0


def test_positions_are_gapless(spark, sf001):
    ranked = people.people_sorted_job(spark, sf001)
    n = ranked.count()
    stats = ranked.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
    assert tuple(stats) == (1, n, n)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = sorted(map(tuple, traffic.traffic_sorted_job(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, traffic.traffic_sorted_job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_runs_across_many_sorted_partitions_match_brute_force(spark):
    from tallyline.operators.ordering import runs_of_equal_neighbours

    # Made-up records: long runs of one name, many equal values, some one-row runs.
    rows = [(("a" if (i // 37) % 3 else "b") if i % 11 else "c", float(i // 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, salary double")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r) for r in runs_of_equal_neighbours(
            df, [F.col("salary"), F.col("name")], "name", "salary").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted(rows, key=lambda r: (r[1], r[0].encode()))
    expected, run = [], None
    for name, salary in ordered:
        if run is not None and run[1] == name:
            run[2] += 1
            run[3], run[4] = min(run[3], salary), max(run[4], salary)
        else:
            run = [len(expected) + 1, name, 1, salary, salary]
            expected.append(run)
    assert got == sorted(tuple(r) for r in expected)


def test_positions_across_many_sorted_partitions_match_brute_force(spark):
    from tallyline.operators.ordering import with_group_positions, with_positions

    # Made-up records: one hot group holding a third of the rows, many ties.
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", i % 50, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        glob = {r["id"]: r["pos"] for r in with_positions(df, [F.col("v"), F.col("id")]).collect()}
        grp = {r["id"]: r["pos"] for r in with_group_positions(df, ["g"], [F.col("v"), F.col("id")]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_value = sorted(rows, key=lambda r: (r[1], r[2]))
    assert glob == {r[2]: i + 1 for i, r in enumerate(by_value)}
    expected = {}
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert grp == expected
