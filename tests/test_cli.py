"""Running jobs from the command line writes their outputs."""

from __future__ import annotations

import glob
import os

import pytest

from tallyline.cli import main
from tallyline.plans import people, text


def _lines(folder: str) -> list[str]:
    out: list[str] = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_count_job_writes_sorted_counts(spark, sf001, scratch):
    out = os.path.join(scratch, "wc")
    main(["word_count", sf001, out], spark=spark)
    got = _lines(out)
    assert len(got) == text.word_count_job(spark, sf001).count()
    words = [line.rsplit("\t", 1)[0].encode() for line in got]
    assert words == sorted(words)


def test_bucketed_and_table_jobs(spark, sf001, scratch):
    tiers = os.path.join(scratch, "tiers")
    main(["traffic_tiers", sf001, tiers], spark=spark)
    assert glob.glob(os.path.join(tiers, "bucket=*"))
    runs = os.path.join(scratch, "runs")
    main(["salary_runs", sf001, runs], spark=spark)
    assert spark.read.parquet(runs).count() == people.salary_runs_job(spark, sf001).count()


def test_strict_people_sort_fails_on_malformed_lines(spark, sf001, scratch):
    assert people.people_parse_errors_job(spark, sf001).count() > 0
    with pytest.raises(Exception, match="malformed lines"):
        main(["people_sorted", sf001, os.path.join(scratch, "p"), "--strict"], spark=spark)
    main(["people_sorted", sf001, os.path.join(scratch, "p")], spark=spark)
    assert len(_lines(os.path.join(scratch, "p"))) == people.people_sorted_job(spark, sf001).count()


def test_merge_jobs_fold_new_files_only(spark, sf001, scratch):
    from tallyline.plans import incremental, traffic
    from tests.support import assert_rows, rows_of

    table = os.path.join(scratch, "traffic-table")
    main(["merge_traffic_totals", sf001, table], spark=spark)
    main(["merge_traffic_totals", sf001, table], spark=spark)
    assert_rows(incremental.merged_traffic_totals(spark, table), rows_of(traffic.traffic_totals_job(spark, sf001)))


def test_stream_jobs_resume_from_their_checkpoint(spark, sf001, scratch):
    from tallyline.streaming import counts as streams
    from tests.support import assert_rows, rows_of

    out = os.path.join(scratch, "wc-stream")
    main(["stream_word_counts", sf001, out], spark=spark)
    main(["stream_word_counts", sf001, out], spark=spark)
    assert_rows(streams.word_counts(spark, os.path.join(out, "table")), rows_of(text.word_count_job(spark, sf001)))


def test_report_jobs_write_parquet_tables(spark, sf001, scratch):
    from tallyline.plans import landing

    out = os.path.join(scratch, "rejects")
    main(["rejects_per_file", sf001, out], spark=spark)
    assert spark.read.parquet(out).count() == landing.rejects_per_file_job(spark, sf001).count()


def test_jobs_run_on_raw_text_files(spark, scratch):
    folder = os.path.join(scratch, "tables", "text_lines", "dt=2026-03-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as file:
        file.write("a b\n\na\n")
    main(["word_count", os.path.join(scratch, "tables"), os.path.join(scratch, "out")], spark=spark)
    assert sorted(_lines(os.path.join(scratch, "out"))) == ["\t1", "a\t2", "b\t1"]


def test_strict_joins_fail_and_other_jobs_refuse_the_flag(spark, sf001, scratch):
    with pytest.raises(ValueError, match="malformed lines, the first at hr/"):
        main(["left_join", sf001, os.path.join(scratch, "j"), "--strict"], spark=spark)
    with pytest.raises(SystemExit):
        main(["word_count", sf001, os.path.join(scratch, "w"), "--strict"], spark=spark)
    with pytest.raises(ValueError, match="refusing"):
        main(["salary_groups", sf001, sf001], spark=spark)


def test_rejected_lines_are_reported_with_the_results(spark, sf001, scratch, capsys):
    """Both come from one scan of the log."""
    from tallyline.plans import traffic, weblog
    from tests.support import assert_rows, rows_of

    main(["page_views", sf001, os.path.join(scratch, "pv")], spark=spark)
    printed = capsys.readouterr().out.splitlines()
    expected = weblog.page_view_rejects_job(spark, sf001).collect()
    assert sorted(printed) == sorted(f"rejected {r.n} lines: {r.reason}" for r in expected) and expected
    views, _ = weblog.page_views_with_rejects_job(spark, sf001)
    assert_rows(views, rows_of(weblog.page_views_job(spark, sf001)))
    totals, rejects = traffic.traffic_totals_with_rejects_job(spark, sf001)
    assert_rows(totals, rows_of(traffic.traffic_totals_job(spark, sf001)))
    assert_rows(rejects, rows_of(traffic.traffic_rejects_job(spark, sf001)))
