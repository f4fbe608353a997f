"""Run one job over a folder of landed tables and write its output folder.

    python -m tallyline <job> <tables_dir> <out_dir> [--strict]

``tables_dir`` holds ``<table>.parquet`` files, or folders ``<table>`` of raw
text files.  Text outputs are tab-separated lines, globally sorted, with one
``bucket=<k>`` sub-folder per bucket where the job splits its output; other
jobs write a parquet table.  An existing output folder is replaced, unless it
holds the job's input.  The ``merge_*`` jobs instead fold the files not yet
merged into the persistent table kept in ``out_dir``, and the ``stream_*``
jobs process every file landed since their last run (their checkpoint, state
and changelog table live in ``out_dir``), so both can run on a schedule as new
files land.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import hr, incremental, landing, people, phones, sessions, strict, text, traffic, visitors, weblog
from tallyline.sources.landed import LANDED_TABLES, read_landed, read_landed_stream, table_path
from tallyline.sources.sinks import write_table
from tallyline.streaming import counts as streams


def _sources(tables: str) -> list[str]:
    """The tables that a job may read, which its output must not replace."""
    return [table_path(tables, name) for name in LANDED_TABLES] + [f"{tables}/{name}" for name in LANDED_TABLES]


def _report(rejects: DataFrame) -> None:
    """Print how many lines a job rejected, by reason; there are a handful of reasons."""
    for row in rejects.orderBy("reason").collect():
        print(f"rejected {row.n} lines: {row.reason}")


def _word_count(spark, tables, out):
    text.write_word_count(text.word_count_job(spark, tables), out, sources=_sources(tables))


def _digit_buckets(spark, tables, out):
    text.write_word_buckets(text.word_count_digit_buckets_job(spark, tables), out, sources=_sources(tables))


def _frequency_buckets(spark, tables, out):
    text.write_word_buckets(text.word_frequency_buckets_job(spark, tables), out, sources=_sources(tables))


def _page_views(spark, tables, out):
    views, rejects = weblog.page_views_with_rejects_job(spark, tables)
    weblog.write_page_view_shards(weblog.page_view_shards(views), out, sources=_sources(tables))
    _report(rejects)


def _traffic_totals(spark, tables, out):
    totals, rejects = traffic.traffic_totals_with_rejects_job(spark, tables)
    traffic.write_traffic_totals(totals, out, sources=_sources(tables))
    _report(rejects)


def _traffic_sorted(spark, tables, out):
    traffic.write_sorted_by_total(traffic.traffic_totals_job(spark, tables), out, sources=_sources(tables))


def _traffic_tiers(spark, tables, out):
    traffic.write_tiers(traffic.traffic_totals_job(spark, tables), out, sources=_sources(tables))


def _people_sorted(spark, tables, out):
    people.write_people_sorted(people.well_formed(people.parse_people_job(spark, tables)), out, sources=_sources(tables))


def _salaries_sorted(spark, tables, out):
    people.write_salaries_sorted(people.well_formed(people.parse_salaries_job(spark, tables)), out, sources=_sources(tables))


def _lookup_join(spark, tables, out):
    hr.write_lookup_join(hr.lookup_join_job(spark, tables), out, sources=_sources(tables))


def _left_join(spark, tables, out):
    hr.write_left_join(hr.left_join_job(spark, tables), out, sources=_sources(tables))


def _merge_word_counts(spark, tables, out):
    incremental.merge_word_counts(out, read_landed(spark, tables, "text_lines"))


def _merge_traffic_totals(spark, tables, out):
    incremental.merge_traffic_totals(out, read_landed(spark, tables, "traffic_log"))


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _stream_word_counts(spark, tables, out):
    lines = read_landed_stream(spark, tables, "text_lines", landing_dir=f"{out}/landing")
    _await(streams.start_word_count(lines, f"{out}/table", f"{out}/checkpoint"))


def _stream_page_views(spark, tables, out):
    lines = read_landed_stream(spark, tables, "pv_log", landing_dir=f"{out}/landing")
    _await(streams.start_page_views(lines, f"{out}/table", f"{out}/checkpoint"))


def _stream_traffic_totals(spark, tables, out):
    lines = read_landed_stream(spark, tables, "traffic_log", landing_dir=f"{out}/landing")
    _await(streams.start_traffic_totals(lines, f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint"))


def _stream_traffic_hourly(spark, tables, out):
    lines = read_landed_stream(spark, tables, "traffic_log", landing_dir=f"{out}/landing")
    _await(streams.start_traffic_hourly(lines, f"{out}/table", f"{out}/checkpoint"))


def _stream_page_views_hourly(spark, tables, out):
    lines = read_landed_stream(spark, tables, "pv_log", landing_dir=f"{out}/landing")
    _await(streams.start_page_views_hourly(lines, f"{out}/table", f"{out}/checkpoint"))


def _table(job: Callable) -> Callable:
    def run(spark, tables, out):
        write_table(job(spark, tables), out, sources=_sources(tables))

    return run


# Job name -> runner writing that job's output.
JOBS: dict[str, Callable] = {
    "word_count": _word_count,
    "word_count_digit_buckets": _digit_buckets,
    "word_frequency_buckets": _frequency_buckets,
    "page_views": _page_views,
    "page_view_rejects": _table(weblog.page_view_rejects_job),
    "page_view_quarantine": _table(weblog.page_view_quarantine_job),
    "pv_log_parsed": _table(weblog.parsed_pv_log_job),
    "traffic_totals": _traffic_totals,
    "traffic_rejects": _table(traffic.traffic_rejects_job),
    "traffic_sorted": _traffic_sorted,
    "traffic_tiers": _traffic_tiers,
    "traffic_quarantine": _table(traffic.traffic_quarantine_job),
    "traffic_log_parsed": _table(traffic.parsed_traffic_log_job),
    "people_sorted": _people_sorted,
    "salaries_sorted": _salaries_sorted,
    "salary_groups": _table(people.salary_groups_job),
    "salary_runs": _table(people.salary_runs_job),
    "lookup_join": _lookup_join,
    "left_join": _left_join,
    # Reports, written as parquet tables.
    "top_words": _table(text.top_words_job),
    "word_vocabulary_approx": _table(text.word_vocabulary_approx_job),
    "frequent_words_approx": _table(text.frequent_words_approx_job),
    "url_page_views": _table(weblog.url_page_views_job),
    "province_hourly_page_views": _table(weblog.province_hourly_page_views_job),
    "pv_field_count_profile": _table(weblog.pv_field_count_profile_job),
    "page_view_visitors_approx": _table(weblog.page_view_visitors_approx_job),
    "host_traffic_totals": _table(traffic.host_traffic_totals_job),
    "traffic_tier_summary": _table(traffic.traffic_tier_summary_job),
    "traffic_hourly_totals": _table(traffic.traffic_hourly_totals_job),
    "traffic_total_quantiles_approx": _table(traffic.traffic_total_quantiles_approx_job),
    "top_phones": _table(traffic.top_phones_job),
    "people_parse_errors": _table(people.people_parse_errors_job),
    "people_duplicates": _table(people.people_duplicates_job),
    "salary_parse_errors": _table(people.salary_parse_errors_job),
    "salary_name_summary": _table(people.salary_name_summary_job),
    "lookup_last_wins": _table(hr.lookup_last_wins_job),
    "tagged_union": _table(hr.tagged_union_job),
    "hr_parse_errors": _table(hr.hr_parse_errors_job),
    "department_headcount": _table(hr.department_headcount_job),
    "employees_without_department": _table(hr.employees_without_department_job),
    "departments_without_employees": _table(hr.departments_without_employees_job),
    "department_id_conflicts": _table(hr.department_id_conflicts_job),
    "employee_id_conflicts": _table(hr.employee_id_conflicts_job),
    "relanded_line_report": _table(landing.relanded_line_report_job),
    "rejects_per_file": _table(landing.rejects_per_file_job),
    "file_inventory": _table(landing.file_inventory_job),
    "strict_run_check": _table(strict.strict_run_check_job),
    "web_sessions": _table(sessions.web_sessions_job),
    "daily_visit_report": _table(sessions.daily_visit_report_job),
    "traffic_tier_crossings": _table(traffic.traffic_tier_crossings_job),
    "word_file_index": _table(text.word_file_index_job),
    "file_keywords": _table(text.file_keywords_job),
    "phone_profiles": _table(phones.phone_profiles_job),
    "order_attribution": _table(visitors.order_attribution_job),
    "visitor_identities": _table(visitors.visitor_identities_job),
    "products_viewed_together": _table(visitors.products_viewed_together_job),
    "visitor_retention": _table(visitors.visitor_retention_job),
    # Fold files not merged before into the persistent table at out_dir.
    "merge_word_counts": _merge_word_counts,
    "merge_traffic_totals": _merge_traffic_totals,
    # Process every file landed since the last run, then stop; state, the
    # changelog table and the checkpoint live under out_dir.
    "stream_word_counts": _stream_word_counts,
    "stream_page_views": _stream_page_views,
    "stream_traffic_totals": _stream_traffic_totals,
    "stream_traffic_hourly": _stream_traffic_hourly,
    "stream_page_views_hourly": _stream_page_views_hourly,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--strict", action="store_true", help="fail on any malformed line")
    args = parser.parse_args(argv)
    if args.strict and args.job not in strict.MALFORMED:
        parser.error(f"--strict has no meaning for {args.job}; it works with {', '.join(strict.MALFORMED)}")
    session = spark or SparkSession.builder.appName(f"tallyline-{args.job}").getOrCreate()
    if args.strict:
        strict.refuse_malformed(session, args.tables_dir, args.job)
    JOBS[args.job](session, args.tables_dir, args.out_dir)
