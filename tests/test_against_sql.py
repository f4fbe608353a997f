"""Every job with reference SQL equals that SQL run by DuckDB on the same tables.

Runs at sf0.01 and on the ``odd`` copy (repeated rows and keys).
"""

from __future__ import annotations

import pytest

from tallyline.plans import hr, incremental, landing, people, phones, text, traffic, visitors, weblog
from tallyline.streaming import counts as streams
from tests.support import assert_matches_sql, duckdb_on

CASES = [
    (hr.lookup_last_wins_job, hr.LOOKUP_LAST_WINS_SQL),
    (hr.lookup_join_job, hr.LOOKUP_JOIN_SQL),
    (hr.left_join_job, hr.LEFT_JOIN_SQL),
    (hr.left_join_tsv_job, hr.LEFT_JOIN_TSV_SQL),
    (hr.tagged_union_job, hr.TAGGED_UNION_SQL),
    (hr.hr_parse_errors_job, hr.HR_PARSE_ERRORS_SQL),
    (hr.department_headcount_job, hr.DEPARTMENT_HEADCOUNT_SQL),
    (hr.employees_without_department_job, hr.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    (hr.departments_without_employees_job, hr.DEPARTMENTS_WITHOUT_EMPLOYEES_SQL),
    (hr.department_id_conflicts_job, hr.DEPARTMENT_ID_CONFLICTS_SQL),
    (hr.employee_id_conflicts_job, hr.EMPLOYEE_ID_CONFLICTS_SQL),
    (landing.relanded_line_report_job, landing.RELANDED_LINE_REPORT_SQL),
    (landing.rejects_per_file_job, landing.REJECTS_PER_FILE_SQL),
    (people.people_sorted_job, people.PEOPLE_SORTED_SQL),
    (people.people_parse_errors_job, people.PEOPLE_PARSE_ERRORS_SQL),
    (people.people_duplicates_job, people.PEOPLE_DUPLICATES_SQL),
    (people.salaries_sorted_job, people.SALARIES_SORTED_SQL),
    (people.salary_parse_errors_job, people.SALARY_PARSE_ERRORS_SQL),
    (people.salary_groups_job, people.SALARY_GROUPS_SQL),
    (people.salary_runs_job, people.SALARY_RUNS_SQL),
    (people.salary_name_summary_job, people.SALARY_NAME_SUMMARY_SQL),
    (text.word_count_job, text.WORD_COUNT_SQL),
    (text.word_count_digit_buckets_job, text.WORD_COUNT_DIGIT_BUCKETS_SQL),
    (text.word_count_combined_job, text.WORD_COUNT_DIGIT_BUCKETS_SQL),
    (text.word_frequency_buckets_job, text.WORD_FREQUENCY_BUCKETS_SQL),
    (text.word_frequency_bucket_files_job, text.WORD_FREQUENCY_BUCKET_FILES_SQL),
    (text.top_words_job, text.TOP_WORDS_SQL),
    (text.file_keywords_job, text.FILE_KEYWORDS_SQL),
    (traffic.traffic_totals_job, traffic.TRAFFIC_TOTALS_SQL),
    (traffic.traffic_rejects_job, traffic.TRAFFIC_REJECTS_SQL),
    (traffic.traffic_sorted_job, traffic.TRAFFIC_SORTED_SQL),
    (traffic.traffic_tiers_job, traffic.TRAFFIC_TIERS_SQL),
    (traffic.traffic_quarantine_job, traffic.TRAFFIC_QUARANTINE_SQL),
    (traffic.parsed_traffic_log_job, traffic.TRAFFIC_LOG_PARSED_SQL),
    (traffic.host_traffic_totals_job, traffic.HOST_TRAFFIC_TOTALS_SQL),
    (traffic.traffic_tier_summary_job, traffic.TRAFFIC_TIER_SUMMARY_SQL),
    (traffic.traffic_hourly_totals_job, traffic.TRAFFIC_HOURLY_TOTALS_SQL),
    (traffic.top_phones_job, traffic.TOP_PHONES_SQL),
    (phones.phone_profiles_job, phones.PHONE_PROFILES_SQL),
    (weblog.page_views_job, weblog.PAGE_VIEWS_SQL),
    (weblog.page_view_rejects_job, weblog.PAGE_VIEW_REJECTS_SQL),
    (weblog.page_view_shards_job, weblog.PAGE_VIEW_SHARDS_SQL),
    (weblog.page_view_quarantine_job, weblog.PAGE_VIEW_QUARANTINE_SQL),
    (weblog.parsed_pv_log_job, weblog.PV_LOG_PARSED_SQL),
    (weblog.pv_field_count_profile_job, weblog.PV_FIELD_COUNT_PROFILE_SQL),
    (weblog.url_page_views_job, weblog.URL_PAGE_VIEWS_SQL),
    (weblog.province_hourly_page_views_job, weblog.PROVINCE_HOURLY_PAGE_VIEWS_SQL),
    (visitors.order_attribution_job, visitors.ORDER_ATTRIBUTION_SQL),
    (visitors.products_viewed_together_job, visitors.PRODUCTS_VIEWED_TOGETHER_SQL),
    (visitors.visitor_retention_job, visitors.VISITOR_RETENTION_SQL),
    (incremental.word_count_merge_job, text.WORD_COUNT_SQL),
    (incremental.traffic_totals_merge_job, traffic.TRAFFIC_TOTALS_SQL),
    (streams.word_count_stream_job, text.WORD_COUNT_SQL),
    (streams.page_views_stream_job, weblog.PAGE_VIEWS_SQL),
    (streams.traffic_totals_stream_job, traffic.TRAFFIC_TOTALS_SQL),
    (streams.traffic_hourly_stream_job, traffic.TRAFFIC_HOURLY_TOTALS_SQL),
    (streams.page_views_hourly_stream_job, weblog.PROVINCE_HOURLY_PAGE_VIEWS_SQL),
]


@pytest.fixture(scope="module")
def sf_con(sf001):
    return duckdb_on(sf001)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql_at_sf001(spark, sf001, sf_con, job, sql):
    assert_matches_sql(job(spark, sf001), sf_con, sql)


ODD_CASES = [c for c in CASES if c[0] in (
    hr.lookup_last_wins_job, hr.left_join_job, hr.employee_id_conflicts_job, landing.relanded_line_report_job, landing.rejects_per_file_job,
    people.people_sorted_job, people.people_duplicates_job, people.salary_runs_job, text.word_count_job,
    traffic.traffic_totals_job, traffic.traffic_tiers_job, weblog.page_views_job, weblog.page_view_rejects_job,
    text.file_keywords_job, phones.phone_profiles_job, visitors.order_attribution_job,
    visitors.products_viewed_together_job, visitors.visitor_retention_job,
)]


@pytest.mark.parametrize("job, sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_equals_sql_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), duckdb_on(odd), sql)
