import pytest

from rosterflow.plans import fetch_reports as FR
from rosterflow.plans import table_rules as TR
from tests.oracle import assert_same_rows

CASES = [
    (TR.apply_field_defaults, TR.APPLY_FIELD_DEFAULTS_SQL),
    (TR.assign_missing_ids, TR.ASSIGN_MISSING_IDS_SQL),
    (TR.check_required_fields, TR.CHECK_REQUIRED_FIELDS_SQL),
    (TR.check_field_lengths, TR.CHECK_FIELD_LENGTHS_SQL),
    (TR.check_primary_key, TR.CHECK_PRIMARY_KEY_SQL),
    (TR.rule_violation_summary, TR.RULE_VIOLATION_SUMMARY_SQL),
    (FR.ipv4_check, FR.IPV4_CHECK_SQL),
    (FR.ipv6_check, FR.IPV6_CHECK_SQL),
    (FR.ip_validity_labels, FR.IP_VALIDITY_LABELS_SQL),
    (FR.ip_validity_labels_lenient, FR.IP_VALIDITY_LABELS_LENIENT_SQL),
    (FR.ip_validity_by_source, FR.IP_VALIDITY_BY_SOURCE_SQL),
    (FR.fetch_success_daily, FR.FETCH_SUCCESS_DAILY_SQL),
    (FR.failed_source_days, FR.FAILED_SOURCE_DAYS_SQL),
    (FR.fetch_duration_percentiles, FR.FETCH_DURATION_PERCENTILES_SQL),
    (FR.source_url_conflicts, FR.SOURCE_URL_CONFLICTS_SQL),
    (FR.orphan_source_references, FR.ORPHAN_SOURCE_REFERENCES_SQL),
    (FR.endpoint_health_daily, FR.ENDPOINT_HEALTH_DAILY_SQL),
    (FR.fetch_retry_plan, FR.FETCH_RETRY_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_undecodable_answers_are_error_rows(spark):
    from rosterflow.sources.http import fetch_urls

    urls = spark.createDataFrame([("http://a.invalid",), ("http://b.invalid",)], "url string")
    got = fetch_urls(urls, opener=lambda url, timeout: (200, b"caf\xe9" if url[7] == "a" else b"[]")).collect()
    assert {(r.ok, r.body, r.error) for r in got} == {(False, None, "UnicodeDecodeError"), (True, "[]", None)}
