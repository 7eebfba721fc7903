import pytest

from rosterflow.plans import catalog_reports as C
from tests.oracle import assert_same_rows

CASES = [
    (C.pantheon_value_counts, C.PANTHEON_VALUE_COUNTS_SQL),
    (C.role_value_counts, C.ROLE_VALUE_COUNTS_SQL),
    (C.category_frequency_report, C.CATEGORY_FREQUENCY_REPORT_SQL),
    (C.pantheon_role_crosstab, C.PANTHEON_ROLE_CROSSTAB_SQL),
    (C.column_profile, C.COLUMN_PROFILE_SQL),
    (C.daily_pantheon_counts, C.DAILY_PANTHEON_COUNTS_SQL),
    (C.late_arrival_report, C.LATE_ARRIVAL_REPORT_SQL),
    (C.snapshot_audit, C.SNAPSHOT_AUDIT_SQL),
    (C.id_name_conflicts, C.ID_NAME_CONFLICTS_SQL),
    (C.role_change_history, C.ROLE_CHANGE_HISTORY_SQL),
    (C.top_pantheons_per_source, C.TOP_PANTHEONS_PER_SOURCE_SQL),
    (C.free_and_new_characters, C.FREE_AND_NEW_CHARACTERS_SQL),
    (C.catalog_size_by_game_locale, C.CATALOG_SIZE_BY_GAME_LOCALE_SQL),
    (C.cross_locale_names, C.CROSS_LOCALE_NAMES_SQL),
    (C.current_catalog_state, C.CURRENT_CATALOG_STATE_SQL),
    (C.dedupe_catalog_entries, C.DEDUPE_CATALOG_ENTRIES_SQL),
    (C.multi_value_counts, C.MULTI_VALUE_COUNTS_SQL),
    (C.pantheon_spelling_variants, C.PANTHEON_SPELLING_VARIANTS_SQL),
    (C.preview_rows, C.PREVIEW_ROWS_SQL),
    (C.first_record_fields, C.FIRST_RECORD_FIELDS_SQL),
    (C.snapshot_diff, C.SNAPSHOT_DIFF_SQL),
    (C.catalog_churn_monthly, C.CATALOG_CHURN_MONTHLY_SQL),
    (C.pantheon_share_trend, C.PANTHEON_SHARE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
