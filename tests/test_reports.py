import pytest

from loanlens.plans import applications as app
from tests.oracle import assert_matches_sql, duck

REPORTS = [
    (app.default_class_counts, app.DEFAULT_CLASS_COUNTS_SQL),
    (app.weekday_ranking, app.WEEKDAY_RANKING_SQL),
    (app.credit_histogram, app.CREDIT_HISTOGRAM_SQL),
    (app.credit_histogram_by_target, app.CREDIT_HISTOGRAM_BY_TARGET_SQL),
    (app.income_histogram, app.INCOME_HISTOGRAM_SQL),
    (app.gap_histogram, app.GAP_HISTOGRAM_SQL),
    (app.credit_income_extremes, app.CREDIT_INCOME_EXTREMES_SQL),
    (app.gap_extremes_by_contract_type, app.GAP_EXTREMES_BY_CONTRACT_TYPE_SQL),
    (app.male_children_shares, app.MALE_CHILDREN_SHARES_SQL),
    (app.children_share_by_gender, app.CHILDREN_SHARE_BY_GENDER_SQL),
    (app.hour_weekday_counts, app.HOUR_WEEKDAY_COUNTS_SQL),
    (app.daily_income, app.DAILY_INCOME_SQL),
    (app.non_default_cohort_size, app.NON_DEFAULT_COHORT_SIZE_SQL),
    (app.current_default_class_counts, app.CURRENT_DEFAULT_CLASS_COUNTS_SQL),
    (app.default_rate_by_category, app.DEFAULT_RATE_BY_CATEGORY_SQL),
    (app.default_rate_by_age_band, app.DEFAULT_RATE_BY_AGE_BAND_SQL),
    (app.employment_placeholder_report, app.EMPLOYMENT_PLACEHOLDER_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), duck(data_dir), sql)
