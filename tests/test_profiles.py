import pytest

from paneljet.jobs import daily, profiles
from tests.oracle import assert_same

CASES = [
    (profiles.describe_signals, profiles.DESCRIBE_SIGNALS_SQL),
    (profiles.distribution_summary, profiles.DISTRIBUTION_SUMMARY_SQL),
    (profiles.variable_diagnostics, profiles.VARIABLE_DIAGNOSTICS_SQL),
    (profiles.icc_by_participant, profiles.ICC_BY_PARTICIPANT_SQL),
    (profiles.signal_histogram, profiles.SIGNAL_HISTOGRAM_SQL),
    (profiles.density_curve, profiles.DENSITY_CURVE_SQL),
    (profiles.mean_vs_median_daily, profiles.MEAN_VS_MEDIAN_DAILY_SQL),
    (daily.subject_covariates, daily.SUBJECT_COVARIATES_SQL),
    (daily.outer_activity_coverage, daily.OUTER_ACTIVITY_COVERAGE_SQL),
    (daily.daily_sleep, daily.DAILY_SLEEP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, rel=1e-6)
