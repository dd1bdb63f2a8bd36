import pytest

from paneljet.jobs import daily, diary
from tests.oracle import assert_same

CASES = [
    (daily.daily_heart_rate, daily.DAILY_HEART_RATE_SQL),
    (daily.daily_stress, daily.DAILY_STRESS_SQL),
    (daily.daily_stress_distinct, daily.DAILY_STRESS_DISTINCT_SQL),
    (daily.daily_glucose, daily.DAILY_GLUCOSE_SQL),
    (daily.daily_hrv, daily.DAILY_HRV_SQL),
    (daily.daily_steps, daily.DAILY_STEPS_SQL),
    (daily.daily_zone_minutes, daily.DAILY_ZONE_MINUTES_SQL),
    (daily.daily_exercise, daily.DAILY_EXERCISE_SQL),
    (daily.daily_resting_heart_rate, daily.DAILY_RESTING_HEART_RATE_SQL),
    (daily.subject_period_attrs_job, daily.SUBJECT_PERIOD_ATTRS_SQL),
    (daily.spine_sensor_join, daily.SPINE_SENSOR_JOIN_SQL),
    (daily.valid_stress_rows, daily.STRESS_VALID_ROWS_SQL),
    (daily.daily_activity_sums, daily.DAILY_ACTIVITY_SUMS_SQL),
    (daily.sleep_modality, daily.SLEEP_MODALITY_SQL),
    (daily.activity_limit_breaches, daily.ACTIVITY_LIMIT_BREACHES_SQL),
    (diary.complete_cycles, diary.COMPLETE_CYCLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
