import pytest

from paneljet.jobs import daily, diary, quality
from tests.oracle import assert_same

CASES = [
    (diary.ingest_daily_survey, diary.INGEST_DAILY_SURVEY_SQL),
    (daily.daily_survey_first, diary.DAILY_SURVEY_FIRST_SQL),
    (diary.survey_ordinal_codes, diary.SURVEY_ORDINAL_CODES_SQL),
    (diary.bleeding_state, diary.BLEEDING_STATE_SQL),
    (diary.period_labels, diary.PERIOD_LABELS_SQL),
    (diary.cycle_onsets, diary.CYCLE_ONSETS_SQL),
    (diary.eligible_participants, diary.ELIGIBLE_PARTICIPANTS_SQL),
    (diary.onset_cohorts, diary.ONSET_COHORTS_SQL),
    (diary.hormone_log_transform, diary.HORMONE_LOG_TRANSFORM_SQL),
    (diary.label_value_counts, diary.LABEL_VALUE_COUNTS_SQL),
    (diary.hormone_log_domain, diary.HORMONE_LOG_DOMAIN_SQL),
    (diary.numeric_issues, diary.NUMERIC_ISSUES_SQL),
    (diary.missing_by_column, diary.MISSING_BY_COLUMN_SQL),
    (diary.missing_by_participant, diary.MISSING_BY_PARTICIPANT_SQL),
    (diary.missing_by_phase, diary.MISSING_BY_PHASE_SQL),
    (diary.missing_threshold_summary, diary.MISSING_THRESHOLD_SUMMARY_SQL),
    (diary.complete_day_eligibility, diary.COMPLETE_DAY_ELIGIBILITY_SQL),
    (diary.missing_entity_day_grid, diary.MISSING_ENTITY_DAY_GRID_SQL),
    (diary.missing_over_time, diary.MISSING_OVER_TIME_SQL),
    (diary.missing_period_box, diary.MISSING_PERIOD_BOX_SQL),
    (diary.phase_balance, diary.PHASE_BALANCE_SQL),
    (diary.block_overlap, diary.BLOCK_OVERLAP_SQL),
    (quality.raw_table_quality_sweep, quality.RAW_TABLE_QUALITY_SWEEP_SQL),
    (quality.intraday_duplicate_profile, quality.INTRADAY_DUPLICATE_PROFILE_SQL),
    (quality.expected_coverage, quality.EXPECTED_COVERAGE_SQL),
    (quality.invalid_state_screening, quality.INVALID_STATE_SCREENING_SQL),
    (quality.cleaner_effect, quality.CLEANER_EFFECT_SQL),
    (quality.hrv_near_zero_profile, quality.HRV_NEAR_ZERO_PROFILE_SQL),
    (quality.steps_threshold_exceedance, quality.STEPS_THRESHOLD_EXCEEDANCE_SQL),
    (quality.glucose_screen, quality.GLUCOSE_SCREEN_SQL),
    (quality.glucose_unit_suspects, quality.GLUCOSE_UNIT_SUSPECTS_SQL),
    (quality.resting_hr_flag_direction, quality.RESTING_HR_FLAG_DIRECTION_SQL),
    (quality.timeline_profile, quality.TIMELINE_PROFILE_SQL),
    (quality.static_constancy, quality.STATIC_CONSTANCY_SQL),
    (quality.duplicate_day_rows, quality.DUPLICATE_DAY_ROWS_SQL),
    (quality.daily_range_flags, quality.DAILY_RANGE_FLAGS_SQL),
    (quality.daily_zero_scan, quality.DAILY_ZERO_SCAN_SQL),
    (quality.daily_consistency_flags, quality.DAILY_CONSISTENCY_FLAGS_SQL),
    (quality.missing_across_tables, quality.MISSING_ACROSS_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
