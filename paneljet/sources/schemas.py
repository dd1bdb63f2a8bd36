"""Declared schemas of the raw study exports.

Reading with a declared schema keeps types stable across files and lets Spark
skip schema inference. Every column but ``id`` may be null.
"""

K = "id BIGINT, study_interval INT, day_in_study INT"

# Rate, spread and signal quality of breathing, in all of the night and in each sleep stage.
BREATHING_MEASURES = tuple(f"{part}_sleep_{measure}" for part in ("full", "deep", "light", "rem")
                           for measure in ("breathing_rate", "standard_deviation", "signal_to_noise"))

SCHEMAS = {
    "daily_survey": K + ", is_weekend BOOLEAN, phase STRING, lh DOUBLE, estrogen DOUBLE, pdg DOUBLE, "
    "flow_volume STRING, flow_color STRING, appetite STRING, exerciselevel STRING, headaches STRING, "
    "cramps STRING, sorebreasts STRING, fatigue STRING, sleepissue STRING, moodswing STRING, "
    "stress STRING, foodcravings STRING, indigestion STRING, bloating STRING",
    "subject_info": "id BIGINT, birth_year INT, age_of_first_menarche DOUBLE",
    "body_measures": "id BIGINT, height_2022 DOUBLE, weight_2022 DOUBLE, height_2024 DOUBLE, weight_2024 DOUBLE",
    "heart_rate": K + ", timestamp STRING, bpm DOUBLE",
    "glucose": K + ", timestamp STRING, glucose_value DOUBLE",
    "steps": K + ", timestamp STRING, steps DOUBLE",
    "stress_score": K + ", status STRING, calculation_failed BOOLEAN, stress_score DOUBLE, "
    "sleep_points DOUBLE, responsiveness_points DOUBLE, exertion_points DOUBLE",
    "active_zone_minutes": K + ", timestamp STRING, heart_zone_id STRING, total_minutes DOUBLE",
    "sleep_episodes": "id BIGINT, study_interval INT, sleep_end_day_in_study INT, start_time STRING, "
    "duration DOUBLE, minutesasleep DOUBLE, minutesawake DOUBLE, timeinbed DOUBLE, efficiency DOUBLE, "
    "levels STRING",
    "exercise_log": "id BIGINT, study_interval INT, start_day_in_study INT, start_timestamp STRING, "
    "activitytypeid BIGINT, activityname STRING, duration DOUBLE, calories DOUBLE",
    "resting_heart_rate": K + ", value DOUBLE, error DOUBLE",
    "hrv_details": K + ", timestamp STRING, rmssd DOUBLE, coverage DOUBLE, high_frequency DOUBLE, "
    "low_frequency DOUBLE",
    "wrist_temperature": K + ", timestamp STRING, temperature_diff_from_baseline DOUBLE",
    "sleep_score": K + ", timestamp STRING, overall_score DOUBLE, duration_score DOUBLE, deep_sleep_in_minutes DOUBLE, "
    "restlessness DOUBLE, resting_heart_rate DOUBLE",
    "computed_temperature": "id BIGINT, study_interval INT, sleep_end_day_in_study INT, nightly_temperature DOUBLE, "
    "temperature_samples DOUBLE",
    "respiratory_rate_summary": K + ", timestamp STRING, status STRING, "
    + ", ".join(f"{m} DOUBLE" for m in BREATHING_MEASURES),
}

# Day column of each dated table: episodes are filed under their end or start day.
DAY_COLUMN = {
    "daily_survey": "day_in_study",
    "heart_rate": "day_in_study",
    "glucose": "day_in_study",
    "steps": "day_in_study",
    "stress_score": "day_in_study",
    "active_zone_minutes": "day_in_study",
    "resting_heart_rate": "day_in_study",
    "hrv_details": "day_in_study",
    "sleep_episodes": "sleep_end_day_in_study",
    "exercise_log": "start_day_in_study",
}

# The device's own summaries of a night or day.
DEVICE_SUMMARIES = ("sleep_score", "respiratory_rate_summary", "wrist_temperature")

RAW_TABLES = tuple(t for t in SCHEMAS if t not in (*DEVICE_SUMMARIES, "computed_temperature"))
