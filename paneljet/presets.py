"""The study's thresholds, labels and column lists, stated once.

Operators take these as default arguments; nothing else in the package names a
study column by heart.
"""

# Key columns and their order.
KEY = ("id", "study_interval", "day_in_study")

# Diary text columns: flow and the twelve self-rated symptoms.
SYMPTOMS = (
    "appetite", "exerciselevel", "headaches", "cramps", "sorebreasts", "fatigue",
    "sleepissue", "moodswing", "stress", "foodcravings", "indigestion", "bloating",
)
ORDINAL_COLUMNS = ("flow_volume",) + SYMPTOMS
SELF_REPORT = ("flow_volume", "flow_color") + SYMPTOMS
HORMONES = ("lh", "estrogen", "pdg")

# Missing-value tokens of the diary export (exact, case-sensitive, untrimmed); empty text too.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null", "#N/A", "<NA>", "-NaN", "-nan")

# Cells a headered CSV export reads as missing (exact, untrimmed): the common
# spreadsheet and dataframe placeholders for "no value", plus the empty field.
CSV_NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Flow labels meaning "no bleeding", compared after stripping white space, case-sensitive.
OFF_FLOW_LABELS = ("Not at all", "not at all", "None", "none", "")

# Ordinal codes of lower-cased self-rated labels (0 none ... 5 severe).
ORDINAL_CODES = {
    "not at all": 0, "none": 0, "spotting / very light": 0, "spotting": 0, "very light": 0,
    "very low/little": 1, "very low": 1, "little": 1, "light": 1,
    "somewhat low": 2, "low": 2, "somewhat light": 2,
    "moderate": 3, "medium": 3, "somewhat heavy": 3,
    "high": 4, "heavy": 4,
    "very high": 5, "very heavy": 5, "severe": 5,
}

# Sleep stages in the device's summary record.
STAGES = ("deep", "light", "rem", "wake")

# Raw-reading masks applied while building the daily panel.
HR_RANGE = (30.0, 230.0)
GLUCOSE_MAX = 30.0
GLUCOSE_MGDL_IDS = (6, 11)
GLUCOSE_MGDL_DIVISOR = 18.0
STEPS_RECORD_RANGE = (0.0, 5000.0)
STEPS_DAILY_MAX = 200000.0
ZONES = ("fat_burn", "cardio", "peak")

# Daily-panel plausibility rules of the filter stage: column -> (low, high, low_open).
# A bound of None is absent; low_open means "must be strictly above low".
IMPLAUSIBLE_RULES = {
    "temp_temperature_diff_from_baseline_mean": (-3.0, 3.0, False),
    "hr_bpm_mean": (30.0, 220.0, False),
    "rhr_value": (30.0, 140.0, False),
    "hrv_rmssd_mean": (0.0, None, False),
    "resp_full_sleep_breathing_rate": (0.0, None, True),
    "sleep_score_overall_score": (0.0, 100.0, False),
    "wear_stress_score": (0.0, 100.0, False),
    "steps_daily": (0.0, None, False),
    "azm_total_minutes": (0.0, None, False),
    "azm_cardio_minutes": (0.0, None, False),
    "azm_fat_burn_minutes": (0.0, None, False),
    "actmin_moderately": (0.0, None, False),
    "actmin_very": (0.0, None, False),
    "actmin_lightly": (0.0, None, False),
    "exercise_duration_minutes_sum": (0.0, None, False),
    "glucose_median": (2.0, 20.0, False),
}
SPARSE_DROP_THRESHOLD = 0.70
NEVER_DROP = ("id", "study_interval", "day_in_study", "is_weekend", "phase")

# Transform stage: columns kept as they are, logged, or log1p-transformed.
BASELINE_COVARIATES = ("age", "birth_year", "age_of_first_menarche", "height_cm", "weight_kg", "bmi")
LOG_COLUMNS = HORMONES
LOG1P_COLUMNS = (
    "azm_cardio_minutes", "azm_total_minutes", "azm_fat_burn_minutes", "actmin_moderately", "actmin_very",
    "actmin_lightly", "steps_daily", "exercise_duration_minutes_sum", "hrzones_in_default_zone_1",
    "hrzones_in_default_zone_2", "hrzones_in_default_zone_3", "hrzones_below_default_zone_1",
)
COUNT_LIKE_SUFFIXES = ("_n", "_n_points", "_error")

# Final stage.
MIN_CYCLE_STARTS = 3
BREATHING_RATE_RANGE = (8.0, 30.0)
FINAL_RENAMES = {"stress": "sr_stress", "stress_stress_score": "wear_stress_score"}

# Soft range checks on the joined daily panel.
MISSING_FLAG_SHARE = 0.40
