"""Stage 1: raw exports -> v1, the wide daily master panel (one row per diary person-day).

Every signal is aggregated to the person-day grain before any join, and all
daily tables share the key names and types, so the left joins onto the spine
share one partitioning by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import keys_present, mask_nonpositive
from paneljet.operators.clean import normalise_missing_tokens
from paneljet.operators import daily as D
from paneljet.operators.assemble import attach_subject, join_spine
from paneljet.spec import KEY

# Daily builders by raw table, in join order.
SIGNALS = (
    ("heart_rate", D.daily_heart_rate),
    ("resting_heart_rate", D.daily_resting_heart_rate),
    ("stress_score", D.daily_stress),
    ("glucose", D.daily_glucose),
    ("hrv_details", D.daily_hrv),
    ("steps", D.daily_steps),
    ("active_zone_minutes", D.daily_zone_minutes),
    ("exercise_log", D.daily_exercise),
    ("sleep_score", D.daily_sleep_scores),
    ("respiratory_rate_summary", D.daily_respiration),
    ("wrist_temperature", D.daily_wrist_temperature),
)


def panel_spine(survey: DataFrame) -> DataFrame:
    """Diary rows with valid keys, missing-value tokens cleared, the first value of
    each column kept per person-day, and non-positive hormone readings (placeholders) masked."""
    clean = normalise_missing_tokens(survey)
    clean = clean.where(keys_present(KEY) & (F.col("day_in_study") >= 1))
    first = D.daily_first(clean)
    return first.select(*[mask_nonpositive(c).alias(c) if c in presets.HORMONES else F.col(c)
                          for c in first.columns])


def build_daily_panel(tables: dict[str, DataFrame]) -> DataFrame:
    """v1: spine + subject covariates + every available daily signal. Fails on a repeated key."""
    panel = panel_spine(tables["daily_survey"])
    if "subject_info" in tables and "body_measures" in tables:
        panel = attach_subject(panel, tables["subject_info"], tables["body_measures"])
    daily = [fn(tables[name]) for name, fn in SIGNALS if name in tables]
    return join_spine(panel, daily, KEY)
