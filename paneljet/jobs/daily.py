"""Daily signal tables and the sensor-on-spine join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.operators import daily as D
from paneljet.operators.assemble import attach_subject, join_spine, spine_keys, subject_period_attrs
from paneljet.functions.columns import keys_present
from paneljet.sources.tables import read_table
from paneljet.spec import KEY, ORDER


def daily_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_heart_rate(read_table(spark, root, "heart_rate"))


def daily_stress(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_stress(read_table(spark, root, "stress_score"))


def daily_stress_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Daily stress as the distribution checks build it: distinct rows, no status test, no count."""
    return D.daily_stress_distinct(read_table(spark, root, "stress_score"))


def daily_glucose(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_glucose(read_table(spark, root, "glucose"))


def daily_hrv(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_hrv(read_table(spark, root, "hrv_details"))


def daily_steps(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_steps(read_table(spark, root, "steps"))


def daily_zone_minutes(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_zone_minutes(read_table(spark, root, "active_zone_minutes"))


def daily_exercise(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_exercise(read_table(spark, root, "exercise_log"))


def daily_sleep(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_sleep(read_table(spark, root, "sleep_episodes"))


def daily_resting_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_resting_heart_rate(read_table(spark, root, "resting_heart_rate"))


def daily_survey_first(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_first(read_table(spark, root, "daily_survey"))


def subject_period_attrs_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_period_attrs(read_table(spark, root, "body_measures")).drop(ORDER)


def subject_covariates(spark: SparkSession, root: str) -> DataFrame:
    survey = read_table(spark, root, "daily_survey").select(*KEY)
    out = attach_subject(survey, read_table(spark, root, "subject_info"), read_table(spark, root, "body_measures"))
    return out.select(*KEY, "birth_year", "age_of_first_menarche", "height_cm", "weight_kg", "age", "bmi")


def sensor_days(spark: SparkSession, root: str) -> list[DataFrame]:
    """The four core daily signals, trimmed to the panel columns."""
    hr = D.daily_heart_rate(read_table(spark, root, "heart_rate"))
    st = D.daily_steps(read_table(spark, root, "steps"))
    rhr = D.daily_resting_heart_rate(read_table(spark, root, "resting_heart_rate")).select(*KEY, "rhr_value")
    stress = D.daily_stress(read_table(spark, root, "stress_score")).select(*KEY, "stress_stress_score", "stress_n")
    return [hr, st, rhr, stress]


SPINE_SENSOR_COLUMNS = ("hr_bpm_mean", "hr_bpm_n", "steps_daily", "rhr_value", "stress_stress_score", "stress_n")


def spine_sensor_join(spark: SparkSession, root: str) -> DataFrame:
    spine = spine_keys(read_table(spark, root, "daily_survey"))
    return join_spine(spine, sensor_days(spark, root)).select(*KEY, *SPINE_SENSOR_COLUMNS)


def valid_stress_rows(spark: SparkSession, root: str) -> DataFrame:
    stress = read_table(spark, root, "stress_score")
    return D.valid_stress_rows(stress).drop(ORDER)


def daily_activity_sums(spark: SparkSession, root: str) -> DataFrame:
    steps = D.daily_sum(read_table(spark, root, "steps"), "steps").select(F.lit("steps").alias("table_name"), "*")
    azm = D.daily_sum(read_table(spark, root, "active_zone_minutes"), "total_minutes") \
        .select(F.lit("active_zone_minutes").alias("table_name"), "*")
    return steps.unionByName(azm)


def sleep_modality(spark: SparkSession, root: str) -> DataFrame:
    """Daily sleep with the device's sleep scores and the skin temperature of the night."""
    return D.sleep_with_scores(*[read_table(spark, root, n) for n in ("sleep_episodes", "sleep_score", "computed_temperature")])


def device_summary_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every diary day with the device's sleep scores, breathing rate and wrist temperature. A repeated key fails the job."""
    return join_spine(spine(spark, root), [
        D.daily_sleep_scores(read_table(spark, root, "sleep_score")), daily_respiration(spark, root), daily_wrist_temperature(spark, root)])


def activity_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Person-days on which step or zone-minute records, or their sums, break plausibility limits."""
    steps = D.limit_breaches(read_table(spark, root, "steps"), "steps", (5000, 20000), 200000.0)
    minutes = D.limit_breaches(read_table(spark, root, "active_zone_minutes"), "total_minutes")
    return steps.select(F.lit("steps").alias("table_name"), "*") \
        .unionByName(minutes.select(F.lit("active_zone_minutes").alias("table_name"), "*"))


def outer_activity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of days in the union of activity records on which each measure exists."""
    steps = D.daily_sum(read_table(spark, root, "steps"), "steps").withColumnRenamed("daily_sum", "steps_sum")
    azm = D.daily_sum(read_table(spark, root, "active_zone_minutes"), "total_minutes") \
        .withColumnRenamed("daily_sum", "zone_minutes_sum")
    ex = read_table(spark, root, "exercise_log").withColumnRenamed("start_day_in_study", "day_in_study")
    ex = D.daily_sum(ex, "duration").withColumnRenamed("daily_sum", "exercise_duration_sum")
    days = steps.join(azm, list(KEY), "full").join(ex, list(KEY), "full")
    measures = ["steps_sum", "zone_minutes_sum", "exercise_duration_sum"]
    agg = days.groupBy().agg(F.count(F.lit(1)).alias("n_days"), *[F.count(m).alias(m) for m in measures])
    stack = ", ".join(f"'{m}', {m}" for m in measures)
    out = agg.selectExpr("n_days", f"stack({len(measures)}, {stack}) as (measure, n_present)")
    return out.select("measure", "n_days", F.col("n_present").cast("bigint").alias("n_present"),
                      (F.col("n_present") / F.col("n_days")).alias("fraction_non_missing"))


def spine(spark: SparkSession, root: str) -> DataFrame:
    return spine_keys(read_table(spark, root, "daily_survey")).where(keys_present(KEY))


# Reference SQL (DuckDB dialect) stating what each daily job returns. File
# order is the scan order, numbered with row_number() over ().
_KEYS_PRESENT = "id IS NOT NULL AND study_interval IS NOT NULL AND day_in_study IS NOT NULL"

DAILY_HEART_RATE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM heart_rate),
f AS (SELECT * FROM r WHERE {_KEYS_PRESENT}
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, day_in_study, timestamp ORDER BY rn) = 1),
c AS (SELECT id, study_interval, day_in_study,
             CASE WHEN NOT isnan(bpm) AND bpm BETWEEN 30 AND 230 THEN bpm END AS bpm FROM f)
SELECT id, study_interval, day_in_study, avg(bpm) AS hr_bpm_mean, count(bpm) AS hr_bpm_n
FROM c GROUP BY id, study_interval, day_in_study
"""

DAILY_STRESS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM stress_score),
f AS (SELECT * FROM r WHERE {_KEYS_PRESENT}
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, day_in_study ORDER BY rn) = 1),
v AS (SELECT * FROM f WHERE calculation_failed = false AND status IS DISTINCT FROM 'NO_DATA')
SELECT id, study_interval, day_in_study,
       avg(CASE WHEN isnan(stress_score) THEN NULL ELSE stress_score END) AS stress_stress_score,
       count(CASE WHEN isnan(stress_score) THEN NULL ELSE stress_score END) AS stress_n,
       coalesce(sum(CASE WHEN isnan(sleep_points) THEN NULL ELSE sleep_points END), 0) AS stress_sleep_points,
       coalesce(sum(CASE WHEN isnan(responsiveness_points) THEN NULL ELSE responsiveness_points END), 0)
           AS stress_responsiveness_points,
       coalesce(sum(CASE WHEN isnan(exertion_points) THEN NULL ELSE exertion_points END), 0) AS stress_exertion_points
FROM v GROUP BY id, study_interval, day_in_study
"""

DAILY_GLUCOSE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM glucose),
f AS (SELECT * FROM r WHERE {_KEYS_PRESENT}
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, day_in_study, timestamp ORDER BY rn) = 1),
u AS (SELECT id, study_interval, day_in_study,
             CASE WHEN id IN (6, 11) THEN glucose_value / 18 ELSE glucose_value END AS g FROM f),
c AS (SELECT id, study_interval, day_in_study, CASE WHEN NOT isnan(g) AND g > 0 AND g <= 30 THEN g END AS g FROM u)
SELECT id, study_interval, day_in_study, quantile_cont(g, 0.5) AS glucose_median, avg(g) AS glucose_mean,
       count(g) AS glucose_n
FROM c GROUP BY id, study_interval, day_in_study
"""

DAILY_HRV_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM hrv_details),
f AS (SELECT * FROM r WHERE {_KEYS_PRESENT}
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, day_in_study, timestamp ORDER BY rn) = 1),
c AS (SELECT id, study_interval, day_in_study,
             CASE WHEN isnan(rmssd) OR rmssd = 0 THEN NULL ELSE rmssd END AS r,
             CASE WHEN isnan(high_frequency) THEN NULL ELSE high_frequency END AS hf,
             CASE WHEN isnan(low_frequency) THEN NULL ELSE low_frequency END AS lf FROM f)
SELECT id, study_interval, day_in_study, avg(r) AS hrv_rmssd_mean, quantile_cont(r, 0.5) AS hrv_rmssd_median,
       avg(hf) AS hrv_hf_mean, quantile_cont(hf, 0.5) AS hrv_hf_median,
       avg(lf) AS hrv_lf_mean, quantile_cont(lf, 0.5) AS hrv_lf_median, count(r) AS hrv_n_points
FROM c GROUP BY id, study_interval, day_in_study
"""

DAILY_STEPS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM steps),
f AS (SELECT * FROM r WHERE {_KEYS_PRESENT}
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, day_in_study, timestamp ORDER BY rn) = 1),
d AS (SELECT id, study_interval, day_in_study,
             sum(CASE WHEN NOT isnan(steps) AND steps BETWEEN 0 AND 5000 THEN steps END) AS steps_daily
      FROM f GROUP BY id, study_interval, day_in_study)
SELECT * FROM d WHERE steps_daily IS NULL OR steps_daily <= 200000
"""

DAILY_ZONE_MINUTES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM active_zone_minutes),
f AS (SELECT * FROM r WHERE {_KEYS_PRESENT}
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, day_in_study, timestamp ORDER BY rn) = 1),
z AS (SELECT id, study_interval, day_in_study, lower(heart_zone_id) AS zone,
             coalesce(CASE WHEN isnan(total_minutes) THEN NULL ELSE total_minutes END, 0) AS m
      FROM f WHERE heart_zone_id IS NOT NULL),
w AS (SELECT id, study_interval, day_in_study,
             sum(CASE WHEN zone = 'fat_burn' THEN m END) AS azm_fat_burn_minutes,
             sum(CASE WHEN zone = 'cardio' THEN m END) AS azm_cardio_minutes,
             sum(CASE WHEN zone = 'peak' THEN m END) AS azm_peak_minutes
      FROM z GROUP BY id, study_interval, day_in_study)
SELECT *, CASE WHEN coalesce(azm_fat_burn_minutes, azm_cardio_minutes, azm_peak_minutes) IS NOT NULL
               THEN coalesce(azm_fat_burn_minutes, 0) + coalesce(azm_cardio_minutes, 0)
                    + coalesce(azm_peak_minutes, 0) END AS azm_total_minutes
FROM w
"""

DAILY_EXERCISE_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rn FROM exercise_log),
f AS (SELECT * FROM r WHERE id IS NOT NULL AND study_interval IS NOT NULL AND start_day_in_study IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, start_day_in_study, start_timestamp,
                                              activitytypeid, duration ORDER BY rn) = 1),
c AS (SELECT id, study_interval, start_day_in_study AS day_in_study,
             CASE WHEN isnan(duration) THEN NULL ELSE duration END AS d FROM f)
SELECT id, study_interval, day_in_study, count(d) AS exercise_workout_count,
       coalesce(sum(d / 60000.0), 0) AS exercise_duration_minutes_sum
FROM c GROUP BY id, study_interval, day_in_study
"""

DAILY_RESTING_HEART_RATE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM resting_heart_rate),
f AS (SELECT * FROM r WHERE {_KEYS_PRESENT}
      QUALIFY row_number() OVER (PARTITION BY id, study_interval, day_in_study ORDER BY rn) = 1)
SELECT id, study_interval, day_in_study,
       avg(CASE WHEN isnan(value) OR value = 0 THEN NULL ELSE value END) AS rhr_value,
       avg(CASE WHEN isnan(error) THEN NULL ELSE error END) AS rhr_error
FROM f GROUP BY id, study_interval, day_in_study
"""

SUBJECT_PERIOD_ATTRS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rn FROM body_measures),
l AS (SELECT id, 2022 AS study_interval, CASE WHEN isnan(height_2022) THEN NULL ELSE height_2022 END AS height_cm,
             CASE WHEN isnan(weight_2022) THEN NULL ELSE weight_2022 END AS weight_kg, rn * 2 AS o FROM r
      UNION ALL
      SELECT id, 2024, CASE WHEN isnan(height_2024) THEN NULL ELSE height_2024 END,
             CASE WHEN isnan(weight_2024) THEN NULL ELSE weight_2024 END, rn * 2 + 1 FROM r)
SELECT id, study_interval::INT AS study_interval, height_cm, weight_kg FROM l
WHERE height_cm IS NOT NULL OR weight_kg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, study_interval ORDER BY o) = 1
"""

SPINE_SENSOR_JOIN_SQL = f"""
WITH s AS (SELECT DISTINCT id, study_interval, day_in_study FROM daily_survey WHERE {_KEYS_PRESENT}),
hr AS ({DAILY_HEART_RATE_SQL}), st AS ({DAILY_STEPS_SQL}), rhr AS ({DAILY_RESTING_HEART_RATE_SQL}),
ss AS ({DAILY_STRESS_SQL})
SELECT s.id, s.study_interval, s.day_in_study, hr.hr_bpm_mean, hr.hr_bpm_n, st.steps_daily, rhr.rhr_value,
       ss.stress_stress_score, ss.stress_n
FROM s LEFT JOIN hr USING (id, study_interval, day_in_study) LEFT JOIN st USING (id, study_interval, day_in_study)
LEFT JOIN rhr USING (id, study_interval, day_in_study) LEFT JOIN ss USING (id, study_interval, day_in_study)
"""

DAILY_STRESS_DISTINCT_SQL = f"""
WITH d AS (SELECT DISTINCT id, study_interval, day_in_study, status, calculation_failed, stress_score,
                           sleep_points, responsiveness_points, exertion_points
           FROM stress_score WHERE {_KEYS_PRESENT} AND calculation_failed = false)
SELECT id, study_interval, day_in_study,
       avg(CASE WHEN isnan(stress_score) THEN NULL ELSE stress_score END) AS stress_stress_score,
       coalesce(sum(CASE WHEN isnan(sleep_points) THEN NULL ELSE sleep_points END), 0) AS stress_sleep_points,
       coalesce(sum(CASE WHEN isnan(responsiveness_points) THEN NULL ELSE responsiveness_points END), 0)
           AS stress_responsiveness_points,
       coalesce(sum(CASE WHEN isnan(exertion_points) THEN NULL ELSE exertion_points END), 0) AS stress_exertion_points
FROM d GROUP BY id, study_interval, day_in_study
"""

STRESS_VALID_ROWS_SQL = """
SELECT * FROM stress_score WHERE calculation_failed = false AND status IS DISTINCT FROM 'NO_DATA'
"""

DAILY_ACTIVITY_SUMS_SQL = f"""
SELECT 'steps' AS table_name, id, study_interval, day_in_study,
       coalesce(sum(CASE WHEN isnan(steps) THEN NULL ELSE steps END), 0) AS daily_sum
FROM steps WHERE {_KEYS_PRESENT} GROUP BY id, study_interval, day_in_study
UNION ALL
SELECT 'active_zone_minutes', id, study_interval, day_in_study,
       coalesce(sum(CASE WHEN isnan(total_minutes) THEN NULL ELSE total_minutes END), 0)
FROM active_zone_minutes WHERE {_KEYS_PRESENT} GROUP BY id, study_interval, day_in_study
"""

SUBJECT_COVARIATES_SQL = f"""
WITH a AS ({SUBJECT_PERIOD_ATTRS_SQL}),
s AS (SELECT id, birth_year, CASE WHEN isnan(age_of_first_menarche) THEN NULL ELSE age_of_first_menarche END
             AS age_of_first_menarche
      FROM (SELECT *, row_number() OVER () AS rn FROM subject_info) WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1)
SELECT d.id, d.study_interval, d.day_in_study, s.birth_year, s.age_of_first_menarche, a.height_cm, a.weight_kg,
       CAST(d.study_interval - s.birth_year AS INTEGER) AS age,
       CASE WHEN a.height_cm <> 0 THEN a.weight_kg / ((a.height_cm / 100) * (a.height_cm / 100)) END AS bmi
FROM daily_survey d LEFT JOIN a ON a.id = d.id AND a.study_interval = d.study_interval LEFT JOIN s ON s.id = d.id
"""

OUTER_ACTIVITY_COVERAGE_SQL = f"""
WITH st AS (SELECT id, study_interval, day_in_study, 1 AS p FROM steps WHERE {_KEYS_PRESENT} GROUP BY ALL),
az AS (SELECT id, study_interval, day_in_study, 1 AS p FROM active_zone_minutes WHERE {_KEYS_PRESENT} GROUP BY ALL),
ex AS (SELECT id, study_interval, start_day_in_study AS day_in_study, 1 AS p FROM exercise_log
       WHERE id IS NOT NULL AND study_interval IS NOT NULL AND start_day_in_study IS NOT NULL GROUP BY ALL),
u AS (SELECT st.p AS s, az.p AS z, ex.p AS e FROM st FULL JOIN az USING (id, study_interval, day_in_study)
      FULL JOIN ex USING (id, study_interval, day_in_study))
SELECT 'steps_sum' AS measure, count(*) AS n_days, count(s) AS n_present, count(s) / count(*) AS fraction_non_missing FROM u
UNION ALL SELECT 'zone_minutes_sum', count(*), count(z), count(z) / count(*) FROM u
UNION ALL SELECT 'exercise_duration_sum', count(*), count(e), count(e) / count(*) FROM u
"""

_LEVELS_JSON = "replace(levels, chr(39), chr(34))"
_STAGE = ("CASE WHEN json_valid(" + _LEVELS_JSON + ") THEN CAST(json_extract(" + _LEVELS_JSON
          + ", '$.summary.{s}.minutes') AS DOUBLE) END")

DAILY_SLEEP_SQL = f"""
WITH e AS (SELECT id, study_interval, sleep_end_day_in_study AS day_in_study,
                  CASE WHEN isnan(duration) THEN NULL ELSE duration END / 3600000.0 AS sleep_hours,
                  CASE WHEN isnan(minutesasleep) THEN NULL ELSE minutesasleep END AS minutesasleep,
                  CASE WHEN isnan(minutesawake) THEN NULL ELSE minutesawake END AS minutesawake,
                  CASE WHEN isnan(timeinbed) THEN NULL ELSE timeinbed END AS timeinbed,
                  CASE WHEN isnan(efficiency) THEN NULL ELSE efficiency END AS efficiency,
                  {_STAGE.format(s='deep')} AS deep_minutes, {_STAGE.format(s='light')} AS light_minutes,
                  {_STAGE.format(s='rem')} AS rem_minutes, {_STAGE.format(s='wake')} AS wake_minutes
           FROM sleep_episodes
           WHERE id IS NOT NULL AND study_interval IS NOT NULL AND sleep_end_day_in_study IS NOT NULL)
SELECT id, study_interval, day_in_study, avg(sleep_hours) AS sleep_hours, avg(minutesasleep) AS minutesasleep,
       avg(minutesawake) AS minutesawake, avg(timeinbed) AS timeinbed, avg(efficiency) AS efficiency,
       avg(deep_minutes) AS deep_minutes, avg(light_minutes) AS light_minutes, avg(rem_minutes) AS rem_minutes,
       avg(wake_minutes) AS wake_minutes,
       avg(CASE WHEN minutesasleep <> 0 THEN deep_minutes / minutesasleep END) AS deep_pct,
       avg(CASE WHEN minutesasleep <> 0 THEN rem_minutes / minutesasleep END) AS rem_pct
FROM e GROUP BY id, study_interval, day_in_study
"""


def daily_wrist_temperature(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_wrist_temperature(read_table(spark, root, "wrist_temperature"))


def daily_respiration(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_respiration(read_table(spark, root, "respiratory_rate_summary"))


SLEEP_MODALITY_SQL = f"""
WITH d AS ({DAILY_SLEEP_SQL}), sc AS (SELECT DISTINCT * FROM sleep_score),
t AS (SELECT id, study_interval, sleep_end_day_in_study AS day_in_study,
             avg(nightly_temperature) FILTER (WHERE NOT isnan(nightly_temperature)) AS sleep_temp_nightly,
             avg(temperature_samples) FILTER (WHERE NOT isnan(temperature_samples)) AS sleep_temp_samples
      FROM (SELECT DISTINCT * FROM computed_temperature) GROUP BY ALL)
SELECT d.*, overall_score AS sleep_score_overall, restlessness AS sleep_score_restlessness,
       resting_heart_rate AS sleep_score_resting_hr, sleep_temp_nightly, sleep_temp_samples
FROM d LEFT JOIN sc USING (id, study_interval, day_in_study) LEFT JOIN t USING (id, study_interval, day_in_study)
"""

ACTIVITY_LIMIT_BREACHES_SQL = f"""
WITH s AS (SELECT id, study_interval, day_in_study, sum(steps) AS total, count(*) FILTER (WHERE steps > 5000) AS a,
                  count(*) FILTER (WHERE steps > 20000) AS b
           FROM steps WHERE {_KEYS_PRESENT} AND NOT isnan(steps) GROUP BY ALL),
z AS (SELECT id, study_interval, day_in_study, sum(total_minutes) AS total
      FROM active_zone_minutes WHERE {_KEYS_PRESENT} AND NOT isnan(total_minutes) GROUP BY ALL)
SELECT 'steps' AS table_name, id, study_interval, day_in_study, 'record_above_5000' AS rule, a::DOUBLE AS value FROM s WHERE a > 0
UNION ALL SELECT 'steps', id, study_interval, day_in_study, 'record_above_20000', b FROM s WHERE b > 0
UNION ALL SELECT 'steps', id, study_interval, day_in_study, 'daily_negative', total FROM s WHERE total < -1e-6
UNION ALL SELECT 'steps', id, study_interval, day_in_study, 'daily_above_200000', total FROM s WHERE total > 200000.000001
UNION ALL SELECT 'active_zone_minutes', id, study_interval, day_in_study, 'daily_negative', total FROM z WHERE total < -1e-6
"""
