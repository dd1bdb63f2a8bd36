"""Aggregations from raw readings to the person-day grain.

Each builder follows the study's order: drop rows with a null key part, keep
the first row in file order per key, clean values, then aggregate per
(id, study_interval, day_in_study). Means, counts and sums are merged map-side;
exact daily medians use Spark's ``median``, whose buffer holds one day's
distinct values. Readings are shuffled once, by person-day: dropping repeats and
aggregating both happen there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import (
    keys_present, mask_equal, mask_range, nan_to_null, stage_minutes,
)
from paneljet.operators.dedup import first_readings, keep_first
from paneljet.sources.schemas import BREATHING_MEASURES
from paneljet.spec import KEY, ORDER

K = list(KEY)


def _rows(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEY) -> DataFrame:
    keep = list(dict.fromkeys([*keys, *cols, ORDER]))
    return df.select(*keep).where(keys_present(keys))


def daily_heart_rate(hr: DataFrame, low: float = presets.HR_RANGE[0], high: float = presets.HR_RANGE[1],
                     prefix: str = "hr_bpm") -> DataFrame:
    """Mean and count of valid heart-rate samples per person-day."""
    first = first_readings(_rows(hr, ["timestamp", "bpm"]), [*K, "timestamp"], K)
    bpm = mask_range("bpm", low, high)
    return first.groupBy(*K).agg(F.avg(bpm).alias(f"{prefix}_mean"), F.count(bpm).alias(f"{prefix}_n"))


def convert_units(value, entity="id", ids=presets.GLUCOSE_MGDL_IDS, divisor=presets.GLUCOSE_MGDL_DIVISOR):
    """Divide a reading by ``divisor`` for the listed entities only."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.col(entity).isin(list(ids)), v / F.lit(divisor)).otherwise(v)


def daily_glucose(glu: DataFrame, mgdl_ids=presets.GLUCOSE_MGDL_IDS, divisor=presets.GLUCOSE_MGDL_DIVISOR,
                  high: float = presets.GLUCOSE_MAX) -> DataFrame:
    """Median, mean and count of valid glucose readings (mmol/L) per person-day."""
    first = first_readings(_rows(glu, ["timestamp", "glucose_value"]), [*K, "timestamp"], K)
    v = nan_to_null(convert_units("glucose_value", ids=mgdl_ids, divisor=divisor))
    v = F.when((v > 0) & (v <= F.lit(high)), v)
    return first.groupBy(*K).agg(
        F.median(v).alias("glucose_median"), F.avg(v).alias("glucose_mean"), F.count(v).alias("glucose_n"))


def daily_hrv(hrv: DataFrame) -> DataFrame:
    """Means and medians of RMSSD and the two frequency bands; zero RMSSD is a placeholder."""
    first = first_readings(_rows(hrv, ["timestamp", "rmssd", "high_frequency", "low_frequency"]), [*K, "timestamp"], K)
    r = mask_equal("rmssd", 0.0)
    hf = nan_to_null("high_frequency")
    lf = nan_to_null("low_frequency")
    return first.groupBy(*K).agg(
        F.avg(r).alias("hrv_rmssd_mean"), F.median(r).alias("hrv_rmssd_median"),
        F.avg(hf).alias("hrv_hf_mean"), F.median(hf).alias("hrv_hf_median"),
        F.avg(lf).alias("hrv_lf_mean"), F.median(lf).alias("hrv_lf_median"),
        F.count(r).alias("hrv_n_points"))


def daily_steps(steps: DataFrame, record_range=presets.STEPS_RECORD_RANGE,
                daily_max: float = presets.STEPS_DAILY_MAX) -> DataFrame:
    """Daily step totals of valid minute records; runaway days above ``daily_max`` are removed."""
    first = first_readings(_rows(steps, ["timestamp", "steps"]), [*K, "timestamp"], K)
    v = mask_range("steps", *record_range)
    daily = first.groupBy(*K).agg(F.sum(v).alias("steps_daily"))
    return daily.where(F.col("steps_daily").isNull() | (F.col("steps_daily") <= F.lit(daily_max)))


def valid_stress_rows(stress: DataFrame) -> DataFrame:
    """Rows that were calculated (flag false; null drops) and have data (status not exactly NO_DATA)."""
    return stress.where((F.col("calculation_failed") == F.lit(False))
                        & ~F.col("status").eqNullSafe(F.lit("NO_DATA")))


def daily_stress(stress: DataFrame) -> DataFrame:
    """Device stress score mean and count, and the summed point components (0 when all null).

    The status text is reduced to a flag before deduplication (only the exact
    ``NO_DATA`` test uses it), so keep-first runs as a hash aggregate.
    """
    pts = ["sleep_points", "responsiveness_points", "exertion_points"]
    rows = _rows(stress, ["status", "calculation_failed", "stress_score", *pts])
    rows = rows.select(*K, F.col("status").eqNullSafe(F.lit("NO_DATA")).alias("_no_data"), "calculation_failed",
                       "stress_score", *pts, ORDER)
    first = keep_first(rows, K)
    valid = first.where((F.col("calculation_failed") == F.lit(False)) & ~F.col("_no_data"))
    s = nan_to_null("stress_score")
    return valid.groupBy(*K).agg(
        F.avg(s).alias("stress_stress_score"), F.count(s).alias("stress_n"),
        *[F.coalesce(F.sum(nan_to_null(p)), F.lit(0.0)).alias(f"stress_{p}") for p in pts])


def daily_stress_distinct(stress: DataFrame) -> DataFrame:
    """The distribution-check variant of the daily stress table.

    Rows whose calculation did not fail (null drops) are reduced to distinct
    value rows, not to the first row per day, and the status text is not
    tested; then the score is averaged and the point components summed (0 when
    all are null) per person-day. No count is kept. Both steps are hash
    aggregates with a map-side partial step, so a repeated day never reaches
    one task whole.
    """
    pts = ["sleep_points", "responsiveness_points", "exertion_points"]
    values = ["status", "calculation_failed", "stress_score", *pts]
    rows = stress.select(*K, *values).where(keys_present(K) & (F.col("calculation_failed") == F.lit(False)))
    distinct = rows.distinct()
    return distinct.groupBy(*K).agg(
        F.avg(nan_to_null("stress_score")).alias("stress_stress_score"),
        *[F.coalesce(F.sum(nan_to_null(p)), F.lit(0.0)).alias(f"stress_{p}") for p in pts])


def daily_zone_minutes(azm: DataFrame, zones: Sequence[str] = presets.ZONES, prefix: str = "azm") -> DataFrame:
    """Minutes per heart-rate zone as one column per zone plus their total.

    The zone label is lower-cased and coded as its position in ``zones`` (-1
    for other labels) before deduplication, so keep-first stays a hash
    aggregate. The pivot values are a fixed list: no extra pass discovers
    them. A zone absent that day is null; a zone present with only null
    minutes is 0.
    """
    zone = F.lower(F.col("heart_zone_id"))
    code = F.lit(-1)
    for i, z in reversed(list(enumerate(zones))):
        code = F.when(zone == F.lit(z), F.lit(i)).otherwise(code)
    rows = _rows(azm, ["timestamp", "heart_zone_id", "total_minutes"])
    rows = rows.select(*K, "timestamp", F.when(zone.isNotNull(), code).alias("_zone"), "total_minutes", ORDER)
    first = keep_first(rows, [*K, "timestamp"])
    minutes = F.coalesce(nan_to_null("total_minutes"), F.lit(0.0))
    named = first.where(F.col("_zone").isNotNull())
    per_zone = [F.sum(F.when(F.col("_zone") == F.lit(i), minutes)).alias(f"{prefix}_{z}_minutes")
                for i, z in enumerate(zones)]
    wide = named.groupBy(*K).agg(*per_zone)
    cols = [F.col(f"{prefix}_{z}_minutes") for z in zones]
    present = F.lit(False)
    total = F.lit(0.0)
    for c in cols:
        present = present | c.isNotNull()
        total = total + F.coalesce(c, F.lit(0.0))
    return wide.withColumn(f"{prefix}_total_minutes", F.when(present, total))


def daily_exercise(ex: DataFrame) -> DataFrame:
    """Workouts per start day: sessions repeated on (day, start, type, duration) count once."""
    rows = _rows(ex.withColumnRenamed("start_day_in_study", "day_in_study"),
                 ["start_timestamp", "activitytypeid", "duration"])
    first = keep_first(rows, [*K, "start_timestamp", "activitytypeid", "duration"])
    d = nan_to_null("duration")
    return first.groupBy(*K).agg(
        F.count(d).alias("exercise_workout_count"),
        F.coalesce(F.sum(d / F.lit(60000.0)), F.lit(0.0)).alias("exercise_duration_minutes_sum"))


def sleep_episode_measures(sleep: DataFrame) -> DataFrame:
    """Per-episode hours, stage minutes and stage shares, filed under the end day."""
    rows = sleep.withColumnRenamed("sleep_end_day_in_study", "day_in_study").where(keys_present(K))
    st = stage_minutes("levels")
    asleep = nan_to_null("minutesasleep")

    def share(minutes):
        return F.when(asleep != 0, minutes / asleep)

    return rows.select(
        *K,
        (nan_to_null("duration") / F.lit(3600000.0)).alias("sleep_hours"),
        asleep.alias("minutesasleep"),
        nan_to_null("minutesawake").alias("minutesawake"),
        nan_to_null("timeinbed").alias("timeinbed"),
        nan_to_null("efficiency").alias("efficiency"),
        *[st[s].alias(f"{s}_minutes") for s in presets.STAGES],
        share(st["deep"]).alias("deep_pct"),
        share(st["rem"]).alias("rem_pct"),
    )


SLEEP_MEASURES = ("sleep_hours", "minutesasleep", "minutesawake", "timeinbed", "efficiency",
                  "deep_minutes", "light_minutes", "rem_minutes", "wake_minutes", "deep_pct", "rem_pct")


def daily_sleep(sleep: DataFrame) -> DataFrame:
    """Mean of each episode measure over all episodes ending that day, naps included."""
    ep = sleep_episode_measures(sleep)
    return ep.groupBy(*K).agg(*[F.avg(m).alias(m) for m in SLEEP_MEASURES])


def daily_resting_heart_rate(rhr: DataFrame) -> DataFrame:
    """Resting heart rate and its error; a zero value is a placeholder."""
    first = keep_first(_rows(rhr, ["value", "error"]), K)
    return first.groupBy(*K).agg(
        F.avg(mask_equal("value", 0.0)).alias("rhr_value"), F.avg(nan_to_null("error")).alias("rhr_error"))


def daily_first(df: DataFrame, keys: Sequence[str] = KEY, order: str = ORDER) -> DataFrame:
    """Per key, each column's first non-null value in ingest order (NaN counts as null).

    A result row may combine values from different input rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    types = dict(df.dtypes)
    aggs = []
    for c in rest:
        v = nan_to_null(c) if types[c] in ("double", "float") else F.col(c)
        aggs.append(F.min_by(v, F.when(v.isNotNull(), F.col(order))).alias(c))
    return df.where(keys_present(keys)).groupBy(*keys).agg(*aggs)


def daily_sum(df: DataFrame, value: str, keys: Sequence[str] = KEY) -> DataFrame:
    """Raw sum per key, repeats included, no cleaning; 0 when every value is null."""
    return (df.where(keys_present(keys)).groupBy(*keys)
            .agg(F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0)).alias("daily_sum")))


SLEEP_SCORES = ("overall_score", "duration_score", "deep_sleep_in_minutes", "restlessness", "resting_heart_rate")


def daily_sleep_scores(scores: DataFrame) -> DataFrame:
    """Mean of each sleep score and its parts per day, first row per timestamp, nothing masked."""
    first = first_readings(_rows(scores, ["timestamp", *SLEEP_SCORES]), [*K, "timestamp"], K)
    return first.groupBy(*K).agg(*[F.avg(nan_to_null(c)).alias(f"sleep_score_{c}") for c in SLEEP_SCORES])


def sleep_with_scores(sleep: DataFrame, scores: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Daily sleep measures, one row per sleep score of the day, with the mean skin temperature of its sleeps.

    Rows repeated in all columns count once. A day without a score stays, once.
    """
    scored = scores.select(*K, "timestamp", *SLEEP_SCORES).where(keys_present(K)).distinct().select(
        *K, F.col("overall_score").alias("sleep_score_overall"), F.col("restlessness").alias("sleep_score_restlessness"),
        F.col("resting_heart_rate").alias("sleep_score_resting_hr"))
    nights = temperatures.withColumnRenamed("sleep_end_day_in_study", "day_in_study").where(keys_present(K)) \
        .select(*K, "nightly_temperature", "temperature_samples").distinct().groupBy(*K).agg(
            F.avg(nan_to_null("nightly_temperature")).alias("sleep_temp_nightly"),
            F.avg(nan_to_null("temperature_samples")).alias("sleep_temp_samples"))
    return daily_sleep(sleep).join(nights, K, "left").join(scored, K, "left").select(
        *K, *SLEEP_MEASURES, "sleep_score_overall", "sleep_score_restlessness", "sleep_score_resting_hr",
        "sleep_temp_nightly", "sleep_temp_samples")


def limit_breaches(readings: DataFrame, value: str, record_limits: Sequence[int] = (), high: float | None = None) -> DataFrame:
    """Person-days whose raw records or daily sum break a limit, one row per broken rule.

    ``value`` of a record rule is the number of records above the limit, that of a
    daily rule the day's sum. A sum within a millionth of its limit is in bounds.
    """
    v = nan_to_null(value)
    days = readings.where(keys_present(K)).groupBy(*K).agg(
        F.sum(v).alias("_sum"), *[F.count_if(v > n).cast("double").alias(f"_above_{n}") for n in record_limits])
    rules = [(f"record_above_{n}", F.col(f"_above_{n}"), F.col(f"_above_{n}") > 0) for n in record_limits]
    rules.append(("daily_negative", F.col("_sum"), F.col("_sum") < -1e-6))
    if high is not None:
        rules.append((f"daily_above_{high:.0f}", F.col("_sum"), F.col("_sum") > high + 1e-6))
    found = F.array_compact(F.array(*[F.when(broken, F.struct(F.lit(name).alias("rule"), n.alias("value"))) for name, n, broken in rules]))
    return days.select(*K, F.inline(found))


def daily_wrist_temperature(readings: DataFrame, low: float = -15.0, high: float = 15.0) -> DataFrame:
    """Mean and count of a day's valid wrist-temperature deviations, first reading per timestamp."""
    value = "temperature_diff_from_baseline"
    first = first_readings(_rows(readings, ["timestamp", value]), [*K, "timestamp"], K)
    v = mask_range(value, low, high)
    return first.groupBy(*K).agg(F.avg(v).alias(f"temp_{value}_mean"), F.count(v).alias(f"temp_{value}_n"))


def daily_respiration(nights: DataFrame) -> DataFrame:
    """Mean of each breathing measure per day. 0 stands for no estimate; a night sent twice counts once."""
    rows = nights.where(keys_present(K)).select(*K, "status", *[nan_to_null(m).alias(m) for m in BREATHING_MEASURES]).distinct()
    rows = rows.where(~F.col("status").eqNullSafe(F.lit("NO_DATA")))
    return rows.groupBy(*K).agg(*[F.avg(F.when(F.col(m) != 0, F.col(m))).alias(f"resp_{m}") for m in BREATHING_MEASURES])
