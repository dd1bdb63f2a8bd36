"""Raw-table and daily-panel quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import is_missing, keys_present, mask_range, nan_to_null
from paneljet.jobs.daily import (
    DAILY_EXERCISE_SQL, DAILY_GLUCOSE_SQL, DAILY_HEART_RATE_SQL, DAILY_HRV_SQL, DAILY_RESTING_HEART_RATE_SQL,
    SPINE_SENSOR_COLUMNS, SPINE_SENSOR_JOIN_SQL, sensor_days,
)
from paneljet.operators import daily as D
from paneljet.operators import quality as Q
from paneljet.operators.assemble import expected_coverage as coverage
from paneljet.operators.assemble import join_spine, spine_keys
from paneljet.operators.dedup import keep_first
from paneljet.operators.missingness import double_columns
from paneljet.sources.schemas import DAY_COLUMN, RAW_TABLES, SCHEMAS
from paneljet.sources.tables import read_table
from paneljet.spec import KEY, ORDER


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _named(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


SWEEP_RULES = {
    "daily_survey": lambda: ~keys_present(KEY) | (F.col("day_in_study") < 1),
    "resting_heart_rate": lambda: (nan_to_null("value") < 30) | (nan_to_null("value") > 120),
    "stress_score": lambda: (F.upper("status") == "NO_DATA") | (F.col("calculation_failed") == F.lit(True)),
    "active_zone_minutes": lambda: (nan_to_null("total_minutes") < 0) | (nan_to_null("total_minutes") > 1440),
}


def raw_table_quality_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, surplus duplicates at three grains and rule failures after keep-first."""
    parts = []
    for name, rule in SWEEP_RULES.items():
        df = read_table(spark, root, name)
        parts.append(_named(Q.duplicate_profile(df, rule=rule()), name))
    return _union(parts).withColumnsRenamed({
        "exact_surplus": "n_exact_dupes", "timestamp_surplus": "n_timestamp_dupes", "day_surplus": "n_day_dupes",
        "n_failing": "invalid_rows_flagged"})


INTRADAY = ("heart_rate", "glucose", "steps", "hrv_details", "active_zone_minutes")


def intraday_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    parts = [_named(Q.duplicate_profile(read_table(spark, root, n)), n) for n in INTRADAY]
    return _union(parts).select("table_name", F.col("n_rows").cast("bigint").alias("n_rows"),
                                "exact_surplus", "timestamp_surplus", "day_surplus")


COVERAGE_TABLES = ("heart_rate", "steps", "resting_heart_rate", "sleep_episodes", "exercise_log")


def expected_coverage(spark: SparkSession, root: str) -> DataFrame:
    spine = read_table(spark, root, "daily_survey")
    sensors = {n: (read_table(spark, root, n), DAY_COLUMN[n]) for n in COVERAGE_TABLES}
    return coverage(spine, sensors)


def invalid_state_screening(spark: SparkSession, root: str) -> DataFrame:
    hr = read_table(spark, root, "heart_rate")
    st = read_table(spark, root, "stress_score")
    bpm = nan_to_null("bpm")
    a = hr.groupBy().agg(F.count_if((bpm < 30) | (bpm > 230)).alias("invalidated_n")).select(
        F.lit("heart_rate").alias("table_name"), F.lit("bpm").alias("variable"),
        F.lit("outside_30_230").alias("rule"), "invalidated_n")
    b = st.groupBy().agg(
        F.count_if(~F.col("calculation_failed").eqNullSafe(F.lit(False))).alias("failed"),
        F.count_if(F.col("status").eqNullSafe(F.lit("NO_DATA"))).alias("no_data"))
    b = b.selectExpr("stack(2, 'calculation_failed', 'failed_or_null', failed, 'status', 'no_data', no_data) "
                     "AS (variable, rule, invalidated_n)").select(F.lit("stress_score").alias("table_name"), "*")
    return a.unionByName(b).withColumn("invalidated_n", F.col("invalidated_n").cast("bigint"))


def cleaner_effect(spark: SparkSession, root: str) -> DataFrame:
    hr = read_table(spark, root, "heart_rate")
    bpm = nan_to_null("bpm")
    return keep_first(hr, [*KEY, "timestamp"], count="_n").groupBy().agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_raw"), F.count(F.lit(1)).alias("n_after_dedup"),
        F.count_if((bpm < 30) | (bpm > 230)).alias("n_out_of_range"), F.count_if(bpm.isNull()).alias("n_null"))


HRV_COLUMNS = ("rmssd", "high_frequency", "low_frequency")


def hrv_near_zero_profile(spark: SparkSession, root: str) -> DataFrame:
    hrv = read_table(spark, root, "hrv_details").select(*HRV_COLUMNS)
    long = hrv.unpivot([], list(HRV_COLUMNS), "variable", "value").withColumn("value", nan_to_null("value"))
    v = F.col("value")
    out = long.groupBy("variable").agg(F.count(v).alias("n_total"), F.count_if(v == 0).alias("n_zero"),
                                       F.count_if(v < 1).alias("n_below_1"), F.min(v).alias("min_value"))

    def pct(c):
        return F.when(F.col("n_total") > 0, F.lit(100.0) * F.col(c) / F.col("n_total")).otherwise(F.lit(0.0))

    return out.select("variable", "n_total", F.col("n_zero").cast("bigint").alias("n_zero"),
                      pct("n_zero").alias("pct_zero"), F.col("n_below_1").cast("bigint").alias("n_below_1"),
                      pct("n_below_1").alias("pct_below_1"), "min_value")


def steps_threshold_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """All-record and per-participant counts in one pass (grouping sets via rollup)."""
    st = read_table(spark, root, "steps").select("id", nan_to_null("steps").alias("v"))
    v = F.col("v")
    out = st.rollup("id").agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_records"),
                              F.count_if(v < 0).cast("bigint").alias("n_negative"),
                              F.count_if(v > 5000).cast("bigint").alias("n_above_5000"),
                              F.count_if(v > 20000).cast("bigint").alias("n_above_20000"))
    out = out.where((F.col("_g") == 1) | F.col("id").isNotNull())
    level = F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("id"))
    return out.select(level.alias("level"), F.when(F.col("_g") == 0, F.col("id")).alias("id"),
                      "n_records", "n_negative", "n_above_5000", "n_above_20000")


def glucose_screen(spark: SparkSession, root: str) -> DataFrame:
    g = read_table(spark, root, "glucose").where(keys_present(KEY))
    v = nan_to_null("glucose_value")
    valid = F.when((v > 0.1) & (v <= 30), v)
    out = g.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(v.isNull()).cast("bigint").alias("n_null"),
        F.count_if(v <= 0.1).cast("bigint").alias("n_low"), F.count_if(v > 30).cast("bigint").alias("n_high"),
        F.avg(valid).alias("day_mean"), F.median(valid).alias("day_median"))
    high = F.coalesce(F.col("day_mean") > 15, F.lit(False)) | F.coalesce(F.col("day_median") > 15, F.lit(False))
    return out.withColumn("high_day", high)


def glucose_unit_suspects(spark: SparkSession, root: str, limit: float = 30.0, k: int = 10) -> DataFrame:
    g = read_table(spark, root, "glucose").select("id", nan_to_null("glucose_value").alias("glucose_value"), ORDER)
    g = g.where(F.col("id").isNotNull() & F.col("glucose_value").isNotNull())
    top = Q.top_k_per_group(g, "id", "glucose_value", k) \
        .withColumn("max_value", F.max("glucose_value").over(Window.partitionBy("id"))).where(F.col("max_value") > limit)
    return top.select("id", "max_value", "rank", "glucose_value")


def resting_hr_flag_direction(spark: SparkSession, root: str) -> DataFrame:
    d = D.daily_resting_heart_rate(read_table(spark, root, "resting_heart_rate"))
    v = F.col("rhr_value")
    flagged = d.where((v < 25) | (v > 120))
    return flagged.groupBy().agg(
        F.count(F.lit(1)).alias("n_flagged"), F.count_if(v < 25).cast("bigint").alias("n_below_25"),
        F.count_if(v > 120).cast("bigint").alias("n_above_120"), F.count_if(v < 30).cast("bigint").alias("n_below_30"),
        F.count_if(v > 150).cast("bigint").alias("n_above_150"), F.min(v).alias("min_flagged"),
        F.max(v).alias("max_flagged"))


TIMELINE_TABLES = ("daily_survey", "heart_rate", "steps", "glucose", "hrv_details")


def timeline_profile(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for n in TIMELINE_TABLES:
        t = read_table(spark, root, n).where(F.col("id").isNotNull())
        per_day = t.groupBy("id", "day_in_study").agg(F.count(F.lit(1)).alias("_rows"))
        per_id = per_day.groupBy("id").agg(
            F.min("day_in_study").alias("min_day"), F.max("day_in_study").alias("max_day"),
            F.count("day_in_study").alias("n_days"),
            F.max(F.when(F.col("day_in_study").isNotNull(), F.col("_rows"))).alias("max_rows_per_day"))
        parts.append(_named(per_id, n))
    return _union(parts)


def static_constancy(spark: SparkSession, root: str) -> DataFrame:
    b = read_table(spark, root, "body_measures")
    long = b.select("id", F.inline(F.array(
        F.struct(F.lit("height").alias("variable"), nan_to_null("height_2022").alias("v")),
        F.struct(F.lit("height").alias("variable"), nan_to_null("height_2024").alias("v")),
        F.struct(F.lit("weight").alias("variable"), nan_to_null("weight_2022").alias("v")),
        F.struct(F.lit("weight").alias("variable"), nan_to_null("weight_2024").alias("v")))))
    out = long.groupBy("id", "variable").agg(F.count_distinct("v").alias("n_distinct"))
    return out.where(F.col("n_distinct") > 1)


def duplicate_day_rows(spark: SparkSession, root: str) -> DataFrame:
    r = read_table(spark, root, "resting_heart_rate").drop(ORDER)
    return Q.rows_of_repeated_keys(r, KEY).select(*KEY, "value", "error", "n_in_key")


def _daily_panel_for_checks(spark, root):
    spine = spine_keys(read_table(spark, root, "daily_survey"))
    glu = D.daily_glucose(read_table(spark, root, "glucose")).select(*KEY, "glucose_median")
    return join_spine(spine, sensor_days(spark, root)).select(*KEY, *SPINE_SENSOR_COLUMNS) \
        .join(glu, list(KEY), "left")


def daily_range_flags(spark: SparkSession, root: str) -> DataFrame:
    p = _daily_panel_for_checks(spark, root)
    hr, st, rhr, g = F.col("hr_bpm_mean"), F.col("steps_daily"), F.col("rhr_value"), F.col("glucose_median")
    checks = {
        "hr_mean_out_of_range": (hr < 30) | (hr > 230),
        "steps_negative": st < 0,
        "steps_too_high": st > 200000,
        "rhr_out_of_range": (rhr < 25) | (rhr > 120),
        "glucose_out_of_range": (g <= 0) | (g > 30),
    }
    wide = p.groupBy().agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', {n}" for n in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) AS (check, n_flagged)") \
               .withColumn("n_flagged", F.col("n_flagged").cast("bigint"))


def daily_zero_scan(spark: SparkSession, root: str) -> DataFrame:
    rhr = D.daily_resting_heart_rate(read_table(spark, root, "resting_heart_rate"))
    glu = D.daily_glucose(read_table(spark, root, "glucose"))
    hrv = D.daily_hrv(read_table(spark, root, "hrv_details"))
    parts = [
        rhr.groupBy().agg(F.count_if(F.col("rhr_value") == 0).alias("rhr_value")).unpivot(
            [], ["rhr_value"], "variable", "n_zero"),
        glu.groupBy().agg(F.count_if(F.col("glucose_median") == 0).alias("glucose_median"),
                          F.count_if(F.col("glucose_mean") == 0).alias("glucose_mean")).unpivot(
            [], ["glucose_median", "glucose_mean"], "variable", "n_zero"),
        hrv.groupBy().agg(F.count_if(F.col("hrv_rmssd_mean") == 0).alias("hrv_rmssd_mean"),
                          F.count_if(F.col("hrv_rmssd_median") == 0).alias("hrv_rmssd_median")).unpivot(
            [], ["hrv_rmssd_mean", "hrv_rmssd_median"], "variable", "n_zero"),
    ]
    return _union(parts).withColumn("n_zero", F.col("n_zero").cast("bigint"))


def daily_consistency_flags(spark: SparkSession, root: str) -> DataFrame:
    ex = D.daily_exercise(read_table(spark, root, "exercise_log"))
    hrv = D.daily_hrv(read_table(spark, root, "hrv_details")).select(*KEY, "hrv_n_points")
    hr = D.daily_heart_rate(read_table(spark, root, "heart_rate"))
    glu = D.daily_glucose(read_table(spark, root, "glucose")).select(*KEY, "glucose_median", "glucose_n")
    # Finished days are shuffled, so that no task sorts the readings of several signals at once.
    ex, hrv, hr, glu = (days.hint("rebalance", *[F.col(k) for k in KEY]) for days in (ex, hrv, hr, glu))
    days = ex.join(hrv, list(KEY), "full").join(hr, list(KEY), "full").join(glu, list(KEY), "full")
    rules = {
        "workouts_without_duration": (F.col("exercise_workout_count") > 0)
        & (F.col("exercise_duration_minutes_sum").isNull() | (F.col("exercise_duration_minutes_sum") == 0)),
        "hrv_without_hr": F.col("hrv_n_points").isNotNull() & F.col("hr_bpm_n").isNull(),
        "glucose_few_points": F.col("glucose_median").isNotNull() & (F.coalesce("glucose_n", F.lit(0)) <= 5),
    }
    wide = days.groupBy().agg(*[F.count_if(c).alias(n) for n, c in rules.items()])
    stack = ", ".join(f"'{n}', {n}" for n in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, n_flagged)") \
               .withColumn("n_flagged", F.col("n_flagged").cast("bigint"))


def table_keys(name: str) -> list[str]:
    """Identifying columns of a raw table: participant, interval and its day column where present."""
    cols = [c.split(" ")[0] for c in SCHEMAS[name].split(", ")]
    return [c for c in ("id", "study_interval", DAY_COLUMN.get(name)) if c in cols]


def empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, rows missing in every column, and key-only rows with no values."""
    parts = [_named(Q.empty_row_counts(read_table(spark, root, n), table_keys(n)), n) for n in RAW_TABLES]
    return _union(parts)


def missing_across_tables(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for n in RAW_TABLES:
        t = read_table(spark, root, n).drop(ORDER)
        dbl = double_columns(t)
        cols = t.columns
        wide = t.groupBy().agg(F.count(F.lit(1)).alias("_rows"),
                               *[F.count_if(is_missing(c, c in dbl)).alias(f"_m{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(cols))
        long = wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) AS (variable, missing_count)")
        parts.append(_named(long, n))
    out = _union(parts).where(F.col("missing_count") > 0)
    return out.select("table_name", "variable", F.col("missing_count").cast("bigint").alias("missing_count"),
                      (F.lit(100.0) * F.col("missing_count") / F.col("_rows")).alias("missing_percent"))




# Reference SQL (DuckDB dialect) for the quality reports.
_K = "id, study_interval, day_in_study"
_KP = "id IS NOT NULL AND study_interval IS NOT NULL AND day_in_study IS NOT NULL"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _surplus_sql(table: str, ts: bool) -> str:
    ts_dupes = (f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_K}, timestamp FROM {table}))" if ts
                else "CAST(NULL AS BIGINT)")
    return (f"SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS ex, "
            f"{ts_dupes} AS ts, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_K} FROM {table})) AS dd "
            f"FROM {table}")


_SWEEP_SQL_RULES = {
    "daily_survey": (False, f"NOT ({_KP}) OR day_in_study < 1"),
    "resting_heart_rate": (False, f"{_nn('value')} < 30 OR {_nn('value')} > 120"),
    "stress_score": (False, "upper(status) = 'NO_DATA' OR calculation_failed = true"),
    "active_zone_minutes": (True, f"{_nn('total_minutes')} < 0 OR {_nn('total_minutes')} > 1440"),
}

RAW_TABLE_QUALITY_SWEEP_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, s.n_rows, s.ex AS n_exact_dupes, s.ts AS n_timestamp_dupes, s.dd AS n_day_dupes,
       (SELECT count(*) FILTER (WHERE coalesce({rule}, false)) FROM (
            SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM {t})
            QUALIFY row_number() OVER (PARTITION BY {_K}{', timestamp' if ts else ''} ORDER BY rn) = 1))
           AS invalid_rows_flagged
FROM ({_surplus_sql(t, ts)}) s""" for t, (ts, rule) in _SWEEP_SQL_RULES.items())

INTRADAY_DUPLICATE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, n_rows, ex AS exact_surplus, ts AS timestamp_surplus, dd AS day_surplus "
    f"FROM ({_surplus_sql(t, True)})" for t in INTRADAY)

EXPECTED_COVERAGE_SQL = f"""
WITH e AS (SELECT id, study_interval, count(DISTINCT day_in_study) AS expected_days FROM daily_survey
           WHERE {_KP} GROUP BY id, study_interval),
o AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{d}' AS day_col_used, id, study_interval, count(DISTINCT {d}) AS observed_days "
    f"FROM {t} WHERE id IS NOT NULL AND study_interval IS NOT NULL AND {d} IS NOT NULL GROUP BY id, study_interval"
    for t, d in [(t, DAY_COLUMN[t]) for t in COVERAGE_TABLES]) + """),
n AS (""" + " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{DAY_COLUMN[t]}' AS day_col_used" for t in COVERAGE_TABLES) + """)
SELECT n.table_name, e.id, e.study_interval, e.expected_days, coalesce(o.observed_days, 0) AS observed_days,
       100.0 * coalesce(o.observed_days, 0) / e.expected_days AS coverage_pct, n.day_col_used
FROM e CROSS JOIN n LEFT JOIN o ON o.table_name = n.table_name AND o.id = e.id AND o.study_interval = e.study_interval
"""

INVALID_STATE_SCREENING_SQL = f"""
SELECT 'heart_rate' AS table_name, 'bpm' AS variable, 'outside_30_230' AS rule,
       count(*) FILTER (WHERE {_nn('bpm')} < 30 OR {_nn('bpm')} > 230) AS invalidated_n FROM heart_rate
UNION ALL SELECT 'stress_score', 'calculation_failed', 'failed_or_null',
       count(*) FILTER (WHERE calculation_failed IS DISTINCT FROM false) FROM stress_score
UNION ALL SELECT 'stress_score', 'status', 'no_data', count(*) FILTER (WHERE status = 'NO_DATA') FROM stress_score
"""

CLEANER_EFFECT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM heart_rate),
k AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY {_K}, timestamp ORDER BY rn) = 1)
SELECT (SELECT count(*) FROM heart_rate) AS n_raw, count(*) AS n_after_dedup,
       count(*) FILTER (WHERE {_nn('bpm')} < 30 OR {_nn('bpm')} > 230) AS n_out_of_range,
       count(*) FILTER (WHERE bpm IS NULL OR isnan(bpm)) AS n_null FROM k
"""

HRV_NEAR_ZERO_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS variable, count({_nn(c)}) AS n_total, count(*) FILTER (WHERE {c} = 0) AS n_zero,
       CASE WHEN count({_nn(c)}) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} = 0) / count({_nn(c)}) ELSE 0 END
           AS pct_zero,
       count(*) FILTER (WHERE {_nn(c)} < 1) AS n_below_1,
       CASE WHEN count({_nn(c)}) > 0 THEN 100.0 * count(*) FILTER (WHERE {_nn(c)} < 1) / count({_nn(c)}) ELSE 0 END
           AS pct_below_1,
       min({_nn(c)}) AS min_value FROM hrv_details""" for c in HRV_COLUMNS)

STEPS_THRESHOLD_EXCEEDANCE_SQL = f"""
SELECT 'all' AS level, CAST(NULL AS BIGINT) AS id, count(*) AS n_records,
       count(*) FILTER (WHERE {_nn('steps')} < 0) AS n_negative,
       count(*) FILTER (WHERE {_nn('steps')} > 5000) AS n_above_5000,
       count(*) FILTER (WHERE {_nn('steps')} > 20000) AS n_above_20000 FROM steps
UNION ALL
SELECT 'id', id, count(*), count(*) FILTER (WHERE {_nn('steps')} < 0), count(*) FILTER (WHERE {_nn('steps')} > 5000),
       count(*) FILTER (WHERE {_nn('steps')} > 20000) FROM steps WHERE id IS NOT NULL GROUP BY id
"""

GLUCOSE_SCREEN_SQL = f"""
WITH g AS (SELECT {_K}, {_nn('glucose_value')} AS v FROM glucose WHERE {_KP}),
a AS (SELECT {_K}, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
             count(*) FILTER (WHERE v <= 0.1) AS n_low, count(*) FILTER (WHERE v > 30) AS n_high,
             avg(v) FILTER (WHERE v > 0.1 AND v <= 30) AS day_mean,
             quantile_cont(v, 0.5) FILTER (WHERE v > 0.1 AND v <= 30) AS day_median FROM g GROUP BY {_K})
SELECT *, coalesce(day_mean > 15, false) OR coalesce(day_median > 15, false) AS high_day FROM a
"""

GLUCOSE_UNIT_SUSPECTS_SQL = f"""
WITH g AS (SELECT id, {_nn('glucose_value')} AS v FROM glucose WHERE id IS NOT NULL AND {_nn('glucose_value')} IS NOT NULL),
m AS (SELECT id, max(v) AS max_value FROM g GROUP BY id HAVING max(v) > 30),
r AS (SELECT g.id, m.max_value, CAST(row_number() OVER (PARTITION BY g.id ORDER BY g.v DESC) AS INTEGER) AS rank,
             g.v AS glucose_value FROM g JOIN m USING (id))
SELECT * FROM r WHERE rank <= 10
"""

TIMELINE_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, id, min(day_in_study) AS min_day, max(day_in_study) AS max_day,
       count(DISTINCT day_in_study) AS n_days, max(c) FILTER (WHERE day_in_study IS NOT NULL) AS max_rows_per_day
FROM (SELECT id, day_in_study, count(*) AS c FROM {t} WHERE id IS NOT NULL GROUP BY id, day_in_study) GROUP BY id"""
                                         for t in TIMELINE_TABLES)

STATIC_CONSTANCY_SQL = f"""
WITH l AS (SELECT id, 'height' AS variable, {_nn('height_2022')} AS v FROM body_measures
           UNION ALL SELECT id, 'height', {_nn('height_2024')} FROM body_measures
           UNION ALL SELECT id, 'weight', {_nn('weight_2022')} FROM body_measures
           UNION ALL SELECT id, 'weight', {_nn('weight_2024')} FROM body_measures)
SELECT id, variable, count(DISTINCT v) AS n_distinct FROM l GROUP BY id, variable HAVING count(DISTINCT v) > 1
"""

DUPLICATE_DAY_ROWS_SQL = f"""
SELECT * FROM (SELECT {_K}, value, error, count(*) OVER (PARTITION BY {_K}) AS n_in_key FROM resting_heart_rate)
WHERE n_in_key > 1
"""

MISSING_ACROSS_TABLES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS variable, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if ty.startswith('DOUBLE') else ''}) AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if ty.startswith('DOUBLE') else ''}) / count(*) "
    f"AS missing_percent FROM {t}"
    for t in RAW_TABLES for c, ty in [f.split(" ", 1) for f in SCHEMAS[t].split(", ")]) + ") WHERE missing_count > 0"

RESTING_HR_FLAG_DIRECTION_SQL = f"""
WITH d AS ({DAILY_RESTING_HEART_RATE_SQL}), f AS (SELECT rhr_value AS v FROM d WHERE rhr_value < 25 OR rhr_value > 120)
SELECT count(*) AS n_flagged, count(*) FILTER (WHERE v < 25) AS n_below_25, count(*) FILTER (WHERE v > 120) AS n_above_120,
       count(*) FILTER (WHERE v < 30) AS n_below_30, count(*) FILTER (WHERE v > 150) AS n_above_150,
       min(v) AS min_flagged, max(v) AS max_flagged FROM f
"""

DAILY_RANGE_FLAGS_SQL = f"""
WITH p AS ({SPINE_SENSOR_JOIN_SQL}), g AS ({DAILY_GLUCOSE_SQL}),
j AS (SELECT p.*, g.glucose_median FROM p LEFT JOIN g USING (id, study_interval, day_in_study))
SELECT 'hr_mean_out_of_range' AS "check", count(*) FILTER (WHERE hr_bpm_mean < 30 OR hr_bpm_mean > 230) AS n_flagged FROM j
UNION ALL SELECT 'steps_negative', count(*) FILTER (WHERE steps_daily < 0) FROM j
UNION ALL SELECT 'steps_too_high', count(*) FILTER (WHERE steps_daily > 200000) FROM j
UNION ALL SELECT 'rhr_out_of_range', count(*) FILTER (WHERE rhr_value < 25 OR rhr_value > 120) FROM j
UNION ALL SELECT 'glucose_out_of_range', count(*) FILTER (WHERE glucose_median <= 0 OR glucose_median > 30) FROM j
"""

DAILY_ZERO_SCAN_SQL = f"""
WITH r AS ({DAILY_RESTING_HEART_RATE_SQL}), g AS ({DAILY_GLUCOSE_SQL}), h AS ({DAILY_HRV_SQL})
SELECT 'rhr_value' AS variable, count(*) FILTER (WHERE rhr_value = 0) AS n_zero FROM r
UNION ALL SELECT 'glucose_median', count(*) FILTER (WHERE glucose_median = 0) FROM g
UNION ALL SELECT 'glucose_mean', count(*) FILTER (WHERE glucose_mean = 0) FROM g
UNION ALL SELECT 'hrv_rmssd_mean', count(*) FILTER (WHERE hrv_rmssd_mean = 0) FROM h
UNION ALL SELECT 'hrv_rmssd_median', count(*) FILTER (WHERE hrv_rmssd_median = 0) FROM h
"""

DAILY_CONSISTENCY_FLAGS_SQL = f"""
WITH e AS ({DAILY_EXERCISE_SQL}), v AS ({DAILY_HRV_SQL}), h AS ({DAILY_HEART_RATE_SQL}), g AS ({DAILY_GLUCOSE_SQL}),
j AS (SELECT * FROM e FULL JOIN v USING (id, study_interval, day_in_study)
      FULL JOIN h USING (id, study_interval, day_in_study) FULL JOIN g USING (id, study_interval, day_in_study))
SELECT 'workouts_without_duration' AS rule, count(*) FILTER (WHERE exercise_workout_count > 0
       AND (exercise_duration_minutes_sum IS NULL OR exercise_duration_minutes_sum = 0)) AS n_flagged FROM j
UNION ALL SELECT 'hrv_without_hr', count(*) FILTER (WHERE hrv_n_points IS NOT NULL AND hr_bpm_n IS NULL) FROM j
UNION ALL SELECT 'glucose_few_points',
       count(*) FILTER (WHERE glucose_median IS NOT NULL AND coalesce(glucose_n, 0) <= 5) FROM j
"""


def _sql_missing(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "DOUBLE" else f"{c} IS NULL"


def _empty_rows_sql(name: str) -> str:
    typed = [f.split(" ") for f in SCHEMAS[name].split(", ")]
    keys = table_keys(name)
    every = " AND ".join(_sql_missing(c, t) for c, t in typed)
    values = " AND ".join(_sql_missing(c, t) for c, t in typed if c not in keys)
    return (f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE {every}) AS n_empty_rows, "
            f"count(*) FILTER (WHERE {values}) AS n_key_only_rows FROM {name}")


EMPTY_ROWS_SQL = " UNION ALL ".join(_empty_rows_sql(n) for n in RAW_TABLES)


def resting_hr_extremes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` lowest and the ``k`` highest daily resting heart rates outside the soft range."""
    d = D.daily_resting_heart_rate(read_table(spark, root, "resting_heart_rate")).select(*KEY, "rhr_value")
    flagged = d.where((F.col("rhr_value") < 25) | (F.col("rhr_value") > 120))
    ends = []
    for direction, order in (("lowest", F.asc("rhr_value")), ("highest", F.desc("rhr_value"))):
        rank = F.row_number().over(Window.partitionBy("direction").orderBy(order, *KEY))
        top = flagged.orderBy(order, *KEY).limit(k).withColumn("direction", F.lit(direction))
        ends.append(top.select("direction", rank.alias("rank"), *KEY, "rhr_value"))
    return ends[0].unionByName(ends[1])
