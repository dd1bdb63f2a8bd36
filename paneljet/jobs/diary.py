"""Diary (spine) jobs: ingest, labels, codes, onsets, eligibility and hormone logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import (
    is_bleeding, keys_present, nan_to_null, ordinal_code, period_label, safe_log,
)
from paneljet.jobs.daily import DAILY_HEART_RATE_SQL, DAILY_HRV_SQL, DAILY_RESTING_HEART_RATE_SQL
from paneljet.operators import daily as D
from paneljet.operators.clean import normalise_missing_tokens, spine_rules
from paneljet.operators import missingness as M
from paneljet.operators import sequence as S
from paneljet.operators.phases import estimate_phases
from paneljet.operators.symptoms import cycle_temperature_shift, next_day_network, phase_levels
from paneljet.operators.percentiles import column_percentiles
from paneljet.sources import sinks
from paneljet.sources.schemas import SCHEMAS
from paneljet.sources.tables import read_table
from paneljet.spec import KEY, ORDER

SURVEY_VARIABLES = presets.HORMONES + presets.SELF_REPORT


def survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_survey")


def ingest_daily_survey(spark: SparkSession, root: str) -> DataFrame:
    """Clean the diary export into the spine table and quarantine rows with bad keys."""
    cols = [f.split(" ")[0] for f in SCHEMAS["daily_survey"].split(", ")]
    clean = normalise_missing_tokens(survey(spark, root).drop(ORDER))
    rules = spine_rules()
    bad = F.lit(False)
    for cond in rules.values():
        bad = bad | F.coalesce(cond, F.lit(False))
    run = sinks.fresh_dir(sinks.job_dir(spark, "ingest_daily_survey", root))
    sinks.write_quarantine(clean.where(bad), rules, f"{run}/quarantine")
    return sinks.write_and_reload(spark, clean.where(~bad).select(*cols), f"{run}/spine")


def survey_ordinal_codes(spark: SparkSession, root: str) -> DataFrame:
    s = survey(spark, root)
    return s.select(*KEY, *[ordinal_code(c).alias(f"{c}__ord") for c in presets.ORDINAL_COLUMNS])


def bleeding_state(spark: SparkSession, root: str) -> DataFrame:
    return survey(spark, root).select(*KEY, "flow_volume", is_bleeding("flow_volume").alias("is_bleeding"))


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    return survey(spark, root).select(*KEY, period_label("day_in_study").alias("period"))


def first_days(spark: SparkSession, root: str) -> DataFrame:
    return D.daily_first(survey(spark, root))


def cycle_onsets(spark: SparkSession, root: str) -> DataFrame:
    return S.cycle_onsets(first_days(spark, root)).select(*KEY, "cycle_start_flag")


def _survey_ids(spark, root):
    return survey(spark, root).select("id").where(F.col("id").isNotNull()).distinct()


def eligible_participants(spark: SparkSession, root: str) -> DataFrame:
    """Cycle starts per participant; writes the diary rows of kept participants."""
    counts = S.eligible_participants(first_days(spark, root), _survey_ids(spark, root))
    run = sinks.fresh_dir(sinks.job_dir(spark, "eligible_participants", root))
    counts = sinks.write_and_reload(spark, counts, f"{run}/counts")
    kept = survey(spark, root).drop(ORDER).join(counts.where("keep").select("id"), "id", "left_semi")
    sinks.write_parquet(kept, f"{run}/kept_rows")
    return counts.select("id", "n_menses_starts", "keep")


def onset_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return S.onset_cohorts(first_days(spark, root), _survey_ids(spark, root)).select("id", "n_cycle_starts", "keep")


def hormone_log_stats(df: DataFrame, cols=presets.HORMONES) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_total")]
    for c in cols:
        v = nan_to_null(c)
        aggs += [F.count_if(v.isNull()).alias(f"{c}__na"), F.count_if(v <= 0).alias(f"{c}__np"),
                 F.avg(safe_log(c)).alias(f"{c}__lm")]
    wide = df.groupBy().agg(*aggs)
    stack = ", ".join(f"'{c}', {c}__na, {c}__np, {c}__lm" for c in cols)
    long = wide.selectExpr("n_total", f"stack({len(cols)}, {stack}) AS (variable, na, np, log_mean)")
    return long.select("variable", F.col("n_total").cast("bigint").alias("n_total"),
                       F.col("na").cast("bigint").alias("n_na_before"),
                       F.col("np").cast("bigint").alias("n_nonpositive_to_nan"),
                       (F.col("na") + F.col("np")).cast("bigint").alias("n_na_after"), "log_mean")


def hormone_log_transform(spark: SparkSession, root: str) -> DataFrame:
    """Natural-log hormones (non-positive -> null); writes the logged diary table."""
    s = survey(spark, root).drop(ORDER)
    logged = s.select(*[safe_log(c).alias(c) if c in presets.HORMONES else F.col(c) for c in s.columns])
    run = sinks.fresh_dir(sinks.job_dir(spark, "hormone_log_transform", root))
    sinks.write_parquet(logged, f"{run}/logged_survey")
    return hormone_log_stats(s)


def label_value_counts(spark: SparkSession, root: str) -> DataFrame:
    s = survey(spark, root)
    text = [c for c, t in s.dtypes if t == "string"]
    long = s.unpivot([], text, "variable", "label").where(F.col("label").isNotNull())
    return long.groupBy("variable", "label").agg(F.count(F.lit(1)).alias("n"))


def hormone_log_domain(spark: SparkSession, root: str) -> DataFrame:
    s = survey(spark, root).select(*KEY, *presets.HORMONES)
    long = s.unpivot(list(KEY), list(presets.HORMONES), "variable", "value")
    return long.where(F.col("value") <= 0)


def numeric_issues(spark: SparkSession, root: str) -> DataFrame:
    """Missing share, infinities, signs and interpolated range percentiles of the hormone columns."""
    s = survey(spark, root).select(*presets.HORMONES)
    long = s.unpivot([], list(presets.HORMONES), "variable", "value")
    v = F.col("value")
    finite = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    counts = long.groupBy("variable").agg(
        (F.count_if(v.isNull() | F.isnan(v)) / F.count(F.lit(1))).alias("missing_frac"),
        F.count_if(F.abs(v) == F.lit(float("inf"))).cast("bigint").alias("n_inf"),
        F.count_if(v < 0).cast("bigint").alias("n_neg"),
        F.count_if(v == 0).cast("bigint").alias("n_zero"),
        F.min(finite).alias("min"), F.max(finite).alias("max"))
    pct = column_percentiles(long.select("variable", finite.alias("value")), ["variable"], "value",
                            [0.5, 0.95], ["p50", "p95"])
    out = counts.join(pct, "variable", "left")
    return out.select("variable", "missing_frac", "n_inf", "n_neg", "n_zero", "min", "p50", "p95", "max")


def missing_by_column(spark: SparkSession, root: str) -> DataFrame:
    s = survey(spark, root).drop(ORDER)
    return M.missing_by_column(s)


def missing_by_participant(spark: SparkSession, root: str) -> DataFrame:
    return M.missing_by_participant(survey(spark, root), SURVEY_VARIABLES)


def missing_by_phase(spark: SparkSession, root: str) -> DataFrame:
    return M.missing_by_phase(survey(spark, root), SURVEY_VARIABLES)


def missing_threshold_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.missing_threshold_summary(survey(spark, root), presets.HORMONES)


COMPLETE_DAY_VARIABLES = ("moodswing", "fatigue", "cramps", "flow_volume", "sleepissue")


def complete_day_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return M.complete_day_eligibility(first_days(spark, root), COMPLETE_DAY_VARIABLES)


def missing_entity_day_grid(spark: SparkSession, root: str) -> DataFrame:
    return M.missing_entity_day_grid(survey(spark, root), SURVEY_VARIABLES)


def missing_over_time(spark: SparkSession, root: str) -> DataFrame:
    return M.missing_over_time(survey(spark, root), SURVEY_VARIABLES)


def missing_period_box(spark: SparkSession, root: str) -> DataFrame:
    s = M.row_missing_share(survey(spark, root), SURVEY_VARIABLES)
    s = s.select(period_label("day_in_study").alias("period"), "row_share").where(F.col("period").isNotNull())
    return M.box_numbers(s, "period", "row_share")


def phase_balance(spark: SparkSession, root: str) -> DataFrame:
    return M.phase_balance(survey(spark, root))


def block_overlap(spark: SparkSession, root: str) -> DataFrame:
    days = first_days(spark, root)
    hr = D.daily_heart_rate(read_table(spark, root, "heart_rate")).select(*KEY, "hr_bpm_mean")
    rhr = D.daily_resting_heart_rate(read_table(spark, root, "resting_heart_rate")).select(*KEY, "rhr_value")
    hrv = D.daily_hrv(read_table(spark, root, "hrv_details")).select(*KEY, "hrv_rmssd_mean")
    joined = days.join(hr, list(KEY), "left").join(rhr, list(KEY), "left").join(hrv, list(KEY), "left")
    return M.block_overlap(joined, presets.SELF_REPORT, ("hr_bpm_mean", "rhr_value", "hrv_rmssd_mean"))


def complete_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Complete cycles per participant; writes the diary days with their day of the cycle."""
    run = sinks.fresh_dir(sinks.job_dir(spark, "complete_cycles", root))
    days = S.with_cycle_days(S.cycle_onsets(first_days(spark, root)))
    return S.complete_cycles(sinks.write_and_reload(spark, days, f"{run}/cycle_days"))


def coded_symptoms(spark: SparkSession, root: str) -> DataFrame:
    """Key, phase and the code of each self-rated label per person-day of the cleaned diary."""
    clean = normalise_missing_tokens(survey(spark, root)).where(keys_present(KEY) & (F.col("day_in_study") >= 1))
    return D.daily_first(clean.select(*KEY, "phase", *presets.ORDINAL_COLUMNS, ORDER)) \
        .select(*KEY, "phase", *[ordinal_code(c).alias(f"{c}__ord") for c in presets.ORDINAL_COLUMNS])


def _symptom_values(spark: SparkSession, root: str) -> DataFrame:
    values = coded_symptoms(spark, root).unpivot([*KEY, "phase"], [f"{c}__ord" for c in presets.ORDINAL_COLUMNS], "variable", "value")
    return values.where(F.col("value").isNotNull())


def symptom_dynamics(spark: SparkSession, root: str) -> DataFrame:
    """Level, spread, instability and carry-over of each participant's coded symptoms."""
    return S.day_to_day(_symptom_values(spark, root).drop("phase"))


def symptom_phase_model(spark: SparkSession, root: str) -> DataFrame:
    """Mean level of each symptom per cycle phase, with a level of their own for every person."""
    return phase_levels(_symptom_values(spark, root))


NETWORK_SYMPTOMS = ("moodswing__ord", "fatigue__ord", "cramps__ord", "flow_volume__ord", "sleepissue__ord")


def symptom_network(spark: SparkSession, root: str, symptoms=NETWORK_SYMPTOMS) -> DataFrame:
    """Which symptoms go with which symptoms of the next day, within people."""
    return next_day_network(coded_symptoms(spark, root), symptoms)


def temperature_shift(spark: SparkSession, root: str, min_days: int = 3) -> DataFrame:
    """Day of each complete cycle on which wrist temperature rises for good, as a sign of ovulation."""
    temperatures = D.daily_wrist_temperature(read_table(spark, root, "wrist_temperature"))
    return cycle_temperature_shift(complete_cycles(spark, root), temperatures, "temp_temperature_diff_from_baseline_mean", min_days=min_days)


def phase_estimates(spark: SparkSession, root: str) -> DataFrame:
    """The likeliest cycle phase of every diary day, so that days without a label can enter the phase analyses."""
    return estimate_phases(first_days(spark, root).select(*KEY, "phase"))


# Reference SQL (DuckDB dialect) stating what each diary job returns. File
# order is the scan order, numbered with row_number() over ().
_K = "id, study_interval, day_in_study"
_KP = "id IS NOT NULL AND study_interval IS NOT NULL AND day_in_study IS NOT NULL"
_SURVEY_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["daily_survey"].split(", ")]
_DOUBLES = {"lh", "estrogen", "pdg"}


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"({c} IS NULL)"


def _sql_label(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_ORD_CASE = "CASE lower({c}) " + " ".join(
    f"WHEN {_sql_label(k)} THEN {v}" for k, v in presets.ORDINAL_CODES.items()) + " END"
_BLEED = ("CASE WHEN {c} IS NULL THEN false WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') IN ("
          + ", ".join(_sql_label(x) for x in presets.OFF_FLOW_LABELS) + ") THEN false ELSE true END")

SURVEY_ORDINAL_CODES_SQL = f"SELECT {_K}, " + ", ".join(
    f"CAST({_ORD_CASE.format(c=c)} AS INTEGER) AS {c}__ord" for c in presets.ORDINAL_COLUMNS) + " FROM daily_survey"

BLEEDING_STATE_SQL = f"SELECT {_K}, flow_volume, {_BLEED.format(c='flow_volume')} AS is_bleeding FROM daily_survey"

PERIOD_LABELS_SQL = f"""
SELECT {_K}, CASE WHEN day_in_study > 0 AND day_in_study <= 30 THEN 'Month 1'
                  WHEN day_in_study > 30 AND day_in_study <= 60 THEN 'Month 2'
                  WHEN day_in_study > 60 AND day_in_study <= 90 THEN 'Month 3' END AS period
FROM daily_survey
"""

DAILY_SURVEY_FIRST_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM daily_survey)
SELECT {_K}, """ + ", ".join(
    f"first({c} ORDER BY rn) FILTER (WHERE NOT {_sql_missing(c)}) AS {c}"
    for c in _SURVEY_COLUMNS if c not in KEY) + f"""
FROM r WHERE {_KP} GROUP BY {_K}
"""

_FIRST_FLOW = f"""
WITH r AS (SELECT *, row_number() OVER () AS rn FROM daily_survey),
d AS (SELECT {_K}, first(flow_volume ORDER BY rn) FILTER (WHERE flow_volume IS NOT NULL) AS flow_volume
      FROM r WHERE {_KP} GROUP BY {_K}),
b AS (SELECT *, {_BLEED.format(c='flow_volume')} AS bl FROM d)
"""

CYCLE_ONSETS_SQL = _FIRST_FLOW + f"""
SELECT {_K}, CAST(bl AND NOT coalesce(lag(bl) OVER (PARTITION BY id, study_interval ORDER BY day_in_study), false)
                  AS INTEGER) AS cycle_start_flag FROM b
"""

ELIGIBLE_PARTICIPANTS_SQL = _FIRST_FLOW + f""",
f AS (SELECT id, CAST(bl AND NOT coalesce(lag(bl) OVER (PARTITION BY id, study_interval ORDER BY day_in_study),
                                        false) AS INTEGER) AS flag FROM b),
s AS (SELECT id, sum(flag) AS n FROM f GROUP BY id),
ids AS (SELECT DISTINCT id FROM daily_survey WHERE id IS NOT NULL)
SELECT ids.id, CAST(coalesce(s.n, 0) AS BIGINT) AS n_menses_starts, coalesce(s.n, 0) >= 3 AS keep
FROM ids LEFT JOIN s USING (id)
"""

ONSET_COHORTS_SQL = _FIRST_FLOW + f""",
f AS (SELECT id, CAST(bl AND NOT coalesce(lag(bl) OVER (PARTITION BY id ORDER BY study_interval, day_in_study),
                                        false) AS INTEGER) AS flag FROM b),
s AS (SELECT id, sum(flag) AS n FROM f GROUP BY id),
ids AS (SELECT DISTINCT id FROM daily_survey WHERE id IS NOT NULL)
SELECT ids.id, CAST(coalesce(s.n, 0) AS BIGINT) AS n_cycle_starts, coalesce(s.n, 0) >= 3 AS keep
FROM ids LEFT JOIN s USING (id)
"""

HORMONE_LOG_TRANSFORM_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS variable, count(*) AS n_total, count(*) FILTER (WHERE {_sql_missing(c)}) AS n_na_before,
       count(*) FILTER (WHERE {c} <= 0) AS n_nonpositive_to_nan,
       count(*) FILTER (WHERE {_sql_missing(c)} OR {c} <= 0) AS n_na_after,
       avg(CASE WHEN {c} > 0 AND NOT isnan({c}) THEN ln({c}) END) AS log_mean FROM daily_survey""" for c in presets.HORMONES)

_TEXT = [c for c in _SURVEY_COLUMNS if c in ("phase",) + presets.SELF_REPORT]
LABEL_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS variable, {c} AS label, count(*) AS n FROM daily_survey WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in _TEXT)

HORMONE_LOG_DOMAIN_SQL = " UNION ALL ".join(
    f"SELECT {_K}, '{c}' AS variable, {c} AS value FROM daily_survey WHERE {c} <= 0" for c in presets.HORMONES)

NUMERIC_ISSUES_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS variable, avg(CASE WHEN {_sql_missing(c)} THEN 1.0 ELSE 0.0 END) AS missing_frac,
       count(*) FILTER (WHERE isinf({c})) AS n_inf, count(*) FILTER (WHERE {c} < 0) AS n_neg,
       count(*) FILTER (WHERE {c} = 0) AS n_zero,
       min({c}) FILTER (WHERE isfinite({c})) AS min,
       quantile_cont({c}, 0.5) FILTER (WHERE isfinite({c})) AS p50,
       quantile_cont({c}, 0.95) FILTER (WHERE isfinite({c})) AS p95,
       max({c}) FILTER (WHERE isfinite({c})) AS max FROM daily_survey""" for c in presets.HORMONES)

MISSING_BY_COLUMN_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS variable, count(*) FILTER (WHERE NOT {_sql_missing(c)}) AS n_present,
       count(*) FILTER (WHERE {_sql_missing(c)}) AS n_missing,
       count(*) FILTER (WHERE {_sql_missing(c)}) / count(*) AS missing_share,
       count(*) FILTER (WHERE {_sql_missing(c)}) / count(*) > 0.40 AS high_missing FROM daily_survey"""
                                   for c in _SURVEY_COLUMNS)

_VARS = list(SURVEY_VARIABLES)
_SHARE_LONG = " UNION ALL ".join(
    f"SELECT {{g}}, '{c}' AS variable, avg(CASE WHEN {_sql_missing(c)} THEN 1.0 ELSE 0.0 END) AS missing_share "
    f"FROM daily_survey WHERE {{w}} GROUP BY {{g}}" for c in _VARS)

MISSING_BY_PARTICIPANT_SQL = f"""
WITH l AS ({_SHARE_LONG.format(g='id', w='id IS NOT NULL')})
SELECT id, variable, missing_share, avg(missing_share) OVER (PARTITION BY id) AS mean_missing_share,
       avg(missing_share) OVER (PARTITION BY id) > 0.40 AS high_missing FROM l
"""

MISSING_BY_PHASE_SQL = f"""
WITH l AS ({_SHARE_LONG.format(g='phase', w='phase IS NOT NULL')}),
m AS (SELECT variable, avg(missing_share) AS variable_mean_share FROM l GROUP BY variable),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY variable_mean_share DESC) AS INTEGER) AS variable_rank FROM m)
SELECT l.phase, l.variable, l.missing_share, r.variable_mean_share, r.variable_rank FROM l JOIN r USING (variable)
"""

MISSING_THRESHOLD_SUMMARY_SQL = f"""
WITH l AS ({" UNION ALL ".join(
    f"SELECT id, study_interval, '{c}' AS variable, avg(CASE WHEN {_sql_missing(c)} THEN 1.0 ELSE 0.0 END) AS s "
    f"FROM daily_survey GROUP BY id, study_interval" for c in presets.HORMONES)}),
t AS (SELECT unnest([0.5, 0.8, 0.95])::DOUBLE AS threshold)
SELECT variable, threshold, count(*) FILTER (WHERE s >= threshold) AS n_groups,
       100.0 * count(*) FILTER (WHERE s >= threshold) / count(*) AS pct_groups
FROM l, t GROUP BY variable, threshold
"""

_ROW_SHARE = "(" + " + ".join(f"CASE WHEN {_sql_missing(c)} THEN 1.0 ELSE 0.0 END" for c in _VARS) + f") / {len(_VARS)}"

COMPLETE_DAY_ELIGIBILITY_SQL = DAILY_SURVEY_FIRST_SQL.join(["WITH d AS (", ")"]) + """
SELECT id, count(*) AS n_days,
       count(*) FILTER (WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in COMPLETE_DAY_VARIABLES) + """) AS n_complete_days,
       1 - count(*) FILTER (WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in COMPLETE_DAY_VARIABLES) + """) / count(*)
           AS proportion_missing,
       count(*) < 30 AS fails_min_days,
       (1 - count(*) FILTER (WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in COMPLETE_DAY_VARIABLES) + """) / count(*)) > 0.50
           OR count(*) < 30 AS exclude_primary,
       (1 - count(*) FILTER (WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in COMPLETE_DAY_VARIABLES) + """) / count(*)) > 0.40
           OR count(*) < 30 AS exclude_sensitivity
FROM d GROUP BY id
"""

MISSING_ENTITY_DAY_GRID_SQL = f"""
WITH s AS (SELECT id, day_in_study, avg({_ROW_SHARE}) AS mean_missing_share FROM daily_survey
           WHERE id IS NOT NULL GROUP BY id, day_in_study),
g AS (SELECT DISTINCT id, CAST(unnest(range(1, 91)) AS INTEGER) AS day_in_study FROM daily_survey WHERE id IS NOT NULL)
SELECT g.id, g.day_in_study, s.mean_missing_share FROM g LEFT JOIN s USING (id, day_in_study)
"""

MISSING_OVER_TIME_SQL = f"""
SELECT day_in_study, count(*) AS n_rows, avg({_ROW_SHARE}) AS mean_missing_share FROM daily_survey
WHERE day_in_study IS NOT NULL GROUP BY day_in_study
"""

MISSING_PERIOD_BOX_SQL = f"""
WITH p AS (SELECT CASE WHEN day_in_study > 0 AND day_in_study <= 30 THEN 'Month 1'
                       WHEN day_in_study > 30 AND day_in_study <= 60 THEN 'Month 2'
                       WHEN day_in_study > 60 AND day_in_study <= 90 THEN 'Month 3' END AS period,
                  {_ROW_SHARE} AS v FROM daily_survey),
q AS (SELECT period, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM p WHERE period IS NOT NULL GROUP BY period)
SELECT q.period, q1, median, q3, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM p JOIN q USING (period) GROUP BY q.period, q1, median, q3
"""

PHASE_BALANCE_SQL = """
SELECT phase, count(*) AS n_days, count(DISTINCT id) AS n_participants, count(*) / count(DISTINCT id)
       AS days_per_participant FROM daily_survey WHERE phase IS NOT NULL GROUP BY phase
"""

BLOCK_OVERLAP_SQL = DAILY_SURVEY_FIRST_SQL.join(["WITH d AS (", ")"]) + """,
hr AS (""" + DAILY_HEART_RATE_SQL + """),
rhr AS (""" + DAILY_RESTING_HEART_RATE_SQL + """),
hrv AS (""" + DAILY_HRV_SQL + """)
SELECT id, count(*) AS n_days, count(*) FILTER (WHERE (""" + " OR ".join(
    f"{c} IS NOT NULL" for c in presets.SELF_REPORT) + """) AND (hr_bpm_mean IS NOT NULL OR rhr_value IS NOT NULL
    OR hrv_rmssd_mean IS NOT NULL)) AS n_overlap_days
FROM d LEFT JOIN hr USING (id, study_interval, day_in_study) LEFT JOIN rhr USING (id, study_interval, day_in_study)
LEFT JOIN hrv USING (id, study_interval, day_in_study) GROUP BY id
"""

INGEST_DAILY_SURVEY_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {c} IN (" + ", ".join(_sql_label(t) for t in presets.NA_TOKENS) + f") THEN NULL ELSE {c} END AS {c}")
    if t.startswith("STRING") else (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if t.startswith("DOUBLE")
                                    else c)
    for c, t in [f.split(" ", 1) for f in SCHEMAS["daily_survey"].split(", ")]) + f"""
FROM daily_survey WHERE {_KP} AND day_in_study >= 1
"""

COMPLETE_CYCLES_SQL = f"""
WITH d AS ({DAILY_SURVEY_FIRST_SQL}), f AS ({CYCLE_ONSETS_SQL}), b AS ({BLEEDING_STATE_SQL}),
s AS (SELECT {_K}, lead(day_in_study) OVER (PARTITION BY id, study_interval ORDER BY day_in_study) AS next_start,
             row_number() OVER (PARTITION BY id, study_interval ORDER BY day_in_study) AS cycle_number
      FROM f WHERE cycle_start_flag = 1),
flow AS (SELECT DISTINCT flow_volume, is_bleeding FROM b)
SELECT s.id, s.study_interval, s.cycle_number::INT AS cycle_number, s.day_in_study AS start_day, next_start - 1 AS end_day,
       next_start - s.day_in_study AS length_days, count(*) AS n_diary_days,
       count(*) FILTER (WHERE flow.is_bleeding) AS n_bleeding_days,
       (array_agg(d.day_in_study ORDER BY d.lh DESC, d.day_in_study) FILTER (WHERE d.lh > 0))[1] AS lh_peak_day
FROM s JOIN d ON d.id = s.id AND d.study_interval = s.study_interval AND d.day_in_study BETWEEN s.day_in_study AND next_start - 1
LEFT JOIN flow ON flow.flow_volume IS NOT DISTINCT FROM d.flow_volume
WHERE next_start IS NOT NULL GROUP BY ALL
"""
