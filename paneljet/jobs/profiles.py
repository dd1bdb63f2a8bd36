"""Distribution and statistics jobs over raw readings and the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import keys_present, nan_to_null
from paneljet.jobs.daily import (
    DAILY_HEART_RATE_SQL, DAILY_RESTING_HEART_RATE_SQL, DAILY_STEPS_SQL, SPINE_SENSOR_COLUMNS, SPINE_SENSOR_JOIN_SQL,
    sensor_days,
)
from paneljet.jobs.diary import SURVEY_VARIABLES, survey
from paneljet.operators import daily as D
from paneljet.operators import profile as P
from paneljet.operators import stats as ST
from paneljet.operators.assemble import join_spine, spine_keys
from paneljet.sources.sinks import checkpointed
from paneljet.sources.tables import read_table
from paneljet.spec import KEY

RAW_SIGNALS = (("heart_rate", "bpm"), ("steps", "steps"), ("glucose", "glucose_value"), ("hrv_details", "rmssd"))


def raw_signal_values(spark: SparkSession, root: str, keys=()) -> DataFrame:
    parts = [P.long_values(read_table(spark, root, t), [c], list(keys)) for t, c in RAW_SIGNALS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_signals(spark: SparkSession, root: str) -> DataFrame:
    return P.describe(raw_signal_values(spark, root))


DAILY_VARIABLES = ("lh", "estrogen", "pdg") + ("hr_bpm_mean", "steps_daily", "rhr_value", "stress_stress_score")


def daily_variables_panel(spark: SparkSession, root: str) -> DataFrame:
    """Sensor-on-spine rows with the first diary hormone values of each person-day."""
    s = read_table(spark, root, "daily_survey")
    panel = join_spine(spine_keys(s), sensor_days(spark, root)).select(*KEY, *SPINE_SENSOR_COLUMNS)
    hormones = D.daily_first(s.select(*KEY, *presets.HORMONES, "_seq"))
    return panel.join(hormones, list(KEY), "left")


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.shape_summary(checkpointed(daily_variables_panel(spark, root)), DAILY_VARIABLES)


def variable_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return P.variable_diagnostics(checkpointed(daily_variables_panel(spark, root)), DAILY_VARIABLES)


def icc_by_participant(spark: SparkSession, root: str) -> DataFrame:
    out = ST.icc(daily_variables_panel(spark, root), DAILY_VARIABLES)
    return out.select("variable", "n_ids", "var_between", "var_within", "icc")


def _histogram_inputs(spark, root):
    hr = D.daily_heart_rate(read_table(spark, root, "heart_rate")).select(*KEY, "hr_bpm_mean")
    st = D.daily_steps(read_table(spark, root, "steps"))
    rhr = D.daily_resting_heart_rate(read_table(spark, root, "resting_heart_rate")).select(*KEY, "rhr_value")
    return checkpointed(P.long_values(hr, ["hr_bpm_mean"]).unionByName(P.long_values(st, ["steps_daily"]))
                        .unionByName(P.long_values(rhr, ["rhr_value"])))


def signal_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.histogram(_histogram_inputs(spark, root), 40)


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    hr = D.daily_heart_rate(read_table(spark, root, "heart_rate"))
    return P.kernel_density(checkpointed(P.long_values(hr, ["hr_bpm_mean"])), 200).drop("variable")


def mean_vs_median_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median of each intraday signal per person-day, over raw readings; of the stress scores only valid ones count."""
    long = raw_signal_values(spark, root, KEY)
    more = {"hrv_details": ["high_frequency", "low_frequency"], "wrist_temperature": ["temperature_diff_from_baseline"]}
    for table, columns in more.items():
        long = long.unionByName(P.long_values(read_table(spark, root, table), columns, list(KEY)))
    stress = D.valid_stress_rows(read_table(spark, root, "stress_score"))
    long = long.unionByName(P.long_values(stress, ["stress_score"], list(KEY))).where(keys_present(KEY))
    out = P.daily_mean_and_median(long, KEY)
    return out.select(F.col("variable").alias("signal"), *KEY, "daily_mean", "daily_median")


def missingness_chi2(spark: SparkSession, root: str) -> DataFrame:
    return ST.missingness_chi2(survey(spark, root), SURVEY_VARIABLES)


def missingness_gee(spark: SparkSession, root: str) -> DataFrame:
    return ST.missingness_gee(survey(spark, root), SURVEY_VARIABLES)


def approx_signal_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per-participant heart-rate percentiles from mergeable quantile sketches."""
    hr = read_table(spark, root, "heart_rate").select("id", nan_to_null("bpm").alias("bpm"))
    hr = hr.where(F.col("id").isNotNull() & F.col("bpm").isNotNull())
    q = F.percentile_approx("bpm", [0.05, 0.5, 0.95], accuracy)
    out = hr.groupBy("id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("id", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def approx_active_days(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per-participant distinct (interval, day) count from a HyperLogLog++ sketch."""
    hr = read_table(spark, root, "heart_rate").where(F.col("id").isNotNull())
    day = F.when(F.col("study_interval").isNotNull() & F.col("day_in_study").isNotNull(),
                 F.struct("study_interval", "day_in_study"))
    return hr.groupBy("id").agg(F.approx_count_distinct(day, rsd).cast("bigint").alias("approx_days"))


# Reference SQL (DuckDB dialect). DuckDB's skewness is bias-corrected; the
# biased (population) form is G1 * (n - 2) / sqrt(n (n - 1)).


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_RAW_LONG = " UNION ALL ".join(
    f"SELECT id, study_interval, day_in_study, '{c}' AS variable, {_nn(c)} AS value FROM {t} WHERE {_nn(c)} IS NOT NULL"
    for t, c in RAW_SIGNALS)

DESCRIBE_SIGNALS_SQL = f"""
WITH l AS ({_RAW_LONG})
SELECT variable, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       """ + ", ".join(f"quantile_cont(value, {p}) AS p{int(round(p * 100)):02d}" for p in P.DESCRIBE_PROBS) + """,
       max(value) AS max FROM l GROUP BY variable
"""

_DAILY_PANEL = f"""
p AS ({SPINE_SENSOR_JOIN_SQL}),
h AS (SELECT id, study_interval, day_in_study, """ + ", ".join(
    f"first({c} ORDER BY rn) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS {c}" for c in presets.HORMONES) + """
      FROM (SELECT *, row_number() OVER () AS rn FROM daily_survey)
      WHERE id IS NOT NULL AND study_interval IS NOT NULL AND day_in_study IS NOT NULL
      GROUP BY id, study_interval, day_in_study),
j AS (SELECT p.*, h.lh, h.estrogen, h.pdg FROM p LEFT JOIN h USING (id, study_interval, day_in_study)),
l AS (""" + " UNION ALL ".join(f"SELECT id, '{c}' AS variable, CAST({c} AS DOUBLE) AS value FROM j"
                              for c in DAILY_VARIABLES) + ")"

DISTRIBUTION_SUMMARY_SQL = f"""
WITH {_DAILY_PANEL},
m AS (SELECT variable, count(*) AS n_rows, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
             min(value) AS min, max(value) AS max, count(*) FILTER (WHERE value = 0) AS zeros,
             skewness(value) AS g FROM l GROUP BY variable),
e AS (SELECT l.variable, count(*) FILTER (WHERE abs(l.value - m.mean) > 3 * m.std) AS ext
      FROM l JOIN m USING (variable) GROUP BY l.variable)
SELECT variable, mean, std, min, max, 100.0 * (n_rows - n) / n_rows AS percent_missing,
       100.0 * zeros / n AS percent_zero,
       CASE WHEN std > 0 THEN g * (n - 2) / sqrt(n * (n - 1)) END AS skewness,
       CASE WHEN std > 0 THEN 100.0 * ext / n ELSE 0 END AS percent_extreme_3sd
FROM m JOIN e USING (variable) WHERE n > 0
"""

VARIABLE_DIAGNOSTICS_SQL = f"""
WITH {_DAILY_PANEL},
m AS (SELECT variable, count(value) AS n, count(*) FILTER (WHERE value = 0) AS zeros, skewness(value) AS g,
             stddev_pop(value) AS sd, max(value) AS mx, quantile_cont(value, 0.5) AS med FROM l GROUP BY variable)
SELECT variable, n, zeros / n AS zero_frac, CASE WHEN sd > 0 THEN g * (n - 2) / sqrt(n * (n - 1)) END AS skewness,
       CASE WHEN med <> 0 THEN mx / med END AS max_median_ratio FROM m WHERE n >= 10
"""

ICC_BY_PARTICIPANT_SQL = f"""
WITH {_DAILY_PANEL},
i AS (SELECT variable, id, avg(value) AS m, var_samp(value) AS v, count(value) AS c FROM l
      WHERE value IS NOT NULL GROUP BY variable, id),
a AS (SELECT variable, count(*) AS n_ids, var_samp(m) AS var_between, avg(v) FILTER (WHERE c >= 2) AS var_within
      FROM i GROUP BY variable)
SELECT *, CASE WHEN var_between + var_within <> 0 THEN var_between / (var_between + var_within) END AS icc
FROM a WHERE n_ids >= 5
"""

SIGNAL_HISTOGRAM_SQL = f"""
WITH l AS (SELECT 'hr_bpm_mean' AS variable, hr_bpm_mean AS value FROM ({DAILY_HEART_RATE_SQL}) WHERE hr_bpm_mean IS NOT NULL
           UNION ALL SELECT 'steps_daily', steps_daily FROM ({DAILY_STEPS_SQL}) WHERE steps_daily IS NOT NULL
           UNION ALL SELECT 'rhr_value', rhr_value FROM ({DAILY_RESTING_HEART_RATE_SQL}) WHERE rhr_value IS NOT NULL),
b0 AS (SELECT variable, min(value) AS lo, max(value) AS hi FROM l GROUP BY variable),
b AS (SELECT variable, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
      FROM b0),
w AS (SELECT variable, lo, (hi - lo) / 40.0 AS w FROM b),
c AS (SELECT l.variable, least(CAST(floor((l.value - w.lo) / w.w) AS INTEGER) + 1, 40) AS bin, count(*) AS n
      FROM l JOIN w USING (variable) GROUP BY ALL),
g AS (SELECT variable, lo, w, CAST(unnest(range(1, 41)) AS INTEGER) AS bin FROM w)
SELECT g.variable, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       coalesce(c.n, 0) AS count FROM g LEFT JOIN c USING (variable, bin)
"""

DENSITY_CURVE_SQL = f"""
WITH v AS (SELECT hr_bpm_mean AS x FROM ({DAILY_HEART_RATE_SQL}) WHERE hr_bpm_mean IS NOT NULL),
p AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, (max(x) - min(x)) / 199.0 AS step
      FROM v),
g AS (SELECT CAST(unnest(range(0, 200)) AS INTEGER) AS i)
SELECT g.i + 1 AS point, p.lo + g.i * p.step AS x,
       sum(exp(-pow((p.lo + g.i * p.step - v.x) / p.h, 2) / 2) / (p.h * sqrt(2 * pi()))) AS count_density
FROM g CROSS JOIN p CROSS JOIN v GROUP BY g.i, p.lo, p.step
"""

MEAN_VS_MEDIAN_DAILY_SQL = f"""
WITH l AS ({_RAW_LONG}
  UNION ALL SELECT id, study_interval, day_in_study, 'high_frequency', high_frequency FROM hrv_details WHERE NOT isnan(high_frequency)
  UNION ALL SELECT id, study_interval, day_in_study, 'low_frequency', low_frequency FROM hrv_details WHERE NOT isnan(low_frequency)
  UNION ALL SELECT id, study_interval, day_in_study, 'temperature_diff_from_baseline', temperature_diff_from_baseline
    FROM wrist_temperature WHERE NOT isnan(temperature_diff_from_baseline)
  UNION ALL SELECT id, study_interval, day_in_study, 'stress_score', stress_score FROM stress_score
    WHERE NOT isnan(stress_score) AND NOT calculation_failed AND status IS DISTINCT FROM 'NO_DATA')
SELECT variable AS signal, id, study_interval, day_in_study, avg(value) AS daily_mean,
       quantile_cont(value, 0.5) AS daily_median FROM l
WHERE id IS NOT NULL AND study_interval IS NOT NULL AND day_in_study IS NOT NULL
GROUP BY variable, id, study_interval, day_in_study
"""
