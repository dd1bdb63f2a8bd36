"""Reports on the filtered daily panel: what the filter did, who qualifies, and how signals shift over the cycle.

Reports that get the same ``run_dir`` share one panel: only the first builds it from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import is_missing, mask_range, ordinal_code
from paneljet.jobs import diary
from paneljet.jobs.pipeline import PANEL_TABLES
from paneljet.operators import missingness as M
from paneljet.operators import sequence as S
from paneljet.operators import stats as ST
from paneljet.operators.profile import long_values, per_variable
from paneljet.operators.resampling import resampled_sums
from paneljet.plans.filter import column_account, with_body
from paneljet.plans.pipeline import run_to
from paneljet.plans.transform import NUMERIC, transform_panel
from paneljet.sources import sinks
from paneljet.sources.tables import read_tables
from paneljet.spec import KEY

BREATHING_RATE = "resp_full_sleep_breathing_rate"
TEMPERATURE = "temp_temperature_diff_from_baseline_mean"

# What the models use of the panel.
MODEL_VARIABLES = (
    "age", "bmi", "age_of_first_menarche", *presets.SELF_REPORT, *presets.HORMONES, "hr_bpm_mean", "rhr_value",
    "hrv_rmssd_mean", BREATHING_RATE, "resp_full_sleep_standard_deviation", TEMPERATURE, "glucose_median",
    "sleep_score_overall_score", "sleep_score_deep_sleep_in_minutes", "sleep_score_restlessness", "steps_daily",
    "azm_total_minutes", "stress_stress_score")
# Variances below this are rounding.
VARIANCE_ROUNDING = 1e-12

# Model variables that the reduced model leaves out.
OPTIONAL_VARIABLES = ("pdg", "bmi", "glucose_median")

# A day counts as complete when all of these are present.
COMPLETE_DAY = ("moodswing", "fatigue", "cramps", "flow_volume", "sleepissue", "stress_stress_score", "hrv_rmssd_mean", "steps_daily")

PHASE_SIGNALS = (*presets.HORMONES, "hr_bpm_mean", "rhr_value", "hrv_rmssd_mean", BREATHING_RATE, TEMPERATURE,
                 "sleep_score_overall_score", "steps_daily", "stress_stress_score")


def _panels(spark: SparkSession, root: str, job: str, run_dir: str | None = None) -> tuple[dict[str, DataFrame], str]:
    """The built and the filtered panel, taken from ``run_dir`` if it holds them, and a new folder for the job's other tables."""
    own = sinks.fresh_dir(sinks.job_dir(spark, job, root))
    return run_to(spark, read_tables(spark, root, PANEL_TABLES), run_dir or own, "v2"), own


def _held(panel: DataFrame, names) -> list[str]:
    return [c for c in names if c in panel.columns]


def filter_audit(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Per panel column: implausible values masked, missing percent afterwards and the drop decision."""
    panels, _ = _panels(spark, root, "filter_audit", run_dir)
    return column_account(with_body(panels["v1"], read_tables(spark, root, ["body_measures"])["body_measures"]))


def icc_panel_versions(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Between-person share of variance of each variable before and after the log transforms."""
    v2 = _panels(spark, root, "icc_panel_versions", run_dir)[0]["v2"]
    cols = [c for c, t in v2.dtypes if t in NUMERIC and c not in KEY]
    before, after = (ST.icc(panel, cols, least=VARIANCE_ROUNDING).select(F.lit(name).alias("dataset"), "variable", "var_between", "var_within", "icc")
                     for name, panel in (("v2_raw", v2), ("v3_transformed", transform_panel(v2))))
    return before.unionByName(after)


def final_panel_missingness(spark: SparkSession, root: str, flag_percent: float = 30.0, run_dir: str | None = None) -> DataFrame:
    """Missing percent of the model variables per participant with enough cycle starts.

    Writes the missing share per participant and variable.
    """
    panels, run = _panels(spark, root, "final_panel_missingness", run_dir)
    ids = diary.survey(spark, root).select("id").where(F.col("id").isNotNull()).distinct()
    kept = S.eligible_participants(diary.first_days(spark, root), ids).where("keep").select("id")
    panel = panels["v2"].join(kept, "id", "left_semi")
    if BREATHING_RATE in panel.columns:
        panel = panel.withColumn(BREATHING_RATE, mask_range(BREATHING_RATE, *presets.BREATHING_RATE_RANGE))
    cols, doubles = _held(panel, MODEL_VARIABLES), M.double_columns(panel)
    counts = panel.groupBy("id").agg(F.count(F.lit(1)).alias("n_days"), *[F.count_if(is_missing(c, c in doubles)).alias(c) for c in cols])
    cells = counts.unpivot(["id", "n_days"], cols, "variable", "n_missing").withColumn("missing_share", F.col("n_missing") / F.col("n_days"))
    cells = sinks.write_and_reload(spark, cells, f"{run}/missing_by_variable")

    # All variables of a person have the same days, so the mean of the shares is one division of whole numbers.
    def percent(of):
        return F.try_divide(100.0 * F.sum(F.when(of, F.col("n_missing"))), F.sum(F.when(of, F.col("n_days"))))

    overall = percent(F.lit(True))
    return cells.groupBy("id").agg(
        F.max("n_days").alias("n_days"), overall.alias("overall_missing_percent"), (overall > flag_percent).alias("flag_high_missing"),
        percent(~F.col("variable").isin(*OPTIONAL_VARIABLES)).alias("missing_reduced_percent"))


def eligibility_cohort_summary(spark: SparkSession, root: str, primary: float = 0.50, sensitivity: float = 0.40,
                               min_days: int = 30, run_dir: str | None = None) -> DataFrame:
    """Participants kept under each rule on incomplete days, with the mean and median share of such days."""
    panel = _panels(spark, root, "eligibility_cohort_summary", run_dir)[0]["v2"]
    people = M.complete_day_eligibility(panel, _held(panel, COMPLETE_DAY), min_days, primary, sensitivity)
    share = (F.col("n_days") - F.col("n_complete_days")) / F.col("n_days")
    # The median's buffer holds distinct shares, which the number of study days bounds.
    cohort = people.groupBy().agg(
        F.count(F.lit(1)).alias("n"), F.avg(share).alias("mean"), F.median(share).alias("median"),
        F.count_if("exclude_primary").alias("primary"), F.count_if("exclude_sensitivity").alias("sensitivity"))
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(limit).alias("max_missing"), F.col("n").alias("n_participants"),
                      F.col("mean").alias("mean_missing"), F.col("median").alias("median_missing"),
                      (F.col("n") - F.col(rule)).alias("n_kept"), F.col(rule).alias("n_excluded"))
             for rule, limit in (("primary", primary), ("sensitivity", sensitivity))]
    return cohort.select(F.inline(F.array(*rules)))


def _phase_deviations(spark: SparkSession, panel: DataFrame, run: str) -> DataFrame:
    """Mean deviation from their own mean of each person, by variable and phase; writes every person-day's."""
    labels = _held(panel, presets.ORDINAL_COLUMNS)
    panel = panel.select(*KEY, "phase", *_held(panel, PHASE_SIGNALS), *[ordinal_code(c).alias(f"{c}__ord") for c in labels])
    values = sinks.write_and_reload(spark, long_values(panel, panel.columns[4:], [*KEY, "phase"]), f"{run}/values")
    means = values.groupBy("id", "variable").agg(F.avg("value").alias("person_mean"))
    days = values.join(means, ["id", "variable"]).withColumn("deviation", F.col("value") - F.col("person_mean"))
    days = sinks.write_and_reload(spark, days, f"{run}/deviations")
    return days.where(F.col("phase").isNotNull()).groupBy("variable", "phase", "id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("deviation").alias("mean"))


def phase_deviation_profile(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Mean deviation from each person's own mean, by variable and cycle phase; every person counts once.

    Writes the person means and deviations of each person-day.
    """
    panels, run = _panels(spark, root, "phase_deviation_profile", run_dir)
    people = _phase_deviations(spark, transform_panel(panels["v2"]), run)
    return people.groupBy("variable", "phase").agg(
        F.count(F.lit(1)).alias("n_ids"), F.sum("n").alias("n_days"), F.avg("mean").alias("mean_deviation"))


def bootstrap_intervals(spark: SparkSession, root: str, n_resamples: int = 2000, seed: int = 1, run_dir: str | None = None) -> DataFrame:
    """95 percent intervals of the between-person shares of variance and of the phase shifts, by resampling participants."""
    panels, run = _panels(spark, root, "bootstrap_intervals", run_dir)
    panel = transform_panel(panels["v2"])
    cols = [c for c, t in panel.dtypes if t in NUMERIC and c not in KEY]
    moments = sinks.write_and_reload(spark, ST.entity_moments(panel, cols), f"{run}/moments")
    shifts = sinks.write_and_reload(spark, _phase_deviations(spark, panel, run), f"{run}/shifts")
    return intervals(panel.select("id").distinct(), moments, shifts, n_resamples, seed)


def intervals(people: DataFrame, moments: DataFrame, shifts: DataFrame, n_resamples: int = 2000, seed: int = 1) -> DataFrame:
    """Estimates with the 2.5th and 97.5th percentile of their resamples; those without a value don't count.

    ``moments`` holds each person's mean, variance and count per variable, ``shifts``
    their mean deviation per variable and phase.
    """
    by = ["statistic", "variable", "phase"]
    icc = ST.icc_of_moments(moments, least=VARIANCE_ROUNDING).where("icc IS NOT NULL").select(
        F.lit("icc").alias("statistic"), "variable", F.lit(None).cast("string").alias("phase"), F.col("icc").alias("estimate"))
    shift = shifts.groupBy("variable", "phase").agg(F.avg("mean").alias("estimate")).select(F.lit("phase_shift").alias("statistic"), "*")

    # Distances from the mean of all people, whose squares add up without loss of digits.
    centre = per_variable(moments.groupBy("variable").agg(F.avg("_m").alias("centre")))
    far, varies = F.col("_m") - F.col("centre"), F.col("_c") >= 2
    figures = moments.join(centre, "variable").select(
        "id", F.lit("icc").alias("statistic"), "variable", F.lit(None).cast("string").alias("phase"), F.lit(1.0).alias("n"), far.alias("x"),
        (far * far).alias("xx"), F.when(varies, F.col("_v")).otherwise(0.0).alias("within"), varies.cast("double").alias("n_within"))
    zero = F.lit(0.0)
    figures = figures.unionByName(shifts.select(
        "id", F.lit("phase_shift").alias("statistic"), "variable", "phase", F.lit(1.0).alias("n"), F.col("mean").alias("x"),
        zero.alias("xx"), zero.alias("within"), zero.alias("n_within")))
    sums = resampled_sums(people, figures, by, ["n", "x", "xx", "within", "n_within"], n_resamples, seed)

    def variance(value):
        return F.when(value < VARIANCE_ROUNDING, 0.0).otherwise(value)

    n, x = F.col("n"), F.col("x")
    between = variance(F.when(n > 1, (F.col("xx") - x * x / n) / (n - 1)))
    within = variance(F.try_divide("within", "n_within"))
    value = F.when(F.col("statistic") == "icc", F.try_divide(between, between + within)).otherwise(F.try_divide(x, n))
    limits = sums.select(*by, value.alias("value")).groupBy(*by).agg(F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    estimates, same = icc.unionByName(shift).alias("e"), F.lit(True)
    for c in by:
        same = same & F.col(f"e.{c}").eqNullSafe(F.col(f"l.{c}"))
    return estimates.join(limits.alias("l"), same, "left").select(
        *[f"e.{c}" for c in by], "estimate", F.col("ci")[0].alias("ci_low"), F.col("ci")[1].alias("ci_high"))
