"""Pipeline jobs: each panel version from the raw exports, and the full restartable run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.functions.columns import is_decimal
from paneljet.operators import missingness as M
from paneljet.operators import profile as P
from paneljet.operators import stats as ST
from paneljet.operators.assemble import join_base_wins
from paneljet.operators.clean import coerce_numeric
from paneljet.operators.daily import daily_stress_distinct
from paneljet.operators.quality import text_column_contents
from paneljet.plans.build import build_daily_panel as build
from paneljet.plans.filter import filter_panel as filter_stage
from paneljet.plans.pipeline import run_to
from paneljet.plans.transform import plan_actions
from paneljet.plans.transform import transform_panel as transform_stage
from paneljet.sources import sinks
from paneljet.sources.csv import read_csv
from paneljet.sources.schemas import DEVICE_SUMMARIES
from paneljet.sources.tables import read_tables
from paneljet.spec import KEY, ORDER

PANEL_TABLES = ("daily_survey", "subject_info", "body_measures", "heart_rate", "glucose", "steps", "stress_score",
                "active_zone_minutes", "exercise_log", "resting_heart_rate", "hrv_details", *DEVICE_SUMMARIES)


def _tables(spark, root, names=PANEL_TABLES):
    return read_tables(spark, root, names)


def _run(spark, root, job, until, run_dir=None):
    run_dir = run_dir or sinks.fresh_dir(sinks.job_dir(spark, job, root))
    return run_to(spark, _tables(spark, root), run_dir, until)


def build_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "build_daily_panel", "v1")["v1"]


def filter_panel(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "filter_panel", "v2")["v2"]


def transform_panel(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "transform_panel", "v3")["v3"]


def transform_audit(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "transform_audit", "v3_transform_audit")["v3_transform_audit"]


def finalize_panel(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "finalize_panel", "final")["final"]


def raw_to_final_panel(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """All four stages; pass the same ``run_dir`` again to resume after a stop."""
    return _run(spark, root, "raw_to_final_panel", "final", run_dir)["final"]


def post_transform_signs(spark: SparkSession, root: str) -> DataFrame:
    """Sign counts of every transformed column of v3: zeros and negatives are valid only for
    readings at or below 1, so they show how many logged values came from fractional inputs."""
    v3 = _run(spark, root, "post_transform_signs", "v3")["v3"]
    actions = [(c, a) for c, a, _ in plan_actions(v3) if a in ("log", "log1p")]
    meta = spark.createDataFrame(actions, "variable STRING, action STRING")
    counts = P.sign_counts(v3, [c for c, _ in actions])
    return meta.join(counts, "variable").select("variable", "action", "n_rows", "n_missing", "n_zero",
                                                 "n_positive", "n_negative")


# Columns that identify or label a panel row rather than measure something.
ROW_LABELS = ("id", "study_interval", "day_in_study", "is_weekend", "phase")


def missing_matrix_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Participant x variable missing shares of the filtered panel (v2), both axes ranked."""
    v2 = _run(spark, root, "missing_matrix_ranked", "v2")["v2"]
    return M.missing_matrix_ranked(v2, "id", [c for c in v2.columns if c not in ROW_LABELS])


ANALYSIS_TABLES = ("daily_survey", "heart_rate", "glucose", "hrv_details", "steps", "resting_heart_rate",
                   "stress_score")

# Where a daily mean and median both exist, the analyses keep one of them.
KEEP_ONE_OF = {"glucose_mean": "glucose_median", "hrv_hf_mean": "hrv_hf_median", "hrv_lf_mean": "hrv_lf_median",
               "hrv_rmssd_median": "hrv_rmssd_mean"}


def analysis_columns(panel: DataFrame) -> list[str]:
    """Numeric panel variables for collinearity checks: no keys, counts, errors or point sums,
    and one of each mean/median pair."""
    cols = []
    for c, t in panel.dtypes:
        if c in KEY or t not in ("double", "float", "int", "bigint"):
            continue
        if c.endswith("_n") or c.endswith("_error") or c.endswith("_points"):
            continue
        if c in KEEP_ONE_OF and KEEP_ONE_OF[c] in panel.columns:
            continue
        cols.append(c)
    return cols


def analysis_panel(spark: SparkSession, root: str) -> DataFrame:
    """Transformed daily panel (filter and transform stages) over the diary and six sensor tables.

    The built panel and the transformed one are checkpointed: the filter stage's
    null-share pass and the collinearity jobs' passes read the person-day grain
    instead of re-aggregating the raw readings each time.
    """
    tables = _tables(spark, root, ANALYSIS_TABLES)
    v2, _ = filter_stage(sinks.checkpointed(build(tables)))
    return sinks.checkpointed(transform_stage(v2))


def high_correlations(spark: SparkSession, root: str, min_pairs: int = 200, min_abs_r: float = 0.80) -> DataFrame:
    panel = analysis_panel(spark, root)
    out = ST.pairwise_correlations(panel, analysis_columns(panel), min_pairs, min_abs_r)
    return out.orderBy(F.col("abs_r").desc(), "var1", "var2")


def vif(spark: SparkSession, root: str, intercept: bool = False) -> DataFrame:
    panel = analysis_panel(spark, root)
    return ST.vif(spark, panel, analysis_columns(panel), intercept=intercept)


def log_candidates(spark: SparkSession, root: str, min_n: int = 20, min_abs_skew: float = 2.0,
                   bins: int = 40, skewed_only: bool = True) -> DataFrame:
    """Variables with n >= min_n and |skew| > min_abs_skew, with a histogram of finite log1p values.

    ``skewed_only=False`` keeps every variable with enough values (and a spread), so
    the log histograms of unskewed variables can be compared too.
    """
    from paneljet.jobs.profiles import DAILY_VARIABLES, daily_variables_panel

    long = P.long_values(sinks.checkpointed(daily_variables_panel(spark, root)), DAILY_VARIABLES)
    shape = long.groupBy("variable").agg(F.count("value").alias("n"), F.skewness("value").alias("skewness"),
                                         F.stddev_pop("value").alias("_sd"))
    skewed = (F.abs("skewness") > min_abs_skew) if skewed_only else F.lit(True)
    cand = shape.where((F.col("n") >= min_n) & (F.col("_sd") > 0) & skewed)
    logged = long.join(P.per_variable(cand.select("variable")), "variable", "left_semi") \
        .where(F.col("value") > -1).select("variable", F.log1p("value").alias("value"))
    logged = logged.where(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    enough = logged.groupBy("variable").agg(F.count(F.lit(1)).alias("n_log")).where(F.col("n_log") >= min_n)
    hist = P.histogram(logged.join(P.per_variable(enough.select("variable")), "variable", "left_semi"), bins)
    return cand.drop("_sd").join(enough, "variable", "inner").join(hist, "variable", "inner") \
        .select("variable", "n", "skewness", "n_log", "bin", "bin_low", "bin_high", "count")


def diagnostic_panel(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Spine + uncleaned daily means of each intraday signal, as per-variable histograms."""
    from paneljet.operators.assemble import join_spine, spine_keys

    t = _tables(spark, root, ("daily_survey", "heart_rate", "glucose", "hrv_details", "stress_score"))
    spine = spine_keys(t["daily_survey"])

    def raw_means(df, cols, prefix):
        return df.where(F.col("id").isNotNull()).groupBy(*KEY).agg(
            *[F.avg(F.nanvl(F.col(c), F.lit(None))).alias(f"{prefix}_{c}") for c in cols])

    hr = raw_means(t["heart_rate"], ["bpm"], "hr")
    glu = raw_means(t["glucose"], ["glucose_value"], "glucose")
    hrv = raw_means(t["hrv_details"], ["rmssd", "coverage", "high_frequency", "low_frequency"], "hrv")
    panel = sinks.checkpointed(join_spine(spine, [hr, glu, hrv, daily_stress_distinct(t["stress_score"])]))
    cols = [c for c in panel.columns if c not in KEY]
    return P.histogram(P.long_values(panel, cols), bins)


def merge_corrected_diary(spark: SparkSession, diary: DataFrame, panel: DataFrame) -> DataFrame:
    """Put a corrected diary in the place of an existing panel's diary columns, and write the merged panel.

    The diary's days and columns come first; the panel adds the columns that the diary
    lacks. A day that the merged panel would hold twice fails the job.
    """
    path = sinks.fresh_dir(f"{sinks.shared_dir(spark)}/paneljet/merged-panels")
    return sinks.write_and_reload(spark, join_base_wins(diary, panel), path)


def import_panel(spark: SparkSession, path: str) -> DataFrame:
    """Take in a panel that comes as CSV, and report what each of its columns holds.

    Writes the panel with numeric columns as numbers, other text in them being null. A
    column is numeric if it holds more numbers than other text.
    """
    run = sinks.fresh_dir(f"{sinks.shared_dir(spark)}/paneljet/imported-panels")
    panel = sinks.write_and_reload(spark, read_csv(spark, path, multiline=True).drop(ORDER), f"{run}/text")
    contents = sinks.write_and_reload(spark, text_column_contents(panel), f"{run}/contents")
    numeric = [r["variable"] for r in contents.where("n_number > n_text").select("variable").collect()]
    numbers = panel.withColumns({c: F.when(is_decimal(c), F.col(c)) for c in numeric})
    sinks.write_parquet(coerce_numeric(numbers, numeric), f"{run}/panel")
    return contents
