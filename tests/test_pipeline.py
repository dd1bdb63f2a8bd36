"""The staged pipeline from raw exports: shape, key uniqueness and restart."""

import tempfile

from pyspark.sql import functions as F

from paneljet.jobs.pipeline import PANEL_TABLES
from paneljet.plans.pipeline import run_to
from paneljet.plans.transform import transform_audit
from paneljet.sources.tables import read_tables
from paneljet.spec import KEY


def _run_dir(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp()
    return tempfile.mkdtemp(dir=base.replace("file:", "")) if base.startswith(("/", "file:")) else base + "/t"


def test_full_run_and_restart(spark, sf001):
    tables = read_tables(spark, sf001, PANEL_TABLES)
    run_dir = _run_dir(spark)
    first = run_to(spark, tables, run_dir, "v2")
    v1, v2 = first["v1"], first["v2"]
    spine = tables["daily_survey"].select(*KEY).where(F.col("day_in_study") >= 1).dropna().distinct().count()
    assert v1.count() == spine == v2.count()
    assert v1.groupBy(*KEY).count().where("count > 1").count() == 0
    assert {"hr_bpm_mean", "steps_daily", "glucose_median", "azm_total_minutes", "bmi"} <= set(v1.columns)

    again = run_to(spark, tables, run_dir, "final")
    assert again["_computed"] == ["v3", "v3_transform_audit", "final", "final_counts"]
    final = again["final"]
    assert {"sr_stress", "wear_stress_score", "cycle_start_flag", "flow_volume__ord", "sr_stress__ord"} <= set(
        final.columns)
    kept = final.groupBy("id").agg(F.sum("cycle_start_flag").alias("n")).collect()
    assert all(r["n"] >= 3 for r in kept)
    third = run_to(spark, tables, run_dir, "final")
    assert third["_computed"] == []


def test_transform_keeps_names_and_logs(spark, sf001):
    tables = read_tables(spark, sf001, PANEL_TABLES)
    out = run_to(spark, tables, _run_dir(spark), "v3_transform_audit")
    assert out["v3"].columns == out["v2"].columns
    audit = {r["variable"]: r for r in out["v3_transform_audit"].collect()}
    assert audit["lh"]["action"] == "log" and audit["steps_daily"]["action"] == "log1p"
    assert audit["hr_bpm_n"]["reason"] == "number of readings or error estimate"
    assert audit["id"]["action"] == "skip" and audit["bmi"]["reason"] == "constant per person"
    lh = audit["lh"]
    assert lh["n_na_after"] == lh["n_na_before"] + lh["n_nonpositive_to_nan"]


def test_audit_reads_counted_values_only(spark):
    panel = spark.range(1, 6).select("id", F.col("id").cast("double").alias("lh"))
    audit = transform_audit(panel)
    assert "Range" not in audit._jdf.queryExecution().optimizedPlan().toString()
    row = audit.where("variable = 'lh'").first()
    assert (row["before_min"], row["before_p50"], row["before_max"], row["n_total"], row["n_na_after"]) == (1.0, 3.0, 5.0, 5, 0)
