"""Reports on the filtered panel against pandas, and symptom dynamics on a few made-up days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paneljet.jobs import cohort, daily, diary
from paneljet.operators.sequence import day_to_day


@pytest.fixture(scope="module")
def panels(spark, sf001):
    return {name: df.toPandas() for name, df in cohort._panels(spark, sf001, "test")[0].items() if name in ("v1", "v2")}


def test_filter_audit(spark, sf001, panels):
    audit = cohort.filter_audit(spark, sf001).toPandas().set_index("variable")
    v1, v2 = panels["v1"], panels["v2"]
    assert set(audit.index) == set(v1.columns) - {"id", "study_interval", "day_in_study"}
    assert set(audit.index[audit.dropped]) == set(v1.columns) - set(v2.columns)
    for c in set(v2.columns) & set(audit.index):
        assert audit.missing_percent[c] == pytest.approx(100 * v2[c].isna().mean())
        assert audit.n_masked[c] == v2[c].isna().sum() - v1[c].isna().sum()


def test_icc_panel_versions(spark, sf001, panels):
    got = cohort.icc_panel_versions(spark, sf001).toPandas().set_index(["dataset", "variable"])
    by_id = panels["v2"].groupby("id").steps_daily
    between, within = by_id.mean().var(), by_id.var().mean()
    assert got.icc["v2_raw", "steps_daily"] == pytest.approx(between / (between + within))
    logged = np.log1p(panels["v2"].steps_daily).groupby(panels["v2"].id)
    assert got.var_between["v3_transformed", "steps_daily"] == pytest.approx(logged.mean().var())
    assert got.icc["v2_raw", "rhr_value"] == got.icc["v3_transformed", "rhr_value"]


def test_eligibility_and_missingness(spark, sf001, panels):
    v2 = panels["v2"]
    cols = [c for c in cohort.COMPLETE_DAY if c in v2]
    share = v2[cols].isna().any(axis=1).groupby(v2.id).mean()
    days = v2.groupby("id").size()
    for r in cohort.eligibility_cohort_summary(spark, sf001).collect():
        assert r.median_missing == pytest.approx(share.median()) and r.mean_missing == pytest.approx(share.mean())
        assert r.n_kept == ((share <= r.max_missing) & (days >= 30)).sum() and r.n_kept + r.n_excluded == r.n_participants == len(days)
    kept = {r.id for r in diary.eligible_participants(spark, sf001).where("keep").collect()}
    got = cohort.final_panel_missingness(spark, sf001).toPandas().set_index("id")
    v2 = v2.assign(**{cohort.BREATHING_RATE: v2[cohort.BREATHING_RATE].where(v2[cohort.BREATHING_RATE].between(8, 30))})
    want = 100 * v2[[c for c in cohort.MODEL_VARIABLES if c in v2]].isna().mean(axis=1).groupby(v2.id).mean()
    assert set(got.index) == kept
    for i in kept:
        assert got.overall_missing_percent[i] == pytest.approx(want[i]) and got.n_days[i] == days[i]


def test_phase_deviation_profile(spark, sf001, panels):
    v2 = panels["v2"].dropna(subset=["rhr_value"])
    deviation = v2.rhr_value - v2.groupby("id").rhr_value.transform("mean")
    want = deviation.groupby([v2.phase, v2.id]).mean().groupby("phase").mean()
    got = cohort.phase_deviation_profile(spark, sf001).where("variable = 'rhr_value'").toPandas().set_index("phase")
    assert got.mean_deviation.to_dict() == pytest.approx(want.to_dict())


def test_day_to_day(spark):
    # Made up: days 1 to 4 follow each other, day 6 stands alone, and the next interval starts anew.
    days = [(1, 2022, d, "cramps", v) for d, v in [(1, 0), (2, 2), (3, 1), (4, 3), (6, 5)]] + [(1, 2024, 7, "cramps", 5), (2, 2022, 1, "cramps", 4)]
    rows = day_to_day(spark.createDataFrame(days, "id LONG, study_interval INT, day_in_study INT, variable STRING, value INT"))
    one, two = rows.orderBy("id").collect()
    assert (one.n_days, one.n_pairs, one.mssd) == (6, 3, 3.0)
    assert one.inertia == pytest.approx(np.corrcoef([0, 2, 1], [2, 1, 3])[0, 1])
    assert (two.n_days, two["mean"], two["std"], two.n_pairs, two.mssd, two.inertia) == (1, 4.0, None, 0, None, None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_device_summary_panel(spark, request, which):
    root = request.getfixturevalue(which)
    panel = daily.device_summary_panel(spark, root).toPandas()
    assert len(panel) == daily.spine(spark, root).count()
    scores = daily.read_table(spark, root, "sleep_score").toPandas().sort_values("_seq")
    keys = ["id", "study_interval", "day_in_study"]
    want = scores.drop_duplicates([*keys, "timestamp"]).dropna(subset=keys).groupby(keys).overall_score.mean()
    both = panel.set_index(keys).sleep_score_overall_score.to_frame("got").join(want)
    pd.testing.assert_series_equal(both.got, both.overall_score, check_names=False)
    assert diary.symptom_dynamics(spark, root).where(F.col("n_pairs") >= F.col("n_days")).count() == 0


def test_reports_share_a_panel(spark, odd, tmp_path):
    first = cohort.icc_panel_versions(spark, odd, run_dir=str(tmp_path)).toPandas()
    again = cohort.icc_panel_versions(spark, odd, run_dir=str(tmp_path)).toPandas()
    assert len(first) == len(again) > 0
    assert [len(list((tmp_path / version).iterdir())) for version in ("v1", "v2")] == [1, 1]
