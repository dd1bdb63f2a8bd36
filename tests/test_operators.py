"""Edge cases with hand-worked answers, on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from paneljet.functions import columns as C
from paneljet.functions.distributions import chi2_upper_tail
from paneljet.operators import daily as D
from paneljet.operators import sequence as S
from paneljet.operators.assemble import expected_coverage, subject_period_attrs, unique_by_key
from paneljet.operators.dedup import keep_first
from paneljet.plans.filter import sparse_columns
from paneljet.spec import KEY

K3 = "id BIGINT, study_interval INT, day_in_study INT"


def rows(spark, schema, data):
    """Rows in the given order; _seq is their position, as a file scan would number them."""
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(data)], schema + ", _seq BIGINT")
    return df


def test_heart_rate_dedup_hides_valid_repeat(spark):
    hr = rows(spark, K3 + ", timestamp STRING, bpm DOUBLE", [
        (1, 2022, 1, "t1", 20.0), (1, 2022, 1, "t1", 70.0), (1, 2022, 1, "t2", 30.0),
        (1, 2022, 1, "t3", 230.0), (1, 2022, 1, "t4", 231.0), (1, 2022, 1, "t5", float("nan")),
        (None, 2022, 1, "t1", 80.0)])
    out = D.daily_heart_rate(hr).collect()
    assert len(out) == 1
    assert out[0]["hr_bpm_mean"] == 130.0 and out[0]["hr_bpm_n"] == 2


def test_stress_status_rules(spark):
    st = rows(spark, K3 + ", status STRING, calculation_failed BOOLEAN, stress_score DOUBLE, sleep_points DOUBLE, "
              "responsiveness_points DOUBLE, exertion_points DOUBLE", [
                  (1, 2022, 1, "OK", False, 10.0, None, None, None),
                  (1, 2022, 2, None, False, 20.0, 1.0, None, None),
                  (1, 2022, 3, "OK", None, 30.0, 1.0, None, None),
                  (1, 2022, 4, "OK", True, 40.0, 1.0, None, None),
                  (1, 2022, 5, "NO_DATA", False, 50.0, 1.0, None, None),
                  (1, 2022, 6, "no_data", False, 60.0, 1.0, None, None)])
    out = {r["day_in_study"]: r for r in D.daily_stress(st).collect()}
    assert sorted(out) == [1, 2, 6]
    assert out[1]["stress_sleep_points"] == 0.0 and out[1]["stress_n"] == 1


def test_first_non_null_per_column(spark):
    df = rows(spark, K3 + ", a DOUBLE, b DOUBLE", [(1, 2022, 1, None, 1.0), (1, 2022, 1, 2.0, 3.0)])
    r = D.daily_first(df).collect()[0]
    assert (r["a"], r["b"]) == (2.0, 1.0)


def test_glucose_conversion_and_masking(spark):
    g = rows(spark, K3 + ", timestamp STRING, glucose_value DOUBLE", [
        (6, 2022, 1, "a", 90.0), (6, 2022, 1, "b", 108.0), (6, 2022, 1, "c", 0.0), (6, 2022, 1, "d", 720.0),
        (1, 2022, 1, "a", 90.0)])
    out = {r["id"]: r for r in D.daily_glucose(g).collect()}
    assert out[6]["glucose_median"] == pytest.approx(5.5) and out[6]["glucose_n"] == 2
    assert out[1]["glucose_median"] is None and out[1]["glucose_n"] == 0


def test_steps_caps(spark):
    data = [(1, 2022, 1, "a", 5000.0), (1, 2022, 1, "b", 5001.0), (1, 2022, 1, "c", -1.0), (1, 2022, 2, "a", -1.0)]
    data += [(1, 2022, 3, f"m{i}", 5000.0) for i in range(41)]
    data += [(1, 2022, 4, f"m{i}", 5000.0) for i in range(40)]
    st = rows(spark, K3 + ", timestamp STRING, steps DOUBLE", data)
    out = {r["day_in_study"]: r["steps_daily"] for r in D.daily_steps(st).collect()}
    assert out == {1: 5000.0, 2: None, 4: 200000.0}


def test_zone_pivot(spark):
    z = rows(spark, K3 + ", timestamp STRING, heart_zone_id STRING, total_minutes DOUBLE", [
        (1, 2022, 1, "t1", "CARDIO", 2.0), (1, 2022, 1, "t2", "FAT_BURN", None), (1, 2022, 1, "t1", "PEAK", 3.0),
        (1, 2022, 2, "t1", "PEAK", 1.0)])
    out = {r["day_in_study"]: r for r in D.daily_zone_minutes(z).collect()}
    d1 = out[1]
    assert (d1["azm_cardio_minutes"], d1["azm_fat_burn_minutes"], d1["azm_peak_minutes"], d1["azm_total_minutes"]) \
        == (2.0, 0.0, None, 2.0)
    assert out[2]["azm_total_minutes"] == 1.0


def test_exercise_repeated_session_counts_once(spark):
    ex = rows(spark, "id BIGINT, study_interval INT, start_day_in_study INT, start_timestamp STRING, "
              "activitytypeid BIGINT, duration DOUBLE", [
                  (1, 2022, 1, "s", 7, 1800000.0), (1, 2022, 1, "s", 7, 1800000.0), (1, 2022, 1, "u", 7, None)])
    r = D.daily_exercise(ex).collect()[0]
    assert r["exercise_workout_count"] == 1 and r["exercise_duration_minutes_sum"] == 30.0


def test_sleep_stage_parsing_and_shares(spark):
    # Made-up device records: a valid one, one with a Python literal, one truncated.
    ok = "{'summary': {'deep': {'minutes': 80}}}"
    ok2 = "{'summary': {'deep': {'minutes': 0}}}"
    bad = "{'summary': {'deep': {'minutes': 60}}, 'a': True}"
    cut = "{'summary': {'deep': {'minu"
    sl = rows(spark, "id BIGINT, study_interval INT, sleep_end_day_in_study INT, duration DOUBLE, "
              "minutesasleep DOUBLE, minutesawake DOUBLE, timeinbed DOUBLE, efficiency DOUBLE, levels STRING", [
                  (1, 2022, 1, 3600000.0, 400.0, 1.0, 1.0, 90.0, ok), (1, 2022, 1, 3600000.0, 40.0, 1.0, 1.0, 90.0, ok2),
                  (1, 2022, 2, 3600000.0, 40.0, 1.0, 1.0, 90.0, bad), (1, 2022, 3, 3600000.0, 0.0, 1.0, 1.0, 90.0, cut)])
    out = {r["day_in_study"]: r for r in D.daily_sleep(sl).collect()}
    assert out[1]["deep_minutes"] == 40.0 and out[1]["deep_pct"] == pytest.approx(0.1)
    assert out[1]["rem_minutes"] is None
    assert out[2]["deep_minutes"] is None and out[3]["deep_minutes"] is None and out[3]["deep_pct"] is None


def test_period_attrs_unpivot(spark):
    b = rows(spark, "id BIGINT, height_2022 DOUBLE, weight_2022 DOUBLE, height_2024 DOUBLE, weight_2024 DOUBLE",
             [(1, 170.0, None, None, float("nan"))])
    out = subject_period_attrs(b).collect()
    assert [(r["study_interval"], r["height_cm"], r["weight_kg"]) for r in out] == [(2022, 170.0, None)]


def test_sparse_column_drop(spark):
    data = [(i, None if i < 7 else 1.0, None if i < 8 else 1.0, None) for i in range(10)]
    df = spark.createDataFrame(data, "id BIGINT, a DOUBLE, b DOUBLE, phase STRING")
    assert sparse_columns(df) == ["b"]


def test_logs(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (1.0,)], "x DOUBLE")
    got = df.select(C.safe_log("x").alias("a"), C.safe_log1p("x").alias("b")).collect()
    assert [r["a"] for r in got] == [None, None, 0.0]
    assert [r["b"] for r in got][:2] == [None, 0.0] and got[2]["b"] == pytest.approx(math.log(2))


def test_labels(spark):
    df = spark.createDataFrame([("Heavy",), (" Heavy",), ("Spotting",), ("3",), ("none",), ("NONE",), (None,)],
                               "v STRING")
    got = df.select(C.ordinal_code("v").alias("o"), C.is_bleeding("v").alias("b")).collect()
    assert [r["o"] for r in got] == [4, None, 0, None, 0, 0, None]
    assert [r["b"] for r in got] == [True, True, True, True, False, True, False]


def test_period_bins(spark):
    df = spark.createDataFrame([(d,) for d in [0, 1, 30, 31, 90, 91]], "d INT")
    got = [r[0] for r in df.select(C.period_label("d")).collect()]
    assert got == [None, "Month 1", "Month 1", "Month 2", "Month 3", None]


def test_fill_within_group(spark):
    df = spark.createDataFrame([(1, 1, d, v) for d, v in enumerate([None, 1.0, None, 2.0, None])],
                               "id BIGINT, study_interval INT, day_in_study INT, h DOUBLE")
    got = [r["h"] for r in S.fill_within_group(df, ["h"], ["id", "study_interval"], ["day_in_study"])
           .orderBy("day_in_study").collect()]
    assert got == [1.0, 1.0, 1.0, 2.0, 2.0]


def test_onsets_and_interval_border(spark):
    df = spark.createDataFrame([(1, 2022, d, v) for d, v in zip([1, 2, 3, 4, 9], ["Heavy", "Light", None, "Light",
                                                                                 "Light"])],
                               "id BIGINT, study_interval INT, day_in_study INT, flow_volume STRING")
    got = [r["cycle_start_flag"] for r in S.cycle_onsets(df).orderBy("day_in_study").collect()]
    assert got == [1, 0, 0, 1, 0]
    border = spark.createDataFrame([(1, 2022, 1, None), (1, 2022, 5, "Light"), (1, 2024, 2, "Light")],
                                   "id BIGINT, study_interval INT, day_in_study INT, flow_volume STRING")
    ids = border.select("id").distinct()
    assert S.eligible_participants(border, ids, 1).collect()[0]["n_menses_starts"] == 2
    assert S.onset_cohorts(border, ids, 1).collect()[0]["n_cycle_starts"] == 1


def test_fdr(spark):
    t = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.045), ("d", None)], "variable STRING, p_value DOUBLE")
    got = {r["variable"]: r for r in S.fdr_adjust(t).collect()}
    assert [got[v]["q_fdr_bh"] for v in "abc"] == pytest.approx([0.03, 0.06, 0.045])
    assert [got[v]["q_monotone"] for v in "abc"] == pytest.approx([0.03, 0.045, 0.045])
    assert got["d"]["q_fdr_bh"] is None


def test_coverage_can_exceed_100(spark):
    spine = spark.createDataFrame([(1, 2022, 1), (1, 2022, 2)], K3)
    sensor = spark.createDataFrame([(1, 2022, d) for d in (3, 4, 5)], K3)
    r = expected_coverage(spine, {"s": (sensor, "day_in_study")}).collect()[0]
    assert r["coverage_pct"] == 150.0 and r["observed_days"] == 3


def test_unique_key_check_fails(spark):
    df = spark.createDataFrame([(1, 2022, 1, 1.0), (1, 2022, 1, 2.0)], K3 + ", v DOUBLE")
    with pytest.raises(Exception, match="repeated key"):
        unique_by_key(df, KEY).collect()


def test_keep_first_is_partition_independent(spark):
    data = [(i % 7, 2022, i % 3, f"t{i % 5}", float(i)) for i in range(500)]
    df = rows(spark, K3 + ", timestamp STRING, bpm DOUBLE", data)
    a = sorted(tuple(r) for r in keep_first(df, [*KEY, "timestamp"]).collect())
    b = sorted(tuple(r) for r in keep_first(df.repartition(13), [*KEY, "timestamp"]).collect())
    brute = {}
    for seq, (i, p, d, t, v) in enumerate(data):
        brute.setdefault((i, p, d, t), (i, p, d, t, v, seq))
    assert a == b == sorted(brute.values())


def test_chi2_tail():
    assert chi2_upper_tail(5.4, 1) == pytest.approx(0.020137, abs=1e-6)
    assert chi2_upper_tail(6.666667, 2) == pytest.approx(0.035674, abs=1e-6)
    x = 7.3
    assert chi2_upper_tail(x, 3) == pytest.approx(0.06293, abs=1e-4)
    assert chi2_upper_tail(0.0, 3) == 1.0


def test_join_base_wins_keeps_base_columns_and_rejects_repeats(spark):
    from paneljet.operators.assemble import join_base_wins

    base = spark.createDataFrame([(1, 2022, 1, 5.0), (1, 2022, 2, None)], K3 + ", lh DOUBLE")
    right = spark.createDataFrame([(1, 2022, 1, 9.0, 60.0), (1, 2022, 2, 7.0, None)], K3 + ", lh DOUBLE, hr DOUBLE")
    out = {r["day_in_study"]: r for r in join_base_wins(base, right).collect()}
    assert join_base_wins(base, right).columns == [*KEY, "lh", "hr"]
    assert (out[1]["lh"], out[1]["hr"], out[2]["lh"]) == (5.0, 60.0, None)
    repeated = right.unionByName(right.limit(1))
    with pytest.raises(Exception, match="repeated key"):
        join_base_wins(base, repeated).collect()


def test_parse_number_rejects_type_suffixes(spark):
    df = spark.createDataFrame([("1.5",), ("1d",), ("2F",), ("3L",), (" 4 ",), ("inf",), ("x",), (None,)], "t STRING")
    got = [r[0] for r in df.select(C.parse_number("t")).collect()]
    assert got == [1.5, None, None, None, 4.0, float("inf"), None, None]


def test_finalize_select_columns_reports_missing_names(spark):
    from paneljet.plans.finalize import select_columns

    df = spark.createDataFrame([(1, 2022, 1, True, 2, 5.0, 6.0)],
                               K3 + ", cycle_start_flag BOOLEAN, cramps__ord INT, lh DOUBLE, pdg DOUBLE")
    out, missing = select_columns(df, ["lh", "hr_bpm"])
    assert out.columns == [*KEY, "cycle_start_flag", "cramps__ord", "lh"] and missing == ["hr_bpm"]


def test_quarantine_examples_keep_first_rows_per_rule(spark):
    import os
    import tempfile

    from paneljet.sources.sinks import write_quarantine

    base = (spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()).replace("file:", "")
    out = os.path.join(tempfile.mkdtemp(prefix="quarantine-", dir=base if os.path.isdir(base) else None), "q")
    df = rows(spark, "id BIGINT, bpm DOUBLE", [(1, 250.0), (2, 10.0), (3, 260.0), (4, -5.0), (5, 270.0)])
    rules = {"high": F.col("bpm") > 230, "low": F.col("bpm") < 30, "negative": F.col("bpm") < 0}
    write_quarantine(df, rules, out, examples_per_rule=2)
    got = spark.read.parquet(out)
    by_rule = {r["failed_rule"]: sorted(x["id"] for x in got.where(F.col("failed_rule") == r["failed_rule"]).collect())
               for r in got.select("failed_rule").distinct().collect()}
    assert by_rule == {"high": [1, 3], "low": [2, 4], "negative": [4]}
