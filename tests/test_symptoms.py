"""Symptom models against direct fits in numpy over the given diary, and the temperature shift against trying every split."""

import os

import numpy as np
import pandas as pd
import pytest

from paneljet.jobs import daily, diary
from paneljet.operators.symptoms import level_shift, next_day_network, phase_levels
from tests.oracle import assert_frames_close


def likelihood(rows, ratio):
    """-2 log likelihood of the random-intercept model with a full covariance matrix per person."""
    x = pd.get_dummies(rows.phase).to_numpy(float)
    y, left, right, logs = rows.value.to_numpy(float), 0, 0, 0
    parts = [np.flatnonzero(rows.id == i) for i in rows.id.unique()]
    inverses = [np.linalg.inv(np.eye(len(p)) + ratio) for p in parts]
    for p, v in zip(parts, inverses):
        left, right, logs = left + x[p].T @ v @ x[p], right + x[p].T @ v @ y[p], logs - np.linalg.slogdet(v)[1]
    levels = np.linalg.solve(left, right)
    error = sum((y[p] - x[p] @ levels) @ v @ (y[p] - x[p] @ levels) for p, v in zip(parts, inverses)) / len(y)
    return len(y) * np.log(error) + logs, levels, np.sqrt(np.diag(np.linalg.inv(left)) * error), error


def test_phase_model_has_the_highest_likelihood(spark, sf001):
    values = diary._symptom_values(spark, sf001).where("phase IS NOT NULL AND variable IN ('cramps__ord', 'fatigue__ord')").toPandas()
    values = values.sort_values("day_in_study").groupby(["variable", "id"]).head(25)  # keeps the matrices small
    values.loc[values.id == values.id.min(), "value"] += 2  # one person stands apart
    got = phase_levels(spark.createDataFrame(values)).toPandas()
    assert set(values.variable) == set(got.variable) and (got.var_person > 0).all()
    for variable, rows in values.groupby("variable"):
        own = got[got.variable == variable].sort_values("phase")
        ratio = own.var_person.iloc[0] / own.var_error.iloc[0]
        best, levels, errors, error = likelihood(rows, ratio)
        assert own.estimate.to_numpy() == pytest.approx(levels) and own.std_error.to_numpy() == pytest.approx(errors)
        assert own.var_error.iloc[0] == pytest.approx(error)
        assert all(likelihood(rows, r)[0] >= best - 1e-6 for r in (0, ratio * 0.98, ratio * 1.02, ratio * 3, ratio / 3))
        assert own.n_days.tolist() == rows.groupby("phase").size().tolist() and own.n_ids.tolist() == rows.groupby("phase").id.nunique().tolist()


def test_variables_without_error_are_left_out(spark):
    rows = [(i, p, v, i + (p == "b") if v == "exact" else 1) for i in (1, 2) for p in "ab" for v in ("exact", "alone") if v == "exact" or i == 1]
    values = spark.createDataFrame(rows, "id BIGINT, phase STRING, variable STRING, value INT")
    assert phase_levels(values).count() == 0
    assert phase_levels(values.limit(0)).count() == 0


def test_network_equals_least_squares_with_person_intercepts(spark, sf001):
    codes = diary.coded_symptoms(spark, sf001).toPandas()
    names = list(diary.NETWORK_SYMPTOMS)
    later = codes.assign(day_in_study=codes.day_in_study - 1)
    pairs = codes.merge(later, on=["id", "study_interval", "day_in_study"], suffixes=("", "_next")).dropna(subset=[*names, *[f"{n}_next" for n in names]])
    x = np.column_stack((pairs[names].to_numpy(float), pd.get_dummies(pairs.id).to_numpy(float)))
    want = [(b, a, c, len(pairs)) for b in names for a, c in zip(names, np.linalg.lstsq(x, pairs[f"{b}_next"].to_numpy(float), rcond=None)[0])]
    got = diary.symptom_network(spark, sf001)
    assert_frames_close(got.toPandas(), pd.DataFrame(want, columns=got.columns), rel=1e-6)


def test_network_without_a_unique_solution(spark):
    rows = [(1, 1, d, d % 3, d % 3) for d in range(1, 9)]
    codes = spark.createDataFrame(rows, "id BIGINT, study_interval INT, day_in_study INT, a INT, b INT")
    assert {(r.coefficient, r.n_pairs) for r in next_day_network(codes, ["a", "b"]).collect()} == {(None, 7)}
    assert {(r.coefficient, r.n_pairs) for r in next_day_network(codes.limit(0), ["a", "b"]).collect()} == {(None, 0)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_temperature_shift(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    temperature = daily.daily_wrist_temperature(spark, root).toPandas().rename(columns={"temp_temperature_diff_from_baseline_mean": "t"})
    want = []
    for c in diary.complete_cycles(spark, root).collect():
        own = temperature[(temperature.id == c.id) & (temperature.study_interval == c.study_interval) & temperature.t.between(-3, 3)
                          & temperature.day_in_study.between(c.start_day, c.end_day)].sort_values("day_in_study")
        t, splits = own.t.to_numpy(), []
        for i in range(3, len(t) - 2):
            if t[i:].mean() > t[:i].mean():
                splits.append((((t[:i] - t[:i].mean()) ** 2).sum() + ((t[i:] - t[i:].mean()) ** 2).sum(), own.day_in_study.iloc[i], t[i:].mean() - t[:i].mean()))
        day, rise = next((s[1:] for s in splits if s[0] <= min(splits)[0] + 1e-9), (None, None))
        want.append((c.id, c.study_interval, c.cycle_number, len(t), day, rise, day - c.lh_peak_day if day and c.lh_peak_day else None))
    got = diary.temperature_shift(spark, root)
    frame = pd.DataFrame(want, columns=got.columns)
    whole = ["shift_day", "days_after_lh_peak"]
    assert_frames_close(got.toPandas().astype({c: float for c in whole}), frame.astype({c: float for c in whole}))


def test_first_of_equal_splits(spark):
    rows = [(1, d, v) for d, v in enumerate((0.0, 0.0, 1.0, 0.0, 1.0, 1.0), 1)]
    got = level_shift(spark.createDataFrame(rows, "series INT, day_in_study INT, value DOUBLE"), ["series"], min_days=1).collect()
    assert [tuple(r) for r in got] == [(1, 6, 3, 0.75)]
