"""Reports on degenerate input: exact dependencies, constant values, empty tables, failed calculations."""

import math

import numpy as np

from paneljet.operators import daily as D
from paneljet.operators.missingness import missing_by_column
from paneljet.operators.profile import kernel_density
from paneljet.operators.stats import inflation_factors
from paneljet.plans.transform import Rule, plan_actions, transform_panel

K = "id BIGINT, study_interval INT, day_in_study INT"


def test_exactly_dependent_predictors_have_infinite_factors():
    rng = np.random.default_rng(1)
    a, b, d = rng.normal(size=(3, 500))
    x = np.column_stack([a, b, a + b, d + 0.5 * a])
    got = inflation_factors(np.corrcoef(x.T))
    assert np.isinf(got[:3]).all() and 1 <= got[3] < 2
    free = np.corrcoef(np.column_stack([a, b, d + 0.5 * a]).T)
    assert np.allclose(inflation_factors(free), np.diag(np.linalg.inv(free)))


def test_constant_values_have_no_density(spark):
    long = spark.createDataFrame([("x", 2.0)] * 3, "variable STRING, value DOUBLE")
    assert {r["count_density"] for r in kernel_density(long, 5).collect()} == {None}


def test_missing_share_of_an_empty_table_is_null(spark):
    row, = missing_by_column(spark.createDataFrame([], "a DOUBLE")).collect()
    assert (row["n_present"], row["n_missing"], row["missing_share"]) == (0, 0, None)


def test_rules_of_another_panel(spark):
    panel = spark.createDataFrame([(1.0, 0.0, 5.0)], "dose DOUBLE, minutes DOUBLE, score DOUBLE")
    rules = [Rule("log", "dose", "level"), Rule("log1p", "min.*", "load")]
    assert plan_actions(panel, rules) == [("dose", "log", "level"), ("minutes", "log1p", "load"), ("score", "none", "no rule")]
    assert tuple(transform_panel(panel, rules).first()) == (0.0, 0.0, 5.0)


def test_wrist_temperature_keeps_first_reading(spark):
    # made-up readings: an out-of-range first reading hides its repeat; day 2 has no valid reading
    rows = [(1, 2022, 1, "01:00", 99.0, 0), (1, 2022, 1, "01:00", 1.0, 1), (1, 2022, 1, "01:01", 0.0, 2), (1, 2022, 1, "01:02", -2.0, 3),
            (1, 2022, 2, "01:00", math.nan, 4), (1, None, 2, "01:00", 1.0, 5)]
    got = D.daily_wrist_temperature(spark.createDataFrame(rows, K + ", timestamp STRING, temperature_diff_from_baseline DOUBLE, _seq BIGINT"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(1, -1.0, 2), (2, None, 0)]
