"""Bootstrap intervals against plain resampling in numpy, over people made up for the test."""

import numpy as np
import pytest

from paneljet.jobs.cohort import intervals
from paneljet.operators import resampling


@pytest.fixture(scope="module")
def figures():
    rng = np.random.default_rng(4)
    mean, var, shift = rng.normal(100, 2, 30), rng.gamma(3, 1, 30), rng.normal(1, 1, 30)
    return mean, var, rng.integers(1, 4, 30), shift, rng.random(30) < 0.7


def tables(spark, figures):
    mean, var, count, shift, shown = figures
    people = spark.createDataFrame([(i,) for i in range(30)], "id BIGINT")
    moments = [("m", i, float(mean[i]), float(var[i]) if count[i] > 1 else None, int(count[i])) for i in range(30)]
    moments += [("same", i, 5.0, 0.0, 2) for i in range(30)]  # has no variance, so no share of it
    shifts = [("m", "late", i, float(shift[i])) for i in range(30) if shown[i]]
    return people, spark.createDataFrame(moments, "variable STRING, id BIGINT, _m DOUBLE, _v DOUBLE, _c BIGINT"), \
        spark.createDataFrame(shifts, "variable STRING, phase STRING, id BIGINT, mean DOUBLE")


@pytest.mark.parametrize("block", [4096, 7])
def test_intervals(spark, figures, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    mean, var, count, shift, shown = figures
    rng = np.random.default_rng(9)

    def share(at):
        between, within = mean[at].var(ddof=1), var[at][count[at] > 1].mean()
        return between / (between + within)

    everyone, drawn = np.arange(30), rng.integers(0, 30, (20_000, 30))
    want = {"icc": (share(everyone), [share(d) for d in drawn]),
            "phase_shift": (shift[shown].mean(), [shift[d][shown[d]].mean() for d in drawn if shown[d].any()])}
    got = intervals(*tables(spark, figures)).collect()
    assert sorted((r["statistic"], r["variable"], r["phase"]) for r in got) == [("icc", "m", None), ("phase_shift", "m", "late")]
    for r in got:
        estimate, values = want[r["statistic"]]
        assert r["estimate"] == pytest.approx(estimate, abs=1e-9)
        assert np.quantile(values, 0.01) <= r["ci_low"] <= np.quantile(values, 0.04)
        assert np.quantile(values, 0.96) <= r["ci_high"] <= np.quantile(values, 0.99)
    again = intervals(*tables(spark, figures)).collect()
    assert sorted(r["ci_low"] for r in again) == pytest.approx(sorted(r["ci_low"] for r in got), abs=1e-12)
