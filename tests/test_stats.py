"""Statistics checked against closed forms worked by hand or in NumPy."""

import math

import numpy as np
import pytest

from paneljet.operators import profile as P
from paneljet.operators import stats as ST


def test_describe_and_shape(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x DOUBLE")
    d = P.describe(P.long_values(df, ["x"])).collect()[0]
    assert d["p50"] == pytest.approx(2.5) and d["p95"] == pytest.approx(8.95) and d["std"] == pytest.approx(4.082483)
    s = P.shape_summary(df, ["x"]).collect()[0]
    assert s["skewness"] == pytest.approx(1.018234, abs=1e-6)
    assert s["percent_extreme_3sd"] == 0.0


def test_vif_without_and_with_intercept(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x DOUBLE, y DOUBLE")
    got = {r["variable"]: r["vif"] for r in ST.vif(spark, df, ["x", "y"], min_rows=0).collect()}
    assert got["x"] == pytest.approx(15.254237, abs=1e-6) and got["y"] == pytest.approx(15.254237, abs=1e-6)
    got = {r["variable"]: r["vif"] for r in ST.vif(spark, df, ["x", "y"], min_rows=0, intercept=True).collect()}
    assert got["x"] == pytest.approx(2.777778, abs=1e-6)


def test_vif_guard_gives_empty_result(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0)], "x DOUBLE, y DOUBLE")
    out = ST.vif(spark, df, ["x", "y"])
    assert out.count() == 0 and out.columns == ["variable", "vif", "n_rows"]


def test_icc(spark):
    data = [(i, float(i - 1)) for i in range(1, 6)] + [(i, float(i + 1)) for i in range(1, 6)]
    df = spark.createDataFrame(data, "id BIGINT, x DOUBLE")
    r = ST.icc(df, ["x"]).collect()[0]
    assert r["var_between"] == pytest.approx(2.5) and r["var_within"] == pytest.approx(2.0)
    assert r["icc"] == pytest.approx(0.555556, abs=1e-6)


def _missing_rows(spec):
    rows = []
    for phase, (miss, present) in spec.items():
        rows += [(1, phase, None)] * miss + [(1, phase, 1.0)] * present
    return rows


def test_chi2_with_yates_and_without(spark):
    df = spark.createDataFrame(_missing_rows({"A": (10, 20), "B": (20, 10)}), "id BIGINT, phase STRING, x DOUBLE")
    r = ST.missingness_chi2(df, ["x"]).collect()[0]
    assert r["chi2_stat"] == pytest.approx(5.4) and r["df"] == 1 and r["p_value"] == pytest.approx(0.020137, abs=1e-6)
    df = spark.createDataFrame(_missing_rows({"A": (10, 20), "B": (15, 15), "C": (20, 10)}),
                               "id BIGINT, phase STRING, x DOUBLE")
    r = ST.missingness_chi2(df, ["x"]).collect()[0]
    assert r["chi2_stat"] == pytest.approx(6.666667, abs=1e-6) and r["p_value"] == pytest.approx(0.035674, abs=1e-6)


def test_gee_closed_form(spark):
    rows = []
    for i, (ma, mb) in enumerate(zip([1, 1, 2], [2, 3, 3]), start=1):
        rows += [(i, "A", None)] * ma + [(i, "A", 1.0)] * (4 - ma)
        rows += [(i, "B", None)] * mb + [(i, "B", 1.0)] * (4 - mb)
    df = spark.createDataFrame(rows, "id BIGINT, phase STRING, x DOUBLE")
    r = ST.missingness_gee(df, ["x"]).collect()[0]
    z = 4.527619
    assert r["status"] == "ok"
    assert r["min_phase_pvalue"] == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-5)


def test_gee_separated(spark):
    rows = [(1, "A", None), (1, "A", 1.0), (1, "B", 1.0), (2, "B", 1.0)]
    df = spark.createDataFrame(rows, "id BIGINT, phase STRING, x DOUBLE")
    r = ST.missingness_gee(df, ["x"]).collect()[0]
    assert r["status"] == "separated" and r["min_phase_pvalue"] is None


def test_pairwise_correlation_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=300)
    y = x * 2 + rng.normal(scale=0.1, size=300)
    z = rng.normal(size=300)
    data = [(float(a), float(b) if i % 10 else None, float(c)) for i, (a, b, c) in enumerate(zip(x, y, z))]
    df = spark.createDataFrame(data, "x DOUBLE, y DOUBLE, z DOUBLE")
    out = ST.pairwise_correlations(df, ["x", "y", "z"], min_pairs=200, min_abs_r=0.8).collect()
    assert len(out) == 1 and (out[0]["var1"], out[0]["var2"]) == ("y", "x")
    mask = np.array([i % 10 != 0 for i in range(300)])
    assert out[0]["r"] == pytest.approx(np.corrcoef(x[mask], y[mask])[0, 1], rel=1e-9)
    assert out[0]["n_shared"] == mask.sum()


def test_histogram_counts_and_constant(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "x DOUBLE")
    h = P.histogram(P.long_values(df, ["x"]), 5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 1, 0, 1]
    assert sum(r["count"] for r in h) == 6
    c = spark.createDataFrame([(3.0,), (3.0,)], "x DOUBLE")
    h = P.histogram(P.long_values(c, ["x"]), 4).orderBy("bin").collect()
    assert h[0]["bin_low"] == 2.5 and h[-1]["bin_high"] == 3.5 and sum(r["count"] for r in h) == 2


def test_kernel_density_matches_numpy(spark):
    vals = [50.0, 55.0, 55.0, 60.0, 72.0, 80.0]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    out = P.kernel_density(P.long_values(df, ["x"]), 200).orderBy("point").collect()
    v = np.array(vals)
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min(), v.max(), 200)
    dens = np.exp(-(((grid[:, None] - v[None, :]) / h) ** 2) / 2).sum(1) / (h * math.sqrt(2 * math.pi))
    assert [r["count_density"] for r in out] == pytest.approx(dens.tolist(), rel=1e-9)


def test_column_percentiles_exact_with_refinement_and_infinities(spark):
    from paneljet.operators.percentiles import column_percentiles

    rng = np.random.default_rng(3)
    a = np.concatenate([rng.lognormal(size=3000), [1e9, -5.0], np.full(50, 2.0)])
    b = np.concatenate([rng.integers(0, 50, size=500).astype(float), [float("inf"), float("-inf")]])
    df = spark.createDataFrame([("a", float(x)) for x in a] + [("b", float(x)) for x in b], "g STRING, v DOUBLE")
    probs = [0.0, 0.01, 0.25, 0.5, 0.95, 1.0]
    got = {r["g"]: r for r in column_percentiles(df, ["g"], "v", probs, buckets=8, final_distinct=50).collect()}
    assert [got["a"][i + 1] for i in range(len(probs))] == pytest.approx(np.quantile(a, probs).tolist(), rel=1e-12)
    fb = np.sort(b[np.isfinite(b)])
    assert got["b"]["p00"] == float("-inf") and got["b"]["p100"] == float("inf")
    assert got["b"]["p50"] == pytest.approx(float(np.quantile(np.concatenate([[-np.inf], fb, [np.inf]]), 0.5)))


def test_column_percentiles_small_groups_match_selection_path(spark):
    from paneljet.operators.percentiles import column_percentiles

    rng = np.random.default_rng(5)
    c = rng.normal(size=400).round(2)          # repeated values, few distinct
    d = np.array([7.0])                        # a single value
    df = spark.createDataFrame([("c", float(x)) for x in c] + [("d", 7.0)] + [(None, 1.0), (None, 3.0)],
                               "g STRING, v DOUBLE")
    probs = [0.0, 0.1, 0.5, 0.95, 1.0]
    fast = {r["g"]: list(r)[1:] for r in column_percentiles(df, ["g"], "v", probs).collect()}
    slow = {r["g"]: list(r)[1:] for r in column_percentiles(df, ["g"], "v", probs, buckets=4,
                                                            final_distinct=0).collect()}
    assert fast["c"] == pytest.approx(np.quantile(c, probs).tolist(), rel=1e-12)
    assert fast["d"] == [7.0] * len(probs)
    assert fast["c"] == pytest.approx(slow["c"], rel=1e-12) and fast["d"] == slow["d"]
    assert set(fast) == {"c", "d", None} and fast[None] == pytest.approx(slow[None], rel=1e-12)
    assert fast[None] == pytest.approx([1.0, 1.2, 2.0, 2.9, 3.0])
