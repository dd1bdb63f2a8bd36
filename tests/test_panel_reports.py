"""Value-less rows, post-transform sign counts and the ranked missing matrix.

Operators are checked on small rows built here, with hand-worked answers;
the jobs are checked against a brute-force pandas count over the same panel
version they read, or against DuckDB SQL over the raw tables.
"""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from paneljet.jobs import pipeline as PJ
from paneljet.jobs import quality
from paneljet.operators.missingness import missing_matrix_ranked, with_rank
from paneljet.operators.profile import sign_counts
from paneljet.operators.quality import empty_row_counts
from paneljet.plans.transform import plan_actions
from tests.oracle import assert_same


def test_empty_row_counts_by_hand(spark):
    nan = float("nan")
    df = spark.createDataFrame([
        (1, 1, "a", 1.0),
        (1, 2, None, None),       # key-only
        (1, 3, None, nan),        # key-only: NaN is missing
        (None, None, None, None),  # empty, and key-only too
        (2, None, "", 0.0),       # empty text and zero are values
    ], "id BIGINT, day_in_study INT, label STRING, x DOUBLE")
    row = empty_row_counts(df, ["id", "day_in_study"]).collect()[0]
    assert (row["n_rows"], row["n_empty_rows"], row["n_key_only_rows"]) == (5, 1, 3)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_empty_rows_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(quality.empty_rows(spark, root), root, quality.EMPTY_ROWS_SQL)


def test_sign_counts_by_hand(spark):
    df = spark.createDataFrame([(0.0, 1.0), (-0.5, None), (2.0, float("nan")), (None, 3.0)], "a DOUBLE, b DOUBLE")
    out = {r["variable"]: r.asDict() for r in sign_counts(df, ["a", "b"]).collect()}
    assert out["a"] == {"variable": "a", "n_rows": 4, "n_missing": 1, "n_zero": 1, "n_positive": 1, "n_negative": 1}
    assert out["b"] == {"variable": "b", "n_rows": 4, "n_missing": 2, "n_zero": 0, "n_positive": 2, "n_negative": 0}


def test_missing_matrix_ranked_by_hand(spark):
    df = spark.createDataFrame([
        (1, None, "x"), (1, 2.0, None),   # id 1: a 0.5, b 0.5 -> mean 0.5
        (2, None, None),                  # id 2: a 1.0, b 1.0 -> mean 1.0
        (3, 1.0, "x"), (3, 1.0, "y"),     # id 3: a 0.0, b 0.0 -> mean 0.0
        (4, float("nan"), "y"),           # id 4: a 1.0 (NaN), b 0.0 -> mean 0.5, ties id 1
        (None, None, None),               # no participant: left out
    ], "id BIGINT, a DOUBLE, b STRING")
    out = {(r["id"], r["variable"]): r for r in missing_matrix_ranked(df, "id", ["a", "b"]).collect()}
    assert len(out) == 8
    assert {i: out[(i, "a")]["entity_rank"] for i in (1, 2, 3, 4)} == {2: 1, 1: 2, 4: 3, 3: 4}
    # variable means are unweighted over participants: a (0.5+1+0+1)/4, b (0.5+1+0+0)/4
    assert out[(1, "a")]["variable_mean_share"] == 0.625 and out[(1, "a")]["variable_rank"] == 1
    assert out[(1, "b")]["variable_mean_share"] == 0.375 and out[(1, "b")]["variable_rank"] == 2
    assert out[(4, "a")]["missing_share"] == 1.0


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_missing_matrix_ranked_job_matches_brute_force(spark, sf001):
    got = PJ.missing_matrix_ranked(spark, sf001).toPandas()
    v2 = PJ.filter_panel(spark, sf001).toPandas()
    cols = [c for c in v2.columns if c not in PJ.ROW_LABELS]
    v2 = v2[v2["id"].notna()]
    flags = v2[cols].apply(lambda s: s.map(_missing)).astype(float)
    shares = flags.groupby(v2["id"]).mean()
    ent = shares.mean(axis=1)
    var = shares.mean(axis=0)
    assert len(got) == shares.size
    for r in got.itertuples(index=False):
        assert r.missing_share == pytest.approx(shares.loc[r.id, r.variable])
        assert r.entity_mean_share == pytest.approx(ent[r.id])
        assert r.variable_mean_share == pytest.approx(var[r.variable])
    ent_order = sorted(ent.index, key=lambda i: (-round(ent[i], 12), i))
    var_order = sorted(var.index, key=lambda v: (-round(var[v], 12), v))
    ranks = got.drop_duplicates("id").set_index("id")["entity_rank"]
    assert [ranks[i] for i in ent_order] == list(range(1, len(ent_order) + 1))
    vranks = got.drop_duplicates("variable").set_index("variable")["variable_rank"]
    assert [vranks[v] for v in var_order] == list(range(1, len(var_order) + 1))


def test_post_transform_signs_matches_brute_force(spark, sf001):
    got = {r["variable"]: r.asDict() for r in PJ.post_transform_signs(spark, sf001).collect()}
    v3 = PJ.transform_panel(spark, sf001)
    actions = {c: a for c, a, _ in plan_actions(v3) if a in ("log", "log1p")}
    pdf = v3.toPandas()
    assert set(got) == set(actions) and {"lh", "estrogen", "pdg", "steps_daily"} <= set(got)
    for c, a in actions.items():
        s = pdf[c].astype(float)
        want = {"variable": c, "action": a, "n_rows": len(s), "n_missing": int(s.isna().sum()),
                "n_zero": int((s == 0).sum()), "n_positive": int((s > 0).sum()), "n_negative": int((s < 0).sum())}
        assert got[c] == want
    assert got["steps_daily"]["n_negative"] == 0
    assert np.isfinite([got[c]["n_rows"] for c in got]).all()


def test_merge_residue_by_hand(spark):
    from paneljet.operators.quality import merge_residue

    # made-up imported panel whose merge duplicated two columns
    df = spark.createDataFrame([(1, 0.0, 2.0, 0.0), (2, 0.0, None, 5.0)],
                               "id BIGINT, lh_x DOUBLE, lh_y DOUBLE, bmi_x DOUBLE")
    out = {r["column"]: r for r in merge_residue(df).collect()}
    assert (out["lh_x"]["n_zero"], out["lh_y"]["n_zero"], out["bmi_x"]["n_zero"]) == (2, 0, None)
    assert out["lh_y"]["suffix"] == "_y" and out["bmi_x"]["is_hormone"] is False
    assert merge_residue(df.select("id")).count() == 0


def test_coerce_numeric_and_row_completeness(spark):
    from paneljet.operators.clean import coerce_numeric
    from paneljet.operators.missingness import row_completeness

    df = spark.createDataFrame([("1.5", "x", None), ("abc", None, 2.0), (None, None, float("nan"))],
                               "a STRING, b STRING, c DOUBLE")
    num = coerce_numeric(df, ["a", "c", "absent"])
    assert [r["a"] for r in num.collect()] == [1.5, None, None]
    assert [r["c"] for r in num.collect()] == [None, 2.0, None]
    rows = row_completeness(df, ["a", "b", "c"]).collect()
    assert [(round(r["row_share"], 6), r["any_present"], r["all_present"]) for r in rows] == [
        (round(1 / 3, 6), True, False), (round(1 / 3, 6), True, False), (1.0, False, False)]
    full = row_completeness(spark.createDataFrame([("a", 1.0)], "a STRING, c DOUBLE"), ["a", "c"]).collect()[0]
    assert full["all_present"] and full["row_share"] == 0.0


def test_log_candidates_histograms_cover_every_logged_value(spark, sf001):
    skewed = PJ.log_candidates(spark, sf001).toPandas()
    every = PJ.log_candidates(spark, sf001, skewed_only=False).toPandas()
    assert set(skewed["variable"]) <= set(every["variable"]) and len(every) > 0
    for _, g in every.groupby("variable"):
        assert len(g) == 40 and g["count"].sum() == g["n_log"].iloc[0]
    assert (skewed.drop_duplicates("variable")["skewness"].abs() > 2.0).all()


def test_ranks_run_on_over_ranges(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)
    try:
        ranked = with_rank(spark.range(2000).selectExpr("id", "id % 7 AS v"), [F.col("v").desc(), F.col("id")], "rank").collect()
    finally:
        spark.conf.unset(setting)
    wanted = sorted(range(2000), key=lambda i: (-(i % 7), i))
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["rank"])] == wanted
    assert sorted(r["rank"] for r in ranked) == list(range(1, 2001))
