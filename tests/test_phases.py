"""Phase estimates on the given diary and on small ones made up for the test."""

import pytest

from paneljet.jobs import diary
from paneljet.operators.phases import estimate_phases

SCHEMA = "id BIGINT, study_interval INT, day_in_study INT, phase STRING"
# Made-up cycles of three people; a dash is a day without a label.
CYCLES = ("AAAABBBBBB-CCCAAAABBB", "AAAABBBBBBBCCCAA-ABBB", "BBBCC--AAAAABBBBBB")


def rows(cycles=CYCLES):
    return [(i, 2022, d, None if p == "-" else p) for i, days in enumerate(cycles) for d, p in enumerate(days, 1)]


def estimates(spark, data):
    return {tuple(r)[:3]: (r["estimated_phase"], r["probability"]) for r in estimate_phases(spark.createDataFrame(data, SCHEMA)).collect()}


def test_most_days_are_right(spark, sf001):
    got = diary.phase_estimates(spark, sf001).toPandas()
    assert got.probability.gt(0).all() and got.probability.le(1).all() and got.estimated_phase.isin(got.phase.dropna()).all()
    known = got[got.phase.notna()]
    right = known.phase == known.estimated_phase
    assert right.mean() >= 0.8 and right.groupby(known.phase).mean().min() >= 0.5


def test_own_label_has_no_say(spark):
    data = rows()
    before = estimates(spark, data)
    assert len(before) == len(data) and before[0, 2022, 11][0] in "BC"
    for at in (0, 4, 30, len(data) - 1):
        changed = [(*r[:3], "C" if r[3] != "C" else "new") if i == at else r for i, r in enumerate(data)]
        assert estimates(spark, changed)[data[at][:3]] == pytest.approx(before[data[at][:3]])


def test_few_labels(spark):
    assert set(estimates(spark, rows(["---", "-"])).values()) == {(None, None)}
    assert estimates(spark, []) == {}
    assert {p for p, _ in estimates(spark, rows(["-A-", "--"])).values()} == {"A"}
