"""Episode jobs against pandas over the given tables, and small rows made up for the tests."""

import ast
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from paneljet.jobs import episodes as jobs
from paneljet.operators import episodes as E
from tests.oracle import assert_frames_close

KEY = ["id", "study_interval", "day_in_study"]


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def millis(text):
    at = pd.to_datetime(text, errors="coerce", format="mixed")
    return (at - pd.Timestamp(0)) / pd.Timedelta(milliseconds=1)


def first_rows(root, table, keys):
    return pd.read_parquet(os.path.join(root, f"{table}.parquet")).dropna(subset=KEY).drop_duplicates(keys)


def heart_rate(root):
    hr = first_rows(root, "heart_rate", [*KEY, "timestamp"])
    return hr[hr.bpm.between(30, 230)].assign(at=lambda d: millis(d.timestamp)).dropna(subset=["at"])


def test_episode_heart_rate(spark, root):
    hr, want = heart_rate(root), []
    tables = [("sleep", "sleep_episodes", "sleep_end_day_in_study", "start_time"), ("workout", "exercise_log", "start_day_in_study", "start_timestamp")]
    for name, table, day, start in tables:
        rows = pd.read_parquet(os.path.join(root, f"{table}.parquet"))[["id", "study_interval", day, start, "duration"]].drop_duplicates()
        rows.columns = [*KEY, "start", "duration"]
        rows = rows.assign(episode=name, low=millis(rows.start))
        for r in rows.itertuples():
            bpm = hr.bpm[(hr.id == r.id) & (hr["at"] >= r.low) & (hr["at"] < r.low + r.duration)]
            want.append((r.episode, r.id, r.study_interval, r.day_in_study, r.start, r.duration, len(bpm), bpm.mean(), bpm.min(), bpm.max()))
    got = jobs.episode_heart_rate(spark, root)
    assert_frames_close(got.toPandas(), pd.DataFrame(want, columns=got.columns))


def test_glucose_before_workout(spark, root):
    glucose = first_rows(root, "glucose", [*KEY, "timestamp"])
    glucose["value"] = glucose.glucose_value.where(~glucose.id.isin([6, 11]), glucose.glucose_value / 18.0182)
    glucose = glucose[(glucose.value > 0) & (glucose.value <= 30)].assign(at=lambda d: millis(d.timestamp))
    workouts = pd.read_parquet(os.path.join(root, "exercise_log.parquet")).rename(columns={"start_day_in_study": "day_in_study"}).dropna(subset=KEY)
    own = [*KEY, "start_timestamp", "activitytypeid", "duration"]
    want = []
    for r in workouts[own].drop_duplicates().assign(at=lambda d: millis(d.start_timestamp)).itertuples(index=False):
        before = glucose[(glucose.id == r.id) & (glucose.study_interval == r.study_interval) & (glucose["at"] <= r.at)].sort_values(["at", "value"])
        last = (before.value.iloc[-1], (r.at - before["at"].iloc[-1]) / 60_000) if len(before) else (None, None)
        want.append((*r[:-1], *last))
    got = jobs.glucose_before_workout(spark, root)
    assert_frames_close(got.toPandas(), pd.DataFrame(want, columns=got.columns), rel=1e-5)


def test_wear_time_and_rhythm(spark, root):
    hr, worn, rhythm = heart_rate(root), [], []
    for key, day in hr.groupby(KEY):
        apart = np.diff(np.sort(day["at"])) / 60_000
        gaps = apart[apart > 30]
        worn.append((*key, len(gaps) + 1, apart[apart <= 30].sum(), gaps.sum(), max([0.0, *gaps])))
    got = jobs.daily_wear_time(spark, root)
    assert_frames_close(got.toPandas(), pd.DataFrame(worn, columns=got.columns))
    for i, rows in hr.groupby("id"):
        h = rows["at"] % 86_400_000 / 3_600_000
        x = np.column_stack((np.ones(len(h)), np.cos(2 * np.pi * h / 24), np.sin(2 * np.pi * h / 24)))
        fit = np.linalg.lstsq(x, rows.bpm.to_numpy(), rcond=None)[0]
        rhythm.append((i, len(h), fit[0], math.hypot(*fit[1:]), math.atan2(fit[2], fit[1]) * 12 / math.pi % 24, 1 - np.var(rows.bpm - x @ fit) / np.var(rows.bpm)))
    got = jobs.heart_rate_rhythm(spark, root)
    assert_frames_close(got.toPandas(), pd.DataFrame(rhythm, columns=got.columns), rel=1e-6)


def test_sleep_stage_transitions(spark, root):
    counts = Counter()
    for i, levels in pd.read_parquet(os.path.join(root, "sleep_episodes.parquet")).drop_duplicates()[["id", "levels"]].itertuples(index=False):
        try:
            record = ast.literal_eval(levels) if levels and "True" not in levels and "None" not in levels else {}
        except (SyntaxError, ValueError):
            continue
        stages = [s.get("level") for s in record.get("data", [])] if isinstance(record, dict) else []
        counts.update((i, a, b) for a, b in zip(stages, stages[1:]) if a and b)
    out = Counter()
    for (i, a, _), n in counts.items():
        out[i, a] += n
    got = jobs.sleep_stage_transitions(spark, root)
    assert_frames_close(got.toPandas(), pd.DataFrame([(*k, n, n / out[k[:2]]) for k, n in counts.items()], columns=got.columns))


def readings(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, study_interval INT, day_in_study INT, at BIGINT, bpm DOUBLE")


def test_rhythm_needs_three_times_of_day(spark):
    day = 86_400_000
    rows = [(1, 1, 1, 0, 60.0), (1, 1, 2, day, 62.0), (1, 1, 2, day + 1, 64.0), (2, 1, 1, 0, 60.0), (2, 1, 1, day // 3, 60.0), (2, 1, 1, 2 * day // 3, 60.0)]
    one, two = E.daily_rhythm(readings(spark, rows)).orderBy("id").collect()
    assert tuple(one) == (1, 3, None, None, None, None)
    assert two.level == pytest.approx(60) and two.peak_hour is None and two.r_squared is None


def test_gap_of_just_the_limit_is_none(spark):
    minute = 60_000
    rows = [(1, 1, 1, t * minute, 60.0) for t in (0, 30, 61, 61, 70)] + [(1, 1, 2, 0, 60.0)]
    got = [tuple(r)[3:] for r in E.wear_time(readings(spark, rows)).orderBy("day_in_study").collect()]
    assert got == [(2, 39.0, 31.0, 31.0), (1, 0.0, 0.0, 0.0)]


def test_readings_at_the_edges_of_an_episode(spark):
    spans = spark.createDataFrame([("sleep", 1, 1, 1, "1970-01-01 00:59:59.500", 1000.0), ("sleep", 1, 1, 1, None, 5.0), ("sleep", 1, 1, 1, "1970-01-01 00:00:00", 1e300)],
                                  "episode STRING, id BIGINT, study_interval INT, day_in_study INT, start STRING, duration DOUBLE")
    hr = readings(spark, [(1, 1, 1, t, float(i)) for i, t in enumerate((3_599_499, 3_599_500, 3_600_000, 3_600_500), 1)])
    got = {r.duration: (r.n_readings, r.hr_min, r.hr_max) for r in E.heart_rate_within(spans, hr).collect()}
    assert got == {1000.0: (2, 2.0, 3.0), 5.0: (0, None, None), 1e300: (4, 1.0, 4.0)}
