"""Physical plans: scans read only the columns a job uses, key filters reach the Parquet
scan, and keep-first stays a hash aggregate with a map-side partial step, or for readings
one shuffle by person-day."""

import re

import pytest

from paneljet.jobs import daily, episodes, quality
from paneljet.operators import dedup
from paneljet.operators.assemble import unique_by_key
from paneljet.plans import filter as panel_filter


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str) -> list[str]:
    """Columns the first Parquet scan reads (its output list; the printed schema is abbreviated)."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans, plan
    return [f.split("#")[0] for f in scans[0].split(",")]


def _shuffles(plan: str) -> list[str]:
    return [re.sub(r"#\d+L?", "", s) for s in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]


@pytest.mark.parametrize("job,unused", [
    (daily.daily_hrv, {"coverage"}),
    (daily.daily_exercise, {"activityname", "calories"}),
    (daily.daily_sleep, {"start_time"}),
])
def test_scans_prune_columns_and_push_key_filters(spark, sf001, job, unused):
    plan = _plan(job(spark, sf001))
    fields = _scanned_columns(plan)
    assert "id" in fields and not (unused & set(fields)), fields
    assert re.search(r"PushedFilters: \[IsNotNull\(id\), IsNotNull\(study_interval\)", plan), plan


@pytest.mark.parametrize("job", [daily.daily_heart_rate, daily.daily_zone_minutes, daily.daily_stress])
def test_keep_first_is_a_hash_aggregate_with_partial_step(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "SortAggregate" not in plan
    if job is daily.daily_heart_rate:  # readings rarely repeat: they are sorted after one shuffle
        assert _shuffles(plan) == ["id, study_interval, day_in_study, 8"] and "min_by" not in plan, plan
    else:
        assert "partial_min_by" in plan, plan


def test_panel_check_keeps_rows_out_of_aggregates(spark):
    days = spark.range(3).selectExpr("id", "2022 AS study_interval", "1 AS day_in_study", "'x' AS note")
    plan = _plan(unique_by_key(days))
    assert "Window" in plan and "Aggregate" not in plan, plan


def test_episode_readings_meet_by_hour_in_their_only_shuffle(spark, sf001):
    keys = _shuffles(_plan(episodes.episode_heart_rate(spark, sf001)))
    assert any(k.startswith("id, hour") for k in keys) and not any("timestamp" in k for k in keys), keys


def test_wear_time_sorts_readings_once(spark, sf001):
    plan = _plan(episodes.daily_wear_time(spark, sf001))
    assert len(re.findall(r"\bSort \[", plan)) == 1, plan


def test_consistency_check_parts_signals_before_joining(spark, sf001):
    plan = _plan(quality.daily_consistency_flags(spark, sf001))
    assert plan.count("REBALANCE_PARTITIONS_BY_COL") == 4, plan


def test_larger_files_are_sorted_in_more_parts(spark, tmp_path, monkeypatch):
    keys = ["id", "day", "at"]
    rows = spark.range(3000).selectExpr("id % 7 AS id", "id % 50 AS day", "id % 1000 AS at", "id AS _seq")
    rows.repartition(3).write.parquet(f"{tmp_path}/some readings")
    readings = spark.read.parquet(f"{tmp_path}/some readings")
    few = dedup.first_readings(readings, keys, keys[:2])
    monkeypatch.setattr(dedup, "SORTED_BYTES", 1000)
    many = dedup.first_readings(readings, keys, keys[:2])
    assert _shuffles(_plan(few)) == ["id, day, 8"]
    (shuffle,) = _shuffles(_plan(many.groupBy("id", "day").count()))
    assert int(shuffle.split(", ")[-1]) > 8, shuffle
    assert sorted(many.collect()) == sorted(few.collect())


def test_sparse_columns_are_counted_without_sorting_the_panel(spark, monkeypatch):
    days = spark.createDataFrame(
        [(1, 2022, d, 2000, 170.0 if d == 2 else None, 60.0, None, 1.0 if d == 1 else None, 2.0) for d in range(1, 5)],
        "id LONG, study_interval INT, day_in_study INT, birth_year INT, height_cm DOUBLE, weight_kg DOUBLE, bmi DOUBLE, rare DOUBLE, steps DOUBLE")
    counted, count = [], panel_filter.sparse_columns
    monkeypatch.setattr(panel_filter, "sparse_columns", lambda panel: counted.append(panel) or count(panel))
    kept = panel_filter.filter_panel(days)[0]
    assert "rare" not in kept.columns and {"height_cm", "bmi", "steps"} <= set(kept.columns)
    sorted_columns = [c for panel in counted if "Window" in _plan(panel) for c in panel.columns]
    assert set(sorted_columns) <= {"height_cm", "weight_kg", "age", "bmi"}, sorted_columns
