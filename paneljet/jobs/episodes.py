"""Sleeps, workouts and the daily course of the heart rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneljet.operators import episodes as E
from paneljet.sources.tables import read_table


def episode_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Heart rate during each sleep and each workout."""
    spans = E.episodes(read_table(spark, root, "sleep_episodes"), read_table(spark, root, "exercise_log"))
    readings = read_table(spark, root, "heart_rate")
    return E.heart_rate_within(spans, E.valid_heart_rate(readings, hourly=True), E.recorded_hours(readings))


def glucose_before_workout(spark: SparkSession, root: str) -> DataFrame:
    """The last glucose reading before each workout, to see at which level people start to exercise."""
    return E.glucose_before(read_table(spark, root, "exercise_log"), E.valid_glucose(read_table(spark, root, "glucose")))


def daily_wear_time(spark: SparkSession, root: str, max_gap: float = 30.0) -> DataFrame:
    """Wear time of the wristband per day and the gaps in it, judged from the heart-rate readings."""
    return E.wear_time(E.valid_heart_rate(read_table(spark, root, "heart_rate")), max_gap)


def heart_rate_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Level, swing and peak hour of each participant's daily heart-rate rhythm."""
    return E.daily_rhythm(E.valid_heart_rate(read_table(spark, root, "heart_rate")))


def sleep_stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each participant's sleep passes from one stage to another."""
    return E.stage_transitions(read_table(spark, root, "sleep_episodes"))
