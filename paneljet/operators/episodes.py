"""What sensors read around sleeps and workouts, and how readings lie within the day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import keys_present, local_millis, mask_range, nan_to_null
from paneljet.operators.daily import convert_units
from paneljet.operators.dedup import drop_exact_duplicates, first_readings, keep_first
from paneljet.spec import ENTITY, KEY, ORDER, PERIOD

K = list(KEY)
DAY_MILLIS = 86_400_000
HOUR_MILLIS = 3_600_000
EPISODE = ("episode", *KEY, "start", "duration")


def clock_hour(at) -> Column:
    """Hours from 1970 to a time in milliseconds."""
    return F.floor(at / HOUR_MILLIS)


def valid_heart_rate(readings: DataFrame, low: float = presets.HR_RANGE[0], high: float = presets.HR_RANGE[1],
                     hourly: bool = False) -> DataFrame:
    """Key, time ``at`` in milliseconds and ``bpm`` of the readings behind the daily mean that have a readable time.

    They come sorted by time within each day. With ``hourly``, also their ``hour`` of the
    clock. They then lie together by participant and hour instead of by day, ready for a
    join on these.
    """
    rows = readings.where(keys_present(K)).select(*K, local_millis("timestamp").alias("at"), "timestamp", "bpm", ORDER)
    hour = ["hour"] if hourly else []
    if hourly:
        rows = rows.withColumn("hour", clock_hour(F.col("at")))
    first = first_readings(rows, [*K, "at", "timestamp", *hour], [ENTITY, *hour] if hourly else K)
    return first.select(*K, "at", mask_range("bpm", low, high).alias("bpm"), *hour) \
        .where("at IS NOT NULL AND bpm IS NOT NULL")


def recorded_hours(readings: DataFrame) -> DataFrame:
    """First and last hour of the clock in which each participant has readings, valid or not."""
    hours = readings.select(ENTITY, clock_hour(local_millis("timestamp")).alias("hour"))
    return hours.groupBy(ENTITY).agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))


def valid_glucose(readings: DataFrame, mgdl_ids=presets.GLUCOSE_MGDL_IDS, divisor: float = presets.GLUCOSE_MGDL_DIVISOR,
                  high: float = presets.GLUCOSE_MAX) -> DataFrame:
    """Participant, interval, time ``at`` in milliseconds and ``glucose`` in mmol/L of the readings behind the daily median."""
    rows = readings.where(keys_present(K)).select(*K, "timestamp", "glucose_value", ORDER)
    value = nan_to_null(convert_units("glucose_value", ids=mgdl_ids, divisor=divisor))
    return keep_first(rows, [*K, "timestamp"]).select(ENTITY, PERIOD, local_millis("timestamp").alias("at"), value.alias("glucose")) \
        .where((F.col("glucose") > 0) & (F.col("glucose") <= high) & F.col("at").isNotNull())


def episodes(sleeps: DataFrame, workouts: DataFrame) -> DataFrame:
    """Distinct sleeps and workouts with their start (text) and duration (milliseconds)."""
    def named(df, name, day, start):
        return df.select(F.lit(name).alias("episode"), ENTITY, PERIOD, F.col(day).alias("day_in_study"), F.col(start).alias("start"), "duration")

    return named(sleeps, "sleep", "sleep_end_day_in_study", "start_time") \
        .unionByName(named(workouts, "workout", "start_day_in_study", "start_timestamp")).distinct()


def heart_rate_within(spans: DataFrame, readings: DataFrame, recorded: DataFrame | None = None) -> DataFrame:
    """Count, mean, lowest and highest heart rate from the start of each episode to before its end.

    Readings meet episodes by participant and hour of the clock, so a long recording is
    spread over many tasks and no reading is compared with episodes of other hours. An
    episode reaches over the hours in which its participant has readings at most, so a
    wrong duration costs nothing. Episodes without readings, start or duration stay.
    ``recorded`` gives these hours (see ``recorded_hours``), which saves deriving them
    from the finished readings.
    """
    if "hour" not in readings.columns:
        readings = readings.withColumn("hour", clock_hour(F.col("at")))
    if recorded is None:
        recorded = readings.groupBy(ENTITY).agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    timed = spans.withColumn("from", local_millis("start")).withColumn("to", F.col("from") + nan_to_null("duration")) \
        .where("to > from").join(recorded, ENTITY) \
        .withColumn("first_hour", F.greatest("first_hour", F.floor(F.col("from") / HOUR_MILLIS))) \
        .withColumn("last_hour", F.floor(F.least(F.col("last_hour").cast("double"), F.col("to") / HOUR_MILLIS))).where("first_hour <= last_hour")
    hours = timed.withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))
    met = hours.join(readings.select(ENTITY, "hour", "at", "bpm"), [ENTITY, "hour"]).where("at >= from AND at < to").select(*EPISODE, "bpm")
    return spans.withColumn("bpm", F.lit(None).cast("double")).select(*EPISODE, "bpm").unionByName(met).groupBy(*EPISODE).agg(
        F.count("bpm").alias("n_readings"), F.avg("bpm").alias("hr_mean"), F.min("bpm").alias("hr_min"), F.max("bpm").alias("hr_max"))


def glucose_before(workouts: DataFrame, readings: DataFrame) -> DataFrame:
    """Each workout with the latest glucose reading at or before its start; of readings at one time the highest counts.

    Workouts and readings of a participant and interval are sorted together once, and
    each workout takes the last reading above it, so nothing is joined.
    """
    own = [ENTITY, PERIOD, "day_in_study", "start_timestamp", "activitytypeid", "duration"]
    rows = workouts.withColumnRenamed("start_day_in_study", "day_in_study").where(keys_present(K)).select(*own, ORDER)
    rows = keep_first(rows, own).select(*own, local_millis("start_timestamp").alias("at"), F.lit(True).alias("workout"))
    both = rows.unionByName(readings.withColumn("workout", F.lit(False)), allowMissingColumns=True)
    above = Window.partitionBy(ENTITY, PERIOD).orderBy("at", "workout", "glucose").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(~F.col("workout"), F.struct("at", "glucose")), ignorenulls=True).over(above)
    return both.withColumn("last", last).where("workout").select(
        *own, F.col("last.glucose").alias("glucose_before"), ((F.col("at") - F.col("last.at")) / 60_000).alias("minutes_before"))


def wear_time(readings: DataFrame, max_gap: float = 30.0) -> DataFrame:
    """Minutes per person-day between neighbouring readings, parted at gaps of more than ``max_gap`` minutes."""
    apart = (F.col("at") - F.lag("at").over(Window.partitionBy(*K).orderBy("at"))) / 60_000
    gap = F.when(F.col("apart") > max_gap, F.col("apart"))
    zero = F.lit(0.0)
    return readings.select(*K, apart.alias("apart")).groupBy(*K).agg(
        (F.count(gap) + 1).alias("n_stretches"), F.coalesce(F.sum(F.when(F.col("apart") <= max_gap, F.col("apart"))), zero).alias("wear_minutes"),
        F.coalesce(F.sum(gap), zero).alias("gap_minutes"), F.coalesce(F.max(gap), zero).alias("longest_gap_minutes"))


def daily_rhythm(readings: DataFrame) -> DataFrame:
    """Least-squares fit of one cosine a day to each participant's heart rate, from one pass of mergeable sums.

    Needs three different times of day. These exist when some time lies strictly
    between the earliest and the latest, which is when the sum of
    (time - earliest) * (latest - time) is above zero; it follows exactly from
    integer sums of times and their squares.
    """
    time = F.pmod(F.col("at"), F.lit(DAY_MILLIS))
    angle = time * (2 * math.pi / DAY_MILLIS)
    rows = readings.select(ENTITY, "bpm", time.alias("t"), F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    t = F.col("t").cast("decimal(9,0)")
    sums = rows.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("bpm").alias("y"), F.avg("c").alias("c"), F.avg("s").alias("s"),
        F.var_pop("bpm").alias("yy"), F.var_pop("c").alias("cc"), F.var_pop("s").alias("ss"), F.covar_pop("c", "s").alias("cs"),
        F.covar_pop("bpm", "c").alias("yc"), F.covar_pop("bpm", "s").alias("ys"), (F.min("bpm") < F.max("bpm")).alias("varies"),
        F.min(t).alias("low"), F.max(t).alias("high"), F.sum(t).alias("t1"), F.sum(t * t).alias("t2"))
    count = F.col("n_readings").cast("decimal(18,0)")
    enough = (F.col("low") + F.col("high")) * F.col("t1") - F.col("t2") > count * F.col("low") * F.col("high")
    det = F.col("cc") * F.col("ss") - F.col("cs") ** 2
    a = F.try_divide(F.col("yc") * F.col("ss") - F.col("ys") * F.col("cs"), det)
    b = F.try_divide(F.col("ys") * F.col("cc") - F.col("yc") * F.col("cs"), det)
    fit = sums.withColumn("a", F.when(enough, a)).withColumn("b", F.when(enough, b)).withColumn("amplitude", F.hypot("a", "b"))
    peak = F.pmod(F.atan2("b", "a") * (12 / math.pi), F.lit(24.0))
    explained = F.try_divide(F.col("a") * F.col("yc") + F.col("b") * F.col("ys"), F.col("yy"))
    return fit.select(
        ENTITY, "n_readings", (F.col("y") - F.col("a") * F.col("c") - F.col("b") * F.col("s")).alias("level"), "amplitude",
        F.when(F.col("amplitude") >= 1e-6, F.when(peak < 24, peak).otherwise(0.0)).alias("peak_hour"),
        F.when(F.col("varies"), explained).alias("r_squared"))


def stage_transitions(sleeps: DataFrame) -> DataFrame:
    """How often one sleep stage follows another within an episode, and its share of all steps out of the first stage."""
    data = F.from_json("levels", "data ARRAY<STRUCT<level: STRING>>", {"allowSingleQuotes": "true"})["data"]["level"]
    steps = drop_exact_duplicates(sleeps).select(ENTITY, data.alias("stages")) \
        .select(ENTITY, F.inline(F.transform("stages", lambda s, i: F.struct(s.alias("from_stage"), F.get("stages", i + 1).alias("to_stage")))))
    counts = steps.dropna().groupBy(ENTITY, "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("n_transitions"))
    return counts.withColumn("share", F.col("n_transitions") / F.sum("n_transitions").over(Window.partitionBy(ENTITY, "from_stage")))
