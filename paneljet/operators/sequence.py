"""Ordered operations within a participant: onsets, fills, eligibility, FDR.

Windows are partitioned by participant (and interval) over one row per day,
so a window partition is bounded by the study length, not by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import is_bleeding


def cycle_onsets(days: DataFrame, by: Sequence[str] = ("id", "study_interval"),
                 order: Sequence[str] = ("day_in_study",), label: str = "flow_volume") -> DataFrame:
    """cycle_start_flag = 1 on a bleeding row whose previous existing row is not bleeding.

    A gap in days does not end a run; a row with a null or off label does.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    bleeding = is_bleeding(label)
    prev = F.lag(bleeding, 1, False).over(w)
    return days.withColumn("cycle_start_flag", (bleeding & ~prev).cast("int"))


def count_starts(flags: DataFrame, entities: DataFrame, name: str, min_starts: int) -> DataFrame:
    """Starts per participant (0 when none) and whether they reach ``min_starts``."""
    sums = flags.groupBy("id").agg(F.sum("cycle_start_flag").alias(name))
    out = entities.join(sums, "id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out.withColumn("keep", F.col(name) >= F.lit(min_starts))


def eligible_participants(days: DataFrame, ids: DataFrame, min_starts: int = presets.MIN_CYCLE_STARTS) -> DataFrame:
    flags = cycle_onsets(days)
    return count_starts(flags, ids, "n_menses_starts", min_starts)


def onset_cohorts(days: DataFrame, ids: DataFrame, min_starts: int = presets.MIN_CYCLE_STARTS) -> DataFrame:
    """Runs followed per participant across interval borders."""
    flags = cycle_onsets(days, by=("id",), order=("study_interval", "day_in_study"))
    return count_starts(flags, ids, "n_cycle_starts", min_starts)


def fill_within_group(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Forward fill, then backward fill, in row order, never crossing a group."""
    up_to = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy(*by).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.last(c, True).over(up_to), F.first(c, True).over(from_here)))
    return out


def fdr_adjust(tests: DataFrame, p: str = "p_value", tiebreak: str = "variable", alpha: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg over the rows with a p-value.

    ``q_fdr_bh`` = p * m / rank (rank by ascending p, ties by ``tiebreak``), not
    capped; ``q_monotone`` is the running minimum from the largest p down, capped
    at 1. The test family is one row per variable, so the global window is
    over a bounded table.
    """
    tested = tests.where(F.col(p).isNotNull())
    w_rank = Window.orderBy(F.col(p).asc(), F.col(tiebreak).asc())
    ranked = tested.withColumn("_rank", F.row_number().over(w_rank)) \
                   .withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy()))
    ranked = ranked.withColumn("q_fdr_bh", F.col(p) * F.col("_m") / F.col("_rank"))
    down = Window.orderBy(F.col("_rank").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("q_monotone", F.least(F.min("q_fdr_bh").over(down), F.lit(1.0)))
    ranked = ranked.withColumn("significant", F.col("q_fdr_bh") < F.lit(alpha))
    untested = tests.where(F.col(p).isNull()).select(
        "*", F.lit(None).cast("double").alias("q_fdr_bh"), F.lit(None).cast("double").alias("q_monotone"),
        F.lit(None).cast("boolean").alias("significant"))
    return ranked.drop("_rank", "_m").unionByName(untested)


def with_cycle_days(flags: DataFrame, by: Sequence[str] = ("id", "study_interval"), day: str = "day_in_study") -> DataFrame:
    """Add the latest cycle start, its number and the day counted from it (1 on the start); null before the first start."""
    w = Window.partitionBy(*by).orderBy(day)
    start = F.when(F.col("cycle_start_flag") == 1, F.col(day))
    out = flags.withColumn("start_day", F.max(start).over(w)).withColumn("cycle_number", F.count(start).over(w).cast("int"))
    return out.withColumn("cycle_day", F.col(day) - F.col("start_day") + 1)


def complete_cycles(days: DataFrame, by: Sequence[str] = ("id", "study_interval"), day: str = "day_in_study") -> DataFrame:
    """Cycles that a later start closes: length, diary and bleeding days, and the day of the highest LH (earliest on ties).

    ``days`` is the result of ``with_cycle_days``, one row per person-day.
    """
    lh = F.when(F.col("lh") > 0, F.struct("lh", -F.col(day)))
    cycles = days.where(F.col("start_day").isNotNull()).groupBy(*by, "cycle_number", "start_day").agg(
        F.count(F.lit(1)).alias("n_diary_days"), F.count_if(is_bleeding("flow_volume")).alias("n_bleeding_days"),
        F.max_by(day, lh).alias("lh_peak_day"))
    end = F.lead("start_day").over(Window.partitionBy(*by).orderBy("start_day")) - 1
    return cycles.withColumn("end_day", end).where(F.col("end_day").isNotNull()).select(
        *by, "cycle_number", "start_day", "end_day", (F.col("end_day") - F.col("start_day") + 1).alias("length_days"),
        "n_diary_days", "n_bleeding_days", "lh_peak_day")


def day_to_day(values: DataFrame, entity: str = "id", period: str = "study_interval", day: str = "day_in_study") -> DataFrame:
    """Level, spread, instability and carry-over of (``entity``, ``period``, ``day``, variable, value) rows.

    ``mssd`` is the mean squared change from one day to the next and ``inertia``
    the correlation of neighbouring days (three pairs at least). Days further apart make no pair.
    """
    w = Window.partitionBy(entity, "variable", period).orderBy(day)
    later = F.when(F.lead(day).over(w) == F.col(day) + 1, F.lead("value").over(w))
    v = F.col("value").cast("double")
    pairs = values.withColumn("_later", later.cast("double"))
    earlier = F.when(F.col("_later").isNotNull(), v)
    out = pairs.groupBy(entity, "variable").agg(
        F.count("value").alias("n_days"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.count("_later").alias("n_pairs"), F.avg((F.col("_later") - v) ** 2).alias("mssd"),
        F.regr_sxy("_later", v).alias("_sxy"), F.regr_sxx("_later", v).alias("_sxx"), F.regr_syy("_later", v).alias("_syy"),
        (F.min(earlier) < F.max(earlier)).alias("_moves"), (F.min("_later") < F.max("_later")).alias("_later_moves"))
    inertia = F.when((F.col("n_pairs") >= 3) & F.col("_moves") & F.col("_later_moves"),
                     F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))))
    return out.select(entity, "variable", "n_days", "mean", "std", "n_pairs", "mssd", inertia.alias("inertia"))
