"""Cycle phases of days without a label, from the days around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.spec import DAY, ENTITY, KEY, PERIOD

# Days after which it no longer matters how long a phase has lasted.
LONGEST_PHASE = 30
# Weight of the phases' overall shares, against 1 for the day's neighbours.
PRIOR = 0.01


def with_surroundings(days: DataFrame) -> DataFrame:
    """Add the last phase before each day, the next one after it (with their distances) and the earlier one's length so far."""
    order = Window.partitionBy(ENTITY, PERIOD).orderBy(DAY)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    labelled = F.when(F.col("phase").isNotNull(), F.struct(DAY, "phase"))
    days = days.withColumns({"last": F.last(labelled, True).over(before), "next": F.first(labelled, True).over(after)})
    starts = F.when(F.col("phase").isNotNull() & ~F.col("phase").eqNullSafe(F.col("last.phase")), F.col(DAY))
    return days.withColumn("starts", starts).withColumn("lasted", F.least(F.col(DAY) - F.max("starts").over(before), F.lit(LONGEST_PHASE))).select(
        *KEY, "phase", F.col("last.phase").alias("last_phase"), F.col("next.phase").alias("next_phase"), "lasted",
        (F.col(DAY) - F.col(f"last.{DAY}")).alias("since"), (F.col(f"next.{DAY}") - F.col(DAY)).alias("until"))


def estimate_phases(days: DataFrame) -> DataFrame:
    """The likeliest phase of every day, labelled or not, and its chance.

    ``days`` has one row per person-day with its ``phase`` or null. Three things count:
    how often other people's days between the same two phases, as long after the start
    of the earlier one, had each phase; the two phases themselves, nearer ones more; and
    each phase's share of all other days. A day's own label never counts towards its
    estimate, unless it is the only label there is. Without labels both columns are null.

    Phases are few, and each is a column of counts here. The table of surroundings, sent to
    every executor, has a row per pair of phases and length, so data don't make it grow.
    """
    totals = {r["phase"]: r["count"] for r in days.where("phase IS NOT NULL").groupBy("phase").count().collect()}
    if not totals:
        return days.select(*KEY, "phase", F.lit(None).cast("string").alias("estimated_phase"), F.lit(None).cast("double").alias("probability"))
    phases, n = sorted(totals), sum(totals.values())
    place = F.to_json(F.struct("last_phase", "next_phase", "lasted"))
    days = with_surroundings(days).withColumn("place", place)
    own = days.groupBy(ENTITY, "place").agg(*[F.count_if(F.col("phase") == F.lit(p)).alias(f"own{i}") for i, p in enumerate(phases)])
    everyone = own.groupBy("place").agg(*[F.sum(f"own{i}").alias(f"all{i}") for i in range(len(phases))])
    near = 1 / F.col("since"), 1 / F.col("until")
    scores = []
    for i, p in enumerate(phases):
        votes = sum(F.when(F.col(c) == F.lit(p), w).otherwise(0.0) for c, w in zip(("last_phase", "next_phase"), near))
        neighbours = F.coalesce(F.try_divide(votes, sum(F.coalesce(w, F.lit(0.0)) for w in near)), F.lit(0.0))
        is_own = F.coalesce((F.col("phase") == F.lit(p)).cast("int"), F.lit(0))
        others = F.lit(1.0) if n == 1 else (totals[p] - is_own) / (n - F.col("phase").isNotNull().cast("int"))
        scores.append(F.struct((F.col(f"all{i}") - F.col(f"own{i}") + neighbours + PRIOR * others).alias("score"), F.lit(p).alias("phase")))
    scored = days.join(own, [ENTITY, "place"]).join(F.broadcast(everyone), "place").withColumn("scores", F.array(*scores))
    best = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + s["score"])
    return scored.select(*KEY, "phase", best["phase"].alias("estimated_phase"), (best["score"] / total).alias("probability"))
