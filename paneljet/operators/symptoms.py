"""Models of coded symptoms that follow from sums per person, so each takes one pass over the diary."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.spec import DAY, ENTITY, KEY, PERIOD

PHASE_LEVELS = "variable STRING, phase STRING, n_ids BIGINT, n_days BIGINT, estimate DOUBLE, std_error DOUBLE, var_person DOUBLE, var_error DOUBLE"
NETWORK = "outcome STRING, predictor STRING, coefficient DOUBLE, n_pairs BIGINT"


class _Groups:
    """Sums over the people of one variable, by their number of days; n, s and q are counts per phase, sums of values, and sums of squares."""

    def __init__(self, rows: list, phases: int):
        self.days = np.array([r["days"] for r in rows], float)
        self.people = np.array([r["people"] for r in rows], float)
        self.n_ids, self.n = (np.array([[r[f"{c}{p}"] for p in range(phases)] for r in rows], float).sum(0) for c in ("ids", "n"))
        self.used = np.flatnonzero(self.n)
        self.s = np.array([[r[f"s{p}"] for p in self.used] for r in rows], float).sum(0)
        self.q = sum(r["q"] for r in rows)
        self.ns = np.array([[r[f"ns{p}"] for p in self.used] for r in rows], float)
        self.ss = np.array([r["ss"] for r in rows], float)
        self.nn = np.array([[[r[f"nn{min(a, b)}_{max(a, b)}"] for b in self.used] for a in self.used] for r in rows], float)

    def fit(self, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Phase levels, the inverse of their normal matrix and the sum of squares when person means count by ``weight``."""
        inverse = np.linalg.pinv(np.diag(self.n[self.used]) - np.tensordot(weight, self.nn, 1), hermitian=True)
        right = self.s - weight @ self.ns
        levels = inverse @ right
        return levels, inverse, self.q - weight @ self.ss - levels @ right

    def at(self, ratio: float) -> tuple[float, np.ndarray, np.ndarray, float]:
        """-2 log likelihood (less a constant) for a ratio of the two variances, with the fit."""
        levels, inverse, squares = self.fit(ratio / (1 + ratio * self.days))
        error = squares / self.n.sum()
        return self.n.sum() * np.log(error) + self.people @ np.log1p(ratio * self.days), levels, inverse, error

    def best_ratio(self) -> float:
        grid = np.concatenate(([0.0], np.geomspace(1e-6, 1e6, 121)))
        best = int(np.argmin([self.at(r)[0] for r in grid]))
        low, high = grid[max(0, best - 1)], grid[min(len(grid) - 1, best + 1)]
        for _ in range(80):  # the likelihood has one peak between the neighbours of the best grid point
            a, b = high - (high - low) * 0.618034, low + (high - low) * 0.618034
            low, high = (low, b) if self.at(a)[0] < self.at(b)[0] else (a, high)
        middle = (low + high) / 2
        return 0.0 if self.at(0.0)[0] <= self.at(middle)[0] else middle


def phase_levels(values: DataFrame) -> DataFrame:
    """Level of each variable per phase when every person has a level of their own.

    ``values`` holds ``id``, ``phase``, ``variable`` and ``value``. A value is its
    phase's level plus a normal deviation of the person plus a normal error; levels and
    both variances have the highest likelihood. Only the number of a person's days sets
    how their mean counts, so sums over people with equal numbers of days are all that
    the search needs. They reach the driver as one row per variable and number of days.
    """
    values = values.where(F.col("phase").isNotNull() & F.col("value").isNotNull())
    phases = sorted(r["phase"] for r in values.select("phase").distinct().collect())
    at, value = range(len(phases)), F.col("value").cast("double")
    is_phase = [F.col("phase") == F.lit(p) for p in phases]
    people = values.groupBy("variable", ENTITY).agg(
        F.count(value).alias("days"), F.sum(value).alias("sum"), F.sum(value * value).alias("q"), *[F.count_if(is_phase[p]).alias(f"n{p}") for p in at],
        *[F.coalesce(F.sum(F.when(is_phase[p], value)), F.lit(0.0)).alias(f"s{p}") for p in at])
    groups = people.groupBy("variable", "days").agg(
        F.count(F.lit(1)).alias("people"), F.sum("q").alias("q"), F.sum(F.col("sum") ** 2).alias("ss"),
        *[F.sum(f"{c}{p}").alias(f"{c}{p}") for c in "ns" for p in at], *[F.count_if(F.col(f"n{p}") > 0).alias(f"ids{p}") for p in at],
        *[F.sum(F.col(f"n{p}") * F.col("sum")).alias(f"ns{p}") for p in at],
        *[F.sum(F.col(f"n{a}") * F.col(f"n{b}")).alias(f"nn{a}_{b}") for a, b in combinations_with_replacement(at, 2)])
    by_variable: dict[str, list] = {}
    for row in groups.collect():
        by_variable.setdefault(row["variable"], []).append(row)
    out = []
    for variable, rows in by_variable.items():
        g = _Groups(rows, len(phases))
        if g.people.sum() < 2 or g.fit(1 / g.days)[2] < 1e-9 * max(1.0, g.q):
            continue
        ratio = g.best_ratio()
        _, levels, inverse, error = g.at(ratio)
        out += [(variable, phases[p], int(g.n_ids[p]), int(g.n[p]), float(levels[i]), float(np.sqrt(inverse[i, i] * error)), float(ratio * error), float(error))
                for i, p in enumerate(g.used)]
    return values.sparkSession.createDataFrame(out, PHASE_LEVELS)


def next_day_network(codes: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Effect of each variable on each one of the next day, within people and net of the other variables.

    ``codes`` has one row per person-day. Products of a pair of days, less those of the
    person's means, add up over people; one row of sums reaches the driver.
    """
    names = list(variables)
    order = Window.partitionBy(ENTITY, PERIOD).orderBy(DAY)
    follows = F.lead(DAY).over(order) == F.col(DAY) + 1
    x, y = [f"x{i}" for i in range(len(names))], [f"y{i}" for i in range(len(names))]
    pairs = codes.select(ENTITY, *[F.col(c).cast("double").alias(a) for c, a in zip(names, x)],
                         *[F.when(follows, F.lead(c).over(order)).cast("double").alias(b) for c, b in zip(names, y)]).dropna()
    products = [*combinations_with_replacement(x, 2), *product(x, y)]
    people = pairs.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in x + y], *[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in products])
    sums = people.agg(F.sum("n").alias("n"), *[F.sum(F.col(a + b) - F.col(a) * F.col(b) / F.col("n")).alias(a + b) for a, b in products]).first()
    out = [(b, a, None, sums["n"] or 0) for b, a in product(names, names)]
    if sums["n"]:
        left = np.array([[sums[min(a, b) + max(a, b)] for b in x] for a in x])
        if np.linalg.matrix_rank(left, tol=1e-9 * max(1.0, np.trace(left)), hermitian=True) == len(names):
            effects = np.linalg.solve(left, np.array([[sums[a + b] for b in y] for a in x]))
            out = [(names[j], names[i], float(effects[i, j]), sums["n"]) for j, i in product(range(len(names)), repeat=2)]
    return codes.sparkSession.createDataFrame(out, NETWORK)


def level_shift(values: DataFrame, by: Sequence[str], min_days: int = 3) -> DataFrame:
    """The day from which a series stays higher: the split into two levels with the least squared distance from them.

    ``values`` holds the columns ``by``, a day and a ``value``. Both parts have
    ``min_days`` values at least. Returns ``n_values``, ``shift_day`` and ``rise`` per
    series, null where no split has a higher later part; of equally good splits the
    earliest counts.
    """
    by = list(by)
    before = Window.partitionBy(*by).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*by).orderBy(DAY).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(*by)
    splits = values.withColumn("n1", F.count("value").over(before)).withColumn("n2", F.count("value").over(after)) \
        .withColumn("rise", F.avg("value").over(after) - F.avg("value").over(before))
    # The squared distances that a split saves compared with one level for all values.
    saved = F.when((F.col("n1") >= min_days) & (F.col("n2") >= min_days) & (F.col("rise") > 0),
                   F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2")) * F.col("rise") ** 2)
    best = F.col("saved") >= F.max("saved").over(whole) - 1e-9
    return splits.withColumn("saved", saved).withColumn("best", F.when(best, F.struct(F.col(DAY).alias("day"), "rise"))).groupBy(*by).agg(
        F.count("value").alias("n_values"), F.min("best").alias("first")).select(*by, "n_values", F.col("first.day").alias("shift_day"), "first.rise")


def cycle_temperature_shift(cycles: DataFrame, temperatures: DataFrame, value: str, low: float = -3.0, high: float = 3.0, min_days: int = 3) -> DataFrame:
    """Day of each complete cycle on which temperature rises for good, and its distance from the LH peak."""
    own = [ENTITY, PERIOD, "cycle_number"]
    days = temperatures.select(*KEY, F.col(value).alias("value")).where(F.col("value").between(low, high))
    in_cycle = days.join(cycles.select(*own, "start_day", "end_day"), [ENTITY, PERIOD]).where(F.col(DAY).between(F.col("start_day"), F.col("end_day")))
    shifts = level_shift(in_cycle.select(*own, DAY, "value"), own, min_days)
    return cycles.join(shifts, own, "left").select(
        *own, F.coalesce("n_values", F.lit(0).cast("bigint")).alias("n_temperature_days"), "shift_day", "rise",
        (F.col("shift_day") - F.col("lh_peak_day")).alias("days_after_lh_peak"))
