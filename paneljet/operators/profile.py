"""Distribution profiles of raw readings and daily variables.

Inputs are long tables (variable, value); one aggregation covers every
variable. Second-pass statistics (share beyond 3 SD, histogram bins, kernel
density) join the per-variable moments back: that table has one row per
variable, so its size is bounded by the number of variables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.operators.percentiles import column_percentiles, value_counts

DESCRIBE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def per_variable(df: DataFrame) -> DataFrame:
    """Broadcast a table holding at most one row per variable (or per variable and bin).

    Its size is bounded by the column list the caller passed, never by the
    data. Joining it to a long table by shuffle would hash every value of one
    variable into a single task, so it always ships whole instead.
    """
    return F.broadcast(df)


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot to (ids..., variable, value) with null and NaN values dropped."""
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]) \
             .unpivot(list(ids), list(cols), "variable", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def describe(long: DataFrame, probs: Sequence[float] = DESCRIBE_PROBS) -> DataFrame:
    """Count, mean, standard deviation, extremes and percentiles per variable, from one scan of ``long``."""
    v, w = F.col("value"), F.col("_w")
    counts = value_counts(long, ["variable"], "value")
    sums = counts.groupBy("variable").agg(F.sum(w).alias("n"), (F.sum(v * w) / F.sum(w)).alias("mean"),
                                          F.min(v).alias("min"), F.max(v).alias("max"))
    apart = counts.join(per_variable(sums.select("variable", "n", "mean")), "variable") \
        .groupBy("variable", "n").agg(F.sum(w * (v - F.col("mean")) ** 2).alias("_apart"))
    moments = sums.join(apart.select("variable", F.sqrt(F.try_divide("_apart", F.col("n") - 1)).alias("std")), "variable")
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    pct = column_percentiles(counts, ["variable"], "value", probs, names)
    out = moments.join(pct, "variable", "left")
    return out.select("variable", "n", "mean", "std", "min", *names, "max")


def shape_summary(wide: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Moments, missing and zero shares, biased skewness and share beyond 3 SD per variable."""
    counts = wide.groupBy().agg(F.count(F.lit(1)).alias("_rows"),
                                *[F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in cols])
    counts = counts.unpivot(["_rows"], list(cols), "variable", "_present")
    long = long_values(wide, cols)
    v = F.col("value")
    m = long.groupBy("variable").agg(F.count(v).alias("_n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                                     F.min(v).alias("min"), F.max(v).alias("max"),
                                     F.count_if(v == 0).alias("_zeros"), F.skewness(v).alias("_skew"))
    extreme = long.join(per_variable(m.select("variable", "mean", "std")), "variable") \
        .groupBy("variable").agg(F.count_if(F.abs(v - F.col("mean")) > F.lit(3.0) * F.col("std")).alias("_ext"))
    out = m.join(extreme, "variable").join(counts, "variable", "left")
    ok_std = F.col("std") > 0
    return out.select(
        "variable", "mean", "std", "min", "max",
        (F.lit(100.0) * (F.col("_rows") - F.col("_n")) / F.col("_rows")).alias("percent_missing"),
        (F.lit(100.0) * F.col("_zeros") / F.col("_n")).alias("percent_zero"),
        F.when(ok_std, F.col("_skew")).alias("skewness"),
        F.when(ok_std, F.lit(100.0) * F.col("_ext") / F.col("_n")).otherwise(F.lit(0.0)).alias("percent_extreme_3sd"))


def variable_diagnostics(wide: DataFrame, cols: Sequence[str], min_n: int = 10) -> DataFrame:
    long = long_values(wide, cols)
    v = F.col("value")
    m = long.groupBy("variable").agg(F.count(v).alias("n"), F.count_if(v == 0).alias("_zeros"),
                                     F.skewness(v).alias("_skew"), F.max(v).alias("_max"),
                                     F.stddev_pop(v).alias("_sd"))
    med = column_percentiles(long, ["variable"], "value", [0.5], ["_median"])
    out = m.where(F.col("n") >= min_n).join(med, "variable", "left")
    return out.select("variable", "n", (F.col("_zeros") / F.col("n")).alias("zero_frac"),
                      F.when(F.col("_sd") > 0, F.col("_skew")).alias("skewness"),
                      F.when(F.col("_median") != 0, F.col("_max") / F.col("_median")).alias("max_median_ratio"))


def histogram(long: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max; the last bin holds the max; a constant spans +-0.5."""
    v = F.col("value")
    bounds = long.groupBy("variable").agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    const = F.col("_lo") == F.col("_hi")
    bounds = bounds.select("variable",
                           F.when(const, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                           F.when(const, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = long.join(per_variable(bounds), "variable").select(
        "variable", F.least(F.floor((v - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)).alias("bin"))
    counts = binned.groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("variable", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["variable", "bin"], "left")
    return out.select("variable", F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _kernel_sums(points: int):
    """Per task: the weighted kernels of its values, added up at every grid point of each variable."""
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, codes = np.unique(batch.column("variable").to_numpy(zero_copy_only=False), return_inverse=True)
            value, weight, low, step, width = (batch.column(c).to_numpy() for c in ("value", "_w", "_lo", "_step", "_h"))
            for i, name in enumerate(names):
                own = np.flatnonzero(codes == i)
                grid = low[own[0]] + np.arange(points) * step[own[0]]
                total = sums.setdefault(name, np.zeros(points))
                for part in np.array_split(own, len(own) // 1024 + 1):
                    h = width[part]
                    z = (grid[:, None] - value[part]) / h
                    total += (np.exp(-z * z / 2) * (weight[part] / (h * math.sqrt(2 * math.pi)))).sum(1)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "variable": pa.array([name] * points), "_i": pa.array(np.arange(points, dtype=np.int32)), "_density": total})

    return run


def kernel_density(long: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian KDE per variable: bandwidth s * n^(-1/5), an even grid from min to max, scaled to counts.

    Equal values are counted first. Each task then adds up the weighted kernels of its
    distinct values, so it passes on one row per variable and grid point, however many
    values there are. A variable whose values are all equal has no density: its counts
    are null.
    """
    v = F.col("value")
    params = long.groupBy("variable").agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"),
                                          F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    params = params.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))) \
                   .withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1)))
    counted = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_w"))
    both = counted.join(per_variable(params.where("_h > 0")), "variable").select("variable", "value", "_w", "_lo", "_step", "_h")
    sums = both.mapInArrow(_kernel_sums(points), "variable STRING, _i INT, _density DOUBLE") \
        .groupBy("variable", "_i").agg(F.sum("_density").alias("count_density"))
    grid = params.select("variable", "_lo", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i"))
    return grid.join(sums, ["variable", "_i"], "left").select(
        "variable", (F.col("_i") + 1).cast("int").alias("point"), (F.col("_lo") + F.col("_i") * F.col("_step")).alias("x"), "count_density")


def daily_mean_and_median(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    v = F.col("value")
    return long.groupBy("variable", *keys).agg(F.avg(v).alias("daily_mean"), F.median(v).alias("daily_median"))


def sign_counts(wide: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, missing (null or NaN), zero, positive and negative counts, in one pass.

    After a log transform, zeros are readings of exactly 1 and negatives are
    readings below 1; after ``log1p`` a negative means a fractional reading
    below 1, which counts like steps or minutes should never hold.
    """
    cols = list(cols)
    if not cols:
        return wide.sparkSession.createDataFrame(
            [], "variable STRING, n_rows BIGINT, n_missing BIGINT, n_zero BIGINT, n_positive BIGINT, "
                "n_negative BIGINT")
    v = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in cols}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(v[c].isNull()).alias(f"_m{i}"), F.count_if(v[c] == 0).alias(f"_z{i}"),
                 F.count_if(v[c] > 0).alias(f"_p{i}"), F.count_if(v[c] < 0).alias(f"_n{i}")]
    row = wide.groupBy().agg(*aggs)
    structs = [F.struct(F.lit(c).alias("variable"), F.col(f"_m{i}").alias("n_missing"), F.col(f"_z{i}").alias("n_zero"),
                        F.col(f"_p{i}").alias("n_positive"), F.col(f"_n{i}").alias("n_negative"))
               for i, c in enumerate(cols)]
    long = row.select("_rows", F.inline(F.array(*structs)))
    return long.select("variable", F.col("_rows").alias("n_rows"),
                       *[F.col(c).cast("bigint").alias(c) for c in ["n_missing", "n_zero", "n_positive", "n_negative"]])
