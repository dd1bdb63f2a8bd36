"""Missingness reports: by column, group, participant, phase, day and period.

Each report is one aggregation over all variables at once (never a loop of
jobs per column), unpivoted to a long (…, variable, value) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.functions.columns import is_missing, null_share
from paneljet.sources.sinks import checkpointed


def double_columns(df: DataFrame) -> set[str]:
    return {c for c, t in df.dtypes if t in ("double", "float")}


def _stack(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str = "variable",
           val: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(cols), var, val)


def missing_by_column(df: DataFrame, cols: Sequence[str] | None = None, flag_share: float = 0.40) -> DataFrame:
    cols = list(cols or df.columns)
    dbl = double_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(~is_missing(c, c in dbl), F.lit(1))).cast("double").alias(f"_p{i}")
             for i, c in enumerate(cols)]
    wide = df.groupBy().agg(*aggs)
    stack = ", ".join(f"'{c}', _p{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) AS (variable, n_present)")
    return long.select(
        "variable", F.col("n_present").cast("bigint").alias("n_present"),
        (F.col("_rows") - F.col("n_present")).cast("bigint").alias("n_missing"),
        F.try_divide(F.col("_rows") - F.col("n_present"), F.col("_rows")).alias("missing_share"),
    ).withColumn("high_missing", F.col("missing_share") > F.lit(flag_share))


def missing_by_group(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """(by..., variable, missing_share): share of the group's rows where the variable is missing."""
    dbl = double_columns(df)
    wide = df.groupBy(*by).agg(*[F.avg(is_missing(c, c in dbl).cast("double")).alias(c) for c in cols])
    return _stack(wide, by, cols, "variable", "missing_share")


def with_mean_over(df: DataFrame, part: Sequence[str], value: str, name: str) -> DataFrame:
    return df.withColumn(name, F.avg(value).over(Window.partitionBy(*part)))


def missing_by_participant(df: DataFrame, cols: Sequence[str], flag_share: float = 0.40) -> DataFrame:
    long = missing_by_group(df.where(F.col("id").isNotNull()), ["id"], cols)
    long = with_mean_over(long, ["id"], "missing_share", "mean_missing_share")
    return long.withColumn("high_missing", F.col("mean_missing_share") > F.lit(flag_share))


def missing_by_phase(df: DataFrame, cols: Sequence[str], phase: str = "phase") -> DataFrame:
    long = missing_by_group(df.where(F.col(phase).isNotNull()), [phase], cols)
    means = long.groupBy("variable").agg(F.avg("missing_share").alias("variable_mean_share"))
    ranked = means.withColumn("variable_rank",
                              F.dense_rank().over(Window.orderBy(F.col("variable_mean_share").desc())).cast("int"))
    return long.join(ranked, "variable", "left")


def missing_threshold_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("id", "study_interval"),
                              thresholds: Sequence[float] = (0.5, 0.8, 0.95)) -> DataFrame:
    """Groups (null key parts kept as their own group) whose null share reaches each threshold."""
    long = missing_by_group(df, by, cols)
    th = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    per = long.select("variable", "missing_share", th)
    out = per.groupBy("variable", "threshold").agg(
        F.count_if(F.col("missing_share") >= F.col("threshold")).cast("bigint").alias("n_groups"),
        F.count(F.lit(1)).alias("_groups"))
    return out.select("variable", "threshold", "n_groups",
                      (F.lit(100.0) * F.col("n_groups") / F.col("_groups")).alias("pct_groups"))


def row_missing_share(df: DataFrame, cols: Sequence[str], name: str = "row_share") -> DataFrame:
    return df.withColumn(name, null_share(list(cols), double_columns(df)))


def complete_day_eligibility(days: DataFrame, cols: Sequence[str], min_days: int = 30,
                             primary: float = 0.50, sensitivity: float = 0.40) -> DataFrame:
    dbl = double_columns(days)
    complete = F.lit(True)
    for c in cols:
        complete = complete & ~is_missing(c, c in dbl)
    per = days.groupBy("id").agg(F.count(F.lit(1)).alias("n_days"),
                                 F.count_if(complete).cast("bigint").alias("n_complete_days"))
    per = per.withColumn("proportion_missing", F.lit(1.0) - F.col("n_complete_days") / F.col("n_days")) \
             .withColumn("fails_min_days", F.col("n_days") < F.lit(min_days))
    return per.withColumn("exclude_primary", (F.col("proportion_missing") > primary) | F.col("fails_min_days")) \
              .withColumn("exclude_sensitivity", (F.col("proportion_missing") > sensitivity) | F.col("fails_min_days"))


def missing_entity_day_grid(df: DataFrame, cols: Sequence[str], horizon: int = 90) -> DataFrame:
    """Mean row null share per participant and day on a dense 1..horizon axis (null where no row)."""
    shares = row_missing_share(df.where(F.col("id").isNotNull()), cols)
    per_day = shares.groupBy("id", "day_in_study").agg(F.avg("row_share").alias("mean_missing_share"))
    grid = df.select("id").where(F.col("id").isNotNull()).distinct() \
             .select("id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_in_study"))
    return grid.join(per_day, ["id", "day_in_study"], "left")


def missing_over_time(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    shares = row_missing_share(df.where(F.col("day_in_study").isNotNull()), cols)
    return shares.groupBy("day_in_study").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.avg("row_share").alias("mean_missing_share"))


def phase_balance(df: DataFrame, phase: str = "phase") -> DataFrame:
    out = df.where(F.col(phase).isNotNull()).groupBy(phase).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_distinct("id").alias("n_participants"))
    return out.withColumn("days_per_participant", F.col("n_days") / F.col("n_participants"))


def block_overlap(days: DataFrame, block_a: Sequence[str], block_b: Sequence[str]) -> DataFrame:
    dbl = double_columns(days)

    def any_present(cols):
        cond = F.lit(False)
        for c in cols:
            cond = cond | ~is_missing(c, c in dbl)
        return cond

    both = any_present(block_a) & any_present(block_b)
    return days.groupBy("id").agg(F.count(F.lit(1)).alias("n_days"),
                                  F.count_if(both).cast("bigint").alias("n_overlap_days"))


def box_numbers(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles (interpolated), whiskers at the furthest values within 1.5 IQR, and outlier count."""
    from paneljet.operators.percentiles import column_percentiles

    q = column_percentiles(df, [group], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = df.join(q, group, "inner")
    v = F.col(value)
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    out = joined.groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.count_if((v < lo_fence) | (v > hi_fence)).cast("bigint").alias("n_outliers"))
    return out.select(group, "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def with_rank(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Number the rows from 1 in this order: sorted ranges, each counting on from the rows of those before it."""
    ranges = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place")))
    # One row per range, however many rows there are.
    before = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", (F.sum("_n").over(
        Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    return ranges.join(F.broadcast(before), "_range") \
        .withColumn(name, (F.col("_before") + F.col("_place") + 1).cast("int")).drop("_range", "_place", "_before")


def missing_matrix_ranked(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Entity x variable missing shares with both axes ranked, most missing first.

    Entities are ranked by the mean of their shares over the variables, and
    variables by the unweighted mean of their shares over the entities (every
    entity counts once, whatever its row count). Ties rank by name. Entities are
    ranked in ranges over many tasks; the variable table (one row per listed
    column) is ranked in one and broadcast to the cells.
    """
    cells = checkpointed(missing_by_group(df.where(F.col(by).isNotNull()), [by], cols))
    ent = cells.groupBy(by).agg(F.avg("missing_share").alias("entity_mean_share"))
    ent = with_rank(ent, [F.col("entity_mean_share").desc(), F.col(by)], "entity_rank")
    var = cells.groupBy("variable").agg(F.avg("missing_share").alias("variable_mean_share"))
    var = var.withColumn("variable_rank", F.row_number().over(
        Window.orderBy(F.col("variable_mean_share").desc(), F.col("variable"))).cast("int"))
    return cells.join(ent, by).join(F.broadcast(var), "variable") \
        .select(by, "variable", "missing_share", "entity_mean_share", "entity_rank", "variable_mean_share",
                "variable_rank")


def row_completeness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per row: the share of the listed columns missing, whether any is present and whether all are."""
    dbl = double_columns(df)
    present = [~is_missing(c, c in dbl) for c in cols]
    any_present, all_present = F.lit(False), F.lit(True)
    for p in present:
        any_present, all_present = any_present | p, all_present & p
    return row_missing_share(df, cols).withColumn("any_present", any_present).withColumn("all_present", all_present)
