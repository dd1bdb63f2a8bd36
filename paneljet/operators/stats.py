"""Statistical diagnostics as aggregations: ICC, missingness tests, correlations, VIF.

Each test reduces the panel to small sufficient statistics in one Spark
pass (counts per phase and participant, cross-products per pair). Only those
statistics, bounded by the number of variables and phases, are finished on
the driver or in a pandas UDF over one row per variable.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneljet.functions.columns import is_missing
from paneljet.functions.distributions import chi2_sf, two_sided_normal_p
from paneljet.operators.missingness import double_columns
from paneljet.operators.profile import long_values, per_variable
from paneljet.operators.sequence import fdr_adjust
from paneljet.sources.sinks import checkpointed


def entity_moments(wide: DataFrame, cols: Sequence[str], entity: str = "id") -> DataFrame:
    """Mean ``_m``, sample variance ``_v`` and number ``_c`` of each entity's values per variable."""
    return long_values(wide, cols, [entity]).groupBy("variable", entity).agg(
        F.avg("value").alias("_m"), F.var_samp("value").alias("_v"), F.count("value").alias("_c"))


def icc(wide: DataFrame, cols: Sequence[str], entity: str = "id", min_ids: int = 5, least: float = 0.0) -> DataFrame:
    """Between-entity variance of entity means vs mean within-entity variance; variances below ``least`` are rounding, so 0."""
    return icc_of_moments(entity_moments(wide, cols, entity), min_ids, least)


def icc_of_moments(per: DataFrame, min_ids: int = 5, least: float = 0.0) -> DataFrame:
    out = per.groupBy("variable").agg(F.count(F.lit(1)).alias("n_ids"), F.var_samp("_m").alias("var_between"),
                                      F.avg(F.when(F.col("_c") >= 2, F.col("_v"))).alias("var_within"))
    out = out.where(F.col("n_ids") >= min_ids)
    for c in ("var_between", "var_within"):
        out = out.withColumn(c, F.when(F.col(c) < least, 0.0).otherwise(F.col(c)))
    total = F.col("var_between") + F.col("var_within")
    return out.withColumn("icc", F.when(total != 0, F.col("var_between") / total))


def _missing_long(df: DataFrame, cols: Sequence[str], phase: str, entity: str | None) -> DataFrame:
    dbl = double_columns(df)
    rows = df.where(F.col(phase).isNotNull())
    ids = [entity] if entity else []
    flags = rows.select(*ids, phase, *[is_missing(c, c in dbl).cast("int").alias(c) for c in cols])
    return flags.unpivot([*ids, phase], list(cols), "variable", "_y")


def missingness_chi2(df: DataFrame, cols: Sequence[str], phase: str = "phase") -> DataFrame:
    """Chi-square test of phase x missing per variable (Yates when df = 1), then FDR."""
    long = _missing_long(df, cols, phase, None)
    cells = long.groupBy("variable", phase).agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_miss"))
    per_var = Window.partitionBy("variable")
    cells = cells.withColumn("_rows_all", F.sum("_n").over(per_var)).withColumn("_miss_all", F.sum("_miss").over(per_var)) \
                 .withColumn("_k", F.count(F.lit(1)).over(per_var))
    df_ = F.col("_k") - 1
    c = F.when(df_ == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    e_miss = F.col("_n") * F.col("_miss_all") / F.col("_rows_all")
    e_pres = F.col("_n") * (F.col("_rows_all") - F.col("_miss_all")) / F.col("_rows_all")
    o_miss = F.col("_miss")
    o_pres = F.col("_n") - F.col("_miss")

    def term(o, e):
        d = F.greatest(F.abs(o - e) - c, F.lit(0.0))
        return F.when(e > 0, d * d / e).otherwise(F.lit(0.0))

    cells = cells.withColumn("_chi", term(o_miss, e_miss) + term(o_pres, e_pres))
    tests = cells.groupBy("variable").agg(
        F.sum("_chi").alias("chi2_stat"), F.first(df_).cast("int").alias("df"),
        (F.first("_miss_all") / F.first("_rows_all")).alias("overall_missing_rate"))
    tests = tests.where((F.col("overall_missing_rate") > 0) & (F.col("overall_missing_rate") < 1))
    tests = tests.withColumn("p_value", F.when(F.col("df") == 0, F.lit(1.0)).otherwise(
        chi2_sf(F.col("chi2_stat"), F.col("df"))))
    out = fdr_adjust(tests, "p_value", "variable")
    return out.select("variable", "chi2_stat", "df", "p_value", "overall_missing_rate", "q_fdr_bh", "q_monotone",
                      "significant")


def missingness_gee(df: DataFrame, cols: Sequence[str], phase: str = "phase", entity: str = "id") -> DataFrame:
    """Closed-form clustered logistic test of missing ~ phase (independence, robust variance).

    With one categorical predictor the model is saturated: beta_k is the
    difference of phase logits, and the sandwich variance is a sum over
    clusters of squared score contributions, all from per (participant, phase)
    counts, which are computed once. Phases are ordered by name; the first is the
    baseline.
    """
    long = _missing_long(df.where(F.col(entity).isNotNull()), cols, phase, entity)
    cnt = checkpointed(long.groupBy("variable", entity, phase).agg(F.count(F.lit(1)).alias("_nik"), F.sum("_y").alias("_yik")))
    tot = cnt.groupBy("variable", phase).agg(F.sum("_nik").alias("_Nk"), F.sum("_yik").alias("_Yk"))
    tot = tot.withColumn("_pk", F.col("_Yk") / F.col("_Nk"))
    base_w = Window.partitionBy("variable").orderBy(phase)
    tot = tot.withColumn("_rank", F.row_number().over(base_w))
    per_var = tot.groupBy("variable").agg(
        F.sum("_Yk").alias("_Y"), F.sum("_Nk").alias("_N"),
        F.max(F.when(F.col("_rank") == 1, F.col(phase))).alias("_base"),
        F.max(F.when(F.col("_rank") == 1, F.col("_pk"))).alias("_p0"),
        F.bool_or((F.col("_pk") <= 0) | (F.col("_pk") >= 1)).alias("_separated"))
    per_var = per_var.withColumn("overall_missing_rate", F.col("_Y") / F.col("_N"))
    per_var = per_var.where((F.col("overall_missing_rate") > 0) & (F.col("overall_missing_rate") < 1))

    u = cnt.join(tot.select("variable", phase, "_Nk", "_pk"), ["variable", phase])
    u = u.withColumn("_u", F.try_divide(F.col("_yik") - F.col("_nik") * F.col("_pk"),
                                        F.col("_Nk") * F.col("_pk") * (F.lit(1.0) - F.col("_pk"))))
    u = u.join(per_variable(per_var.select("variable", "_base")), "variable")
    base_u = u.where(F.col(phase) == F.col("_base")).select("variable", entity, F.col("_u").alias("_u0"))
    s0 = base_u.groupBy("variable").agg(F.sum(F.col("_u0") * F.col("_u0")).alias("_S0"))
    other = u.where(F.col(phase) != F.col("_base")).join(base_u, ["variable", entity], "left") \
             .withColumn("_u0", F.coalesce("_u0", F.lit(0.0)))
    part = other.groupBy("variable", phase).agg(
        F.sum((F.col("_u") - F.col("_u0")) ** 2 - F.col("_u0") ** 2).alias("_part"))
    terms = part.join(s0, "variable", "left").join(tot.select("variable", phase, "_pk"), ["variable", phase]) \
                .join(per_variable(per_var.select("variable", "_p0")), "variable")
    def logit(p):
        return F.log(F.try_divide(p, F.lit(1.0) - p))

    terms = terms.withColumn("_var", F.col("_part") + F.coalesce("_S0", F.lit(0.0))) \
                 .withColumn("_beta", logit(F.col("_pk")) - logit(F.col("_p0"))) \
                 .withColumn("_z", F.try_divide(F.col("_beta"), F.sqrt("_var")))
    terms = terms.withColumn("_p", two_sided_normal_p(F.col("_z")))
    minp = terms.groupBy("variable").agg(F.min("_p").alias("_minp"))
    out = per_var.join(minp, "variable", "left")
    out = out.select("variable", F.when(F.col("_separated"), F.lit("separated")).otherwise(F.lit("ok")).alias("status"),
                     F.when(~F.col("_separated"), F.col("_minp")).alias("min_phase_pvalue"), "overall_missing_rate")
    out = fdr_adjust(out, "min_phase_pvalue", "variable").drop("significant")
    return out


def pair_moments(wide: DataFrame, cols: Sequence[str], centers: Sequence[float] | float = 0.0,
                 scales: Sequence[float] | float = 1.0) -> DataFrame:
    """Count, sums, squares and products of every two columns over the rows that hold both.

    Each task adds up matrix products over its batches and returns one row per
    pair, so the shuffle depends on the number of columns alone. ``var1`` is the
    later column of the pair, and each column is also paired with itself. Null,
    NaN and infinite values are missing. Values count as (value - center) / scale.
    """
    names = list(cols)
    later, earlier = np.tril_indices(len(names))

    def multiply(batches):
        n, sums, squares, products = np.zeros((4, len(names), len(names)))
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            there = np.isfinite(values)
            values = np.where(there, (values - centers) / scales, 0.0)
            there = there.astype(float)
            n += there.T @ there
            sums += values.T @ there
            squares += (values * values).T @ there
            products += values.T @ values
        yield pa.RecordBatch.from_pydict({
            "var1": [names[i] for i in later], "var2": [names[i] for i in earlier], "n": n[later, earlier],
            "sum1": sums[later, earlier], "sum2": sums[earlier, later], "square1": squares[later, earlier],
            "square2": squares[earlier, later], "product": products[later, earlier]})

    moments = ("n", "sum1", "sum2", "square1", "square2", "product")
    parts = wide.select(*[F.col(c).cast("double").alias(c) for c in names]) \
        .mapInArrow(multiply, "var1 STRING, var2 STRING, " + ", ".join(f"{m} DOUBLE" for m in moments))
    return parts.groupBy("var1", "var2").agg(*[F.sum(m).alias(m) for m in moments])


def pairwise_correlations(wide: DataFrame, cols: Sequence[str], min_pairs: int = 200,
                          min_abs_r: float = 0.80) -> DataFrame:
    """Pairwise-complete Pearson r of every column pair.

    ``var1`` is the later column of the pair. Values are standardised first, so
    sums of squares stay exact for columns far from zero. A column that is
    constant over the shared rows has no r and is skipped.
    """
    cols = list(cols)
    if len(cols) < 2:
        return wide.sparkSession.createDataFrame([], "var1 STRING, var2 STRING, n_shared BIGINT, r DOUBLE, abs_r DOUBLE")
    finite = [F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")) for c in cols]
    spread = wide.agg(*[F.avg(v) for v in finite], *[F.stddev_pop(v) for v in finite]).first()
    centers, scales = [x or 0.0 for x in spread[:len(cols)]], [x or 1.0 for x in spread[len(cols):]]

    def left_over(square, total):
        rest = F.col(square) - F.try_divide(F.col(total) * F.col(total), F.col("n"))
        return F.when(rest > 1e-12 * F.col("n"), rest)

    shared = F.col("product") - F.try_divide(F.col("sum1") * F.col("sum2"), F.col("n"))
    r = shared / F.sqrt(left_over("square1", "sum1") * left_over("square2", "sum2"))
    return pair_moments(wide, cols, centers, scales).where("var1 <> var2") \
        .select("var1", "var2", F.col("n").cast("bigint").alias("n_shared"), r.alias("r")).withColumn("abs_r", F.abs("r")) \
        .where((F.col("n_shared") >= min_pairs) & (F.col("abs_r") >= min_abs_r))


def gram_matrix(complete: DataFrame, cols: Sequence[str], intercept: bool) -> tuple[int, np.ndarray]:
    """XᵀX of the complete rows (or their covariance with an intercept), in one pass."""
    at = {c: i for i, c in enumerate(cols)}
    n, g = 0, np.zeros((len(at), len(at)))
    for row in pair_moments(complete, cols).collect():
        n, i, j = int(row["n"]), at[row["var1"]], at[row["var2"]]
        g[i, j] = g[j, i] = row["product"] - (row["sum1"] * row["sum2"] / max(n, 1) if intercept else 0.0)
    return n, g


def inflation_factors(scaled: np.ndarray) -> np.ndarray:
    """Diagonal of the inverse of a correlation-like matrix; infinity for predictors in an exact linear dependency."""
    values, vectors = np.linalg.eigh(scaled)
    null = values <= 1e-11 * len(values)
    factors = (vectors[:, ~null] ** 2 / values[~null]).sum(1)
    dependent = (vectors[:, null] ** 2).sum(1) > 1e-8
    return np.where(dependent, np.inf, np.maximum(1.0, factors))


def vif(spark: SparkSession, wide: DataFrame, cols: Sequence[str], max_null_share: float = 0.40,
        min_rows: int = 300, intercept: bool = False) -> DataFrame:
    """Variance inflation factor per predictor over complete rows: VIF_i = G_ii (G⁻¹)_ii.

    Predictors above ``max_null_share`` missing are left out (two are needed),
    complete rows must number ``min_rows``, and constant predictors are
    dropped. A predictor that others determine exactly has an infinite factor. A guard that fails yields an empty result with the usual schema.
    """
    schema = "variable STRING, vif DOUBLE, n_rows BIGINT"
    cols = list(cols)
    dbl = double_columns(wide)
    shares = wide.groupBy().agg(*[F.avg(F.when(F.col(c).isNull() | (F.isnan(c) if c in dbl else F.lit(False)), 1.0)
                                        .otherwise(0.0)).alias(c) for c in cols]).collect()[0]
    keep = [c for c in cols if shares[c] is not None and shares[c] <= max_null_share]
    if len(keep) < 2:
        return spark.createDataFrame([], schema)
    complete = wide.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in keep]).dropna()
    spread = complete.groupBy().agg(*[(F.max(c) - F.min(c)).alias(c) for c in keep]).collect()[0]
    keep = [c for c in keep if spread[c] is not None and spread[c] > 0]
    if len(keep) < 2:
        return spark.createDataFrame([], schema)
    n, g = gram_matrix(complete.select(*keep), keep, intercept)
    if n < min_rows:
        return spark.createDataFrame([], schema)
    d = np.sqrt(np.diag(g))
    scaled = g / np.outer(d, d)
    vifs = inflation_factors(scaled)
    rows = sorted(zip(keep, vifs), key=lambda r: -r[1])
    return spark.createDataFrame([(c, float(v), n) for c, v in rows], schema)
