"""Stage 2: v1 -> v2. Overlay body measures, fill them within interval, recompute
BMI, mask implausible daily values, then drop columns that are mostly null.

Masking comes before the drop because it can push a column over the threshold.
The drop needs the null shares, computed in one aggregation whose single row
is the only thing collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import is_missing
from paneljet.operators.assemble import derive_covariates, overlay, subject_period_attrs
from paneljet.operators.missingness import double_columns
from paneljet.operators.sequence import fill_within_group
from paneljet.spec import KEY

BODY = ("height_cm", "weight_kg")
# Columns that the body measures change.
BODY_DERIVED = (*BODY, "age", "bmi")


def overlay_body(panel: DataFrame, body: DataFrame | None) -> DataFrame:
    if body is None:
        return panel
    attrs = subject_period_attrs(body).drop("_seq")
    return overlay(panel, attrs, BODY, ["id", "study_interval"])


def implausible(c, low, high, low_open):
    v = F.col(c)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((v <= F.lit(low)) if low_open else (v < F.lit(low)))
    if high is not None:
        bad = bad | (v > F.lit(high))
    return bad


def recode_implausible(panel: DataFrame, rules=presets.IMPLAUSIBLE_RULES) -> tuple[DataFrame, DataFrame]:
    """Mask values breaking a plausibility rule; second result counts masked values per column.

    Rules naming an absent column are reported with a null count.
    """
    present = {c: r for c, r in rules.items() if c in panel.columns}
    out = panel.select(*[F.when(~F.coalesce(implausible(c, *present[c]), F.lit(False)), F.col(c)).alias(c)
                         if c in present else F.col(c) for c in panel.columns])
    counts = [F.count_if(F.coalesce(implausible(c, *r), F.lit(False))).alias(c) for c, r in present.items()]
    audit = panel.groupBy().agg(F.count(F.lit(1)).alias("_rows"), *counts)
    audit = audit.unpivot(["_rows"], list(present), "variable", "n_masked") if present else \
        audit.select(F.lit(None).cast("string").alias("variable"), F.lit(0).alias("n_masked")).limit(0)
    skipped = [c for c in rules if c not in present]
    audit = audit.select("variable", F.col("n_masked").cast("bigint").alias("n_masked"),
                         F.lit(True).alias("applied"))
    if skipped:
        spark = panel.sparkSession
        audit = audit.unionByName(spark.createDataFrame([(c, None, False) for c in skipped],
                                                        "variable STRING, n_masked BIGINT, applied BOOLEAN"))
    return out, audit


def sparse_columns(panel: DataFrame, threshold: float = presets.SPARSE_DROP_THRESHOLD,
                   protected: Sequence[str] = presets.NEVER_DROP) -> list[str]:
    """Unprotected columns whose null share is strictly above ``threshold``."""
    dbl = double_columns(panel)
    cols = [c for c in panel.columns if c not in protected]
    if not cols:
        return []
    row = panel.groupBy().agg(*[F.avg(is_missing(c, c in dbl).cast("double")).alias(c) for c in cols]).collect()[0]
    return [c for c in cols if row[c] is not None and row[c] > threshold]


def with_body(v1: DataFrame, body: DataFrame | None = None) -> DataFrame:
    """The panel before masking, with body measures filled in and BMI recomputed."""
    p = overlay_body(v1, body)
    if all(c in p.columns for c in BODY):
        p = fill_within_group(p, BODY, ["id", "study_interval"], ["day_in_study"])
        p = derive_covariates(p.drop("age", "bmi")) if "birth_year" in p.columns else \
            p.withColumn("bmi", F.when(F.col("height_cm") != 0,
                                       F.col("weight_kg") / ((F.col("height_cm") / 100.0) ** 2)))
    return p.select(*[c for c in v1.columns if c in p.columns], *[c for c in p.columns if c not in v1.columns])


def column_account(panel: DataFrame, rules=presets.IMPLAUSIBLE_RULES, threshold: float = presets.SPARSE_DROP_THRESHOLD,
                   protected: Sequence[str] = presets.NEVER_DROP) -> DataFrame:
    """Per column of the unmasked panel: values that the rules mask, missing percent afterwards, and whether it is dropped."""
    dbl = double_columns(panel)
    cols = [c for c in panel.columns if c not in KEY]
    aggs = []
    for c in cols:
        bad = F.coalesce(implausible(c, *rules[c]), F.lit(False)) & ~is_missing(c, c in dbl) if c in rules else F.lit(False)
        aggs.append(F.struct(F.lit(c).alias("variable"), F.count_if(bad).alias("n_masked"),
                             F.count_if(is_missing(c, c in dbl) | bad).alias("_missing"), F.count(F.lit(1)).alias("_rows")))
    account = panel.groupBy().agg(F.array(*aggs).alias("_columns")).select(F.inline("_columns"))
    missing = F.try_divide(F.lit(100.0) * F.col("_missing"), F.col("_rows"))
    return account.select("variable", "n_masked", missing.alias("missing_percent"),
                          (F.coalesce(missing > 100 * threshold, F.lit(False)) & ~F.col("variable").isin(*protected)).alias("dropped"))


def filter_panel(v1: DataFrame, body: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """v2 and the masking audit. Row count is unchanged.

    Filling in body measures sorts the panel by person. To find the sparse columns, only
    the few that depend on these measures are sorted; the others are counted as they lie.
    """
    masked, audit = recode_implausible(with_body(v1, body))
    few = with_body(v1.select(*[c for c in v1.columns if c in (*KEY, "birth_year", *BODY_DERIVED)]), body)
    few = few.select(*[c for c in few.columns if c in BODY_DERIVED])
    drop = [c for part in (v1.drop(*BODY_DERIVED), few) for c in sparse_columns(recode_implausible(part)[0])]
    return masked.drop(*drop), audit
