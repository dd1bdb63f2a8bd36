"""Stage 3: v2 -> v3 and the transform audit.

A table of rules, which another panel can replace by its own, says which columns
get ``ln`` or ``ln(1 + x)`` and which stay as they are. Values are replaced under
the same name, in one ``select``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import nan_to_null, safe_log, safe_log1p
from paneljet.operators.percentiles import column_percentiles, value_counts
from paneljet.spec import KEY

NUMERIC = ("double", "float", "int", "bigint", "smallint", "tinyint")


@dataclass(frozen=True)
class Rule:
    """What to do with the columns whose whole name matches ``pattern``, and why."""

    action: str
    pattern: str
    why: str


def one_of(names) -> str:
    return "|".join(map(re.escape, names))


# Read from the top; a numeric column that no rule names stays as it is.
PANEL_RULES = (
    Rule("skip", one_of(KEY), "row key"),
    Rule("skip", f"(?i).*(count.*|{one_of(presets.COUNT_LIKE_SUFFIXES)})", "number of readings or error estimate"),
    Rule("skip", one_of(presets.BASELINE_COVARIATES), "constant per person"),
    Rule("log", one_of(presets.LOG_COLUMNS), "hormone level"),
    Rule("log1p", one_of(presets.LOG1P_COLUMNS), "minutes or steps, zero on quiet days"),
)
UNNAMED = Rule("none", "", "no rule")


def plan_actions(panel: DataFrame, rules: Sequence[Rule] = PANEL_RULES) -> list[tuple[str, str, str]]:
    """(column, action, why) of each numeric column."""
    plan = []
    for name in (c for c, t in panel.dtypes if t in NUMERIC):
        rule = next((r for r in rules if re.fullmatch(r.pattern, name)), UNNAMED)
        plan.append((name, rule.action, rule.why))
    return plan


def transform_panel(v2: DataFrame, rules: Sequence[Rule] = PANEL_RULES) -> DataFrame:
    actions = {c: a for c, a, _ in plan_actions(v2, rules)}
    cols = []
    for c in v2.columns:
        a = actions.get(c)
        cols.append(safe_log(c).alias(c) if a == "log" else safe_log1p(c).alias(c) if a == "log1p" else F.col(c))
    return v2.select(*cols)


def transform_audit(v2: DataFrame, rules: Sequence[Rule] = PANEL_RULES) -> DataFrame:
    """One row per numeric column: action, reason, before/after min, p50, p95, max and masked counts.

    The panel's values are counted once; all figures follow from these counts.
    """
    plan = plan_actions(v2, rules)
    spark = v2.sparkSession
    before = v2.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c, _, _ in plan])
    after = transform_panel(v2, rules).select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c, _, _ in plan])
    changed = [c for c, a, _ in plan if a in ("log", "log1p")]
    long_b = before.unpivot([], [c for c, _, _ in plan], "variable", "value").withColumn("stage", F.lit("before"))
    long_a = after.select(*changed).unpivot([], changed, "variable", "value").withColumn("stage", F.lit("after")) \
        if changed else None
    counts = value_counts(long_b if long_a is None else long_b.unionByName(long_a), ["stage", "variable"], "value")
    v = F.col("value")
    stats = counts.groupBy("stage", "variable").agg(F.min(v).alias("min"), F.max(v).alias("max"), F.sum("_w").alias("n_present"))
    pct = column_percentiles(counts, ["stage", "variable"], "value", [0.5, 0.95], ["p50", "p95"])
    stats = stats.join(pct, ["stage", "variable"], "left")
    wide = stats.groupBy("variable").pivot("stage", ["before", "after"]).agg(
        *[F.first(c).alias(c) for c in ["min", "p50", "p95", "max", "n_present"]])
    n_rows = v2.count()
    # An empty panel has no counts at all.
    meta = spark.createDataFrame(plan, "variable STRING, action STRING, reason STRING") \
        .withColumn("before_n_total", F.lit(n_rows or None).cast("bigint"))
    out = meta.join(wide, "variable", "left")
    na_before = F.col("before_n_total") - F.coalesce("before_n_present", F.lit(0))
    na_after = F.when(F.col("action").isin("log", "log1p"), F.col("before_n_total") - F.coalesce("after_n_present", F.lit(0)))
    return out.select(
        "variable", "action", "reason",
        *[F.col(f"before_{s}").alias(f"before_{s}") for s in ["min", "p50", "p95", "max"]],
        *[F.col(f"after_{s}").alias(f"after_{s}") for s in ["min", "p50", "p95", "max"]],
        F.col("before_n_total").cast("bigint").alias("n_total"), na_before.cast("bigint").alias("n_na_before"),
        F.when(F.col("action") == "log", na_after - na_before).cast("bigint").alias("n_nonpositive_to_nan"),
        F.when(F.col("action") == "log1p", na_after - na_before).cast("bigint").alias("n_negative_to_nan"),
        na_after.cast("bigint").alias("n_na_after"))
