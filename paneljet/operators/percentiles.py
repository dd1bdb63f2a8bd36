"""Exact percentiles with linear interpolation (position p * (n - 1)) of few, large groups.

Rows are counted per group and distinct value once; all later steps read those
counts. Each target rank starts with its group's [min, max]; every pass counts
the values inside the current range in equal-width buckets (one aggregation; only
buckets x targets rows reach the driver), and the range shrinks to the bucket that
holds the rank. Once a range holds at most ``final_distinct`` distinct values, a
window over that slice alone picks the value. Groups that start with so few
finish in one aggregation by Spark's weighted ``percentile``, whose buffer that
bounds. The target table (a few rows per group) is built on the driver, so its size
is known and it is broadcast only under the lookup size limit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.sources.sinks import checkpointed
from paneljet.sources.tables import broadcast_if_small


def _names(probs, names):
    return list(names) if names else [f"p{int(round(p * 100)):02d}" for p in probs]


def _size(items) -> int:
    """Bytes of a target table: the group key's text plus four 8-byte numbers per row."""
    return sum(len(repr(key)) + 32 for key, _ in items)


def _key(row, groups):
    return tuple(row[g] for g in groups)


def _join_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], size: int, how: str = "inner"):
    """Join on the group keys with null equal to null (a null group is still a group)."""
    r = right.select(*[F.col(g).alias(f"_g_{g}") for g in groups], *[c for c in right.columns if c not in groups])
    cond = None
    for g in groups:
        c = left[g].eqNullSafe(r[f"_g_{g}"])
        cond = c if cond is None else cond & c
    return left.join(broadcast_if_small(r, size), cond, how).drop(*[f"_g_{g}" for g in groups])


def _small_group_percentiles(counted, groups, value, probs, totals, final_distinct, gtypes) -> dict:
    """Percentiles of groups with few distinct values and no infinities, in one aggregation.

    Spark's weighted ``percentile`` holds a group's distinct values in its
    buffer, which ``final_distinct`` bounds here; it interpolates at
    p * (n - 1) exactly as the selection does.
    """
    small = [_key(t, groups) for t in totals if t["_nd"] <= final_distinct and t["_neg"] == 0 and t["_pos"] == 0]
    if not small:
        return {}
    spark = counted.sparkSession
    keys = spark.createDataFrame(small, ", ".join(f"{g} {gtypes[g]}" for g in groups))
    size = sum(len(repr(k)) + 16 for k in small)
    arr = F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]), F.col("_w"))
    rows = _join_groups(counted, keys, groups, size, "left_semi").groupBy(*groups).agg(arr.alias("_p"))
    return {_key(r, groups): [float(x) for x in r["_p"]] for r in rows.collect()}


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows per group and distinct value (``_w``), computed once and kept for several passes."""
    return checkpointed(df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_w")))


def column_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                       names: Sequence[str] | None = None, buckets: int = 1024, final_distinct: int = 100000,
                       max_passes: int = 16) -> DataFrame:
    """Exact interpolated percentiles per group by distributed rank selection.

    ``df`` holds rows, or their ``value_counts``.
    """
    spark = df.sparkSession
    groups = list(groups)
    names = _names(probs, names)
    v = F.col(value)
    counted = df if "_w" in df.columns else value_counts(df, groups, value)
    inf = F.lit(float("inf"))
    finite = F.when(F.abs(v) != inf, v)
    totals = counted.groupBy(*groups).agg(
        F.sum("_w").alias("_n"), F.min(finite).alias("_lo"), F.max(finite).alias("_hi"),
        F.count(finite).alias("_nd"), F.coalesce(F.sum(F.when(v == -inf, F.col("_w"))), F.lit(0)).alias("_neg"),
        F.coalesce(F.sum(F.when(v == inf, F.col("_w"))), F.lit(0)).alias("_pos")).collect()
    if not totals:
        schema = ", ".join([f"{g} {t}" for g, t in df.select(*groups).dtypes] + [f"{n} DOUBLE" for n in names])
        return spark.createDataFrame([], schema)

    gtypes = dict(df.select(*groups).dtypes)
    direct = _small_group_percentiles(counted, groups, value, probs, totals, final_distinct, gtypes)

    # Target ranks (0-based) per group: floor and ceil of each interpolation position.
    state = {}
    for t in totals:
        k = _key(t, groups)
        if k in direct:
            continue
        for p in probs:
            pos = p * (t["_n"] - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                s = {"lo": t["_lo"], "hi": t["_hi"], "below": t["_neg"], "nd": t["_nd"], "value": None}
                if r < t["_neg"]:
                    s["value"] = float("-inf")
                elif r >= t["_n"] - t["_pos"]:
                    s["value"] = float("inf")
                state[(k, r)] = s

    def targets_df(items):
        rows = [(*k, r, s["lo"], s["hi"], s["below"]) for (k, r), s in items]
        schema = ", ".join([f"{g} {gtypes[g]}" for g in groups] + ["_r BIGINT", "_a DOUBLE", "_b DOUBLE",
                                                                   "_below BIGINT"])
        return spark.createDataFrame(rows, schema)

    for _ in range(max_passes):
        open_items = [(key, s) for key, s in state.items()
                      if s["value"] is None and s["nd"] > final_distinct and s["lo"] < s["hi"]]
        if not open_items:
            break
        tg = targets_df(open_items)
        inside = _join_groups(counted, tg, groups, _size(open_items)) \
            .where((v >= F.col("_a")) & (v <= F.col("_b")))
        width = (F.col("_b") - F.col("_a")) / F.lit(float(buckets))
        bucket = F.least(F.floor((v - F.col("_a")) / width).cast("int"), F.lit(buckets - 1))
        hist = inside.groupBy(*groups, "_r", bucket.alias("_bk")).agg(
            F.sum("_w").alias("_c"), F.count(F.lit(1)).alias("_d"), F.min(v).alias("_mn"), F.max(v).alias("_mx"))
        by_target = {}
        for h in hist.collect():
            by_target.setdefault((_key(h, groups), h["_r"]), []).append(h)
        for key, s in open_items:
            acc = s["below"]
            for h in sorted(by_target.get(key, []), key=lambda x: x["_bk"]):
                if acc + h["_c"] > key[1]:
                    s.update(lo=h["_mn"], hi=h["_mx"], below=acc, nd=h["_d"])
                    break
                acc += h["_c"]
        for key, s in open_items:
            if s["lo"] == s["hi"]:
                s["value"] = s["lo"]

    rest = [(key, s) for key, s in state.items() if s["value"] is None]
    if rest:
        tg = targets_df(rest)
        inside = _join_groups(counted, tg, groups, _size(rest)) \
            .where((v >= F.col("_a")) & (v <= F.col("_b")))
        w = Window.partitionBy(*groups, "_r").orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
        ranked = inside.withColumn("_cum", F.col("_below") + F.sum("_w").over(w))
        picked = ranked.where(F.col("_cum") > F.col("_r")).groupBy(*groups, "_r").agg(F.min(v).alias("_v"))
        for row in picked.collect():
            state[(_key(row, groups), row["_r"])]["value"] = row["_v"]

    out = []
    for t in totals:
        k = _key(t, groups)
        if k in direct:
            out.append((*k, *direct[k]))
            continue
        vals = []
        for p in probs:
            pos = p * (t["_n"] - 1)
            lo, hi = state[(k, math.floor(pos))]["value"], state[(k, math.ceil(pos))]["value"]
            frac = pos - math.floor(pos)
            vals.append(float(lo if frac == 0 or lo == hi else lo + frac * (hi - lo)))
        out.append((*k, *vals))
    schema = ", ".join([f"{g} {gtypes[g]}" for g in groups] + [f"{n} DOUBLE" for n in names])
    return spark.createDataFrame(out, schema)
