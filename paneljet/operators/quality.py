"""Data-quality checks: duplicate profiles, rule sweeps, screens and top-k lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import is_decimal, is_missing
from paneljet.operators.dedup import surplus_counts
from paneljet.operators.missingness import double_columns
from paneljet.spec import KEY, ORDER


def duplicate_profile(df: DataFrame, timestamp: str | None = "timestamp", rule: Column | None = None) -> DataFrame:
    """Surplus rows at whole-row, key+timestamp and key grain (timestamp grain null if absent).

    With a ``rule``, ``n_failing`` counts the rows that break it once only the first row of each key
    (and timestamp) is kept; a rule that evaluates to null does not fire.
    """
    cols = [c for c in df.columns if c != ORDER]
    has_ts = timestamp is not None and timestamp in cols
    grains = {
        "exact_surplus": cols,
        "timestamp_surplus": [*KEY, timestamp] if has_ts else None,
        "day_surplus": list(KEY),
    }
    return surplus_counts(df, grains, None if rule is None else ("timestamp_surplus" if has_ts else "day_surplus", rule))


def top_k_per_group(df: DataFrame, group: str, value: str, k: int, salt_buckets: int = 64,
                    salt_from: Sequence[str] = ()) -> DataFrame:
    """The k largest values per group with their rank (1 = largest), repeats counted separately.

    Each group is first cut into salted slices, each keeping its own top k, so
    a group holding a large share of the rows is ranked by many tasks and only
    ``k * salt_buckets`` candidates per group meet in the final window.
    """
    salt_cols = [F.col(c) for c in salt_from] or [F.col(ORDER)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(group, "_salt").orderBy(F.col(value).desc())
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col("_salt"), F.col("_r"))
    ranked = local.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)
    return ranked.drop("_salt", "_r")


def rows_of_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs more than once (null parts compare equal), with the key's row count.

    Counting is an aggregation merged map-side; the repeated keys are joined
    back null-safely, and AQE splits a skewed key across tasks.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_in_key")).where(F.col("n_in_key") > 1)
    counts = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "n_in_key")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(counts[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(counts, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def empty_row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, rows missing in every column, and rows missing every non-key column.

    Missing means null, or NaN in a floating column. A row with keys but no
    values carries nothing into any daily aggregate, so the second count shows
    how much of a table is key-only padding.
    """
    cols = [c for c in df.columns if c != ORDER]
    dbl = double_columns(df)
    values = [c for c in cols if c not in keys]

    def all_missing(names):
        cond = F.lit(True)
        for c in names:
            cond = cond & is_missing(c, c in dbl)
        return cond

    return df.groupBy().agg(F.count(F.lit(1)).alias("n_rows"),
                            F.count_if(all_missing(cols)).cast("bigint").alias("n_empty_rows"),
                            F.count_if(all_missing(values)).cast("bigint").alias("n_key_only_rows"))


def merge_residue(df: DataFrame, stems: Sequence[str] = presets.HORMONES) -> DataFrame:
    """Columns an outside merge left with ``_x`` / ``_y`` suffixes, and the zeros they hold.

    For panels imported from elsewhere: a suffixed column means two inputs
    shared a name, and a suffixed hormone column holding exact zeros still
    carries the export's placeholder. One row per suffixed column; zeros are
    counted (in one pass over the panel) only for columns named after a stem.
    """
    suffixed = [c for c in df.columns if c.endswith("_x") or c.endswith("_y")]
    schema = "column STRING, suffix STRING, is_hormone BOOLEAN, n_zero BIGINT"
    if not suffixed:
        return df.sparkSession.createDataFrame([], schema)
    hormone = {c: any(c.lower().startswith(s) for s in stems) for c in suffixed}
    zeros = [F.count_if(F.col(c).cast("double") == 0).alias(c) for c in suffixed if hormone[c]]
    counts = df.groupBy().agg(*zeros).collect()[0].asDict() if zeros else {}
    rows = [(c, c[-2:], hormone[c], counts.get(c)) for c in suffixed]
    return df.sparkSession.createDataFrame(rows, schema)


def text_column_contents(df: DataFrame) -> DataFrame:
    """Per text column: missing cells (null), numbers, other text, zeros and the sum of the numbers.

    ``merge_leftover`` marks names ending in ``_x`` or ``_y``, which a merge of two tables
    gives to columns that both have.
    """
    cols = [c for c in df.columns if c != ORDER]
    cell, name = F.col("cell"), F.col("variable")
    number = F.when(is_decimal(cell), cell.try_cast("double"))
    counts = df.unpivot([], [F.col(f"`{c}`") for c in cols], "variable", "cell").withColumn("number", number).groupBy("variable").agg(
        F.count_if(cell.isNull()).alias("n_missing"), F.count("number").alias("n_number"),
        F.count_if(cell.isNotNull() & F.col("number").isNull()).alias("n_text"), F.count_if(F.col("number") == 0).alias("n_zero"),
        F.sum("number").alias("total"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "variable STRING")
    return names.join(counts, "variable", "left").fillna(0, ["n_missing", "n_number", "n_text", "n_zero"]) \
        .withColumn("merge_leftover", name.endswith("_x") | name.endswith("_y"))
