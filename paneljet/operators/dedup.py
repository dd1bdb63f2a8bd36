"""Keep-first deduplication and duplicate profiles.

Keep-first is an aggregation: ``min_by(row, _seq)`` is merged
map-side, so a key repeated in a third of all rows still leaves each map task
with one candidate and never lands whole in a single task. Readings, whose keys
are nearly unique, are sorted by person-day instead (see ``within``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneljet.sources.tables import bytes_on_disk
from paneljet.spec import ORDER

# Bytes of Parquet readings that one task sorts: nearly two million heart rates.
SORTED_BYTES = 8 * 1024 * 1024


def keep_first(df: DataFrame, keys: Sequence[str], order: str = ORDER, count: str | None = None,
               within: Sequence[str] | None = None) -> DataFrame:
    """First row in ``order`` per key; null key parts compare equal. ``count`` names a column for the key's number of rows.

    One ``min_by`` per column (order values are unique, so all come from the
    same row). With fixed-width payload columns the aggregation buffer is
    fixed-width and Spark plans a hash aggregate with a map-side partial step;
    callers therefore encode text they only test (zone, status) as numbers or
    booleans before deduplicating.

    ``within`` names the keys that the caller groups or joins by next. Rows then meet
    by these and are sorted, so that repeats follow each other, and the next step needs
    no shuffle of its own. It suits keys that rarely repeat, such as the readings of a
    day: an aggregate would hold every row of a task in memory, before the shuffle and
    after it, while a sort can spill.
    """
    keys = list(keys)
    if within:
        rest = [c for c in keys if c not in within]
        w = Window.partitionBy(*within).orderBy(*rest, order)
        first = F.lag(order).over(w).isNull()
        for c in rest:
            first = first | ~F.lag(c).over(w).eqNullSafe(F.col(c))
        return df.withColumn("_first", first).where("_first").drop("_first")
    rest = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.min_by(F.col(c), F.col(order)).alias(c) for c in rest] + [F.min(order).alias(order)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def first_readings(df: DataFrame, keys: Sequence[str], within: Sequence[str]) -> DataFrame:
    """``keep_first`` for tables of readings, in more parts than the session's shuffle partitions if their files are large.

    That number is fixed, so a task's share, and the memory that sorting it takes,
    would otherwise grow with the table.
    """
    parts = -(-bytes_on_disk(df) // SORTED_BYTES)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(parts, *within)
    return keep_first(df, keys, within=within)


def drop_exact_duplicates(df: DataFrame, order: str = ORDER) -> DataFrame:
    """Rows equal in every data column collapse to one (the first in order)."""
    cols = [c for c in df.columns if c != order]
    if order not in df.columns:
        return df.dropDuplicates(cols)
    return df.groupBy(*cols).agg(F.min(order).alias(order))


def surplus_counts(df: DataFrame, grains: dict[str, Sequence[str] | None], failing: tuple[str, Column] | None = None) -> DataFrame:
    """Rows minus distinct rows at each grain, in one row.

    Grains must be nested (each a subset of the previous one). One chain of
    aggregations serves them all: the finest grain counts rows per group, and
    each coarser grain sums those counts and counts the finer groups inside
    it, so the table is scanned once and each grain shuffles only the previous
    grain's groups. A grain of None gives a null count. Nulls compare equal;
    so does NaN.

    ``failing`` is (grain, rule): ``n_failing`` then counts the groups of that grain
    whose first row breaks the rule.
    """
    active = [(name, list(cols)) for name, cols in grains.items() if cols is not None]
    columns = [c for c in df.columns if c != ORDER]
    rules = [] if failing is None else [F.coalesce(failing[1], F.lit(False)).alias("_bad"), F.col(ORDER).alias("_first")]
    level, ruled = df.select(*columns, *rules, F.lit(1).cast("bigint").alias("_rows")), False
    for i, (name, cols) in enumerate([*active, ("", [])]):
        sums = [F.sum(c).alias(c) for c in ["_rows", *[f"_d{j}" for j in range(i - 1)]]]
        if i:
            sums.append(F.count(F.lit(1)).alias(f"_d{i - 1}"))
        if ruled:
            sums.append(F.sum("_failing").alias("_failing"))
        elif rules:
            sums += [F.min_by("_bad", "_first").alias("_bad"), F.min("_first").alias("_first")]
        level = level.groupBy(*cols).agg(*sums)
        if rules and name == failing[0]:
            level, ruled = level.withColumn("_failing", F.col("_bad").cast("bigint")).drop("_bad", "_first"), True
    index = {name: i for i, (name, _) in enumerate(active)}
    total = F.coalesce(F.col("_rows"), F.lit(0))
    out = [total.cast("bigint").alias("n_rows")]
    for name in grains:
        if name in index:
            distinct = F.coalesce(F.col(f"_d{index[name]}"), F.lit(0))
            out.append((total - distinct).cast("bigint").alias(name))
        else:
            out.append(F.lit(None).cast("bigint").alias(name))
    if rules:
        out.append(F.coalesce("_failing", F.lit(0)).cast("bigint").alias("n_failing"))
    return level.select(*out)
