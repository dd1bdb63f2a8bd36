"""Joins that assemble the person-day panel.

Every daily table is keyed by (id, study_interval, day_in_study) with the same
names and types, so the spine's left joins share one hash partitioning. No side is forced to broadcast: entity
and day tables grow with the cohort, and AQE switches a join to broadcast
only after measuring the side at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.functions.columns import keys_present, nan_to_null
from paneljet.operators.dedup import keep_first
from paneljet.spec import KEY, ORDER

K = list(KEY)


def spine_keys(survey: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Distinct person-days of the diary with no null key part."""
    return survey.select(*keys).where(keys_present(keys)).distinct()


def unique_by_key(df: DataFrame, keys: Sequence[str] = KEY, what: str = "panel") -> DataFrame:
    """Fail the job if a key repeats; otherwise return the rows unchanged.

    The check is part of the plan (a count per key that raises), so it costs
    no extra pass or sort: the preceding key-partitioned joins satisfy its window.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    counted = df.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    message = F.concat(F.lit(f"repeated key in {what}: "), F.to_json(F.struct(*keys)))
    checked = counted.withColumn("_ok", F.when(F.col("_rows") > 1, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.where(F.col("_ok")).select(*keys, *rest)


def join_spine(spine: DataFrame, tables: Sequence[DataFrame], keys: Sequence[str] = KEY,
               check_unique: bool = True) -> DataFrame:
    """Left-join each daily table onto the spine; unmatched values stay null.

    The finished daily tables are shuffled, which costs little at one row a day. So each
    signal is aggregated in tasks of its own, and no task holds the readings of all. It
    takes a hint, as Spark drops a plain repartition by keys that already part the rows.
    """
    out = spine
    for t in tables:
        out = out.join(t.hint("rebalance", *[F.col(k) for k in keys]), list(keys), "left")
    return unique_by_key(out, keys) if check_unique else out


def join_base_wins(base: DataFrame, right: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Left-join ``right`` onto ``base`` by key; where both carry a column, the base's value is kept.

    The right side's copies of shared columns are dropped before the join, so
    no suffixed duplicates appear, and a repeated key fails the job.
    """
    overlap = (set(base.columns) & set(right.columns)) - set(keys)
    return join_spine(base, [right.drop(*sorted(overlap))], keys)


def subject_period_attrs(body: DataFrame, years: Sequence[int] = (2022, 2024)) -> DataFrame:
    """Wide body measures -> one row per (id, study_interval) with height_cm and weight_kg."""
    rows = F.array(*[
        F.struct(F.lit(y).cast("int").alias("study_interval"),
                 nan_to_null(f"height_{y}").alias("height_cm"),
                 nan_to_null(f"weight_{y}").alias("weight_kg"),
                 (F.col(ORDER) * F.lit(len(years)) + F.lit(i)).alias(ORDER))
        for i, y in enumerate(years)])
    long = body.select("id", F.inline(rows))
    long = long.where(F.col("height_cm").isNotNull() | F.col("weight_kg").isNotNull())
    return keep_first(long, ["id", "study_interval"])


def first_subject_row(subjects: DataFrame) -> DataFrame:
    return keep_first(subjects.where(F.col("id").isNotNull()), ["id"])


def derive_covariates(df: DataFrame) -> DataFrame:
    """age = study_interval - birth_year; bmi = kg / m^2 (null if an input is null or height is 0)."""
    h = F.col("height_cm") / F.lit(100.0)
    return (df.withColumn("age", (F.col("study_interval") - F.col("birth_year")).cast("int"))
              .withColumn("bmi", F.when(F.col("height_cm") != 0, F.col("weight_kg") / (h * h))))


def attach_subject(panel: DataFrame, subjects: DataFrame, body: DataFrame) -> DataFrame:
    """Left-join period body measures on (id, interval) and the first subject form on id."""
    attrs = subject_period_attrs(body).drop(ORDER)
    subj = first_subject_row(subjects).select("id", "birth_year",
                                              nan_to_null("age_of_first_menarche").alias("age_of_first_menarche"))
    joined = panel.join(attrs, ["id", "study_interval"], "left").join(subj, ["id"], "left")
    return derive_covariates(joined)


def expected_coverage(spine: DataFrame, sensors: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Diary days expected vs distinct sensor days observed per (id, interval) and table.

    Days are counted, not matched, so coverage may exceed 100 percent.
    """
    expected = (spine.where(keys_present(K)).groupBy("id", "study_interval")
                .agg(F.count_distinct("day_in_study").alias("expected_days")))
    parts = []
    for name, (df, day_col) in sensors.items():
        observed = (df.select("id", "study_interval", F.col(day_col).alias("_day"))
                    .where(keys_present(["id", "study_interval", "_day"]))
                    .groupBy("id", "study_interval").agg(F.count_distinct("_day").alias("observed_days")))
        part = expected.join(observed, ["id", "study_interval"], "left").select(
            F.lit(name).alias("table_name"), "id", "study_interval", "expected_days",
            F.coalesce("observed_days", F.lit(0)).cast("bigint").alias("observed_days"),
            (F.lit(100.0) * F.coalesce("observed_days", F.lit(0)) / F.col("expected_days")).alias("coverage_pct"),
            F.lit(day_col).alias("day_col_used"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overlay(panel: DataFrame, attrs: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Non-null values of ``attrs`` overwrite the panel's; otherwise the panel value stays."""
    renamed = attrs.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = panel.join(renamed, list(keys), "left")
    for c in cols:
        old = F.col(c) if c in panel.columns else F.lit(None).cast("double")
        joined = joined.withColumn(c, F.coalesce(F.col(f"_new_{c}"), old))
    return joined.drop(*[f"_new_{c}" for c in cols])
