"""Ingest cleaning of the diary export: missing-value tokens and key rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import nan_to_null, parse_number


def normalise_missing_tokens(df: DataFrame, tokens=presets.NA_TOKENS) -> DataFrame:
    """Text cells equal to a missing-value token become null; NaN doubles become null."""
    out = []
    for c, t in df.dtypes:
        if t == "string":
            out.append(F.when(F.col(c).isin(list(tokens)), F.lit(None)).otherwise(F.col(c)).alias(c))
        elif t in ("double", "float"):
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def spine_rules():
    """Named rules a diary row must pass to enter the spine."""
    return {
        "id_null": F.col("id").isNull(),
        "study_interval_null": F.col("study_interval").isNull(),
        "day_in_study_null": F.col("day_in_study").isNull(),
        "day_in_study_below_1": F.col("day_in_study") < 1,
    }


def coerce_numeric(df: DataFrame, cols) -> DataFrame:
    """Listed columns as doubles: unparseable text and NaN become null; absent columns are skipped."""
    present = set(df.columns)
    out = {c: nan_to_null(parse_number(F.col(c).cast("string"))).alias(c) for c in cols if c in present}
    return df.select(*[out.get(c, F.col(c)) for c in df.columns])
