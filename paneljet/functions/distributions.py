"""Tail probabilities used by the missingness tests.

Spark has no error function, so these run as Arrow-batched pandas UDFs over
the one-row-per-variable test results only, never over fact rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def chi2_upper_tail(x: float, df: int) -> float:
    """P(X > x) for a chi-square variable with integer ``df`` (finite series)."""
    if x is None or df is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    df = int(df)
    if df <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for j in range(1, df // 2):
            term *= (x / 2.0) / j
            total += term
        return math.exp(-x / 2.0) * total
    total = math.erfc(math.sqrt(x / 2.0))
    if df >= 3:
        term, s = 1.0, 1.0
        for j in range(1, (df - 1) // 2):
            term *= x / (2 * j + 1)
            s += term
        total += math.sqrt(2.0 * x / math.pi) * math.exp(-x / 2.0) * s
    return total


@F.pandas_udf(T.DoubleType())
def chi2_sf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(a, b) if pd.notna(a) and pd.notna(b) else None for a, b in zip(x, df)],
                     dtype="float64")


@F.pandas_udf(T.DoubleType())
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    return pd.Series([math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else None for v in z], dtype="float64")
