"""Column -> Column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paneljet.presets import OFF_FLOW_LABELS, ORDINAL_CODES, STAGES


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is missing in the study's data; Spark treats it as a value."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c, is_double: bool = True) -> Column:
    """Null, or NaN for doubles."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def mask_range(c, low=None, high=None) -> Column:
    """Keep values inside the closed bounds (either may be None); NaN is masked."""
    v = nan_to_null(c)
    keep = F.lit(True)
    if low is not None:
        keep = keep & (v >= F.lit(float(low)))
    if high is not None:
        keep = keep & (v <= F.lit(float(high)))
    return F.when(keep, v)


def mask_equal(c, sentinel=0.0) -> Column:
    """Mask a placeholder value; NaN becomes null too."""
    v = nan_to_null(c)
    return F.when(v != F.lit(float(sentinel)), v)


def mask_nonpositive(c) -> Column:
    v = nan_to_null(c)
    return F.when(v > 0, v)


def keys_present(keys: Iterable[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def strip_all(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_bleeding(c) -> Column:
    """True unless null or, once stripped, one of the case-sensitive off labels."""
    c = col(c)
    off = F.lit(False)
    for label in OFF_FLOW_LABELS:
        off = off | (strip_all(c) == F.lit(label))
    return F.when(c.isNull(), F.lit(False)).otherwise(~off)


def ordinal_code(c) -> Column:
    """0-5 code of a self-rated label: lower-cased, never trimmed; unknown gives null."""
    pairs = []
    for label, code in ORDINAL_CODES.items():
        pairs += [F.lit(label), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), F.lower(col(c))).cast("int")


def safe_log(c) -> Column:
    v = nan_to_null(c)
    return F.when(v > 0, F.log(v))


def safe_log1p(c) -> Column:
    v = nan_to_null(c)
    return F.when(v >= 0, F.log1p(v))


def period_label(day, edges=(0, 30, 60, 90), labels=None) -> Column:
    """Right-closed bins: (e0, e1] -> labels[0], ...; outside gives null."""
    labels = labels or [f"Month {i + 1}" for i in range(len(edges) - 1)]
    d = col(day)
    out = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (d > F.lit(lo)) & (d <= F.lit(hi))
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out


def stage_minutes(levels) -> dict[str, Column]:
    """Stage minutes from the device's single-quoted ``levels`` record.

    ``from_json`` accepts single quotes and yields null for text that is not
    JSON (truncated, a bare ``True`` or ``None`` anywhere), so one parse gives
    all four stages; a missing stage is null.
    """
    schema = "summary STRUCT<" + ", ".join(f"{s}: STRUCT<minutes: DOUBLE>" for s in STAGES) + ">"
    parsed = F.from_json(col(levels), schema, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return {s: parsed["summary"][s]["minutes"] for s in STAGES}


def null_share(cols: list[str], double_cols: set[str]) -> Column:
    """Share of the listed columns that are missing in this row."""
    flags = [is_missing(c, c in double_cols).cast("double") for c in cols]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total / F.lit(float(len(cols)))


def parse_number(c, to: str = "double") -> Column:
    """Text to a number, null where unparseable. ``try_cast`` also reads Java-style type suffixes
    (``1d``, ``2f``, ``3L``) as numbers; such cells are not numbers in a CSV export, so they are nulled."""
    text = col(c)
    return F.when(~text.rlike(r"[0-9.][dDfFlL]\s*$"), text).try_cast(to)


def is_decimal(c) -> Column:
    """Whether text is a decimal number, white space around it aside; words such as Infinity aren't."""
    return col(c).rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def local_millis(c: str) -> Column:
    """Milliseconds from 1970 to a local clock text, without clock changes; null for text that is no time."""
    return F.expr(f"TIMESTAMPDIFF(MILLISECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', try_cast({c} AS TIMESTAMP_NTZ))")
