"""Stage 4: v3 -> the modelling table.

Renames the self-rated and device stress columns, flags cycle starts, keeps
participants with enough starts (a semi join, never a collected id list),
masks implausible breathing rates and adds 0-5 ordinal codes. All columns
are kept unless a ``keep`` list narrows them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import mask_range, ordinal_code
from paneljet.operators.missingness import missing_by_column
from paneljet.operators.sequence import count_starts, cycle_onsets
from paneljet.spec import KEY


def select_columns(p: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Keys, the cycle-start flag, ordinal codes and the listed columns; also the listed names not found."""
    wanted = set(keep)
    cols = [c for c in p.columns if c in KEY or c in wanted or c == "cycle_start_flag" or c.endswith("__ord")]
    return p.select(*cols), sorted(wanted - set(p.columns))


def finalize_panel(v3: DataFrame, min_starts: int = presets.MIN_CYCLE_STARTS,
                   keep: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Modelling table (sorted by key) and its per-column present/missing counts.

    By default every column is kept; ``keep`` narrows the table to the listed
    variables (names given after renaming).
    """
    p = v3
    for old, new in presets.FINAL_RENAMES.items():
        if old in p.columns:
            p = p.withColumnRenamed(old, new)
    if "cycle_start_flag" not in p.columns:
        p = cycle_onsets(p)
    ids = p.select("id").distinct()
    kept_ids = count_starts(p, ids, "n_menses_starts", min_starts).where("keep").select("id")
    p = p.join(kept_ids, "id", "left_semi")
    if "resp_full_sleep_breathing_rate" in p.columns:
        p = p.withColumn("resp_full_sleep_breathing_rate",
                         mask_range("resp_full_sleep_breathing_rate", *presets.BREATHING_RATE_RANGE))
    codes = []
    for c in presets.ORDINAL_COLUMNS:
        name = presets.FINAL_RENAMES.get(c, c)
        if name in p.columns:
            codes.append(ordinal_code(name).alias(f"{name}__ord"))
    p = p.select("*", *codes)
    if keep is not None:
        p, _ = select_columns(p, keep)
    p = p.orderBy(*KEY)
    return p, missing_by_column(p)
