"""Bootstrap over participants: sums of per-person figures in many resamples, from one pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneljet.spec import ENTITY

# People whose draws one task holds at a time.
BLOCK = 4096


def resampled_sums(people: DataFrame, figures: DataFrame, by: Sequence[str], columns: Sequence[str], resamples: int, seed: int) -> DataFrame:
    """Sums of ``columns`` per group ``by`` (text columns) and resample.

    A resample draws as many people as ``people`` holds (one row each), with replacement;
    a person drawn twice counts twice. ``figures`` has at most one row per person and group.
    People are dealt to blocks by hash. How many draws fall to each block is settled first,
    and each block shares its own out among its people, so no task sees them all and equal
    seeds give equal draws. Only the block sizes reach Spark's driver.
    """
    by, columns = list(by), list(columns)
    blocks = people.count() // BLOCK + 1
    block = F.pmod(F.xxhash64(ENTITY), F.lit(blocks)).cast("int").alias("_block")
    sizes = np.zeros(blocks)
    for row in people.groupBy(block).count().collect():
        sizes[row["_block"]] = row["count"]
    # One row per resample, one column per block.
    dealt = np.random.default_rng(seed).multinomial(int(sizes.sum()), sizes / max(1, sizes.sum()), resamples).astype(np.int32)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["_block"].iloc[0])
        ids, person = np.unique(rows[ENTITY], return_inverse=True)
        times = np.random.default_rng([seed, number]).multinomial(dealt[:, number], np.full(len(ids), 1 / len(ids))).astype(float)
        out = []
        rows = rows.assign(_person=person)
        for group, own in rows[rows["_figure"]].groupby(by, dropna=False):
            sums = np.einsum("rp,pc->rc", times[:, own["_person"]], own[columns].to_numpy(float))
            out.append(pd.DataFrame(sums, columns=columns).assign(
                resample=np.arange(resamples), **{c: None if pd.isna(v) else v for c, v in zip(by, group)}))
        return pd.concat(out) if out else pd.DataFrame(columns=[*by, "resample", *columns])

    rows = figures.select(block, ENTITY, *by, *columns, F.lit(True).alias("_figure")).unionByName(
        people.select(block, ENTITY, F.lit(False).alias("_figure")), allowMissingColumns=True)
    schema = ", ".join([*[f"{c} STRING" for c in by], "resample INT", *[f"{c} DOUBLE" for c in columns]])
    sums = rows.groupBy("_block").applyInPandas(draw, schema)
    return sums.groupBy(*by, "resample").agg(*[F.sum(c).alias(c) for c in columns])
