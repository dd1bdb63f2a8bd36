"""Keep a written daily panel current by merging newly arrived rows into it by key.

The panel table is merge-on-read: each batch writes a new version holding the
full rows of the person-days it touched, and reading the table keeps, per
key, the row of the latest committed batch. Nothing already written is
rewritten or removed, and a key can never appear twice in what is read.

Arrived raw rows are kept as an append-only log, one folder per batch,
partitioned by study week and a hash bucket of participants. For every affected
person-day the daily signals are recomputed from all rows arrived so far,
in their original order, so keep-first dedup stays exact across batches; a
batch reads back only the weeks and buckets it touched (a partition filter on
the log), so its cost follows the person-days it changed, not the history.
A batch whose panel version is committed is skipped on restart; a batch
interrupted half way reuses the raw rows it had already committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paneljet.functions.columns import keys_present
from paneljet.operators import daily as D
from paneljet.operators.assemble import join_spine
from paneljet.sources.sinks import committed_attempt, gathered, write_and_reload, write_parquet
from paneljet.spec import KEY, ORDER

SPINE = "daily_survey"

# Daily signals merged into the panel: table -> (builder, kept columns).
PANEL_SIGNALS: dict[str, tuple[Callable[[DataFrame], DataFrame], tuple[str, ...]]] = {
    "heart_rate": (D.daily_heart_rate, ("hr_bpm_mean", "hr_bpm_n")),
    "steps": (D.daily_steps, ("steps_daily",)),
    "resting_heart_rate": (D.daily_resting_heart_rate, ("rhr_value",)),
    "stress_score": (D.daily_stress, ("stress_stress_score", "stress_n")),
}
PANEL_COLUMNS = tuple(c for _, cols in PANEL_SIGNALS.values() for c in cols)


# Partition column of the raw log: study interval, week of study and participant bucket in one text key.
PART = "log_part"


def log_part(buckets: int):
    """'<interval>w<(day - 1) div 7>b<bucket of id>', e.g. 2022w0b5; null when a key part is null
    (those rows never reach a daily aggregate, so no batch needs to read them back)."""
    week = F.floor((F.col("day_in_study") - 1) / 7).cast("int")
    bucket = F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(buckets))
    return F.when(keys_present(KEY), F.concat(*[c.cast("string") for c in (F.col("study_interval"), F.lit("w"), week, F.lit("b"), bucket)]))


class PanelUpsert:
    """A panel table under ``table_dir``; ``buckets`` must stay the same for its whole life."""

    def __init__(self, spark: SparkSession, table_dir: str, buckets: int = 16):
        self.spark, self.buckets = spark, buckets
        self.dir = table_dir.rstrip("/")

    def _batch_dir(self, kind: str, batch_id: int) -> str:
        return f"{self.dir}/{kind}/batch={batch_id:09d}"

    def _committed(self, kind: str, batch_id: int) -> str | None:
        return committed_attempt(self.spark, self._batch_dir(kind, batch_id))

    def _log(self, table: str, upto: int, parts: list[str]) -> DataFrame | None:
        """Rows of batches 0..upto in the given parts of the log; other parts' files are never read."""
        paths = [p for b in range(upto + 1) if (p := self._committed(f"raw/{table}", b))]
        if not paths:
            return None
        rows = self.spark.read.option("basePath", f"{self.dir}/raw/{table}").parquet(*paths)
        return rows.where(F.col(PART).isin(parts)).drop("batch", "attempt", PART)

    def _append_raw(self, table: str, batch_id: int, rows: DataFrame) -> None:
        if self._committed(f"raw/{table}", batch_id):
            return
        path = f"{self._batch_dir(f'raw/{table}', batch_id)}/attempt={uuid.uuid4().hex[:12]}"
        write_parquet(gathered(rows.withColumn(PART, log_part(self.buckets)), PART), path, [PART])

    def _written_keys(self, table: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """Person-days of the rows that the batch added to the log, with their part of it."""
        schema = StructType([*rows.schema.fields, StructField(PART, StringType())])
        log = self.spark.read.schema(schema).parquet(self._committed(f"raw/{table}", batch_id))
        return log.select(*KEY, PART).where(keys_present(KEY))

    def merge_batch(self, batch_id: int, arrived: dict[str, DataFrame]) -> None:
        """Merge one batch of raw rows (each frame carrying its ``_seq`` file order)."""
        if self._committed("panel", batch_id):
            return
        for table, rows in arrived.items():
            self._append_raw(table, batch_id, rows)
        if not arrived:
            return
        keys = reduce(DataFrame.unionByName, [self._written_keys(t, batch_id, rows) for t, rows in arrived.items()])
        touched = write_and_reload(self.spark, keys.distinct(), f"{self._batch_dir('touched', batch_id)}/attempt={uuid.uuid4().hex[:12]}")
        # One value per week and bucket touched, whatever the batch size.
        parts = [r[0] for r in touched.select(PART).distinct().collect()]
        touched = touched.select(*KEY)
        spine_log = self._log(SPINE, batch_id, parts)
        if spine_log is None:
            return
        spine = spine_log.select(*KEY).where(keys_present(KEY)).join(touched, list(KEY), "left_semi").distinct()
        daily = []
        for table, (build, cols) in PANEL_SIGNALS.items():
            log = self._log(table, batch_id, parts)
            if log is None:
                empty = self.spark.createDataFrame([], "id BIGINT, study_interval INT, day_in_study INT")
                daily.append(empty.select(*KEY, *[F.lit(None).cast("double").alias(c) for c in cols]))
                continue
            rows = log.join(touched, list(KEY), "left_semi")
            daily.append(build(rows).select(*KEY, *cols))
        version = join_spine(spine, daily).select(*KEY, *PANEL_COLUMNS).withColumn("_batch", F.lit(batch_id))
        version = version.withColumn("hr_bpm_n", F.col("hr_bpm_n").cast("bigint")) \
                         .withColumn("stress_n", F.col("stress_n").cast("bigint"))
        path = f"{self._batch_dir('panel', batch_id)}/attempt={uuid.uuid4().hex[:12]}"
        version.write.mode("errorifexists").parquet(path)

    def current(self) -> DataFrame:
        """The panel as of the latest committed batch: one row per key."""
        import re

        base = f"{self.dir}/panel"
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(base)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = sorted(int(m.group(1)) for s in (fs.listStatus(p) if fs.exists(p) else [])
                     if (m := re.search(r"batch=(\d+)$", str(s.getPath().toString()))))
        paths = [a for b in ids if (a := self._committed("panel", b))]
        schema = "id BIGINT, study_interval INT, day_in_study INT, hr_bpm_mean DOUBLE, hr_bpm_n BIGINT, " \
                 "steps_daily DOUBLE, rhr_value DOUBLE, stress_stress_score DOUBLE, stress_n BIGINT"
        if not paths:
            return self.spark.createDataFrame([], schema)
        versions = self.spark.read.option("basePath", base).parquet(*paths).drop("batch", "attempt")
        latest = versions.groupBy(*KEY).agg(F.max_by(F.struct(*PANEL_COLUMNS), F.col("_batch")).alias("_r"))
        return latest.select(*KEY, *[F.col("_r")[c].alias(c) for c in PANEL_COLUMNS])
