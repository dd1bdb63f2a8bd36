"""Daily heart rate and steps maintained as readings arrive (Structured Streaming).

The first-arrived reading of every (person-day, timestamp) is kept with no
watermark, so late syncs for old days are still deduplicated and counted.
Each micro-batch takes the first of its own readings in the order (file path,
row index), drops those that an earlier batch already has, and writes the rest
to a log partitioned by study week. It looks only into the weeks that it touches.
Both happen in one aggregation, in which the readings of earlier batches come first.
File times play no part: a file older than any before it, by an hour or by
years, counts when it arrives.

The new readings of a batch add to the per-day partial sums. Both are written
to fresh attempt folders that ``_SUCCESS`` commits, and readers take one
committed attempt per batch. A batch replayed after a stop therefore never
counts twice, and Spark's checkpoint resumes the stream where it stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import keys_present, mask_range
from paneljet.operators.dedup import keep_first
from paneljet.sources.schemas import SCHEMAS
from paneljet.sources.sinks import committed_attempt, exists, gathered, list_names, write_parquet
from paneljet.sources.tables import pack_order
from paneljet.spec import KEY, ORDER
from paneljet.streaming.upsert import PART, log_part


@dataclass(frozen=True)
class DailySignal:
    table: str
    value: str
    low: float
    high: float


HEART_RATE = DailySignal("heart_rate", "bpm", *presets.HR_RANGE)
STEPS = DailySignal("steps", "steps", *presets.STEPS_RECORD_RANGE)


# The file source skips files older than this, counted back from the newest one; its default is a week.
NO_FILE_TOO_OLD = "36500d"

# Place of a reading that an earlier batch has, before all places in files.
SEEN = -1

READINGS = f"id BIGINT, study_interval INT, day_in_study INT, timestamp STRING, value DOUBLE, {PART} STRING"


def readings_stream(spark: SparkSession, source_dir: str, signal: DailySignal, max_files_per_trigger: int = 1) -> DataFrame:
    """Readings as they arrive, with their place in the files."""
    stream = (spark.readStream.schema(SCHEMAS[signal.table]).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").option("maxFileAge", NO_FILE_TOO_OLD)
              .parquet(source_dir))
    return stream.where(keys_present(KEY)).select(
        *KEY, "timestamp", F.col(signal.value).alias("value"),
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))


def _committed(spark: SparkSession, folder: str) -> list[str]:
    """The committed attempt folder of each batch under ``folder``."""
    batches = list_names(spark, folder) if exists(spark, folder) else []
    return [a for b in batches if (a := committed_attempt(spark, f"{folder}/{b}"))]


def _new_readings(batch: DataFrame, log: str) -> DataFrame:
    """First reading of each (person-day, timestamp) that the log does not have yet."""
    spark = batch.sparkSession
    # One value per file and week, whatever the number of readings.
    found = batch.select("path", log_part(1).alias(PART)).distinct().collect()
    ranks = spark.createDataFrame([(path, i) for i, path in enumerate(sorted({r["path"] for r in found}))], "path STRING, rank BIGINT")
    rows = batch.join(F.broadcast(ranks), "path").withColumn(ORDER, pack_order("rank", "row")).drop("path", "rank", "row")
    if earlier := _committed(spark, log):
        seen = spark.read.schema(READINGS).option("basePath", log).parquet(*earlier).where(F.col(PART).isin(sorted({r[PART] for r in found})))
        rows = rows.unionByName(seen.select(*KEY, "timestamp", "value", F.lit(SEEN).alias(ORDER)))
    first = keep_first(rows, [*KEY, "timestamp"], within=KEY)
    return first.where(F.col(ORDER) != SEEN).drop(ORDER).withColumn(PART, log_part(1))


def make_batch_writer(state_dir: str, signal: DailySignal):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log, name, attempt = f"{state_dir}/readings", f"batch={batch_id:09d}", f"attempt={uuid.uuid4().hex[:12]}"
        if committed_attempt(spark, f"{state_dir}/days/{name}"):
            return
        if not committed_attempt(spark, f"{log}/{name}"):
            write_parquet(gathered(_new_readings(batch, log), PART), f"{log}/{name}/{attempt}", [PART])
        fresh = spark.read.schema(READINGS).parquet(committed_attempt(spark, f"{log}/{name}"))
        v = mask_range("value", signal.low, signal.high)
        partial = fresh.groupBy(*KEY).agg(F.sum(v).alias("value_sum"), F.count(v).alias("value_n"))
        write_parquet(partial, f"{state_dir}/days/{name}/{attempt}")

    return write_batch


def run_daily_stream(spark: SparkSession, source_dir: str, state_dir: str, signal: DailySignal,
                     max_files_per_trigger: int = 1) -> None:
    """Process every file now in ``source_dir`` that earlier runs did not, then stop."""
    readings = readings_stream(spark, source_dir, signal, max_files_per_trigger)
    query = (readings.writeStream.foreachBatch(make_batch_writer(state_dir, signal))
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _partials(spark: SparkSession, state_dir: str) -> DataFrame | None:
    done = _committed(spark, f"{state_dir}/days")
    return spark.read.option("basePath", f"{state_dir}/days").parquet(*done) if done else None


def current_daily_heart_rate(spark: SparkSession, state_dir: str) -> DataFrame:
    p = _partials(spark, state_dir)
    if p is None:
        return spark.createDataFrame([], "id BIGINT, study_interval INT, day_in_study INT, hr_bpm_mean DOUBLE, "
                                         "hr_bpm_n BIGINT")
    out = p.groupBy(*KEY).agg(F.sum("value_sum").alias("_s"), F.sum("value_n").alias("hr_bpm_n"))
    return out.select(*KEY, F.try_divide(F.col("_s"), F.col("hr_bpm_n")).alias("hr_bpm_mean"),
                      F.col("hr_bpm_n").cast("bigint").alias("hr_bpm_n"))


def current_daily_steps(spark: SparkSession, state_dir: str,
                        daily_max: float = presets.STEPS_DAILY_MAX) -> DataFrame:
    p = _partials(spark, state_dir)
    if p is None:
        return spark.createDataFrame([], "id BIGINT, study_interval INT, day_in_study INT, steps_daily DOUBLE")
    out = p.groupBy(*KEY).agg(F.sum("value_sum").alias("_s"), F.sum("value_n").alias("_n"))
    out = out.select(*KEY, F.when(F.col("_n") > 0, F.col("_s")).alias("steps_daily"))
    return out.where(F.col("steps_daily").isNull() | (F.col("steps_daily") <= F.lit(daily_max)))


def stream_daily_heart_rate(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    run_daily_stream(spark, source_dir, state_dir, HEART_RATE)
    return current_daily_heart_rate(spark, state_dir)


def stream_daily_steps(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    run_daily_stream(spark, source_dir, state_dir, STEPS)
    return current_daily_steps(spark, state_dir)
