"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneljet.sources.sinks import fresh_dir, shared_dir, write_and_reload
from paneljet.sources.tables import broadcast_if_small

# Largest list of document ids, in bytes, sent to every executor; beyond it the join is shuffled.
BROADCAST_IDS = 64 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps scan the file, so nothing above it runs twice and a lost
    executor costs only the tasks that it held.
    """
    spark = df.sparkSession
    return write_and_reload(spark, df, fresh_dir(f"{shared_dir(spark)}/paneljet/{name}"))


def documents(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not among ``ids``. Rows without one stay."""
    ids = stored(ids.select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(ids, 16 * ids.count(), BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``doc_id``, ``text`` (as a string) and further columns of documents, to be read in Python.

    Texts can be long, so the session hands them over in batches of 4 MB unless it
    has a limit of its own; a batch of 10,000 rows would take many times that.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "4m")
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *columns)
