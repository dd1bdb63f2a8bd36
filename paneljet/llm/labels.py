"""Labelled documents to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm.words import release_memory, slices
from paneljet.llm.tables import texts
from paneljet.sources.tables import broadcast_if_small

# Largest label table, in bytes, sent to every executor; beyond it the join is shuffled.
BROADCAST_LABELS = 64 << 20
# Text scored at a time. A model's arrays for so much text are small enough to be used again instead of asked for anew.
SCORED_BYTES = 1 << 18


def read_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Known values of one label column, as ``doc_id`` and ``label``."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.select("doc_id", F.col(name).cast("int").alias("label")).dropna()


def fold(column: str, folds: int) -> Column:
    """Remainder of the CRC-32 of an id, as text, by ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def with_labels(docs: DataFrame, labels: DataFrame, n_labels: int, how: str = "inner") -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of documents; an id labelled more than once has its smallest label."""
    labels = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    docs = texts(docs)
    return docs.join(broadcast_if_small(labels, 16 * n_labels, BROADCAST_LABELS), "doc_id", how)


def sampled(rows: DataFrame, share: float) -> DataFrame:
    """A share of the rows, chosen by the hash of their ids."""
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def text_score(score: Callable[[pa.Array], np.ndarray], text: str = "text") -> Column:
    """A model's score of each text, as a column."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate([np.zeros(0), *(score(column[rows]) for rows in slices(column, SCORED_BYTES))]))
        release_memory()

    return F.arrow_udf(run, "double")(F.col(text).cast("string"))


def scored_by_fold(docs: DataFrame, score: Column, held_out: Column, least: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``least`` on) of each document."""
    return texts(docs).select("doc_id", held_out.alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= least).cast("int"))
