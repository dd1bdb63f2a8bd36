"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before it kept; its result is written as
Parquet and read back, so a stage never runs again for a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneljet.llm.decontamination import drop_contaminated
from paneljet.llm.labels import read_labels
from paneljet.llm.near_duplicates import drop_near_duplicates
from paneljet.llm.quality import drop_poor
from paneljet.llm.source_mix import mixed_documents
from paneljet.llm.tables import documents, stored
from paneljet.llm.token_files import encode_documents, with_starts


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor(docs, read_labels(spark, folder, "quality"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources in their target proportions, in shuffled order; a document may come up to three times."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token files, in its order, and return them with each document's place in the token stream."""
    return with_starts(encode_documents(docs, sort=False)).select("doc_id", "start", "n_tokens", "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_unseen_text),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
