"""Benchmark passages in documents, found by winnowing.

A window is a run of ten words. Its fingerprint is the smallest hash among its
five-word grams, so equal windows have equal fingerprints wherever they stand,
and every shared passage of ten words or more is found. The fingerprints of the
benchmark fold into a bitmap of fixed size that each task holds; document windows
that pass it are extended to all their words and joined with the benchmark's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import documents, stored, texts, without
from paneljet.llm.words import ALPHANUMERIC, Words, text_parts, grams, words

GRAM = 5
WINDOW = 10
# Size of the fingerprint bitmap: 4 MB, whatever the size of the benchmark.
BITMAP_BITS = 1 << 25


def _spots(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints % np.uint64(BITMAP_BITS)).astype(np.int64)


def _windows(found: Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and fingerprint of each run of ``length`` words within a document."""
    whole = grams(found.hashes, length)
    starts = np.flatnonzero(np.arange(len(whole)) + length <= np.repeat(found.bounds[1:], found.counts)[:len(whole)])
    small = grams(found.hashes, gram)
    low = small[:len(whole)].copy()
    for i in range(1, length - gram + 1):
        np.minimum(low, small[i:i + len(whole)], out=low)
    return starts, whole[starts], low[starts]


def _benchmark_windows(window: int, gram: int):
    def run(batches):
        for batch in text_parts(batches):
            found = words(batch.column("text"), ALPHANUMERIC)
            for length in range(1, window + 1):
                starts, hashes, prints = _windows(found, length, min(length, gram))
                item = np.searchsorted(found.bounds, starts, "right") - 1
                if length < window:  # only items of just this many words
                    whole = found.counts[item] == length
                    item, hashes, prints = item[whole], hashes[whole], prints[whole]
                yield pa.RecordBatch.from_arrays([
                    batch.column("item_id").take(pa.array(item)), pa.array(hashes.view(np.int64)),
                    pa.array(np.full(len(item), length, np.int32)), pa.array(_spots(prints))],
                    ["item_id", "window", "length", "spot"])

    return run


def _document_windows(bitmap: np.ndarray, lengths: list[int], gram: int):
    def run(batches):
        for batch in text_parts(batches):
            found = words(batch.column("text"), ALPHANUMERIC)
            parts = []
            for length in lengths:
                starts, hashes, prints = _windows(found, length, min(length, gram))
                spots = _spots(prints)
                passed = (bitmap[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 > 0
                parts.append((starts[passed], hashes[passed], np.full(passed.sum(), length)))
            starts, hashes, sizes = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
            order = np.argsort(starts, kind="stable")
            starts, hashes, sizes = starts[order], hashes[order], sizes[order]
            doc = np.searchsorted(found.bounds, starts, "right") - 1
            hits = pa.StructArray.from_arrays([
                pa.array(hashes.view(np.int64)), pa.array(starts - found.bounds[doc]), pa.array(sizes.astype(np.int64))],
                ["window", "start", "length"])
            ends = np.searchsorted(starts, found.bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(found.counts.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), hits)], ["doc_id", "n_words", "hits"])

    return run


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Fold the benchmark's fingerprints into a bitmap; only its non-empty parts of 4 KB reach the driver."""
    parts = windows.groupBy(F.bitmap_bucket_number(F.col("spot") + 1).alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("spot") + 1)).alias("bits")).collect()
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(part["bits"], np.uint8)
        at = (part["part"] - 1) * len(bits)
        bitmap[at:at + len(bits)] = bits
    return bitmap


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of each document that stand in a passage of the benchmark.

    Words are runs of letters and digits, with ASCII letters lower-cased. An
    item with fewer words than ``window`` is searched for as a whole. Returns one
    row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (sorted item ids, as text, that have a
    window in the document).

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``. Null and empty texts have no words and match nothing; items
    with equal texts are all named; an item without an id marks words but is not
    named.
    """
    docs = texts(docs)
    ids = docs.schema["doc_id"].dataType.simpleString()
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = stored(benchmark.mapInArrow(_benchmark_windows(window, gram), "item_id STRING, window BIGINT, length INT, spot BIGINT"),
                     "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    hits = "ARRAY<STRUCT<window: BIGINT, start: BIGINT, length: BIGINT>>"
    found = stored(docs.mapInArrow(_document_windows(_bitmap(windows), lengths, gram), f"doc_id {ids}, n_words BIGINT, hits {hits}")
                   .withColumn("row", F.monotonically_increasing_id()), "document-windows")

    named = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (found.select("row", F.inline("hits")).join(named, "window")
               .withColumn("new", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))))
               .groupBy("row").agg(F.sum("new").alias("n_hit"), F.flatten(F.collect_set("items")).alias("items")))
    return found.select("row", "doc_id", "n_words").join(covered, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.coalesce("items", F.array().cast("array<string>")))).alias("items"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the table ``documents``, with a digest of the items found in each document."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return benchmark_overlap(documents(spark, folder), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without(docs, benchmark_overlap(docs, benchmark).where("n_hit > 0"))
