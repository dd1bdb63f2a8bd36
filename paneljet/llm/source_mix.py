"""Mix the sources of a corpus to target weights.

Each source is cut into blocks of documents by hash. A source's target is met by
whole passes over its blocks and a last, partial one. A splitting tree then halves
the drawn blocks of all sources among the output shards: each half gets a
multivariate hypergeometric draw, so every shard is an exact random part of the mix,
and the shards together are the mix. Blocks are dealt to the shards in permuted
order and the documents of a shard are shuffled where they lie.

The driver sees one row per source and per block. Documents are matched with the
plan by hash in the scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import documents, stored
from paneljet.sources.tables import broadcast_if_small

# Blocks of all sources together, in proportion to their sizes; a source has one at least.
BLOCKS = 1 << 14
# Shards of a small mix; a large one has more, so that a shard stays within some 3 GB of text.
SHARDS = 64
SHARD_WORDS = 500_000_000
BLOCKS_PER_SHARD = 16
_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> np.ndarray:
    """Share ``sum(sizes)`` by weight, no source above ``most`` times its size, the excess going to the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    caps = most * sizes
    order = np.argsort(caps / weights, kind="stable")
    left = sizes.sum() - np.concatenate(([0], np.cumsum(caps[order])[:-1]))
    level = left / np.cumsum(weights[order][::-1])[::-1]
    return np.minimum(caps, weights * level.max(initial=0))


def shard_count(words: int) -> int:
    """Shards for a mix of so many words."""
    return max(SHARDS, -(-words // SHARD_WORDS))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal the blocks of each source to ``shards`` shards of equal size, at random and without remainder."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(half, left, rng) + split_quotas(quotas - half, shards - left, rng)


def _fill(order: np.ndarray, words: np.ndarray, room: float) -> tuple[np.ndarray, float]:
    """Take blocks in this order wherever they fit; returns them and the room that is left."""
    taken = int(np.searchsorted(np.cumsum(words[order]), room, "right"))
    room -= float(words[order[:taken]].sum())
    more = []
    for block in order[taken:]:
        if words[block] <= room:
            more.append(block)
            room -= float(words[block])
    return np.concatenate([order[:taken], np.array(more, order.dtype)]), room


def _placed(docs: DataFrame, sources: DataFrame, n_sources: int, seed: int) -> DataFrame:
    """Add each document's source number, block and place in the block's order."""
    known = broadcast_if_small(sources, 64 * n_sources)
    return docs.join(known, F.col("_source").eqNullSafe(F.col("_named"))).drop("_named") \
        .withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_blocks"))) \
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "doc_id"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, shards: int | None = None,
             seed: int = 7) -> DataFrame:
    """How often, and for which shards, the mix takes each document.

    A document's size is its number of words (null text: 0). Sources in order of
    their names, null last, take the ``weights`` in turn and share the size of
    the whole corpus; no source is taken more than ``most`` times over. The number of
    ``shards`` follows from that size unless it is given. Adds to
    ``docs``: ``size``, ``source_size``, ``target`` (words the mix wants from the
    source) and ``shards`` (one number per copy taken; empty where none is).
    Those names and the ones that start with an underscore are replaced if
    ``docs`` has them. Rows that repeat a doc_id are taken equally often. Equal
    input and seed give an equal mix.
    """
    spark = docs.sparkSession
    rng = np.random.default_rng(seed)
    docs = docs.withColumn("_source", F.col("source").cast("string")) \
        .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint"))
    sized = stored(docs.select("doc_id", "_source", "size"), "sizes")
    found = sorted(sized.groupBy("_source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    names, sizes = [r[0] for r in found], np.array([r[1] for r in found], np.int64)
    wanted = targets(sizes, np.resize(np.asarray(weights, float), len(sizes)), most)
    shards = shards or shard_count(int(sizes.sum()))
    blocks = np.maximum(1, np.rint(max(BLOCKS, BLOCKS_PER_SHARD * shards) * sizes / max(1, sizes.sum()))).astype(np.int64)
    sources = spark.createDataFrame(
        list(zip(names, range(len(names)), blocks.tolist(), sizes.tolist(), wanted.tolist())),
        "_named STRING, _no INT, _blocks BIGINT, source_size BIGINT, target DOUBLE")

    held = _placed(sized, sources, len(names), seed).groupBy("_no", "_block").agg(F.sum("size")).toArrow()
    no, block, words = (held.column(i).to_numpy() for i in range(3))
    order = np.lexsort((block, no))
    borders = np.searchsorted(no[order], np.arange(len(names) + 1))
    draws, last = [], []
    for i, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
        own, own_words = block[order[a:b]], words[order[a:b]]
        passes = int(wanted[i] // sizes[i]) if sizes[i] else 0
        drawn = [rng.permutation(len(own)) for _ in range(passes + 1)]
        rest = float(wanted[i] - passes * sizes[i])
        partial, open_blocks = drawn[-1][:0], drawn[-1][:0]
        if rest > 0:
            partial, rest = _fill(drawn[-1], own_words, rest)
            open_blocks = np.setdiff1d(drawn[-1], partial)
        cut = open_blocks[np.argsort(own_words[open_blocks], kind="stable")[:1]]
        last.append((i, int(own[cut[0]]), rest) if len(cut) else (i, -1, 0.0))
        draws.append(own[np.concatenate([*drawn[:-1], partial, cut])])

    quotas = split_quotas(np.array([len(d) for d in draws], np.int64), shards, rng) if draws else []
    dealt = [np.repeat(np.arange(shards), [int(q[i]) for q in quotas]) for i in range(len(draws))]
    table = pa.table({
        "_no": pa.array(np.repeat(np.arange(len(draws)), [len(d) for d in draws]), pa.int32()),
        "_block": pa.array(np.concatenate([np.zeros(0, np.int64), *draws])),
        "_shard": pa.array(np.concatenate([np.zeros(0, np.int64), *dealt]), pa.int32()),
        "_last": pa.array(np.concatenate([np.zeros(0, bool), *[np.arange(len(d)) == len(d) - 1 if x[1] >= 0 else np.zeros(len(d), bool)
                                                              for d, x in zip(draws, last)]])),
    })
    shards_of = spark.createDataFrame(table).groupBy("_no", "_block").agg(
        F.sort_array(F.collect_list(F.when(~F.col("_last"), F.col("_shard")))).alias("_whole"),
        F.max(F.when(F.col("_last"), F.col("_shard"))).alias("_part"))

    partial = F.broadcast(spark.createDataFrame(last, "_no INT, _block BIGINT, _rest DOUBLE"))
    middle = F.sum("size").over(Window.partitionBy("_no").orderBy("_place")) - F.col("size") / 2
    placed = _placed(sized, sources, len(names), seed).join(partial, ["_no", "_block"])
    border = placed.withColumn("_taken", middle <= F.col("_rest")).where("_taken").groupBy("_no").agg(F.max("_place").alias("_until"))
    plan = stored(shards_of.join(border, "_no", "left"), "mix-plan")

    joined = _placed(docs, sources, len(names), seed).join(broadcast_if_small(plan, 48 * table.num_rows), ["_no", "_block"], "left")
    extra = F.when(F.col("_place") <= F.col("_until"), F.array("_part")).otherwise(F.array().cast("array<int>"))
    taken = F.array_compact(F.concat(F.coalesce("_whole", F.array().cast("array<int>")), extra))
    return joined.withColumn("shards", taken).drop("_no", "_blocks", "_block", "_whole", "_part", "_until", "_source")


def mix_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document of the table ``documents``."""
    return mix_plan(documents(spark, folder).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each copy taken, with the columns of ``docs``, shard by shard in shuffled order."""
    copies = mix_plan(docs, **options).select(*docs.columns, "_place", F.posexplode("shards").alias("_copy", "_shard"))
    return copies.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64("_place", "_copy")).select(docs.columns)
