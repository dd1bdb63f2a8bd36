"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into 16-bit segments, each with an index of its own. A query looks up
the segment values within a growing radius. After radius r in the first s of m
segments, every code at a distance up to m * r + s - 1 has been met; a query ends when
its k-th verified distance lies within that.

Codes and queries are cut into blocks; each block of queries meets each block of codes
in one task, which returns its k best, and the best of those remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import stored

SEGMENT_BITS = 16
CODES_PER_BLOCK = 1 << 20
QUERIES_PER_BLOCK = 1 << 14


def _flips() -> list[np.ndarray]:
    """All 16-bit masks, by number of set bits."""
    masks = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
    return [masks[np.bitwise_count(masks) == n] for n in range(SEGMENT_BITS + 1)]


class SegmentIndex:
    """Multi-index over codes given as rows of 16-bit segments; ``counts`` tells how many rows share a code."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes, self.counts = codes, counts
        self.flips = _flips()
        self.order = [np.argsort(s, kind="stable") for s in codes.T]
        self.starts = [np.concatenate(([0], np.cumsum(np.bincount(s, minlength=1 << SEGMENT_BITS)))) for s in codes.T]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes that can hold one of the ``k`` nearest rows, and their distances."""
        segments = len(query)
        seen = np.zeros(len(self.codes), bool)
        at_distance = np.zeros(segments * SEGMENT_BITS + 1, np.int64)
        found, distances = [], []
        for radius, flips in enumerate(self.flips):
            for s in range(segments):
                values = (flips ^ query[s]).astype(np.int64)
                a, b = self.starts[s][values], self.starts[s][values + 1]
                a, sizes = a[b > a], (b - a)[b > a]
                spots = np.repeat(a - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                new = self.order[s][spots]
                new = new[~seen[new]]
                seen[new] = True
                apart = np.bitwise_count(self.codes[new] ^ query).sum(1, dtype=np.int64)
                found.append(new)
                distances.append(apart)
                np.add.at(at_distance, apart, self.counts[new])
                reached = np.cumsum(at_distance)
                if reached[min(segments * radius + s, len(reached) - 1)] >= k:
                    break
            else:
                continue
            break
        found, distances = np.concatenate(found), np.concatenate(distances)
        near = distances <= np.searchsorted(reached, min(k, reached[-1]))
        return found[near], distances[near]


def _segments(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint16).reshape(len(codes), -1)


def _search(k: int):
    def run(queries: pa.Table, codes: pa.Table) -> pa.Table:
        rows = [[], [], []]
        if queries.num_rows and codes.num_rows:
            ids = codes["ids"].combine_chunks()
            ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
            ends, ids = ids.offsets.to_numpy(), ids.values.to_numpy()
            index = SegmentIndex(_segments(codes["code"]), np.diff(ends))
            for code, segments in zip(queries["code"].to_pylist(), _segments(queries["code"])):
                found, distances = index.nearest(segments, k)
                sizes = index.counts[found]
                own = np.concatenate([ids[ends[i]:ends[i + 1]] for i in found])
                distances = np.repeat(distances, sizes)
                best = np.lexsort((own, distances))[:k]
                rows[0] += [code] * len(best)
                rows[1].append(own[best])
                rows[2].append(distances[best])
        ids, distances = (np.concatenate([np.zeros(0, np.int64), *x]) for x in rows[1:])
        return pa.table({"code": pa.array(rows[0], pa.binary()), "neighbour": ids, "distance": distances.astype(np.int32)})

    return run


def binary_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """One bit for each element, set where it is above 0, in whole 16-bit segments. Null vectors and ids are left out."""
    vectors = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).dropna()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(1, -(-width // SEGMENT_BITS)) * SEGMENT_BITS // 8

    def pack(batches):
        for batch in batches:
            codes = [np.packbits(np.nan_to_num(np.asarray(v, float)) > 0).tobytes().ljust(size, b"\0") for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.binary())], ["id", "code"])

    return vectors.mapInArrow(pack, "id BIGINT, code BINARY")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` by Hamming distance, exactly.

    Both tables hold ``id`` and ``code`` (binary, of one even length); rows with
    nulls are left out. Equal distances are ordered by id, and a query that is
    itself in ``codes`` finds itself. Returns ``query``, ``rank`` (from 1),
    ``neighbour`` and ``distance``; fewer than ``k`` rows if ``codes`` has fewer.
    Rows that share a code are searched once: only its ``k`` smallest ids can be
    among the nearest.
    """
    codes, queries = codes.select("id", "code").dropna(), queries.select("id", "code").dropna()
    first = Window.partitionBy("code").orderBy("id")
    held = stored(codes.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
                  .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = stored(queries.select("code").distinct(), "query-codes")
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((held, CODES_PER_BLOCK), (asked, QUERIES_PER_BLOCK)))

    def block(n):
        return F.pmod(F.xxhash64("code"), F.lit(n))

    def every(n):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    left = asked.select("code", block(query_blocks).alias("a"), every(blocks).alias("b"))
    right = held.select("code", "ids", every(query_blocks).alias("a"), block(blocks).alias("b"))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        _search(k), "code BINARY, neighbour BIGINT, distance INT")
    best = Window.partitionBy("code").orderBy("distance", "neighbour")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return queries.select(F.col("id").alias("query"), "code").join(ranked, "code").select("query", "rank", "neighbour", "distance")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50, k: int = 10) -> DataFrame:
    """Nearest neighbours, by sign code, of each row of ``embeddings`` whose id is divisible by ``every``, among all rows."""
    codes = stored(binary_codes(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), "vec_id", "embedding"), "embedding-codes")
    return nearest_codes(codes, codes.where(F.col("id") % every == 0), k)
