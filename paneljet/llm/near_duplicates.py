"""Groups of near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

A document is the set of its five-word shingles. Each distinct set gets 256
MinHash samples. Bands of the samples bring likely pairs into one bucket; an odd
sketch, the samples folded into a parity bitmap, then estimates a pair's
similarity from the bits in which two bitmaps differ, which is precise for high
similarities. What the sketches connect is compared on the whole shingle sets.

Copies with equal sets are one candidate. Buckets and groups too large for one
task are cut into blocks, and every two blocks meet in some task, so no pair is
lost and none is written out that isn't needed to hold a group together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm.components import components
from paneljet.llm.tables import BROADCAST_IDS, documents, stored, texts, without
from paneljet.llm.words import Words, text_parts, mix, shingles, words
from paneljet.sources.tables import broadcast_if_small

SAMPLES = 256
SKETCH_BITS = 512
# A pair at similarity 0.80 shares no band of five samples with a probability of 2 in a billion.
BANDS, BAND_ROWS = 51, 5
# Most candidates of a bucket, and most text of a group, that one block holds.
BLOCK_MEMBERS = 4096
BLOCK_CHARS = 1 << 24

_SEEDS = np.random.default_rng(20).integers(1, 1 << 32, (SAMPLES, 2), np.uint32) | np.array([1, 0], np.uint32)

SIGNATURES = "doc_id BIGINT, n_shingles BIGINT, set_a BIGINT, set_b BIGINT, bands ARRAY<BIGINT>, sketch BINARY"


def shingle_sets(column: pa.Array, k: int) -> Words:
    """Distinct ``k``-word shingles of each text, sorted by hash."""
    found = shingles(words(column), k)
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        found.hashes[a:b].sort()
    first = np.ones(len(found.hashes), bool)
    first[1:] = found.hashes[1:] != found.hashes[:-1]
    first[found.bounds[:-1][found.counts > 0]] = True
    return Words(found.hashes[first], np.concatenate(([0], np.cumsum(first)))[found.bounds])


def min_hashes(sets: Words) -> np.ndarray:
    """MinHash samples of each non-empty set, one row per set."""
    starts = sets.bounds[:-1][sets.counts > 0]
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    out, turned = np.empty((SAMPLES, len(starts)), np.uint32), np.empty_like(values)
    for row, (factor, shift) in zip(out, _SEEDS):
        np.multiply(values, factor, out=turned)
        np.add(turned, shift, out=turned)
        np.minimum.reduceat(turned, starts, out=row)
    return out.T


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples, as rows of 64-bit words."""
    spots = mix(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    rows = np.arange(len(samples), dtype=np.int64)[:, None] * SKETCH_BITS
    odd = np.bincount((spots.astype(np.int64) + rows).ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64).reshape(len(samples), -1)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ: the mean and five standard deviations.

    Each sample that differs flips two bits at random places, so both the number
    of such samples and the places that meet add to the deviation.
    """
    one, two = ((similarity + (1 - similarity) * (1 - 2 * bits / SKETCH_BITS) ** 2) ** SAMPLES for bits in (1, 2))
    variance = SKETCH_BITS / 4 * (1 - two + SKETCH_BITS * (two - one ** 2))
    return math.ceil(SKETCH_BITS / 2 * (1 - one) + 5 * math.sqrt(variance))


def _sign(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches):
        for batch in text_parts(batches):
            sets = shingle_sets(batch.column("text"), k)
            full = sets.counts > 0
            starts = sets.bounds[:-1][full]
            set_a, set_b = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.uint64)
            bands, sketches = np.zeros((0, BANDS), np.uint64), iter(())
            if len(starts):
                samples = min_hashes(sets).astype(np.uint64)
                set_a[full] = np.add.reduceat(mix(sets.hashes), starts)
                set_b[full] = np.add.reduceat(mix(sets.hashes ^ np.uint64(0x5555555555555555)), starts)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(samples), 1))
                for row in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(31) + samples[:, row:BANDS * BAND_ROWS:BAND_ROWS])
                sketches = iter(odd_sketches(samples))
            ends = np.concatenate(([0], np.cumsum(full) * BANDS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sets.counts.astype(np.int64)),
                pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                pa.array([next(sketches).tobytes() if f else None for f in full], pa.binary()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return sign


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows of equal ``piece`` from sorted batches; each table holds whole runs."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        pieces = batch.column("piece").to_numpy()
        if not len(pieces):
            continue
        cut = int(np.searchsorted(pieces, pieces[-1]))
        if rest and (cut or rest[-1].column("piece")[-1].as_py() != pieces[-1]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _runs(pieces: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.concatenate(([True], pieces[1:] != pieces[:-1])))
    return zip(starts, [*starts[1:], len(pieces)])


def _connect(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Give each of ``n`` items the first item that it is connected with; ``near`` tells which of some items link to one."""
    root = np.full(n, -1)
    left = np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        root[first], queue = first, [first]
        while queue and len(left):
            item = queue.pop()
            linked = near(item, left)
            root[left[linked]] = first
            queue.extend(left[linked])
            left = left[~linked]
    return root


def _links(ids: list[np.ndarray], roots: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ids, roots))
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def _link_by_sketch(most: int):
    def link(batches):
        for table in _groups(batches):
            piece, ids = table["piece"].to_numpy(), table["doc_id"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            apart = np.bitwise_count(sketch[1:] ^ sketch[:-1]).sum(1, dtype=np.int64)
            broken = np.concatenate(([False], (apart > most) & (piece[1:] == piece[:-1]), [False]))
            root = np.arange(len(ids))
            for a, b in _runs(piece):
                if not broken[a:b].any():
                    root[a:b] = a
                else:
                    part = sketch[a:b]
                    root[a:b] = a + _connect(b - a, lambda i, left: np.bitwise_count(part[left] ^ part[i]).sum(1, dtype=np.int64) <= most)
            yield _links([ids], [ids[root]])

    return link


def _link_by_sets(k: int, percent: int):
    """Link texts of a piece where 100 * shared shingles >= percent * all shingles of the two."""
    def link(batches):
        for table in _groups(batches):
            ids, roots = [], []
            for a, b in _runs(table["piece"].to_numpy()):
                rows = table.slice(a, b - a).combine_chunks()
                sets = shingle_sets(pa.concat_arrays(rows["text"].chunks), k)
                sizes, (_, flat) = sets.counts, np.unique(sets.hashes, return_inverse=True)
                marked = np.zeros(len(sets.hashes), bool)

                def near(i, left):
                    left_sizes = sizes[left]
                    fits = 100 * np.minimum(left_sizes, sizes[i]) >= percent * np.maximum(left_sizes, sizes[i])
                    if fits.any():
                        some, own = left[fits], flat[sets.bounds[i]:sets.bounds[i + 1]]
                        marked[own] = True
                        ends = np.cumsum(sizes[some])
                        spots = np.arange(ends[-1]) + np.repeat(sets.bounds[some] - ends + sizes[some], sizes[some])
                        shared = np.add.reduceat(marked[flat[spots]], ends - sizes[some], dtype=np.int64)
                        marked[own] = False
                        fits[fits] = 100 * shared >= percent * (sizes[some] + sizes[i] - shared)
                    return fits

                own = rows["doc_id"].to_numpy()
                ids.append(own)
                roots.append(own[_connect(len(own), near)])
            yield _links(ids, roots)

    return link


def _in_blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Give each row a ``piece``: its group, or for a group of several blocks one piece for every two blocks it may meet in."""
    own = F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
    return (rows.withColumn("_own", own).withColumn("_other", other)
            .withColumn("piece", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other"))


def _meet(rows: DataFrame, link) -> DataFrame:
    return rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(link, "a BIGINT, b BIGINT")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every document.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of ``percent`` / 100 or more. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` (distinct shingles), ``component_id`` (smallest doc_id in
    reach over links) and ``kept`` (whether that is the document itself).

    Reads ``doc_id`` and ``text`` only. A text without words, null included, has
    no shingles and forms a component of its own; one with fewer words than a
    shingle has its whole word sequence as its only shingle. A row without a
    doc_id is linked with nothing. Rows that repeat a doc_id are told apart by
    their texts only.
    """
    docs = texts(docs).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    signed = stored(docs.mapInArrow(_sign(words_per_shingle), SIGNATURES), "signatures")
    with_words = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(with_words.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("of"))
                  .select("set_a", "set_b", "of.*"), "sets")

    members = sets.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1") \
        .select("bucket", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"))
    candidates = _in_blocks(members.join(shared, "bucket"), "bucket", "blocks").select("doc_id", "piece")
    alike = components(_meet(candidates.join(sets.select("doc_id", "sketch"), "doc_id"),
                             _link_by_sketch(most_differing_bits(percent / 100))))

    groups = stored(alike.unionByName(alike.select(F.col("component").alias("node"), "component").distinct()), "groups")
    involved = docs.join(broadcast_if_small(groups.withColumnRenamed("node", "doc_id"), 16 * groups.count(), BROADCAST_IDS), "doc_id")
    involved = stored(involved.withColumn("chars", F.length("text")), "candidates")
    sizes = involved.groupBy("component").agg(F.ceil((F.sum("chars") + 1) / BLOCK_CHARS).alias("blocks"))
    linked = components(_meet(_in_blocks(involved.join(sizes, "component"), "component", "blocks").select("doc_id", "text", "piece"),
                              _link_by_sets(words_per_shingle, percent)))

    named = sets.select("set_a", "set_b", F.col("doc_id").alias("node")).join(linked, "node", "left") \
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    found = with_words.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"]) \
        .select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the table ``documents``, linked from a similarity of 0.85."""
    return near_duplicate_groups(documents(spark, folder), percent=85)


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents with all but the one with the smallest doc_id of each near-duplicate component removed."""
    return without(docs, near_duplicate_groups(docs, percent=percent).where("NOT kept"))
