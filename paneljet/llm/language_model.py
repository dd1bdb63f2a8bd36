"""Log-probability of documents under a byte model with prediction by partial matching.

The model is a trie of byte contexts up to a given order, with the counts of all
training documents. A byte's probability comes from the longest context that was
followed by it; each longer context that was seen without it costs an escape, in
proportion to the number of different bytes seen there, and the bytes seen there are
excluded from the counts of the shorter one.

The trie is a table and grows with the corpus, so it is never sent whole to a task.
Documents are dealt into blocks of bounded text; a block asks for the distinct
contexts and words that it holds, gets their values back, and sums them per document.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneljet.llm.labels import fold
from paneljet.llm.tables import documents, stored, texts
from paneljet.llm.words import LOWER_ASCII, NON_SPACE, by_bytes, utf8_bytes, words

ORDER = 5
BLOCK_CHARS = 1 << 24
# Closes every text; never part of UTF-8. It also fills contexts before a text's first byte.
END = 0xFF
_END_WORD = np.uint64(0)
_BREAK = pa.scalar("\n\n", pa.large_string()), pa.scalar("", pa.large_string())
_SPACE_OR_FOLDED = np.where(NON_SPACE > 0, LOWER_ASCII, 32).astype(np.uint8)

SCORES = ("held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, known_log DOUBLE, score DOUBLE")


def byte_grams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it, packed into an integer, and each text's first position.

    A text reads as its lower-cased words, each followed by one space, and the end mark.
    """
    data, bounds = utf8_bytes(pc.binary_join_element_wise(column.cast(pa.large_string()).fill_null(""), *_BREAK))
    inside = NON_SPACE[data] > 0
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    data = _SPACE_OR_FOLDED[data]
    data[bounds[1:] - 1] = END
    keep[bounds[1:] - 1] = True
    bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
    data = np.concatenate((np.full(order, END, np.uint8), data[keep]))
    n = len(data) - order
    out = np.zeros(n, np.uint64)
    for i in range(order + 1):
        out <<= np.uint64(8)
        out |= data[i:i + n]
    for first in range(order):  # bytes before the start of a text read as end marks
        at = (bounds[:-1] + first)[np.diff(bounds) > first]
        out[at] |= np.uint64((1 << 8 * (order + 1)) - (1 << 8 * (first + 1)))
    return out, bounds


def _word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of each text, its end among them."""
    found = words(column)
    keys = np.insert(found.hashes, found.bounds[1:], _END_WORD)
    return keys, found.bounds + np.arange(len(found.bounds))


def _tallied(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the number of times they occur."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    sums = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts) if len(keys) else counts
    return keys[starts], sums


def _count(order: int):
    """Distinct grams (kind 0) and words (kind 1) of a block, with their counts in training documents."""
    def run(table: pa.Table) -> pa.Table:
        parts: dict[int, list] = {0: [], 1: []}
        for batch in (part for b in table.to_batches() for part in by_bytes(b)):
            held = np.asarray(batch.column("held_out").to_numpy(zero_copy_only=False), np.uint64)
            for kind, (keys, bounds) in enumerate((byte_grams(batch.column("text"), order), _word_keys(batch.column("text")))):
                # The lowest bit tells held-out text from training text.
                keys = keys << np.uint64(1) if kind == 0 else keys & ~np.uint64(1)
                parts[kind].append(_tallied(keys | np.repeat(held, np.diff(bounds))))
        out = []
        for kind, own in parts.items():
            keys, counts = (np.concatenate(x) for x in zip(*own))
            counts = np.where(keys & np.uint64(1), 0, counts)
            keys, counts = _tallied(keys >> np.uint64(1), counts)
            out.append((np.full(len(keys), kind, np.int8), keys.view(np.int64), counts))
        kind, key, n = (np.concatenate(x) for x in zip(*out))
        block = pa.array(np.full(len(key), table["block"][0].as_py(), np.int32))
        return pa.table({"block": block, "kind": kind, "key": key, "n": n})

    return run


class _Values:
    """Values of integer keys, found through a table of slots; keys that share a slot are searched for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(8, (4 * len(keys)).bit_length()))
        self.slots = np.zeros(1 << int(64 - self.shift), np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys), dtype=np.int32)

    def _slot(self, keys):
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _sum_up(order: int, ids: pa.DataType):
    def run(table: pa.Table, values: pa.Table) -> pa.Table:
        kind, key, value = (values[c].to_numpy() for c in ("kind", "key", "value"))
        log_of, count_of = (_Values(key[kind == k].view(np.uint64), value[kind == k]) for k in (0, 1))
        out = []
        for batch in (part for b in table.to_batches() for part in by_bytes(b)):
            grams, bounds = byte_grams(batch.column("text"), order)
            score = np.add.reduceat(log_of[grams], bounds[:-1], dtype=float)
            keys, bounds = _word_keys(batch.column("text"))
            counts = count_of[keys >> np.uint64(1)]
            out.append(pa.table({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": np.diff(bounds),
                "n_known": np.add.reduceat(counts > 0, bounds[:-1], dtype=np.int64),
                "known_log": np.add.reduceat(np.log10(counts.astype(float) + 0.1), bounds[:-1]), "score": score}))
        return pa.concat_tables(out) if out else pa.table({
            "doc_id": pa.array([], ids), "held_out": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()),
            "n_known": pa.array([], pa.int64()), "known_log": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})

    return run


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def predict(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int) -> np.ndarray:
    """log10 probability of the last byte of each gram after the bytes before it.

    ``counts`` are training counts, 0 for grams that training texts lack.
    ``grams`` must hold all grams that end in the same context bytes; ``pairs``
    counts every pair of bytes in the training texts.
    """
    def tail(keys, n_bytes):
        return keys & np.uint64((1 << 8 * n_bytes) - 1)

    levels = {order + 1: _tallied(grams[counts > 0], counts[counts > 0])}
    for size in range(order, 2, -1):
        levels[size] = _tallied(tail(levels[size + 1][0], size), levels[size + 1][1])
    seen = np.flatnonzero(pairs)
    levels[2] = seen.astype(np.uint64), pairs[seen]
    levels[1] = _tallied(tail(levels[2][0], 1), levels[2][1])

    log, found = np.zeros(len(grams)), np.zeros(len(grams), bool)
    gone, gone_bytes = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
    for size in range(order + 1, 0, -1):
        own, n = levels[size]
        if not len(own):
            continue
        contexts, starts = np.unique(own >> np.uint64(8), return_index=True)
        total, different = np.add.reduceat(n, starts), np.diff(np.append(starts, len(own)))
        shorter = np.add.reduceat(levels[size - 1][1][_find(levels[size - 1][0], tail(own, size - 1))[0]], starts) if size > 1 else total
        at, known = _find(contexts, tail(grams, size) >> np.uint64(8))
        place, follows = _find(own, tail(grams, size))
        left = total[at] - gone + different[at] - gone_bytes
        open_ = known & ~found & (left > 0)
        share = np.where(follows, n[place], different[at] - gone_bytes)
        log[open_] += np.log10(share[open_] / left[open_])
        found |= follows
        gone, gone_bytes = np.where(known, shorter[at], gone), np.where(known, different[at], gone_bytes)
    return np.where(found, log, log - np.log10(np.maximum(1, 256 - gone_bytes)))


def gram_logs(grams: DataFrame, order: int) -> DataFrame:
    """Add to distinct grams (``key``) with training counts (``n``) the log10 probability ``value`` of their last byte.

    Grams are grouped by their last two context bytes: all longer contexts of a
    byte are in its group. What shorter ones need is a table of byte pairs, of at
    most 65,536 rows.
    """
    counted = grams.where("n > 0").groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(1 << 16, np.int64)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()

    def run(table: pa.Table) -> pa.Table:
        keys, n = table["key"].to_numpy(), table["n"].to_numpy()
        return pa.table({"key": keys, "value": predict(keys.view(np.uint64), n, pairs, order).astype(np.float32)})

    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return grams.select("key", "n", context.alias("context")).groupBy("context").applyInArrow(run, "key BIGINT, value FLOAT")


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Score every text by a model of the texts where ``held_out`` is false. ``order`` is 2 to 6.

    Returns, for each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (those that training texts hold),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    counts) and ``score`` (log10 probability under the byte model). ASCII letters
    are lower-cased and white space counts as one space.

    A null text scores as an empty one, whose only token is the end. Repeated rows
    count and are scored each. Where ``held_out`` is null, as for a fold of a null
    doc_id, the text is a training text. Without training texts every byte is equally likely.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    docs = texts(docs, F.coalesce(held_out, F.lit(False)).alias("held_out")).fillna("", "text")
    blocks = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    asked = docs.groupBy("block").applyInArrow(_count(order), "block INT, kind TINYINT, key BIGINT, n BIGINT")
    alike = Window.partitionBy("kind", "key")
    asked = stored(asked.withColumn("total", F.sum("n").over(alike)).withColumn("first", F.min("block").over(alike) == F.col("block")), "lookups")
    tokens, different = asked.where("kind = 1 AND first").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()

    logs = stored(gram_logs(asked.where("kind = 0 AND first").select("key", F.col("total").alias("n")), order), "gram-logs")
    values = asked.where("kind = 1").select("block", "kind", "key", F.col("total").cast("float").alias("value")).unionByName(
        asked.where("kind = 0").select("block", "kind", "key").join(logs, "key"))
    kind = pa.int64() if ids == "bigint" else pa.string()
    scored = docs.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(_sum_up(order, kind), f"doc_id {ids}, {SCORES}")
    base = F.col("known_log") - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (different + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                         base.alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the table ``documents``; a tenth of the documents is held out."""
    return score_documents(documents(spark, folder), fold("doc_id", 10) == 0)
