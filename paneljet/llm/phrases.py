"""Phrases whose words stand together far more often than chance would have it.

Three passes count words, then pairs of frequent ones, then longer phrases, by their
64-bit hashes. With its count, each hash keeps the place of one text that holds the
phrase. The frequent ones fold into bitmaps, so that a last pass spells out each frequent
phrase from the texts of that place only, however many tasks meet it. The frequent
phrases of one range of first words then go into acyclic
automata whose states carry counts and are shared between equal endings. A path through
an automaton passes the counts of all beginnings of its phrase; automata of the reversed
phrases give the counts of all endings.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import documents, stored, texts
from paneljet.llm.words import LOWER_ASCII, SLICE_BYTES, text_parts, grams, mix, run_hashes, utf8_bytes

LEAST = 100
LONGEST = 5
# Bitmap of frequent words, pairs or longer phrases: 16 bits for each up to 64 MB in all; beyond that more infrequent phrases pass it and are counted in vain.
BITS_EACH, MOST_BITS = 16, 1 << 29
# Frequent pairs whose phrases go into one automaton, and automata of parts of them that are held at a time.
PAIRS_IN_RANGE, HELD = 1 << 14, 32
# Words worked on at a time, and spelled phrases that a task remembers so as not to repeat them.
_BLOCK_WORDS, _REMEMBERED = 1 << 17, 1 << 19
# Texts are dealt over this many places by their hash. Multiplied by _SPREAD, a place changes both halves of a phrase's hash.
PLACES, _SPREAD = 1 << 16, (1 << 32) + 1

_WORD, _BREAK = 1, 2
_KINDS = np.full(256, _WORD, np.uint8)
_KINDS[[32, 9]] = 0
_KINDS[[*b".,;:!?", *range(10, 14)]] = _BREAK

State = tuple[int, tuple[tuple[str, int], ...]]


def build(phrases: Iterable[tuple[tuple[str, ...], int]]) -> list[State]:
    """Minimal acyclic automaton of phrases in ascending order: states of a count and arcs to earlier states; the start is last.

    A state is closed when the next phrase leaves it, and equal ones are kept once.
    """
    states: list[State] = []
    known: dict[State, int] = {}
    path, previous = [[0, []]], ()

    def close(depth: int) -> None:
        while len(path) > depth:
            count, arcs = path.pop()
            state = count, tuple(arcs)
            at = known.setdefault(state, len(states))
            if at == len(states):
                states.append(state)
            if path:
                path[-1][1].append((previous[len(path) - 1], at))

    for words, count in phrases:
        same = next((i for i, (a, b) in enumerate(zip(words, previous)) if a != b), min(len(words), len(previous)))
        close(same + 1)
        path.extend([0, []] for _ in words[same:])
        path[-1][0] += count
        previous = words
    close(0)
    return states


def paths(states: list[State], at: int = -1, words: tuple[str, ...] = (), counts: tuple[int, ...] = ()) -> Iterator[tuple[tuple[str, ...], tuple[int, ...]]]:
    """Phrases in ascending order, each with the counts of all its beginnings, from the empty one on, and its own."""
    count, arcs = states[at]
    if count:
        yield words, (*counts, count)
    for word, to in arcs:
        yield from paths(states, to, (*words, word), (*counts, count))


def unite(automata: list[list[State]]) -> list[State]:
    """Automaton of all phrases with summed counts."""
    merged = heapq.merge(*map(paths, automata), key=itemgetter(0))
    return build((words, sum(counts[-1] for _, counts in same)) for words, same in groupby(merged, itemgetter(0)))


class _Words:
    """Words of a batch of texts, by blocks that overlap by a phrase less one word."""

    def __init__(self, batch: pa.RecordBatch):
        data, self.rows = utf8_bytes(batch.column("text"))
        self.data = LOWER_ASCII[data]
        self.langs = batch.column("lang").to_pylist()
        self.places = batch.column("place").to_numpy()
        codes = {lang: int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little") for lang in set(self.langs)}
        self.codes = np.array([codes[lang] for lang in self.langs], np.uint64)
        heads, tails, breaks, before = [], [], [self.rows], False
        for a in range(0, len(data), SLICE_BYTES):
            kinds = _KINDS[data[a:a + SLICE_BYTES]]
            inside = kinds == _WORD
            edge = np.zeros(len(inside), bool)
            edge[self.rows[np.searchsorted(self.rows, a):np.searchsorted(self.rows, a + len(inside))] - a] = True
            previous = np.concatenate(([before], inside[:-1]))
            heads.append(a + np.flatnonzero(inside & (edge | ~previous)))
            tails.append(a + np.flatnonzero(previous & (edge | ~inside)))
            breaks.append(a + np.flatnonzero(kinds == _BREAK))
            before = inside[-1]
        if before:
            tails.append(np.array([len(data)]))
        self.heads, self.tails = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (heads, tails))
        self.piece = np.searchsorted(np.sort(np.concatenate(breaks)), self.heads, "right")
        self.row = np.searchsorted(self.rows, self.heads, "right") - 1

    def blocks(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """First word, number of words that phrases may start with, and hashes of these and the following ones."""
        for a in range(0, len(self.heads), _BLOCK_WORDS):
            b = min(len(self.heads), a + _BLOCK_WORDS + LONGEST - 1)
            edges = np.column_stack((self.heads[a:b], self.tails[a:b])).ravel()
            yield a, min(_BLOCK_WORDS, b - a), mix(run_hashes(self.data, edges)[::2] ^ self.codes[self.row[a:b]])

    def together(self, a: int, n: int, starts: int) -> np.ndarray:
        """Whether ``n`` words from each place on stand in one piece of text."""
        piece = self.piece[a:a + starts + n - 1]
        out = np.zeros(starts, bool)
        out[:max(0, len(piece) - n + 1)] = piece[n - 1:] == piece[:len(piece) - n + 1]
        return out

    def word(self, i: int) -> str:
        return self.data[self.heads[i]:self.tails[i]].tobytes().decode()


def _passes(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    out = np.ones(len(hashes), bool)
    for spots in (hashes, hashes >> np.uint64(32)):
        spots = (spots & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
        out &= (bitmap[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 > 0
    return out


def _sums(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Each hash once, with the sum of its counts and, of further columns, one of its rows."""
    hashes, counts, *more = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], np.add.reduceat(counts[order], first), *(x[order[first]] for x in more)


def _likely(found: _Words, a: int, starts: int, hashes: np.ndarray, bitmaps: list[np.ndarray], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and hashes of phrases to count in a block.

    ``bitmaps`` hold the frequent words, pairs and longer phrases found so far: with none,
    one or two of them, these are the words, pairs or longer phrases whose parts are
    frequent, and with all three, all phrases that can be frequent.
    """
    words = _passes(hashes, bitmaps[0]) if bitmaps else None
    pairs = _passes(grams(hashes, 2), bitmaps[1]) if len(bitmaps) > 1 else None
    for n in ([1], [2], range(3, longest + 1), range(1, longest + 1))[len(bitmaps)]:
        keys = grams(hashes, n)[:starts] if n > 1 else hashes[:starts]
        end = len(keys)
        fits = found.together(a, n, starts)[:end]
        if words is not None:
            for i in range(n):
                fits &= words[i:i + end]
        if pairs is not None:
            for i in range(n - 1):
                fits &= pairs[i:i + end]
        at = np.flatnonzero(fits)
        keys = keys[at]
        if n > 2 and len(bitmaps) > 2:
            passed = _passes(keys, bitmaps[2])
            at, keys = at[passed], keys[passed]
        yield n, at, keys


def _hash_counts(bitmaps: list[np.ndarray], longest: int):
    """Counts of the next phrases by hash, with a place that has them, and, with the words, their number per language."""
    def rows(lang, hashes, counts, places):
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(hashes.view(np.int64)), pa.array(counts), pa.array(places)], ["lang", "gram", "n", "place"])

    def run(batches):
        held, totals = [], {}
        for batch in text_parts(batches):
            found = _Words(batch)
            for lang, n in zip(found.langs, np.bincount(found.row, minlength=batch.num_rows).tolist()):
                totals[lang] = totals.get(lang, 0) + n
            for a, starts, hashes in found.blocks():
                held += [_sums([(keys, np.ones(len(keys), np.int64), found.places[found.row[a + at]])])
                         for _, at, keys in _likely(found, a, starts, hashes, bitmaps, longest) if len(keys)]
            if sum(len(part[0]) for part in held) > 1 << 21:
                held = [_sums(held)]
                if len(held[0][0]) > 1 << 20:
                    yield rows([None] * len(held[0][0]), *held.pop())
        if held:
            hashes, *more = _sums(held)
            yield rows([None] * len(hashes), hashes, *more)
        if not bitmaps:
            yield rows(list(totals), np.zeros(len(totals), np.uint64), np.array(list(totals.values()), np.int64), np.zeros(len(totals), np.int32))

    return run


def _frequent(docs: DataFrame, least: int, longest: int, bitmaps: list[np.ndarray]) -> DataFrame:
    """Hashes that occur ``least`` times, and rows with a ``lang`` that hold its number of words."""
    counts = docs.mapInArrow(_hash_counts(bitmaps, longest), "lang STRING, gram BIGINT, n BIGINT, place INT")
    return stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.min("place").alias("place")).where((F.col("n") >= least) | F.col("lang").isNotNull()), "frequent-grams")


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Fold hashes into a bitmap, two bits for each; its size follows their number up to a bound."""
    bits = min(MOST_BITS, 1 << max(20, (BITS_EACH * frequent.count() - 1).bit_length()))
    parts = frequent.select(F.explode(F.array("gram", F.shiftrightunsigned("gram", 32))).alias("gram")) \
        .select((F.col("gram").bitwiseAND(F.lit(bits - 1)) + 1).alias("spot")) \
        .groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()
    bitmap = np.zeros(bits // 8, np.uint8)
    for part in parts:
        own = np.frombuffer(part["bits"], np.uint8)
        bitmap[(part["part"] - 1) * len(own):part["part"] * len(own)] = own
    return bitmap


def _spelled(bitmaps: list[np.ndarray], owned: np.ndarray, longest: int):
    """Phrases that may be frequent and their hashes, from texts in the place that ``owned`` holds with the hash."""
    def run(batches):
        known: set[int] = set()
        for batch in text_parts(batches):
            found, out = _Words(batch), []
            for a, starts, hashes in found.blocks():
                for n, at, keys in _likely(found, a, starts, hashes, bitmaps, longest):
                    at = at + a
                    own = _passes(keys ^ found.places[found.row[at]].astype(np.uint64) * np.uint64(_SPREAD), owned)
                    for key, i in zip(keys[own].view(np.int64).tolist(), at[own].tolist()):
                        if key not in known:
                            known.add(key)
                            out.append((found.langs[found.row[i]], " ".join(map(found.word, range(i, i + n))), key))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], ["lang", "phrase", "gram"])
            if len(known) > _REMEMBERED:
                known = set()

    return run


def _part_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all beginnings of the phrases of one range, or of all endings if they come reversed."""
    held, backward = [], False
    for batch in batches:
        rows = batch.to_pylist()
        backward = rows[0]["backward"] if rows else backward
        held.append(build(sorted(((row["lang"], *row["words"]), row["n"]) for row in rows)))
        if len(held) == HELD:
            held = [unite(held)]
    found = [(words[0], words[:0:-1] if backward else words[1:], counts[2:])
             for words, counts in paths(unite(held) if len(held) > 1 else held[0]) if len(words) > 2]
    lang, words, counts = zip(*found) if found else ((), (), ())
    yield pa.RecordBatch.from_arrays([
        pa.array([backward] * len(lang), pa.bool_()), pa.array(lang, pa.string()), pa.array(words, pa.list_(pa.string())),
        pa.array(counts, pa.list_(pa.int64()))], ["backward", "lang", "words", "counts"])


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times in a language, with the counts of their parts.

    Returns ``lang``, ``words``, ``n`` (words of the language in all), ``beginnings``
    and ``endings``: counts of the first and the last 1, 2, ... words, the last of which
    is the phrase's own. See ``collocations`` for what counts as a phrase. ``longest``
    is at most 5.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"longest must be from 2 to {LONGEST}")
    docs = texts(docs, F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                 F.pmod(F.xxhash64("text"), F.lit(PLACES)).cast("int").alias("place"))
    bitmaps, frequent = [], []
    for _ in range(3):
        frequent.append(_frequent(docs, least, longest, bitmaps))
        bitmaps = [*bitmaps, _bitmap(frequent[-1].where("lang IS NULL"))]
    ranges = max(64, frequent[1].count() // PAIRS_IN_RANGE)
    grams_found = reduce(DataFrame.union, frequent).where("lang IS NULL").drop("lang")
    owned = _bitmap(grams_found.select(F.col("gram").bitwiseXOR(F.col("place") * F.lit(_SPREAD)).alias("gram")))
    spelled = docs.mapInArrow(_spelled(bitmaps, owned, longest), "lang STRING, phrase STRING, gram BIGINT").distinct() \
        .join(grams_found.select("gram", "n"), "gram")
    words = F.split("phrase", " ")
    both = spelled.select("lang", "n", F.inline(F.array(
        F.struct(F.lit(False).alias("backward"), words.alias("words")), F.struct(F.lit(True).alias("backward"), F.reverse(words).alias("words")))))
    counted = stored(both.groupBy("backward", F.pmod(F.xxhash64("lang", F.col("words")[0]), F.lit(ranges)).alias("range")).applyInArrow(
        _part_counts, "backward BOOLEAN, lang STRING, words ARRAY<STRING>, counts ARRAY<BIGINT>"), "phrases")
    beginnings, endings = (counted.where(F.col("backward") == b).select("lang", "words", F.col("counts").alias(name))
                           for b, name in ((False, "beginnings"), (True, "endings")))
    return beginnings.join(endings, ["lang", "words"]).join(frequent[0].where("lang IS NOT NULL").select("lang", "n"), "lang")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int | None = None) -> DataFrame:
    """Phrases ranked by how much more often their parts meet than they would by chance.

    ``docs`` holds ``text`` and ``lang``; a null text is empty, a null language is
    ``und``, and rows that repeat count each time. ASCII letters are lower-cased. A phrase
    is a run of 2 to ``longest`` words, parted by spaces or tabs, with no punctuation mark
    or line break in between, that occurs at least ``least`` times in its language.

    A phrase is cut in two where that scores lowest: score = 1000 * a * n / (l * r),
    rounded down, for the counts ``a`` of the phrase, ``l`` and ``r`` of its parts and ``n``
    of all words; of equal cuts the first counts. Phrases that occur only inside of a
    longer one are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``, for the first ``top`` of each language if that is given.
    """
    found = stored(frequent_phrases(docs, least, longest), "phrase-parts") \
        .withColumn("phrase", F.array_join("words", " ")).withColumn("a", F.element_at("beginnings", -1))
    size = F.size("words")
    inner = found.where(size > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.slice("words", 1, size - 1), " "), F.array_join(F.slice("words", 2, size - 1), " "))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("a"))
    cuts = F.expr("""array_min(transform(sequence(1, size(words) - 1), k -> struct(
        (1000 * CAST(a AS DECIMAL(15, 0)) * CAST(n AS DECIMAL(18, 0))) div (
            CAST(beginnings[k - 1] AS DECIMAL(18, 0)) * CAST(endings[size(words) - k - 1] AS DECIMAL(18, 0))) AS score,
        k, beginnings[k - 1] AS l, endings[size(words) - k - 1] AS r)))""")
    scored = found.join(inner, ["lang", "phrase", "a"], "left_anti").withColumn("cut", cuts) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order))
    ranked = ranked.where(F.col("rank") <= top) if top else ranked
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the table ``documents``."""
    return collocations(documents(spark, folder), top=2000)
