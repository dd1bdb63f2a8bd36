"""Words of Arrow text columns as 64-bit hashes, computed over whole batches in numpy.

A batch of documents is one run of UTF-8 bytes, so words, k-grams and their
hashes come from a few array passes instead of a Python loop over words. Long
texts are read in slices; memory follows the number of words, not of bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes worked on at a time: keeps temporary arrays of a task to some tens of MB.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 1 << 21

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WRAP = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def byte_kinds(space: str = " \t\n\v\f\r", punctuation: bool = False) -> np.ndarray:
    """Kind of each byte: 0 outside words, 1 inside; with ``punctuation``, ASCII marks are words of their own (2)."""
    kinds = np.ones(256, np.uint8)
    if punctuation:
        kinds[[b for b in range(128) if not chr(b).isalnum()]] = 2
    kinds[[ord(c) for c in space]] = 0
    return kinds


# Runs of anything but ASCII white space.
NON_SPACE = byte_kinds()
# Runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = np.array([int(b >= 128 or chr(b).isalnum()) for b in range(256)], np.uint8)
# Words and runs of punctuation side by side: "THE!!" is "THE" and "!!".
WORDS_AND_MARKS = byte_kinds(punctuation=True)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


# A random number for each byte.
_CODES = mix(np.arange(1, 257, dtype=_U))
_POWERS = _powers(_BASE, SLICE_BYTES + 1)
_INVERSES = _powers(_BASE_INVERSE, SLICE_BYTES + 1)


@dataclass
class Words:
    """Hashes of all words of a batch; document ``d`` owns ``hashes[bounds[d]:bounds[d + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's start in them; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def words(column: pa.Array, kinds: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """Words of each text: maximal runs of bytes of one non-zero kind."""
    data, bounds = utf8_bytes(column)
    codes = _CODES[LOWER_ASCII] if lower else _CODES
    codes = np.where(kinds > 0, codes, _U(0))
    heads, tails, values = [], [], []
    carry, before = 0, 0
    edges = bounds[:-1][np.diff(bounds) > 0]
    for a in range(0, len(data), SLICE_BYTES):
        part = data[a:a + SLICE_BYTES]
        kind = kinds[part]
        turn = np.empty(len(part), bool)
        turn[1:] = kind[1:] != kind[:-1]
        turn[0] = kind[0] != before
        turn[edges[np.searchsorted(edges, a):np.searchsorted(edges, a + len(part))] - a] = True
        previous = np.concatenate(([before], kind[:-1]))
        head, tail = np.flatnonzero(turn & (kind > 0)), np.flatnonzero(turn & (previous > 0))
        shift, back = _U(pow(_BASE, a, 1 << 64)), _U(pow(_BASE_INVERSE, a, 1 << 64))
        sums = np.zeros(len(part) + 1, _U)
        np.cumsum(codes[part] * _POWERS[:len(part)], out=sums[1:])
        sums = sums * shift + _U(carry)
        heads.append(sums[head])
        values.append((head + a, _INVERSES[head] * back))
        tails.append(sums[tail])
        carry, before = int(sums[-1]), kind[-1]
    if before:
        tails.append(np.array([carry], _U))
    if not heads:
        return Words(np.zeros(0, _U), np.zeros(len(bounds), np.int64))
    starts = np.concatenate([p for p, _ in values])
    hashes = mix((np.concatenate(tails) - np.concatenate(heads)) * np.concatenate([v for _, v in values]))
    return Words(hashes, np.searchsorted(starts, bounds))


def run_hashes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes between neighbouring ``edges``."""
    lengths = np.diff(edges)
    powers = _POWERS if lengths.max() <= len(_POWERS) else _powers(_BASE, int(lengths.max()))
    place = np.arange(edges[0], edges[-1]) - np.repeat(edges[:-1], lengths)
    return mix(np.add.reduceat(_CODES[data[edges[0]:edges[-1]]] * powers[place], edges[:-1] - edges[0]))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words, across document borders too."""
    n = max(0, len(hashes) - k + 1)
    out = np.full(n, k, _U)
    for i in range(k):
        out *= _U(_BASE)
        out += hashes[i:i + n]
    return mix(out)


def shingles(found: Words, k: int) -> Words:
    """Runs of ``k`` words of each document; a shorter document is one run of all its words."""
    n, counts = len(found.hashes), found.counts
    out = np.zeros(n, _U)
    keep = np.zeros(n, bool)
    whole = grams(found.hashes, k)
    out[:len(whole)] = whole
    keep[:len(whole)] = np.arange(len(whole)) + k <= np.repeat(found.bounds[1:], counts)[:len(whole)]
    for short in range(1, k):
        at = found.bounds[:-1][counts == short]
        out[at] = grams(found.hashes, short)[at]
        keep[at] = True
    kept = np.concatenate(([0], np.cumsum(keep)))
    return Words(out[keep], kept[found.bounds])


def slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Runs of rows of about ``limit`` text bytes, one row at least."""
    _, bounds = utf8_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield slice(row, end)
        row = end


def by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch with a column ``text`` into batches of bounded text."""
    for rows in slices(batch.column("text")):
        yield batch.slice(rows.start, rows.stop - rows.start)


def release_memory() -> None:
    """Give freed memory back to the system. Worker processes live on after a task, and would hold it beside the next one's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All texts of a task in batches of bounded text."""
    for batch in batches:
        yield from by_bytes(batch)
    release_memory()
