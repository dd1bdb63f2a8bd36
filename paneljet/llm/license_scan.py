"""License notices in documents: MinHash over overlapping text windows, then exact containment.

Notices are grouped by length. Text is cut into windows that overlap by half and
are at least twice as long as the notices of their group, so every notice lies whole
in some window. A window is compared with a notice when one of 64 MinHash samples
agrees. A window shares at least a fifth of its shingles with a notice that it holds
to 80 percent, so it is missed with a probability below one in a million. The share of
the notice's shingles that the window really holds decides. Where notices of several
licenses differ in a few words only, the one that fits best counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm.notices import NOTICES
from paneljet.llm.tables import documents, texts
from paneljet.llm.words import ALPHANUMERIC, text_parts, grams, words

SHINGLE = 5
SAMPLES = 64
_SEEDS = np.random.default_rng(9).integers(1, 1 << 32, (SAMPLES, 2), np.uint32) | np.array([1, 0], np.uint32)

FOUND = "license STRING, n_notices BIGINT, first_word BIGINT, containment DOUBLE"


def _samples(hashes: np.ndarray) -> Iterable[np.ndarray]:
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for factor, shift in _SEEDS:
        yield values * factor + shift


class _Notices:
    """Notices by shingle length and window step."""

    def __init__(self, notices: Iterable[tuple[str, str]], shingle: int):
        self.groups = defaultdict(lambda: defaultdict(list))
        for name, text in notices:
            found = words(pa.array([text]), ALPHANUMERIC).hashes
            k = min(shingle, len(found))
            if k:
                shingles = np.unique(grams(found, k))
                self.groups[k][1 << (len(shingles) - 1).bit_length()].append((name, shingles))

    def matches(self, found, least: float):
        """(license, document, places of its shingles, end, containment) of each window that holds a notice."""
        for k, steps in self.groups.items():
            text = grams(found.hashes, k)
            if not len(text):
                continue
            agree = {step: np.zeros(-(-len(text) // step), bool) for step in steps}
            wanted = {step: [np.sort([s.min() for s in sample]) for sample in zip(*[_samples(n) for _, n in group])]
                      for step, group in steps.items()}
            for i, low in enumerate(_samples(text)):
                size = 1
                for step in sorted(steps):
                    if step > size:
                        low, size = np.minimum.reduceat(low, np.arange(0, len(low), step // size)), step
                    for value in wanted[step][i]:
                        agree[step] |= low == value
            for step in steps:  # a window is a stretch of this length and the next one
                agree[step][:-1] |= agree[step][1:]
            for step, group in steps.items():
                for at in np.flatnonzero(agree[step]) * step:
                    yield from _verified(text, found.bounds, at, at + 2 * step, k, group, least)


def _verified(text, bounds, start, end, k, group, least):
    """Compare the notices with the part of a window in each document that it touches."""
    end = min(end, len(text))
    doc = int(np.searchsorted(bounds, start, "right")) - 1
    while start < end:
        stop = min(end, int(bounds[doc + 1]) - k + 1)
        for name, shingles in group:
            spots = start + np.flatnonzero(np.isin(text[start:stop], shingles)) if stop > start else ()
            if len(spots) and (share := len(np.unique(text[spots])) / len(shingles)) >= least:
                yield name, doc, spots, int(spots[-1]) + k, share
        start, doc = max(start, int(bounds[doc + 1])), doc + 1


def _best(found: dict) -> dict:
    """Leave out matches whose shingles all belong to another license that fits the document better."""
    fits = defaultdict(list)
    for (doc, name), own in found.items():
        fits[doc].append((name, max(share for *_, share in own), np.concatenate([spots for spots, *_ in own])))
    out = {}
    for (doc, name), own in found.items():
        kept = [(int(spots[0]), end, share) for spots, end, share in own
                if not any(other != name and share < most and np.isin(spots, places).all() for other, most, places in fits[doc])]
        if kept:
            out[doc, name] = kept
    return out


def _scan(notices: list[tuple[str, str]], shingle: int, least: float):
    def run(batches):
        known = _Notices(notices, shingle)
        for batch in text_parts(batches):
            found = words(batch.column("text"), ALPHANUMERIC)
            spans = defaultdict(list)
            for name, doc, spots, end, share in known.matches(found, least):
                spans[doc, name].append((spots, end, share))
            rows = []
            for (doc, name), own in sorted(_best(spans).items()):
                own.sort()
                ends = np.maximum.accumulate([b for _, b, _ in own])
                apart = 1 + sum(a >= end for (a, _, _), end in zip(own[1:], ends))
                rows.append((doc, name, apart, own[0][0] - int(found.bounds[doc]), max(share for *_, share in own)))
            doc, name, n, first, share = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(name, pa.string()), pa.array(n, pa.int64()),
                pa.array(first, pa.int64()), pa.array(share, pa.float64())],
                ["doc_id", "license", "n_notices", "first_word", "containment"])

    return run


def scan_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES, shingle: int = SHINGLE,
                  least: float = 0.8) -> DataFrame:
    """License notices in each document.

    Words are runs of letters and digits, with ASCII letters lower-cased. A notice
    is found where a stretch of text holds at least ``least`` of its distinct
    ``shingle``-word runs; one with fewer words is searched for as a whole.
    Returns a row for each document and license found: ``doc_id``, ``license``,
    ``n_notices`` (places that do not overlap), ``first_word`` (position of the
    first, from 0) and ``containment`` (largest share). Reads ``doc_id`` and
    ``text`` only; null and empty texts have no rows, and repeated rows are
    reported each.
    """
    docs = texts(docs)
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_scan(list(notices), shingle, least), f"doc_id {ids}, {FOUND}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the table ``documents``."""
    return scan_licenses(documents(spark, folder))
