"""Collocations against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paneljet.llm.phrases import PLACES, _hash_counts, _spelled, build, collocations, frequent_phrases, paths, unite


def counted(rows, least, longest):
    """Collocations by counting every phrase."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in kept.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if (q := p[i:j]) != p and own[q] <= a}
        found = []
        for p, a in kept.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found), 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["new", "York", "the", "City", "of", "é", " x", "a" * 70, "\x01"]
    sentence = lambda: "".join(rng.choice(words[:rng.randint(2, 9)]) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "!"]) for _ in range(rng.randint(0, 40)))
    return [*((rng.choice(["en", "de", None]), sentence()) for _ in range(300)), *[("en", "hot pair of words")] * 40, ("en", None), ("fr", ""),
            ("en", "long tail " * 140_000)]


@pytest.mark.parametrize("least,longest", [(5, 5), (30, 3), (1, 2)])
def test_collocations_equal_plain_counts(spark, rows, least, longest):
    # "rank" and "n" clash with columns of the result.
    docs = spark.createDataFrame([(i, *r, "x", 0) for i, r in enumerate(rows)], "doc_id BIGINT, lang STRING, text STRING, rank STRING, n INT").repartition(7)
    want = counted(rows, least, longest)
    assert sorted(map(tuple, collocations(docs, least, longest).collect())) == want
    assert sorted(map(tuple, collocations(docs, least, longest, top=3).collect())) == [r for r in want if r[1] <= 3]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "doc_id BIGINT, lang STRING, text STRING")).count() == 0


def test_automata_share_endings_and_add_up():
    phrases = [(("a", "b", "c"), 2), (("d",), 1), (("d", "b", "c"), 2), (("d", "e"), 7)]
    one = build(phrases)
    assert len(one) == 6  # "b c" is kept once
    assert [(w, c[-1]) for w, c in paths(one)] == phrases
    both = unite([one, build([(("a",), 5), (("d", "b", "c"), 1)])])
    assert list(paths(both)) == [(("a",), (0, 5)), (("a", "b", "c"), (0, 5, 0, 2)), (("d",), (0, 1)), (("d", "b", "c"), (0, 1, 0, 3)), (("d", "e"), (0, 1, 7))]
    assert list(paths(unite([]))) == []


def test_a_task_hands_on_each_phrase_once():
    texts = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": ["New York City", "new york; city"], "place": pa.array([3, PLACES - 1], pa.int32())})
    everything = [np.full(1 << 10, 255, np.uint8)] * 3
    counts = {r["gram"]: r["n"] for i in range(3) for batch in _hash_counts(everything[:i], 3)(iter([texts] * 50)) for r in batch.to_pylist() if r["lang"] is None}
    found = [row for batch in _spelled(everything, everything[0], 3)(iter([texts] * 50)) for row in batch.to_pylist()]
    assert {(r["lang"], r["phrase"]): counts[r["gram"]] for r in found} == {
        ("en", "new"): 100, ("en", "york"): 100, ("en", "city"): 100, ("en", "new york"): 100, ("en", "york city"): 50, ("en", "new york city"): 50}
    assert len(found) == 6


def test_a_phrase_of_many_tasks_is_spelled_by_few(spark, monkeypatch):
    rows = spark.sparkContext.accumulator(0)

    def counting(*args):
        run = _spelled(*args)

        def counted_run(batches):
            for batch in run(batches):
                rows.add(batch.num_rows)
                yield batch
        return counted_run

    monkeypatch.setattr("paneljet.llm.phrases._spelled", counting)
    docs = spark.createDataFrame([(i, "en", f"one two three four {i}") for i in range(400)], "doc_id BIGINT, lang STRING, text STRING").repartition(20)
    assert frequent_phrases(docs, 100, 4).count() == 6
    assert rows.value < 2 * 10  # 4 words and 6 phrases; all 20 tasks hold each of them
