"""Corpus operators against brute force, on small documents made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paneljet.llm import decontamination, hamming_search, language_model, license_scan, line_repeats, near_duplicates, source_mix, token_files
from paneljet.llm.quality import quality_score, train_quality
from paneljet.llm.toxicity import toxicity_score, train_toxicity

# "score" and "size" clash with columns that operators return.
SCHEMA = "doc_id BIGINT, text STRING, source STRING, score INT, size STRING"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 5)))
    base = [" ".join(word() for _ in range(60)) for _ in range(20)]
    near = [base[0] + " extra", "new " + base[0], re.sub("[a-e]", lambda m: m[0].upper(), base[0])]
    texts = [*base, *near, base[1], base[1], "one two", "one two", "", None, " \n\t", "x " * 3000]
    return [(i, t, rng.choice(["a", "b", None]), None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, nothing):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: c for i, c in found.items() if i != c} == {20: 0, 21: 0, 22: 0, 23: 1, 24: 1, 26: 25}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_near_duplicates_from_four_fifths(spark):
    text = [f"w{i}" for i in range(104)]  # 100 shingles; two changed words far apart leave 90 of 110
    other = [w + "x" if i in (30, 70) else w for i, w in enumerate(text)]
    pair = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(other))], "doc_id BIGINT, text STRING")
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(pair).collect()] == [1]
    assert near_duplicates.drop_near_duplicates(pair, percent=85).count() == 2


def test_sketches_of_similar_sets_pass():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 32, (100_000, near_duplicates.SAMPLES), np.uint32)
    b = np.where(rng.random(a.shape) < 0.8, a, rng.integers(0, 1 << 32, a.shape, np.uint32))
    apart = np.bitwise_count(near_duplicates.odd_sketches(a) ^ near_duplicates.odd_sketches(b)).sum(1)
    assert (apart > near_duplicates.most_differing_bits(0.8)).sum() <= 1


def test_benchmark_passages(spark, docs, rows, nothing):
    passage = " ".join(rows[3][1].split()[10:25])
    items = spark.createDataFrame([(1, passage), (2, "ONE, two"), (3, None), (4, "")], "item_id BIGINT, text STRING")
    hits = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.benchmark_overlap(docs, items).collect() if r["n_hit"]}
    assert hits == {3: (15, ["1"]), 25: (2, ["2"]), 26: (2, ["2"])}
    assert decontamination.benchmark_overlap(nothing, items).count() == 0
    assert decontamination.drop_contaminated(docs, items).count() == len(rows) - 3


def test_mix_reaches_targets(docs, rows, nothing):
    plan = source_mix.mix_plan(docs, shards=4).collect()
    assert len(plan) == len(rows) and all(r["size"] == len((r["text"] or "").split()) for r in plan)
    assert all(len(r["shards"]) <= 3 for r in plan)
    assert source_mix.mix_plan(nothing).count() == 0
    assert source_mix.targets([10, 100], [1, 1], 3).tolist() == [30, 80]
    quotas = source_mix.split_quotas(np.array([5, 9]), 3, np.random.default_rng(1))
    assert np.sum(quotas, 0).tolist() == [5, 9]


def test_repeated_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc"), (3, "a\nb"), (4, None), (5, "q\nq\nq\nq")], "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_repeats.remove_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x", 3), 3: ("a\nb", 0), 4: (None, 0), 5: ("q", 3)}


def without_repeats(rows):
    """Cut every text and look up every window among all earlier ones."""
    first, out = {}, []
    cut = lambda text: re.split(r"(?<=[.!?])(?= )|(?<=[。！？])(?=.)|(?=\n)", "\n" + text)[1:]  # nothing stands before the first cut
    for doc_id, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        pieces = cut(text)
        plain = [p[1:] if p[:1] in ("\n", " ") else p for p in pieces]
        gone = set()
        for i in range(len(plain)):
            for n in (1, 2, 3):
                window = tuple(plain[i:i + n])
                n_words = sum(len(p.split()) for p in window)
                if i + n <= len(plain) and n_words >= (1 if n == 3 else 50):
                    if first.setdefault(window, (doc_id, i)) != (doc_id, i):
                        gone.update(range(i, i + n))
        out.append((doc_id, re.sub(r"\A[\n ]", "", "".join(p for i, p in enumerate(pieces) if i not in gone)), len(gone)))
    return out


@pytest.mark.parametrize("limit", [line_repeats.BROADCAST_REPEATS, 0])
def test_repeats_equal_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(line_repeats, "BROADCAST_REPEATS", limit)
    monkeypatch.setattr(line_repeats, "FREQUENT", 5)
    rng = random.Random(8)
    long = " ".join(f"w{i}" for i in range(55))
    piece = lambda: rng.choice(["a b.", "c", "d e f!", "g?", "", long, "h。i"]) if rng.random() < 0.7 else f"{rng.random()}."
    rows = [(i, "".join(piece() + rng.choice([" ", "\n"]) for _ in range(rng.randint(0, 9)))) for i in range(150)]
    got = line_repeats.remove_repeated_lines(spark.createDataFrame([*rows, (999, None)], "doc_id BIGINT, text STRING").repartition(5))
    assert sorted(tuple(r) for r in got.where("text IS NOT NULL").collect()) == without_repeats(rows)


def test_repeats_under_one_id(spark):
    rows = [(1, "a\nb\nc"), (1, "u v\nw\nz"), (1, "u v\nw\nz"), (None, "p\nq\nr"), (2, "x\nu v\nw\nz"), (None, "p\nq\nr")]
    got = line_repeats.remove_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert sorted(((r.doc_id or 0), r.text) for r in got.collect()) == [(0, "p\nq\nr")] * 2 + [(1, "a\nb\nc")] + [(1, "u v\nw\nz")] * 2 + [(2, "x")]
    assert line_repeats.remove_repeated_lines(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


def test_repeated_sentences(spark):
    long = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([
        (1, f"One a. Two b! Three c? Four d.\n{long}"), (2, "New e. Two b! Three c?\nFour d. Last  f. "), (3, f"{long}\nshort"), (4, "Two b! Three c?"),
        (5, "\n\n x.  y \n")], "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_repeats.remove_repeated_lines(docs).collect()}
    assert got == {1: (f"One a. Two b! Three c? Four d.\n{long}", 0), 2: ("New e. Last  f. ", 3), 3: ("short", 1), 4: ("Two b! Three c?", 0),
                   5: ("\n\n x.  y \n", 0)}


def test_tokens_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = token_files.with_starts(token_files.encode_documents(docs)).orderBy("doc_id").collect()
    start = 0
    for row, (_, text, *_rest) in zip(tokens, rows, strict=True):
        assert row["ids"] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] and row["start"] == start
        start += row["n_tokens"]
    assert token_files.token_checksums(token_files.encode_documents(nothing)).count() == 0


def test_added_tokens_in_texts(spark):
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.add_special_tokens([AddedToken("<m-a>", lstrip=True, rstrip=True), AddedToken("<one>", single_word=True)])
    encoder = token_files._Encoder(tokenizer.to_str())
    # Made up for the test.
    texts = ["<|endoftext|>", "a b.<|endoftext|>c  <|endoftext|><|endoftext|> d", "cut <|endof", "text|> here", "x  <m-a>  y", "x<one>y <one> z", "<|endoftext|"]
    ids, edges = encoder(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids[0] == 50256


def test_licenses(spark, docs):
    texts = spark.createDataFrame([(1, "x y. Released under the MIT license! z"), (2, None), (3, "the MIT")], "doc_id BIGINT, text STRING")
    assert [(r["doc_id"], r["license"], r["first_word"]) for r in license_scan.scan_licenses(texts).collect()] == [(1, "MIT", 2)]
    assert license_scan.scan_licenses(docs).count() == 0


def test_licenses_with_like_notices(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of " \
          "the License, or (at your option) any later version."
    affero = "This program is free software: " + gnu.format("Affero General Public License", 3)
    general = "This program is free software: " + gnu.format("General Public License", 3)
    notices = {
        "AGPL-3.0": affero, "GPL": general, "AGPL-3.0 GPL": f"{affero} {general}",
        "GPL-2.0": "This program is free software; " + gnu.format("General Public License", 2),
        "LGPL-2.1": "This library is free software; " + gnu.format("Lesser General Public License", "2.1"),
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
               "the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Unlicense": "This is free and unencumbered software released into the public domain."}
    docs = spark.createDataFrame(list(enumerate(notices.values())), "doc_id BIGINT, text STRING")
    got = {}
    for r in license_scan.scan_licenses(docs).orderBy("doc_id", "license").collect():
        got.setdefault(r["doc_id"], []).append(r["license"])
    assert [" ".join(got.get(i, [])) for i in range(len(notices))] == list(notices)


def test_nearest_codes(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 32))
    vectors[100:160] = vectors[0]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (999, None)], "i BIGINT, v ARRAY<DOUBLE>")
    codes = hamming_search.binary_codes(table, "i", "v")
    got = {}
    for r in hamming_search.nearest_codes(codes, codes.where("id % 50 = 0"), 7).orderBy("query", "rank").collect():
        got.setdefault(r["query"], []).append((r["distance"], r["neighbour"]))
    for i in range(0, 300, 50):
        apart = ((vectors > 0) != (vectors[i] > 0)).sum(1)
        assert got[i] == sorted(zip(apart.tolist(), range(300)))[:7]


def test_document_scores(spark, rows, nothing):
    docs = spark.createDataFrame([*rows, (None, "one Two", "a", None, None)], SCHEMA).repartition(3)
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    counts = Counter(t for i, text, *_ in [*rows, (None, "one Two")] if i is None or i % 3 for t in tokens(text))
    n, different = counts.total(), len(counts)
    got = language_model.score_documents(docs, F.col("doc_id") % 3 == 0).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        own = tokens("one Two" if r["doc_id"] is None else rows[r["doc_id"]][1])
        assert r["held_out"] == (r["doc_id"] is not None and r["doc_id"] % 3 == 0)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (different + 1))) for t in own))
        assert -math.inf < r["score"] < 0
    assert language_model.score_documents(nothing, F.col("doc_id") % 3 == 0).count() == 0


def test_larger_mixes_have_more_shards():
    assert source_mix.shard_count(0) == source_mix.shard_count(10**9) < source_mix.shard_count(10**12) < source_mix.shard_count(10**13)


def test_language_model_sums_to_one():
    grams, _ = language_model.byte_grams(pa.array(["abab abc", "ba", None]), 3)
    seen, counts = np.unique(grams, return_counts=True)
    pairs = np.bincount((grams & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
    for context in (b"aba", b"zza", b"zzz"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        own = seen[seen >> np.uint64(8) & np.uint64(0xFF) == context[-1]]
        keys = np.union1d(every, own)
        n = np.array([dict(zip(seen.tolist(), counts.tolist())).get(int(k), 0) for k in keys])
        log = language_model.predict(keys, n, pairs, 3)
        assert abs((10 ** log[np.isin(keys, every)]).sum() - 1) < 1e-9


def test_classifiers_on_held_out_text(spark, nothing):
    rng = random.Random(2)
    text = lambda extra: " ".join([*(rng.choice("red green blue warm cold dark".split()) + rng.choice("xyz") for _ in range(40)), extra])
    rows = [(i, text("vilest") if i % 4 == 0 else text("") if i % 4 < 3 else re.sub(" ", "!! ", text("")), int(i % 4 == 0), int(i % 4 < 3)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT, good INT")
    train, test = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    toxic = toxicity_score(train_toxicity(train, train.selectExpr("doc_id", "toxic AS label")))
    good = quality_score(train_quality(train, train.selectExpr("doc_id", "good AS label")))
    scored = test.select("toxic", "good", toxic.alias("t"), good.alias("g")).collect()
    assert np.mean([(r["t"] >= 0.5) == r["toxic"] for r in scored]) > 0.95
    assert np.mean([(r["g"] >= 0.5) == r["good"] for r in scored]) > 0.95
    assert nothing.select(toxic, good).count() == 0
