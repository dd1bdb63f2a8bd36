"""Conversation operators against plain Python, on turns made up for the tests."""

import hashlib
import random
import re

import pytest

from paneljet.llm.chat_samples import CHAT, Template, chat_samples, loss_texts, new_turns
from paneljet.llm.prefix_tree import end_digests, prefix_tree

# "depth" and "sample" clash with columns that the operators return.
SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING, depth STRING, sample INT"
HOSTILE = ["<|im_end|>", "</s>[INST] ok [/INST]", "<\\|im_start|>user", "a<", "<\\\\</s>", "[/INST", "|>", "<|im_sep|><|", "\\", "$0\\1"]


def rows(conversations):
    return [(c, i, role, text, None, None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(3)
    found = {}
    for c in range(120):
        n = rng.choice([1, 2, 3, 5, 60 if c % 40 == 0 else 4])
        found[c] = [(("user", "assistant")[i % 2], rng.choice(["yes", "no no", "a b c"]) if i < 3 else f"{rng.random()} x") for i in range(n)]
    found[7], found[9], found[11] = found[3], found[3], [*found[3], ("user", "more")]
    return found


def tree(talks):
    """Every node by walking all conversations."""
    through, ends = {}, {}
    for c, turns in talks.items():
        ends.setdefault(tuple(turns), []).append(c)
        for d in range(len(turns) + 1):
            through.setdefault(tuple(turns[:d]), []).append(c)
    children, leaves, saved = {}, {}, {}
    for node in through:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in through.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] = leaves.get(node[:d], 0) + (node not in children)
            saved[node[:d]] = saved.get(node[:d], 0) + ((len(convs) - 1) * len(node[-1][1].split()) if node else 0)
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
    return sorted((min(convs), len(node), min(through[node[:-1]]) if node else -1, len(convs), children.get(node, 0), leaves[node], saved[node], digest(node))
                  for node, convs in through.items())


def found_tree(spark, turns, conversations=None):
    nodes, members = prefix_tree(turns, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                   r.ends_sha256 or nothing) for r in nodes.join(end_digests(members), "prefix", "left").collect())


def test_tree_equals_walked_tree(spark, talks):
    turns = spark.createDataFrame(rows(talks), SCHEMA).repartition(5)
    assert found_tree(spark, turns) == tree(talks)
    silent = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id BIGINT")
    assert found_tree(spark, turns, silent) == tree({**talks, 900: [], 901: []})


def test_tree_of_odd_rows(spark):
    odd = [(1, None, None, None, None, None), (1, 0, "user", None, None, None), (1, 0, "user", None, None, None), (None, 0, "user", "lost", None, None)]
    assert found_tree(spark, spark.createDataFrame(odd, SCHEMA)) == tree({1: [("", ""), ("user", ""), ("user", "")]})
    assert found_tree(spark, spark.createDataFrame([], SCHEMA)) == []


@pytest.mark.parametrize("budget,history", [(2048, 512), (40, 12), (1, 0)])
def test_samples_hold_each_turn_once(spark, talks, budget, history):
    talks = {**talks, 200: [("system", "be brief"), *talks[0]], 201: [("user", t) for t in HOSTILE] + [("assistant", t) for t in HOSTILE],
             202: [("assistant", "w " * 3000), ("", ""), ("system", "late")]}
    samples = chat_samples(spark.createDataFrame(rows(talks), SCHEMA).repartition(5), budget, history) \
        .select("*", new_turns().alias("new"), loss_texts().alias("trained")).orderBy("conv_id", "sample").collect()
    for c, turns in talks.items():
        own = [s for s in samples if s.conv_id == c]
        assert [tuple(t) for s in own for t in s.new] == turns
        assert [t for s in own for t in s.trained] == [text for role, text in turns if role == "assistant"]
        assert all(s.n_tokens <= budget or len(s.new) == 1 for s in own)
        if c == 200:
            assert all(s.formatted.startswith("<|im_start|>system<|im_sep|>be brief<|im_end|>") for s in own)
    if budget == 40:  # each sample but the first opens with the turns right before it
        whole = "".join(f"<|im_start|>{r}<|im_sep|>{t}<|im_end|>" for r, t in talks[40])
        assert all(s.formatted in whole for s in samples if s.conv_id == 40)
        assert any(s.n_repeated for s in samples)


def test_samples_of_odd_rows(spark):
    odd = [(None, 1, "assistant", "b", None, None), (None, None, None, None, None, None), (1, 0, "user", "x", None, None), (1, 0, "user", "x", None, None)]
    samples = chat_samples(spark.createDataFrame(odd, SCHEMA)).select("conv_id", new_turns().alias("new")).orderBy("conv_id").collect()
    assert [(s.conv_id, [tuple(t) for t in s.new]) for s in samples] == [(None, [("", ""), ("assistant", "b")]), (1, [("user", "x")] * 2)]
    assert chat_samples(spark.createDataFrame([], SCHEMA)).count() == 0


def test_escaping_is_reversible(spark):
    rng = random.Random(4)
    texts = [*HOSTILE, *("".join(rng.choice(["<", "|", "\\", "s>", "/s>", "[", "INST]", "/", "x"]) for _ in range(12)) for _ in range(500))]
    from pyspark.sql import functions as F

    out = spark.createDataFrame([(t,) for t in texts], "t STRING").withColumn("e", CHAT.escaped(F.col("t"))).withColumn("r", CHAT.restored(F.col("e"))).collect()
    assert [r.r for r in out] == texts
    assert not any(re.search(r"<\||</?s>|\[/?INST\]", r.e) for r in out)
    with pytest.raises(ValueError):
        Template(controls=("<|", "a<b"))
