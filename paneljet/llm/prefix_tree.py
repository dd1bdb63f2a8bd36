"""Shared beginnings of conversations, as a weighted prefix tree.

Equal conversations collapse into one sequence with a weight and a list of the
conversations that it stands for. A prefix is known by a sum over its turns of 96-bit
hashes, each of which covers the turn's place too, so one running sum per conversation
names all its prefixes. The nodes of the tree are then plain aggregates over the
prefixes of distinct sequences; no tree is walked and nothing grows with the square of
a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneljet.llm.tables import stored

TURN_HASH = "CAST(xxhash64(depth, role, text) AS DECIMAL(20, 0)) * 4294967296 + hash(text, depth, role)"
WORDS = r"[^\x20\x09-\x0D]+"
# Ids of conversations that end in one node are listed in blocks of so many neighbouring numbers.
BLOCK_IDS = 4096


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the prefix that ends with it, the one before it, and the words before the turn and up to it."""
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.withColumn("depth", F.row_number().over(order).cast("bigint"))
            .withColumn("own", F.expr(TURN_HASH)).withColumn("n", F.regexp_count("text", F.lit(WORDS)).cast("bigint"))
            .select("conv_id", "depth", F.sum("own").over(so_far).alias("prefix"), "own", F.sum("n").over(so_far).alias("words"), "n",
                    F.lead("depth").over(order).isNull().alias("last"))
            .select("conv_id", "depth", "prefix", (F.col("prefix") - F.col("own")).cast("decimal(38,0)").alias("parent"),
                    "words", (F.col("words") - F.col("n")).alias("words_before"), "last"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of conversations, and the conversations that end in each node.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id`` that have no turns. A node is a distinct sequence of
    first turns; the root is the empty one. Nodes have these columns:

    - ``conv_id``: smallest conversation that starts so, ``depth``: number of turns
    - ``parent_conv_id``: ``conv_id`` of the node one turn above
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations through the node, nodes one
      turn below, and childless nodes at or below it
    - ``saved_tokens``: words that need not be read again when shared turns at or below
      the node are read once instead of once per conversation
    - ``prefix``: the node's key in the second table, which lists ``conv_ids`` in ascending
      order, in blocks that ``block`` puts in order

    Turns are taken in order of ``turn``, nulls first, then of role and text, so repeated
    rows are turns of their own. A null role or text is empty. Rows without a conv_id are
    left out, and without conversations there are no nodes. One conversation's turns are
    sorted in one task, with spilling; copies are reduced to one before anything else.
    """
    prefixes = stored(_prefixes(turns), "conversation-prefixes")
    ends = prefixes.where("last").select("conv_id", "prefix", "depth", "words")
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct() \
            .join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *(F.lit(0).cast(t).alias(c) for c, t in (
            ("prefix", "decimal(38,0)"), ("depth", "bigint"), ("words", "bigint")))))
    ends = stored(ends, "conversation-ends")

    sequences = ends.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.min("depth").alias("turns"), F.min("words").alias("total"))
    sequences = stored(sequences, "conversation-sequences")
    roots = sequences.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("prefix"),
                             F.lit(None).cast("decimal(38,0)").alias("parent"), "weight", "turns", F.col("total").alias("words_left"))
    paths = prefixes.join(sequences.drop("prefix"), "conv_id").select(
        "conv_id", "depth", "prefix", "parent", "weight", "turns", (F.col("total") - F.col("words_before")).alias("words_left"))
    paths = stored(paths.unionByName(roots), "conversation-paths")

    # Sequences that others continue are no leaves.
    continued = paths.where("depth < turns").select("prefix").distinct()
    leaves = sequences.join(continued, "prefix", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Each node counts its words once, with the smallest conversation through it; what a conversation counts is the end of its path.
    counted = paths.groupBy("prefix").agg(F.min(F.struct("conv_id", "words_left")).alias("by")) \
        .groupBy("by.conv_id").agg(F.max("by.words_left").alias("counted"))
    marked = sequences.select("conv_id").join(leaves, "conv_id", "left").join(counted, "conv_id", "left").na.fill(0)

    nodes = paths.join(marked, "conv_id").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.col("weight") * F.col("words_left") - F.least("words_left", "counted")).alias("saved_tokens"))
    nodes = stored(nodes, "conversation-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "prefix", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"), "n_leaves",
        "saved_tokens", "prefix")
    members = ends.groupBy("prefix", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return nodes, members


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(prefix, n, digest):
        return pa.RecordBatch.from_pydict({"prefix": pa.array(prefix, pa.decimal128(38, 0)), "n_ends": pa.array(n, pa.int64()), "ends_sha256": pa.array(digest, pa.string())})

    now, digest, n = None, None, 0
    for batch in batches:
        done = [], [], []
        for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("conv_ids").to_pylist()):
            if prefix != now:
                if n:
                    for column, value in zip(done, (now, n, digest.hexdigest())):
                        column.append(value)
                now, digest, n = prefix, hashlib.sha256(), 0
            digest.update((("," if n else "") + ",".join(map(str, ids))).encode())
            n += len(ids)
        yield row(*done)
    if n:
        yield row([now], [n], [digest.hexdigest()])


def end_digests(members: DataFrame) -> DataFrame:
    """Number of the conversations that end in each node and SHA-256 of their ids, comma-joined, whatever the length of the list."""
    return members.repartition("prefix").sortWithinPartitions("prefix", "block").select("prefix", "conv_ids") \
        .mapInArrow(_digests, "prefix DECIMAL(38, 0), n_ends BIGINT, ends_sha256 STRING")
