"""Remove passages that stood in the corpus before.

Texts are cut at line feeds and sentence ends. Every three consecutive pieces of a
document are one window, and so are one or two pieces of 50 words or more. A window
that occurs more than once keeps its first occurrence, in order of doc_id and place;
the pieces that the later ones cover are removed. Texts are hashed once; only hashes and
places of repeats are shuffled, and no text unless the places outgrow a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm.tables import documents, stored

# Largest tables of repeated windows and of removed places, in bytes, sent to every executor; beyond it the join is shuffled.
BROADCAST_REPEATS = 64 << 20
# Of larger tables, the windows that occur this often are still sent; a corpus of n windows has at most n / 100,000 of them.
FREQUENT = 100_000

# Each piece starts with the line feed or space that parts it from the one before; after full-width marks there may be none.
# Texts without such marks take the first pattern, which looks at line feeds and spaces only and is several times faster.
CUTS = r"(?=[\n ])(?:(?=\n)|(?<=[.!?]))"
WIDE_CUTS = CUTS + "|(?<=[。！？])(?=.)"
# 96-bit hash of each piece without its separator, and its number of words.
HASHES = r"""
transform(
  transform(pieces, p -> IF(substr(p, 1, 1) IN ('\n', ' '), substr(p, 2), p)),
  p -> struct(xxhash64(p) AS a, hash(p) AS b, regexp_count(p, '\\S+') AS words))
"""
# Start, length and 96-bit hash of each window. White space alone makes none.
WINDOWS = """
flatten(transform(hashes, (h, i) -> array_compact(array(
  IF(h.words >= 50, struct(i AS piece, 1 AS length, xxhash64(h) AS window, hash(h) AS more), NULL),
  IF(h.words + get(hashes, i + 1).words >= 50,
    struct(i AS piece, 2 AS length, xxhash64(h, get(hashes, i + 1)) AS window, hash(h, get(hashes, i + 1)) AS more), NULL),
  IF(h.words + get(hashes, i + 1).words + get(hashes, i + 2).words > 0,
    struct(i AS piece, 3 AS length, xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)) AS window,
      hash(h, get(hashes, i + 1), get(hashes, i + 2)) AS more), NULL)))))
"""
KEPT_PIECES = """
transform(
  array_except(sequence(0, size(pieces) - 1), flatten(transform(repeats, r -> sequence(r.piece, r.piece + r.length - 1)))),
  i -> pieces[i])
"""


def _later(windows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Occurrences of repeated windows other than the first, with no task for a single frequent window."""
    keys, size = ["window", "more"], 64 * repeated.count()
    frequent = F.broadcast(repeated if size <= BROADCAST_REPEATS else repeated.where(F.col("n") >= FREQUENT))
    if size <= BROADCAST_REPEATS:
        found = windows.join(frequent, keys)
    else:
        rest = windows.join(frequent, keys, "left_anti").join(repeated.where(F.col("n") < FREQUENT), keys)
        found = windows.join(frequent, keys).unionByName(rest)
    return found.where("NOT (struct(doc_id, digest, piece) <=> first)").select("doc_id", "digest", "piece", "length")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Texts without the lines and sentences of repeated windows.

    Returns ``doc_id``, ``text`` and ``n_removed`` (pieces removed) for each row
    of ``docs``. A piece ends with a line feed, with a full stop, exclamation or
    question mark before a space, or with a full-width one. Pieces are compared
    as they are; windows of white space alone do not count. A null text stays
    null, and one that repeats earlier documents entirely becomes empty. Rows
    that repeat both a doc_id and a text are one document; different texts under
    one doc_id, or without one, are documents of their own. An array holds the
    pieces of one text, so a text must fit in a row.

    A repeated passage that holds no whole window stays, such as one that starts
    and ends inside of two neighbouring sentences.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("digest", F.xxhash64("text"))
    # The line feed in front gives the first piece a separator too.
    text = F.concat(F.lit("\n"), F.col("text"))
    wide = F.contains("text", F.lit("。")) | F.contains("text", F.lit("！")) | F.contains("text", F.lit("？"))
    pieces = F.when(wide, F.split(text, WIDE_CUTS)).otherwise(F.split(text, CUTS))
    hashes = docs.where("text IS NOT NULL").select("doc_id", "digest", pieces.alias("pieces")).select("doc_id", "digest", F.expr(HASHES).alias("hashes"))
    windows = stored(hashes, "piece-hashes").select("doc_id", "digest", F.inline(F.expr(WINDOWS)))
    place = F.struct("doc_id", "digest", "piece")
    repeated = stored(windows.groupBy("window", "more").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-windows")
    later = _later(windows, repeated).groupBy("doc_id", "digest").agg(F.collect_set(F.struct("piece", "length")).alias("repeats"))
    later = stored(later.withColumnsRenamed({"doc_id": "in_doc", "digest": "in_digest"}), "repeats")
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("digest") == F.col("in_digest"))
    changed, size = later.select("in_doc", "in_digest"), 32 * later.count()
    if size > BROADCAST_REPEATS:
        return _cut(docs.join(later, same, "left"), pieces)
    # Only texts that change are shuffled.
    kept = docs.join(F.broadcast(changed), same, "left_anti").select("doc_id", "text", F.lit(0).alias("n_removed"))
    return kept.unionByName(_cut(docs.join(F.broadcast(changed), same, "left_semi").join(later, same), pieces))


def _cut(docs: DataFrame, pieces: Column) -> DataFrame:
    """Take the pieces that ``repeats`` covers out of each text that has any."""
    cut = docs.withColumn("pieces", F.when(F.col("repeats").isNotNull(), pieces)).withColumn("kept", F.expr(KEPT_PIECES))
    return cut.select(
        "doc_id", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.regexp_replace(F.array_join("kept", ""), r"\A[\n ]", "")).alias("text"),
        F.coalesce(F.size("pieces") - F.size("kept"), F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of the table ``documents`` without repeated passages."""
    return remove_repeated_lines(documents(spark, folder))
