"""Token ids of documents in Parquet files made for selective reads.

Files hold the documents in order of ``doc_id``. Ids are a list column with
dictionary encoding (two bytes an id for vocabularies up to 65,536), counts and
offsets are plain columns that delta-encode to little; row groups and pages are
small, and the page indexes let a reader fetch a range of documents, or the
counts alone, without touching other ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.llm.tables import documents, texts
from paneljet.llm.words import SLICE_BYTES, text_parts, run_hashes, utf8_bytes
from paneljet.sources.sinks import fresh_dir, shared_dir

END_ID = 2
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}

# Encoded pieces that a worker remembers, and the bytes of the longest piece among them.
_KNOWN_PIECES, _LONGEST_KNOWN = 1_000_000, 40

# Kinds of bytes: white space, ASCII letters and digits, other ASCII characters, parts of characters beyond ASCII.
_SPACE, _LETTER, _MARK, _WIDE = range(4)
_KINDS = np.array([_SPACE if b == 32 or 9 <= b <= 13 else _WIDE if b > 127 else _LETTER if chr(b).isalnum() else _MARK for b in range(256)], np.uint8)
# Last bytes of white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WIDE_SPACE_ENDS = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def piece_starts(data: np.ndarray, rows: np.ndarray, whole: re.Pattern | None = None) -> np.ndarray:
    """Where the pieces of UTF-8 texts start; ``rows`` holds the texts' own starts.

    A piece ends where white space follows another character and where an ASCII
    mark follows an ASCII letter or digit. No token reaches over such a place, other
    than the strings that ``whole`` matches: these stay in one piece with what
    touches them, which may decide whether they count.
    """
    kinds = _KINDS[data]
    before, kind = kinds[:-1], kinds[1:]
    cuts = np.flatnonzero((kind == _SPACE) & (before != _SPACE) | (kind == _MARK) & (before == _LETTER)) + 1
    # White space may go on from a character beyond ASCII; then the run stays whole.
    wide = np.flatnonzero((kinds[cuts - 1] == _WIDE) & _WIDE_SPACE_ENDS[data[cuts - 1]])
    lead, middle = data[cuts[wide] - 3], data[cuts[wide] - 2]
    cuts = np.delete(cuts, wide[(middle == 0xC2) | (lead >= 0xE1) & (lead <= 0xE3) & np.isin(middle, [0x80, 0x81, 0x9A])])
    starts = np.zeros(len(data), bool)
    starts[cuts] = True
    found = whole and whole.search(data)
    while found:
        starts[found.start():found.end() + 1] = False
        found = whole.search(data, found.start() + 1)
    starts[rows[:-1][np.diff(rows) > 0]] = True
    return np.flatnonzero(starts)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class _Encoder:
    """Encodes texts piece by piece; a piece that came before is looked up by its 64-bit hash."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self.known, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end."""
        data, rows = utf8_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(rows), np.int64)
        edges = np.append(piece_starts(data, rows, self.added), len(data))
        ids, counts, piece = [], [], 0
        while piece < len(edges) - 1:
            end = max(piece + 1, int(np.searchsorted(edges, edges[piece] + SLICE_BYTES, "right")) - 1)
            some, n = self._pieces(data, edges[piece:end + 1])
            ids.append(some)
            counts.append(n)
            piece = end
        before = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        return np.concatenate(ids), before[np.searchsorted(edges, rows)]

    def _pieces(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of neighbouring pieces and their number in each piece."""
        pieces, first, which = np.unique(run_hashes(data, edges), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, pieces)
        new = np.ones(len(pieces), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != pieces[inside]
        starts, counts = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        starts[~new], counts[~new] = self.starts[at[~new]], self.counts[at[~new]]
        a, b = edges[first[new]], edges[first[new] + 1]
        found = self.tokenizer.encode_batch_fast([data[i:j].tobytes().decode() for i, j in zip(a, b)], add_special_tokens=False)
        lists = [e.ids for e in found]
        counts[new] = [len(x) for x in lists]
        starts[new] = len(self.ids) + np.cumsum(counts[new]) - counts[new]
        ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(lists), np.int32)))
        out = ids[_ranges(starts[which], counts[which])], counts[which]
        self._remember(pieces[new], at[new], counts[new], ids, b - a <= _LONGEST_KNOWN)
        return out

    def _remember(self, pieces: np.ndarray, at: np.ndarray, counts: np.ndarray, ids: np.ndarray, short: np.ndarray) -> None:
        keep = np.flatnonzero(short)[:max(0, _KNOWN_PIECES - len(self.known))]
        if len(keep):
            starts = len(self.ids) + np.cumsum(counts) - counts
            kept = ids[_ranges(starts[keep], counts[keep])]
            self.known = np.insert(self.known, at[keep], pieces[keep])
            self.starts = np.insert(self.starts, at[keep], len(self.ids) + np.cumsum(counts[keep]) - counts[keep])
            self.counts = np.insert(self.counts, at[keep], counts[keep])
            self.ids = np.concatenate((self.ids, kept))


def _encode(shared: Broadcast, end_id: int):
    """``shared`` holds the vocabulary; a worker process keeps its encoder there from one task to the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = _Encoder(held["vocabulary"])
        part, start = TaskContext.get().partitionId(), 0
        for some in text_parts(batches):
            ids, edges = held["encoder"](some.column("text"))
            ids = np.insert(ids, edges[1:], end_id)
            edges = edges + np.arange(len(edges))
            yield pa.RecordBatch.from_arrays([
                some.column("doc_id"), pa.array(np.full(some.num_rows, part, np.int32)), pa.array(start + edges[:-1]),
                pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids))],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(edges[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, sort: bool = True) -> str:
    """Encode every text and write the ids to the new folder ``path`` in ascending order of ``doc_id``.

    With ``sort`` false the documents keep the order that they come in, which
    keeps a shuffled mix shuffled.

    Each text is encoded whole, with no special tokens put around it, and closed
    by ``end_id``. The string of an added token in a text becomes that token. Columns of the files: ``doc_id``, ``part`` (number of the file),
    ``start_in_part`` (ids of the file before this document), ``n_tokens`` and
    ``ids``. Null and empty texts are written as the end id alone; a null doc_id
    comes first; rows that repeat a doc_id follow each other in order of their
    texts. ``tokenizer_file`` is a JSON file of the tokenizers library, with a
    pre-tokenizer that separates words, marks and white space. Two pieces of text
    that share a 64-bit hash would get the same ids; among a billion different
    pieces, the chance that a worker meets such a pair is about one in 20,000.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": f.read()})
    ids = docs.schema["doc_id"].dataType.simpleString()
    docs = texts(docs)
    if sort:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = docs.mapInArrow(_encode(shared, end_id), f"doc_id {ids}, part INT, start_in_part BIGINT, n_tokens BIGINT, ids ARRAY<INT>")
    encoded.write.options(**FILE_OPTIONS).parquet(path)
    return path


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each one. Counts are read without ids."""
    sums = sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row per file
    starts = np.concatenate(([0], np.cumsum([n for _, n in sums], dtype=np.int64)))
    before = tokens.sparkSession.createDataFrame([(p, int(s)) for (p, _), s in zip(sums, starts)], "part INT, before BIGINT")
    return tokens.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        data, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(data[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Position, length and CRC-32 (of the ids as little-endian 32-bit integers) of each written document."""
    ids = tokens.schema["doc_id"].dataType.simpleString()
    return with_starts(tokens).select("doc_id", "start", "n_tokens", "ids") \
        .mapInArrow(_checksums, f"doc_id {ids}, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, sort: bool = True) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and read them back.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return spark.read.parquet(write_token_files(docs, fresh_dir(f"{shared_dir(spark)}/paneljet/tokens"), tokenizer_file, sort=sort))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token positions and checksums of the table ``documents``, from its token files."""
    return token_checksums(encode_documents(documents(spark, folder)))
