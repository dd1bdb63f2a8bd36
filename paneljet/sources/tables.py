"""Scans of the raw exports with a declared schema and an ingest-order column.

The study keeps the first row in file order wherever a key repeats, so every
scan adds ``_seq``: a long that orders rows by file, then by row position
inside the file (Parquet's ``_metadata.row_index``). Spark prunes it away when
no operator asks for it.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet.sources.schemas import SCHEMAS
from paneljet.sources.sinks import stored_bytes
from paneljet.spec import ORDER

# Rows per file must stay below 2**40 for the packed order key.
_ROW_BITS = 40


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _normalise_path(col):
    return F.regexp_replace(col, r"^file:/+", "/")


def _spellings(file: str) -> set[str]:
    """How Spark may name a file in its rows: a local one has one slash there and three in the file list."""
    return {file, re.sub(r"^file:/+", "file:/", file)}


# Largest lookup table, in bytes, shipped whole to every executor.
BROADCAST_LIMIT = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, size_bytes: int, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Mark a driver-built lookup for broadcast when its known size is under ``limit``.

    Beyond the limit the join stays a shuffle join, which AQE may still convert
    after measuring both sides.
    """
    return F.broadcast(df) if size_bytes <= limit else df


def bytes_on_disk(df: DataFrame) -> int:
    """Size of the files behind ``df``, whole folders where it reads several files; 0 if it reads none."""
    files = [unquote(f) for f in df.inputFiles()]
    places = files if len(files) == 1 else {f.rsplit("/", 1)[0] for f in files}
    return sum(stored_bytes(df.sparkSession, p) for p in places)


def pack_order(file_rank, row):
    """One long that orders rows by file, then by their place in it."""
    return F.shiftleft(file_rank, _ROW_BITS) + (F.col(row) if isinstance(row, str) else row)


def with_file_order(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """Add ``_seq`` (file rank * 2**40 + row index) to a fresh Parquet scan.

    A single-file table needs no lookup. For a folder of files the rank comes
    from a join against the sorted file list, whose size (file count times path
    length) is known on the driver: it is broadcast below ``BROADCAST_LIMIT``. It
    lists every spelling of a path, so that no row's path has to be rewritten.
    """
    files = sorted(scan.inputFiles())
    row = F.col("_metadata.row_index")
    if len(files) <= 1:
        return scan.withColumn(ORDER, row)
    named = [(name, i) for i, f in enumerate(files) for name in _spellings(f)]
    ranks = spark.createDataFrame(named, "_file STRING, _file_rank LONG")
    tagged = scan.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", row)
    joined = tagged.join(broadcast_if_small(ranks, sum(len(f) + 16 for f, _ in named)), "_file", "left")
    seq = pack_order(F.coalesce(F.col("_file_rank"), F.lit(len(files))), "_row")
    return joined.withColumn(ORDER, seq).drop("_file", "_file_rank", "_row")


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema and ``_seq``."""
    ddl = schema or SCHEMAS[name]
    scan = spark.read.schema(ddl).parquet(table_path(root, name))
    return with_file_order(spark, scan)


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
