"""Headered CSV exports: scans with declared types and file order, and the one-off
conversion to the Parquet layout the jobs read.

The study's exports are CSV. A scan reads every cell as text, trims the header
names, turns missing-value tokens into null and casts each column to its
declared type with ``try_cast`` (an unparseable cell, including a number with a
Java type suffix such as ``1d``, becomes null rather than failing the job). CSV
has no row index, so the file-order column ``_seq`` packs (file rank, split
start, position inside the task) into one decimal: rows of one split are read
in file order and splits of one file are ordered by their start, so the key
orders rows exactly as the files list them, and ``min_by`` / ``min`` over it
keep the first row wherever a key repeats.

Jobs can run on CSV scans directly, but ``csv_to_parquet`` is the intended
path: it writes each table once, sorted by ``_seq`` through a range-partitioned
shuffle, so the Parquet files list rows in export order and later scans get
a long order key, column pruning and pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneljet import presets
from paneljet.functions.columns import parse_number
from paneljet.sources.schemas import SCHEMAS
from paneljet.sources.sinks import list_names, write_parquet
from paneljet.sources.tables import _normalise_path, broadcast_if_small, table_path
from paneljet.spec import ORDER


NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def _declared_types(ddl: str) -> dict[str, str]:
    return {f.split(" ")[0]: f.split(" ")[1] for f in ddl.split(", ")}


# Digits of each part of the packed order key: row position < 10**12, split start < 10**14.
_ROW_DIGITS, _BLOCK_DIGITS = 12, 14


def file_order(file_rank, block_start, task_position):
    """(file rank, split start, row position in the task) packed into one DECIMAL(38,0).

    Rows of one split are contiguous and in file order inside a task, so the
    low 33 bits of ``monotonically_increasing_id`` (the row's position in its
    task) order them; splits of a file are ordered by their start offset. A
    decimal buffer is updated in place, so ``min_by`` over this key stays a
    hash aggregate.
    """
    def dec(c, digits):
        return c.cast(f"decimal({digits},0)")

    row = task_position.bitwiseAND(F.lit((1 << 33) - 1))
    key = (dec(file_rank, 12) * F.lit(str(10 ** (_ROW_DIGITS + _BLOCK_DIGITS))).cast("decimal(27,0)")
           + dec(block_start, _BLOCK_DIGITS) * F.lit(str(10 ** _ROW_DIGITS)).cast("decimal(13,0)")
           + dec(row, _ROW_DIGITS))
    return key.cast("decimal(38,0)")


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             na_tokens: Iterable[str] = presets.CSV_NA_TOKENS, multiline: bool = False) -> DataFrame:
    """Scan a headered CSV file or folder; columns keep the header's order and trimmed names.

    With ``schema`` (DDL), listed columns are cast to their types and columns
    the header lacks are added as nulls; without it every column stays text.
    ``multiline`` reads quoted fields that hold line breaks; each file is then
    read whole by one task. A missing path fails the job.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
           .option("mode", "PERMISSIVE").option("multiLine", multiline).csv(path))
    header = [c.strip() for c in raw.columns]
    files = sorted(raw.inputFiles())
    scan = raw.select(
        *[F.col(f"`{c}`").alias(h) for c, h in zip(raw.columns, header)],
        _normalise_path(F.col("_metadata.file_path")).alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    if len(files) > 1:
        # One row per input file: its size is known here, before the join.
        ranks = spark.createDataFrame(list(enumerate(files)), "_file_rank LONG, _file STRING") \
            .select("_file_rank", _normalise_path(F.col("_file")).alias("_file"))
        scan = scan.join(broadcast_if_small(ranks, sum(len(f) + 16 for f in files)), "_file", "left")
    else:
        scan = scan.withColumn("_file_rank", F.lit(0).cast("long"))
    tokens = list(na_tokens)
    types = _declared_types(schema) if schema else {}
    cols = []
    for c in header:
        text = F.when(~F.col(c).isin(tokens), F.col(c))
        if c not in types or types[c] == "STRING":
            value = text
        elif types[c] in NUMERIC_TYPES:
            value = parse_number(text, types[c])
        else:
            value = text.try_cast(types[c])
        cols.append(value.alias(c))
    cols += [F.lit(None).cast(t).alias(c) for c, t in types.items() if c not in header]
    out = scan.select(*cols, file_order(F.col("_file_rank"), F.col("_block"), F.col("_pos")).alias(ORDER))
    return out.select(*[c for c in types if c in out.columns], *[c for c in header if c not in types], ORDER) \
        if types else out


def read_csv_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.csv`` with the table's declared schema and ``_seq``."""
    return read_csv(spark, csv_path(root, name), SCHEMAS[name])


def read_csv_tables(spark: SparkSession, root: str, names: Iterable[str] = tuple(SCHEMAS)) -> dict[str, DataFrame]:
    return {n: read_csv_table(spark, root, n) for n in names}


def read_csv_folder(spark: SparkSession, folder: str, names: Iterable[str] | None = None,
                    multiline: bool = True) -> dict[str, DataFrame]:
    """Every CSV export in ``folder`` (or those in ``names``) as a table under its file name, all columns as text.

    A requested file that is missing raises ``FileNotFoundError`` with the names there are.
    """
    there = [n.removesuffix(".csv") for n in list_names(spark, folder) if n.endswith(".csv")]
    names = there if names is None else list(names)
    if missing := sorted(set(names) - set(there)):
        raise FileNotFoundError(f"no CSV export of {', '.join(missing)} in {folder}; available: {', '.join(there) or 'none'}")
    return {n: read_csv(spark, csv_path(folder, n), multiline=multiline) for n in names}


def folder_contents(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> DataFrame:
    """Rows, columns and missing cells of every CSV export in a folder; one scan per file."""
    reports = []
    for name, table in read_csv_folder(spark, folder, names).items():
        cells = [F.col(f"`{c}`") for c in table.columns if c != ORDER]
        present = sum((F.count(c) for c in cells), F.lit(0))
        reports.append(table.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), F.lit(len(cells)).alias("n_columns"),
            (F.count("*") * len(cells) - present).alias("n_missing")))
    if not reports:
        return spark.createDataFrame([], "table_name STRING, n_rows BIGINT, n_columns INT, n_missing BIGINT")
    return reduce(DataFrame.unionByName, reports)


def csv_to_parquet(spark: SparkSession, csv_root: str, parquet_root: str,
                   names: Iterable[str] = tuple(SCHEMAS)) -> dict[str, str]:
    """Write each ``<csv_root>/<name>.csv`` as ``<parquet_root>/<name>.parquet`` in export order.

    Range partitioning on ``_seq`` splits the table into ordered, balanced
    slices (order keys are unique, so no slice can hold a hot key); each slice
    is sorted and written as one part file, and part file names follow slice
    order. The output folders must not exist yet.
    """
    out = {}
    for n in names:
        df = read_csv_table(spark, csv_root, n)
        ordered = df.repartitionByRange(F.col(ORDER)).sortWithinPartitions(ORDER).drop(ORDER)
        out[n] = write_parquet(ordered, table_path(parquet_root, n))
    return out
