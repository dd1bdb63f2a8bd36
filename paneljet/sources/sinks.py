"""Writers for panel versions, side outputs and quarantined rows.

Outputs go under a shared folder every executor can reach: the session's
``paneljet.output.dir`` if set, else ``spark.checkpoint.dir``. Each write goes
to a fresh folder and never replaces existing files; a folder holding
``_SUCCESS`` is a committed write, which is how restartable stages find work
that already finished.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    d = spark.conf.get("paneljet.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (or paneljet.output.dir) to a folder all executors can reach")
    return d.rstrip("/")


def dataset_tag(root: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    return f"{shared_dir(spark)}/paneljet/{job}/{dataset_tag(root)}"


def fresh_dir(base: str) -> str:
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, partition_by=None) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def gathered(df: DataFrame, partition: str) -> DataFrame:
    """Rows of one partition folder side by side, so that a write makes few files.

    Otherwise every task writes a file into every folder. Spark splits large
    folders among several tasks and joins small ones in one.
    """
    return df.hint("rebalance", F.col(partition))


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write, then read back: later steps start from the file, not the lineage."""
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder and cut its lineage.

    For intermediate panels that several later passes read (null shares, ranges,
    Gram matrices): each pass then scans the checkpoint instead of rebuilding
    the panel from the raw tables, and a lost executor re-reads the checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/paneljet/checkpoints")
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted."""
    fs, p, _ = _fs(spark, folder)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def committed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The first committed attempt folder under ``stage_dir``, if any."""
    fs, p, jvm = _fs(spark, stage_dir)
    if not fs.exists(p):
        return None
    names = sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())
    for n in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(n + "/_SUCCESS")):
            return n
    return None


def write_quarantine(df: DataFrame, rules: dict, path: str, examples_per_rule: int | None = None,
                     order: str = "_seq") -> str:
    """Rows failing any named rule, one output row per (row, failed rule), partitioned by rule.

    With ``examples_per_rule`` only the first rows in ``order`` of each rule are
    written, as examples to inspect. That ``row_number() <= n`` filter is planned
    as a window group limit: every map task keeps its own first n per rule
    before the shuffle, so a rule that matches a third of the rows still sends
    at most n rows per task.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    tagged = df.withColumn("failed_rule", F.explode(F.array_compact(names)))
    if examples_per_rule is not None:
        first = Window.partitionBy("failed_rule").orderBy(order)
        tagged = tagged.withColumn("_example", F.row_number().over(first)) \
            .where(F.col("_example") <= examples_per_rule).drop("_example")
    return write_parquet(tagged, path, ["failed_rule"])


def write_csv(df: DataFrame, path: str) -> str:
    """Headered CSV with double-quote escaping; null is an empty field, and white space in text stays. The folder must not exist."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').option("nullValue", "") \
        .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path
