"""Raw exports -> modelling table, one committed folder per stage.

Each stage writes its panel version (and the transform audit) as Parquet
under ``run_dir`` and the next stage starts from that file, so lineage never
spans stages and a lost executor only repeats work inside one stage. Running
again with the same ``run_dir`` skips every stage whose output is already
committed (Spark's ``_SUCCESS`` marker) and resumes at the first that is not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paneljet.plans.build import build_daily_panel
from paneljet.plans.filter import filter_panel
from paneljet.plans.finalize import finalize_panel
from paneljet.plans.transform import transform_audit, transform_panel
from paneljet.sources import sinks

STAGES = ("v1", "v2", "v2_mask_audit", "v3", "v3_transform_audit", "final", "final_counts")


class StagedRun:
    """Writes each named output once under ``run_dir``/<name>/attempt-*, reusing committed ones."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.computed: list[str] = []

    def done(self, name: str) -> str | None:
        return sinks.committed_attempt(self.spark, f"{self.run_dir}/{name}")

    def output(self, name: str, make) -> DataFrame:
        path = self.done(name)
        if path is None:
            path = f"{self.run_dir}/{name}/attempt-{uuid.uuid4().hex[:12]}"
            sinks.write_parquet(make(), path)
            self.computed.append(name)
        return self.spark.read.parquet(path)

    def outputs(self, names, make_all) -> list[DataFrame]:
        """Several outputs of one computation; recomputed only if any is missing."""
        if all(self.done(n) for n in names):
            return [self.spark.read.parquet(self.done(n)) for n in names]
        frames = make_all()
        return [self.output(n, (lambda f=f: f)) for n, f in zip(names, frames)]


def run_to(spark: SparkSession, tables: dict[str, DataFrame], run_dir: str, until: str = "final") -> dict:
    """Run the stages up to ``until`` and return every output produced so far, by name."""
    run = StagedRun(spark, run_dir)
    out: dict[str, DataFrame] = {}
    out["v1"] = run.output("v1", lambda: build_daily_panel(tables))
    if until == "v1":
        return out
    out["v2"], out["v2_mask_audit"] = run.outputs(
        ["v2", "v2_mask_audit"], lambda: filter_panel(out["v1"], tables.get("body_measures")))
    if until == "v2":
        return out
    out["v3"] = run.output("v3", lambda: transform_panel(out["v2"]))
    if until == "v3":
        return out
    out["v3_transform_audit"] = run.output("v3_transform_audit", lambda: transform_audit(out["v2"]))
    if until == "v3_transform_audit":
        return out
    out["final"], out["final_counts"] = run.outputs(["final", "final_counts"], lambda: finalize_panel(out["v3"]))
    out["_computed"] = run.computed
    return out
