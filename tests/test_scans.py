"""Reports that compare a table before and after cleaning read it once."""

import re

import pytest
from pyspark.sql import functions as F

from paneljet.jobs import quality
from paneljet.operators.dedup import keep_first
from paneljet.operators.quality import duplicate_profile


def scans(df) -> int:
    """File scans of the physical plan before it runs."""
    return len(re.findall(r"FileScan", df._jdf.queryExecution().sparkPlan().toString()))


@pytest.mark.parametrize("job, tables", [(quality.cleaner_effect, 1), (quality.raw_table_quality_sweep, len(quality.SWEEP_RULES))])
def test_one_scan_per_table(spark, odd, job, tables):
    assert scans(job(spark, odd)) == tables


def test_rule_counts_first_rows_only(spark):
    # made-up readings: the bad first row of 08:00 counts, the bad later one of 09:00 doesn't
    rows = [(1, 2022, 1, "08:00", -1, 0), (1, 2022, 1, "08:00", 5, 1), (1, 2022, 1, "09:00", 5, 2), (1, 2022, 1, "09:00", -1, 3),
            (1, 2022, 1, "09:00", 5, 4), (1, 2022, 2, "08:00", None, 5)]
    table = spark.createDataFrame(rows, "id INT, study_interval INT, day_in_study INT, timestamp STRING, v INT, _seq BIGINT").repartition(3)
    assert tuple(duplicate_profile(table, rule=F.col("v") < 0).first()) == (6, 1, 3, 4, 1)
    assert tuple(duplicate_profile(table.drop("timestamp"), rule=F.col("v") < 0).first()) == (6, 3, None, 4, 1)
    assert tuple(duplicate_profile(table.limit(0), rule=F.col("v") < 0).first()) == (0, 0, 0, 0, 0)
    assert sorted(r["n"] for r in keep_first(table, ["day_in_study", "timestamp"], count="n").collect()) == [1, 2, 3]
