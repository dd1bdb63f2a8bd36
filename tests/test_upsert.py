"""Merge-on-read upsert of the daily panel, on small batches built here."""

import glob
import os
import tempfile

from paneljet.streaming.upsert import PanelUpsert, log_part

K3 = "id BIGINT, study_interval INT, day_in_study INT"


def _hr(spark, rows):
    return spark.createDataFrame(rows, K3 + ", timestamp STRING, bpm DOUBLE, _seq BIGINT")


def _spine(spark, rows):
    return spark.createDataFrame(rows, K3 + ", _seq BIGINT")


def test_late_sync_merges_by_key_and_reads_only_touched_parts(spark):
    base = (spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()).replace("file:", "")
    table = tempfile.mkdtemp(prefix="upsert-", dir=base if os.path.isdir(base) else None)
    up = PanelUpsert(spark, table)
    # made-up diary days and heart-rate readings
    up.merge_batch(0, {
        "daily_survey": _spine(spark, [(1, 2022, 1, 0), (1, 2022, 20, 1), (2, 2024, 3, 2)]),
        "heart_rate": _hr(spark, [(1, 2022, 1, "08:00", 60.0, 0), (1, 2022, 20, "08:00", 70.0, 1),
                                  (2, 2024, 3, "09:00", 300.0, 2), (None, 2022, 1, "08:00", 99.0, 3),
                                  (3, 2022, 2, "08:00", 65.0, 4)]),
    })
    first = {(r["id"], r["day_in_study"]): r for r in up.current().collect()}
    assert first[(1, 1)]["hr_bpm_mean"] == 60.0 and first[(1, 20)]["hr_bpm_n"] == 1
    assert first[(2, 3)]["hr_bpm_n"] == 0 and first[(2, 3)]["hr_bpm_mean"] is None

    # late sync for day 1: a repeat of 08:00 (the first arrival stays) and a new reading
    up.merge_batch(1, {"heart_rate": _hr(spark, [(1, 2022, 1, "08:00", 90.0, 10), (1, 2022, 1, "08:05", 80.0, 11)])})
    now = {(r["id"], r["day_in_study"]): r for r in up.current().collect()}
    assert len(now) == 3
    assert now[(1, 1)]["hr_bpm_mean"] == 70.0 and now[(1, 1)]["hr_bpm_n"] == 2
    assert now[(1, 20)]["hr_bpm_mean"] == 70.0

    # the log scan prunes to the touched week and participants: a partition filter, not a scan of every batch's rows
    part = _spine(spark, [(1, 2022, 1, 0)]).select(log_part(up.buckets)).first()[0]
    log = up._log("heart_rate", 1, [part])
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert part.startswith("2022w0b") and "PartitionFilters: [isnotnull(log_part" in plan and part in plan
    assert log.count() == 3  # another participant's reading of that week stays unread

    # running a committed batch again changes nothing
    up.merge_batch(1, {"heart_rate": _hr(spark, [(1, 2022, 1, "08:10", 200.0, 12)])})
    again = {(r["id"], r["day_in_study"]): r for r in up.current().collect()}
    assert again[(1, 1)]["hr_bpm_mean"] == 70.0


def test_the_log_has_one_small_file_per_part(spark):
    table = tempfile.mkdtemp(prefix="upsert-")
    # made-up readings of one person-day, spread over many tasks
    readings = _hr(spark, [(1, 2022, 1, f"08:{i:02}", 60.0, i) for i in range(60)]).repartition(8)
    PanelUpsert(spark, table).merge_batch(0, {"heart_rate": readings})
    assert len(glob.glob(f"{table}/raw/heart_rate/**/*.parquet", recursive=True)) == 1
