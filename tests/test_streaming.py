"""Daily heart rate kept current from a file stream, on small files written here."""

import os
import tempfile
import time

from paneljet.operators import daily as D
from paneljet.streaming.daily_stream import _new_readings, stream_daily_heart_rate
from tests.oracle import assert_frames_close

SCHEMA = "id BIGINT, study_interval INT, day_in_study INT, timestamp STRING, bpm DOUBLE"


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(1.1)  # file modification time orders arrivals


def test_late_sync_counts_once_and_first_arrival_wins(spark):
    base = (spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()).replace("file:", "")
    run = tempfile.mkdtemp(prefix="stream-", dir=base if os.path.isdir(base) else None)
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    # made-up readings: day 1 twice at 08:00 (the first arrival stays), an out-of-range value, a null key
    batches = [
        [(1, 2022, 1, "08:00", 60.0), (1, 2022, 1, "08:01", 300.0), (None, 2022, 1, "08:00", 80.0)],
        [(1, 2022, 2, "08:00", 70.0)],
        [(1, 2022, 1, "08:00", 90.0), (1, 2022, 1, "08:02", 80.0)],  # late sync for day 1
    ]
    _drop(spark, source, "a-0", batches[0])
    _drop(spark, source, "a-1", batches[1])
    first = {r["day_in_study"]: r for r in stream_daily_heart_rate(spark, source, state).collect()}
    assert first[1]["hr_bpm_mean"] == 60.0 and first[1]["hr_bpm_n"] == 1 and first[2]["hr_bpm_n"] == 1

    _drop(spark, source, "a-2", batches[2])
    now = stream_daily_heart_rate(spark, source, state)
    got = {r["day_in_study"]: r for r in now.collect()}
    assert got[1]["hr_bpm_mean"] == 70.0 and got[1]["hr_bpm_n"] == 2

    # same answer as the batch job over all rows in arrival order
    rows = [(*r, i) for i, r in enumerate(x for b in batches for x in b)]
    batch = D.daily_heart_rate(spark.createDataFrame(rows, SCHEMA + ", _seq BIGINT"))
    assert_frames_close(now.toPandas(), batch.toPandas())

    # a run with nothing new changes nothing
    again = stream_daily_heart_rate(spark, source, state)
    assert_frames_close(again.toPandas(), batch.toPandas())


def test_files_older_than_earlier_arrivals_count(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    # made-up readings; the files of the later arrivals are an hour and ten days older than the first
    for name, age, rows in (("c", 0, [(1, 2022, 1, "08:00", 60.0)]), ("b", 3600, [(2, 2022, 1, "08:00", 70.0), (1, 2022, 1, "08:00", 99.0)]),
                            ("a", 864000, [(3, 2022, 1, "08:00", 80.0)])):
        folder = os.path.join(source, name)
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)
        for file in os.listdir(folder):
            os.utime(os.path.join(folder, file), (time.time() - age,) * 2)
        now = stream_daily_heart_rate(spark, source, state)
    assert {r["id"]: (r["hr_bpm_mean"], r["hr_bpm_n"]) for r in now.collect()} == {1: (60.0, 1), 2: (70.0, 1), 3: (80.0, 1)}


def test_readings_seen_are_kept_by_week(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    # made-up readings; the second arrival repeats one and adds one
    for name, minutes in (("a", (0, 1)), ("b", (1, 2))):
        spark.createDataFrame([(1, 2022, 1, f"08:0{m}", 60.0 + m) for m in minutes], SCHEMA).coalesce(1).write.parquet(os.path.join(source, name))
        now = stream_daily_heart_rate(spark, source, state)
    assert [(r["hr_bpm_mean"], r["hr_bpm_n"]) for r in now.collect()] == [(61.0, 3)]
    seen = spark.read.parquet(os.path.join(state, "readings"))
    assert sorted((r["batch"], r["log_part"], r["timestamp"]) for r in seen.collect()) == [
        (0, "2022w0b0", "08:00"), (0, "2022w0b0", "08:01"), (1, "2022w0b0", "08:02")]


def test_seen_readings_are_dropped_without_a_join(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(run, "source"), os.path.join(run, "state")
    # made-up readings; the first is in the log already
    spark.createDataFrame([(1, 2022, 1, "08:00", 60.0)], SCHEMA).coalesce(1).write.parquet(os.path.join(source, "a"))
    stream_daily_heart_rate(spark, source, state)
    batch = spark.createDataFrame([(1, 2022, 1, "08:00", 99.0, "b", 0), (1, 2022, 1, "08:01", 61.0, "b", 1)],
                                  "id BIGINT, study_interval INT, day_in_study INT, timestamp STRING, value DOUBLE, path STRING, row BIGINT")
    new = _new_readings(batch, os.path.join(state, "readings"))
    assert [(r["timestamp"], r["value"], r["log_part"]) for r in new.collect()] == [("08:01", 61.0, "2022w0b0")]
    assert "LeftAnti" not in new._jdf.queryExecution().optimizedPlan().toString()
