"""CSV exports: typed scans with file order, the sink, and the conversion to Parquet.

The round trips write the Parquet test tables as CSV (split over several files
and read in small splits), then check that every daily job over the CSV scan,
and over its Parquet conversion, returns what it returns over the originals.
"""

import csv
import os
import tempfile

import pyarrow.csv as pacsv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paneljet.jobs import pipeline
from paneljet.operators import daily as D
from paneljet.sources import csv as C
from paneljet.sources.schemas import SCHEMAS
from paneljet.sources.sinks import write_csv
from paneljet.sources.tables import read_table
from tests.oracle import assert_frames_close


@pytest.fixture
def scratch(spark):
    base = (spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()).replace("file:", "")
    return tempfile.mkdtemp(prefix="csv-", dir=base if os.path.isdir(base) else None)


def test_scan_odd_rows(spark, scratch):
    path = os.path.join(scratch, "heart_rate.csv")
    with open(path, "w") as f:
        # made-up readings: spaced header names, missing-value tokens, a quoted comma, a bad id
        f.write(" id ,study_interval,day_in_study,timestamp ,bpm\n"
                "1,2022,1,t1,NA\n1,2022,1,t1,70\n2,2022,1,\"t,2\",#N/A N/A\n"
                "2,2022,2,t3,\n2,2022,2,t3, 5\nx,2022,2,t4,n/a\n")
    df = C.read_csv_table(spark, scratch, "heart_rate")
    assert df.columns == ["id", "study_interval", "day_in_study", "timestamp", "bpm", "_seq"]
    got = [tuple(r)[:5] for r in df.orderBy("_seq").collect()]
    assert got == [(1, 2022, 1, "t1", None), (1, 2022, 1, "t1", 70.0), (2, 2022, 1, "t,2", None),
                   (2, 2022, 2, "t3", None), (2, 2022, 2, "t3", 5.0), (None, 2022, 2, "t4", None)]
    # the first row of a repeated key wins, even when its value is missing
    daily = {(r["id"], r["day_in_study"]): r["hr_bpm_n"] for r in D.daily_heart_rate(df).collect()}
    assert daily == {(1, 1): 0, (2, 1): 0, (2, 2): 0}


def test_missing_header_column_is_null_and_missing_file_fails(spark, scratch):
    path = os.path.join(scratch, "resting_heart_rate.csv")
    with open(path, "w") as f:
        f.write("id,study_interval,day_in_study,value\n7,2024,3,61.5\n")
    row = C.read_csv_table(spark, scratch, "resting_heart_rate").collect()[0]
    assert row["value"] == 61.5 and row["error"] is None
    with pytest.raises(Exception):
        C.read_csv_table(spark, scratch, "glucose").collect()


def _export(parquet_root, csv_root, name, parts):
    table = pq.read_table(os.path.join(parquet_root, f"{name}.parquet"))
    folder = os.path.join(csv_root, f"{name}.csv")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pacsv.write_csv(table.slice(i * step, step), os.path.join(folder, f"part-{i:02d}.csv"))


JOBS = [("heart_rate", D.daily_heart_rate), ("steps", D.daily_steps), ("hrv_details", D.daily_hrv),
        ("stress_score", D.daily_stress), ("resting_heart_rate", D.daily_resting_heart_rate)]


def test_round_trip_through_csv_and_parquet(spark, sf001, scratch):
    csv_root = os.path.join(scratch, "csv")
    for name, _ in JOBS:
        _export(sf001, csv_root, name, parts=3)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        parquet_root = os.path.join(scratch, "parquet")
        C.csv_to_parquet(spark, csv_root, parquet_root, [n for n, _ in JOBS])
        for name, job in JOBS:
            base = job(read_table(spark, sf001, name)).toPandas()
            assert len(base) > 0
            assert_frames_close(job(C.read_csv_table(spark, csv_root, name)).toPandas(), base)
            assert_frames_close(job(read_table(spark, parquet_root, name)).toPandas(), base)
        # the conversion keeps export order: the same first row per key as the original files
        orig = read_table(spark, sf001, "heart_rate").orderBy("_seq").drop("_seq")
        conv = read_table(spark, parquet_root, "heart_rate")
        w = conv.orderBy("_seq").drop("_seq").toPandas()
        o = orig.toPandas()
        assert len(w) == len(o)
        assert (w["timestamp"].fillna("") == o["timestamp"].fillna("")).all()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_sink_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 2022, 1, "a \"quoted\", text", None), (2, 2024, 5, None, 1.5)],
                               "id BIGINT, study_interval INT, day_in_study INT, status STRING, stress_score DOUBLE")
    path = write_csv(df, os.path.join(scratch, "out.csv"))
    back = C.read_csv(spark, path, "id BIGINT, study_interval INT, day_in_study INT, status STRING, "
                      "stress_score DOUBLE").drop("_seq")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert set(SCHEMAS) >= {"heart_rate", "daily_survey"}
    assert back.where(F.col("status").isNull()).count() == 1


def test_multiline_fields(spark, scratch):
    path = os.path.join(scratch, "notes.csv")
    with open(path, "w") as f:
        # made-up free-text labels, one holding a line break
        f.write('id,label\n1,"first line\nsecond line"\n2,plain\n1,again\n')
    df = C.read_csv(spark, path, "id BIGINT, label STRING", multiline=True)
    got = [(r["id"], r["label"]) for r in df.orderBy("_seq").collect()]
    assert got == [(1, "first line\nsecond line"), (2, "plain"), (1, "again")]


def test_every_export_of_a_folder(spark, tmp_path):
    # made-up cells: a quoted comma and line break, missing-value tokens and look-alikes that are values
    (tmp_path / "a.csv").write_text(' x , y\n"1,\n2",NA\nnone,\n NA,"q ""r"""\n NA,"q ""r"""\n')
    (tmp_path / "b.csv").write_text("z,w\n")
    (tmp_path / "notes.txt").write_text("not an export")
    assert C.read_csv_folder(spark, str(tmp_path))["a"].columns == ["x", "y", "_seq"]
    assert {tuple(r) for r in C.folder_contents(spark, str(tmp_path)).collect()} == {("a", 4, 2, 2), ("b", 0, 2, 0)}
    with pytest.raises(FileNotFoundError, match="available: a, b"):
        C.read_csv_folder(spark, str(tmp_path), ["a", "c"])


def test_text_survives_writing(spark, tmp_path):
    rows = [(1, " NA"), (2, "  two words  "), (3, 'a "b", c'), (4, "line\nbreak"), (5, None)]
    path = write_csv(spark.createDataFrame(rows, "i INT, t STRING").coalesce(1), str(tmp_path / "out.csv"))
    with open(next((tmp_path / "out.csv").glob("*.csv")), newline="") as f:
        assert [tuple(r) for r in csv.reader(f)] == [("i", "t"), *((str(i), t or "") for i, t in rows)], path


def test_imported_panel(spark, tmp_path):
    # made-up cells: numbers in several spellings, words that only look like numbers, and missing-value tokens
    (tmp_path / "panel.csv").write_text('id,lh_x,note\n1, 2.5 ,"a, b"\n2,-.5e1,NA\n3,Infinity,1d\n4,0,\n5,NaN,7\n')
    got = {r["variable"]: tuple(r)[1:] for r in pipeline.import_panel(spark, str(tmp_path / "panel.csv")).collect()}
    assert got == {"id": (0, 5, 0, 0, 15.0, False), "lh_x": (1, 3, 1, 1, -2.5, True), "note": (2, 1, 2, 0, 7.0, False)}
