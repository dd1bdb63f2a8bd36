"""Properties on generated rows: results match a plain-Python count, do not depend on how
the rows are partitioned, and keep the row counts they promise."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paneljet.operators.assemble import join_spine
from paneljet.operators.dedup import keep_first, surplus_counts
from paneljet.operators.profile import histogram, long_values

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5, allow_nan=False).map(lambda x: round(x, 1)))
row = st.tuples(st.integers(1, 3), st.integers(1, 3), st.sampled_from(["t1", "t2", None]), values)
rows = st.lists(row, min_size=1, max_size=40)
SCHEMA = "id BIGINT, day_in_study INT, timestamp STRING, v DOUBLE, _seq BIGINT"


def _frame(spark, data):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(data)], SCHEMA)


def _norm(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@SETTINGS
@given(data=rows)
def test_keep_first_matches_python_and_ignores_partitioning(spark, data):
    want = {}
    for i, (k1, k2, ts, v) in enumerate(data):
        want.setdefault((k1, k2, ts), (_norm(v), i))
    df = _frame(spark, data)
    for frame in (df, df.repartition(3, "v"), keep_first(df, ["id", "day_in_study", "timestamp"])):
        got = {(r["id"], r["day_in_study"], r["timestamp"]): (_norm(r["v"]), r["_seq"])
               for r in keep_first(frame, ["id", "day_in_study", "timestamp"]).collect()}
        assert got == want


@SETTINGS
@given(data=rows)
def test_keep_first_is_the_same_within_days(spark, data):
    df, keys = _frame(spark, data).repartition(3), ["id", "day_in_study", "timestamp"]
    one, two = (sorted((r["_seq"], r["id"], r["day_in_study"], r["timestamp"] or "", str(_norm(r["v"]))) for r in found.collect())
                for found in (keep_first(df, keys), keep_first(df, keys, within=keys[:2])))
    assert one == two


@SETTINGS
@given(data=rows)
def test_surplus_counts_match_python(spark, data):
    grains = {"exact": ["id", "day_in_study", "timestamp", "v"], "ts": ["id", "day_in_study", "timestamp"],
              "none": None, "day": ["id", "day_in_study"]}
    got = surplus_counts(_frame(spark, data).repartition(4), grains).collect()[0]

    def key(r, n):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r[:n])

    n = len(data)
    assert got["n_rows"] == n
    assert got["exact"] == n - len({key(r, 4) for r in data})
    assert got["ts"] == n - len({key(r, 3) for r in data})
    assert got["day"] == n - len({key(r, 2) for r in data})
    assert got["none"] is None


@SETTINGS
@given(spine_days=st.sets(st.integers(1, 6), min_size=1), data=rows)
def test_spine_join_keeps_spine_rows(spark, spine_days, data):
    spine = spark.createDataFrame([(1, d) for d in sorted(spine_days)], "id BIGINT, day_in_study INT")
    daily = _frame(spark, data).where(F.col("v").isNotNull()).groupBy("id", "day_in_study").agg(F.avg("v").alias("m"))
    out = join_spine(spine, [daily], ["id", "day_in_study"])
    assert out.count() == len(spine_days)


@SETTINGS
@given(data=rows, bins=st.integers(1, 7))
def test_histogram_counts_sum_to_n(spark, data, bins):
    long = long_values(_frame(spark, data), ["v"])
    n = long.count()
    out = histogram(long, bins).collect()
    assert sum(r["count"] for r in out) == n
    assert len(out) == (bins if n else 0)
