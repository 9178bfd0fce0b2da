"""Laws of the cleaning and scaling operators on generated tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gradewise.operators import cleaning, profiling
from tests.helpers import bag

ROW = st.tuples(
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from([0.5, 1.5, float("nan"), -2.0])),
    st.one_of(st.none(), st.sampled_from(["a", "A", " a", ""])),
)
TABLE = st.lists(ROW, min_size=0, max_size=30)
SCHEMA = "i int, d double, s string"
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(TABLE)
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = cleaning.clean(df)
    assert bag(cleaning.clean(once).collect()) == bag(once.collect())
    distinct = cleaning.drop_duplicates(df)
    assert bag(cleaning.drop_duplicates(distinct).collect()) == bag(distinct.collect())
    dup = profiling.duplicate_report(df).first()
    assert dup["n_rows"] == len(rows) and dup["n_distinct"] == distinct.count()
    for r in once.collect():
        assert r["i"] is not None and r["s"] is not None and not math.isnan(r["d"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 100), st.integers(-5, 5)), min_size=0, max_size=40))
def test_zscores_have_mean_zero_and_unit_std(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int")
    z, scaler = cleaning.zscore(df, ["a", "b"])
    values = z.select("a_z", "b_z").collect()
    for j, s in enumerate(scaler):
        col = [v[j] for v in values]
        raw = [r[j] for r in rows]
        if len(set(raw)) < 2:
            assert all(x == 0.0 for x in col)
            continue
        mean = sum(col) / len(col)
        sd = math.sqrt(sum((x - mean) ** 2 for x in col) / (len(col) - 1))
        assert abs(mean) < 1e-9 and abs(sd - 1.0) < 1e-9


@SETTINGS
@given(st.lists(st.integers(0, 30), min_size=1, max_size=60), st.integers(1, 4))
def test_fences_keep_rows_inside_and_are_repeatable(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "a int").repartition(parts)
    kept, steps = cleaning.remove_outliers(df, ["a"])
    s = steps[0]
    ordered = sorted(values)
    n = len(values)
    assert s.q1 == ordered[math.ceil(0.25 * n) - 1] and s.q3 == ordered[math.ceil(0.75 * n) - 1]
    inside = [v for v in values if s.lower <= v <= s.upper]
    assert sorted(r["a"] for r in kept.collect()) == sorted(inside)
