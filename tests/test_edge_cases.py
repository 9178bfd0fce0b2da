"""Small hand-built tables for the edge cases of cleaning, trimming and statistics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gradewise.functions.stats import pearson, population_std, safe_std
from gradewise.operators import charts, cleaning, profiling
from gradewise.plans.preparation import Preparation


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_nan_is_dropped_but_not_counted_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "a double")
    report = profiling.missing_report(df).collect()
    assert [(r["column"], r["dtype"], r["n_missing"]) for r in report] == [("a", "double", 1)]
    assert cleaning.drop_missing(df).count() == 1


def test_duplicates_and_missing_counted_before_cleaning(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, 2)], "a int, b int")
    dup = profiling.duplicate_report(df).first()
    assert (dup["n_rows"], dup["n_distinct"], dup["n_duplicates"]) == (4, 2, 2)
    missing = {r["column"]: r["n_missing"] for r in profiling.missing_report(df).collect()}
    assert missing == {"a": 0, "b": 3}
    assert rows(cleaning.clean(df), "a", "b") == [(2, 2)]
    assert cleaning.clean(cleaning.clean(df)).count() == 1


def test_orientation_flips_once(spark):
    df = spark.createDataFrame([(40, 3), (60, 2), (80, 1), (100, 0)], "score int, grade int")
    o = cleaning.decide_orientation(df, "grade", "score")
    assert o.flipped and o.corr_before == pytest.approx(-1.0)
    out = cleaning.orient(df, "grade", o.flipped)
    assert out.columns == ["score", "grade", "grade_Goc"]
    assert sorted(rows(out, "score", "grade")) == [(40, 0), (60, 1), (80, 2), (100, 3)]
    again = cleaning.decide_orientation(out, "grade", "score")
    assert not again.flipped and again.corr_before == pytest.approx(1.0)
    twice = cleaning.reverse_code(cleaning.reverse_code(df, "grade"), "grade", suffix="_x")
    assert sorted(rows(twice, "grade")) == sorted(rows(df, "grade"))


def test_undefined_correlation_never_flips(spark):
    df = spark.createDataFrame([(1, 2), (2, 2)], "score int, grade int")
    o = cleaning.decide_orientation(df, "grade", "score")
    assert o.corr_before is None and not o.flipped


SEQ = [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 3), (7, 7), (8, 7), (100, 7)]


def test_trimming_is_sequential(spark):
    df = spark.createDataFrame(SEQ, "a int, b int")
    out, steps = cleaning.remove_outliers(df, ["a", "b"])
    assert [(s.lower, s.upper) for s in steps] == [(-3.0, 13.0), (-2.0, 6.0)]
    assert out.count() == 6
    out_ba, _ = cleaning.remove_outliers(df, ["b", "a"])
    assert out_ba.count() == 8


def test_zero_iqr_removes_minority_unless_skipped(spark):
    df = spark.createDataFrame([(1,)] * 9 + [(0,)], "flag int")
    out, steps = cleaning.remove_outliers(df, ["flag"])
    assert (steps[0].lower, steps[0].upper) == (1.0, 1.0) and out.count() == 9
    kept, _ = cleaning.remove_outliers(df, ["flag"], skip_zero_iqr=True)
    assert kept.count() == 10


def test_quartile_definitions_and_two_stds(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "a int")
    exact = profiling.quantile_table(df, ["a"], [0.25, 0.5, 0.75], relative_error=0)
    assert [r["value"] for r in exact.orderBy("prob").collect()] == [1.0, 2.0, 3.0]
    box = charts.box_stats(df.withColumn("g", F.lit(0)), "g", ["a"])
    r = box.first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)
    s = df.agg(safe_std("a").alias("s"), population_std("a").alias("p")).first()
    assert s["s"] == pytest.approx(1.290994, abs=1e-6)
    assert s["p"] == pytest.approx(1.118034, abs=1e-6)


def test_constant_column_scales_to_zero_and_correlates_zero(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 3)], "a int, b int, y int")
    z, scaler = cleaning.zscore(df, ["a", "b"])
    assert {r["a_z"] for r in z.collect()} == {0.0}
    assert df.agg(pearson("a", "b")).first()[0] is None
    corrs = {r["feature"]: r["corr"] for r in
             profiling.target_correlations(df, "y", ["a", "b"]).collect()}
    assert corrs["a"] == 0.0 and corrs["b"] == pytest.approx(1.0)


def test_correlation_uses_complete_pairs(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (None, 9)], "a int, b int")
    r = profiling.correlation(df, "a", "b").first()
    assert r["n_pairs"] == 3 and r["corr"] == pytest.approx(1.0)


def test_class_imbalance_threshold_is_strict(spark):
    three = spark.createDataFrame([(0, 3), (1, 1)], "label int, count bigint")
    four = spark.createDataFrame([(0, 4), (1, 1)], "label int, count bigint")
    assert not profiling.class_imbalance(three).first()["imbalanced"]
    assert profiling.class_imbalance(four).first()["imbalanced"]
    empty = spark.createDataFrame([], "label int, count bigint")
    r = profiling.class_imbalance(empty).first()
    assert r["ratio"] is None and r["imbalanced"] is False


def test_chart_formulas_on_five_values(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (7,)], "x int")
    hist = charts.histogram(df, ["x"]).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [3, 1, 0, 0, 1]
    dens = {r["point"]: r for r in charts.kde(df, ["x"], points=7).collect()}
    assert dens[1]["density"] == pytest.approx(0.149488, abs=1e-6)
    assert dens[4]["density"] == pytest.approx(0.106242, abs=1e-6)
    assert dens[7]["density"] == pytest.approx(0.051219, abs=1e-6)
    df = df.withColumn("g", F.lit(0))
    stats = charts.box_stats(df, "g", ["x"])
    s = stats.first()
    assert (s["q1"], s["median"], s["q3"], s["whisker_low"], s["whisker_high"], s["n_fliers"]) \
        == (2.0, 2.0, 3.0, 1.0, 3.0, 1)
    assert rows(charts.box_fliers(df, "g", ["x"], stats), "value", "count") == [(7.0, 1)]


def test_empty_and_single_row_tables(spark):
    empty = spark.createDataFrame([], "a int, b double")
    out, steps = cleaning.remove_outliers(empty, ["a", "b"])
    assert out.count() == 0 and steps[0].q1 is None
    d = profiling.describe(empty).collect()
    assert all(r["mean"] is None and r["std"] is None for r in d)
    one = spark.createDataFrame([(5, 2.5)], "a int, b double")
    z, scaler = cleaning.zscore(one, ["a", "b"])
    assert [s.std for s in scaler] == [1.0, 1.0]
    r = z.first()
    assert (r["a_z"], r["b_z"]) == (0.0, 0.0)
    d1 = profiling.describe(one).collect()
    assert all(x["var"] is None and x["std"] is None for x in d1)


def test_preparation_on_tiny_table(spark):
    df = spark.createDataFrame(
        [(i, i % 2, 40 + 10 * i, 3 - i % 4, "note") for i in range(8)] + [(0, 0, 40, 3, "note")],
        "id bigint, flag int, score int, grade int, note string")
    prep = Preparation(df, key=["id"], never_null=["id", "note"], label="grade",
                       anchor="score")
    assert prep.trim_columns == ["flag", "score"]
    assert prep.orientation.n == 8
    t = prep.trimmed()
    assert t.columns == ["id", "flag", "score", "grade", "note", "grade_Goc"]
    counts = dict(prep.stage_counts())
    assert counts["raw"] == 9 and counts["distinct"] == 8 and counts["trimmed"] == t.count()
    assert not math.isnan(sum(s.std for s in prep.scaler))


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("relative_error", [0.0, 0.01])
def test_fixed_point_fences_equal_stepwise(spark, seed, relative_error):
    import numpy as np
    rng = np.random.default_rng(seed)
    n = 400
    cols = {
        "a": rng.integers(0, 50, n) + (rng.random(n) < 0.05) * 200,
        "b": np.round(rng.normal(70, 12, n), 1),
        "c": (rng.random(n) < 0.9).astype(int),
        "d": rng.poisson(3, n) * (1 + (rng.random(n) < 0.03) * 20),
    }
    data = [tuple(float(cols[k][i]) if k == "b" else int(cols[k][i]) for k in "abcd")
            for i in range(n)]
    df = spark.createDataFrame(data, "a int, b double, c int, d int").checkpoint()
    fixed = cleaning.fit_sequential_fences(df, list("abcd"), relative_error=relative_error)
    stepwise = cleaning.fit_stepwise(df, list("abcd"), relative_error=relative_error)
    assert [(s.q1, s.q3, s.n_before) for s in fixed] == \
        [(s.q1, s.q3, s.n_before) for s in stepwise]


def test_constant_column_split_over_partitions_counts_as_constant(spark):
    # A variance merged across partitions can be 1e-17 instead of 0; constancy is exact.
    rows = [(g, 1, 0.1 * (i % 7), (i * 37) % 4) for g in range(3) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, flag int, x double, y int").repartition(29)
    corrs = profiling.target_correlations(df, "y", ["flag", "x"], by=["g"]).collect()
    assert {r["corr"] for r in corrs if r["feature"] == "flag"} == {0.0}
    z, scaler = cleaning.zscore(df, ["flag"])
    assert scaler[0].std == 1.0 and {r["flag_z"] for r in z.collect()} == {0.0}
    assert df.agg(pearson("flag", "y")).first()[0] is None


def test_command_line_resolves_jobs():
    from gradewise.__main__ import resolve
    from gradewise.plans import student_jobs
    from gradewise.streaming import request_stream
    assert resolve("student_jobs.dedupe_records") is student_jobs.dedupe_records
    assert resolve("request_stream.score_grade_requests_stream") is \
        request_stream.score_grade_requests_stream
    with pytest.raises(SystemExit):
        resolve("student_jobs.no_such_job")


def test_preparation_without_key_or_promises(spark):
    rows = [(1.0, 10, 3, "x"), (1.0, 10, 3, "x"), (2.0, 20, 2, "y"), (3.0, 30, 1, None),
            (4.0, 40, 0, "z"), (float("nan"), 50, 0, "w"), (5.0, 50, 0, "v")]
    df = spark.createDataFrame(rows, "a double, score int, grade int, note string")
    prep = Preparation(df, key=(), never_null=(), label="grade", anchor="score",
                       group_columns=())
    counts = dict(prep.stage_counts())
    assert counts["raw"] == 7 and counts["distinct"] == 6 and counts["complete"] == 4
    assert prep.flipped
    t = prep.trimmed()
    assert t.columns == ["a", "score", "grade", "note", "grade_Goc"]
    assert t.count() == prep.n_trimmed
    assert sorted(r["grade"] for r in t.collect()) == sorted(
        3 - r["grade_Goc"] for r in t.collect())
