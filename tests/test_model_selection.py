"""Saved preparations, back-tests, penalties, classifiers and fits of awkward numbers."""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from gradewise.operators import classification, profiling
from gradewise.operators import regression as reg
from gradewise.plans import model_jobs, model_selection, prepared
from gradewise.plans.student_jobs import prepare, trim_outliers_exact
from gradewise.plans.refresh import refresh_models_and_scores
from tests.helpers import bag


@pytest.fixture(scope="module")
def students(spark, data_root, tmp_path_factory):
    """A folder with student rows of its own, to be changed by tests."""
    folder = str(tmp_path_factory.mktemp("students"))
    spark.read.parquet(f"{data_root}/sf0.001/student_performance.parquet").write.parquet(f"{folder}/student_performance.parquet")
    return folder


def test_saved_preparation_is_reused_until_a_source_file_changes(spark, students, scratch, monkeypatch):
    made = []
    monkeypatch.setattr(prepared, "prepare", lambda *a: made.append(1) or prepare(*a))
    first = model_selection.backtest_grade_models(spark, students, f"{scratch}/models", scratch).collect()
    again = model_selection.backtest_grade_models(spark, students, f"{scratch}/models", scratch).collect()
    assert len(made) == 1 and sorted(first) == sorted(again)
    plan = prepared.prepared(spark, students, scratch).zscored._jdf.queryExecution().toString()
    assert "student_performance" not in plan
    time.sleep(1)
    half = spark.read.parquet(f"{students}/student_performance.parquet").where("RecordId % 2 = 0")
    half.write.mode("append").parquet(f"{students}/student_performance.parquet")  # copies: nothing new to learn from
    assert sorted(model_selection.backtest_grade_models(spark, students, f"{scratch}/models", scratch).collect()) == sorted(first)
    assert len(made) == 2


def test_backtest_equals_fits_on_earlier_terms(spark, students):
    z = prepare(spark, students).zscored_measures().toPandas()
    features = list(model_jobs.FEATURES)
    got = {r["Term"]: r for r in model_selection.backtest_grade_models(spark, students).collect()}
    terms = sorted(z["Term"].unique())
    assert sorted(got) == terms[1:]
    for term in terms[1:]:
        train, test = z[z["Term"] < term], z[z["Term"] == term]
        x, y = train[features] - train[features].mean(), train["FinalGrade"] - train["FinalGrade"].mean()
        penalty = 0.01 / y.std(ddof=0) * np.diag(x.var(ddof=0))
        beta = np.linalg.solve(x.T @ x / len(x) + penalty, x.T @ y / len(x))
        error = test["FinalGrade"] - train["FinalGrade"].mean() - (test[features] - train[features].mean()) @ beta
        assert (got[term]["n_train"], got[term]["n_test"]) == (len(train), len(test))
        assert got[term]["rmse"] == pytest.approx(math.sqrt((error ** 2).mean()), rel=1e-9)
        assert got[term]["r2"] == pytest.approx(1 - (error ** 2).mean() / test["FinalGrade"].var(ddof=0), rel=1e-9)


@pytest.fixture(scope="module")
def numbers(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 3)) * [1, 5, 0.1] + [0, 100, 3]
    y = 1e8 + x @ [2, -0.5, 8] + rng.normal(size=600)
    return spark.createDataFrame(pd.DataFrame({"k": np.arange(600), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "d": 7.0, "y": y})).repartition(5)


def test_elastic_net_equals_a_fit_of_the_rows(numbers):
    features = ["a", "b", "c", "d"]
    table = VectorAssembler(inputCols=features, outputCol="x").transform(numbers.withColumn("y", F.col("y") - 1e8))
    for strength, mix in ((0.1, 0.5), (0.5, 1.0)):
        want = LinearRegression(featuresCol="x", labelCol="y", regParam=strength, elasticNetParam=mix, solver="normal", tol=1e-10,
                                maxIter=1000).fit(table)
        got = reg.fit_ridge(numbers.withColumn("y", F.col("y") - 1e8), "y", features, strength, mix)
        assert got.coefficients == pytest.approx(want.coefficients.toArray().tolist(), abs=1e-6)
        assert got.intercept == pytest.approx(want.intercept, abs=1e-5)


def test_errors_of_labels_far_from_zero(numbers):
    """Sums of squares of such labels would leave no digit for the errors."""
    features = ["a", "b", "c", "d"]
    run = reg.repeated_holdout(numbers, "k", "y", features, runs=1)[0]
    train, test = reg.train_test_split(numbers, 0.8, run.seed, "k")
    test = test.toPandas()
    error = (test["y"] - 1e8) - (test[features] @ run.fit.coefficients + (run.fit.intercept - 1e8))
    assert run.n_train == train.count() and run.n_test == len(test)
    assert run.test.rmse == pytest.approx(math.sqrt((error ** 2).mean()), rel=1e-6)
    assert 0.5 < run.test.rmse < 2


def test_tuning_keeps_the_smallest_error(spark, students, scratch):
    rows = model_selection.tune_grade_models(spark, students, scratch).collect()
    assert len(rows) == 9 and [r["best"] for r in rows].count(True) == 1
    best = next(r for r in rows if r["best"])
    assert best["mean_rmse"] == min(r["mean_rmse"] for r in rows)
    plain = model_jobs.train_grade_models(spark, students).agg(F.avg("rmse"), F.avg("r2")).first()
    ridge = next(r for r in rows if (r["reg"], r["mix"]) == (0.01, 0.0))
    assert (ridge["mean_rmse"], ridge["mean_r2"]) == pytest.approx(tuple(plain))
    assert spark.read.parquet(scratch).count() == 10


def test_ablation_equals_fits_without_each_input(spark, students):
    z = prepared.prepared(spark, students).zscored
    got = {r["removed"]: r for r in model_jobs.grade_feature_ablation(spark, students).collect()}
    assert set(got) == {"none", *model_jobs.FEATURES}
    for removed in ("none", "ExamScore_z"):
        runs = reg.repeated_holdout(z, "RecordId", "FinalGrade", [f for f in model_jobs.FEATURES if f != removed])
        assert got[removed]["mean_rmse"] == pytest.approx(np.mean([r.test.rmse for r in runs]))
    assert got["ExamScore_z"]["mean_rmse"] > got["none"]["mean_rmse"]


def test_discriminants_part_classes(spark, students, scratch):
    rng = np.random.default_rng(1)
    label = rng.integers(0, 3, 900)
    points = np.array([[0, 0], [6, 0], [0, 6]])[label] + rng.normal(size=(900, 2))
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(900), "a": points[:, 0], "b": points[:, 1], "g": label}))
    models = classification.discriminants(df, "k", "g", ["a", "b"], runs=2)
    rows = classification.confusion(df, "k", "g", ["a", "b"], models).collect()
    assert sum(r["count"] for r in rows if r["g"] == r["predicted"]) > 0.98 * sum(r["count"] for r in rows)
    tests = bag(model_selection.train_grade_classifier(spark, students, scratch).groupBy("run", "FinalGrade").agg(F.sum("count")).collect())
    assert tests == bag(model_jobs.train_balanced_grade_models(spark, students).select("run", "FinalGrade", "n_test").collect())


def test_wide_correlations_equal_the_pairwise_form(spark):
    rng = np.random.default_rng(4)
    shared = rng.normal(size=(200, 1))
    data = pd.DataFrame(rng.normal(size=(200, 500)) + shared * rng.normal(size=500), columns=[f"c{i}" for i in range(500)])
    data["c3"] = 1.5
    df = spark.createDataFrame(data)
    wide = {(r["column_x"], r["column_y"]): r["corr"] for r in profiling.wide_correlation_matrix(df, data.columns).collect()}
    assert len(wide) == 500 * 500
    some = ["c0", "c3", "c7", "c499"]
    for r in profiling.correlation_matrix(df, some).collect():
        assert wide[r["column_x"], r["column_y"]] == (None if r["corr"] is None else pytest.approx(r["corr"], abs=1e-12))
    assert {r["corr"] for r in profiling.wide_correlation_matrix(df.limit(0), some).collect()} == {None}


def test_refresh_saves_the_whole_trimmed_table(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    refresh_models_and_scores(spark, folder, scratch)
    saved, expected = spark.read.parquet(f"{scratch}/clean"), trim_outliers_exact(spark, folder)
    assert saved.columns == expected.columns
    assert bag(saved.collect()) == bag(expected.collect())
