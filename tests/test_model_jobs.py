"""Training and chart workflows without a SQL statement of their result:
checked against MLlib, direct computation and their own parts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from gradewise.operators import regression as reg
from gradewise.plans import explore, model_jobs, student_jobs
from tests.helpers import bag


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def z_rows(spark, folder):
    return student_jobs.prepare(spark, folder).zscored_measures()


def test_run_one_fit_matches_mllib(spark, folder, z_rows):
    fit = {r["feature"]: r for r in model_jobs.fit_grade_ridge(spark, folder).collect()}
    train = z_rows.where(reg.is_train(42, "RecordId"))
    assembled = VectorAssembler(inputCols=list(model_jobs.FEATURES),
                                outputCol="features").transform(train)
    mllib = LinearRegression(featuresCol="features", labelCol="FinalGrade", regParam=0.01,
                             elasticNetParam=0.0).fit(assembled)
    for i, f in enumerate(model_jobs.FEATURES):
        assert fit[f]["coefficient"] == pytest.approx(mllib.coefficients[i], abs=1e-8)
        assert fit[f]["intercept"] == pytest.approx(mllib.intercept, abs=1e-8)
        assert fit[f]["position"] == i + 1


def test_holdout_predictions_follow_the_fit(spark, folder, z_rows):
    fit = {r["feature"]: r for r in model_jobs.fit_grade_ridge(spark, folder).collect()}
    pred = model_jobs.predict_holdout(spark, folder)
    test = z_rows.where(~reg.is_train(42, "RecordId"))
    assert pred.count() == test.count()
    joined = pred.join(test, ["RecordId", "SubmittedAt"]).collect()
    for r in joined[:50]:
        expected = next(iter(fit.values()))["intercept"] + sum(
            fit[f]["coefficient"] * r[f] for f in model_jobs.FEATURES)
        assert r["prediction"] == pytest.approx(expected, abs=1e-9)
        assert r["label"] == float(r["FinalGrade"])


def test_training_report_and_model_table_agree(spark, folder, scratch):
    metrics = {r["run"]: r for r in
               model_jobs.train_grade_models(spark, folder, output=scratch).collect()}
    models = {r["run"]: r for r in
              model_jobs.write_grade_model_table(spark, folder, f"{scratch}/t").collect()}
    assert sorted(metrics) == list(range(1, 11)) == sorted(models)
    z = student_jobs.prepare(spark, folder).zscored_measures()
    for run in (1, 7):
        m = models[run]
        assert m["seed"] == 42 * run and m["features"] == list(model_jobs.FEATURES)
        test = z.where(~reg.is_train(42 * run, "RecordId"))
        fit = reg.RidgeFit(list(m["coefficients"]), m["intercept"])
        direct = reg.regression_metrics(reg.predict(test, list(model_jobs.FEATURES), fit),
                                        "FinalGrade").first()
        assert metrics[run]["n_test"] == direct["n"]
        assert metrics[run]["rmse"] == pytest.approx(direct["rmse"], abs=1e-9)
        assert metrics[run]["r2"] == pytest.approx(direct["r2"], abs=1e-9)
    scaler = {r["column"]: r for r in student_jobs.fit_feature_scaler(spark, folder).collect()}
    assert models[1]["means"] == [scaler[c]["mean"] for c in model_jobs.MODEL_INPUTS]
    assert models[1]["stds"] == [scaler[c]["std"] for c in model_jobs.MODEL_INPUTS]
    summary = model_jobs.holdout_metric_summary(spark, folder).first()
    rmse = np.array([metrics[r]["rmse"] for r in range(1, 11)])
    assert summary["runs"] == 10
    assert summary["rmse_mean"] == pytest.approx(rmse.mean()) and \
        summary["rmse_std"] == pytest.approx(rmse.std())
    coef = spark.read.options(header=True, inferSchema=True).csv(f"{scratch}/coefficients")
    assert coef.count() == 7


def test_holdout_sides_are_disjoint_and_complete(spark, folder, z_rows):
    sides = model_jobs.holdout_split(spark, folder)
    n = z_rows.count()
    per_run = sides.groupBy("run").agg(F.count(F.lit(1)).alias("n"),
                                       F.countDistinct("RecordId", "SubmittedAt").alias("d"))
    assert all(r["n"] == n == r["d"] for r in per_run.collect())


def test_chart_table_contains_each_chart(spark, folder):
    charts = explore.explore_grade_charts(spark, folder)
    figures = {r["figure"] for r in charts.select("figure").distinct().collect()}
    assert figures == set(range(1, 11))
    hist = charts.where("chart = 'histogram'").select(
        "series", F.col("item").cast("int"), "x", "y", F.col("value").cast("bigint"))
    assert bag(hist.collect()) == bag(explore.feature_histograms(spark, folder).collect())
    heat = charts.where("chart = 'heatmap'").count()
    assert heat == 49


def test_numeric_columns_list(spark, folder):
    rows = student_jobs.numeric_columns(spark, folder).orderBy("position").collect()
    assert [r["column"] for r in rows] == [
        "StudyHours", "Attendance", "ExamScore", "AssignmentCompletion", "Discussions",
        "Motivation", "StressLevel", "OnlineCourses", "Internet", "Age", "FinalGrade"]
    assert [r["trimmed"] for r in rows] == [True] * 10 + [False]
    assert rows[1]["type"] == "double" and rows[0]["type"] == "int"
