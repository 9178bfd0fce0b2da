"""Ridge fits, keyed splits and metrics against MLlib and direct computation."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from gradewise.operators import regression as reg

FEATURES = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    n = 600
    x = rng.normal(size=(n, 3))
    x[:, 2] = 0.6 * x[:, 0] + rng.normal(scale=0.5, size=n)
    y = 1.5 + 0.9 * x[:, 0] - 0.2 * x[:, 1] + rng.normal(scale=0.3, size=n)
    data = [(int(i), float(a), float(b), float(c), float(t))
            for i, (a, b, c), t in zip(range(n), x, y)]
    return spark.createDataFrame(data, "id bigint, x1 double, x2 double, x3 double, y double")


def test_fit_matches_mllib(table):
    fit = reg.fit_ridge(table, "y", FEATURES, reg=0.01)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.01,
                             elasticNetParam=0.0).fit(assembled)
    assert fit.coefficients == pytest.approx(list(model.coefficients), abs=1e-9)
    assert fit.intercept == pytest.approx(model.intercept, abs=1e-9)


def test_constant_feature_gets_zero(table):
    fit = reg.fit_ridge(table.withColumn("x2", F.lit(4.0)), "y", FEATURES)
    assert fit.coefficients[1] == 0.0


def test_split_hash_matches_md5_and_ignores_partitioning(spark, table):
    sides = reg.holdout_sides(table, "id", runs=3, keep=["id"])
    again = reg.holdout_sides(table.repartition(5), "id", runs=3, keep=["id"])
    assert sorted(sides.collect()) == sorted(again.collect())
    for r in sides.where(F.col("id") < 20).collect():
        h = int(hashlib.md5(f"{r['run'] * 42}:{r['id']}".encode()).hexdigest()[:8], 16)
        assert r["side"] == ("train" if h < 0.8 * 2 ** 32 else "test")
    share = sides.where(F.col("side") == "train").count() / sides.count()
    assert 0.75 < share < 0.85


def test_holdout_metrics_from_moments_equal_direct_metrics(table):
    results = reg.repeated_holdout(table, "id", "y", FEATURES, runs=3)
    for r in results:
        test = table.where(~reg.is_train(r.seed, "id"))
        direct = reg.regression_metrics(reg.predict(test, FEATURES, r.fit), "y").first()
        assert r.n_test == direct["n"]
        assert r.test.rmse == pytest.approx(direct["rmse"], abs=1e-9)
        assert r.test.r2 == pytest.approx(direct["r2"], abs=1e-9)
        train = table.where(reg.is_train(r.seed, "id"))
        one = reg.fit_ridge(train, "y", FEATURES)
        assert r.fit.coefficients == pytest.approx(one.coefficients, abs=1e-12)


def test_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    fit = reg.fit_ridge(df, "y", ["x"])
    assert fit.coefficients == [0.0] and fit.intercept == pytest.approx(2.0)
    m = reg.regression_metrics(reg.predict(df, ["x"], fit), "y").first()
    assert m["r2"] is None and m["rmse"] == pytest.approx(0.0)


def test_assembled_vectors_reject_missing_inputs(spark):
    df = spark.createDataFrame([(1.0, float("nan"), 1.0)], "a double, b double, y double")
    with pytest.raises(Exception):
        reg.assemble_features(df, ["a", "b"], "y").collect()


def test_summaries_use_population_std(spark):
    models = spark.createDataFrame(
        [("v", ["a", "b"], [1.0, 2.0], 0.5), ("v", ["b", "a"], [4.0, 3.0], 1.5)],
        "version string, features array<string>, coefficients array<double>, intercept double")
    coef = {r["feature"]: r for r in reg.coefficient_summary(models, by=["version"]).collect()}
    assert coef["a"]["coefficient_mean"] == 2.0 and coef["a"]["coefficient_std"] == 1.0
    assert coef["b"]["coefficient_mean"] == 3.0 and coef["b"]["n_runs"] == 2
    inter = reg.intercept_summary(models, by=["version"]).first()
    assert (inter["intercept_mean"], inter["intercept_std"]) == (1.0, 0.5)


def test_train_test_split_with_and_without_key(table):
    tr, te = reg.train_test_split(table, 0.8, 42, key="id")
    assert tr.count() + te.count() == table.count()
    assert tr.join(te, "id").count() == 0
    rtr, rte = reg.train_test_split(table, 0.8, 42)
    assert rtr.count() + rte.count() == table.count()
