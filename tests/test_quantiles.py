"""Exact order statistics by rank selection, and fences that always settle."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gradewise.operators import cleaning
from gradewise.operators.quantiles import exact_quantiles
from gradewise.plans import student_jobs
from gradewise.plans.refresh import refresh_models_and_scores
from gradewise.plans.request_jobs import repeated_uploads


def at_rank(values, share):
    return sorted(values)[max(math.ceil(share * len(values)), 1) - 1]


def test_quartiles_by_rank_selection(spark):
    """Continuous, clustered, constant and empty columns, whole and per group."""
    rng = np.random.default_rng(0)
    n = 60_000
    data = {"a": rng.normal(size=n), "b": np.where(rng.random(n) < 0.4, 5.0, rng.integers(0, 9, n)),
            "c": np.full(n, 2.5), "d": np.exp(rng.normal(size=n) * 6)}
    df = spark.createDataFrame(pd.DataFrame({**data, "g": np.arange(n) % 3})).repartition(6)
    df = df.withColumn("a", F.expr("if(g = 2, null, a)")).withColumn("e", F.lit(None).cast("double")).checkpoint()
    columns, shares = ["a", "b", "c", "d", "e"], [0.0, 0.25, 0.5, 0.75, 1.0]
    whole = exact_quantiles(df, columns, shares)[None]
    known = {**data, "a": data["a"][np.arange(n) % 3 != 2], "e": []}
    for c in columns[:4]:
        assert [r.guess for r in whole[c]] == [at_rank(known[c], s) for s in shares]
    assert [r.guess for r in whole["e"]] == [None] * 5
    grouped = exact_quantiles(df, ["a", "d"], shares, by="g", between=True)
    for g in range(3):
        part = data["d"][np.arange(n) % 3 == g]
        assert [r.interpolated for r in grouped[g]["d"]] == pytest.approx(np.quantile(part, shares).tolist(), rel=1e-12)
    assert grouped[2]["a"][0].known == 0


def test_sequential_fences_of_continuous_columns(spark):
    """Every step's quartiles equal those of the sorted rows that entered it."""
    df = spark.range(200_000).select(F.randn(1).alias("a"), F.exp(F.randn(2) + F.randn(1)).alias("b"),
                                     (F.rand(3) * F.randn(1)).alias("c")).checkpoint()
    steps, after = cleaning.fit_with(df, ["a", "b", "c"])
    rows = df.toPandas()
    for step in steps:
        assert step.n_before == len(rows)
        assert (step.q1, step.q3) == (at_rank(rows[step.column], 0.25), at_rank(rows[step.column], 0.75))
        rows = rows[rows[step.column].between(step.lower, step.upper)]
    assert after == len(rows) < 200_000


def test_fits_end_when_sketches_vary(spark, monkeypatch):
    """Sketched quartiles that differ in every pass still give settled fences."""
    df = spark.range(1000).selectExpr("cast(id % 100 AS double) AS a", "cast(id % 37 AS double) AS b").checkpoint()
    passes, plain = [], cleaning.fence_sketches

    def unsteady(columns, relative_error, guesses=()):
        passes.append(1)
        return [(c + len(passes) % 5).alias(f"__{name}{j}") if name in "ab" else c
                for c, (name, j) in zip(plain(columns, relative_error, guesses),
                                        [(n, j) for j in range(len(columns)) for n in "nab"] + [("after", "")])]

    monkeypatch.setattr(cleaning, "fence_sketches", unsteady)
    steps, _ = cleaning.fit_with(df, ["a", "b"], relative_error=0.01)
    assert len(passes) <= 3 and [s.column for s in steps] == ["a", "b"]


def test_corrected_results_count_once(spark, tmp_path):
    columns = ("RecordId long, StudentId long, SchoolId long, Term string, ExamScore int, FinalGrade int, "
               "SubmittedAt timestamp, TeacherNote string")
    import datetime
    at = [datetime.datetime(2025, 1, 1 + i) for i in range(9)]
    rows = [(1, 7, 1, "2024-S1", 50, 2, at[0], ""), (1, 7, 1, "2024-S1", 50, 1, at[3], ""), (1, 7, 1, "2024-S1", 50, 1, at[3], ""),
            (2, 7, 1, "2024-S2", 50, 3, at[1], ""), (3, 8, 1, "2024-S2", 50, 2, at[2], "")]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/student_performance.parquet")
    got = {tuple(r) for r in student_jobs.student_progress(spark, str(tmp_path)).collect()}
    assert got == {(7, 2, "2024-S1", "2024-S2", 2.0, 2.0), (8, 1, "2024-S2", "2024-S2", 2.0, None)}
    assert {(r["RecordId"], r["FinalGrade"]) for r in student_jobs.current_records(spark, str(tmp_path)).collect()} == {
        (1, 1), (2, 3), (3, 2)}


def test_repeated_uploads(spark, tmp_path):
    import datetime
    def upload(number, school, day, *lines):
        return [(number, i + 1, school, datetime.datetime(2025, 1, day), line) for i, line in enumerate(lines)]
    rows = upload(1, 5, 3, "h", "a") + upload(2, 5, 1, "h", "a") + upload(3, 5, 1, "h", "a") + upload(4, 6, 1, "h", "a") \
        + upload(5, 5, 2, "a", "h") + upload(6, 5, 2, "h", "a", "")
    spark.createDataFrame(rows, "UploadId long, LineNo int, SchoolId long, UploadedAt timestamp, Line string") \
        .write.parquet(f"{tmp_path}/raw_uploads.parquet")
    got = {(r["UploadId"], r["original_id"], r["n_lines"]) for r in repeated_uploads(spark, str(tmp_path)).collect()}
    assert got == {(1, 2, 2), (3, 2, 2)}


def test_refresh_scores_with_the_new_model(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    scores = refresh_models_and_scores(spark, folder, scratch)
    registry = spark.read.parquet(f"{scratch}/registry")
    new = registry.where("ModelVersion = 'refreshed' AND Run = 1").first()
    stored = spark.read.parquet(f"{folder}/grade_models.parquet")
    assert registry.count() == stored.count() + 10
    requests = {r["RequestId"]: r for r in spark.read.parquet(f"{folder}/scoring_requests.parquet").collect()}
    checked = 0
    for row in scores.collect():
        if row["is_valid"]:
            values = [float(requests[row["RequestId"]][f.removesuffix("_z")].strip()) for f in new["Features"]]
            raw = new["Intercept"] + sum(b * (v - m) / s for b, v, m, s in zip(new["Coefficients"], values, new["Means"], new["Stds"]))
            assert row["score"] == pytest.approx(min(max(raw, 0), 3), abs=0.00501)
            checked += 1
    assert checked > 50
