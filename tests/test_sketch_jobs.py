"""Jobs built on quantile sketches, checked by brute force against exact ranks."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from gradewise.operators.cleaning import fence_predicate
from gradewise.plans import student_jobs
from gradewise.plans.preparation import Preparation
from gradewise.plans.student_sql import TRIMMED_ROWS_SQL
from gradewise.sources.tables import read_students
from tests.helpers import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rank_gap(sorted_values, value, target):
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    assert ranks, f"{value} does not occur"
    return min(abs(r - target) for r in ranks)


def test_sketch_trimming_steps_stay_within_rank_error(spark, folder):
    prep = Preparation(read_students(spark, folder), relative_error=0.01)
    work = prep.work
    for j, step in enumerate(prep.steps):
        rows = work.where(fence_predicate(prep.steps[:j])).select(step.column).collect()
        values = sorted(float(r[0]) for r in rows)
        n = len(values)
        assert step.n_before == n
        assert rank_gap(values, step.q1, math.ceil(0.25 * n)) <= 0.01 * n
        assert rank_gap(values, step.q3, math.ceil(0.75 * n)) <= 0.01 * n
    assert prep.trimmed().count() == prep.n_trimmed


def test_feature_quartiles_within_rank_error(spark, folder):
    prep = student_jobs.prepare(spark, folder)
    got = student_jobs.feature_quartiles(spark, folder).collect()
    assert len(got) == 3 * len(prep.measures)
    columns = {r["column"] for r in got}
    data = prep.work.select(*columns).collect()
    for r in got:
        values = sorted(float(x[r["column"]]) for x in data)
        n = len(values)
        assert rank_gap(values, r["value"], math.ceil(r["prob"] * n)) <= 0.01 * n


def test_describe_matches_exact_statistics(spark, folder):
    got = {r["column"]: r for r in student_jobs.describe_features(spark, folder).collect()}
    prep = student_jobs.prepare(spark, folder)
    t = prep.trimmed_measures()
    data = t.select(*prep.numeric_after).collect()
    for c in prep.numeric_after:
        values = sorted(float(x[c]) for x in data)
        n = len(values)
        r = got[c]
        assert (r["min"], r["max"]) == (round(values[0], 2), round(values[-1], 2))
        mean = sum(values) / n
        var = sum((v - mean) ** 2 for v in values) / (n - 1)
        assert r["mean"] == pytest.approx(round(mean, 2), abs=0.0100001)
        assert r["var"] == pytest.approx(round(var, 2), abs=0.0100001)
        assert r["std"] == pytest.approx(round(math.sqrt(var), 2), abs=0.0100001)
        for p, name in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
            target = math.ceil(p * n)
            candidates = {round(v, 2) for i, v in enumerate(values)
                          if abs(i + 1 - target) <= n / 10000}
            assert r[name] in candidates


def test_sketch_trimming_is_close_to_exact(spark, folder):
    approx = student_jobs.trim_outliers(spark, folder)
    con = duck(folder)
    exact_n = con.execute(f"SELECT count(*) FROM ({TRIMMED_ROWS_SQL})").fetchall()[0][0]
    assert abs(approx.count() - exact_n) <= 0.05 * exact_n
    assert approx.columns == student_jobs.trim_outliers_exact(spark, folder).columns


def test_stage_counts_never_grow(spark, folder):
    counts = [r["n"] for r in student_jobs.stage_row_counts(spark, folder).orderBy("position")
              .collect()]
    assert counts == sorted(counts, reverse=True)


def test_grade_shares_sum_to_one(spark, folder):
    shares = student_jobs.grade_distribution_by_term(spark, folder).groupBy("Term").agg(
        F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in shares)
