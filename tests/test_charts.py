"""Chart data against brute-force NumPy computations on generated columns."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.operators import charts, profiling


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(11)
    n = 997
    hours = rng.integers(0, 40, size=n)
    attendance = np.round(rng.normal(80, 10, size=n), 1)
    grade = rng.integers(0, 4, size=n)
    data = [(int(h), float(a), int(g)) for h, a, g in zip(hours, attendance, grade)]
    data.append((int(hours.max()), float(attendance.min()), 0))
    return spark.createDataFrame(data, "hours int, attendance double, grade int"), data


def test_histogram_equals_numpy_auto_bins(sample):
    df, data = sample
    got = charts.histogram(df, ["hours", "attendance"]).collect()
    for i, col in enumerate(["hours", "attendance"]):
        values = np.array([float(r[i]) for r in data])
        counts, edges = np.histogram(values, bins="auto")
        mine = sorted((r for r in got if r["column"] == col), key=lambda r: r["bin"])
        assert [r["count"] for r in mine] == counts.tolist()
        assert [r["lower"] for r in mine] == pytest.approx(edges[:-1].tolist())
        assert sum(r["count"] for r in mine) == len(data)


def test_histogram_with_a_given_number_of_bins(sample):
    df, data = sample
    got = charts.histogram(df, ["hours", "attendance"], bins=7).collect()
    for i, col in enumerate(["hours", "attendance"]):
        counts, edges = np.histogram([float(r[i]) for r in data], bins=7)
        mine = sorted((r for r in got if r["column"] == col), key=lambda r: r["bin"])
        assert [r["count"] for r in mine] == counts.tolist()
        assert [r["upper"] for r in mine] == pytest.approx(edges[1:].tolist())
    constant = charts.histogram(df.selectExpr("1 AS x"), ["x"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in constant] == np.histogram([1.0] * len(data), bins=4)[0].tolist()


def test_density_equals_direct_sum(sample):
    df, data = sample
    got = {r["point"]: r for r in charts.kde(df, ["attendance"]).collect()}
    values = np.array([r[1] for r in data])
    n, s = len(values), values.std(ddof=1)
    h = s * n ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(1) / (
        n * h * math.sqrt(2 * math.pi))
    assert [got[j + 1]["density"] for j in range(200)] == pytest.approx(dens.tolist(), rel=1e-9)
    _, edges = np.histogram(values, bins="auto")
    width = edges[1] - edges[0]
    assert got[100]["scaled_count"] == pytest.approx(dens[99] * n * width, rel=1e-9)


def test_box_stats_equal_numpy(sample):
    df, data = sample
    stats = {r["grade"]: r for r in charts.box_stats(df, "grade", ["attendance"]).collect()}
    fliers = charts.box_fliers(df, "grade", ["attendance"]).collect()
    for g in range(4):
        v = np.array([r[1] for r in data if r[2] == g])
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        wl = v[v >= lo].min()
        wh = v[v <= hi].max()
        s = stats[g]
        assert (s["q1"], s["median"], s["q3"]) == pytest.approx((q1, med, q3))
        assert (s["whisker_low"], s["whisker_high"]) == (min(wl, q1), max(wh, q3))
        outside = v[(v < s["whisker_low"]) | (v > s["whisker_high"])]
        assert s["n_fliers"] == len(outside)
        assert sum(r["count"] for r in fliers if r["grade"] == g) == len(outside)


def test_scatter_counts_sum_to_rows(sample):
    df, data = sample
    out = charts.scatter_counts(df, [("hours", "grade"), ("hours", "attendance")])
    totals = {r[0]: r[1] for r in out.groupBy("y_column").agg(F.sum("count")).collect()}
    assert totals == {"grade": len(data), "attendance": len(data)}


def test_correlation_matrix_is_symmetric_with_unit_diagonal(sample):
    df, data = sample
    m = {(r["column_x"], r["column_y"]): r["corr"] for r in
         profiling.correlation_matrix(df, ["hours", "attendance", "grade"]).collect()}
    assert len(m) == 9
    for a in ["hours", "attendance", "grade"]:
        assert m[(a, a)] == pytest.approx(1.0)
        for b in ["hours", "attendance", "grade"]:
            assert m[(a, b)] == m[(b, a)]
    arr = np.array([[r[0], r[1]] for r in data], dtype=float)
    assert m[("hours", "attendance")] == pytest.approx(np.corrcoef(arr.T)[0, 1], abs=1e-12)


def test_sketch_quantiles_stay_within_rank_error(sample):
    df, data = sample
    values = sorted(r[1] for r in data)
    n = len(values)
    got = profiling.quantile_table(df, ["attendance"], [0.25, 0.5, 0.75], relative_error=0.01)
    for r in got.collect():
        target = math.ceil(r["prob"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_binned_scatter_counts_keep_all_rows(sample):
    df, data = sample
    out = charts.scatter_counts(df, [("attendance", "hours")], bins=10)
    rows = out.collect()
    assert sum(r["count"] for r in rows) == len(data)
    assert len({r["x"] for r in rows}) <= 10
