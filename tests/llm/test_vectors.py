"""Nearest neighbours and near-duplicate vectors, against comparing everything."""

from __future__ import annotations

import numpy as np
import pytest

from gradewise.llm import neighbours, vector_dedup
from gradewise.llm.neighbours import CentroidGraph, balanced_centroids
from tests.llm.test_near_duplicates import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, score int"
ODD = [(90_001, None, 1, 0), (90_002, [0.0] * 16, 1, 0), (90_003, [float("nan")] + [1.0] * 15, 1, 0),
       (90_004, [None] + [1.0] * 15, 1, 0), (90_005, [1.0, 2.0], 1, 0), (90_006, [float("inf")] + [1.0] * 15, 1, 0)]


def table(spark, rows, labels, odd=ODD):
    data = [(i, [float(x) for x in row], label, 0) for i, (row, label) in enumerate(zip(rows, labels))]
    return spark.createDataFrame(data + odd, SCHEMA)


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((4000, 16)).astype(np.float32)
    rows[2000:3000] = rows[0] + 0.01 * rng.standard_normal((1000, 16)).astype(np.float32)  # one crowded place
    rows[50] = rows[60]
    df = table(spark, rows, [1] * len(rows))
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got}
    exact, hits = rows.astype(np.float64), 0
    for q in range(0, len(rows), 20):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        true = np.lexsort((np.arange(len(rows)), distance))[:10]
        mine = [found[q, rank][0] for rank in range(1, 11)]
        assert [found[q, rank][1] for rank in range(1, 11)] == pytest.approx(sorted(distance[mine]), abs=1e-12)
        hits += len(set(true) & set(mine))
    assert hits / (10 * len(rows) / 20) >= 0.9


def test_few_neighbours_and_ties(spark):
    df = table(spark, np.eye(16)[:4] * 2, [1] * 4)
    got = neighbours.nearest_neighbours(df, df).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(q, v) for q in range(4) for v in range(4) if v != q]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_centroid_graph_walk():
    rng = np.random.default_rng(0)
    sample = rng.standard_normal((20_000, 8))
    centroids = balanced_centroids(sample, 2048, rng)
    graph = CentroidGraph.build(centroids, rng)
    points = rng.standard_normal((200, 8))
    at, distance = graph.search(points)
    true = np.sqrt(((points[:, None] - centroids) ** 2).sum(axis=2))
    assert np.allclose(distance[:, 0], np.take_along_axis(true, at[:, :1], 1)[:, 0])
    assert (np.abs(distance[:, 0] - true.min(axis=1)) < 1e-9).mean() > 0.95


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((1500, 16))
    rows[100:400] = rows[0] + 0.05 * rng.standard_normal((300, 16))  # more than a list can hold
    rows[500:520] = rows[600:620] * 3
    rows[700:720] = rows[800:820] + 0.03 * rng.standard_normal((20, 16))
    rows[900:960] = rows[899]
    labels = [int(x) for x in rng.integers(0, 2, len(rows))]
    labels[:400], labels[895:960], labels[700:720] = [0] * 400, [None] * 4 + [1] * 61, labels[800:820]
    rows = rows.astype(np.float32)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in vector_dedup.near_duplicate_vectors(table(spark, rows, labels)).collect()}
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    close = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(close, False)
    groups = smallest_reachable(range(len(rows)), zip(*np.nonzero(close)))
    expected = {i: (int(close[i].sum()), groups[i], groups[i] == i) for i in range(len(rows))}
    expected |= {row[0]: (0, row[0], True) for row in ODD}
    assert got == expected


def test_lone_pairs_beside_a_dense_group_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "GROUP_SIZE", 300)
    rng = np.random.default_rng(6)
    dense = rng.standard_normal(64) + 0.03 * rng.standard_normal((1500, 64))
    lone = rng.standard_normal((3000, 64))
    other = lone + 0.19 * rng.standard_normal(lone.shape)  # cosines about the threshold
    rows = np.concatenate([dense, lone, other]).astype(np.float32)
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in vector_dedup.near_duplicate_vectors(table(spark, rows, [1] * len(rows), odd=[])).collect()}
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    np.fill_diagonal(close, False)
    groups = smallest_reachable(range(len(rows)), zip(*(x.tolist() for x in np.nonzero(close))))
    assert 1000 < close[1500:4500].any(axis=1).sum() < 3000
    assert got == {i: (int(close[i].sum()), groups[i]) for i in range(len(rows))}


def test_exact_comparison_when_descent_finds_too_little(spark, monkeypatch):
    """With lists too short and no planes that help, the comparison in blocks takes over."""
    monkeypatch.setattr(vector_dedup, "GROUP_SIZE", 50)
    monkeypatch.setattr(vector_dedup, "MOST_ROUNDS", 0)
    rng = np.random.default_rng(8)
    rows = np.repeat(rng.standard_normal((60, 16)), 5, axis=0) + 0.05 * rng.standard_normal((300, 16))
    check_links(spark, rows.astype(np.float32), vector_dedup)


def check_links(spark, rows, module):
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in module.near_duplicate_vectors(table(spark, rows, [1] * len(rows), odd=[])).collect()}
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    np.fill_diagonal(close, False)
    groups = smallest_reachable(range(len(rows)), zip(*(x.tolist() for x in np.nonzero(close))))
    assert close.any() and got == {i: (int(close[i].sum()), groups[i]) for i in range(len(rows))}


def test_vectors_of_several_lengths(spark):
    """Vectors are searched and linked among those of their own length."""
    rng = np.random.default_rng(9)
    rows = [(i, rng.standard_normal(8 if i % 3 else 5).astype(np.float32)) for i in range(90)]
    rows += [(100 + i, rows[i][1] * 2) for i in range(6)]
    df = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in rows], SCHEMA)
    got = {}
    for r in neighbours.nearest_neighbours(df, df, count=3).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for i, v in rows:
        others = sorted((float(np.linalg.norm(v.astype(float) - w.astype(float))), j) for j, w in rows if j != i and len(w) == len(v))
        assert got[i] == [j for _, j in others[:3]]
    links = {r["vec_id"]: r["component_id"] for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert all(links[100 + i] == i for i in range(6)) and sum(i == c for i, c in links.items()) == 90


def test_no_vectors(spark):
    df = table(spark, [], [], odd=[])
    assert vector_dedup.near_duplicate_vectors(df).count() == 0
