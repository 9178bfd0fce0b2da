"""SimHash near duplicates and components, against comparing everything."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from gradewise.llm import simhash
from gradewise.llm.components import connected_components, local_components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(150)]
    for text in texts[:60]:  # near copies: one word changed somewhere
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append(" ".join(parts))
    texts += [None, "", " \t\n", "ONE two", "one TWO", "É x", "é x", texts[3], texts[3], "a " * 50_000]
    df = spark.createDataFrame([(i * 3 + 1, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    got = {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component"]) for r in simhash.near_duplicates(df).collect()}
    prints = {i * 3 + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = smallest_reachable(prints, links)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    kept = sorted(r["doc_id"] for r in simhash.without_copies(df).collect())
    assert kept == sorted(set(groups.values()))


def test_tree_finds_all_close_fingerprints(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    near = points[:1500].copy()
    for _ in range(2):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64)
    dense = points[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    points = np.unique(np.concatenate([points, near, dense]))
    df = spark.createDataFrame([(int(p), i) for i, p in enumerate(points.view(np.int64))], "value long, representative long")
    links = simhash.close_links(df, shard_size=400)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    true = [(i, j) for i in range(len(points)) for j in np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 2) if i < j]
    groups = smallest_reachable(range(len(points)), true)
    assert {i: got.get(i, i) for i in groups} == groups


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (3, 9), (9, 3), (3, 9)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 400)} | {9: 3}
    assert got == expected
    assert connected_components(df.limit(0)).count() == 0
    a, b = np.array([4, 3, 9]), np.array([3, 2, 8])
    assert local_components(10, a, b).tolist() == [0, 1, 2, 2, 2, 5, 6, 7, 8, 8]


def test_odd_rows(spark):
    schema = "doc_id long, text string, component long"
    df = spark.createDataFrame([(None, "a b c d", 1), (None, "a b c d", 2), (4, "a b c d", 3), (4, "a b c d", 3), (9, "a b c d", 4)], schema)
    assert sorted((r["doc_id"] or 0, r["component"]) for r in simhash.without_copies(df).collect()) == [(0, 1), (0, 2), (4, 3)]
    assert simhash.without_copies(df.limit(0)).count() == 0


def test_repeated_key_with_different_texts(spark):
    rows = [(3, "one two three four"), (5, "one two three four"), (5, "something else is here"), (8, "something else is here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.without_copies(df).collect())) == [rows[0], rows[2]]


def test_different_texts_that_share_the_smallest_key(spark):
    first, second, third = "one two three four", "something else is here", "a third text about rivers"
    rows = [(5, first), (5, second), (5, third), (5, third), (7, first), (8, second)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.without_copies(df).collect())) == sorted([(5, first), (5, second), (5, third)])
