"""Source mixing and URL filtering on small made-up tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from gradewise.llm import mixing, urls
from gradewise.llm.common import uniform


def test_repetitions_follow_the_distribution(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 4 = 0, 'b', if(id % 4 = 1, null, 'a')) AS source", "'t' AS text", "7 AS copy")
    rates = mixing.repetition_rates(docs, weights={"a": 1.0, "b": 3.0, None: 0.0})
    by_group = {r["group"]: r["rate"] for r in rates.collect()}
    assert by_group == pytest.approx({"a": 0.5, "b": 3.0, None: 0.0})
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == ["doc_id", "source", "text", "copy"]
    rows = mixed.select("doc_id", "source", "copy").collect()
    times = Counter(r["doc_id"] for r in rows)
    assert all(r["source"] is not None and 1 <= r["copy"] <= times[r["doc_id"]] for r in rows)
    assert len(set(rows)) == len(rows)
    for source, rate, ids in (("a", 0.5, [i for i in range(40_000) if i % 4 > 1]), ("b", 3.0, range(0, 40_000, 4))):
        drawn = Counter(times[i] for i in ids)
        for k in range(6):
            expected = len(ids) * math.exp(-rate) * rate ** k / math.factorial(k)
            assert abs(drawn[k] - expected) < 5 * math.sqrt(expected + 1), (source, k)
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(7), rates).select("doc_id", "source", "copy").collect())
    order = [r["doc_id"] for r in rows]
    assert order != sorted(order)


def test_repetitions_equal_plain_inversion(spark):
    """Each document's number of copies, from its own draw and the distribution added up."""
    docs = spark.range(3_000).selectExpr("id AS doc_id", "concat('s', id % 3) AS source")
    rates = mixing.repetition_rates(docs, weights={"s0": 0.2, "s1": 1.0, "s2": 5.0})
    rate = {r["group"]: r["rate"] for r in rates.collect()}
    times = Counter(r["doc_id"] for r in mixing.mix(docs, rates, seed=9).select("doc_id").collect())
    for r in docs.select("doc_id", "source", uniform("doc_id", seed=9).alias("draw")).collect():
        k, chance = 0, math.exp(-rate[r["source"]])
        below = chance
        while below <= r["draw"]:
            k += 1
            chance *= rate[r["source"]] / k
            below += chance
        assert times[r["doc_id"]] == k


def test_large_rates_and_no_documents(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'s' AS source")
    rates = mixing.repetition_rates(docs, total=300 * 900)
    assert abs(mixing.mix(docs, rates).count() / (300 * 900) - 1) < 0.01
    none = docs.limit(0)
    assert mixing.mix(none, mixing.repetition_rates(none)).count() == 0


RULES = (("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"), ("block", "com/de/"))


def test_parts_and_rules(spark):
    rows = [
        ("http://A.Example.ORG/es/1?q=1#x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("x://example.org/Es/", "example.org", "/Es/", "org/", "allow"),
        ("http://org", "org", "", None, "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://b.com/de/a?b/fr/", "b.com", "/de/a", "com/de/", "block"),
        ("http://ÄB.com?u=://c/d", "Äb.com", "", None, "allow"),
        ("no address", "", "", None, "allow"), (None, "", "", None, "allow"), ("://", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], None, "h") for i, r in enumerate(rows)], "page_id long, url string, html string, host string")
    got = [tuple(r)[1:] for r in urls.judge_pages(pages, RULES).orderBy("page_id").collect()]
    expected = [r[1:] for r in rows]
    assert got == expected


def page(url, *links):
    return url, "".join(f'<p><a class="x" href="{link}">x</a>' for link in links)


def test_links_carry_trust_and_distrust(spark):
    rows = [page("http://good.org/a", "http://friend.net/x", "//friend.net/y", "/own"),
            page("http://friend.net/a", "https://friend2.net/"), page("http://friend2.net/a"),
            page("http://bad.com/de/1"), page("http://bad.com/en/1"),
            page("http://farm.net/1", "http://BAD.com/de/1", "http://bad.com/en/1"), page("http://farm2.net/1", "http://farm.net/1"),
            page("http://alone.net/1")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r["host"] + r["path"]: r["verdict"] for r in urls.judge_pages(pages, RULES).collect()}
    assert {h for h, v in got.items() if v == "block"} == {"bad.com/de/1", "bad.com/en/1", "farm.net/1", "farm2.net/1"}


def test_ranks_equal_plain_iteration(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 4), ("d", "c", 1)]
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 1.0)], "host string, trusted double, blocked double")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in urls.spread(
        spark.createDataFrame(links, "source string, target string, links long"), seeds).collect()}
    trust, distrust = {"a": 1.0}, {"c": 1.0}
    for _ in range(urls.STEPS):
        new, back = {"a": 0.15}, {"c": 0.15}
        for s, t, n in links:
            new[t] = new.get(t, 0) + 0.85 * trust.get(s, 0) * n / sum(x[2] for x in links if x[0] == s)
            back[s] = back.get(s, 0) + 0.85 * distrust.get(t, 0) * n / sum(x[2] for x in links if x[1] == t)
        trust, distrust = new, back
    assert got == {h: (pytest.approx(trust.get(h, 0), abs=1e-4), pytest.approx(distrust.get(h, 0), abs=1e-4)) for h in "abcd"}
