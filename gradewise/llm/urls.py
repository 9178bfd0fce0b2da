"""URL filtering: explicit rules first, then trust and distrust spread over links of hosts.

A rule names a host and the beginning of a path. It fits that host and all its subdomains,
and the longest rule that fits decides. Pages without a fitting rule are judged by their
host: trust starts at hosts whose pages rules allow and follows links; distrust starts at
hosts whose pages rules block and follows links backwards, since a page answers for what
it links to. Both are personalised PageRank over the weighted links between hosts, so a
host is blocked when more distrust than trust reaches it.

Everything is grouped by host before it is joined, so a host with a third of all pages
costs no more than another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import beside, cut, text_or_empty

ALLOW, BLOCK = "allow", "block"
#: (verdict, rule); a rule is a host, a slash and the rest of the path's beginning.
Rules = Sequence[tuple[str, str]]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"(?i)<[^<>]*?\s(?:href|src)\s*=\s*[\"']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s<>]+)"
DAMPING = 0.85
STEPS, STEPS_PER_CUT = 20, 5
SETTLED = 1e-6


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty for a null or an address without ``://``."""
    return F.translate(F.regexp_extract(text_or_empty(url), URL_PARTS, 1), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is unknown."""
    return F.regexp_extract(text_or_empty(url), URL_PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number."""
    linked = F.regexp_extract_all(text_or_empty(html), F.lit(LINKED_HOST), F.lit(1))
    targets = F.transform(linked, lambda name: F.translate(name, UPPER, LOWER))
    return (pages.where(F.contains(F.col(html), F.lit("//")))
            .select(F.col(host).alias("source"), F.explode(targets).alias("target"))
            .where((F.col("source") != "") & (F.col("source") != F.col("target")))
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Trust along links and distrust against them, from each host's ``trusted`` and
    ``blocked`` seed shares; one row per host with ``trust`` and ``distrust``.

    Stops early once no host's value moves by more than a millionth of itself, which does not
    depend on how many other hosts there are.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all_out"))
    into = links.groupBy("target").agg(F.sum("links").alias("all_in"))
    edges = cut(links.join(out, "source").join(into, "target").select(
        "source", "target", (F.col("links") / F.col("all_out")).alias("forward"),
        (F.col("links") / F.col("all_in")).alias("backward")))
    hosts = links.select(F.col("source").alias("host")).union(links.select("target")).distinct()
    start = cut(seeds.join(hosts, "host", "full").select(
        "host", F.coalesce("trusted", F.lit(0.0)).alias("trusted"),
        F.coalesce("blocked", F.lit(0.0)).alias("blocked")))
    ranks = start.select("host", F.col("trusted").alias("trust"), F.col("blocked").alias("distrust"))
    if edges.isEmpty():
        return ranks
    before = ranks
    for step in range(1, steps + 1):
        sent = edges.join(ranks, edges["source"] == ranks["host"]).select(
            F.col("target").alias("to"), (F.col("trust") * F.col("forward")).alias("trust"),
            F.lit(0.0).alias("distrust"))
        returned = edges.join(ranks, edges["target"] == ranks["host"]).select(
            F.col("source").alias("to"), F.lit(0.0).alias("trust"),
            (F.col("distrust") * F.col("backward")).alias("distrust"))
        got = sent.union(returned).groupBy("to").agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d"))
        ranks = start.join(got, start["host"] == got["to"], "left").select(
            "host",
            ((1 - damping) * F.col("trusted") + damping * F.coalesce("t", F.lit(0.0))).alias("trust"),
            ((1 - damping) * F.col("blocked") + damping * F.coalesce("d", F.lit(0.0))).alias("distrust"))
        if step % STEPS_PER_CUT == 0:
            ranks = cut(ranks)
            old = before.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
            moving = ranks.join(old, "host").where(
                (F.abs(F.col("trust") - F.col("t")) > F.lit(SETTLED) * F.col("trust"))
                | (F.abs(F.col("distrust") - F.col("d")) > F.lit(SETTLED) * F.col("distrust")))
            before = ranks
            if moving.isEmpty():
                break
    return ranks


def judge_pages(pages: DataFrame, rules: Rules, key: str = "page_id", url: str = "url", html: str = "html",
                margin: float = 0.0) -> DataFrame:
    """One row per page: key, host, path, the fitting rule or null, and the verdict.

    A host is blocked when its distrust exceeds its trust by more than ``margin``, both
    being shares of all distrust and trust. Hosts that neither seeds nor links reach are
    allowed, as are pages without a usable address. Null or empty pages have no links;
    repeated rows are judged alike and all stay; other columns are left out.
    """
    parts = pages.select(F.col(key).alias("key"), host_of(url).alias("host"), path_of(url).alias("path"), html)
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = cut(judged.where(F.col("host") != "").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == ALLOW).alias("allowed"),
        F.count_if(F.col("fit.verdict") == BLOCK).alias("denied")))
    whole = seeds.agg(F.sum("allowed"), F.sum("denied"), F.count(F.lit(1))).first()
    seeds = seeds.select("host", (F.col("allowed") / F.lit(float(whole[0] or 1))).alias("trusted"),
                         (F.col("denied") / F.lit(float(whole[1] or 1))).alias("blocked"))
    links = cut(host_links(parts, "host", html))
    ranks = cut(spread(links, seeds)).select("host", (F.col("distrust") - F.col("trust") > margin).alias("bad"))
    hosts = ranks.where("bad")
    named = judged.select("key", "host", "path", "fit").join(beside(hosts, hosts.count()), "host", "left")
    return named.select(
        F.col("key").alias(key), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("bad"), BLOCK).otherwise(ALLOW)).alias("verdict"))
