"""Connected components of links, in a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import cut


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 the smallest node that links lead to."""
    labels = np.arange(size)
    while len(left):
        lowest = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, labels[left], lowest)
        np.minimum.at(new, labels[right], lowest)
        new = new[new]
        if (new == labels).all():
            break
        labels = new
        open_links = labels[left] != labels[right]
        left, right = left[open_links], right[open_links]
    while (labels != labels[labels]).any():
        labels = labels[labels]
    return labels


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, directly or not) of
    every node that has a link to another one.

    Each step replaces links by links to smaller neighbours, first from the larger and then
    from the smaller side of every node, until each component is a star around its smallest
    node. Links stay spread over the cluster, their number never grows beyond that of nodes
    and links, and the steps are few: about the logarithm of the longest chain.
    """
    larger, smaller = F.greatest(left, right).alias("node"), F.least(left, right).alias("component")
    stars = cut(links.select(larger, smaller).where("node != component").distinct())
    seen = _print_of(stars)
    while seen[0]:
        both = stars.union(stars.select("component", "node")).toDF("at", "to")
        lowest = both.groupBy("at").agg(F.min("to").alias("lowest"))
        lowest = lowest.select("at", F.least("at", "lowest").alias("lowest"))
        outer = both.join(lowest, "at").where("to > at").select(
            F.col("to").alias("node"), F.col("lowest").alias("component")).distinct()
        nearest = outer.groupBy("node").agg(F.min("component").alias("lowest"))
        inner = outer.join(nearest, "node").where("component > lowest").select(
            F.col("component").alias("node"), F.col("lowest").alias("component"))
        stars = cut(inner.union(nearest).distinct())
        now = _print_of(stars)
        if now == seen:
            break
        seen = now
    return stars


def _print_of(stars: DataFrame) -> tuple:
    """Number of links and a sum over them that tells two sets of links apart."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
