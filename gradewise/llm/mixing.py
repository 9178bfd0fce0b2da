"""Mixing of sources to target weights by Poisson replication.

A source that should weigh more than it does is repeated, one that should weigh less is
thinned. Every document is repeated a whole number of times, drawn from a Poisson
distribution whose mean is its source's target repetition rate. The draw inverts the
distribution at a number hashed from the seed and the document's id, so it needs no
coordination, is the same on any cluster, and repeats when a lost task runs again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradewise.llm.common import beside, cut, uniform

#: Without explicit weights a source weighs its number of documents to this power, which
#: lifts small sources and holds back a dominating one.
FLATTENING = 0.7
GROUP, RATE, BOUNDS = "__mixed_group", "__mixed_rate", "__mixed_bounds"


def repetition_rates(docs: DataFrame, group: str = "source",
                     weights: Mapping[str | None, float] | None = None,
                     flattening: float = FLATTENING, total: float | None = None) -> DataFrame:
    """One row per group: documents, weight and the mean number of times to repeat each.

    ``weights`` gives target weights by group; a group it does not name weighs nothing.
    ``total`` is the expected number of documents after mixing, by default as many as
    before. Documents without a group form one of their own.
    """
    counts = docs.groupBy(F.col(group).alias("group")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weight = F.pow(F.col("documents").cast("double"), F.lit(flattening))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("group").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    counts = cut(counts.withColumn("weight", weight))
    whole = counts.agg(F.sum("weight").alias("weight"), F.sum("documents").alias("documents")).first()
    if not whole["weight"]:
        return counts.withColumn("rate", F.lit(0.0))
    scale = float(total if total is not None else whole["documents"]) / whole["weight"]
    return counts.withColumn("rate", F.col("weight") * F.lit(scale) / F.col("documents"))


def cumulative_probabilities(rates: DataFrame) -> DataFrame:
    """Per group the probabilities of at most 0, 1, 2, ... repetitions.

    The list ends where what is left cannot be told from zero.
    """
    last = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 20).cast("int")
    steps = rates.select("group", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    so_far = Window.partitionBy("group").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest(F.col("k"), F.lit(1)))).over(so_far)
    chance = F.when(F.col("rate") > 0, F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial)) \
        .otherwise((F.col("k") == 0).cast("double"))
    steps = steps.withColumn("chance", chance).withColumn("bound", F.sum("chance").over(so_far))
    listed = F.array_sort(F.collect_list(F.struct("k", "bound")))
    return steps.groupBy("group").agg(F.transform(listed, lambda x: x["bound"]).alias("bounds"))


def mix(docs: DataFrame, rates: DataFrame, group: str = "source", key: str = "doc_id",
        seed: int = 1, copy_column: str = "copy") -> DataFrame:
    """``docs`` with each document repeated by its group's rate, in random order.

    All columns stay; ``copy_column`` numbers the repetitions of a document from 1 and
    replaces a column of that name. Documents drawn zero times are left out, which is what
    thinning means. Rows that share a key are drawn alike; null keys are drawn as one more
    value. An empty table gives an empty table, and texts may be null or of any length.

    The random order is global: rows go to partitions by a hash of their own, and are
    sorted within them by another one.
    """
    bounds = cut(cumulative_probabilities(rates)).select(
        F.col("group").alias(GROUP), F.col("bounds").alias(BOUNDS))
    docs = docs.drop(copy_column)
    columns = docs.columns
    drawn = docs.join(beside(bounds, bounds.count()), docs[group].eqNullSafe(bounds[GROUP]))
    times = F.size(F.filter(BOUNDS, lambda bound: bound <= uniform(docs[key], seed=seed)))
    copies = drawn.select(*[docs[c] for c in columns], times.alias(RATE)).where(F.col(RATE) > 0) \
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col(RATE))).alias(copy_column))
    place = F.xxhash64(F.lit(seed + 1), F.col(key), F.col(copy_column))
    return copies.repartition(place).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), F.col(key), F.col(copy_column)))
