"""Near-duplicate embeddings by neighbour descent.

Every vector keeps a short list of its most similar ones. Lists start from groups of vectors
on the same side of random planes, and are then refined: vectors that have a neighbour in
common meet there and are compared, for neighbours of neighbours tend to be neighbours.

A list that is full of near duplicates cannot hold them all. The lists of such vectors are
enlarged to everything their near duplicates lead to; those comparisons run in blocks, and
only counts leave them. How many sets of planes are used follows from how likely the least
similar near duplicates are to be parted by them. Then a bounded sample of vectors is compared
with all others. Vectors with few links and those in dense groups are judged apart, so neither
hides what the other lacks. While links are missing, rounds with new planes follow, and at
last an exact comparison of everything in blocks, whose work grows with the square of the table.

Equal vectors are one entry with a weight, so exact copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import beside, cut, uniform
from gradewise.llm.components import connected_components, local_components
from gradewise.llm.vectors import matrix, unit, usable_vectors

THRESHOLD = 0.98
LIST_LENGTH = 8
#: Vectors compared at once, and the most sets of random planes that a round uses.
GROUP_SIZE, MOST_PLANE_SETS = 600, 32
#: The share of pairs at the threshold that may be parted by all sets of planes.
PARTED = 1e-5
REFINEMENTS, MOST_ROUNDS = 2, 3
AUDITED_VECTORS, RECALL = 1_000, 0.99
LINK = "id long, near long, cosine double"


def _links(left: np.ndarray, right: np.ndarray, cosine: np.ndarray) -> pa.Table:
    """Links in both directions."""
    return pa.table({"id": np.concatenate([left, right]), "near": np.concatenate([right, left]),
                     "cosine": np.concatenate([cosine, cosine])})


def _most_similar(group: pa.Table) -> pa.Table:
    """The best links of each vector of a group."""
    ids, rows = group["id"].to_numpy(), unit(matrix(group["vector"]))
    count = min(LIST_LENGTH, len(ids) - 1)
    if count < 1:
        return _links(ids[:0], ids[:0], np.zeros(0))
    cosine = rows @ rows.T
    np.fill_diagonal(cosine, -2)
    near = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
    at = np.repeat(np.arange(len(ids)), count)
    return _links(ids[at], ids[near.ravel()], cosine[at, near.ravel()])


def _shortened(links: DataFrame) -> DataFrame:
    """The most similar different neighbours of each vector, as a sorted list."""
    best = F.sort_array(F.collect_set(F.struct("cosine", "near")), asc=False)
    apart = links.groupBy("id", "near").agg(F.max("cosine").alias("cosine"))
    return apart.groupBy("id").agg(F.slice(best, 1, LIST_LENGTH).alias("list"))


def plane_sets(planes_each: int, threshold: float) -> int:
    """How many sets of planes it takes to bring nearly all pairs at the threshold together once."""
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** planes_each
    return 1 if together >= 1 else int(np.clip(np.ceil(np.log(PARTED) / np.log1p(-together)), 1, MOST_PLANE_SETS))


def _by_planes(vectors: DataFrame, total: int, threshold: float, seed: int) -> DataFrame:
    """Links within groups of vectors on the same sides of random planes.

    A group that holds more than it should is divided by further planes, and what even those
    leave together, such as many near copies, is dealt out in parts.
    """
    planes_each = max(0, int(np.ceil(np.log2(max(total, 1) / GROUP_SIZE))))
    sets, more = plane_sets(planes_each + 2, threshold), 16  # crowded groups are divided further

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch["vector"])
            planes = np.random.default_rng(seed).standard_normal((rows.shape[1], sets, planes_each + more))
            code = ((np.tensordot(rows, planes, 1) > 0) * (1 << np.arange(planes_each + more))).sum(axis=2)
            row = np.repeat(np.arange(len(rows)), sets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(sets), len(rows))), pa.array(code.ravel() & ((1 << planes_each) - 1)),
                 pa.array(code.ravel() >> planes_each), *batch.take(pa.array(row)).columns],
                ["set", "side", "further", *batch.schema.names])

    def sized(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        large = cut(rows.groupBy(*by).count().where(F.col("count") > 2 * GROUP_SIZE)
                    .select(*by, F.ceil(F.col("count") / GROUP_SIZE).alias(name)))
        return rows.join(beside(large, large.count()), by, "left").withColumn(name, F.coalesce(name, F.lit(1)))

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.select("label", "id", "vector").mapInArrow(
        side, f"set long, side long, further long, label string, id long, vector {kind}")
    split = sized(dealt, ["label", "set", "side"], "halves")
    digits = F.pow(F.lit(2.0), F.least(F.ceil(F.log2("halves")), F.lit(more))).cast("long")
    split = sized(split.withColumn("further", F.col("further") % digits), ["label", "set", "side", "further"], "parts")
    return split.withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), "parts")) \
        .groupBy("label", "set", "side", "further", "part").applyInArrow(_most_similar, LINK)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the vectors that come to the same place; rows arrive sorted by place.

    Passed on are links that would enter one of the two lists.
    """
    rest: pa.Table | None = None
    for batch in _with_end(batches):
        if batch is not None:
            rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if rest is None or not len(rest):
            continue
        place = rest["place"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(place)]])
        if batch is not None:
            cuts = cuts[:-1]  # the last place may go on
        ids, weakest, rows = rest["id"].to_numpy(), rest["weakest"].to_numpy(), unit(matrix(rest["vector"]))
        found = [], [], []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            for a in range(begin, end, GROUP_SIZE):  # a place where very many meet
                b = min(a + GROUP_SIZE, end)
                cosine = rows[a:b] @ rows[a:b].T
                i, j = np.nonzero(np.triu(cosine > np.minimum(weakest[a:b, None], weakest[a:b]), 1))
                for part, values in zip(found, (ids[a + i], ids[a + j], cosine[i, j])):
                    part.append(values)
        if found[0]:
            yield from _links(*map(np.concatenate, found)).to_batches()
        rest = rest.slice(int(cuts[-1]))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _refined(vectors: DataFrame, lists: DataFrame) -> DataFrame:
    """Lists after comparing all vectors that share a neighbour."""
    links = lists.select("id", F.explode("list").alias("item")).select("id", "item.near", "item.cosine")
    both = links.select("id", F.col("near").alias("place")).union(links.select(F.col("near").alias("id"), F.col("id").alias("place")))
    weakest = F.when(F.size("list") < LIST_LENGTH, -1.0).otherwise(F.element_at("list", -1)["cosine"])
    going = vectors.select("id", "vector").join(lists.select("id", weakest.alias("weakest")), "id")
    kind = vectors.schema["vector"].dataType.simpleString()
    meeting = both.distinct().join(going, "id").select("place", "id", "weakest", F.col("vector").cast(kind))
    new = meeting.repartition("place").sortWithinPartitions("place").mapInArrow(_meetings, LINK)
    return _shortened(links.union(new))


def _enlarged(vectors: DataFrame, lists: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``links`` of the vectors in groups that have a list full of near duplicates,
    from comparing all members of the group."""
    full = lists.where((F.size("list") == LIST_LENGTH) & (F.element_at("list", -1)["cosine"] >= threshold))
    crowded = full.join(groups, full["id"] == groups["node"]).select("component").distinct()
    members = groups.join(crowded, "component").select(F.col("node").alias("id"), F.col("component").cast("string").alias("together"))
    return _compared(members.join(vectors.select("id", "vector", "weight"), "id"), threshold).where("other IS NULL").select("id", "links")


def _compared(members: DataFrame, threshold: float) -> DataFrame:
    """All near duplicates among vectors with the same ``together``, compared in blocks.

    Rows with ``id`` and ``links``, its number of links; and rows with ``id`` and ``other``, which
    join what is linked directly or over others.
    """
    members = cut(members)
    sizes = members.groupBy("together").agg(F.ceil(F.count(F.lit(1)) / GROUP_SIZE).cast("int").alias("blocks"))
    blocks = members.join(sizes, "together").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = blocks.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")).select(
        "together", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", "id", "vector", "weight")

    def compare(group: pa.Table) -> pa.Table:
        ids, weight, own = group["id"].to_numpy(), group["weight"].to_numpy(), group["own"].to_numpy()
        rows, same = unit(matrix(group["vector"])), group["a"][0].as_py() == group["b"][0].as_py()
        close = rows @ rows.T >= threshold
        np.fill_diagonal(close, False)
        left, right = np.nonzero(close)
        lowest = local_components(len(ids), left, right)
        if not same:  # links within a block are counted where it meets itself
            close &= own[:, None] != own
        links, joined = close @ weight, np.flatnonzero(lowest != np.arange(len(ids)))
        return pa.table({"id": np.concatenate([ids, ids[joined]]),
                         "other": pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(ids[lowest[joined]])]),
                         "links": np.concatenate([links, np.zeros(len(joined), np.int64)])})

    found = pairs.groupBy("together", "a", "b").applyInArrow(compare, "id long, other long, links long")
    return found.groupBy("id", "other").agg(F.sum("links").alias("links"))


def _audit(vectors: DataFrame, counts: DataFrame, total: int, threshold: float) -> float:
    """The share of true links found, for a sample of vectors compared with all others: that of
    vectors with few links or that of vectors in dense groups, whichever is less."""
    sample = vectors.where(uniform("id", seed=13) < 1.5 * AUDITED_VECTORS / max(total, 1)).limit(AUDITED_VECTORS)
    asked = sample.select("id", "label", "vector").toArrow().combine_chunks()
    kinds = {}
    for label in pc.unique(asked["label"]).to_pylist():
        some = asked.filter(pc.equal(asked["label"], label))
        kinds[label] = some["id"].to_numpy(), unit(matrix(some["vector"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                if label in kinds:
                    ids, rows = kinds[label]
                    some = batch.filter(pc.equal(batch["label"], label))
                    close = rows @ unit(matrix(some["vector"])).T >= threshold
                    close &= ids[:, None] != some["id"].to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close @ some["weight"].to_numpy())], ["id", "true"])

    true = vectors.select("id", "label", "vector", "weight").mapInArrow(compare, "id long, true long") \
        .groupBy("id").agg(F.sum("true").alias("true")).where(F.col("true") > 0)
    found = F.least(F.coalesce("links", F.lit(0)) / F.col("true"), F.lit(1.0))
    shares = true.join(counts, "id", "left").groupBy(F.col("true") > LIST_LENGTH).agg(F.avg(found)).collect()
    return min((share for _, share in shares), default=1.0)


def _linked(vectors: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The number of links of each vector that has some, and the groups that links join."""
    total, lists = vectors.count(), None
    for turn in range(MOST_ROUNDS):
        new = _by_planes(vectors, total, threshold, seed=turn)
        if lists is not None:
            new = new.union(lists.select("id", F.explode("list").alias("item")).select("id", "item.near", "item.cosine"))
        lists = cut(_shortened(new))
        for _ in range(REFINEMENTS):
            lists = cut(_refined(vectors, lists))
        near = lists.select("id", F.filter("list", lambda x: x["cosine"] >= threshold).alias("near")).where(F.size("near") > 0)
        near = cut(near.select("id", F.explode("near").alias("item")).select("id", "item.near"))
        groups = connected_components(near, "id", "near")
        names = groups.union(groups.select("component", "component").distinct())
        listed = near.join(vectors.select(F.col("id").alias("near"), "weight"), "near").groupBy("id").agg(
            F.sum("weight").alias("links"))
        crowded = _enlarged(vectors, lists, names, threshold).withColumnRenamed("links", "all")
        counts = cut(listed.join(crowded, "id", "left").select("id", F.coalesce("all", "links").alias("links")))
        if _audit(vectors, counts, total, threshold) >= RECALL:
            return counts, groups
    found = cut(_compared(vectors.withColumnRenamed("label", "together"), threshold))
    return found.where("other IS NULL").select("id", "links"), connected_components(found.where("other IS NOT NULL"), "id", "other")


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           label: str | None = "label", threshold: float = THRESHOLD) -> DataFrame:
    """One row per key: ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their labels are equal and not null and their cosine is at
    least ``threshold``; without a ``label`` column name all vectors are compared. A component
    is named after its smallest key, and only that one is kept. Unusable vectors (see
    ``usable_vectors``) and those without a label link with nothing. Rows that share a key
    count as one, rows without a key are left out. Other columns do not matter.
    """
    part = F.col(label).cast("string") if label else F.lit("all")
    rows = cut(usable_vectors(table, key, vector, *([label] if label else [])).select(
        F.col(key).cast("long").alias("id"), part.alias("label"), F.col(vector).alias("vector")).where("label IS NOT NULL"))
    vectors = cut(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))
    counts = vectors.sparkSession.createDataFrame([], "id long, links long")
    groups = vectors.sparkSession.createDataFrame([], "node long, component long")
    for (size,) in sorted(map(tuple, vectors.select(F.size("vector")).distinct().collect())):  # alike vectors only
        some_counts, some_groups = _linked(vectors.where(F.size("vector") == size), threshold)
        counts, groups = counts.union(some_counts), groups.union(some_groups)
    named = vectors.join(counts, "id", "left").join(groups, vectors["id"] == groups["node"], "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = rows.join(named, ["label", "vector"]).select("id", "n_links", "component_id")
    everyone = table.select(F.col(key).cast("long").alias("__id")).where("__id IS NOT NULL").distinct()
    return everyone.join(linked, F.col("__id") == F.col("id"), "left").select(
        F.col("__id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "__id").alias("component_id"),
        (F.coalesce("component_id", "__id") == F.col("__id")).alias("kept"))
