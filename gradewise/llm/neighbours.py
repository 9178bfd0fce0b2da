"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted on a bounded sample by halving it again and again, so their lists come
out about equally long. Every vector is indexed: it goes into the list of its nearest
centroid, and a vector near a border into those of the next ones as well. Centroids form a
graph in memory, which is walked from a few entries towards a point instead of comparing it
with all of them.

A query reads the lists whose centroids are at most so many times as far away as the nearest
one. That ratio decides recall, so it is measured rather than guessed: for a bounded sample
of queries the true neighbours are found by brute force, and the ratio is set to what
reaching nearly all of them takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradewise.llm.common import cut
from gradewise.llm.vectors import matrix, usable_vectors

#: Vectors a list is meant to hold, and vectors of one list that a task handles at once.
LIST_SIZE, TASK_SIZE = 400, 20_000
#: Vectors that centroids are fitted on, and the most lists there can be.
FITTED_VECTORS, MOST_LISTS = 40_000, 8_000
#: A vector is copied to lists whose centroids are at most so many times as far as its own.
BORDER_RATIO, MOST_COPIES = 1.15, 4
AUDITED_QUERIES, RECALL = 200, 0.98
LINKS, LONG_LINKS, ENTRIES, BEAM = 16, 8, 64, 24
BLOCK = 512


def balanced_centroids(sample: np.ndarray, lists: int, random: np.random.Generator) -> np.ndarray:
    """Means of about ``lists`` equally large parts of the sample.

    Each part is halved at the median between the means of a rough split in two.
    """
    parts = [np.arange(len(sample))]
    while len(parts) < lists:
        halves = []
        for part in parts:
            points = sample[part]
            ends = points[random.integers(0, len(part), 2)]
            for _ in range(4):
                side = points @ (ends[1] - ends[0]) > (ends[1] ** 2 - ends[0] ** 2).sum() / 2
                if side.all() or not side.any():
                    break
                ends = np.stack([points[~side].mean(axis=0), points[side].mean(axis=0)])
            order = part[np.argsort(points @ (ends[1] - ends[0]), kind="stable")]
            halves += [order[:len(order) // 2], order[len(order) // 2:]] if len(order) > 1 else [order]
        if len(halves) == len(parts):
            break
        parts = halves
    return np.stack([sample[part].mean(axis=0) for part in parts])


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances, point by point."""
    found = (points ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * points @ others.T
    return np.maximum(found, 0)


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to some far away."""
    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, random: np.random.Generator) -> "CentroidGraph":
        count = len(centroids)
        near = min(LINKS + 1, count)
        links = np.concatenate([np.argsort(_squares(centroids[i:i + BLOCK], centroids), axis=1)[:, :near]
                                for i in range(0, count, BLOCK)])
        far = random.integers(0, count, (count, LONG_LINKS))
        return cls(centroids, np.concatenate([links, far], axis=1), random.permutation(count)[:ENTRIES])

    def search(self, points: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each point and their distances, nearest first."""
        found = [self._walk(points[i:i + BLOCK], min(beam, len(self.centroids))) for i in range(0, len(points), BLOCK)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        if beam * self.links.shape[1] >= len(self.centroids):  # a step would reach all of them
            squares = _squares(points, self.centroids)
            at = np.argsort(squares, axis=1)[:, :beam]
            return at, np.sqrt(np.take_along_axis(squares, at, 1))
        squares = _squares(points, self.centroids[self.entries])
        at = self.entries[np.argsort(squares, axis=1)[:, :beam]]
        reached = np.inf
        while True:
            seen = np.sort(np.concatenate([at, self.links[at].reshape(len(points), -1)], axis=1), axis=1)
            squares = ((self.centroids[seen] - points[:, None]) ** 2).sum(axis=2)
            squares[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            order = np.argsort(squares, axis=1)[:, :beam]
            at, squares = np.take_along_axis(seen, order, 1), np.take_along_axis(squares, order, 1)
            total = np.where(np.isfinite(squares), squares, 0).sum()
            if not total < reached and np.isfinite(reached):
                return at, np.sqrt(squares)
            reached = total


def nearest(points: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray,
            count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point the ``count`` nearest others but itself: ids, their ids and distances.

    Distances are exact in double precision; ties go to the smaller id.
    """
    found = [], [], []
    for begin in range(0, len(points), 64):
        some = points[begin:begin + 64]
        squares = _squares(some, others)
        squares[ids[begin:begin + 64, None] == other_ids] = np.inf
        last = min(count, len(others)) - 1
        # What rounding could put on either side of the last place is measured exactly.
        limit = np.partition(squares, last, axis=1)[:, last] + 1e-9 * (1 + (some ** 2).sum(axis=1))
        i, j = np.nonzero((squares <= limit[:, None]) & np.isfinite(squares))
        distance = np.sqrt(((some[i] - others[j]) ** 2).sum(axis=1))
        order = np.lexsort((other_ids[j], distance, i))
        i, j, distance = i[order], j[order], distance[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < count
        for part, values in zip(found, (ids[begin + i[kept]], other_ids[j[kept]], distance[kept])):
            part.append(values)
    return tuple(np.concatenate(part) for part in found)


def _ranked(candidates: DataFrame, count: int) -> DataFrame:
    """The best ``count`` different candidates of each query."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


CANDIDATES = "query_id long, vec_id long, score double"


def _as_batch(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])


def brute_force(vectors: DataFrame, points: np.ndarray, ids: np.ndarray, count: int) -> DataFrame:
    """The true neighbours of a bounded set of queries: it is compared with all rows in blocks."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(points):
                yield _as_batch(nearest(points, ids, matrix(batch["vector"]), batch["id"].to_numpy(), count))

    return _ranked(vectors.select("id", "vector").mapInArrow(compare, CANDIDATES), count)


def nearest_neighbours(table: DataFrame, queries: DataFrame, count: int = 10, key: str = "vec_id",
                       vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest other rows of ``table`` for each row of ``queries``.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.
    Ties go to the smaller key. A query with fewer candidates has fewer rows. Unusable
    vectors (see ``usable_vectors``) are neither found nor searched for; rows that share a
    key count once, so equal vectors under different keys are all found. Vectors of different
    length, as of several embedding models, have lists of their own. ``queries`` must be
    rows of the same table. Other columns do not matter.
    """
    names = F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    vectors = cut(usable_vectors(table, key, vector).select(*names))
    asked = cut(vectors.join(queries.select(F.col(key).cast("long").alias("id")).distinct(), "id"))
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for (size,) in sorted(map(tuple, asked.select(F.size("vector")).distinct().collect())):
        same = F.size("vector") == size
        found = found.union(_nearest_alike(vectors.where(same), asked.where(same), count, recall))
    return found


def _nearest_alike(vectors: DataFrame, asked: DataFrame, count: int, recall: float) -> DataFrame:
    """``nearest_neighbours`` for vectors of one length."""
    total = vectors.count()
    order = F.xxhash64("id")
    sample = vectors.where(F.pmod(order, F.lit(1 << 20)) < 2 * FITTED_VECTORS * (1 << 20) / max(total, 1)) \
        .orderBy(order).limit(FITTED_VECTORS).toArrow()
    random = np.random.default_rng(5)
    lists = int(min(MOST_LISTS, np.ceil(total / LIST_SIZE), np.ceil(len(sample) / 4)))
    graph = CentroidGraph.build(balanced_centroids(matrix(sample["vector"]), lists, random), random)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, distance = graph.search(matrix(batch["vector"]))
            row, copy = np.nonzero(distance[:, :MOST_COPIES] <= BORDER_RATIO * distance[:, :1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(at[row, copy].astype(np.int32)), *batch.take(pa.array(row)).columns], ["list", "id", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    postings = cut(vectors.mapInArrow(index, f"list int, id long, vector {kind}"))
    split = cut(postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TASK_SIZE).cast("int").alias("parts")))
    parts = np.ones(len(graph.centroids), np.int32)
    for row in split.collect():
        parts[row["list"]] = row["parts"]
    ratio = _needed_ratio(vectors, postings, asked, graph, count, recall)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                some = batch.slice(begin, BLOCK)
                at, distance = graph.search(matrix(some["vector"]), beam=8 * BEAM)
                while distance.shape[1] < len(graph.centroids) and (distance[:, -1] <= ratio * distance[:, 0]).any():
                    at, distance = graph.search(matrix(some["vector"]), beam=4 * distance.shape[1])
                row, place = np.nonzero(distance <= ratio * distance[:, :1])
                chosen = at[row, place]
                row, chosen = np.repeat(row, parts[chosen]), np.repeat(chosen, parts[chosen])
                part = np.arange(len(row)) - _run_starts(row, chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen.astype(np.int32)), pa.array(part.astype(np.int32)),
                     *some.take(pa.array(row)).columns], ["list", "part", "id", "vector"])

    def compare(asked: pa.Table, listed: pa.Table) -> pa.Table:
        if not len(asked) or not len(listed):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return pa.Table.from_batches([_as_batch(nearest(
            matrix(asked["vector"]), asked["id"].to_numpy(), matrix(listed["vector"]), listed["id"].to_numpy(), count))])

    dealt = postings.join(F.broadcast(split), "list").select(
        "list", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "id", "vector")
    probes = asked.mapInArrow(ask, f"list int, part int, id long, vector {kind}")
    found = probes.groupBy("list", "part").cogroup(dealt.groupBy("list", "part")).applyInArrow(compare, CANDIDATES)
    return _ranked(found, count)


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """For each row the first one of the run of equal rows it belongs to."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _needed_ratio(vectors: DataFrame, postings: DataFrame, asked: DataFrame, graph: CentroidGraph, count: int,
                  recall: float) -> float:
    """The distance ratio at which a sample of queries reaches ``recall`` of its neighbours."""
    sample = asked.orderBy(F.xxhash64("id")).limit(AUDITED_QUERIES).toArrow()
    if not len(sample):
        return 1.0
    points, ids = matrix(sample["vector"]), sample["id"].to_numpy()
    true = brute_force(vectors, points, ids, count).select("query_id", F.col("vec_id").alias("id"))
    listed = postings.select("id", "list").join(F.broadcast(true), "id").toArrow()
    if not len(listed):
        return 1.0
    distance = np.sqrt(_squares(points, graph.centroids))
    distance /= np.maximum(distance.min(axis=1, keepdims=True), 1e-12)
    order = np.argsort(ids)
    row = order[np.searchsorted(ids[order], listed["query_id"].to_numpy())]
    needed = distance[row, listed["list"].to_numpy()]
    pairs, back = np.unique(np.stack([row, listed["id"].to_numpy()], axis=1), axis=0, return_inverse=True)
    least = np.full(len(pairs), np.inf)
    np.minimum.at(least, back.ravel(), needed)
    return float(np.quantile(least, recall, method="higher")) * (1 + 1e-9)
