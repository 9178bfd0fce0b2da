"""Near-duplicate texts by 64-bit SimHash fingerprints and vantage-point trees.

Texts whose fingerprints differ in few bits are near copies. To find all such pairs without
comparing everything, fingerprints are laid out by their Hamming distance from vantage
points: those within a radius go to one side, the rest to the other. A fingerprint can only
have close ones on the far side if it lies near the border (the triangle inequality), so
only those are looked up there too. The upper levels of the tree deal fingerprints to
shards, the lower ones are built within a shard; leaves compare all their members.

The search is exact. Equal fingerprints are one entry, so copies cost nothing, and a leaf
passes on its groups rather than all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradewise.llm.common import beside, cut
from gradewise.llm.components import connected_components, local_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64
#: Fingerprints a shard is meant to hold, and the bounded sample its borders are fitted on.
SHARD_SIZE = 60_000
SAMPLE_SIZE = 40_000
LEAF_SIZE = 600
SHINGLES_PER_STEP = 200_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set if it is set in over half of the hashes of its
    shingles. A text shorter than a shingle is one shingle; one without words gives 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(parts) - words + 1)
    starts, ends = starts[:count].tolist(), ends[min(words, len(parts)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, count, SHINGLES_PER_STEP):
        some = zip(starts[begin:begin + SHINGLES_PER_STEP], ends[begin:begin + SHINGLES_PER_STEP])
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in some])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed long; null counts as empty."""
    @F.arrow_udf("long")
    def compute(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in texts:
            each = (fingerprint(t or b"", words) for t in some.cast(pa.binary()).to_pylist())
            yield pa.array(np.fromiter(each, np.uint64, len(some)).view(np.int64))

    return compute(F.col(text) if isinstance(text, str) else text)


def as_hex(value: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


class Border:
    """An inner node of a tree: points within ``radius`` of ``center`` are near."""

    def __init__(self, points: np.ndarray, random: np.random.Generator):
        some = points[random.integers(0, len(points), 64)]
        # Of a few candidates, the one whose border the fewest points lie close to.
        best = None
        for center in points[random.integers(0, len(points), 8)]:
            distance = np.sort(np.bitwise_count(some ^ center).astype(np.int64))
            radius = int(distance[len(distance) // 2 - 1])
            close = np.count_nonzero(np.abs(distance - radius) <= MAX_BITS)
            if best is None or close < best[0]:
                best = close, center, radius
        _, self.center, self.radius = best

    def sides(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each point is near, and whether the near and the far side may hold
        points within ``reach`` of it."""
        distance = np.bitwise_count(points ^ self.center).astype(np.int64)
        return distance <= self.radius, distance <= self.radius + reach, distance > self.radius - reach


def shard_borders(sample: np.ndarray, levels: int) -> list[Border]:
    """The upper levels of the tree as a heap: the children of i are 2 i + 1 and 2 i + 2."""
    random = np.random.default_rng(7)
    members, borders = [sample], []
    for i in range(2 ** levels - 1):
        points = members[i] if len(members[i]) else sample
        borders.append(border := Border(points, random))
        near = border.sides(members[i], 0)[0]
        members += [members[i][near], members[i][~near]]
    return borders


def routes(points: np.ndarray, borders: list[Border], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shards to look each point up in: its index, the shard, and whether it lives there.

    Of two close points in different shards, only the one in the lower shard visits the
    other, so no pair is found twice.
    """
    first = len(borders)
    found, todo = [], [(0, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, index, home = todo.pop()
        if node >= first:
            found.append((index, np.full(len(index), node - first), home))
            continue
        near, maybe_near, maybe_far = borders[node].sides(points[index], reach)
        # Near points at home visit the far side; far ones need not visit the near side too.
        into_near = np.where(home, near, maybe_near)
        into_far = maybe_far
        todo.append((2 * node + 1, index[into_near], home[into_near]))
        todo.append((2 * node + 2, index[into_far], (home & ~near)[into_far]))
    return tuple(np.concatenate(x) for x in zip(*found))


def close_groups(points: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as two index arrays) that join all of ``points`` that lie within ``reach`` of
    one another, directly or over others, where at least one of two is at home.

    The lower levels of the tree: points at home go to one side, and to the other only as
    visitors, like those that came as visitors.
    """
    random = np.random.default_rng(11)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    todo = [(np.flatnonzero(home), np.flatnonzero(~home), 0)]
    while todo:
        own, guests, depth = todo.pop()
        if not len(own):
            continue
        if len(own) > LEAF_SIZE and depth < BITS:
            border = Border(points[own], random)
            near, _, own_far = border.sides(points[own], reach)
            _, guest_near, guest_far = border.sides(points[guests], reach)
            if 0 < np.count_nonzero(near) < len(own):
                todo.append((own[near], guests[guest_near], depth + 1))
                todo.append((own[~near], np.concatenate([guests[guest_far], own[near & own_far]]), depth + 1))
                continue
        everyone = np.concatenate([own, guests])
        a, b = [], []
        for begin in range(0, len(own), LEAF_SIZE):
            block = points[own[begin:begin + LEAF_SIZE]]
            for at in range(begin, len(everyone), 8 * LEAF_SIZE):
                close = np.bitwise_count(block[:, None] ^ points[everyone[at:at + 8 * LEAF_SIZE]][None]) <= reach
                i, j = np.nonzero(close)
                a.append(i + begin)
                b.append(j + at)
        a, b = np.concatenate(a), np.concatenate(b)
        group = local_components(len(everyone), a[a != b], b[a != b])
        linked = np.flatnonzero(group != np.arange(len(everyone)))
        left.append(everyone[linked])
        right.append(everyone[group[linked]])
    return np.concatenate(left), np.concatenate(right)


def close_links(values: DataFrame, reach: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links between representatives of close fingerprints.

    ``values`` has one row per distinct fingerprint, ``value``, with its ``representative``;
    the result has columns ``a`` and ``b``, and joins any two fingerprints within ``reach``
    bits directly or over others that are themselves so linked.
    """
    total = values.count()
    levels = max(0, int(np.ceil(np.log2(max(total, 1) / shard_size))))
    sample = values.select("value").orderBy(F.xxhash64("value")).limit(SAMPLE_SIZE if levels else 0)
    points = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    borders = shard_borders(points, levels) if levels else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, shard, home = routes(batch["value"].to_numpy().view(np.uint64), borders, reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), batch["value"].take(pa.array(index)),
                 batch["representative"].take(pa.array(index)), pa.array(home)],
                ["shard", "value", "representative", "home"])

    def link(shard: pa.Table) -> pa.Table:
        points = shard["value"].to_numpy().view(np.uint64)
        a, b = close_groups(points, shard["home"].to_numpy(), reach)
        return pa.table({"a": shard["representative"].take(pa.array(a)),
                         "b": shard["representative"].take(pa.array(b))})

    dealt = values.select("value", "representative").mapInArrow(
        deal, "shard int, value long, representative long, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    reach: int = MAX_BITS) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component``.

    Documents are linked when their fingerprints differ in at most ``reach`` bits; a
    component is named after its smallest key. Texts that are null, empty or without words
    have fingerprint 0 and are linked with each other like any others. Repeated rows are
    linked and all stay. Rows without a key are left out. Other columns do not matter.
    Components whose smallest key is the same, as different texts share it, have one name.
    """
    return _grouped(docs, key, text, words, reach).select(
        F.col("key").alias(key), F.col("value").alias("fingerprint"), F.col("first.key").alias("component"))


def _grouped(docs: DataFrame, key: str, text: str, words: int, reach: int) -> DataFrame:
    """``key``, ``text_hash`` and fingerprint ``value`` of each document, and the ``first`` key
    and text hash of its component.

    Fingerprints are linked by their own value, as different texts may share a key.
    """
    marked = cut(docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"),
        fingerprints(text, words).alias("value")))
    values = cut(marked.groupBy("value").agg(F.min(F.struct("key", "text_hash")).alias("own_first")))
    groups = connected_components(close_links(values.select("value", F.col("value").alias("representative")), reach))
    named = values.join(groups, values["value"] == groups["node"], "left").select(
        "value", "own_first", F.coalesce("component", "value").alias("component"))
    several = groups.select("component").distinct()
    firsts = cut(named.join(several, "component").groupBy("component").agg(F.min("own_first").alias("first")))
    named = named.join(beside(firsts, firsts.count()), "component", "left").select(
        "value", F.coalesce("first", "own_first").alias("first"))
    return marked.join(named, "value")


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                   reach: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest key.

    Where several texts of a component share that key, one of them stays; texts of different
    components all stay, whatever their keys. Rows without a key cannot be compared and stay.
    """
    found = _grouped(docs, key, text, words, reach)
    dropped = found.where((F.col("key") != F.col("first.key")) | (F.col("text_hash") != F.col("first.text_hash"))).select(
        F.col("key").alias("__copy"), F.col("text_hash").alias("__copy_text")).distinct()
    same = (docs[key] == dropped["__copy"]) & (F.xxhash64(docs[text]) == dropped["__copy_text"])
    return one_per_text(docs.join(dropped, same, "left_anti"), key, text)


def one_per_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each key and text, and all rows without a key.

    Rows without a key are numbered, so that they stay spread over the cluster.
    """
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    order = Window.partitionBy(key, "__text", "__alone").orderBy("__text")
    return docs.withColumn("__alone", alone).withColumn("__text", F.xxhash64(text)) \
        .withColumn("__row", F.row_number().over(order)).where(F.col("__row") == 1).drop("__row", "__text", "__alone")
