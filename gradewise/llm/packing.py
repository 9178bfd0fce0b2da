"""Packing documents into training sequences of a fixed number of tokens.

Only how many pieces of each length there are matters for how well they fit together, and
there are no more lengths than tokens in a sequence. So the plan is made on those counts: it
covers all documents at once, however many there are, and takes the driver a few thousand
numbers. Pieces longer than a third of a sequence, of which at most two fit, are matched
first, each with the largest partner that still fits; shorter ones then fill the gaps, the
longest first and each into the tightest gap. Spark counts the lengths, numbers the pieces
of each length, and looks their places up in the plan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradewise.llm.common import cut, portions
from gradewise.llm.tokens import shared_encoder

CAPACITY = 4_096
#: The id that ends each document.
END_ID = 1
#: Pieces of one length are numbered in so many independent groups, so that a length that
#: a third of all pieces share is no single task's work.
GROUPS = 32


@dataclass
class Plan:
    """Where pieces go: for each length, runs of pieces numbered from ``first`` on that have
    the same ``offset`` in successive sequences from ``sequence`` on.

    The arrays are sorted by length and first number.
    """
    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its length and number within it."""
        shift = np.int64(1) << 45
        run = np.searchsorted(self.length * shift + self.first, length * shift + number, side="right") - 1
        return self.sequence[run] + number - self.first[run], self.offset[run]


class _Bins:
    """Sequences being filled, kept as classes of equal ones by the gap they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_gap: dict[int, list[list]] = defaultdict(list)  # gap: [(contents, count), ...]
        self.room = np.zeros(capacity + 1, np.int64)  # how many sequences have each gap

    def add(self, contents: tuple[int, ...], count: int) -> None:
        if count:
            gap = self.capacity - sum(contents)
            self.by_gap[gap].append([contents, count])
            self.room[gap] += count

    def take(self, gap: int, most: int) -> tuple[tuple[int, ...], int]:
        """Up to ``most`` equal sequences with this gap."""
        contents, count = self.by_gap[gap][-1]
        taken = min(count, most)
        self.room[gap] -= taken
        if taken == count:
            self.by_gap[gap].pop()
        else:
            self.by_gap[gap][-1][1] -= taken
        return contents, taken

    def fill(self, length: int, count: int) -> None:
        """Put ``count`` pieces of a length into the tightest gaps, then into new sequences."""
        while count:
            fitting = np.flatnonzero(self.room[length:])
            gap = length + int(fitting[0]) if len(fitting) else self.capacity
            each = min(gap // length, count)
            contents, bins = self.take(gap, count // each) if len(fitting) else ((), count // each)
            self.add(contents + (length,) * each, bins)
            count -= each * bins


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """A plan for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = np.array(counts, np.int64)
    bins = _Bins(capacity)
    smallest = capacity // 3 + 1
    for length in range(capacity, smallest - 1, -1):
        while left[length]:
            partners = np.flatnonzero(left[smallest:min(length, capacity - length) + 1])
            if not len(partners):
                bins.add((length,), int(left[length]))
                left[length] = 0
                continue
            partner = smallest + int(partners[-1])
            pairs = int(left[length] // 2 if partner == length else min(left[length], left[partner]))
            if not pairs:  # one piece is left that only fits with its own kind
                others = partners[:-1]
                if len(others):
                    partner, pairs = smallest + int(others[-1]), 1
                else:
                    bins.add((length,), 1)
                    left[length] -= 1
                    continue
            bins.add((length, partner), pairs)
            left[length] -= pairs
            left[partner] -= pairs
    for length in range(smallest - 1, 0, -1):
        bins.fill(length, int(left[length]))

    runs, numbered, sequence = [], defaultdict(int), 0
    for gap in sorted(bins.by_gap):
        for contents, count in bins.by_gap[gap]:
            offset = 0
            for length in contents:
                runs.append((length, numbered[length], sequence, offset))
                numbered[length] += count
                offset += length
            sequence += count
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(*runs, sequences=sequence)


def pack(pieces: DataFrame, length: str = "length", key: tuple[str, ...] = ("doc_id", "piece"),
         capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``length`` must lie between 1 and ``capacity``. Offsets of a sequence's pieces follow on
    one another from 0. ``key`` only spreads rows and orders them; repeated rows each get a
    place. Columns named like the two new ones are replaced, others stay.
    """
    pieces = cut(pieces.drop("sequence_id", "offset", "__group", "__number")
                 .withColumn("__group", F.pmod(F.xxhash64(*key), F.lit(GROUPS)).cast("int")))
    found = pieces.groupBy(F.col(length).alias("length"), "__group").count().toArrow()
    sizes = np.zeros((capacity + 1, GROUPS), np.int64)
    sizes[found["length"].to_numpy(), found["__group"].to_numpy()] = found["count"].to_numpy()
    before = np.cumsum(sizes, axis=1) - sizes
    plan = plan_packing(sizes.sum(axis=1), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch[length].to_numpy().astype(np.int64)
            number = batch["__number"].to_numpy() - 1 + before[size, batch["__group"].to_numpy()]
            sequence, offset = plan.places(size, number)
            kept = [name for name in batch.schema.names if name not in ("__group", "__number")]
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in kept], pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])

    order = Window.partitionBy(length, "__group").orderBy(*key)
    numbered = pieces.withColumn("__number", F.row_number().over(order))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "__group")
    return numbered.mapInArrow(place, f"{kept}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Each document's token ids, with ``END_ID`` at the end, cut into pieces that fit.

    Columns: key, ``piece`` from 0, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, unless left
    out, ``ids``. Only documents longer than ``capacity`` have several pieces, all but the
    last of them full. A null or empty text has the end id alone. Other columns are dropped.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            done = 0
            for texts in portions(batch["text"]):
                ids, ends = encoder.encode(texts)
                ids = np.insert(ids, ends[1:], END_ID)
                ends = ends + np.arange(len(ends))
                count = -(-np.diff(ends) // capacity)
                owner = np.repeat(np.arange(len(texts)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                first = ends[owner] + piece * capacity
                last = np.minimum(first + capacity, ends[owner + 1])
                columns = [batch["key"].take(pa.array(owner + done)), pa.array(piece.astype(np.int32)),
                           pa.array(piece * capacity), pa.array(last - first),
                           pa.array([crc32(ids[a:b]) for a, b in zip(first, last)], pa.int64())]
                names = ["key", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)),
                                                            pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(texts)

    schema = "key long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")) \
        .mapInArrow(encode, schema).withColumnRenamed("key", key)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id`` and its ``ids``, piece after piece."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
