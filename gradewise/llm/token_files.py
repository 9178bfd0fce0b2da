"""Binary files of token ids that give any single document back without reading the rest.

A shard is a pair of files:

``<name>.bin``
    the documents' ids, each document compressed on its own with zstandard and a dictionary
    that all shards share. An id takes two bytes where all ids of the vocabulary fit,
    otherwise four, always little-endian.
``<name>.idx``
    8 bytes ``TOKENIDX``; little-endian: width of an id (4 bytes), number of documents n
    (8 bytes) and the first 32 bytes of the dictionary's SHA-256 as they are; then three
    arrays of 64-bit integers: n keys in ascending order, n + 1 byte offsets into ``.bin``,
    and n + 1 counts of ids before each document, from 0 within the shard.

``dictionary.zstd`` beside the shards holds the dictionary. It is trained on a bounded
sample and makes short documents, which hold too little to learn from, compress like long ones.

Files are written under a name of the attempt's own and renamed when complete, so a task
that is lost or runs twice leaves no half-written shard. ``manifest`` lists those that count.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradewise.llm.common import portions, saved, text_or_empty, uniform
from gradewise.llm.tokens import shared_encoder

MAGIC = b"TOKENIDX"
DICTIONARY_FILE = "dictionary.zstd"
DICTIONARY_BYTES = 64_000
#: Texts, and characters of all of them, that the dictionary is trained on.
SAMPLE_TEXTS, SAMPLE_LONGEST = 2_000, 5_000
LEVEL = 3
#: The id that ends each document.
END_ID = 2


def _place(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def _write(folder: str, name: str, data: bytes) -> None:
    store, base = _place(folder)
    part = f"{base}/_{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, f"{base}/{name}")


def _read(folder: str, name: str, begin: int = 0, size: int | None = None) -> bytes:
    store, base = _place(folder)
    with store.open_input_file(f"{base}/{name}") as source:
        source.seek(begin)
        return source.read(size)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary of up to an eighth of the samples' size, or one without content
    where zstandard finds the samples too few or without anything in common."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


class Shard:
    """Random access to the documents of one shard."""

    def __init__(self, folder: str, name: str):
        self.folder, self.name = folder, name
        raw = _read(folder, f"{name}.idx")
        if raw[:8] != MAGIC:
            raise ValueError(f"{name}.idx is not an index of token ids")
        self.width, count = int.from_bytes(raw[8:12], "little"), int.from_bytes(raw[12:20], "little")
        dictionary = _dictionary(folder, raw[20:52])
        self.reader = zstandard.ZstdDecompressor(**_compression(dictionary))
        numbers = np.frombuffer(raw, "<i8", offset=52)
        self.keys, self.offsets, self.starts = np.split(numbers, [count, 2 * count + 1])

    def _decode(self, data: bytes) -> np.ndarray:
        return np.frombuffer(self.reader.decompress(data), f"<u{self.width}").astype(np.uint32)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document; reads no other's bytes."""
        begin, end = self.offsets[i:i + 2].tolist()
        return self._decode(_read(self.folder, f"{self.name}.bin", begin, end - begin))

    def find(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, or None."""
        i = int(np.searchsorted(self.keys, key))
        return self.document(i) if i < len(self.keys) and self.keys[i] == key else None

    def documents(self) -> Iterator[np.ndarray]:
        """All documents in order, from one pass over the file."""
        store, base = _place(self.folder)
        with store.open_input_stream(f"{base}/{self.name}.bin", buffer_size=1 << 20) as source:
            for size in np.diff(self.offsets).tolist():
                yield self._decode(source.read(size))


@lru_cache(maxsize=2)
def _dictionary(folder: str, digest: bytes) -> bytes:
    data = _read(folder, DICTIONARY_FILE)
    if hashlib.sha256(data).digest() != digest:
        raise ValueError("the dictionary is not the one the shard was written with")
    return data


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every whole text and write its ids, with ``END_ID`` at the end, to ``folder``.

    Shards hold ascending ranges of keys, and ascending keys within. Returns the manifest:
    ``shard``, ``first_key``, ``documents``, ``tokens`` and ``start`` (ids of all shards
    before). A null or empty text has the end id alone. Rows that share a key are all
    written, next to one another; rows without a key are left out; an empty table gives an
    empty manifest. Other columns are not written.
    """
    spark = docs.sparkSession
    store, base = _place(folder)
    store.create_dir(base)
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
    encoder = shared_encoder(vocabulary)
    width = 2 if len(encoder.ends_word) <= 1 << 16 else 4
    known = docs.select("key").count()
    sample = docs.where((uniform("key", seed=9) < 2 * SAMPLE_TEXTS / max(known, 1)) & (F.length("text") <= SAMPLE_LONGEST)) \
        .select("text").limit(SAMPLE_TEXTS).toArrow()["text"].combine_chunks()
    ids, ends = encoder.encode(sample) if len(sample) else (np.zeros(0, np.uint32), np.zeros(1, np.int64))
    ids = ids.astype(f"<u{width}")
    dictionary = train_dictionary([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:]) if b > a])
    _write(folder, DICTIONARY_FILE, dictionary)
    digest = hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        writer = zstandard.ZstdCompressor(level=LEVEL, **_compression(dictionary))
        name = uuid.uuid4().hex
        store, base = _place(folder)
        part = f"{base}/_{name}.bin"
        keys, sizes, counts, out = [], [], [], None
        for batch in batches:
            done = 0
            for texts in portions(batch["text"]):
                out = out or store.open_output_stream(part)
                ids, ends = encoder.encode(texts)
                ids = np.insert(ids, ends[1:], END_ID).astype(f"<u{width}")
                ends = ends + np.arange(len(ends))
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    data = writer.compress(ids[a:b])
                    out.write(data)
                    sizes.append(len(data))
                counts.append(np.diff(ends))
                keys.append(batch["key"].slice(done, len(texts)).to_numpy())
                done += len(texts)
        if out is None:
            return
        out.close()
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        index = [keys, np.cumsum([0, *sizes]), np.concatenate([[0], np.cumsum(counts)])]
        head = MAGIC + width.to_bytes(4, "little") + len(keys).to_bytes(8, "little") + digest
        _write(folder, f"{name}.idx", head + b"".join(x.astype("<i8").tobytes() for x in index))
        store.move(part, f"{base}/{name}.bin")
        yield pa.RecordBatch.from_pydict({"shard": [name], "first_key": [int(keys[0])], "documents": [len(keys)],
                                          "tokens": [int(counts.sum())]})

    ordered = docs.repartitionByRange("key").sortWithinPartitions("key")
    shards = saved(ordered.mapInArrow(write, "shard string, first_key long, documents long, tokens long"), "token-shards")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame, key: str = "doc_id",
                     with_ids: bool = True) -> DataFrame:
    """The documents of all shards of a manifest: key, ``start`` (ids of all documents
    before), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, unless left out, ``ids``."""
    names = ["key", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist()):
                shard = Shard(folder, name)
                rows: list[tuple] = []
                held = 0
                for at, before, ids in zip(shard.keys.tolist(), shard.starts.tolist(), shard.documents()):
                    rows.append((at, start + before, len(ids), crc32(ids)) + ((ids.astype(np.int32),) if with_ids else ()))
                    held += len(ids) if with_ids else 1
                    if held > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return manifest.select("shard", "start").repartition("shard").mapInArrow(read, schema).withColumnRenamed("key", key)
