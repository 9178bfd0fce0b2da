"""Token ids, packed sequences and token files: exact round trips."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gradewise.llm import packing, token_files
from gradewise.llm.tokens import WordEncoder, vocabulary_path

ODD = ["", " \n\t", None, "it's <|endoftext|> x<|endoftext|>.", "<|ENDOFTEXT|>", "don't!! can't... é é. É. İstanbul ǅ ﬁ,",
       "a\u2003b\u00a0.\u2029c", "1,234.5% 'll 'LL's ''s", "ab'.c' d.'s", "\x1c a\x85b", "ßẞ. ŉ ΑΣ. Σ,", "日本語。 かな, ٣٤. ½! x²,",
       "a|>b |> <| x|>", "\u0301. a \u0301b =\u0338", "ÀȨ\u0301. ø÷×. ª º µ.", "x" * 5000, "word, " * 9000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def made_up(count):
    rng = random.Random(5)
    parts = ["the", "Tion", "er", "é", "ü", ",", ". ", " ", "\n", "'s", "'", "9", "<", "|", ">", "-", "ñ", "ſ", "\u0301"]
    return ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(count)]


def test_encoder_equals_library(library):
    texts = ODD + made_up(2000)
    for remembered in (1_000_000, 300):
        encoder = WordEncoder(vocabulary_path(), remembered)
        assert encoder.by_word
        ids, ends = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [ids_of(library, t) for t in texts]
        part, ends = encoder.encode(pa.array(texts).slice(3, 2))
        assert part.tolist() == ids_of(library, texts[3]) + ids_of(library, texts[4])


def test_packing_round_trip(spark, library):
    texts = ODD + made_up(1500)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 2)], "doc_id long, text string, offset int")
    packed = packing.pack(packing.token_pieces(df, vocabulary_path(), capacity=300), capacity=300)
    rows = packed.collect()
    rebuilt = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
        if r["doc_id"] != 7:
            assert r["start"] == len(rebuilt.get(r["doc_id"], []))
        rebuilt.setdefault(r["doc_id"], []).extend(r["ids"])
    assert rebuilt == {i: (ids_of(library, t) + [1]) * (1 + (i == 7)) for i, t in enumerate(texts)}
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in bins.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 300
    total = sum(r["length"] for r in rows)
    assert len(bins) <= -(-total // 300) + 2
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert all(whole[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == r["ids"] for r in rows)


def best_pairs(lengths, capacity):
    """Fewest bins for items of which no three fit together."""
    left, bins = sorted(lengths), 0
    while left:
        largest = left.pop()
        partner = next((i for i in range(len(left) - 1, -1, -1) if left[i] + largest <= capacity), None)
        if partner is not None:
            left.pop(partner)
        bins += 1
    return bins


def test_large_items_are_matched_best():
    rng = np.random.default_rng(6)
    for _ in range(50):
        lengths = rng.integers(34, 101, rng.integers(1, 60))
        plan = packing.plan_packing(np.bincount(lengths, minlength=101), 100)
        assert plan.sequences == best_pairs(lengths.tolist(), 100)


def test_token_files_round_trip(spark, library, scratch):
    texts = ODD + made_up(1500)
    df = spark.createDataFrame([(5 * i - 40, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)], "doc_id long, text string, start int")
    manifest = token_files.write_token_files(df.repartition(5), scratch, vocabulary_path())
    expected = [ids_of(library, t) + [2] for t in texts]
    rows = token_files.read_token_files(spark, scratch, manifest).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows] == [
        (5 * i - 40, len(ids), crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(expected)]
    found = [token_files.Shard(scratch, r["shard"]).find(35) for r in manifest.collect()]
    assert [f.tolist() for f in found if f is not None] == [expected[15]]


def test_token_files_of_no_documents(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_token_files(df, scratch, vocabulary_path())
    assert token_files.read_token_files(spark, scratch, manifest).count() == 0
    assert packing.pack(packing.token_pieces(df, vocabulary_path())).count() == 0


def test_small_samples_have_a_dictionary_too():
    """Few short made-up texts with words in common are enough; none or single bytes are not."""
    rng = np.random.default_rng(3)
    words = [rng.integers(0, 49_000, 6).astype("<u2").tobytes() for _ in range(30)]
    samples = [b"".join(words[i] for i in rng.integers(0, 30, 40)) for _ in range(30)]
    dictionary = token_files.train_dictionary(samples)
    assert 0 < len(dictionary) <= sum(map(len, samples)) // 8
    assert token_files.train_dictionary([]) == token_files.train_dictionary([b"a"]) == b""
