"""Fill-in-the-middle cuts and quality rules against plain versions, text by text."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gradewise.llm import infilling, quality_rules
from gradewise.llm.spelling import spelling_variants

# Made-up texts: odd line ends, marks, other scripts, repeated passages and very long ones.
TEXTS = ["", None, "\n", "\n\n\n", "one line", "a\nb\nc\n", "a\nb\nc", "é\nüß\n漢字\n\n🙂 end", "has <P> mark\nb\n", "x <S", "y>\n<\n",
         "<\nP>\n", "tab\tand\x0bfeed\x0c\r\nline\n", "   wide spaces　 stay\n" * 3, "same words again and again " * 9,
         "# $ % & | < > *\n" * 7, "long " * 60_000, "line of text\n" * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("ab é\n<PS>") for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "null key\nb\n", "x"), (3, "key again\nb\nc", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)


def plain_cut(key, text, seed, rate, suffix_first):
    """(n, form, prefix size, middle size, output) by slicing one text."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256((f"{seed}:{key}" if key is not None else str(seed)).encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 60])
def test_infilling_equals_slicing_and_restores(docs, rate):
    cut = infilling.fill_in_middle(docs, seed=7, rate=rate)
    got = Counter(map(tuple, cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output",
                                        infilling.restored()).collect()))
    expected = Counter((r["doc_id"], *plain_cut(r["doc_id"], r["text"] or "", 7, rate, 50), r["text"] or "") for r in docs.collect())
    assert got == expected
    assert {row[2] for row in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_infilling_moves_whole_parts():
    """Time goes with the bytes that are handled for each byte of a text; marks don't reach across texts."""
    # Made-up texts: the second begins with what would close a mark at the end of the first.
    texts = pa.array(["x <S", "> <P>", *["a line of text\n" * 40] * 5000])
    hashes = np.random.default_rng(1).integers(0, 2**32, (len(texts), 4))
    tracemalloc.start()
    cut = infilling.rearrange(texts, hashes, 100, 50)
    back = infilling.put_back(cut["output"], cut["form"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert back.equals(texts)
    assert peak < 5 * texts.nbytes


def plain_measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_rules_equal_plain_counts(docs):
    entries = quality_rules.ledger(docs)
    got = Counter(tuple(r)[:7] for r in entries.collect())
    assert got == Counter((r["doc_id"], *plain_measures(r["text"] or "")) for r in docs.collect())
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation_from_stored_bits(spark, docs):
    entries = quality_rules.ledger(docs)
    rows = entries.collect()
    for version, names in quality_rules.POLICIES.items():
        failing = {n: {i for i, r in enumerate(rows) if r["failed"] & quality_rules.bits([n])} for n in names}
        kept = quality_rules.judged(entries, version).where("kept").count()
        assert kept == len(rows) - len(set().union(*failing.values()))
        got = {r["rule"]: (r["failing"], r["alone"]) for r in quality_rules.ablation(entries, names).collect()}
        assert got == {n: (len(f), len(f - set().union(*[g for m, g in failing.items() if m != n]))) for n, f in failing.items()}


def edits(word, letters):
    """All strings one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b} \
        | {a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


@pytest.mark.parametrize("per_index", [20_000, 40])
def test_variants_equal_all_edits(spark, monkeypatch, per_index):
    from gradewise.llm import spelling
    monkeypatch.setattr(spelling.near_pairs, "__defaults__", (per_index,))
    rng, letters = random.Random(1), "abéÿ"
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(4, 9))): rng.choice([1, 2, 3, 4, 7, 15, 40, 90]) for _ in range(900)}
    words |= {"z" * 3000: 5, "z" * 3001: 11, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12}
    rows = [(w, i) for w, n in words.items() for i in range(n)] + [(None, 0), ("", 1)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, other int")).collect()}
    known = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    forms, near = {}, {}
    for w, n in known.items():
        near[w] = [v for v in (edits(w, letters) if len(w) < 100 else {"z" * 3000, "z" * 3001} - {w}) if v in known]
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        forms[w] = best if best and known[best] >= 2 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    assert got == {w: (forms[w], root(w), n, len(near[w]), known.get(forms[w])) for w, n in known.items()}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
