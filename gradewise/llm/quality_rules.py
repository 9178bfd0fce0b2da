"""Quality rules whose outcomes are stored once and judged by any policy later.

Measuring texts is what costs. It is done once: the ledger keeps every measurement and one bit
for each rule that a document fails. A policy is a set of rules with a version; applying one,
or asking what another would have kept, only compares bits and reads no text again.

Null texts count as empty. Every row of the table has its own row in the ledger, repeated
ones too.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import portions, text_or_empty

#: Repetition is looked for in windows of so many words.
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A condition, as SQL over the measurements, under which a document fails."""
    name: str
    fails: str


#: A rule's place in this list is its bit in stored ledgers: only add rules at the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 5 AND 10 * n_dup_lines > 4 * n_lines"),
    Rule("short_words", "n_words >= 10 AND word_chars < 2 * n_words"),
    Rule("long_words", "n_words >= 10 AND word_chars > 40 * n_words"),
)
BASE_RULES = ("few_words", "repeated_words")
#: The rules of each policy version. Versions in use are never changed, only followed by new ones.
POLICIES = {1: BASE_RULES, 2: tuple(r.name for r in RULES)}


def bits(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    place = {r.name: 1 << i for i, r in enumerate(rules)}
    return reduce(int.__or__, (place[n] for n in names), 0)


def repeated(words: pa.Array, text_of: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window that its text has twice or more.

    Windows are compared by 64-bit sums of random numbers drawn per word and place, so that
    no text can be written to collide.
    """
    if len(words) < WINDOW:
        return np.zeros(len(words), bool)
    ids = words.dictionary_encode()
    draw = np.random.default_rng(5)
    count = len(words) - WINDOW + 1
    number = ids.indices.to_numpy()
    key = draw.integers(0, 2 ** 64, int(text_of[-1]) + 1, np.uint64)[text_of[:count]]
    for i in range(WINDOW):
        key = key + draw.integers(0, 2 ** 64, len(ids.dictionary), np.uint64)[number[i:i + count]]
    inside = np.flatnonzero(text_of[:count] == text_of[WINDOW - 1:])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    change = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + WINDOW, minlength=len(words) + 1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Each text's measurements. Words are runs of anything but ASCII white space."""
    def count(text_of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_of, weights, len(texts)).astype(np.int64)

    split = pc.ascii_split_whitespace(texts)
    words, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    words, text_of = words.filter(filled), text_of[filled.to_numpy(zero_copy_only=False)]
    lines = pc.split_pattern(texts, "\n")
    line_of = pc.list_parent_indices(lines).to_numpy()
    line, written = lines.flatten(), pc.match_substring_regex(lines.flatten(), r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    known = line.dictionary_encode()
    pairs = (line_of.astype(np.int64) * max(len(known.dictionary), 1) + known.indices.to_numpy())[written]
    different = np.unique(pairs) // max(len(known.dictionary), 1)
    n_lines = count(line_of[written])
    letters = pc.utf8_length(words).to_numpy()
    symbols = pc.subtract(pc.binary_length(texts), pc.binary_length(pc.replace_substring_regex(texts, "[#*$%&|<>]", "")))
    return {"n_words": count(text_of), "word_chars": count(text_of, letters), "n_symbols": symbols.to_numpy().astype(np.int64),
            "n_lines": n_lines, "n_dup_lines": n_lines - count(different),
            "n_repeat_words": count(text_of, repeated(words, text_of))}


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its key, all measurements, and ``failed`` with the bits of the rules it fails."""
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in portions(batch["text"]):
                yield pa.RecordBatch.from_pydict({"key": batch["key"].slice(done, len(texts)), **measure(texts)})
                done += len(texts)

    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    measured = rows.mapInArrow(transform, f"key {docs.schema[key].dataType.simpleString()}, "
                                          + ", ".join(f"{m} long" for m in MEASURES))
    failed = " | ".join(f"IF({r.fails}, {1 << i}L, 0L)" for i, r in enumerate(rules))
    return measured.withColumn("failed", F.expr(failed)).withColumnRenamed("key", key)


def fails(names: Sequence[str], failed: str | Column = "failed", rules: Sequence[Rule] = RULES) -> Column:
    """Whether a document of the ledger fails any of the named rules."""
    return (F.col(failed) if isinstance(failed, str) else failed).bitwiseAND(F.lit(bits(names, rules))) != 0


def ablation(entries: DataFrame, names: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy does: documents ``failing`` it, and failing it ``alone``, which
    the policy would keep without that rule.

    Documents are first counted by their pattern of failures, of which there are few.
    """
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(bits(names, rules))).alias("pattern")).agg(
        F.count(F.lit(1)).alias("documents"))
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(bits([n], rules)).alias("bit")) for n in names]))
    hit, alone = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0, F.col("pattern") == F.col("r.bit")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    return patterns.select("*", each.alias("r")).groupBy("r.rule").agg(total(hit).alias("failing"), total(alone).alias("alone"))


def judged(entries: DataFrame, version: int = max(POLICIES), policies: Mapping[int, Sequence[str]] = POLICIES) -> DataFrame:
    """The ledger with ``kept``: whether a document passes every rule of the policy."""
    return entries.withColumn("kept", ~fails(policies[version]))
