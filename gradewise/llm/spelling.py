"""Spelling variants: words of a corpus one letter apart, grouped under their usual form.

Two words are near if one inserted, deleted or replaced code point turns one into the other.
That single error lies in one half of the word, so the other half matches exactly. Each index
task holds a part of the vocabulary as one text of delimited words, with the ranks of its
suffixes (an FM-index): the exact half selects an interval of suffixes, which is then extended
letter by letter across the other half, with one error allowed. Both directions are searched:
the words as they are for an exact end, and spelt backwards for an exact beginning.

An exact half has two letters at least, so words only need to meet those that share two letters
at that end. That deals the vocabulary into parts; crowded parts are split again, and every
portion of their words is looked up in every portion of their index. No task holds more than
about ``4 * WORDS_PER_INDEX`` words of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import beside, cut, saved, text_or_empty

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 5, 3
#: A usual form occurs at least so many times as often as its variant.
DOMINANCE = 2
WORDS_PER_INDEX = 20_000
#: Words are searched for in portions of about so many letters.
LETTERS_AT_ONCE = 100_000
BORDER = 0


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' code points one after another, and each word's length."""
    texts = words.to_pylist()
    return (np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.fromiter(map(len, texts), np.int64, len(texts)))


class WordIndex:
    """Ranks of all suffixes of ``|word|word|...|``, searched from right to left."""

    def __init__(self, words: pa.Array):
        points, lengths = code_points(words)
        self.alphabet = np.unique(points)
        borders = np.concatenate([[0], np.cumsum(lengths + 1)])
        text = np.full(borders[-1] + 1, BORDER, np.int64)
        text[np.delete(np.arange(len(text)), borders)] = np.searchsorted(self.alphabet, points) + 1
        self.size = len(text)
        suffixes = self._sorted_suffixes(text)
        self.before = text[suffixes - 1]
        rows = np.argsort(self.before, kind="stable")
        self.ranks = self.before[rows] * self.size + rows
        self.word_at = np.searchsorted(borders, suffixes)

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        rank, step = text + 1, 1
        while True:
            following = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])[:len(rank)]
            key = rank * (len(text) + len(rank) + 2) + following if step > 1 else rank * (rank.max() + 1) + following
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) > 0]))
            if rank[order[-1]] == len(text):
                return order
            step *= 2

    def symbols(self, points: np.ndarray) -> np.ndarray:
        """Code points as symbols of this index; one that it lacks becomes a symbol found nowhere."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, len(self.alphabet) + 1)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with ``symbol`` and go on as those from low to high."""
        return np.searchsorted(self.ranks, symbol * self.size + low), np.searchsorted(self.ranks, symbol * self.size + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that stands before some of its suffixes."""
        many = high - low > len(self.alphabet)
        few = np.flatnonzero(~many)
        sizes = (high - low)[few]
        rows = np.repeat(low[few] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        base = len(self.alphabet) + 2
        found = np.unique(np.repeat(few, sizes) * base + self.before[rows])
        every = (np.flatnonzero(many)[:, None] * base + np.arange(1, len(self.alphabet) + 1)).ravel()
        found = np.concatenate([found[found % base != BORDER], every])
        return found // base, found % base

    def one_error(self, words: pa.Array, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word's number and that of an indexed word one error away, where the last
        ``exact`` letters of the word match."""
        points, lengths = code_points(words)
        width = int(lengths.max(initial=0)) + 2
        # Letters from the last to the first, then the border before the word.
        letters = np.full((len(lengths), width), BORDER, np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths)
        letters[word, (np.cumsum(lengths)[word] - 1) - np.arange(len(points))] = self.symbols(points)
        query = np.arange(len(lengths))
        low, high = self.extend(np.zeros(len(query), np.int64), np.zeros(len(query), np.int64), np.full(len(query), self.size))
        branches = []
        for done in range(width):
            ready = np.flatnonzero(exact[query] <= done)
            q, lo, hi = query[ready], low[ready], high[ready]
            of, letter = self.choices(lo, hi)
            new_low, new_high = self.extend(letter, lo[of], hi[of])
            at_border = lengths[q] == done
            replaced = ~at_border[of] & (letter != letters[q[of], done])
            branches += [(q[of], np.full(len(of), done), new_low, new_high),  # the other word has a letter more
                         (q[of][replaced], np.full(replaced.sum(), done + 1), new_low[replaced], new_high[replaced]),
                         (q[~at_border], np.full((~at_border).sum(), done + 1), lo[~at_border], hi[~at_border])]
            low, high = self.extend(letters[query, done], low, high)
            going = (low < high) & (lengths[query] > done)
            query, low, high = query[going], low[going], high[going]
            if not len(query):
                break
        query, done, low, high = (np.concatenate(column) for column in zip(*branches))
        pairs = []
        while len(query):
            low, high = self.extend(letters[query, done], low, high)
            found = low < high
            ended = found & (lengths[query] == done)
            pairs.append((query[ended], self.word_at[low[ended]]))
            going = found & ~ended
            query, done, low, high = query[going], done[going] + 1, low[going], high[going]
        return tuple(np.concatenate(column) for column in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))


def words_of(docs: DataFrame, text: str = "text", *keep: str, min_length: int = 1) -> DataFrame:
    """One row per run of ``min_length`` letters or more of every whole text, as ``word`` with A-Z in lower case."""
    runs = F.regexp_extract_all(text_or_empty(text), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    word = F.col("word")  # most words are in lower case already, which is quick to see
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn(
        "word", F.when(word == F.lower("word"), word).otherwise(F.translate("word", UPPER, LOWER)))


def vocabulary(occurrences: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct words that are long and frequent enough, with their number ``n``."""
    return occurrences.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def near_pairs(words: DataFrame, per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """All ordered pairs (word, near) of distinct words of four letters or more that are one error apart."""
    shards = max(1, -(-words.count() // per_index))
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.right("word", F.lit(2)).alias("end")),
                              F.struct(F.lit(1).alias("side"), F.left("word", F.lit(2)).alias("end"))))
    dealt = words.select("word", sides.alias("s")).select(
        "word", "s.side", F.pmod(F.xxhash64("s.end"), F.lit(shards)).alias("shard"))
    parts = dealt.groupBy("side", "shard").agg(F.ceil(F.count(F.lit(1)) / (4 * per_index)).alias("parts"))
    mine, other = F.pmod(F.xxhash64("word"), F.col("parts")), F.col("other")
    meetings = dealt.join(beside(parts, 2 * shards), ["side", "shard"]).select(
        "side", "shard", "word", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    roles = F.inline(F.array(F.struct(F.lit(True).alias("indexed"), F.col("mine").alias("index"), other.alias("asking")),
                             F.struct(F.lit(False).alias("indexed"), other.alias("index"), F.col("mine").alias("asking"))))

    def search(group: pa.Table) -> pa.Table:
        indexed, side = group["indexed"].combine_chunks(), group["side"][0].as_py() if len(group) else 0
        words = group["word"].combine_chunks()
        known, asked = words.filter(indexed), words.filter(pa.compute.invert(indexed))
        pairs = [(asked.slice(0, 0), known.slice(0, 0))]
        if len(known) and len(asked):
            turned = (lambda a: pa.compute.utf8_reverse(a)) if side else (lambda a: a)
            index = WordIndex(turned(known))
            asked = asked.take(pa.compute.sort_indices(pa.compute.utf8_length(asked)))
            lengths = pa.compute.utf8_length(asked).to_numpy().astype(np.int64)
            begin = 0
            while begin < len(asked):  # words of about the same length together
                end = begin + max(1, int(np.searchsorted(lengths[begin:] * np.arange(1, len(asked) - begin + 1), LETTERS_AT_ONCE)))
                some, length = asked.slice(begin, end - begin), lengths[begin:end]
                a, b = index.one_error(turned(some), length // 2 if side else length - length // 2)
                pairs.append((some.take(pa.array(a)), known.take(pa.array(b))))
                begin = end
        return pa.table({name: pa.chunked_array([p[i] for p in pairs], pa.string()) for i, name in enumerate(("word", "near"))})

    return meetings.select("side", "shard", "word", roles).groupBy("side", "shard", "index", "asking").applyInArrow(
        search, "word string, near string").distinct()


def spelling_variants(occurrences: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: float = DOMINANCE) -> DataFrame:
    """Every frequent word with its usual form, from one row per occurrence.

    (word, form, root, n, n_near, form_n): ``form`` is the most frequent near word (of equals the
    first in code-point order) if it occurs ``dominance`` times as often, else null; ``root`` is where
    following forms ends, the word itself without one. Null and short words take no part; an
    empty table gives an empty result. ``min_length`` must be 4 or more.
    """
    if min_length < 4 or dominance <= 1:
        raise ValueError("words need four letters, and usual forms must be more frequent than variants")
    words = saved(vocabulary(occurrences, word, min_length, min_count), "vocabulary")
    best = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= F.lit(dominance) * F.col("n")
    found = cut(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return found.join(roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(found: DataFrame) -> DataFrame:
    """(word, root) for every word with a form. Each round doubles the steps taken; frequencies
    rise at every step, so chains are short and never closed."""
    steps = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps
