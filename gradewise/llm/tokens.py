"""Fast exact encoding of whole texts with a vocabulary file of the ``tokenizers`` library.

The vocabulary this module serves drops white space and encodes every run between two
white-space characters on its own. So a text's ids are the ids of its words one after
another, and a word met before need not be encoded again. Every id still comes from the
library; this module only finds the words, remembers their ids and joins them with numpy.

``WordEncoder`` checks that the vocabulary has this property before it relies on it, and
encodes whole texts one by one where it has not.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 700_000
BYTES_PER_STEP = 6_000_000
WORDS_PER_CALL = 2_000
WORD_END = "</w>"

SPACES = b" \t\n\r\x0b\x0c"
# Letters and digits are never joined with the marks beside them, and neither with white
# space. An apostrophe may begin a contraction, "<|" and "|>" a special token, and a byte
# above 127 may belong to anything, so those stay with what they touch.
WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARK_BYTES = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
SPACE, WORD, MARK, OTHER = 0, 1, 2, 3
# Letters that stay as they are when they are composed or lower-cased.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-Þß-öø-ÿ]+")


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    for kind, members in ((SPACE, SPACES), (WORD, WORD_BYTES), (MARK, MARK_BYTES)):
        kinds[list(members)] = kind
    return kinds


KINDS = _byte_kinds()
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> "WordEncoder":
    """One encoder for all tasks of a Python worker, so that they share known words."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes batches of texts; ids equal ``Tokenizer.encode(text, add_special_tokens=False)``.

    At most ``remembered`` words are kept; when more are met the memory starts anew,
    which costs time but never changes an id.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for word, i in vocabulary.items() if word.endswith(WORD_END)]] = True
        self.by_word = self._encodes_by_word()
        self._forget()

    def _encodes_by_word(self) -> bool:
        """Whether words are encoded on their own, in lower case and apart from marks."""
        words = ["ab", "1", "'s", "c", ",", "d", "-", "eé", "'ll", "ü"]
        parts = [i for w in words for i in self._library_ids(w)]
        joined = ("ab1's c,d-eé 'll ü", "AB1's\nC,\tD- eé\r'll \x0b\x0cü")
        return all(self._library_ids(text) == parts for text in joined)

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(1 << 20, np.uint32)
        self.used = 0
        self.start = np.zeros(1 << 18, np.int64)
        self.size = np.zeros(1 << 18, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one text after another, and the offsets between texts.

        A null text counts as empty and has no ids.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.by_word:
            each = [self._library_ids(t) for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, each)])
            return np.fromiter((i for ids in each for i in ids), np.uint32, int(ends[-1])), ends
        _, offsets, data = texts.buffers()
        cuts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[cuts[0]:cuts[-1]]
        cuts = cuts - cuts[0]
        ids, ends, total, begin = [np.zeros(0, np.uint32)], np.zeros(len(cuts), np.int64), 0, 0
        while begin < len(data):
            end = _next_gap(data, begin + BYTES_PER_STEP)
            first, last = np.searchsorted(cuts, (begin, end))
            inner = cuts[first:last] - begin
            some, before = self._encode_bytes(data[begin:end], inner)
            ids.append(some)
            ends[first:last] = total + before
            total += len(some)
            begin = end
        ends[np.searchsorted(cuts, len(data)):] = total
        return np.concatenate(ids), ends

    def _encode_bytes(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``data``, and how many of them come before each byte of ``cuts``."""
        kinds = KINDS[data]
        begins = np.empty(len(data), bool)
        begins[0] = True
        # A word begins after white space, and where letters or digits meet marks.
        np.equal(kinds[1:] ^ kinds[:-1], WORD ^ MARK, out=begins[1:])
        begins[1:] |= kinds[:-1] == SPACE
        begins[cuts] = True
        ink = kinds != SPACE
        begins &= ink
        at = np.flatnonzero(begins)
        kept = data[ink]
        if b"<|" not in data.tobytes():
            kept = LOWER[kept]
        starts = np.flatnonzero(begins[ink])
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(kept)).astype(np.int32)), pa.py_buffer(kept))
        coded = words.dictionary_encode()
        slots = self._slots(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        slots = slots[coded.indices.to_numpy()]
        sizes = self.size[slots]
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        where = np.repeat(self.start[slots] - before[:-1], sizes) + np.arange(before[-1])
        return self.flat[where], before[np.searchsorted(at, cuts)]

    def _slots(self, words: list[str]) -> np.ndarray:
        """Where the ids of each of these distinct words are kept."""
        slots = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(slots < 0)
        if len(missing) and len(self.known) + len(missing) > self.remembered:
            self._forget()
            missing = np.arange(len(words))
        if len(missing):
            self._learn([words[i] for i in missing])
            slots = np.fromiter((self.known[w] for w in words), np.int64, len(words))
        return slots

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if PLAIN_WORD.fullmatch(w)]
        others = [w for w in words if not PLAIN_WORD.fullmatch(w)]
        for begin in range(0, len(plain), WORDS_PER_CALL):
            some = plain[begin:begin + WORDS_PER_CALL]
            ids = np.array(self._library_ids(" ".join(some)), np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                self._store(some, ids, np.diff(ends, prepend=0))
            else:
                others += some
        if others:
            each = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            sizes = np.fromiter(map(len, each), np.int64, len(each))
            self._store(others, np.fromiter((i for ids in each for i in ids), np.uint32,
                                            int(sizes.sum())), sizes)

    def _store(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        first = len(self.known)
        self.flat = _room(self.flat, self.used + len(ids))
        self.start = _room(self.start, first + len(words))
        self.size = _room(self.size, first + len(words))
        self.flat[self.used:self.used + len(ids)] = ids
        self.start[first:first + len(words)] = self.used + np.cumsum(sizes) - sizes
        self.size[first:first + len(words)] = sizes
        self.known.update(zip(words, range(first, first + len(words))))
        self.used += len(ids)


def _room(values: np.ndarray, needed: int) -> np.ndarray:
    """``values``, with its length doubled until ``needed`` fit."""
    length = len(values)
    while length < needed:
        length *= 2
    return values if length == len(values) else np.resize(values, length)


def _next_gap(data: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that follows white space, or the end."""
    while at < len(data):
        gaps = np.flatnonzero(KINDS[data[at - 1:at + 4095]] == SPACE)
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return len(data)
