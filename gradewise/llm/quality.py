"""Text quality by a vote of the most similar labelled texts.

A text becomes a row of term shares: pairs of neighbouring characters (letters, and classes
of everything else), groups of four bytes in hashed buckets, which tell the letters of every
script apart, and words that repeat the word before them. A truncated singular value
decomposition of a bounded labelled sample gives latent axes; the sample's own positions on
them are sent to every task. Each text is compared with all of them by cosine, in blocks,
and its most similar neighbours vote with weights that grow with similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewise.llm.common import portions

#: Labelled texts of either class that are fitted on and vote.
SAMPLE_PER_CLASS = 1_500
AXES = 48
NEIGHBOURS = 15
SHARPNESS = 8
BLOCK = 1_024


def _symbols() -> np.ndarray:
    """A number below 40 for each byte: letters apart, all else by class."""
    symbols = np.full(256, 39)  # bytes of letters beyond ASCII
    symbols[:128] = 38  # other marks and control characters
    symbols[list(b"abcdefghijklmnopqrstuvwxyz")] = np.arange(26)
    for number, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",",
                                      b"|", b"'\"", b"!?", b"-_", b"()[]{}", b"<>/\\"), 26):
        symbols[list(members)] = number
    return symbols


SYMBOLS = _symbols()
KINDS = 40
PAIRS = KINDS * KINDS
#: Buckets of byte groups, and the odd factor that deals groups into them.
GROUPS = 1 << 10
FACTOR = np.uint32(0x9E3779B1)
TERMS = PAIRS + GROUPS + 2
#: Steps that turn a random subspace into the leading axes.
AXIS_STEPS = 12


def group_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes from each place on, but for the last three."""
    if len(data) < 4:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    code = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return (code * FACTOR >> np.uint32(32 - GROUPS.bit_length() + 1)).astype(np.int64)


def term_shares(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of each term's share, so that rows have length 1.

    Texts that are null or shorter than two characters have only zeros.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[cuts[0]:cuts[-1]]
    cuts = cuts - cuts[0]
    symbols, groups = SYMBOLS[data], group_buckets(data)
    pairs = symbols[:-1] * KINDS + symbols[1:]
    shares = np.zeros((len(texts), TERMS), np.float32)
    for i, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        if end - begin > 1:
            shares[i, :PAIRS] = np.bincount(pairs[begin:end - 1], minlength=PAIRS) / (end - begin - 1)
        if end - begin > 3:
            shares[i, PAIRS:-2] = np.bincount(groups[begin:end - 3], minlength=GROUPS) / (end - begin - 3)
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    ends = split.offsets.to_numpy()
    ends = ends - ends[0]
    same = np.zeros(len(words) + 1, np.int64)
    if len(words) > 1:
        same[2:] = np.cumsum(pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
    count = np.diff(ends)
    repeated = (same[ends[1:]] - same[np.minimum(ends[:-1] + 1, ends[1:])]) / np.maximum(count - 1, 1)
    shares[:, -2], shares[:, -1] = repeated, 1 - repeated
    shares[np.diff(cuts) < 2] = 0
    return np.sqrt(shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-12))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def leading_axes(rows: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """The first right singular vectors of ``rows``, as columns, by subspace iteration."""
    axes = np.random.default_rng(seed).standard_normal((rows.shape[1], count + 8)).astype(np.float32)
    for _ in range(AXIS_STEPS):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return axes @ turn[:count].T


@dataclass
class NeighbourVote:
    """Latent axes and the labelled positions that vote."""
    weights: np.ndarray
    axes: np.ndarray
    positions: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(cls, sample: pa.Table, axes: int = AXES) -> "NeighbourVote":
        """Fit on a table of ``text`` and ``label`` (0 or 1). Without rows all scores are 0.5."""
        labels = sample["label"].to_numpy().astype(np.float32)
        terms = [term_shares(p) for p in portions(sample["text"].combine_chunks())] if len(labels) else []
        terms = np.concatenate(terms) if terms else np.zeros((0, TERMS), np.float32)
        seen = np.count_nonzero(terms, axis=0)
        weights = (np.log((1 + len(terms)) / (1 + seen)) + 1).astype(np.float32)
        weighted = terms * weights
        vectors = leading_axes(weighted, axes)
        return cls(weights, vectors, _unit(weighted @ vectors), labels, float(labels.mean()) if len(labels) else 0.5)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The neighbours' weighted share of label 1; the sample's own share for empty texts."""
        result = np.full(len(texts), self.prior)
        if not len(self.labels):
            return result
        done = 0
        for part in portions(texts):
            terms = term_shares(part)
            for begin in range(0, len(part), BLOCK):
                block = terms[begin:begin + BLOCK]
                cosine = _unit(block * self.weights @ self.axes) @ self.positions.T
                nearest = min(NEIGHBOURS, cosine.shape[1])
                near = np.argpartition(-cosine, nearest - 1, axis=1)[:, :nearest]
                weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6).astype(np.float64) ** SHARPNESS
                vote = (weight * self.labels[near]).sum(1) / weight.sum(1)
                at = done + begin + np.arange(len(block))
                result[at] = np.where(block.any(axis=1), vote, self.prior)
            done += len(part)
        return np.clip(result, 0.0, 1.0)

    def column(self, text: str | Column) -> Column:
        """The score of each whole text; null counts as empty."""
        @F.arrow_udf("double")
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for some in texts:
                yield pa.array(self.scores(some))

        return score(F.col(text) if isinstance(text, str) else text)
