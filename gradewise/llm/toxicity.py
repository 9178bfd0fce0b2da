"""Toxicity by a bidirectional gated recurrent network with attention pooling, in numpy.

A word enters the network as the sum of a vector of its own, if it was met in several fitted
texts, and the mean vector of its character groups, so unseen forms of a known stem are
recognised. Two gated recurrent layers
read windows of words in both directions, attention weighs the words of a window, and a
text's score is that of its most toxic window. All overlapping windows of every text are
scored, however long it is; each begins half a window after the one before it, so one of them
holds any passage of up to 20 words whole.

Only whole texts are labelled, so fitting has to find out which window makes a text toxic:
it starts with the window whose words and character groups are most over-represented in
toxic texts, and then takes the window that the network itself finds most toxic. The same
surplus is the first component that vectors start with, so that few labelled texts are enough
to learn from. A part of the sample is kept back to turn the network's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewise.llm.common import portions

#: Labelled texts of either class that the network is fitted on.
SAMPLE_PER_CLASS = 2_000
WINDOW, STRIDE = 40, 20
INPUTS, UNITS, ATTENTION = 16, 8, 8
BUCKETS = 1 << 16
#: Fitted texts that a word has to occur in to get a vector of its own.
KNOWN_TEXTS = 3
CHARACTER_GROUPS = (3, 5)
EPOCHS = 10
#: Texts learnt from at once: a tenth of the sample within these bounds.
SMALLEST_BATCH, BATCH = 25, 100
#: Share of the sample that scores are calibrated on, if it holds enough toxic texts.
CALIBRATION_SHARE, FEWEST_CALIBRATED = 0.15, 10
#: Epochs that begin by choosing each text's window anew.
REFRESHED = (2, 4, 7)
WINDOWS_PER_STEP = 1_024
WORDS_PER_STEP = 30_000

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'")] = True
WORD_BYTES[128:] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
EDGE = 1  # a byte that stands before and after each word
FACTOR = np.uint64(0x9E3779B97F4A7C15)
POWERS = FACTOR ** np.arange(1, 65, dtype=np.uint64)


def find_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the words of all texts as numbers of those, and
    where each text begins and ends among them. Marks and white space only separate."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[cuts[0]:cuts[-1]]
    cuts = cuts - cuts[0]
    ink = WORD_BYTES[data]
    begins = ink.copy()
    begins[1:] &= ~ink[:-1]
    edges = cuts[:-1][np.diff(cuts) > 0]
    begins[edges] = ink[edges]
    starts = np.flatnonzero(begins[ink])
    kept = LOWER[data[ink]]
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(kept)).astype(np.int32)), pa.py_buffer(kept)])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(np.flatnonzero(begins), cuts)


def word_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code for each word, the buckets of its character groups, and where each word's
    groups begin among them."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(words)), sizes)
    letters = np.full(len(data) + 2 * len(words), EDGE, np.uint64)
    letters[np.arange(len(data)) + 2 * owner + 1] = data
    starts = offsets[:-1] - offsets[0] + 2 * np.arange(len(words))
    sizes = sizes + 2
    ends = starts + sizes
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    own = np.add.reduceat((letters + np.uint64(7)) * POWERS[place % 64], starts) if len(words) else np.zeros(0, np.uint64)
    stop = np.repeat(ends, sizes)
    groups, owners = [], []
    for size in CHARACTER_GROUPS:
        if len(letters) < size:
            continue
        code = np.zeros(len(letters) - size + 1, np.uint64)
        for i in range(size):
            code = code * np.uint64(257) + letters[i:len(letters) - size + 1 + i]
        fits = np.flatnonzero(np.arange(len(code)) + size <= stop[:len(code)])
        groups.append(_bucket(code[fits] + np.uint64(size)))
        owners.append(fits)
    order = np.argsort(np.concatenate(owners), kind="stable") if owners else np.zeros(0, np.int64)
    at = np.concatenate(owners)[order] if owners else order
    return own, np.concatenate(groups)[order] if groups else order, np.searchsorted(at, starts)


def _bucket(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(29))) * FACTOR
    return (codes >> np.uint64(64 - int(np.log2(BUCKETS)))).astype(np.int32)


def window_words(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window; windows overlap and together
    hold every word. A text without words has none."""
    sizes = np.diff(cuts)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    first = cuts[:-1][text] + number * STRIDE
    return first, np.minimum(cuts[1:][text] - first, WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _layer(inputs: np.ndarray, recurrent: np.ndarray, mask: np.ndarray, order: range,
           steps: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer. ``inputs`` and the result have time first;
    ``steps`` collects what the way back needs."""
    units = recurrent.shape[0]
    state = np.zeros((inputs.shape[1], units), np.float32)
    states = np.empty((len(inputs), *state.shape), np.float32)
    for t in order:
        from_state = state @ recurrent
        gates = _sigmoid(inputs[t][:, :2 * units] + from_state[:, :2 * units])
        keep, reset = gates[:, :units], gates[:, units:]
        new = np.tanh(inputs[t][:, 2 * units:] + reset * from_state[:, 2 * units:])
        if steps is not None:
            steps.append((t, state, keep, reset, new, from_state[:, 2 * units:]))
        state = (new + keep * (state - new)) * mask[t]
        states[t] = state
    return states


def _layer_back(slopes: np.ndarray, recurrent: np.ndarray, mask: np.ndarray,
                steps: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of a layer's inputs and of its recurrent weights."""
    inputs = np.empty((len(slopes), slopes.shape[1], recurrent.shape[1]), np.float32)
    weights, carried = np.zeros_like(recurrent), np.zeros_like(slopes[0])
    for t, state, keep, reset, new, candidate in reversed(steps):
        slope = (slopes[t] + carried) * mask[t]
        to_new = slope * (1 - keep) * (1 - new * new)
        to_keep = slope * (state - new) * keep * (1 - keep)
        to_reset = to_new * candidate * reset * (1 - reset)
        inputs[t] = np.concatenate([to_keep, to_reset, to_new], axis=1)
        from_state = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
        weights += state.T @ from_state
        carried = slope * keep + from_state @ recurrent.T
    return inputs, weights


@dataclass
class ToxicityNetwork:
    """The network's weights. ``known`` holds the sorted codes of words that have a vector;
    row 0 of ``words`` stands for all others and stays zero."""
    known: np.ndarray
    words: np.ndarray
    groups: np.ndarray
    dense: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    moments: dict = field(default_factory=dict, repr=False)

    @classmethod
    def new(cls, random: np.random.Generator, known: np.ndarray) -> "ToxicityNetwork":
        def matrix(*shape: int, scale: float | None = None) -> np.ndarray:
            return (random.standard_normal(shape) * (scale or shape[0] ** -0.5)).astype(np.float32)

        dense = {"attention": matrix(2 * UNITS, ATTENTION), "attention_out": matrix(ATTENTION),
                 "out": matrix(2 * UNITS), "out_bias": np.full(1, -1.0, np.float32)}
        for side in ("ahead", "back"):
            dense |= {f"{side}_in": matrix(INPUTS, 3 * UNITS), f"{side}_state": matrix(UNITS, 3 * UNITS),
                      f"{side}_bias": np.zeros(3 * UNITS, np.float32)}
        words = matrix(len(known) + 1, INPUTS, scale=0.1)
        words[0] = 0
        return cls(known, words, matrix(BUCKETS, INPUTS, scale=0.1), dense)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """The row of each word's own vector, 0 for unknown words."""
        if not len(self.known):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        return np.where(self.known[at] == codes, at + 1, 0)

    def word_inputs(self, codes: np.ndarray, groups: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The input vector of each word from its code and buckets."""
        if not len(codes):
            return np.zeros((0, INPUTS), np.float32)
        sizes = np.diff(starts, append=len(groups))[:, None]
        return self.words[self.rows(codes)] + np.add.reduceat(self.groups[groups], starts) / sizes

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        d = self.dense
        hidden = np.tanh(states @ d["attention"])
        raw = np.where(mask[..., 0] > 0, hidden @ d["attention_out"], -1e9)
        share = np.exp(raw - raw.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbu->bu", share, states)
        return hidden, share, pooled, pooled @ d["out"] + d["out_bias"][0]

    def window_logits(self, words: pa.Array, index: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The network's output for windows over words numbered by ``index``."""
        d = self.dense
        into = np.concatenate([d["ahead_in"], d["back_in"]], axis=1)
        bias = np.concatenate([d["ahead_bias"], d["back_bias"]])
        known = [self.word_inputs(*word_buckets(words.slice(i, WORDS_PER_STEP))) @ into + bias
                 for i in range(0, len(words), WORDS_PER_STEP)]
        known = np.concatenate(known) if known else np.zeros((0, len(bias)), np.float32)
        result = np.empty(len(first), np.float32)
        steps = np.arange(WINDOW)[:, None]
        for begin in range(0, len(first), WINDOWS_PER_STEP):
            some = slice(begin, begin + WINDOWS_PER_STEP)
            mask = (steps < size[some]).astype(np.float32)[..., None]
            inputs = known[index[np.minimum(first[some] + steps, len(index) - 1)]]
            ahead = _layer(inputs[..., :3 * UNITS], d["ahead_state"], mask, range(WINDOW))
            back = _layer(inputs[..., 3 * UNITS:], d["back_state"], mask, range(WINDOW - 1, -1, -1))
            result[some] = self._pool(np.concatenate([ahead, back], axis=2), mask)[3]
        return result

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's most toxic window; 0 for a text without words."""
        results = [np.zeros(0)]
        for part in portions(texts):
            words, index, cuts = find_words(part)
            first, size, text = window_words(cuts)
            best = np.full(len(part), -np.inf)
            np.maximum.at(best, text, self.window_logits(words, index, first, size))
            results.append(np.where(np.isinf(best), 0.0, _sigmoid(self.slope * best + self.shift)))
        return np.concatenate(results)

    def column(self, text: str | Column) -> Column:
        """The score of each whole text, from 0 to 1; null counts as empty."""
        @F.arrow_udf("double")
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for some in texts:
                yield pa.array(self.scores(some))

        return score(F.col(text) if isinstance(text, str) else text)

    def learn(self, own: np.ndarray, groups: np.ndarray, owner: np.ndarray, windows: np.ndarray,
              mask: np.ndarray, labels: np.ndarray, rate: float, own_kept: np.ndarray) -> None:
        """One step on a batch of windows. ``windows`` numbers words, time first; ``owner``
        is the word of each character group."""
        d = self.dense
        sizes = np.bincount(owner, minlength=len(own)).astype(np.float32)[:, None]
        starts = np.searchsorted(owner, np.arange(len(own)))
        vectors = self.words[own] * own_kept + np.add.reduceat(self.groups[groups], starts) / sizes
        inputs = vectors[windows]
        ahead_steps, back_steps = [], []
        ahead = _layer(inputs @ d["ahead_in"] + d["ahead_bias"], d["ahead_state"], mask, range(WINDOW), ahead_steps)
        back = _layer(inputs @ d["back_in"] + d["back_bias"], d["back_state"], mask,
                      range(WINDOW - 1, -1, -1), back_steps)
        states = np.concatenate([ahead, back], axis=2)
        hidden, share, pooled, logits = self._pool(states, mask)

        miss = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        to_pooled = miss[:, None] * d["out"]
        to_share = np.einsum("bu,tbu->tb", to_pooled, states)
        to_raw = share * (to_share - (share * to_share).sum(axis=0))
        to_hidden = to_raw[..., None] * d["attention_out"] * (1 - hidden * hidden)
        to_states = share[..., None] * to_pooled + to_hidden @ d["attention"].T
        slopes = {"out": pooled.T @ miss, "out_bias": miss.sum(keepdims=True),
                  "attention": np.einsum("tbu,tba->ua", states, to_hidden),
                  "attention_out": np.einsum("tb,tba->a", to_raw, hidden)}
        to_inputs = 0
        for side, part, steps in (("ahead", slice(0, UNITS), ahead_steps), ("back", slice(UNITS, None), back_steps)):
            to_in, slopes[f"{side}_state"] = _layer_back(to_states[..., part], d[f"{side}_state"], mask, steps)
            slopes[f"{side}_in"] = np.einsum("tbi,tbg->ig", inputs, to_in)
            slopes[f"{side}_bias"] = to_in.sum(axis=(0, 1))
            to_inputs = to_inputs + to_in @ d[f"{side}_in"].T
        for name, slope in slopes.items():
            self._move(name, slope, rate)
        to_words = _sums(windows.ravel(), to_inputs.reshape(-1, INPUTS), len(own))
        self._move_rows("words", self.words, own, to_words * own_kept, rate)
        self._move_rows("groups", self.groups, groups, (to_words / sizes)[owner], rate)

    def _move(self, name: str, slope: np.ndarray, rate: float) -> None:
        """Adam with the usual decay rates."""
        mean, square, step = self.moments.get(name, (0.0, 0.0, 0))
        mean, square, step = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2, step + 1
        self.moments[name] = mean, square, step
        self.dense[name] -= (rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)

    def _move_rows(self, name: str, table: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Adagrad on the rows that a batch has used."""
        used, back = np.unique(rows, return_inverse=True)
        slopes = _sums(back, slopes, len(used))
        squares = self.moments.setdefault(name, np.full(len(table), 1e-8, np.float32))
        squares[used] += (slopes ** 2).mean(axis=1)
        table[used] -= 5 * rate * slopes / np.sqrt(squares[used])[:, None]


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` by row number."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


def _evidence(groups: np.ndarray, starts: np.ndarray, index: np.ndarray, cuts: np.ndarray, labels: np.ndarray,
              fitted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct word the number of fitted texts that hold it; for each word and each
    bucket of character groups, how far more toxic texts hold it than chance would explain."""
    word_hits = np.zeros((2, len(starts)))
    group_hits = np.zeros((2, BUCKETS))
    sizes = np.diff(starts, append=len(groups))
    for number in np.flatnonzero(fitted):
        held = np.unique(index[cuts[number]:cuts[number + 1]])
        pieces = sizes[held]
        at = np.arange(pieces.sum()) + np.repeat(starts[held] - (np.cumsum(pieces) - pieces), pieces)
        side = int(labels[number] > 0)
        word_hits[side, held] += 1
        group_hits[side, np.unique(groups[at])] += 1
    toxic = labels[fitted].mean()

    def surplus(hits: np.ndarray) -> np.ndarray:
        expected = toxic * hits.sum(axis=0)
        off = (hits[1] - expected) / np.sqrt(expected * (1 - toxic) + 1)
        return np.sign(off) * np.log1p(np.abs(off))

    return word_hits.sum(axis=0), surplus(word_hits), surplus(group_hits)


def fit(sample: pa.Table, epochs: int = EPOCHS, seed: int = 3) -> ToxicityNetwork:
    """Fit on a table of ``text``, ``label`` (0 or 1) and ``weight`` (the number of labelled
    texts that each stands for).

    With no toxic or no other texts to learn from, the untrained network is returned, whose
    scores are below one half.
    """
    random = np.random.default_rng(seed)
    labels = sample["label"].to_numpy().astype(np.float32)
    if not len(labels) or labels.min() == labels.max():
        network = ToxicityNetwork.new(random, np.zeros(0, np.uint64))
        network.dense["out"][:] = 0
        network.dense["out_bias"][:] = -3
        return network
    words, index, cuts = find_words(sample["text"].combine_chunks())
    codes, groups, starts = word_buckets(words)
    ends = np.append(starts[1:], len(groups))
    first, size, text = window_words(cuts)
    kept_back = random.random(len(labels)) < CALIBRATION_SHARE
    if min(labels[kept_back].sum(), (1 - labels[kept_back]).sum()) < FEWEST_CALIBRATED:
        kept_back[:] = False
    texts, by_word, by_group = _evidence(groups, starts, index, cuts, labels, ~kept_back)
    network = ToxicityNetwork.new(random, np.unique(codes[texts >= KNOWN_TEXTS]))
    own = network.rows(codes)
    network.words[own, 0], network.groups[:, 0] = by_word, by_group
    network.words[0] = 0
    evidence = np.maximum(by_word, np.maximum.reduceat(by_group[groups], starts))[index]
    steps = np.arange(WINDOW)[:, None]
    level = np.array([evidence[a:a + n].max() for a, n in zip(first, size)])
    fitted = ~kept_back[text]
    calm = np.flatnonzero(fitted & (labels[text] == 0))
    batch = min(max(len(labels) // 10, SMALLEST_BATCH), BATCH)
    for epoch in range(epochs):
        if epoch in REFRESHED:
            level = network.window_logits(words, index, first, size)
        order = np.lexsort((level, text))
        chosen = order[np.flatnonzero(np.diff(text[order], append=-1))]
        chosen = chosen[fitted[chosen]]
        chosen = np.concatenate([chosen, random.choice(calm, len(chosen) // 4)])
        chosen = random.permutation(chosen)
        rate = 0.01 * (1 - epoch / epochs) + 0.001
        for begin in range(0, len(chosen), batch):
            some = chosen[begin:begin + batch]
            mask = (steps < size[some]).astype(np.float32)[..., None]
            used, windows = np.unique(index[np.minimum(first[some] + steps, len(index) - 1)], return_inverse=True)
            pieces = ends[used] - starts[used]
            owner = np.repeat(np.arange(len(used)), pieces)
            at = np.arange(len(owner)) + np.repeat(starts[used] - (np.cumsum(pieces) - pieces), pieces)
            # Some words have to be told by their characters alone.
            kept = ((random.random(len(used)) > 0.5) & (own[used] > 0)).astype(np.float32)[:, None]
            network.learn(own[used], groups[at], owner, windows.reshape(WINDOW, -1), mask, labels[text[some]], rate, kept)
    network.moments = {}
    if kept_back.any():
        best = np.full(len(labels), -np.inf)
        side = ~fitted
        np.maximum.at(best, text[side], network.window_logits(words, index, first[side], size[side]))
        known = np.isfinite(best)
        weight = sample["weight"].to_numpy()[known] if "weight" in sample.column_names else np.ones(known.sum())
        network.slope, network.shift = _calibration(best[known], labels[known], weight)
    return network


def _calibration(logits: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn outputs into probabilities: a logistic regression whose
    targets keep away from 0 and 1, so that clean splits give finite weights."""
    target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    rows = np.stack([logits, np.ones(len(logits))], axis=1)
    slope = np.array([1.0, 0.0])
    for _ in range(100):
        guess = _sigmoid(rows @ slope)
        bend = (rows * (weight * guess * (1 - guess))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, rows.T @ (weight * (target - guess)))
        slope += step * min(1.0, 1 / (np.abs(step).max() + 1e-12))
    return max(float(slope[0]), 0.05), float(slope[1])
