"""Toxicity and quality scores: held-out accuracy, slopes and odd texts."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from gradewise.llm import jobs, quality, sampling, toxicity

ODD = [None, "", " \n", "?!", "a", "x" * 200_000, "word " * 60_000, "é\x00\x1c"]


def area_under_curve(truth, scores):
    order = np.argsort(scores, kind="stable")
    rank = np.empty(len(order))
    rank[order] = np.arange(len(order))
    hits = truth.sum()
    return (rank[truth].sum() - hits * (hits - 1) / 2) / (hits * (len(truth) - hits))


@pytest.mark.parametrize("job, label, least", [(jobs.toxicity_scores, "toxic", 0.93), (jobs.quality_scores, "quality", 0.99)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = job(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", label).toArrow()
    truth, score = rows[label].to_numpy() > 0, rows["score"].to_numpy()
    assert area_under_curve(truth, score) > least
    assert (score >= 0).all() and (score <= 1).all()
    assert ((rows["predicted"].to_numpy() == 1) == truth).mean() > 0.95


def test_few_labels_are_enough_to_find_insults(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").toArrow()
    truth, score = rows["toxic"].to_numpy() > 0, rows["score"].to_numpy()
    assert area_under_curve(truth, score) > 0.75
    assert (score[truth] >= 0.3).mean() > 0.5 and (score[~truth] >= 0.3).mean() < 0.1


def test_sample_counts_repeated_keys_once(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (2, "c"), (3, None), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (2, 0), (3, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    rows = sampling.labelled_sample(docs, labels, "toxic", 10).to_pylist()
    assert sorted((r["text"], r["label"], r["weight"]) for r in rows) == [("", 0, 1.0), ("a", 1, 1.0), ("c", 0, 1.0)]


def sample(texts, labels):
    return pa.table({"text": pa.array(texts, pa.string()), "label": pa.array(labels, pa.int32())})


@pytest.mark.parametrize("fit", [toxicity.fit, quality.NeighbourVote.fit])
def test_odd_texts_and_samples(fit):
    texts = [f"fine words number {i} here" for i in range(60)] + [f"awful | {i} | $$$ nasty |" for i in range(60)]
    for fitted in (sample([], []), sample(["a b"], [1]), sample(texts, [0] * 60 + [1] * 60)):
        scores = fit(fitted).scores(pa.array(ODD, pa.string()))
        assert len(scores) == len(ODD) and np.isfinite(scores).all() and (scores >= 0).all() and (scores <= 1).all()
    scores = fit(sample(texts, [0] * 60 + [1] * 60)).scores(pa.array(["fine words number 99 here", "awful | 99 | $$$ nasty |"]))
    assert scores[1] > 0.5 > scores[0]


def plain_toxicity(network, text):
    """The score of one text, window by window and word by word."""
    words = [w.lower() for w in re.findall(rb"[0-9A-Za-z'\x80-\xff]+", text.encode())]
    inputs = [network.word_inputs(*toxicity.word_buckets(pa.array([w], pa.binary())))[0] for w in words]
    d, units = network.dense, toxicity.UNITS
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def states(side, window):
        state, found = np.zeros(units), []
        for x in window:
            given, carried = x @ d[f"{side}_in"] + d[f"{side}_bias"], state @ d[f"{side}_state"]
            keep, reset = np.split(sigmoid(given[:2 * units] + carried[:2 * units]), 2)
            state = keep * state + (1 - keep) * np.tanh(given[2 * units:] + reset * carried[2 * units:])
            found.append(state)
        return found

    best = -np.inf
    for begin in range(0, max(len(words) - toxicity.WINDOW + toxicity.STRIDE, 1), toxicity.STRIDE):
        window = inputs[begin:begin + toxicity.WINDOW]
        both = np.array([np.concatenate(pair) for pair in zip(states("ahead", window), states("back", window[::-1])[::-1])])
        share = np.exp(np.tanh(both @ d["attention"]) @ d["attention_out"])
        best = max(best, (share / share.sum()) @ both @ d["out"] + d["out_bias"][0])
    return sigmoid(network.slope * best + network.shift)


def test_toxicity_equals_plain_windows():
    rng = np.random.default_rng(2)
    vocabulary = ["".join(rng.choice(list("abcdeéж'"), 5)) for _ in range(90)]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in rng.integers(1, 130, 80)]
    texts += [t + " Scoundrel! " + t for t in texts[:40]]
    network = toxicity.fit(sample(texts, [0] * 80 + [1] * 40), epochs=2)
    tried = texts[::7] + ["one", " ".join(vocabulary[:40]), " ".join(vocabulary[:41]), " ".join(vocabulary[:60]), " ".join(vocabulary[:61])]
    assert network.scores(pa.array(tried)) == pytest.approx([plain_toxicity(network, t) for t in tried], abs=1e-4)


def plain_terms(text):
    """Term shares of one text, counted one by one."""
    data, found = text.encode(), np.zeros(quality.TERMS)
    for a, b in zip(data, data[1:]):
        found[quality.SYMBOLS[a] * quality.KINDS + quality.SYMBOLS[b]] += 1 / (len(data) - 1)
    for i in range(len(data) - 3):
        code = int.from_bytes(data[i:i + 4], "little") * int(quality.FACTOR) % 2 ** 32
        found[quality.PAIRS + code * quality.GROUPS // 2 ** 32] += 1 / (len(data) - 3)
    words = text.split()
    found[-2] = sum(a == b for a, b in zip(words, words[1:])) / max(len(words) - 1, 1)
    found[-1] = 1 - found[-2]
    return np.sqrt(found / found.sum())


def test_quality_equals_plain_vote():
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["tree", "house", "| x |", "été", "река", "no no"], n)) for n in rng.integers(2, 40, 120)]
    labels = rng.integers(0, 2, 120)
    vote = quality.NeighbourVote.fit(sample(texts, labels), axes=12)
    expected = []
    for text in texts[:30]:
        place = plain_terms(text) * vote.weights @ vote.axes
        cosine = vote.positions @ place / np.linalg.norm(place)
        near = np.argsort(-cosine)[:quality.NEIGHBOURS]
        weight = np.maximum(cosine[near], 1e-6) ** quality.SHARPNESS
        expected.append((weight * labels[near]).sum() / weight.sum())
    # Neighbours at equal distance may be exchanged, so a few votes may differ.
    off = np.abs(vote.scores(pa.array(texts[:30])) - expected)
    assert np.count_nonzero(off > 1e-3) <= 1


def test_quality_tells_words_of_other_scripts_apart():
    """Made-up texts of the same shape, so that only their letters differ."""
    rng = np.random.default_rng(6)
    good, poor = ["дом", "лес", "сад", "мир"], ["щыъ", "фжэ", "цюю", "ъхз"]
    texts = [" ".join(rng.choice(words, 30)) for words in (good, poor) for _ in range(60)]
    scores = quality.NeighbourVote.fit(sample(texts[:50] + texts[60:110], [1] * 50 + [0] * 50)).scores(pa.array(texts))
    assert scores[50:60].min() > 0.9 and scores[110:].max() < 0.1


def test_leading_axes_equal_a_full_decomposition():
    rows = np.random.default_rng(1).standard_normal((200, 60)) * np.linspace(3, 0.1, 60)
    exact = np.linalg.svd(rows)[2][:5]
    assert np.abs((quality.leading_axes(rows.astype(np.float32), 5).T * exact).sum(axis=1)) == pytest.approx(np.ones(5), abs=1e-3)


def test_a_window_holds_any_short_passage():
    first, size, _ = toxicity.window_words(np.array([0, 333]))
    for begin in range(333 - 20):
        assert ((first <= begin) & (begin + 20 <= first + size)).any()


def test_windows_cover_every_word():
    sizes = np.array([0, 1, toxicity.WINDOW, toxicity.WINDOW + 1, 500, 0])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    first, size, text = toxicity.window_words(cuts)
    covered = np.zeros(sizes.sum(), int)
    for a, n, t in zip(first, size, text):
        assert cuts[t] <= a and a + n <= cuts[t + 1]
        covered[a:a + n] += 1
    assert (covered > 0).all()


def test_layer_slopes_match_differences():
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((5, 3, 6)).astype(np.float64)
    weights, mask = rng.standard_normal((2, 6)), np.ones((5, 3, 1))
    mask[3:, 0] = 0
    steps = []
    toxicity._layer(inputs, weights, mask, range(5), steps)
    slopes, to_weights = toxicity._layer_back(np.ones((5, 3, 2)), weights, mask, steps)
    for target, slope, place in ((inputs, slopes, (1, 2, 4)), (inputs, slopes, (2, 0, 1)), (weights, to_weights, (1, 3))):
        old, sums = target[place], []
        for step in (0.02, -0.02):
            target[place] = old + step
            sums.append(toxicity._layer(inputs, weights, mask, range(5)).sum(dtype=np.float64))
            target[place] = old
        assert slope[place] == pytest.approx((sums[0] - sums[1]) / 0.04, abs=2e-3)
