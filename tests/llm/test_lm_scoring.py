"""Counts and base scores against plain Python; the network against numerical gradients."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute import SPACED, lowered
from tidewater.llm import lm_scoring, recurrent


def test_gradients():
    rng = np.random.default_rng(0)
    net = recurrent.Network.new(np.ones(9) / 9)
    for name, weight in vars(net).items():
        setattr(net, name, rng.normal(0, 0.4, weight.shape))
    classes = rng.integers(0, 9, (8, 5))
    gradients, _ = recurrent._gradients(net, classes, np.zeros((5, recurrent.HIDDEN)))
    for weight, gradient in zip(vars(net).values(), gradients):
        for _ in range(4):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            old, losses = weight[at], []
            for step in (1e-2, -1e-2):
                weight[at] = old + step
                losses.append(-recurrent.log_probabilities(net, classes).mean(dtype=np.float64))
            weight[at] = old
            assert math.isclose((losses[0] - losses[1]) / 2e-2, gradient[at], rel_tol=0.05, abs_tol=2e-4)


def test_training_learns_an_order():
    stream = np.array([0] + [1, 2, 3, 0] * 3000)
    trainer = recurrent.Trainer(recurrent.Network.new(np.full(4, 0.25)))
    for _ in range(40):
        trainer.learn(stream)
    assert recurrent.log_probabilities(trainer.net, stream[:400, None]).mean() > -0.2


def test_scores_equal_a_walk_through_the_text():
    rng = np.random.default_rng(4)
    net = recurrent.Network.new(rng.random(30))
    for name, weight in vars(net).items():
        setattr(net, name, rng.normal(0, 0.5, weight.shape))
    text, state, want = [0, *rng.integers(1, 30, 70).tolist(), 0], np.zeros(recurrent.HIDDEN), []
    sigmoid, softmax = lambda x: 1 / (1 + np.exp(-x)), lambda x: np.exp(x) / np.exp(x).sum()
    for read, target in zip(text, text[1:]):
        keep_in, reset_in, new_in = np.split(net.inputs[read], 3)
        keep_own, reset_own, new_own = np.split(state @ net.recurrent, 3)
        keep = sigmoid(keep_in + keep_own)
        state = keep * state + (1 - keep) * np.tanh(new_in + sigmoid(reset_in + reset_own) * new_own)
        group, size = divmod(target, recurrent.GROUP)[0], recurrent.GROUP
        own = softmax((state @ net.outputs + net.bias)[group * size : (group + 1) * size])
        want.append(np.log(softmax(state @ net.group_outputs + net.group_bias)[group] * own[target - group * size]))
    assert np.allclose(recurrent.log_probabilities(net, np.array(text)[:, None]).ravel(), want, atol=1e-4)


@pytest.mark.parametrize("n", [1, 2, 63, 64, 65, 1000])
def test_every_token_is_in_one_column(n):
    stream = np.arange(n + 1).astype(np.int16)
    columns = recurrent.cut_evenly(stream, min(64, n))
    follows = [(int(a), int(b)) for a, b in zip(columns[:-1].ravel(), columns[1:].ravel()) if b]
    assert sorted(follows) == [(k, k + 1) for k in range(n)]


def test_texts_side_by_side_are_scored_alone():
    rng = np.random.default_rng(2)
    net = recurrent.Network.new(np.full(6, 1 / 6))
    net.outputs = rng.normal(0, 1, net.outputs.shape).astype(np.float32)
    texts = [rng.integers(1, 6, n) for n in (0, 3, 90, 1, 40, 40, 7)]
    stream = np.concatenate([[0], *[[*t, 0] for t in texts]]).astype(np.int16)
    ends = np.flatnonzero(stream == 0)[1:]
    side, place = recurrent.side_by_side(stream, ends, 3)
    together = recurrent.log_probabilities(net, side).ravel()[place]
    alone = [recurrent.log_probabilities(net, np.array([0, *t, 0])[:, None]).ravel() for t in texts]
    assert np.allclose(together, np.concatenate(alone), atol=1e-5)


def test_scores(spark, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé.", k=rng.randrange(1, 6))) for _ in range(900)]
    rows = [(k, " ".join(rng.choices(words, [1 / (i + 1) for i in range(900)], k=rng.randrange(200))), k % 5 == 0) for k in range(300)]
    rows += [(400, None, False), (401, "", True), (402, "Never seen-before", True), (403, "  X", None)]
    want = {i: [*SPACED.findall(lowered(t)), 0] for i, t, _ in rows}
    counts = Counter(w for i, _, out in rows if not out for w in want[i])
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 100)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, held_out boolean, n_tokens int").repartition(3)
    found = lm_scoring.score_documents(docs).collect()
    assert len(found) == len(rows)
    total, kinds = sum(counts.values()), len(counts)
    for r in found:
        own = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_every_document_is_learned_from_once(spark):
    docs = spark.createDataFrame([(k if k < 390 else None, "one made-up text in many copies" if k % 2 else f"text {k}") for k in range(400)], "doc long, text string")
    shares = [share.collect() for share in lm_scoring.training_shares(docs)]
    assert sorted(map(str, sum(shares, []))) == sorted(map(str, docs.collect()))
    assert max(map(len, shares)) < 100


def test_any_text_adjusts_the_network(spark):
    for text in ("a b c", "some words", "more of them"):
        docs = spark.createDataFrame([(1, text)], "doc long, text string")
        table = lm_scoring.summarise(lm_scoring.count_words(docs))
        untrained = recurrent.Network.new((table.class_tokens + 0.5) / (table.class_tokens + 0.5).sum())
        assert not np.array_equal(lm_scoring.train(docs, table).flat(), untrained.flat())


def test_held_out_documents_are_likelier_than_single_words(spark, small):
    found = [r for r in lm_scoring.document_likelihoods(spark, small).collect() if r.held_out]
    assert len(found) > 10 and sum(r.score for r in found) > sum(r.base_score for r in found)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert lm_scoring.score_documents(docs).collect() == []
