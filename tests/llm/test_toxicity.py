"""The toxicity field against sums over all taggings, and on held-out documents."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from detectable.llm import toxicity


def log_potential(scores, chain, tags):
    """Log potential of one tagging; what stands before the first word is not toxic."""
    enter, leave, stay = chain
    return sum(s * b + {(0, 0): 0, (0, 1): enter, (1, 0): leave, (1, 1): stay}[a, b] for s, a, b in zip(scores, (0, *tags), tags))


def test_marginals_are_sums_over_all_taggings():
    rng = np.random.default_rng(3)
    sizes, chain = [5, 0, 1, 7, 3], np.array([-1.0, 0.4, 0.7])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 2, bounds[-1])
    got = toxicity.marginals(scores, bounds, chain)
    for a, b in zip(bounds, bounds[1:]):
        taggings = np.array(list(itertools.product((0, 1), repeat=b - a)))
        weight = np.exp([log_potential(scores[a:b], chain, tuple(t)) for t in taggings])
        assert got[a:b] == pytest.approx(weight @ taggings.reshape(len(weight), b - a) / weight.sum())


def test_gradients_match_differences():
    rng = np.random.default_rng(4)
    bounds, chain, truth = np.array([0, 4, 4, 9]), np.array([-0.5, 0.2, 0.3]), np.array([0, 1, 1, 0, 1, 0, 0, 1, 1], bool)
    scores = rng.normal(size=9)

    def loss(scores, chain):
        total = 0.0
        for a, b in zip(bounds, bounds[1:]):
            every = [log_potential(scores[a:b], chain, t) for t in itertools.product((0, 1), repeat=b - a)]
            total += np.log(np.exp(every).sum()) - log_potential(scores[a:b], chain, tuple(truth[a:b].astype(int)))
        return total

    of_scores, of_chain = toxicity.chain_gradient(scores, bounds, chain, truth)
    for i in range(9):
        step = np.eye(9)[i] * 1e-5
        assert of_scores[i] == pytest.approx((loss(scores + step, chain) - loss(scores - step, chain)) / 2e-5, abs=1e-6)
    for i in range(3):
        step = np.eye(3)[i] * 1e-5
        assert of_chain[i] == pytest.approx((loss(scores, chain + step) - loss(scores, chain - step)) / 2e-5, abs=1e-6)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity.toxicity_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    bad, clean = ([r.predicted for r in got if r.toxic == x] for x in (1, 0))
    assert sum(bad) >= 0.7 * len(bad) > 0 and sum(clean) <= 0.02 * len(clean)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


@pytest.fixture(scope="module")
def model():
    """Trained on made-up words: stems that begin with ``grub`` are rude."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ta", "ri", "no", "ele", "su"]) for _ in range(3))
    texts, toxic = [], []
    for i in range(200):
        words = [word() for _ in range(80)]
        if i % 4 == 0:
            for at in (10, 11, 50):
                words[at] = "grub" + word()
        texts.append(" ".join(words))
        toxic.append(i % 4 == 0)
    # Copies of one toxic document don't make its other words toxic.
    return toxicity.train(texts + texts[:1] * 60, toxic + toxic[:1] * 60)


def test_spans_scores_and_odd_rows(spark, model):
    plain = "taritano risuele"
    rows = [
        (1, f"é {plain}, Grubnono grubsu! {plain}", 1), (2, plain, 1), (3, "", 1), (4, None, 1), (5, "12 &%", 1),
        (5, f"{plain} " * 100_000 + "grubeleele", 1), (None, "grubtata", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = toxicity.score_toxicity(docs, model).collect()
    found = [[(text or "")[a:b] for a, b, _ in r.spans] for r, (_, text, _) in zip(got, rows)]
    assert found == [["Grubnono grubsu"], [], [], [], [], ["grubeleele"], ["grubtata"]]
    assert [r.score >= 0.7 for r in got] == [bool(x) for x in found]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_without_toxic_labels_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([(1, 0), (2, 1), (None, 1), (1, None)], []):
        fitted = toxicity.fit_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score < 0.1 for r in toxicity.score_toxicity(docs, fitted).collect()] == [True, True]
