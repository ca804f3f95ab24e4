"""Trained models: held-out accuracy, and likelihoods that form a distribution."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tirelake.llm import likelihood, quality, toxicity

WORDS = "river stone green walk open light table seven paper north quiet music".split()


def _prose(rng, n=40):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def _accuracy(scores, labels, least):
    return sum((scores[i] >= least) == bool(label) for i, label in labels.items()) / len(labels)


def test_quality_of_unseen_documents(spark, documents):
    rng = random.Random(6)
    rows = [(i, _prose(rng) if i % 3 else " ".join(w.upper() + "$$!" for w in _prose(rng).split())) for i in range(240)]
    docs = documents(*rows, (900, None), (901, ""), (902, "x" * 300_000))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(None, 1), (5, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert _accuracy(scores, {i: i % 3 > 0 for i in range(160, 240)}, 0.7) > 0.95
    assert len(scores) == 243 and all(0 <= s <= 1 for s in scores.values())


def test_pairs_in_linear_time_equal_all_pairs():
    rng = np.random.default_rng(7)
    model = quality.FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    ids, x = np.array([1, 4, 9, 2, 3]), rng.normal(size=5)
    want = [0.3 + model.weights[ids[a:b]] @ x[a:b] + sum(model.vectors[ids[i]] @ model.vectors[ids[j]] * x[i] * x[j]
                                                         for i in range(a, b) for j in range(i + 1, b)) for a, b in ((0, 3), (3, 5))]
    assert np.allclose(model.margins(np.array([0, 3, 5]), ids, x), want)


def test_toxicity_of_unseen_spellings(spark, documents):
    rng = random.Random(8)
    # Made-up insult with endings that training never sees.
    spelt = lambda i: "grubblot" + ("s", "en", "ish", "er")[i % 4] if i < 200 else "grubblot" + "xyz"[i % 3]
    rows = [(i, f"{_prose(rng)} {spelt(i) if i % 2 else 'garden'} {_prose(rng)}") for i in range(260)]
    docs = documents(*rows, (900, None), (901, ""))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert _accuracy(scores, {i: i % 2 for i in range(200, 260)}, 0.5) > 0.95
    assert len(scores) == 262


def _serial_probability(texts, context, depth):
    """Chance of every next byte after ``context``, by the definition of context-tree weighting."""
    counts = {}
    for text in texts:
        data = bytes(depth) + text
        for at in range(depth, len(data)):
            for k in range(8):
                node, bit = (1 << k) | (data[at] >> (8 - k)), data[at] >> (7 - k) & 1
                for d in range(depth + 1):
                    counts.setdefault((node, data[at - d:at]), [0, 0])[bit] += 1
    estimate = lambda c: math.lgamma(c[0] + .5) + math.lgamma(c[1] + .5) - math.log(math.pi) - math.lgamma(sum(c) + 1)

    def weighted(node, suffix):
        own = estimate(counts.get((node, suffix), [0, 0]))
        if len(suffix) == depth:
            return own, own
        below = sum(weighted(node, key[1])[0] for key in counts if key[0] == node and len(key[1]) == len(suffix) + 1 and key[1].endswith(suffix))
        return np.logaddexp(own, below) - math.log(2), own

    def one(node, d):
        suffix = context[len(context) - d:]
        a, b = counts.get((node, suffix), [0, 0])
        if d == depth:
            return (b + .5) / (a + b + 1)
        total, own = weighted(node, suffix)
        share = math.exp(own - math.log(2) - total)
        return share * (b + .5) / (a + b + 1) + (1 - share) * one(node, d + 1)

    def chance(byte):
        p = 1.0
        for k in range(8):
            up = one((1 << k) | (byte >> (8 - k)), 0)
            p *= up if byte >> (7 - k) & 1 else 1 - up
        return p
    return chance


def test_likelihood_equals_context_tree_weighting(spark, documents):
    texts = ["Ab  ab", "abba", None, "b a"]
    docs = documents(*enumerate(texts))
    got = {r.doc_id: r for r in likelihood.text_likelihood(docs, F.col("doc_id") == 3, block_bytes=8).collect()}
    seen = [b" ".join((t or "").lower().encode().split()) + b"\n" for t in texts]
    for doc in (2, 3):
        data, score = bytes(likelihood.DEPTH) + seen[doc], 0.0
        for at in range(likelihood.DEPTH, len(data)):
            score += math.log10(_serial_probability(seen[:3], data[at - likelihood.DEPTH:at], likelihood.DEPTH)(data[at]))
        assert abs(got[doc].score - score) < 1e-6
    assert [(r.n_tokens, r.n_known, r.train_tokens) for _, r in sorted(got.items())] == [(3, 3, 6), (2, 2, 6), (1, 1, 6), (3, 1, 6)]
    smooth = math.log10(6 + 0.1 * 4)
    assert abs(got[3].base_score - (2 * math.log10(0.1) + math.log10(3.1) - 3 * smooth)) < 1e-9


def test_words_split_at_ascii_space_only():
    from tirelake.llm.text import word_codes
    texts = [" a\x0bB\xa0c\x1cd ", None, "", "É é\ta"]
    starts, codes, words = word_codes(pa.array(texts))
    got = [[words[c] for c in codes[a:b]] for a, b in zip(starts, starts[1:])]
    assert got == [(t or "").encode().lower().split() for t in texts]
