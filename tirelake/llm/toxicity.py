"""Score toxicity with averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelt or compounded insult
shares most vectors with the known one. The vectors of a few neighbouring words are
averaged and go into a softmax over the two classes; a document is as toxic as its
most toxic place, so one insult counts the same in a short and in a long text.
Vectors and softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.llm.text import mixed, pieces, plain, raw_texts, word_codes

BUCKETS = 1 << 17
DIMENSIONS = 16
NGRAMS = (3, 4, 5, 6)
WINDOW_WORDS = 3
# Labelled documents of each class that the model is fitted on; scoring covers all.
TRAINING_DOCUMENTS = 2_000


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's n-grams, marked at both ends; word i holds ``starts[i]:starts[i + 1]``."""
    joined = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), sizes)
    buckets, owners = [], []
    for n in NGRAMS:
        count = max(len(joined) - n + 1, 0)
        code = np.full(count, n, np.uint64)
        for k in range(n):
            code = (code << np.uint64(8)) | joined[k:k + count]
        whole = owner[:count] == owner[n - 1:n - 1 + count]
        buckets.append((mixed(code[whole]) % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(owner[:count][whole])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return (np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(words))))),
            np.concatenate(buckets)[order])


@dataclass
class SubwordClassifier:
    """A vector for each subword bucket, and a softmax over (clean, toxic)."""

    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def leanings(self) -> np.ndarray:
        """What each subword adds to the log odds; the softmax is linear, so means commute."""
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])


def strongest(starts: np.ndarray, sums: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest mean over windows of words, and the word where that window starts.

    ``sums`` and ``counts`` describe the subwords of each word in order. A text shorter
    than the window is one window; a text without words has a mean of 0.
    """
    total = np.concatenate(([0.0], np.cumsum(sums)))
    number = np.concatenate(([0], np.cumsum(counts)))
    best, place = np.zeros(len(starts) - 1), np.full(len(starts) - 1, -1)
    full = np.flatnonzero(starts[1:] > starts[:-1])
    if len(full):
        last = np.repeat(starts[full + 1], starts[full + 1] - starts[full])
        first = np.arange(len(sums))
        end = np.minimum(first + window, last)
        means = (total[end] - total[first]) / np.maximum(number[end] - number[first], 1)
        # The cut-off windows at the end count only if they are the whole text.
        means[(end - first < window) & (first != np.repeat(starts[full], starts[full + 1] - starts[full]))] = -np.inf
        best[full] = np.maximum.reduceat(means, starts[full])
        hits = np.flatnonzero(means == np.repeat(best[full], starts[full + 1] - starts[full]))
        owner = np.searchsorted(starts, hits, "right") - 1
        place[owner[::-1]] = hits[::-1]
    return best, place


def _words(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    texts = pa.array([plain(t) for t in raw_texts(piece.column("text"))], pa.binary()).cast(pa.string())
    return word_codes(texts, lower=False)


def fit(starts: np.ndarray, codes: np.ndarray, words: list[bytes], labels: np.ndarray,
        window: int = WINDOW_WORDS, epochs: int = 100, rate: float = 0.1) -> SubwordClassifier:
    """Fit vectors and softmax together; each text learns from its most toxic window.

    The first step learns from whole texts instead, so that the windows picked next
    already lean towards words that toxic texts hold more often.
    """
    random = np.random.default_rng(11)
    model = SubwordClassifier(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)),
                              random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2))
    if not len(codes):
        return model
    begin, grams = subwords(words)
    size = np.diff(begin)
    seen_vectors, seen_softmax, seen_bias = np.full(BUCKETS, 1e-6), 1e-6, 1e-6
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    length = np.diff(starts)
    per_text = np.repeat(np.where(labels == 1, weight, -weight) / np.maximum(length, 1), length)
    pull = np.bincount(grams, np.repeat(np.bincount(codes, per_text, len(words)), size), BUCKETS)
    lean = model.softmax[:, 1] - model.softmax[:, 0]
    model.vectors += np.outer(pull / max(np.abs(pull).max(), 1e-12), lean / (lean @ lean))
    for _ in range(epochs):
        sums = np.add.reduceat(model.leanings()[grams], begin[:-1])
        best, place = strongest(starts, sums[codes], size[codes], window)
        odds = best + model.bias[1] - model.bias[0]
        error = weight * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels)
        rows = np.flatnonzero(place >= 0)
        held = place[rows, None] + np.arange(window)
        inside = held < starts[rows + 1, None]
        picked = codes[held[inside]]
        per_row = np.bincount(np.nonzero(inside)[0], size[picked], len(rows))
        share = np.repeat(np.repeat(error[rows] / per_row, inside.sum(1)), size[picked])
        ends = np.cumsum(size[picked])
        at = np.arange(ends[-1]) - np.repeat(ends - size[picked], size[picked]) + np.repeat(begin[picked], size[picked])
        slope = np.bincount(grams[at], share, BUCKETS)
        touched = np.flatnonzero(slope)
        lean = model.softmax[:, 1] - model.softmax[:, 0]
        turn = slope[touched] @ model.vectors[touched]
        seen_vectors[touched] += slope[touched] ** 2
        seen_softmax += turn @ turn
        seen_bias += error.sum() ** 2
        model.vectors[touched] -= rate * (slope[touched] / np.sqrt(seen_vectors[touched]))[:, None] * lean
        model.softmax += rate * np.outer(turn, [1, -1]) / np.sqrt(seen_softmax)
        model.bias += rate * error.sum() * np.array([1, -1]) / np.sqrt(seen_bias)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
                   window: int = WINDOW_WORDS) -> SubwordClassifier:
    """Fit on at most ``max_documents`` labelled documents of each class, chosen by a hash of their ids.

    ``labels`` holds ``doc_id, label``; null ids and labels are ignored, and a document
    with several labels counts as toxic if any of them is. Without any word to learn from,
    the model scores everything 0.5.
    """
    clear = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    some = lambda label: clear.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    distinct: dict[bytes, int] = {}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            starts, codes, words = _words(piece)
            texts = [b" ".join(words[c] for c in codes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("label"), pa.array(texts, pa.binary())], names=["label", "words"])

    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(some(0).unionByName(some(1)), "doc_id").mapInArrow(extract, "label int, words binary").toArrow())
    starts, codes, labelled = [0], [], rows.column("label").to_pylist()
    for text in rows.column("words"):
        codes += [distinct.setdefault(w, len(distinct)) for w in text.as_py().split()]
        starts.append(len(codes))
    return fit(np.array(starts), np.array(codes, np.int64), list(distinct), np.array(labelled, np.float64), window)


def score_toxicity(docs: DataFrame, model: SubwordClassifier, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id, score`` from 0 to 1; empty and null texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast((model.leanings(), float(model.bias[1] - model.bias[0])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leanings, bias = shared.value
        for piece in pieces(batches):
            starts, codes, words = _words(piece)
            best = np.zeros(piece.num_rows)
            if len(codes):
                begin, grams = subwords(words)
                sums = np.add.reduceat(np.append(leanings[grams], 0), begin[:-1])
                best, _ = strongest(starts, sums[codes], np.diff(begin)[codes], window)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(best + bias, -30, 30))))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")
