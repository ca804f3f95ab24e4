"""Score text quality with a factorisation machine.

A document's features are its hashed words, statistics of its structure and its
metadata. Besides a weight, each feature has a short vector; the product of two
vectors weighs the pair. The sum over all pairs takes linear time:
half of (sum of v x) squared minus the sum of (v x) squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.llm.text import map_batches, pieces, raw_texts, unused_name, word_codes, word_hashes

WORD_BUCKETS = 1 << 15
FACTORS = 8
# Labelled documents that the model is fitted on; scoring covers every document.
TRAINING_DOCUMENTS = 8_000
GOOD_SCORE = 0.7

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_USUAL_MARKS = b".,;:'\"?!-()"
# Shares of a text, its ratios and its size; each lies near 0 to 1.
_STATISTICS = 12
# Steps into which a statistic is cut, so that it need not act in proportion.
_STEPS = 10
N_FEATURES = WORD_BUCKETS + _STATISTICS * (_STEPS + 2)


def _statistics(text: bytes, codes: np.ndarray, n_chars: int | None) -> list[float]:
    size = max(len(text), 1)
    share = lambda marks: 1 - len(text.translate(None, marks)) / size if text else 0.0
    words = len(codes)
    counts = np.unique(codes, return_counts=True)[1] if words else np.ones(1)
    lines = text.split(b"\n")
    return [
        share(_UPPER), share(_LOWER), share(_DIGITS), share(_SPACE), share(_MARKS),
        share(bytes(set(_MARKS) - set(_USUAL_MARKS))) * 4,
        len(counts) / max(words, 1),
        float(np.mean(codes[1:] == codes[:-1])) if words > 1 else 0.0,
        float(counts.max()) / max(words, 1),
        1 - len(set(lines)) / len(lines),
        np.log1p(words) / 12,
        np.log1p(max(n_chars or 0, 0)) / 16,
    ]


def features(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature ids and values of every text; text i holds ``starts[i]:starts[i + 1]``."""
    starts, codes, distinct = word_codes(piece.column("text"))
    buckets = (word_hashes(distinct) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    n_chars = piece.column("n_chars").to_pylist()
    ids, values, ends = [], [], [0]
    for row, text in enumerate(raw_texts(piece.column("text"))):
        own = codes[starts[row]:starts[row + 1]]
        found, counts = np.unique(buckets[own], return_counts=True)
        weights = np.log1p(counts)
        level = np.clip(np.array(_statistics(text, own, n_chars[row])), 0, 1)
        base = WORD_BUCKETS + np.arange(_STATISTICS) * (_STEPS + 2)
        ids += [found, base, base + 1 + (level * _STEPS).astype(np.int64)]
        values += [weights / max(np.sqrt(np.sum(weights ** 2)), 1e-9), level, np.full(_STATISTICS, 0.5)]
        ends.append(ends[-1] + len(found) + 2 * _STATISTICS)
    return np.array(ends), np.concatenate(ids), np.concatenate(values).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, a weight and a vector for each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, starts: np.ndarray, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Log odds of every row; no row may be without features."""
        scaled = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, starts[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts[:-1])
        linear = np.add.reduceat(self.weights[ids] * values, starts[:-1])
        return self.bias + linear + 0.5 * (np.einsum("ij,ij->i", sums, sums) - squares)

    def scores(self, *rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(*rows), -30, 30)))


def fit(starts: np.ndarray, ids: np.ndarray, values: np.ndarray, labels: np.ndarray,
        epochs: int = 12, batch: int = 64, rate: float = 0.05, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss, in a fixed random order."""
    random = np.random.default_rng(7)
    good = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = FactorisationMachine(float(np.log(good / (1 - good))), np.zeros(N_FEATURES, np.float32),
                                 random.normal(0, 0.05, (N_FEATURES, FACTORS)).astype(np.float32))
    seen = np.full((N_FEATURES, FACTORS + 1), 1e-2, np.float32)
    for _ in range(epochs if len(labels) else 0):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            sizes = starts[rows + 1] - starts[rows]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            places = np.arange(ends[-1]) + np.repeat(starts[rows] - ends[:-1], sizes)
            own, x = ids[places], values[places]
            error = np.repeat((model.scores(ends, own, x) - labels[rows]) / len(rows), sizes).astype(np.float32)
            scaled = model.vectors[own] * x[:, None]
            sums = np.repeat(np.add.reduceat(scaled, ends[:-1], axis=0), sizes, axis=0)
            slopes = np.column_stack(((error * x), (error * x)[:, None] * (sums - scaled)))
            by_id = np.argsort(own, kind="stable")
            touched, first = np.unique(own[by_id], return_index=True)
            step = np.add.reduceat(slopes[by_id], first, axis=0)
            step += decay * np.column_stack((model.weights[touched], model.vectors[touched]))
            seen[touched] += step ** 2
            step *= rate / np.sqrt(seen[touched])
            model.weights[touched] -= step[:, 0]
            model.vectors[touched] -= step[:, 1:]
    return model


def _inputs(docs: DataFrame) -> DataFrame:
    n_chars = F.col("n_chars").try_cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), n_chars.alias("n_chars"))


def train_quality(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id, label``; null ids and labels are ignored, and a document
    with several labels counts as good if most of them are. Without any labelled
    document the model scores everything 0.5.
    """
    chosen = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
              .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            starts, ids, values = features(piece)
            yield pa.RecordBatch.from_arrays(
                [piece.column("label"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.float32()))],
                names=["label", "ids", "values"])

    rows = (_inputs(docs).join(chosen, "doc_id")
            .mapInArrow(extract, "label int, ids array<int>, values array<float>").limit(2 * max_documents).toArrow())
    sizes = pc.list_value_length(rows.column("ids")).to_numpy() if rows.num_rows else []
    flat = lambda name, kind: np.asarray(rows.column(name).combine_chunks().flatten(), kind) if rows.num_rows else np.zeros(0, kind)
    return fit(np.concatenate(([0], np.cumsum(sizes))).astype(np.int64), flat("ids", np.int64),
               flat("values", np.float32), np.asarray(rows.column("label"), np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """One row per document: ``doc_id, score`` from 0 to 1; empty and null texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(shared.value.scores(*features(piece)), pa.float64())],
                names=["doc_id", "score"])

    return _inputs(docs).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, min_score: float = GOOD_SCORE) -> DataFrame:
    """The documents that score at least ``min_score``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names, size = docs.columns, unused_name(docs)
    n_chars = F.col("n_chars").try_cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            inputs = pa.RecordBatch.from_arrays(
                [piece.column("text"), piece.column(size)], names=["text", "n_chars"])
            yield piece.select(names).filter(pa.array(shared.value.scores(*features(inputs)) >= min_score))

    return map_batches(docs.withColumn(size, n_chars), keep, docs.schema)
