"""Draw the documents that read most like a target text, by importance weights.

Features are runs of words, hashed into buckets by CRC-32. A bucket's gain is the logarithm
of how much more frequent it is in the target than in the documents; a document's weight is
the mean gain of its features. Adding Gumbel noise to the weights and taking the highest
sums draws without replacement in proportion to the weights.

Each text is scanned once, storing the checksum of all text up to each word. The checksum of
any run of words follows from the two around it: over GF(2), the earlier one is shifted by
the run's length and cancels out of the later one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.functions.ordering import global_position
from tirelake.llm.text import pieces, plain, raw_texts
from tirelake.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 2
DRAWN_PERCENT = 10
MIN_WORDS = 20
SEED = 2024
_GAIN_UNIT = 1000
_PIECE_BYTES = 4 << 20
_SPACED_WORD = re.compile(rb" [^ ]+")


def _through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each of the four bytes."""
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24])


def _zero_tables() -> list[np.ndarray]:
    """Maps that append 1, 2, 4, ... zero bytes to what a checksum covers."""
    byte = np.array([crc32(bytes([b])) for b in range(256)], np.uint32)
    byte ^= byte[0]  # without the constant of the checksum's start and end
    ones = np.arange(256, dtype=np.uint32)
    step = lambda x: byte[x & 255] ^ (x >> np.uint32(8))
    tables = [np.stack([step(ones << np.uint32(8 * k)) for k in range(4)])]
    while len(tables) < 32:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum's part in that of a text that is so many bytes longer."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> k & 1)
        crcs[longer] = _through(_ZEROS[k], crcs[longer])
    return crcs


def run_checksums(texts: list[bytes], longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text, and for each length of run the CRC-32 of every run and its text's number.

    Words are joined by one space. Texts are given in lower case with spaces as the only separator.
    """
    found = [_SPACED_WORD.findall(b" " + text) for text in texts]
    words = [word for own in found for word in own]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    text = np.repeat(np.arange(len(texts)), sizes)
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(words) + 1)
    ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))
    # A run starts behind the space before its first word.
    before = shifted(after[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    runs = []
    for size in range(1, longest + 1):
        first = np.arange(max(len(words) - size + 1, 0))
        first = first[text[first] == text[first + size - 1]]
        lengths = ends[first + size] - ends[first] - 1
        runs.append((after[first + size] ^ shifted(before[first], lengths), text[first]))
    return sizes, runs


def _counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches, max_bytes=_PIECE_BYTES):
            for crcs, _ in run_checksums([plain(t) for t in raw_texts(piece.column("text"))], longest)[1]:
                total += np.bincount(crcs % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.bucket] = row.n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the documents."""
    all_own, all_target = float(own.sum() + len(own)), float(target.sum() + len(own))
    return np.array([np.floor(_GAIN_UNIT * log((t + 1) * all_own / ((s + 1) * all_target)))
                     for s, t in zip(own.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise from a hash of the id, in the unit of the weights."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-_GAIN_UNIT * F.log(-F.log((draw.cast("double") + 0.5) / float(1 << 32))))


def rank_by_importance(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, percent: int = DRAWN_PERCENT,
                       min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_features, weight, score, rank``.

    ``target`` holds the texts to resemble in ``text``. Of the documents with ``min_words``
    words, ``percent`` in a hundred are drawn and ranked from 1 on, ties by the smaller id;
    ``rank`` is null for all others. Null and empty texts have no features and weigh 0. A row
    without an id has no score and is never drawn. Rows that share an id are drawn each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = bucket_gains(_counts(texts.select("text"), longest, buckets),
                         _counts(target.select(F.col("text").cast("string")), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=_PIECE_BYTES):
            sizes, runs = run_checksums([plain(t) for t in raw_texts(piece.column("text"))], longest)
            count, total = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            for crcs, text in runs:
                count += np.bincount(text, minlength=len(sizes))
                total += np.bincount(text, gains[crcs % buckets], len(sizes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, (sizes, count, total // np.maximum(count, 1)))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    scored = materialize(texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                         .withColumn("score", F.col("weight") + _noise(seed)), "scores")
    may = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    quota = scored.filter(may).count() * percent // 100
    placed = global_position(scored, [may.desc(), F.col("score").desc(), F.col("doc_id"), F.col("weight"), F.col("n_features")])
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(may & (F.col("position") <= quota), F.col("position")).alias("rank"))


def draw_by_importance(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The drawn documents with all their columns; ``options`` as for ``rank_by_importance``.

    If several rows share an id, all of them stay when one is drawn.
    """
    drawn = rank_by_importance(docs, target, **options).filter("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select([F.col(f"`{c}`") for c in docs.columns])
