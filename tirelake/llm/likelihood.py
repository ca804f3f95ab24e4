"""Score texts by context-tree weighting over bytes.

Each byte is eight binary decisions. A decision is predicted from the bytes before it at
every depth from none to ``DEPTH``: a node of the context tree holds how often the decision
went either way, and its Krichevsky-Trofimov estimate is mixed with those of longer
contexts. The weight of a node is its share in the probability of the training texts.

The trained tree is never in one place. Documents are dealt into blocks of bounded text,
and a block asks only for what it holds: its distinct strings of a context with the byte
that follows, and its distinct words for the unigram base. Their counts are summed, the
tree is weighted in parts that share the two latest bytes, and the answers go back.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.llm.text import raw_texts, word_codes, word_hashes
from tirelake.session import materialize

DEPTH = 5
BLOCK_BYTES = 16 << 20
_SLICE_BYTES = 2 << 20
# Marks keys of words; those of contexts with the next byte leave the sign free.
_WORD = np.uint64(1 << 63)
_END = -(1 << 63) + 1
_SMOOTHING = 0.1


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """Stirling's series, started five steps higher."""
    y = z + 5
    return ((y - 0.5) * np.log(y) - y + 0.5 * log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
            - np.log(z * (z + 1) * (z + 2) * (z + 3) * (z + 4)))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - log(np.pi) - _log_gamma(zeros + ones + 1.0)


def decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes that lead to each string's last byte, keyed by context, and the bits taken."""
    context, byte = grams >> 8, grams & 255
    at = np.arange(8)[:, None]
    return (context << 8) | (1 << at) | (byte >> (8 - at)), (byte >> (7 - at)) & 1


class Level:
    """Nodes of one depth: keys (context and decision), counts, and logarithms of weighted probabilities."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> None:
        """``below`` sums the logarithms of the nodes one byte deeper; None for the deepest level."""
        self.keys, self.zeros, self.ones = keys, zeros, ones
        own = estimate(zeros, ones)
        self.weighted = own if below is None else np.logaddexp(own, below) - log(2)
        self.share = np.ones(len(keys)) if below is None else np.exp(own - log(2) - self.weighted)

    def shorter(self) -> tuple[Level, np.ndarray]:
        """The level with the oldest byte dropped, and each node's place in it."""
        keys, place = np.unique(((self.keys >> 16) << 8) | (self.keys & 255), return_inverse=True)
        sums = [np.bincount(place, x, len(keys)) for x in (self.zeros, self.ones, self.weighted)]
        return Level(keys, *sums), place

    def mix(self, chance: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add this depth's part to the chance of a one; ``left`` is the weight of deeper levels."""
        return (chance + left * self.share * (self.ones + 0.5) / (self.zeros + self.ones + 1), left * (1 - self.share))


def grow(grams: np.ndarray, counts: np.ndarray, levels: int) -> tuple[list[Level], list[np.ndarray]]:
    """The deepest level and those above it; ``places`` lead from strings and nodes to the next level."""
    nodes, bits = decisions(grams)
    keys, place = np.unique(nodes, return_inverse=True)
    place, weight = place.reshape(nodes.shape), np.broadcast_to(counts, nodes.shape)
    tree = [Level(keys, np.bincount(place.ravel(), (weight * (1 - bits)).ravel(), len(keys)),
                  np.bincount(place.ravel(), (weight * bits).ravel(), len(keys)), None)]
    places = [place]
    for _ in range(levels):
        level, up = tree[-1].shorter()
        tree.append(level)
        places.append(up)
    return tree, places


def gram_scores(grams: np.ndarray, tree: list[Level], places: list[np.ndarray],
                chance: np.ndarray, left: np.ndarray) -> np.ndarray:
    """log10 probability of each string's last byte after its context.

    ``chance`` and ``left`` are what shorter contexts give the nodes of the tree's top level.
    """
    for level, place in zip(tree[::-1], places[::-1]):
        chance, left = (x[place] for x in level.mix(chance, left))
    return np.log10(np.where(decisions(grams)[1] == 1, chance, 1 - chance)).sum(0)


def _slices(table: pa.Table) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(table.column("text")), 0).to_numpy())
    start = 0
    while start < table.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, "right")))
        yield start, end
        start = end


def byte_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's bytes as contexts with the byte that follows, latest context byte first.

    A text is its lower-case words with single spaces between and a line break at the end.
    """
    texts = [b" ".join(t.lower().split()) + b"\n" for t in raw_texts(column)]
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(bytes(DEPTH) + t for t in texts), np.uint8).astype(np.int64)
    grams = data[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        grams |= data[DEPTH - k:len(data) - k] << (8 * (DEPTH + 1 - k))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    return starts, grams[np.arange(starts[-1]) + np.repeat(np.arange(len(texts)) * DEPTH, sizes)]


def word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and one for the end after each text's last word."""
    starts, codes, distinct = word_codes(column)
    keys = (word_hashes(distinct) | _WORD).view(np.int64)[codes] if len(codes) else np.zeros(0, np.int64)
    return starts + np.arange(len(starts)), np.insert(keys, starts[1:], _END)


def _wanted(table: pa.Table) -> pa.Table:
    """Distinct strings and words of a block, with their counts in training texts."""
    keys, counts = [], []
    for start, end in _slices(table):
        part = table.slice(start, end - start).combine_chunks()
        text = part.column("text").combine_chunks()
        held = part.column("held_out").to_numpy()
        for starts, found in (byte_grams(text), word_keys(text)):
            learnt = np.repeat(~held, np.diff(starts))
            some, n = np.unique(found[learnt], return_counts=True)
            other = np.unique(found[~learnt])
            keys += [some, other]
            counts += [n, np.zeros(len(other), np.int64)]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return pa.table({"block": pa.array(np.full(len(distinct), table.column("block")[0].as_py()), pa.int32()),
                     "key": distinct, "n": np.bincount(place, np.concatenate(counts)).astype(np.int64)})


def _tops(table: pa.Table) -> pa.Table:
    """The nodes of two context bytes above a part of the tree."""
    tree, _ = grow(table.column("key").to_numpy(), table.column("n").to_numpy(), DEPTH - 2)
    top = tree[-1]
    return pa.table({"latest": (top.keys >> 16), "key": top.keys, "zeros": top.zeros, "ones": top.ones, "weighted": top.weighted})


def _level(table: pa.Table) -> Level:
    level = Level.__new__(Level)
    level.keys, level.zeros, level.ones, level.weighted = (table.column(c).to_numpy() for c in ("key", "zeros", "ones", "weighted"))
    return level


def _shorter(table: pa.Table) -> pa.Table:
    level, _ = _level(table).shorter()
    return pa.table({"key": level.keys, "zeros": level.zeros, "ones": level.ones, "weighted": level.weighted, "share": level.share})


def _string_values(totals: DataFrame) -> DataFrame:
    """``key, value``: the log10 probability of the last byte of every distinct string."""
    parts = totals.filter("key >= 0").withColumn("part", F.shiftright("key", 8 * (DEPTH - 1)))
    node = "key long, zeros double, ones double, weighted double"
    tops = parts.groupBy("part").applyInArrow(_tops, f"latest long, {node}")
    # One latest byte and one decision each: at most 256 times 255 rows.
    first = tops.groupBy("latest").applyInArrow(_shorter, f"{node}, share double").toArrow()
    level = _level(first)
    level.share = first.column("share").to_numpy()
    root, up = level.shorter()
    chance, left = (x[up] for x in root.mix(np.zeros(len(root.keys)), np.ones(len(root.keys))))
    chance, left = level.mix(chance, left)
    order = np.argsort(level.keys)
    shared = totals.sparkSession.sparkContext.broadcast((level.keys[order], chance[order], left[order]))

    def value(table: pa.Table) -> pa.Table:
        grams = table.column("key").to_numpy()
        tree, places = grow(grams, table.column("n").to_numpy(), DEPTH - 2)
        keys, chance, left = shared.value
        at = np.searchsorted(keys, ((tree[-1].keys >> 16) << 8) | (tree[-1].keys & 255))
        return pa.table({"key": grams, "value": gram_scores(grams, tree, places, chance[at], left[at])})

    return parts.groupBy("part").applyInArrow(value, "key long, value double")


def text_likelihood(docs: DataFrame, held_out: F.Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from all documents where ``held_out`` is not true. ``score`` is its log10
    probability of the text, over the text's byte length a code length. ``base_score`` is that
    of smoothed word frequencies, where ``n_known`` of ``n_tokens`` words are known from
    ``train_tokens``; the end of a text counts as a word. Both ignore the case of A-Z and the
    kind and amount of white space. Null and empty texts are an end alone. Rows are scored
    each, also repeated ones and those without an id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // block_bytes + 1)).cast("int"))
    wanted = materialize(blocks.groupBy("block").applyInArrow(_wanted, "block int, key long, n long"), "wanted", compression="zstd")
    totals = materialize(wanted.groupBy("key").agg(F.sum("n").alias("n")), "totals", compression="zstd")
    known = totals.filter("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, smooth = known[0], log10(known[0] + _SMOOTHING * (known[1] + 1))
    values = _string_values(totals).unionAll(totals.filter("key < 0").select("key", F.col("n").cast("double").alias("value")))
    answers = wanted.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("key").to_numpy())
        keys, values = answers.column("key").to_numpy()[order], answers.column("value").to_numpy()[order]
        out = []
        for start, end in _slices(table):
            text = table.column("text").slice(start, end - start).combine_chunks()
            starts, grams = byte_grams(text)
            total = np.add.reduceat(values[np.searchsorted(keys, grams)], starts[:-1])
            starts, words = word_keys(text)
            counts = values[np.searchsorted(keys, words)]
            out.append((np.diff(starts), np.add.reduceat((counts > 0).astype(np.int64), starts[:-1]),
                        np.add.reduceat(np.log10(counts + _SMOOTHING) - smooth, starts[:-1]), total))
        sizes, known, base, total = (np.concatenate(x) for x in zip(*out))
        return pa.table({"doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": sizes, "n_known": known,
                         "train_tokens": np.full(len(sizes), n_train, np.int64), "base_score": base, "score": total})

    return (blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
