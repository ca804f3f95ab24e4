"""Delete passages that an earlier document already holds, word by word.

A passage counts as repeated if each window of ``min_words`` words in it occurs before.
Comparing all windows would shuffle one row per word, so the text itself chooses anchors:
each window picks the smallest hash among its runs of ``ANCHOR_WORDS`` words. Equal windows
pick equal anchors wherever they stand, so only texts that share an anchor are compared.

Neighbouring windows with one anchor form a block. Equal blocks are settled as a whole;
where blocks of one anchor differ, as at the edges of a passage, one document for each
different block lists its windows. Together they cover exactly the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelake.llm.text import map_batches, mixed, pieces, raw_texts, unused_name
from tirelake.session import materialize

MIN_WORDS = 30
# Shorter runs make fewer anchors, longer ones fewer that texts share by chance.
ANCHOR_WORDS = 8
_PIECE_BYTES = 2 << 20
# Rows without an id are numbered from here, so that they come last.
_UNNAMED = 1 << 62

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_SPACES = [9, 10, 11, 12, 13, 32]
# A random number for each byte; white space adds nothing to a word.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_BYTES[_SPACES] = 0


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class Passages:
    """The words of several texts, and the blocks of windows that share an anchor."""

    def __init__(self, texts: list[bytes], min_words: int) -> None:
        self.min_words = min_words
        self.joined = b"\n".join([*texts, b""])
        self.ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        data = np.frombuffer(self.joined, np.uint8)
        values = _BYTES[data]
        starts = values != 0
        starts[1:] &= values[:-1] == 0
        self.begin = np.flatnonzero(starts)  # where each word starts in the joined texts
        self.text = np.searchsorted(self.ends, self.begin)  # the text that each word belongs to
        count = len(self.begin)
        self._back = _powers(_INVERSE, len(data) + 1)
        powers = _powers(_ODD, len(data))
        words = np.add.reduceat(values * powers, self.begin) if count else np.zeros(0, np.uint64)
        words = mixed(words * self._back[self.begin])
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:count])))
        self._find_blocks()

    def names(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words ``[first, end)``, equal for equal words wherever they stand."""
        return mixed((self._sums[end] - self._sums[first]) * self._back[first])

    def _find_blocks(self) -> None:
        """``first`` and ``last`` window of each block, and its ``anchor``."""
        size = min(ANCHOR_WORDS, self.min_words)
        at = np.arange(max(len(self.begin) - size + 1, 0))
        runs = self.names(at, at + size)
        # The place stands in the low half, so that the first of equal runs is the smallest.
        least = (runs & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, wanted = 1, self.min_words - size + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.flatnonzero(self.text[:len(chosen)] == self.text[self.min_words - 1:])
        chosen = chosen[whole]
        edges = np.flatnonzero(np.diff(chosen, prepend=-1))
        self.first = whole[edges]
        self.last = whole[np.append(edges[1:], len(whole))[:len(edges)] - 1]
        self.anchor = runs[chosen[edges]]
        self.name = self.names(self.first, self.last + self.min_words)

    def windows(self, blocks: np.ndarray) -> np.ndarray:
        """First words of all windows of the chosen blocks, in order."""
        sizes = (self.last - self.first + 1)[blocks]
        return np.arange(sizes.sum()) + np.repeat(self.first[blocks] - np.cumsum(sizes) + sizes, sizes)


def _keys(texts: np.ndarray, names: np.ndarray) -> np.ndarray:
    """One number for a name in one of the texts."""
    return mixed(texts.astype(np.uint64) + np.uint64(1)) ^ names


def _listed(column: pa.Array) -> np.ndarray:
    """Keys of the names listed for each text."""
    return _keys(pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column).to_numpy().view(np.uint64))


def _blocks(docs: DataFrame, min_words: int) -> DataFrame:
    """``owner, anchor, name`` of every block in the ``text`` of each ``owner``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=_PIECE_BYTES):
            found = Passages(raw_texts(piece.column("text")), min_words)
            yield pa.RecordBatch.from_arrays(
                [piece.column("owner").take(pa.array(found.text[found.first])),
                 pa.array(found.anchor.view(np.int64)), pa.array(found.name.view(np.int64))],
                names=["owner", "anchor", "name"])

    return docs.mapInArrow(extract, "owner long, anchor long, name long")


def _with_owner(docs: DataFrame, owner: str) -> DataFrame:
    """The documents with their id as ``owner``, or a number of its own for each row without one."""
    # The numbers depend on how the rows are read, so they are written once.
    unnamed = materialize(docs.filter("doc_id is null").withColumn(owner, F.monotonically_increasing_id() + _UNNAMED),
                          "unnamed-documents")
    named = docs.filter("doc_id is not null").withColumn(owner, F.col("doc_id").cast("long"))
    # Never null, which spares the joins a filter and lets them share one shuffle of the texts.
    return named.unionAll(unnamed).withColumn(owner, F.coalesce(owner, F.lit(_UNNAMED)))


def _later(runs: DataFrame) -> DataFrame:
    """``owner, name`` of the runs that an earlier owner holds too."""
    earliest = (runs.groupBy("name").agg(F.min("owner").alias("source"), F.max("owner").alias("latest"))
                .filter("source < latest").drop("latest"))
    return runs.join(earliest, "name").filter("owner > source").select("owner", "name")


def _cut(texts: list[bytes], copied: pa.Array, min_words: int) -> list[bytes | None]:
    """Texts without copied runs and runs they repeat themselves; None where nothing goes."""
    found = Passages(texts, min_words)
    gone = np.zeros(len(found.begin) + 1, np.int64)
    listed, owners = _listed(copied), found.text[found.first]
    whole = np.isin(_keys(owners, found.name), listed)
    np.add.at(gone, found.first[whole], 1)
    np.add.at(gone, found.last[whole] + min_words, -1)
    # Other windows can only be copies in texts with listed names or with an anchor twice.
    _, which, times = np.unique(_keys(owners, found.anchor), return_inverse=True, return_counts=True)
    open_texts = np.zeros(len(texts), bool)
    open_texts[pc.list_parent_indices(copied).to_numpy()] = True
    first = found.windows(np.flatnonzero(open_texts[owners] | (times[which] > 1)))
    keys = np.concatenate((listed, _keys(found.text[first], found.names(first, first + min_words))))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    first = first[again[len(listed):]]
    np.add.at(gone, first, 1)
    np.add.at(gone, first + min_words, -1)
    gone = np.cumsum(gone[:-1]) > 0
    out: list[bytes | None] = [None] * len(texts)
    starts = found.ends - [len(t) for t in texts]
    for text in np.unique(found.text[gone]).tolist():
        own = slice(*np.searchsorted(found.text, [text, text + 1]))
        turns = np.flatnonzero(np.diff(gone[own], prepend=False))
        edges = [int(starts[text]), *found.begin[own][turns].tolist(), int(found.ends[text])]
        out[text] = b"".join(found.joined[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return out


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of passages of ``min_words`` or more words.

    Passages may start and end anywhere, also within lines and sentences; only the words
    count, not the white space between them. The copy in the document of the smallest id
    stays, and within one document the first. All rows and columns stay; a document that is
    wholly a copy keeps an empty text. ``n_chars``, if there is one, follows the text.
    Shorter repeated passages stay, as do null and empty texts. Rows that share an id count
    as one document and lose nothing to each other; rows without an id come last, each as a
    document of its own.
    """
    names, schema = docs.columns, docs.schema
    extra = unused_name(docs)
    docs = _with_owner(docs, extra + "_by")
    blocks = _blocks(docs.select(F.col(extra + "_by").alias("owner"), F.col("text").cast("string").alias("text")), min_words)
    shared = materialize(blocks.groupBy("anchor").agg(F.min("owner").alias("low"), F.max("owner").alias("high"))
                         .filter("low < high").select("anchor"), "shared-anchors")
    blocks = materialize(blocks.join(shared, "anchor"), "shared-blocks")
    forks = (blocks.groupBy("anchor").agg(F.min("name").alias("low"), F.max("name").alias("high"))
             .filter("low < high").select("anchor"))
    differing = (blocks.groupBy("anchor", "name").agg(F.min("owner").alias("owner")).join(forks, "anchor")
                 .groupBy("owner").agg(F.collect_list("name").alias("names")))

    def with_names(found: DataFrame, how: str) -> DataFrame:
        rows = docs.join(
            found.select(F.col("owner").alias(extra + "_by"), F.col("names").alias(extra)), extra + "_by", how)
        return rows.select(*[F.col(f"`{c}`") for c in names], extra + "_by", extra)

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=_PIECE_BYTES):
            found = Passages(raw_texts(piece.column("text")), min_words)
            wanted = np.isin(_keys(found.text[found.first], found.name), _listed(piece.column(extra)))
            first = found.windows(np.flatnonzero(wanted))
            yield pa.RecordBatch.from_arrays(
                [piece.column(extra + "_by").take(pa.array(found.text[first])),
                 pa.array(found.names(first, first + min_words).view(np.int64))], names=["owner", "name"])

    # With all columns, as the last join reads them, so that both joins share one shuffle of the texts.
    windows = map_batches(with_names(differing, "inner"), list_windows, "owner long, name long")
    copies = _later(blocks.select("owner", "name")).unionAll(_later(windows))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=_PIECE_BYTES):
            texts = _cut(raw_texts(piece.column("text")), piece.column(extra), min_words)
            changed = pa.array([t is not None for t in texts])
            new = pa.array(texts, pa.binary()).cast(pa.string())
            columns = {name: piece.column(name) for name in names}
            columns["text"] = pc.if_else(changed, new, columns["text"])
            if "n_chars" in columns:
                columns["n_chars"] = pc.if_else(changed, pc.utf8_length(new).cast(columns["n_chars"].type), columns["n_chars"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    listed = copies.groupBy("owner").agg(F.collect_set("name").alias("names"))
    return map_batches(with_names(listed, "left"), clean, schema)
