"""Store documents as token ids in compressed blocks, and read them back.

The ids of all documents, in ascending order of ``doc_id``, form one sequence. Spark sorts the
documents into parts and writes two Parquet tables to a folder:

* ``blocks``: a part's ids in blocks of ``BLOCK_IDS``. A block's ids are unsigned 32-bit
  numbers, transposed into four byte planes, lowest first, each compressed with zstandard:
  equal high bytes then lie together and take next to no space. The columns beside them are
  the index: which part and block it is, how many ids it holds, and which documents begin
  where in it. They can be read without the ids.
* ``parts``: how many ids lie before each part. It is written last, so a folder that has it
  is complete.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tirelake.llm.text import pieces, raw_texts, word_codes

BLOCK_IDS = 1 << 18
_PIECE_BYTES = 4 << 20
# Words whose ids a worker remembers, about 80 MB.
_KNOWN_WORDS = 500_000
_BLOCKS = "part int, block int, n_ids int, doc_ids array<long>, begins array<int>, planes array<binary>"


class Encoder:
    """Token ids of texts, with one more id at the end of each."""

    def __init__(self, definition: str, end_id: int, by_word: bool) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id, self.by_word = end_id, by_word
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: bytes) -> bytes:
        """The ids of one text as 32-bit numbers, in a third of the room that an array of its own takes."""
        # One text at a time: a batch would hold the tokenizer's working data of all of them.
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def _new_word(self, word: bytes) -> bytes:
        ids = self._ids(word)
        if len(self.known) < _KNOWN_WORDS:
            self.known[word] = ids
        return ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row; text i has ``starts[i]:starts[i + 1]``, its end included."""
        if self.by_word:
            bounds, codes, distinct = word_codes(column, lower=False)
            units = [self.known.get(w) or self._new_word(w) for w in distinct]
        else:
            units = [self._ids(t) for t in raw_texts(column)]
            codes, bounds = np.arange(len(units)), np.arange(len(units) + 1)
        sizes = np.fromiter(map(len, units), np.int64, len(units)) // 4
        flat = np.frombuffer(b"".join(units), np.uint32)
        taken = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(taken)))
        from_unit = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        places = np.repeat(from_unit, taken)
        places += np.arange(ends[-1])
        starts = ends[bounds]
        return np.insert(flat[places], starts[1:], self.end_id), starts + np.arange(len(starts))


@lru_cache(maxsize=2)
def shared_encoder(definition: str, end_id: int, by_word: bool) -> Encoder:
    """An encoder that the tasks of one worker share, with the words it knows."""
    return Encoder(definition, end_id, by_word)


def pack(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of a block, compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.ZstdCompressor(level=3).compress(plane.tobytes()) for plane in planes]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids of a block from its planes."""
    rows = [np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(rows, 1)).view("<u4").ravel()


def _cut(batches: Iterator[pa.RecordBatch], encoder: Encoder, part: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    """Blocks of one part, whose documents come in order."""
    names = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                       ("begins", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary()))])
    left, docs, begins, block = np.zeros(0, np.uint32), pa.array([], pa.int64()), np.zeros(0, np.int64), 0

    def write(ids: np.ndarray, docs: pa.Array, begins: np.ndarray) -> pa.RecordBatch:
        row = {"part": part, "block": block, "n_ids": len(ids), "doc_ids": docs.to_pylist(), "begins": begins.tolist(), "planes": pack(ids)}
        return pa.RecordBatch.from_pylist([row], names)

    for piece in pieces(batches, max_bytes=_PIECE_BYTES):
        ids, starts = encoder.encode(piece.column("text"))
        docs, begins = pa.concat_arrays([docs, piece.column("doc_id")]), np.concatenate((begins, starts[:-1] + len(left)))
        left = np.concatenate((left, ids))
        while len(left) >= block_ids:
            here = int(np.searchsorted(begins, block_ids))
            yield write(left[:block_ids], docs[:here], begins[:here])
            left, docs, begins, block = left[block_ids:], docs[here:], begins[here:] - block_ids, block + 1
    if len(left):
        yield write(left, docs, begins)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False, block_ids: int = BLOCK_IDS) -> None:
    """Encode the ``text`` of all documents and write the ids to the new folder ``path``.

    ``tokenizer`` is a tokenizer's definition as JSON. ``end_id`` follows each document. With
    ``by_word``, each distinct word is encoded once; that gives the same ids only if the
    tokenizer drops white space. Null and empty texts are an end alone. Documents without an id
    come first, and rows that share one are ordered by a hash of their text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut(batches, shared_encoder(tokenizer, end_id, by_word), TaskContext.get().partitionId(), block_ids)

    ordered.mapInArrow(encode, _BLOCKS).write.parquet(f"{path}/blocks")
    sizes = docs.sparkSession.read.schema(_BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each part.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents from the blocks of whole parts, which come in order."""
    part, at, doc, start, held = None, 0, None, 0, []
    for batch in batches:
        for k in range(batch.num_rows):
            row, out = batch.slice(k, 1).to_pylist()[0], []
            if row["part"] != part:
                if held:
                    out.append((doc, start, b"".join(held)))
                part, at, held = row["part"], row["start"], []
            ids, begins = unpack(row["planes"]), row["begins"]
            if held:
                held.append(ids[:begins[0] if begins else len(ids)].tobytes())
            for doc_id, begin, end in zip(row["doc_ids"], begins, [*begins[1:], len(ids)]):
                if held:
                    out.append((doc, start, b"".join(held)))
                doc, start, held = doc_id, at + begin, [ids[begin:end].tobytes()]
            at += len(ids)
            yield _rows(out)
    if held:
        yield _rows([(doc, start, b"".join(held))])


def _rows(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    docs, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "ids"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it. ``ids`` are unsigned little-endian
    32-bit numbers, the document's end included.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    placed = blocks.join(spark.read.schema("part int, start long").parquet(f"{path}/parts"), "part")
    return (placed.repartition("part").sortWithinPartitions("part", "block").select("part", "start", "doc_ids", "begins", "planes")
            .mapInArrow(_documents, "doc_id long, start long, ids binary"))
