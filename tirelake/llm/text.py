"""Helpers that read the words of whole texts from Arrow batches.

Texts are handled as UTF-8 bytes: lower-casing then touches A-Z only, and a word
is a run of bytes without ASCII white space. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 8 << 20

# A-Z become a-z; every other ASCII character but digits becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122
                 else 32 for b in range(256))


def unused_name(df: DataFrame) -> str:
    """A name for a helper column that no column's name begins with."""
    name = "helper"
    while any(c.lower().startswith(name) for c in df.columns):
        name += "_"
    return name


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for columns of any name, also one with a dot in it."""
    names = df.columns
    return df.toDF(*[f"c{k}" for k in range(len(names))]).mapInArrow(
        lambda batches: function(batch.rename_columns(names) for batch in batches), schema)


def plain(text: bytes) -> bytes:
    """Lower-case letters, digits and non-ASCII characters; spaces for all else."""
    return text.translate(_LETTERS)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null is empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def word_codes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words of every text as codes into a list of distinct words.

    Text i holds ``codes[starts[i]:starts[i + 1]]``.
    """
    column = pc.fill_null(column, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(column) if lower else column)
    starts = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    starts -= starts[0]
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary.cast(pa.binary()).to_pylist()
    if b"" in distinct:  # white space at the edges leaves empty parts
        full = codes != distinct.index(b"")
        starts = np.concatenate(([0], np.cumsum(full)))[starts]
        codes = codes[full]
    return starts, codes, distinct


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all others (a finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys have none."""
    return F.crc32(key.cast("string").cast("binary")) % folds
