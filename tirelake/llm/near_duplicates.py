"""Group near-duplicate documents with MinHash signatures.

A document is the set of its word shingles. Equal sets collapse into one class. Many
universal hash functions each keep their smallest value over a class's set, and classes
that agree on all values of a band are candidates. Signatures dismiss hopeless pairs, and
the full sets of the rest decide. Links then become groups.

Candidates of a band are first compared with the smallest of them, and those still apart
with a random one. That joins a group of copies in a number of comparisons that grows with
its members, not their pairs. Only what is apart even then is compared with all others of
its band, so no link between groups is lost. That happens within tasks on blocks of bounded
size, which hold the full sets and merge groups as they find links. Only a link that joined
two groups leaves a task, so there are fewer of them than members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelake.functions.components import connected_components
from tirelake.llm.text import mixed, pieces, word_codes, word_hashes
from tirelake.session import discard, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# At a similarity of 0.8 two sets share no band once in 100,000 pairs.
BANDS, BAND_ROWS = 60, 8
_HASHES = BANDS * BAND_ROWS
_CHUNK = 1 << 16
# Members of a band that are compared with each other in one task, with their sets.
BLOCK_MEMBERS = 2_000
# One byte of each value estimates a similarity of 0.8 with a standard error of 0.018;
# one estimate in a million lies five times that below.
_SKETCH_MARGIN = 0.09

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 31, _HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _HASHES, np.uint32)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, sorted; text i holds ``starts[i]:starts[i + 1]``.

    A text with fewer words than a shingle has its whole sequence as the only one, and a
    text without words has none.
    """
    starts, codes, distinct = word_codes(column)
    hashes = word_hashes(distinct)[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(rolled)]
    rolled = mixed(rolled)
    sizes = np.diff(starts)
    places = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    ends = np.cumsum(places)
    begins = ends - places
    out = np.empty(places.sum(), np.uint64)
    for a, b, at, end in zip(starts[:-1].tolist(), starts[1:].tolist(), begins.tolist(), ends.tolist()):
        if b - a >= words:
            out[at:end] = rolled[a:b - words + 1]
            out[at:end].sort()
        elif b > a:
            out[at] = xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[begins[places > 0]] = True
    return np.concatenate(([0], np.cumsum(new)))[np.concatenate(([0], ends))], out[new]


def signatures(starts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each set; no set may be empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((_HASHES, len(starts) - 1), np.uint32)
    row = 0
    while row < len(starts) - 1:
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + _CHUNK, "right")) - 1)
        part, at = values[starts[row]:starts[stop]], starts[row:stop] - starts[row]
        hashed = np.empty_like(part)
        for k in range(_HASHES):
            np.multiply(part, _FACTORS[k], out=hashed)
            np.add(hashed, _SHIFTS[k], out=hashed)
            np.minimum.reduceat(hashed, at, out=out[k, row:stop])
        row = stop
    return out.T


def _prints(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity and sketch of each document's set; the sketch holds a byte of every signature value."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("sketch", pa.binary())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            starts, shingles = shingle_sets(piece.column("text"), words)
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            least = signatures(np.append(starts[:-1][full], starts[-1]), shingles) if len(full) else np.zeros((0, _HASHES), np.uint32)
            sketches, ids = [None] * len(sizes), [None] * len(sizes)
            short = np.ascontiguousarray(least >> np.uint32(8)).astype(np.uint8)
            for at, row in enumerate(full.tolist()):
                sketches[row] = short[at].tobytes()
                ids[row] = xxhash.xxh3_128_digest(shingles[starts[row]:starts[row + 1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary()), pa.array(sketches, pa.binary())],
                schema=schema)

    return docs.mapInArrow(extract, "doc_id long, n_shingles long, set_id binary, sketch binary")


def _band_keys(sketch: str) -> Column:
    """A hash of each band's bytes in a sketch."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        F.substring(sketch, band * BAND_ROWS + 1, F.lit(BAND_ROWS)), band))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u, v`` whose signatures do not rule out the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _HASHES) for c in ("a", "b"))
            yield batch.select(["u", "v"]).filter(pa.array((a == b).mean(1) >= percent / 100 - _SKETCH_MARGIN))

    of = lambda end, name: sketches.select(F.col("doc_id").alias(end), F.col("sketch").alias(name))
    return pairs.join(of("u", "a"), "u").join(of("v", "b"), "v").select("u", "v", "a", "b").mapInArrow(compare, "u long, v long")


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``, written to the shared folder."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            starts, shingles = shingle_sets(piece.column("text"), words)
            sets = [shingles[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "set"])

    return materialize(docs.join(ids.distinct(), "doc_id").mapInArrow(extract, "doc_id long, set binary"), "shingle-sets")


def similar_sets(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets share enough with one; all are sorted and none is empty."""
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    found = np.concatenate(others)
    held = one[np.minimum(np.searchsorted(one, found), len(one) - 1)] == found
    both = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * both >= percent * (len(one) + sizes - both)


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``u, v`` whose full shingle sets are similar enough, written to the shared folder."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (np.frombuffer(x.as_buffer(), np.uint64) for a, b in zip(batch.column("a"), batch.column("b")) for x in (a, b))
            keep = [bool(similar_sets(a, [b], percent)[0]) for a, b in zip(sets, sets)]
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    sets = _sets_of(docs, pairs.select(F.col("u").alias("doc_id")).unionAll(pairs.select("v")), words)
    of = lambda end, name: sets.select(F.col("doc_id").alias(end), F.col("set").alias(name))
    similar = materialize(pairs.join(of("u", "a"), "u").join(of("v", "b"), "v").select("u", "v", "a", "b")
                          .mapInArrow(compare, "u long, v long"), "similar")
    discard(sets)
    return similar


def _pairs(members: DataFrame, partner: str) -> DataFrame:
    return members.select(F.greatest("doc_id", partner).alias("u"), F.least("doc_id", partner).alias("v")).distinct()


def _grouped(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands that hold several of the ``groups``, with their group and a member picked at random.

    They are written to the shared folder, for few bands are left.

    The band's key is itself random, so the smallest id after an exclusive or with it
    belongs to any member.
    """
    group_of = lambda node, name: groups.select(F.col("node").alias(node), F.col("component").alias(name))
    placed = materialize(shared.join(group_of("doc_id", "group"), "doc_id", "left")
                         .withColumn("group", F.coalesce("group", "doc_id")), "placed")
    split = (placed.groupBy("band").agg(F.min(F.col("doc_id").bitwiseXOR(F.col("band"))).alias("picked"),
                                        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("members"))
             .filter("low < high").select("band", "members", F.col("picked").bitwiseXOR(F.col("band")).alias("any"))
             .join(group_of("any", "any_group"), "any", "left").withColumn("any_group", F.coalesce("any_group", "any")))
    open_bands = materialize(placed.join(split, "band"), "open-bands")
    discard(placed)
    return open_bands


def _joining_links(table: pa.Table, percent: int) -> pa.Table:
    """Links of one block, or between two, each of which joins two groups that were apart until then.

    Two documents may meet in several bands; they are compared in the first that they share.
    """
    doc, block = (table.column(c).to_numpy() for c in ("doc_id", "block"))
    _, group = np.unique(table.column("group").to_numpy(), return_inverse=True)
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, _HASHES)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("set")]
    band, within = table.column("place")[0].as_py(), table.column("low")[0] == table.column("high")[0]
    links = []
    for at in range(len(doc) - 1):
        others = at + 1 + np.flatnonzero((group[at + 1:] != group[at]) & (within | (block[at + 1:] != block[at])))
        same = sketches[others] == sketches[at]
        likely = same.mean(1) >= percent / 100 - _SKETCH_MARGIN
        others, same = others[likely], same[likely]
        others = others[same.reshape(-1, BANDS, BAND_ROWS).all(2).argmax(1) == band]
        if len(others):
            for other in others[similar_sets(sets[at], [sets[k] for k in others], percent)]:
                if group[other] != group[at]:
                    group[group == group[other]] = group[at]
                    links.append((max(doc[other], doc[at]), min(doc[other], doc[at])))
    u, v = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"u": u, "v": v})


def _last_links(placed: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int, block_members: int) -> DataFrame:
    """Links ``u, v`` that join the groups left in the open bands, written to the shared folder.

    Large bands are cut into blocks, and each pair of blocks is a task's work of its own.
    """
    blocks = F.ceil(F.col("members") / block_members)
    dealt = (placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("doc_id", "group", "band", "place", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    sets = _sets_of(docs, placed.select("doc_id"), words)
    links = materialize(dealt.join(sketches.join(sets, "doc_id"), "doc_id").groupBy("band", "low", "high")
                        .applyInArrow(lambda table: _joining_links(table, percent), "u long, v long"), "links")
    discard(sets)
    return links


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                          min_similarity_percent: int = MIN_SIMILARITY_PERCENT, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, itself included. Two
    documents are linked if the shingles they share are at least the given percentage of
    all that either has. A document without words is linked with nothing. Rows that share
    an id are one node, so each brings its links. A row without an id has no component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialize(_prints(texts, words), "prints")
    classes = (prints.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id")))
    heads = materialize(prints.join(classes, ["set_id", "doc_id"]).select("doc_id", "sketch"), "heads")
    keys = heads.select("doc_id", F.posexplode(_band_keys("sketch")).alias("place", "band"))
    busy = keys.groupBy("band").count().filter("count > 1").select("band")
    shared = materialize(keys.join(busy, "band"), "bands")
    # Only these can be linked, so nothing else is read or moved from here on.
    members = materialize(shared.select("doc_id").distinct(), "members")
    texts = materialize(texts.join(members, "doc_id"), "candidates")
    sketches = materialize(heads.join(members, "doc_id"), "sketches")

    first = shared.join(shared.groupBy("band").agg(F.min("doc_id").alias("first")), "band").filter("doc_id > first")
    tested = materialize(_likely(_pairs(first, "first"), sketches, min_similarity_percent), "pairs")
    groups = connected_components(_confirmed(tested, texts, words, min_similarity_percent))
    grouped = _grouped(shared, groups)
    apart = _pairs(grouped.filter("group <> any_group"), "any")
    pairs = materialize(_likely(apart, sketches, min_similarity_percent).join(tested, ["u", "v"], "left_anti"), "pairs")
    # Groups stand for the links that made them, so only new links need steps.
    merged = connected_components(groups.unionAll(_confirmed(pairs, texts, words, min_similarity_percent)).toDF("u", "v"))
    # Merged groups only close bands, so the open ones hold all that is left to compare.
    left = _grouped(grouped.select("doc_id", "place", "band"), merged)
    links = merged.unionAll(_last_links(left, sketches, texts, words, min_similarity_percent, block_members)).toDF("u", "v")
    for spent in (heads, shared, members, texts, sketches, groups, grouped, left):
        discard(spent)

    copies = prints.join(classes.withColumnRenamed("doc_id", "head"), "set_id").filter("doc_id > head")
    groups = connected_components(links.unionAll(copies.select(F.col("doc_id").alias("u"), F.col("head").alias("v"))))
    return (prints.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS,
                     min_similarity_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The documents without near duplicates of a document with a smaller id, with all columns."""
    groups = near_duplicate_groups(docs, words, min_similarity_percent)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
