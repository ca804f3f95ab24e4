"""Exact search for the largest inner products, pruned by vector length.

Vectors are sorted into groups of similar length, the longest first, and within a group into
buckets. Every query first searches the longest group. What it has found so far sets a threshold:
groups and buckets whose longest vector can't reach it are skipped whole. Otherwise the threshold over both lengths is the least cosine that still counts,
and it bounds the coordinate where the query is strongest. Only vectors within that bound
are multiplied out.

Spark deals groups of vectors and blocks of queries to tasks, so neither has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelake.session import materialize

# Vectors in a group, which one task holds, and queries that share a copy of each group.
GROUP_ROWS = 16_384
QUERY_BLOCK = 65_536
BUCKET_ROWS = 1_024
# Queries are routed by the greatest length in each of at most this many ranges of groups.
_RANGES = 1_024
# Below this cosine nearly every vector lies within the bound of one coordinate.
_SELECTIVE_COSINE = 0.5
# Products of smaller sums of squares are exact in floating point.
_EXACT = float(1 << 52)


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of integers, padded with zeros to the longest."""
    sizes = np.diff(column.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Search:
    """The best products of some queries over the buckets seen so far, none below ``least``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.least, self.k = ids, vectors, least, k
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one bucket."""
        width = max(vectors.shape[1], self.vectors.shape[1])
        if self.vectors.shape[1] < width:
            self.vectors = np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))
        vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        reach = self.lengths * lengths.max() * (1 + 1e-9)
        least = np.maximum(self.least, [s[-1] if len(s) == self.k else -np.inf for _, s in self.found])
        open_queries = np.flatnonzero(reach >= least)
        cosine = np.where(reach > 0, least / np.maximum(reach, 1e-300), -1.0)
        exact = float if self.lengths.max(initial=0) * lengths.max() < _EXACT else object
        wide = open_queries[cosine[open_queries] < _SELECTIVE_COSINE]
        for at in range(0, len(wide), 256):
            some = wide[at:at + 256]
            products = self.vectors[some].astype(exact) @ vectors.T.astype(exact)
            for query, row in zip(some, products):
                near = np.flatnonzero(row >= least[query])
                self._merge(query, ids[near], row[near])
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        for query in open_queries[cosine[open_queries] >= _SELECTIVE_COSINE]:
            strongest = int(np.argmax(np.abs(self.vectors[query])))
            own = self.vectors[query, strongest] / self.lengths[query]
            room = np.sqrt(max(1 - cosine[query] ** 2, 0) * max(1 - own ** 2, 0)) + 1e-6
            near = np.flatnonzero(np.abs(unit[:, strongest] - cosine[query] * own) <= room + (1 - cosine[query]) * abs(own))
            products = self.vectors[query].astype(exact) @ vectors[near].T.astype(exact)
            high = products >= least[query]
            self._merge(query, ids[near][high], products[high])

    def _merge(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.ids[query]
        if other.any():
            held, best = self.found[query]
            self.found[query] = _best(np.concatenate((held, ids[other])), np.concatenate((best, scores[other].astype(np.int64))), self.k)


def _search_cells(rows: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best products of the queries and vectors in each cell.

    Takes ``part, block`` (the cell), ``least`` (null for vectors), ``length, vec_id, vector``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, buckets = None, []
        for batch in batches:
            cells = np.stack([batch.column(name).to_numpy() for name in ("part", "block", "is_query")], 1)
            edges = [0, *(np.flatnonzero((cells[1:] != cells[:-1]).any(1)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                *here, is_query = cells[start].tolist()
                if here != cell:
                    cell, buckets = here, []
                for at in range(start, end, BUCKET_ROWS):
                    some = batch.slice(at, min(BUCKET_ROWS, end - at))
                    ids, vectors = some.column("vec_id").to_numpy(), _matrix(some.column("vector"))
                    if not is_query:
                        buckets.append((ids, vectors))
                        continue
                    state = Search(ids, vectors, some.column("least").to_numpy(), k)
                    for bucket in buckets:
                        state.add(*bucket)
                    sizes = [len(found) for found, _ in state.found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, sizes)), *(pa.array(np.concatenate(part)) for part in zip(*state.found))],
                        names=["query_id", "vec_id", "score"])

    return (rows.repartition("part", "block").sortWithinPartitions("part", "block", "is_query", F.desc("length"), "vec_id")
            .drop("length").mapInArrow(search, "query_id long, vec_id long, score long"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int, group_rows: int = GROUP_ROWS,
                 query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products, ties to the smaller id.

    Both frames hold ``vec_id`` and ``vector``, an array of longs. A query never finds rows of
    its own id; if fewer than ``k`` others exist, all are returned. Null vectors, null
    components and null ids take no part; a shorter vector counts as filled up with zeros.
    Repeated rows count once. Scores must fit a long. A task holds about ``group_rows`` vectors,
    and each of them is sent once for every ``query_block`` queries.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = lambda df: (df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
                         .filter("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
                         .distinct().withColumn("length", length))
    asked = materialize(usable(queries), "queries")
    blocks = math.ceil(asked.count() / query_block) or 1
    groups = math.ceil(vectors.count() / group_rows) or 1
    stored = materialize(usable(vectors).repartitionByRange(groups, F.desc("length"), "vec_id", F.xxhash64("vector"))
                         .withColumn("part", F.spark_partition_id()), "vectors")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))

    def cells(held: DataFrame, sent: DataFrame) -> DataFrame:
        held = held.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "least": F.lit(0.0), "is_query": F.lit(0)})
        return _search_cells(held.unionByName(sent.withColumn("is_query", F.lit(1))), k)

    # The first group that holds anything has the longest vectors.
    first, last = stored.agg(F.min("part"), F.max("part")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = cells(stored.filter(F.col("part") == first), asked.withColumns({"part": F.lit(first), "least": F.lit(float("-inf"))}))
    if last > first:
        found = materialize(found, "longest-products")
        step = math.ceil((last - first) / _RANGES)
        ranges = (stored.filter(F.col("part") > first).groupBy(F.floor((F.col("part") - first - 1) / step).alias("range"))
                  .agg(F.max("length").alias("longest"), F.max("part").alias("last")).orderBy("range").collect())
        least = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
        least = least.select("vec_id", F.when(F.col("n") == k, F.col("least").cast("double")).alias("least"))
        # Lengths fall from range to range, so a query needs all groups up to the last range it can reach.
        reached = F.size(F.filter(F.array(*[F.lit(r.longest) for r in ranges]),
                                  lambda longest: longest * F.col("length") * (1 + 1e-9) >= F.col("least")))
        sent = (asked.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
                .withColumn("reached", reached).filter("reached > 0")
                .withColumn("part", F.explode(F.sequence(F.lit(first + 1), F.element_at(F.array(*[F.lit(r.last) for r in ranges]), F.col("reached")))))
                .drop("reached"))
        found = found.unionAll(cells(stored.filter(F.col("part") > first), sent))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
