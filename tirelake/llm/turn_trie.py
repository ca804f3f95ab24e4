"""Conversations that begin with the same turns, as a prefix tree.

Every distinct sequence of first turns is a node; the conversations that start with it are its
members. Where many conversations share their beginning, the tree shows how much text could be
stored or computed once.

Spark sorts the conversations by their turns and deals them into shards of neighbours. Within
a shard, turns are numbered by a dictionary, and a ternary search tree takes the sequences,
the middle one first, so that the turns that may follow a node form a balanced search tree.
One pass from the youngest node back to the root adds up what lies below each node. Only nodes
on a path that continues in the next shard are then merged; a shard knows how many turns it
shares with its neighbours, so that each node is counted as new in one shard alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelake.session import materialize

SHARD_CONVERSATIONS = 50_000
_PARTS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_bytes long, ends array<long>")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class TurnTree:
    """A ternary search tree over sequences of numbered turns.

    ``below`` leads from a node to the search tree of the turns that may follow, ``less`` and
    ``more`` from a turn to those with smaller and larger numbers. Node 0 is the root.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth, self.size = [-1], [-1], [0], [0]
        self.below, self.less, self.more = [-1], [-1], [-1]

    def _new(self, turn: int, parent: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size),
                              (self.below, -1), (self.less, -1), (self.more, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of a sequence, added where it is missing; ``sizes`` are the bytes of its turns."""
        node = 0
        for turn, size in zip(turns, sizes):
            at, links, place = self.below[node], self.below, node
            while at >= 0 and self.turn[at] != turn:
                links, place = (self.less if turn < self.turn[at] else self.more), at
                at = links[at]
            if at < 0:
                at = links[place] = self._new(turn, node, size)
            node = at
        return node


def middle_first(count: int) -> Iterator[int]:
    """The places of a sorted list, each middle before its halves."""
    halves = [(0, count)]
    while halves:
        low, high = halves.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            halves += [(low, middle), (middle + 1, high)]


def _path_keys(turns: list[bytes], depth: int) -> list[bytes]:
    """A key for each of the first nodes of a path, the root's first."""
    digest, keys = md5(usedforsecurity=False), []
    for turn in [b"", *turns[:depth]]:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard; those that other shards may hold as well have a ``key``."""
    before, after = table.column("before")[0].as_py(), table.column("after")[0].as_py()
    lists = table.column("turns").combine_chunks()
    bounds, said = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
    flat = said.dictionary_encode()
    # Numbers in the order of the keys keep neighbours together as Spark sorted them.
    rank = np.empty(len(flat.dictionary), np.int64)
    rank[pc.sort_indices(flat.dictionary).to_numpy()] = np.arange(len(rank))
    codes, sizes = rank[flat.indices.to_numpy()].tolist(), table.column("sizes").combine_chunks().flatten().to_pylist()
    convs = table.column("conv_id").to_pylist()
    members: dict[tuple[int, ...], list[int]] = {}
    where = {}
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        turns = tuple(codes[a:b])
        members.setdefault(turns, []).append(convs[row])
        where[turns] = (a, b)
    paths = sorted(members)

    tree, ending = TurnTree(), {}
    for at in middle_first(len(paths)):
        a, b = where[paths[at]]
        ending[paths[at]] = tree.insert(list(paths[at]), sizes[a:b])
    nodes = len(tree.turn)
    ends: list[list[int]] = [[] for _ in range(nodes)]
    count, least = [0] * nodes, [None] * nodes
    for path, node in ending.items():
        ends[node] = sorted(members[path])
        count[node], least[node] = len(ends[node]), ends[node][0]

    def shared(path: tuple[int, ...], turns: int) -> list[int]:
        """The first nodes of a path, from the root down to that many turns; none for a negative number."""
        node, found = ending[path], []
        while node >= 0:
            if tree.depth[node] <= turns:
                found.append(node)
            node = tree.parent[node]
        return found[::-1]

    earlier, later = shared(paths[0], before), shared(paths[-1], after)
    keys: list[bytes | None] = [None] * nodes
    for path, own in ((paths[0], earlier), (paths[-1], later)):
        a, b = where[path]
        for node, key in zip(own, _path_keys(said.slice(a, b - a).to_pylist(), len(own) - 1) if own else ()):
            keys[node] = key

    new, open_end = [1] * nodes, set(later)
    for node in earlier:
        new[node] = 0
    children, leaves, saved, bare = [0] * nodes, [0] * nodes, [0] * nodes, [True] * nodes
    for node in range(nodes - 1, -1, -1):  # a node is younger than its parent
        if bare[node] and node not in open_end:
            leaves[node] = 1
        saved[node] += (count[node] - new[node]) * tree.size[node]
        up = tree.parent[node]
        if up >= 0:
            bare[up] = False
            count[up] += count[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += new[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    up = tree.parent
    return pa.table({"key": pa.array(keys, pa.binary()), "parent_key": pa.array([keys[p] if p >= 0 else None for p in up], pa.binary()),
                     "conv_id": least, "depth": tree.depth, "parent_conv_id": pa.array([least[p] if p >= 0 else None for p in up], pa.int64()),
                     "n_convs": count, "n_children": children, "n_leaves": leaves, "saved_bytes": saved,
                     "ends": pa.array(ends, pa.list_(pa.int64()))})


def _common(a: str, b: str) -> Column:
    """How many first elements two arrays share; -1 if one is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _sharded(convs: DataFrame, shard_conversations: int) -> DataFrame:
    """Conversations sorted into shards, with the turns shared with the shard ``before`` and ``after``."""
    spark = convs.sparkSession
    shards = max(convs.count() // shard_conversations + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The id splits conversations that are equal, however many there are.
    placed = materialize(convs.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()), "shards")
    edges = placed.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    by_shard = Window.orderBy("shard")  # one row for each shard
    edges = (edges.withColumn("previous", F.lag("last").over(by_shard)).withColumn("next", F.lead("first").over(by_shard))
             .select("shard", _common("first", "previous").alias("before"), _common("last", "next").alias("after")))
    return placed.join(edges, "shard")


def turn_trie(turns: DataFrame, conversations: DataFrame | None = None,
              shard_conversations: int = SHARD_CONVERSATIONS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where conversations end in it.

    ``turns`` holds ``conv_id, turn, role, text``; turns are taken in the order of ``turn``, null
    first, and at a tie in that of a hash. Null roles and texts count as empty. ``conversations``
    may name in ``conv_id`` further ones that have no turns. Rows without a ``conv_id`` are left
    out, and repeated rows are turns of their own. Memory holds 16 bytes for each turn of a
    conversation, never its texts.

    Nodes: ``conv_id`` (the smallest member) and ``depth`` name a node, ``parent_conv_id`` with
    the depth above its parent, null for the root. ``n_convs`` counts members, ``n_children``
    the turns that follow, ``n_leaves`` the nodes at or below it that nothing follows, and
    ``saved_bytes`` the text at or below it that repeats what another member holds.

    Ends: ``conv_id, depth, ends``, with the ids of conversations that have no further turn, in
    ascending order. A node where very many end has several rows, whose ids do not overlap.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    told = (turns.filter("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
                F.col("turn").isNotNull().alias("placed"), F.col("turn").alias("turn"),
                F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
                F.octet_length(text).cast("long").alias("size")).alias("said"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.col("said.key").alias("turns"), F.col("said.size").alias("sizes")))
    if conversations is not None:
        silent = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(told, "conv_id", "left_anti")
        told = told.unionAll(silent.select("conv_id", F.array().cast("array<binary>"), F.array().cast("array<long>")))
    parts = materialize(_sharded(materialize(told, "conversations"), shard_conversations).groupBy("shard")
                        .applyInArrow(_shard_nodes, _PARTS), "nodes")
    merged = materialize(parts.filter("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in _SUMS]), "merged")

    columns = ["conv_id", "depth", "parent_key", "parent_conv_id", *_SUMS]
    below_shared = parts.filter("key is null and parent_key is not null").select(columns).unionByName(
        merged.drop("key"), allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    nodes = (parts.filter("key is null and parent_key is null").select(columns).drop("parent_key")
             .unionByName(below_shared.drop("parent_conv_id").join(parents, "parent_key", "left")
                          .drop("parent_key").withColumnRenamed("merged_parent", "parent_conv_id")))
    ending = parts.filter("size(ends) > 0")
    ends = (ending.filter("key is null").select("conv_id", "depth", "ends")
            .unionByName(ending.select("key", "depth", "ends").join(merged.select("key", "conv_id"), "key").drop("key")))
    return nodes, ends


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's runs of ids, which come in order, one after the other."""
    node, digest = None, None
    rows = lambda found: pa.RecordBatch.from_pylist(found, pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))
    row = lambda: {"conv_id": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}
    for batch in batches:
        found = []
        for conv, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends"))):
            text = ",".join(map(str, ends)).encode()
            if (conv, depth) == node:
                digest.update(b"," + text)
                continue
            if node:
                found.append(row())
            node, digest = (conv, depth), sha256(text)
        yield rows(found)
    if node:
        yield rows([row()])


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: a hash of the ids that end at each node, in order and joined by commas."""
    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ends")[0])
            .mapInArrow(_hash_runs, "conv_id long, depth long, ends_sha256 string"))
