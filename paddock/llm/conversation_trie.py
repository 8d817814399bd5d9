"""Prefix trie of conversations: which turns many conversations begin with.

Conversations that start with the same turns share the nodes of those turns.  A node
is named by a 128-bit digest of its turns.  Counts that need no order are plain Spark
aggregates.  Counts over subtrees are summed in shards: each shard takes whole
conversations, gives their distinct digests slots in a node table by a minimal perfect
hash, and adds up flat arrays from the deepest nodes to the root.  Summing the shards'
tables gives the result, as every node is counted only in the shard of its smallest
member.  A beginning that most conversations share is thus spread over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from paddock.llm.texts import stored

SHARD_ROWS = 200_000   # nodes of the conversations in one table, about
LIST_ROWS = 10_000     # conversation ids joined into one piece of a list


class NodeTable:
    """Slots 0..n-1 for n distinct 128-bit digests, by a minimal perfect hash.

    Each level has twice as many places as it has digests; a digest that is alone at
    its place stays there, the others go on to the next level.  Slots number the places
    taken.  The digests are kept by slot, so that a lookup can be verified.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = digests, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(places, minlength=2 * len(left) + 1) == 1
            ranks = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            taken += int(alone.sum())
            self.levels.append(ranks)
            left = left[~alone[places]]
        self.digests = np.empty_like(digests)
        self.digests[self._find(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = digests[:, 0] * np.uint64(2 * level + 1) + digests[:, 1]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        open_rows = np.arange(len(digests))
        for level, ranks in enumerate(self.levels):
            found = ranks[self._places(digests[open_rows], level, len(ranks))]
            slots[open_rows] = found
            open_rows = open_rows[found < 0]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; raises for one that the table doesn't hold."""
        slots = self._find(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise ValueError("a digest has no slot in this table")
        return slots


def _subtree_sums(shard: pa.Table) -> pa.RecordBatch:
    """Digest, children, leaves and saved weight of every distinct node of a shard.

    Rows are in order of conversation and depth, so a node's parent is in the row before.
    """
    depths, leaf, weight, owned = (shard.column(c).to_numpy() for c in ("depth", "leaf", "weight", "owned"))
    digests = np.stack([shard.column(c).to_numpy() for c in ("high", "low")], axis=1).view(np.uint64)
    table = NodeTable(np.unique(digests, axis=0))
    slots = table.slots(digests)
    depth, parent, children, leaves, saved = np.zeros((5, len(table.digests)), np.int64)
    depth[slots] = depths
    below = np.flatnonzero(depths > 0)
    parent[slots[below]] = slots[below - 1]
    leaves[slots[owned]], saved[slots[owned]] = leaf[owned], weight[owned]
    np.add.at(children, parent[slots[owned & (depths > 0)]], 1)
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        if depth[level[0]] > 0:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (*table.digests.view(np.int64).T, children, leaves, saved)],
        ["high", "low", "n_children", "n_leaves", "saved"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up a partition in shards of whole conversations."""
    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        if len(held) >= SHARD_ROWS:
            starts = np.flatnonzero(held.column("depth").to_numpy() == 0)
            if starts[-1] > 0:
                yield _subtree_sums(held.slice(0, starts[-1]))
                held = held.slice(starts[-1])
    if held is not None and len(held):
        yield _subtree_sums(held)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ordered names of each node into pieces."""
    for batch in batches:
        for part in (batch.slice(i, LIST_ROWS) for i in range(0, batch.num_rows, LIST_ROWS)):
            high, low = (part.column(i).to_numpy() for i in (0, 1))
            cuts = np.flatnonzero((np.diff(high) != 0) | (np.diff(low) != 0)) + 1
            starts = [0, *cuts.tolist()]
            names = part.column("name").to_pylist()
            joined = [",".join(names[a:b]) for a, b in zip(starts, [*starts[1:], part.num_rows])]
            first = part.take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([*first.columns[:3], pa.array(joined)], schema=batch.schema)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces of each node in order, one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, _, names in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) == node:
                digest.update(b"," + names.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (high, low), hashlib.sha256(names.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["high", "low", "ends_sha256"])


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix: ``conv_id``, ``depth`` (turns), the prefix's
    digest ``high``, ``low`` and its parent's, the last turn's ``bytes``, and ``ends``,
    whether the conversation has no more turns.

    Texts are hashed with their place in the conversation, so a prefix's digest is the
    running exclusive or over its turns and nothing is gathered per conversation.
    """
    said = turns.select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    tops = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
        F.lit("").alias("role"), F.lit("").alias("text"))
    order = Window.partitionBy("conv_id").orderBy("part", "turn", "role", "text")
    rows = said.union(tops).where("conv_id IS NOT NULL").withColumn("depth", F.row_number().over(order) - 1)
    rows = rows.select("conv_id", F.col("depth").cast("long").alias("depth"),
                       F.octet_length("text").cast("long").alias("bytes"), *(
        F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64(F.lit(seed), "depth", "role", "text")).alias(c)
        for seed, c in enumerate(("high", "low"))))
    order = Window.partitionBy("conv_id").orderBy("depth")
    rows = rows.select("conv_id", "depth", "bytes", F.lead("depth").over(order).isNull().alias("ends"), *(
        F.bit_xor(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("high", "low")))
    return rows.select("*", *(F.lag(c).over(order).alias(f"parent_{c}") for c in ("high", "low")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn`` (NULL first), equal ones by role and text, and repeated rows are turns of
    their own.  NULL roles and texts count as empty.  Rows without a ``conv_id`` belong to
    no conversation and are left out.  ``conversations`` may name conversations that have
    no turns; without it only those in ``turns`` count.  No conversation at all gives no
    row.  Other columns are ignored.

    Columns: ``conv_id`` (smallest member) and ``depth``, which identify the node;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` below or at the node;
    ``saved_bytes``, what storing each turn of the subtree once saves; ``ends_sha256``, a
    digest of the members that end here.
    """
    rows = stored(prefixes(turns, turns if conversations is None else conversations), "prefixes")
    node = ["high", "low"]
    nodes = stored(rows.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.every("ends").alias("leaf"), ((F.count("*") - 1) * F.min("bytes")).alias("weight"),
        F.min("parent_high").alias("parent_high"), F.min("parent_low").alias("parent_low")), "nodes")
    owned = nodes.select("conv_id", "depth", F.col("leaf").cast("long").alias("leaf"), "weight", F.lit(True).alias("owned"))
    shards = rows.select("conv_id", "depth", *node).join(owned, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", *node, F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce("weight", F.lit(0)).alias("weight"), F.coalesce("owned", F.lit(False)).alias("owned"))
    sums = shards.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        _shards, "high long, low long, n_children long, n_leaves long, saved long").groupBy(*node).agg(
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")))
    ends = rows.where("ends").select(*node, "conv_id", F.col("conv_id").cast("string").alias("name"))
    pieces = ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id").mapInArrow(
        _pieces, ends.schema)
    lists = pieces.repartition(*node).sortWithinPartitions(*node, "conv_id").mapInArrow(
        _list_digests, "high long, low long, ends_sha256 string")
    whole = nodes.join(sums, node).join(lists, node, "left")
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["parent_high", "parent_low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
