"""Prefix trie of conversations: which beginnings are shared, by how many, and what storing them once saves.

A node of depth d is a distinct sequence of d first turns (role and text); the root has depth 0. Conversations are
collapsed before anything is counted: those that are identical become one weighted sequence, with a list of the
conversations that end there. A sequence that is a proper prefix of another isn't a leaf, which an anti-join finds.
The prefixes of the weighted sequences are then aggregated into nodes.

Turns are read as digests, ordered by turn number (null first; equal numbers by digest). A prefix is named by a hash
that can be continued from any turn on, so a very long conversation is split over tasks like everything else, and no
task holds more than a batch of turns. Sums over subtrees need no walk over the tree: the bytes of all
conversations below a node are summed from its sequences, and so are the distinct ones, because every node
belongs to exactly one of the sequences that pass through it, the one with the smallest id.

A null role or text is empty. Rows without a conversation id are left out. Repeated rows are turns of their own. Other
columns are ignored. Without any conversation there is no node, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlab.session import checkpoint_root, materialize

# Prefix hashes are polynomials in the turns' digests, modulo a Mersenne prime.
PRIME = (1 << 127) - 1
BASE = 0x5DEECE66D1234567890ABCDEF1357913
ROOT = bytes(16)
# Conversation ids of one piece of an end list span at most this range.
PIECE_IDS = 1024


class Trie(NamedTuple):
    """``nodes``: node, parent, depth, conv_id (smallest member), parent_conv_id, n_convs, n_children, n_leaves and
    saved_bytes. ``ends``: conv_id and the node where that conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class Reached(NamedTuple):
    """How far a conversation has been read: its turns, the hash of their digests, and the bytes of their texts."""

    conv_id: int | None = None
    depth: int = 0
    prefix: int = 0
    n_bytes: int = 0

    def then(self, digest: int, n_bytes: int) -> Reached:
        return Reached(self.conv_id, self.depth + 1, (self.prefix * BASE + digest + 1) % PRIME, self.n_bytes + n_bytes)

    def joined(self, more: Reached) -> Reached:
        """The state after a further stretch of the same conversation, read on its own."""
        prefix = (self.prefix * pow(BASE, more.depth, PRIME) + more.prefix) % PRIME
        return Reached(self.conv_id, self.depth + more.depth, prefix, self.n_bytes + more.n_bytes)


def _turns(batches: Iterator[pa.RecordBatch], begin: Reached) -> Iterator[tuple[Reached, Reached]]:
    """For every turn, in order, what was reached before and after it."""
    state = begin
    for batch in batches:
        for conv_id, digest, n_bytes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "n_bytes"))):
            before = state if conv_id == state.conv_id else Reached(conv_id)
            state = before.then(int.from_bytes(digest[:15], "big"), n_bytes)
            yield before, state


def _last_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: its first conversation, and what it read of its last one."""
    first, state = None, None
    for before, state in _turns(batches, Reached()):
        first = before.conv_id if first is None else first
    if state:
        yield pa.RecordBatch.from_pydict({
            "task": pa.array([TaskContext.get().partitionId()], pa.int32()), "first_id": pa.array([first], pa.int64()),
            "last_id": pa.array([state.conv_id], pa.int64()), "depth": pa.array([state.depth], pa.int64()),
            "prefix": [state.prefix.to_bytes(16, "big")], "n_bytes": pa.array([state.n_bytes], pa.int64()),
        })


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, prefix, parent, n_bytes, bytes_before, and whether it is the ``last`` turn."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digests = materialize(
        turns.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), "turn",
            F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)).alias("digest"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        ),
        "turn-digests",
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    checkpoint_root(turns.sparkSession)
    # The checkpoint keeps rows in the same tasks and in the same order for both passes.
    ordered = digests.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "n_bytes").checkpoint()

    # One row per task comes back: what the tasks before it have read of the conversation it begins with.
    stretches = ordered.mapInArrow(_last_stretches, "task int, first_id long, last_id long, depth long, prefix binary, n_bytes long").collect()
    begin: dict[int, Reached] = {}
    ends_later: set[int] = set()
    previous, reached = None, Reached()
    for s in sorted(stretches, key=lambda row: row.task):
        if reached.conv_id == s.first_id:
            begin[s.task] = reached
            ends_later.add(previous)
        stretch = Reached(s.last_id, s.depth, int.from_bytes(s.prefix, "big"), s.n_bytes)
        reached = reached.joined(stretch) if reached.conv_id == s.first_id == s.last_id else stretch
        previous = s.task

    names = ["conv_id", "depth", "prefix", "parent", "n_bytes", "bytes_before", "last"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]

    def name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rows, waiting = [], None
        for before, after in _turns(batches, begin.get(task, Reached())):
            if waiting:
                rows.append((*waiting, before.conv_id != waiting[0] or before.depth == 0))
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows = []
            waiting = (
                after.conv_id, after.depth, after.prefix.to_bytes(16, "big"), before.prefix.to_bytes(16, "big"),
                after.n_bytes - before.n_bytes, before.n_bytes,
            )
        if waiting:
            rows.append((*waiting, task not in ends_later))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "conv_id long, depth long, prefix binary, parent binary, n_bytes long, bytes_before long, last boolean"
    return materialize(ordered.mapInArrow(name_prefixes, schema), "prefixes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ones by their ``conv_id``; those without turns end at the root.
    """
    paths = prefixes(turns)
    ends = paths.filter("last").select("conv_id", F.col("prefix").alias("node"), (F.col("bytes_before") + F.col("n_bytes")).alias("total"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        turnless = ids.join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(turnless.select("conv_id", F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("total")))
    ends = materialize(ends, "ends")

    # Identical conversations become one sequence, named by the smallest id, whose turns stand for all of them.
    collapsed = ends.groupBy("node", "total").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    continued = paths.select(F.col("parent").alias("node")).distinct()
    leaves = collapsed.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = materialize(
        collapsed.join(leaves, "conv_id", "left").select("conv_id", "weight", "total", F.coalesce("leaf", F.lit(0)).alias("leaf")), "sequences"
    )
    steps = paths.select("conv_id", F.col("prefix").alias("node"), "parent", "depth", "bytes_before").join(sequences, "conv_id")
    at_root = sequences.select(
        "conv_id", F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("bytes_before"), "weight", "total", "leaf",
    )
    steps = steps.select(at_root.columns).unionByName(at_root)

    # Parent, depth and bytes_before follow from the node, so grouping by them too changes nothing.
    nodes = materialize(
        steps.groupBy("node", "parent", "depth", "bytes_before").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
            F.sum(F.col("weight") * (F.col("total") - F.col("bytes_before"))).alias("all_bytes"),
        ),
        "nodes",
    )
    # From its first own node on, all nodes of a sequence are its own.
    own = nodes.groupBy("conv_id").agg(F.min("bytes_before").alias("own_from"))
    distinct = (
        steps.join(own, "conv_id", "left")
        .groupBy("node")
        .agg(F.sum(F.col("total") - F.greatest("bytes_before", F.coalesce("own_from", "total"))).alias("distinct_bytes"))
    )
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(distinct, "node").join(children, "node", "left").join(parents, "parent", "left")
    return Trie(
        found.select(
            "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves", (F.col("all_bytes") - F.col("distinct_bytes")).alias("saved_bytes"),
        ),
        ends.select("conv_id", "node"),
    )


def end_list_digests(ends: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The ids are joined in pieces of bounded size, and the digest reads one piece after the other.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, nodes, digests = None, None, [], []
        for batch in batches:
            for next_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if next_node == node:
                    sha.update(b",")
                else:
                    if sha:
                        nodes.append(node)
                        digests.append(sha.hexdigest())
                    node, sha = next_node, hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
            nodes, digests = [], []
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie with a digest of the conversations that end at each."""
    trie = prefix_trie(turns, conversations)
    nobody = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(end_list_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
    )
