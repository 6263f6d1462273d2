"""A prefix tree of conversations, for training or serving that shares common beginnings.

Conversations are cut into shards by id. In a shard every (position, turn) has a posting: a bit set
of the conversations with that turn there. A depth-first walk intersects the set of a node with the
postings of the next position, which gives its children, how many conversations they hold and which
ones end there. Spark then merges equal nodes of different shards, so no task ever sees more than
its shard, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.storage import stored

SHARD_TURNS = 20_000
ROOT = bytes(16)

_PARTS = "node binary, parent binary, depth long, conv_id long, n_convs long, words long, ends string"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows, sorted by conv_id, in pieces of about SHARD_TURNS rows that never cut a
    conversation in two."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < SHARD_TURNS:
            continue
        table = pa.Table.from_batches(waiting)
        ids = table.column("conv_id").to_numpy()
        cut = int(np.searchsorted(ids, ids[-1]))
        if cut:
            yield table.slice(0, cut)
            waiting = table.slice(cut).to_batches()
    table = pa.Table.from_batches(waiting) if waiting else None
    if table is not None and table.num_rows:
        yield table


def _bits(members: int) -> Iterator[int]:
    """The places of the set bits, lowest first."""
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


class _Shard:
    """The conversations of one shard: ``ids`` ascending, turns at ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, table: pa.Table) -> None:
        ids = table.column("conv_id").to_numpy()
        real = table.column("at").to_numpy() > 0
        self.ids, which = np.unique(ids, return_inverse=True)
        which = which[real]
        self.starts = np.searchsorted(which, np.arange(len(self.ids) + 1)).tolist()
        self.words = table.column("words").to_numpy()[real]
        turns = np.stack([np.arange(len(which)) - np.array(self.starts)[which], table.column("first").to_numpy()[real],
                          table.column("second").to_numpy()[real]], axis=1)
        self.turns = np.ascontiguousarray(turns[:, 1:]).view("V16").ravel().tolist()
        _, codes = np.unique(turns, axis=0, return_inverse=True)
        self.codes = codes.ravel().tolist()
        self.postings = [0] * (max(self.codes, default=-1) + 1)
        for code, conversation in zip(self.codes, which.tolist()):
            self.postings[code] |= 1 << conversation

    def walk(self, lengths: list[int]) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
        """Every node as (key, key of its parent, depth, members, members that end there), a parent
        before its children. ``lengths`` says after how many turns each conversation ends."""
        ends: dict[int, int] = {}
        for i, length in enumerate(lengths):
            ends[length] = ends.get(length, 0) | 1 << i
        everyone = (1 << len(lengths)) - 1
        waiting: list[tuple[bytes, bytes | None, int, int]] = [(ROOT, None, 0, everyone)]
        while waiting:
            key, parent, depth, members = waiting.pop()
            ended = members & ends.get(depth, 0)
            yield key, parent, depth, members, ended
            left = members ^ ended
            while left:
                turn = self.starts[(left & -left).bit_length() - 1] + depth
                inside = left & self.postings[self.codes[turn]]
                left ^= inside
                waiting.append((hashlib.blake2b(key + self.turns[turn], digest_size=16).digest(), key, depth + 1, inside))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every shard; ``ends`` lists the conversations that end there."""
    for shard in map(_Shard, _shards(batches)):
        lengths = [b - a for a, b in zip(shard.starts, shard.starts[1:])]
        ids, words, rows = shard.ids.tolist(), shard.words.tolist(), []
        for key, parent, depth, members, ended in shard.walk(lengths):
            first = (members & -members).bit_length() - 1
            rows.append((key, parent, depth, ids[first], members.bit_count(), words[shard.starts[first] + depth - 1] if depth else 0,
                         ",".join(str(ids[i]) for i in _bits(ended)) or None))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.string()))],
            ["node", "parent", "depth", "conv_id", "n_convs", "words", "ends"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves and repeated words below every node, from the conversations of each shard.

    The smallest conversation of a node owns it. A conversation so owns all its nodes from some depth
    on; the words above that depth repeat another conversation, and it adds a leaf if it owns one.
    """
    for table in _shards(batches):
        shard = _Shard(table)
        marked = table.filter(pc.equal(table.column("at"), 0))
        at = np.searchsorted(shard.ids, marked.column("conv_id").to_numpy())
        whole = np.diff(shard.starts)
        owned, shared, leaves = whole + 1, whole.copy(), np.zeros(len(whole), dtype=np.int64)
        owned[at], shared[at], leaves[at] = (marked.column(name).to_numpy() for name in ("first", "second", "words"))
        until = np.maximum(shared, owned - 1).tolist()
        so_far = np.concatenate([[0], np.cumsum(shard.words)]).tolist()
        repeated = [so_far[start + depth - 1] for start, depth in zip(shard.starts, np.maximum(owned, 1).tolist())]
        rows = []
        leaves = leaves.tolist()
        for key, _, depth, members, _ in shard.walk(until):
            found = list(_bits(members))
            above = max(depth - 1, 0)
            rows.append((key, sum(leaves[i] for i in found), sum(max(repeated[i] - so_far[shard.starts[i] + above], 0) for i in found)))
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))],
                                         ["node", "n_leaves", "saved_tokens"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ``ends`` of a node, joined by commas; rows come sorted by node."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("node", "ends"))))

    def digest(lists: Iterator[tuple[bytes, str]]) -> str:
        total = hashlib.sha256()
        for i, (_, ends) in enumerate(lists):
            total.update(f",{ends}".encode() if i else ends.encode())
        return total.hexdigest()

    digests = ((node, digest(lists)) for node, lists in groupby(rows, itemgetter(0)))
    while some := list(islice(digests, SHARD_TURNS)):
        nodes, texts = zip(*some)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(texts)], ["node", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for a distinct beginning: the first ``depth`` turns, by role and text. Its members
    are the conversations that begin so, the textless root (depth 0) has all. Columns: ``conv_id``, the
    smallest member, which with ``depth`` names the node; ``parent_conv_id`` (null for the root);
    ``n_convs``, members; ``n_children``; ``n_leaves``, nodes without children in the subtree;
    ``saved_tokens``, the words that the subtree's nodes would repeat if every conversation were stored
    on its own; ``ends_sha256``, of the ids of the members that end at the node, ascending and joined by
    commas. Subtrees include their top.

    ``conversations`` may name further ids without turns. Turns are ordered by ``turn``, nulls first;
    turns with the same number are ordered by a hash of their content, and repeated rows are repeated
    turns. A null role or text is empty; rows without conv_id are left out. Without any conversation the
    result is empty. The hashes of one conversation (40 bytes a turn) must fit into a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("at"), "turn", F.xxhash64(role, text).alias("first"),
        F.xxhash64(F.lit(1), text, role).alias("second"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("at")).distinct(), allowMissingColumns=True)
    # Rows with ``at`` 0 only say that a conversation exists; they carry no turn.
    hashed = stored(hashed.fillna(0, ["first", "second", "words"]))

    order = ["conv_id", "at", F.asc_nulls_first("turn"), "first", "second"]
    parts = stored(hashed.repartitionByRange("conv_id").sortWithinPartitions(*order).mapInArrow(_nodes, _PARTS))
    nodes = parts.groupBy("node").agg(
        *(F.min(name).alias(name) for name in ("parent", "depth", "conv_id")), F.sum("n_convs").alias("n_convs"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.max(F.when(F.col("n_convs") > 1, F.col("depth")).otherwise(0)).alias("second"),
        F.max((F.col("n_children") == 0).cast("long")).alias("words")).withColumn("at", F.lit(0))
    marked = hashed.filter("at > 0").unionByName(owners, allowMissingColumns=True)
    sums = marked.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        _sums, "node binary, n_leaves long, saved_tokens long").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    # Shards are ranges of ids, so their lists follow each other in the order of their first ids.
    ends = parts.filter("ends is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInArrow(_digests, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
