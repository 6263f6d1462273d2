"""The conversation tree against a trie built row by row. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from reviewlab.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, n_convs int"


def plain_tree(rows, more_ids=()):
    """Walks every conversation through nested nodes; leaves and savings are summed bottom-up."""
    conversations = defaultdict(list, {i: [] for i in more_ids})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            conversations[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    nodes = {(): {"members": [], "ends": [], "words": 0}}
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(t[1:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            node = nodes.setdefault(path[:depth], {"members": [], "ends": [], "words": 0})
            node["words"] = len(re.findall(r"[^\x20\x09-\x0D]+", path[depth - 1][1])) if depth else 0
            node["members"].append(conv_id)
        nodes[path]["ends"].append(conv_id)
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path, node in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(node["members"]) - 1) * node["words"]
    return Counter(
        (n["members"][0], len(p), nodes[p[:-1]]["members"][0] if p else None, len(n["members"]), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, n["ends"])).encode()).hexdigest()) for p, n in nodes.items() if n["members"])


def test_matches_a_plain_trie_over_many_shards(spark, monkeypatch):
    pick = random.Random(5)
    rows = [(c, t, pick.choice(["user", "assistant"]) if t else "system", f"turn {pick.randint(1, 2) if t < 4 else pick.random()} " * pick.randint(1, 2), "x", 1)
            for c in range(0, 900, 3) for t in range(pick.randint(1, 7))]
    rows += [(c, t, "user", "the same long conversation", "x", 1) for c in range(1, 900, 3) for t in range(12)]
    whole = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, tree.conversation_tree(whole.repartition(5)).collect())) == plain_tree(rows)


def test_shards_never_cut_a_conversation(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tree, "SHARD_TURNS", 4)
    ids = [1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    batches = [pa.RecordBatch.from_pydict({"conv_id": ids[i : i + 2]}) for i in range(0, len(ids), 2)]
    pieces = [t.column("conv_id").to_pylist() for t in tree._shards(iter(batches))]
    assert [i for piece in pieces for i in piece] == ids and len(pieces) > 2
    assert all(set(a).isdisjoint(b) for i, a in enumerate(pieces) for b in pieces[i + 1 :])


def test_odd_rows(spark):
    rows = [
        (1, 2, "user", "b", None, None), (1, None, "user", "a", None, None), (2, 1, None, None, None, None), (3, 1, "", "", None, None),
        (4, 1, "user", "a", None, None), (4, 2, "user", "b", None, None), (4, 2, "user", "b", None, None), (None, 1, "user", "a", None, None),
        (5, 1, "a b", "c", None, None), (6, 1, "a", "b c", None, None), (-7, 1, "user", "word " * 50_000, None, None),
    ]
    ids = spark.createDataFrame([(9,), (1,), (None,), (9,)], "conv_id long")
    found = tree.conversation_tree(spark.createDataFrame(rows, SCHEMA), ids)
    assert Counter(map(tuple, found.collect())) == plain_tree(rows, [9])


def test_no_conversation_gives_no_node(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_conversation_without_turns_ends_at_the_root(spark):
    found = tree.conversation_tree(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
