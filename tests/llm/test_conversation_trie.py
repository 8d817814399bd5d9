"""The prefix trie against a dictionary of prefixes, on chats made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from paddock.llm import conversation_trie
from paddock.llm.conversation_trie import NodeTable, prefix_trie


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    leaf = lambda node: not any(len(n) == len(node) + 1 for n in below(node))
    found = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(node))
        found[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below(node)),
            sum(map(leaf, below(node))),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("shard_rows, list_rows", [(200_000, 10_000), (5, 3)])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, shard_rows, list_rows):
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(conversation_trie, "LIST_ROWS", list_rows)
    pick = random.Random(3)
    chats = {conv: [(pick.choice(["user", ""]), pick.choice(["hi", "né", ""])) for _ in range(pick.randrange(6))]
             for conv in pick.sample(range(500), 120)}
    chats |= {conv: [("user", "same")] * 3 for conv in range(1_000, 1_060)}  # one large group of copies
    chats[2_000] = [("user", "on and on")] * 70
    rows = [(conv, None if i == 0 else i, role or None, text or None, -1) for conv, turns in chats.items()
            for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    known = spark.createDataFrame([(c,) for c in chats] * 2, "conv_id long")
    found = prefix_trie(turns, known).collect()
    want = plain_trie(chats)
    assert len(found) == len(want)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).collect() == []


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 1 << 64, (5_000, 2), np.uint64)
    table = NodeTable(digests)
    assert sorted(table.slots(digests)) == list(range(5_000))
    with pytest.raises(ValueError, match="no slot"):
        table.slots(digests[:1] + np.uint64(1))
