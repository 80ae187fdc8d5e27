"""The tree of conversation beginnings against one built turn by turn.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loko.llm import prefix_trie
from loko.llm.prefix_trie import ZFastTrie, conversation_tree, fattest, prefixes

SCHEMA = "conv_id long, turn long, role string, text string, id int, path string, words int"


def plain_tree(conversations):
    """The same rows from sets of prefixes."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        inner = {other[:-1] for other in members if other}
        saved = sum((len(members[b]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", b[-1][1])) for b in below if b)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(b) == len(node) + 1 for b in below), sum(b not in inner for b in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up(seed=3):
    rng = random.Random(seed)

    def turn():
        return rng.choice(["user", "", "bot"]), rng.choice(["a", "b c", "", "d\te f"])

    found = {i: [turn() for _ in range(rng.choice([0, 1, 1, 2, 3, 5]))] for i in range(90)}
    for i in range(100, 160):
        found[i] = [("user", "hello there")] * 3  # copies
    found |= {200 + i: [("user", "hello there")] * i for i in range(40)}  # each continues the one before
    found[-7], found[11] = found[20][:1], []
    return found


@pytest.mark.parametrize("partitions", [1, 4, 23])
def test_every_beginning(spark, partitions, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    conversations = made_up()
    rows = [(i, n, role or None, text or None, 1, "x", 2) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "lost", 1, "x", 2))
    everyone = spark.createDataFrame([(i, "x") for i in conversations], "conv_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = conversation_tree(spark.createDataFrame(rows, SCHEMA), everyone).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, got), key=str) == plain_tree(conversations)


def test_turns_without_number_come_first_and_repeats_count(spark):
    rows = [(1, 2, "a", "x"), (1, None, "b", "y"), (1, 2, "a", "x"), (2, 0, "b", "y"), (2, 1, "a", "x")]
    got = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]


def test_no_conversations_give_no_rows(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_where_a_sequence_leaves_the_trie():
    rng = random.Random(5)
    trie, seen = ZFastTrie(), set()
    for i in range(600):
        turns = rng.choices("ab", k=rng.randint(0, 300 if i % 9 == 0 else 9))
        ids, words = prefixes("".join(t * 16 for t in turns).encode(), [1] * len(turns))
        known = max((d for d, x in enumerate(ids) if x in seen), default=0)
        edge = trie.exit_edge(ids)
        assert edge.low < known <= edge.depth or known == edge.depth
        assert edge.ids[: known + 1] == ids[: known + 1]
        trie.insert(ids, words, i)
        seen.update(ids)
    assert [fattest(a, b) for a, b in ((0, 9), (4, 7), (8, 9), (3, 4))] == [8, 6, 9, 4]
