"""The trie of conversations against plain Python; all turns are made up for the tests."""

import hashlib
import random

import pytest

from lagscope.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard, block", [(1024, 1024), (4, 1024), (3, 2), (1, 4)])
def test_trie_matches_plain_python(spark, shard, block):
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["ann", "bob"]), rng.choice(["hi", "hi there you", ""])) for _ in range(rng.randint(1, 9))] for c in range(40)}
    for c in range(40, 60):
        conversations[c] = conversations[7][: rng.randint(1, 9)]
    rows = [(c, t * 3, r, x or None, "clash") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows += [(60, None, "ann", "hi", None), (60, 0, None, None, None), (61, 1, "bob", "hi", None), (61, 1, "bob", "hi", None), (None, 1, "bob", "hi", None)]
    conversations |= {60: [("ann", "hi"), ("", "")], 61: [("bob", "hi")] * 2, 70: []}
    rng.shuffle(rows)
    ids = spark.createDataFrame([(7,), (70,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids, shard=shard, block=block)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected_trie(conversations), key=repr)


def test_one_conversation_of_many_turns_and_none(spark):
    turns = [(1, t, "ann", f"word {t % 7}", None) for t in range(5000)] + [(2, t, "ann", f"word {t % 7}", None) for t in range(3000)]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(turns, TURNS), block=512).collect()}
    assert set(found) == {(1, depth) for depth in range(5001)}
    assert (found[1, 0].n_convs, found[1, 3000].n_convs, found[1, 3001].n_convs, found[1, 0].n_leaves, found[1, 0].saved_tokens) == (2, 2, 1, 1, 6000)
    assert found[1, 3000].ends_sha256 == hashlib.sha256(b"2").hexdigest()
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
