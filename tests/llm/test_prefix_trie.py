"""Shared beginnings of conversations, compared with a dictionary of all prefixes. All chat turns are made up."""

import collections
import hashlib
import random

import numpy as np
import pytest

from anemo.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, spine string"


def _plain(conversations):
    """Rows by (depth, smallest member) from every prefix of every conversation."""
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = collections.Counter(), collections.Counter()
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return {(len(n), min(m)): (
        min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
        hashlib.sha256(",".join(str(i) for i in m if len(conversations[i]) == len(n)).encode()).hexdigest())
        for n, m in members.items()}


def _conversations(seed, count):
    rng = random.Random(seed)
    said = [("user", "hi"), ("user", "héllo 😀"), ("bot", "hi"), ("", ""), ("user", "hi" * 40)]
    found = {i: tuple(rng.choices(said, k=rng.choice([0, 1, 2, 3, 3, 6]))) for i in rng.sample(range(5000), count)}
    same = tuple(rng.choices(said, k=4))
    # A third of all conversations are alike, and one is very long.
    found |= {i: same for i in rng.sample(range(5000, 9000), count // 2)}
    found[9999] = same * 30
    return found


@pytest.mark.parametrize("shard_turns", [1 << 20, 40, 4])
def test_nodes_are_those_of_all_prefixes(spark, shard_turns):
    conversations = _conversations(shard_turns, 300)
    rows = [(i, n, *turn, "clash", "clash") for i, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie.shared_prefixes(spark.createDataFrame(rows, TURNS), ids, shard_turns).collect()
    assert len(got) == len({(r.depth, r.conv_id) for r in got})
    assert {(r.depth, r.conv_id): tuple(r)[2:] for r in got} == _plain(conversations)


def test_closing_parentheses_of_deep_and_wide_trees():
    rng = random.Random(5)
    for n, step in ((1, 1), (2, 1), (63, 9), (3000, 2), (3000, 400)):
        depth = [0]
        for _ in range(n - 1):
            depth.append(rng.randint(max(1, depth[-1] - step + 1), depth[-1] + 1))
        found = prefix_trie.Parentheses(np.array(depth)).find_close()
        opened, want, at = [], {}, 0
        for i, d in enumerate(depth):
            while len(opened) > d:
                want[opened.pop()] = at
                at += 1
            opened.append(i)
            at += 1
        while opened:
            want[opened.pop()] = at
            at += 1
        assert [want[i] for i in range(n)] == found.tolist()


def test_order_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "a", "x", "", ""), (1, None, "b", "y", "", ""), (2, 0, "b", "y", "", ""), (2, 5, "a", "x", "", ""),
            (3, 1, None, None, "", ""), (3, 1, None, None, "", ""), (None, 1, "a", "x", "", "")]
    got = prefix_trie.shared_prefixes(spark.createDataFrame(rows, TURNS)).collect()
    assert {(r.depth, r.conv_id): r.n_convs for r in got} == {(0, 1): 3, (1, 1): 2, (2, 1): 2, (1, 3): 1, (2, 3): 1}
    assert prefix_trie.shared_prefixes(spark.createDataFrame([], TURNS)).count() == 0
