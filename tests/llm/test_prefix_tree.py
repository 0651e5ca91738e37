"""The tree of shared beginnings against a plain dictionary of tuples; all conversations are made up for the tests."""

import collections
import hashlib
import random

import numpy as np

from claimwise.llm.prefix_tree import DoubleArray, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, n_convs string"


def expected(turns, ids=()):
    """Nodes by brute force; each conversation is a tuple of (role, text) pairs."""
    turns = {**{i: () for i in ids}, **turns}
    members, next_turns = collections.defaultdict(list), collections.defaultdict(set)
    for conv, own in turns.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(conv)
            if d:
                next_turns[own[: d - 1]].add(own[:d])
    leaves, saved, out = {}, {}, collections.Counter()
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[n] for n in next_turns[node]) or 1
        saved[node] = sum(saved[n] for n in next_turns[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(turns[c]) == len(node))
        out[
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(next_turns[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ] += 1
    return out


def rows_of(turns):
    return [(c, i, role, text, "x", "y") for c, own in turns.items() for i, (role, text) in enumerate(own)]


def test_equals_brute_force_however_the_ranges_are_cut(spark):
    rng = random.Random(3)
    turns = {}
    for conv in range(400):
        # A third are copies of one conversation, and most others begin like it.
        own = [("user", "good morning to you"), ("bot", "hi"), ("user", "a b"), ("bot", "bye")]
        if conv % 3:
            own = own[: rng.randrange(4)] + [("user", rng.choice("abcde") * rng.randrange(1, 3)) for _ in range(rng.randrange(5))]
        turns[conv * 70_001] = tuple(own)
    turns[5] = tuple(("user", f"line {i}") for i in range(900))
    turns[6] = turns[5][:700]
    rows = rows_of(turns)
    rng.shuffle(rows)
    without_turns = spark.createDataFrame([(c,) for c, own in turns.items() if not own] + [(None,)], "conv_id long")
    for size in (2_000_000, 40):
        got = prefix_tree(spark.createDataFrame(rows, SCHEMA), without_turns, range_turns=size).collect()
        assert collections.Counter(map(tuple, got)) == expected(turns)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 2, "user", "x"), (1, 2, "user", "x"), (2, None, "", ""), (2, 1, "user", "x"),
        (3, 0, "us", "erx"), (4, 0, "user", "x"), (None, 0, "user", "nobody's"), (5, 0, "user", "long " * 200_000),
    ]
    got = prefix_tree(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    empty, x = ("", ""), ("user", "x")
    assert collections.Counter(map(tuple, got)) == expected({
        1: (empty, x, x), 2: (empty, x), 3: (("us", "erx"),), 4: (x,), 5: (("user", "long " * 200_000),),
    })
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_keeps_the_children_of_all_nodes_apart():
    rng = np.random.default_rng(1)
    trie, children, level = DoubleArray(4), {}, np.zeros(1, np.int64)
    for _ in range(4):
        pairs = sorted({(int(p), int(t)) for p in level for t in rng.integers(0, 5000, rng.integers(1, 9))})
        parents, turns = (np.array(column) for column in zip(*pairs))
        trie.add_children(parents, turns)
        level = trie.child(parents, turns)
        children |= dict(zip(pairs, level.tolist()))
    assert len(set(children.values())) == len(children) and min(children.values()) > 0
    missing = [(p, t) for p, _ in children for t in (7, 4999) if (p, t) not in children]
    assert (trie.child(*(np.array(column) for column in zip(*missing))) == -1).all()
