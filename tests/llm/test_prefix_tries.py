"""The prefix tree against one of Python dictionaries, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clinilake.llm.prefix_tries import DoubleArray, ordered_turns, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def plain_nodes(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    """All nodes, one dictionary entry each."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return [
        (min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], digest(ends[n]))
        for n in members
    ]


def same(found, expected: list[tuple]) -> None:
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("turns_per_task", [20, 500_000])
def test_equals_a_plain_tree(spark, turns_per_task):
    pick, made = random.Random(2), []
    for i in range(900):
        if i % 3 == 0:
            turns = [("user", "always"), ("assistant", "the same é")]  # a third of all conversations are equal
        elif made and i % 3 == 1:
            turns = pick.choice(made)[: pick.randint(0, 9)] + [("user", f"new {pick.randrange(40)}")] * pick.randint(0, 3)
        else:
            turns = [(pick.choice(["user", "assistant", None]), pick.choice(["a", "b", "", None, "longer text"])) for _ in range(pick.randint(0, 12))]
        made.append(turns)
    made.append([("user", str(i)) for i in range(700)])
    rows = [(pick.randrange(10**9), turns, "clash") for turns in made]
    found = prefix_nodes(spark.createDataFrame(rows, SCHEMA), turns_per_task)
    same(found, plain_nodes([r[:2] for r in rows]))


def test_missing_values(spark):
    rows = [(None, [("user", "x")], None), (7, None, None), (8, [None], None), (8, [(None, None)], None), (3, [("", "")], None)]
    found = prefix_nodes(spark.createDataFrame(rows, SCHEMA))
    same(found, plain_nodes([(7, []), (8, [("", "")]), (8, [("", "")]), (3, [("", "")])]))
    same(prefix_nodes(spark.createDataFrame([], SCHEMA)), [])


def test_turns_are_ordered(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 10, None, "z"), (1, 2, "a", "y"), (1, 2, "a", "y")]
    found = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").groupBy("conv_id").agg(ordered_turns().alias("turns"))
    assert [tuple(t) for t in found.first().turns] == [("a", ""), ("a", "y"), ("a", "y"), ("b", "x"), ("", "z")]


def test_double_array_keeps_all_children():
    pick, tree, slots = np.random.default_rng(4), DoubleArray(), {(): 0}
    level = [()]
    for _ in range(6):
        pairs = sorted({(node, int(t)) for node in level[:200] for t in pick.integers(0, 3000, pick.integers(1, 40))}, key=lambda p: (slots[p[0]], p[1]))
        parents, turns = np.array([slots[n] for n, _ in pairs]), np.array([t for _, t in pairs])
        tree.add(parents, turns)
        reached = tree.step(parents, turns)
        slots |= {(*node, t): int(s) for (node, t), s in zip(pairs, reached)}
        level = [(*node, t) for node, t in pairs]
    assert len(set(slots.values())) == len(slots)
    assert all(tree.step(np.array([slots[n[:-1]]]), np.array([n[-1]]))[0] == s for n, s in slots.items() if n)
