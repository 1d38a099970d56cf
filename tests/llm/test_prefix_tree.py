"""The tree of conversation beginnings against a tree built in memory, and list ranking against a plain list."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tessera.llm import list_ranking, prefix_tree as module
from tessera.llm.list_ranking import list_places
from tessera.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node int"


def plain_tree(turns: list[tuple], empty: list[int]) -> tuple[list[tuple], dict[int, tuple]]:
    convs = defaultdict(list, {c: [] for c in empty})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    ends = {c: tuple((role, text) for *_, role, text in sorted(rows, key=lambda r: r[:2])) for c, rows in convs.items()}
    members = defaultdict(list)
    for conv, path in ends.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs_ in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs_) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(((min(m), len(path), min(members[path[:-1]]) if path else -1, len(m), children[path], leaves[path], saved[path])
                   for path, m in members.items())), ends


@pytest.mark.parametrize("small", [False, True])
def test_tree_matches_one_built_in_memory(spark, monkeypatch, small):
    if small:  # many blocks, and rounds of ranking
        monkeypatch.setattr(module, "BLOCK", 2)
        monkeypatch.setattr(list_ranking.list_places, "__defaults__", (4,))
    rng = random.Random(small)
    turns = [(conv, turn, rng.choice("ua"), rng.choice(["é", "b", "cc", ""]), 7) for conv in range(150) for turn in range(rng.randrange(1, 6))]
    turns += [(500, turn, "u", "b", 7) for turn in range(300)] + [(501, turn, "u", "b", 7) for turn in range(299)]  # made-up long conversations
    turns += [(600, None, None, None, None), (600, 1, "a", None, None), (601, 1, "u", "b", 7), (601, 1, "u", "b", 7), (None, 1, "a", "lost", None)]
    empty = [700, 701]
    tree, ends = prefix_tree(spark.createDataFrame(turns, SCHEMA).repartition(5), empty=spark.createDataFrame([(c,) for c in empty], "conv_id long"))
    want, paths = plain_tree(turns, empty)
    rows = tree.collect()
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in rows)
    assert got == want
    assert len({r.node_id for r in rows}) == len(rows)
    at = {r.conv_id: r.node_id for r in ends.collect()}
    assert at.keys() == paths.keys()
    assert all((at[a] == at[b]) == (paths[a] == paths[b]) for a in paths for b in paths)


def test_no_conversations_give_no_tree(spark):
    tree, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.count() == ends.count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 500])
def test_places_follow_the_links(spark, n):
    elements = random.Random(n).sample(range(10 * n + 10), n + 1)
    links = spark.createDataFrame(list(zip(elements, elements[1:])), "a long, b long").repartition(3)
    assert {r.element: r.place for r in list_places(links, 3).collect()} == {e: i for i, e in enumerate(elements)}
