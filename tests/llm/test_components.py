"""Connected components against union-find."""

from __future__ import annotations

import random

from hexpulse.llm.components import connected_components


def groups(pairs):
    found = {}
    for node, component in pairs:
        found.setdefault(component, set()).add(node)
    return sorted(map(sorted, found.values()))


def union_find(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[root(a)] = root(b)
    return groups((x, root(x)) for x in list(parent))


def test_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame(edges + edges[:20] + [(5, 5), (None, 3)], "left long, right long")
    assert groups(connected_components(df).collect()) == union_find(edges)


def test_text_nodes_and_no_edges(spark):
    df = spark.createDataFrame([("a", "b"), ("c", "b"), ("x", "y")], "left string, right string")
    assert groups(connected_components(df).collect()) == [["a", "b", "c"], ["x", "y"]]
    assert connected_components(df.limit(0)).collect() == []
