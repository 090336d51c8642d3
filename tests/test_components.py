"""Clustering by shared devices against a union-find over the same edges."""

from __future__ import annotations

import collections

from consentlake.operators.components import bipartite_components, component_sizes
from consentlake.plans.profiling import device_owner_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("L", left)), find(("R", right))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    out = {}
    for members in groups.values():
        lefts = sorted(n[1] for n in members if n[0] == "L")
        rights = {n[1] for n in members if n[0] == "R"}
        for n in lefts:
            out[n] = (lefts[0], len(lefts), len(rights))
    return out


def test_long_chain_and_small_clusters(spark):
    # A chain e00 - s00 - e01 - s01 - ... forces many propagation steps.
    chain = [(f"e{i:02d}", f"s{i:02d}") for i in range(40)] + [(f"e{i + 1:02d}", f"s{i:02d}") for i in range(39)]
    others = [("x1", "d1"), ("x2", "d1"), ("x3", "d2"), ("x3", "d2"), ("y", "d3")]
    edges = chain + others
    df = spark.createDataFrame(edges, "left string, right string")
    labels, rights = bipartite_components(df)
    got = {r.node: (r.label, r.left_nodes, r.right_nodes) for r in component_sizes(labels, rights).collect()}
    assert got == union_find(edges)


def test_chain_whose_names_fall_towards_both_ends(spark):
    # 300 people in a row; the largest names stand in the middle.
    n = 300
    names = [f"e{min(i, n - 1 - i):03d}{'b' if i >= n // 2 else 'a'}" for i in range(n)]
    edges = [(names[i], f"s{j:03d}") for i in range(n) for j in (i - 1, i) if 0 <= j < n - 1]
    labels, rights = bipartite_components(spark.createDataFrame(edges, "left string, right string"))
    assert {r.label for r in labels.collect()} == {"e000a"}
    assert labels.count() == n and rights.count() == n - 1


def test_same_answer_when_labels_are_salted(spark):
    edges = [(f"e{i}", "hub") for i in range(30)] + [("e0", "s1"), ("z", "s2")]
    df = spark.createDataFrame(edges, "left string, right string")
    labels, rights = bipartite_components(df, broadcast_bytes=-1, hot_key_rows=3)
    got = {r.node: (r.label, r.left_nodes, r.right_nodes) for r in component_sizes(labels, rights, broadcast_bytes=-1, hot_key_rows=3).collect()}
    assert got == union_find(edges)


def test_customer_clusters_ignore_case_and_nulls(spark):
    # Made-up customer rows: case variants of one e-mail and device, NULL keys, a repeat.
    rows = [
        ("A@x", "D1"), ("a@x", "d1"), ("b@x", "D1"), ("b@x", "D2"), ("c@x", None), (None, "d9"), ("e@x", "d5"), ("e@x", "d5"),
    ]
    df = spark.createDataFrame(rows, "email string, serialnumber string")
    got = {tuple(r) for r in device_owner_components(df).collect()}
    assert got == {("a@x", "a@x", 2, 2), ("b@x", "a@x", 2, 2), ("e@x", "e@x", 1, 1)}
